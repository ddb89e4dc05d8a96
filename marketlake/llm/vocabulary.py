"""Tokenizer files, and tokenizing texts chunk by chunk.

A tokenizer definition is read once where the job is declared and travels to
the tasks with the function that uses it, so executors need no local copy.
"""

from __future__ import annotations

import functools
import json
import os
import re
import weakref
from sys import getsizeof

import regex
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_ADJACENT_SPACES = re.compile(r"\s\s")
_SPACED_CHUNK = regex.compile(r"\s*\S+|\s+")
# Chunks of visible Latin-1 characters, words with signs after them, and where byte-level files cut such chunks.
_LATIN_CHUNK = re.compile(r" ?[!-~\xA1-\xFF]+")
_SIGNED_WORD = re.compile(r"([A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+)([!-/:-@\[-`{-~]+)")
_LATIN_WORD = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+")


def read_definition(path: str | None, default: str) -> str:
    """The JSON text of a tokenizer file; ``default`` names a file in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=2)
def load(definition: str) -> Tokenizer:
    """The tokenizer without truncation and padding, kept per worker process."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@functools.lru_cache(maxsize=2)
def byte_level_parts(definition: str) -> tuple[dict[str, int], list[tuple[str, str]], dict[str, int]]:
    """Vocabulary, merges and special strings of a plain byte-level BPE file.

    Raises ValueError for files with other steps, which would need other code.
    """
    d = json.loads(definition)
    model, split, added = d["model"], d["pre_tokenizer"] or {}, d["added_tokens"]
    plain = (d["normalizer"] is None and split.get("type") == "ByteLevel" and split.get("use_regex")
             and not split.get("add_prefix_space") and model["type"] == "BPE" and not model["dropout"]
             and not any(model[k] for k in ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added))
    if not plain:
        raise ValueError("not a plain byte-level BPE tokenizer")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return model["vocab"], merges, {a["content"]: a["id"] for a in added}


def special_pattern(specials: dict[str, int]) -> re.Pattern:
    """Splits a text at special strings, keeping them; never matches if there are none."""
    longest_first = sorted(specials, key=len, reverse=True)
    return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


def byte_alphabet() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte:
    itself if it is printable Latin-1, else the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def splitter(definition: str):
    """A function from a chunk to its pre-tokens in the vocabulary's alphabet."""
    split = load(definition).pre_tokenizer.pre_tokenize_str
    visible = {b: c for c, b in byte_alphabet().items()}

    def words(chunk: str) -> list[str]:
        if chunk.isascii():  # plain words, by far the most common chunks, stay whole
            if chunk.isalpha():
                return [chunk]
            if chunk[:1] == " " and chunk[1:].isalpha():
                return ["\u0120" + chunk[1:]]
        if _LATIN_CHUNK.fullmatch(chunk):
            return [word.encode().decode("latin-1").translate(visible) for word in _LATIN_WORD.findall(chunk)]
        return [word for word, _ in split(chunk)]

    return words


class Memo(dict):
    """Values of a function by argument; forgets all when full, so memory stays bounded.

    The memos of a worker process share ``ROOM`` bytes.  When these are used up all of
    them forget, so what one step of a job has remembered makes way for the next.
    """

    ROOM = 170_000_000
    used = 0
    others: weakref.WeakValueDictionary = weakref.WeakValueDictionary()

    def __init__(self, compute, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit
        Memo.others[id(self)] = self

    def __missing__(self, key: str):
        value = self.compute(key)
        if len(key) <= 64:
            if len(self) >= self.limit:
                self.clear()
            if Memo.used > Memo.ROOM:
                self._forget_all()
            Memo.used += getsizeof(key) + getsizeof(value) + 100  # with its place in the table
            self[key] = value
        return value

    @staticmethod
    def _forget_all() -> None:
        for memo in Memo.others.values():
            memo.clear()
        Memo.used = 0

    def missing(self, keys: set[str]) -> list[str]:
        """The keys without a value, for ``learn``; forgets all first if there is no room for theirs."""
        if Memo.used > Memo.ROOM:
            self._forget_all()
        new = [key for key in keys if key not in self]
        if len(self) + len(new) <= self.limit:
            return new
        self.clear()
        return list(keys)

    def learn(self, keys: list[str], values: list[bytes]) -> None:
        """Adds values that were worked out together."""
        Memo.used += sum(map(getsizeof, keys)) + sum(map(getsizeof, values)) + 100 * len(keys)
        self.update(zip(keys, values))


class ChunkMap:
    """Applies a function to the chunks of a text, once per distinct chunk.

    A byte-level split pattern always cuts in front of white space that follows
    a visible character, so the tokens of a text are those of its chunks in
    order.  Chunks that start with a space are kept without it.  The results of a
    word and of the signs after it add up to that of both, so they must allow "+".
    """

    def __init__(self, compute, limit: int = 800_000):
        self.whole = Memo(compute, limit)
        self.spaced = Memo(self._after_space, limit)
        self.compute = compute

    def _after_space(self, chunk: str):
        if signed := _SIGNED_WORD.fullmatch(chunk):
            return self.spaced[signed[1]] + self.whole[signed[2]]
        return self.compute(chunk if chunk[:1] == "\n" else " " + chunk)

    def __call__(self, text: str) -> list:
        if _ADJACENT_SPACES.search(text):
            return [self.whole[c] for c in _SPACED_CHUNK.findall(text)]
        first, *rest = text.replace("\n", " \n").split(" ")
        return [self.whole[first], *map(self.spaced.__getitem__, rest)]
