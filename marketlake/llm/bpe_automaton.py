"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merges produce
(Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA",
2024).  It starts as one state with a loop per byte.  Each merge a+b then adds
one gadget: the state entered by ``a`` loses its arc ``b``, and every state that
still has an arc ``a`` gains an arc ``ab`` to the state that ``b`` entered so far.

All arcs with the same label enter the same state, so a state is named by the
token that enters it, and the gadgets are stored as they are: which arc was cut
when, and from which state a new one was copied.  The transition table is filled
from them as arcs are first asked for.
"""

from __future__ import annotations

import functools
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.vocabulary import (
    BYTE_BPE, ChunkMap, byte_alphabet, byte_level_parts, read_definition, special_pattern, splitter)

_TABLE_LIMIT = 500_000


class TokenAutomaton:
    """``merges`` are pairs of token strings in order of their priority."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.born = dict.fromkeys(vocabulary.values(), -1)  # the gadget that made the label
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        self.arcs: dict[int, bool] = {}
        self.labels = {s: i for s, i in vocabulary.items() if len(s) == 1}
        for k, (a, b) in enumerate(merges):
            left, right, made = vocabulary[a], vocabulary[b], vocabulary[a + b]
            if made in self.parts:
                raise ValueError(f"two merges make the token {a + b!r}")
            if a in self.labels and b in self.labels and self._has_arc(left, right, k):
                self.labels[a + b] = made
            self.cut[left, right] = k
            self.parts[made], self.born[made] = (left, right), k
        self.longest: dict[str, int] = {}  # the longest label that begins each beginning of a label
        self.shorter: dict[int, int] = {}  # the next one that begins a label
        self.sizes = {i: len(s) for s, i in self.labels.items()}
        for s, i in self.labels.items():
            found = -1
            for k in range(1, len(s) + 1):
                self.shorter[i] = found
                found = self.longest[s[:k]] = self.labels.get(s[:k], found)

    def _has_arc(self, state: int, label: int, time: int) -> bool:
        """Whether the state had the arc before gadget number ``time``."""
        while True:
            if self.cut.get((state, label), time) < time:
                return False
            entered, made = self.born[state], self.born[label]
            if entered == made == -1:
                return True
            if entered > made:  # the state was copied from that of its right part
                time, state = entered, self.parts[state][1]
            else:  # the arc was added where the arc of its left part was left
                time, label = made + 1, self.parts[label][0]

    def has_arc(self, state: int, label: int) -> bool:
        """Looks the arc up in the transition table, filling it where it is empty."""
        key = state << 32 | label
        found = self.arcs.get(key)
        if found is None:
            if len(self.arcs) >= _TABLE_LIMIT:
                self.arcs.clear()
            found = self.arcs[key] = self._has_arc(state, label, len(self.parts))
        return found

    def encode(self, word: str) -> list[int]:
        """The labels of the one accepted path that spells ``word``.

        A prefix has one tokenization only, so a position from which the path
        could not go on is never tried again, and the search stays linear.
        """
        if word in self.labels:
            return [self.labels[word]]
        longest, shorter, sizes, known, size = self.longest.get, self.shorter, self.sizes, self.arcs.get, len(word)
        path: list[int] = []
        closed: set[int] = set()
        at, state = 0, -1
        while at < size:
            end = min(at + 4, size)  # most labels are about as long
            label = longest(word[at:end])
            if label is None:
                while label is None:
                    end -= 1
                    label = longest(word[at:end]) if end > at else -1
            else:
                while end < size and (found := longest(word[at:end + 1])) is not None:
                    label, end = found, end + 1
            while True:
                if label < 0:  # no arc leads on from here
                    if not path:
                        raise ValueError(f"the vocabulary can't spell {word[:50]!r}")
                    closed.add(at)
                    label = path.pop()
                    at, state = at - sizes[label], path[-1] if path else -1
                elif at + sizes[label] not in closed:
                    leads = state < 0 or known(state << 32 | label)
                    if leads or leads is None and self.has_arc(state, label):
                        break
                label = shorter.get(label, -1)
            path.append(label)
            at, state = at + sizes[label], label
        return path


@functools.lru_cache(maxsize=2)
def automaton(definition: str) -> TokenAutomaton:
    vocabulary, merges, _ = byte_level_parts(definition)
    return TokenAutomaton(vocabulary, merges)


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkMap:
    encode, split = automaton(definition).encode, splitter(definition)
    specials = byte_level_parts(definition)[2]
    pattern = special_pattern(specials)

    def ids(chunk: str) -> bytes:
        found: list[int] = []
        for part in pattern.split(chunk):
            if part in specials:
                found.append(specials[part])
            else:
                for word in split(part):
                    found += encode(word)
        return array("i", found).tobytes()

    return ChunkMap(ids)


@functools.lru_cache(maxsize=2)
def _arc_bytes(definition: str) -> pa.Array:
    """What each id spells, at the place of the id."""
    vocabulary, _, specials = byte_level_parts(definition)
    alphabet, names = byte_alphabet(), vocabulary | specials
    spelled = [b""] * (max(names.values()) + 1)
    for s, i in names.items():
        spelled[i] = bytes(alphabet[c] for c in s) if all(c in alphabet for c in s) else s.encode()
    return pa.array(spelled, pa.large_binary())


def encode_ids(text: Column, tokenizer: str | None = None) -> Column:
    """``array<int>``: the token ids of each whole text; empty for null or empty texts.

    Special strings inside a text become their own ids, and nothing is added.
    """
    definition = read_definition(tokenizer, BYTE_BPE)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        chunks = _encoder(definition)
        coded = [b"".join(chunks(t.as_py() or "")) for t in texts]
        ends = np.cumsum([0] + [len(c) // 4 for c in coded])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))

    return encode(text)


def decode_ids(ids: Column, tokenizer: str | None = None) -> Column:
    """The text that the ids spell; bytes that are no UTF-8 become U+FFFD.

    Null or empty ids give an empty text.
    """
    definition = read_definition(tokenizer, BYTE_BPE)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        texts = []
        for row in rows:
            spelled = _arc_bytes(definition).take(row.values) if row.is_valid and len(row.values) else None
            ends = np.frombuffer(spelled.buffers()[1], "<i8", len(spelled) + 1) if spelled else None
            texts.append(bytes(spelled.buffers()[2])[ends[0]:ends[-1]].decode("utf-8", "replace") if spelled else "")
        return pa.array(texts, pa.string())

    return decode(ids)


def encode(docs: DataFrame, text: str = "text", name: str = "token_ids",
           tokenizer: str | None = None) -> DataFrame:
    """Adds the ids of the whole text as column ``name``, replacing one of that name."""
    return docs.withColumn(name, encode_ids(F.col(text), tokenizer))
