"""Words of a text as hashes, and hashes of the word runs (shingles) in it.

A word is what stands between white space, in lower case and without anything
but letters and digits; what has neither is no word.
"""

from __future__ import annotations

import re

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: Weight of each byte of a word by its place; from 65,536 bytes on they repeat.
_WEIGHTS = np.cumprod(np.full(1 << 16, _FACTOR))

# Small letters for A-Z, and 0 for ASCII white space.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 0 if c < 128 and chr(c).isspace() else c for c in range(256))
_SIGNS = bytes(c for c in range(128) if not chr(c).isalnum() and not chr(c).isspace())
_OTHER_SIGNS, _OTHER_SPACE = re.compile(r"[^\w\s\0-\x7F]"), re.compile(r"[^\S\0-\x7F]")


def word_hashes(text: str | None) -> np.ndarray:
    """One unsigned 64-bit hash per word, in order: a weighted sum of its bytes, scrambled."""
    text = text or ""
    if not text.isascii():
        text = _OTHER_SPACE.sub(" ", _OTHER_SIGNS.sub("", text.lower()))
    data = np.frombuffer(text.encode().translate(_LOWER, _SIGNS), np.uint8)
    starts = np.flatnonzero((data[1:] > 0) & (data[:-1] == 0)) + 1
    if len(data) and data[0]:
        starts = np.concatenate([[0], starts])
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    sums = np.add.reduceat(data[starts[0]:] * _WEIGHTS[place & 0xFFFF], starts - starts[0])
    return mix(sums) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run."""
    runs = min(len(words), 1) if len(words) < size else len(words) - size + 1
    out = np.zeros(runs, np.uint64)
    for k in range(min(size, len(words))):
        out = (out ^ words[k:k + runs]) * _FACTOR
        out ^= out >> np.uint64(32)
    return out


# Lower-cases A-Z, and turns all other ASCII characters but digits and small letters into spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isdigit() or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all non-ASCII characters of a UTF-8 text, A-Z in lower case."""
    return text.translate(_PLAIN).split()
