"""Words and word n-grams of texts as 64-bit hashes, computed with numpy over a batch of texts.

A word is a run of letters and digits, compared in lower case; everything else
separates words.  Hashes depend on the text alone, so every executor, run and
table size gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Code points from here on (rare ideographs) all count as letters without case.
_PLAIN_FROM = 0x20000


class Words(NamedTuple):
    """The words of some texts, end to end; those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    #: Where each word starts and ends in its own text, in characters.
    starts: np.ndarray
    ends: np.ndarray
    #: The lower-case letters and digits of all words; those of word j are ``letter_offsets[j]:letter_offsets[j + 1]``.
    letters: np.ndarray
    letter_offsets: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter or digit, 0 for what separates words."""
    table = np.zeros(_PLAIN_FROM + 1, np.uint32)
    for c in range(_PLAIN_FROM):
        if (s := chr(c)).isalnum():
            table[c] = ord(s.lower()[0])
    table[_PLAIN_FROM] = _PLAIN_FROM
    return table


@cache
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, 0x100000001B3, np.uint64)]), dtype=np.uint64)


def slices(texts: Sequence[str], max_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``max_chars`` characters together (one text at least), to bound memory."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > max_chars:
            yield start, i
            start, size = i, 0
        size += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def words_of(texts: Sequence[str]) -> Words:
    """All words of the texts, in order."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    codes = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, none.astype(np.uint64), np.zeros(1, np.int64))
    codes = _folded()[np.minimum(codes, _PLAIN_FROM)]
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.searchsorted(starts, begins)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), offsets, starts, ends, np.zeros(0, np.uint64), np.zeros(1, np.int64))
    sizes = ends - starts
    firsts = np.cumsum(sizes) - sizes
    letters = codes[codes != 0].astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(firsts, sizes)
    longest = 1 << int(sizes.max()).bit_length()
    hashes = mix(np.add.reduceat(letters * _powers(longest)[place], firsts) + sizes.astype(np.uint64) * GOLDEN)
    shift = np.repeat(begins[:-1], np.diff(offsets))
    return Words(hashes, offsets, starts - shift, ends - shift, letters, np.append(firsts, len(letters)))


def ngrams(hashes: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and their offsets by text.

    A text of fewer words has one n-gram, made of all its words; one without words has none.
    """
    counts = np.diff(offsets)
    grams = np.maximum(counts - n + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(grams)])
    at = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], grams)
    ends = np.repeat(offsets[1:], grams)
    value = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for i in range(n):
        value = value * np.uint64(0x5851F42D4C957F2D) + np.where(at + i < ends, padded[at + i], np.uint64(0))
    return mix(value), out
