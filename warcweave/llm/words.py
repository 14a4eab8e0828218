"""Words and word n-grams of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word's hash is a polynomial over its bytes, taken from running sums over the whole block, so each
byte is touched a fixed number of times whatever the texts look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = bytes([32, *range(9, 14)])
#: White space and all ASCII punctuation: only letters, digits and non-ASCII characters are left.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_RANDOM = np.random.default_rng(20240607)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 2**64)
#: Bytes that are hashed at once.
_PIECE = 1 << 20


@dataclass
class Words:
    """Words of a block of texts in order: their hashes, and how many each text has."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def starts(self) -> np.ndarray:
        """Index of each text's first word."""
        return np.cumsum(self.counts) - self.counts


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_POWERS = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers(base: int, size: int) -> np.ndarray:
    if len(_POWERS[base]) < size:
        factors = np.full(1 << (size - 1).bit_length(), base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS[base][:size]


def blocks(texts: pa.Array | pa.ChunkedArray, max_bytes: int = 2 << 20, max_rows: int = 1 << 16) -> Iterator[tuple[int, int, pa.Array]]:
    """Slices ``(first row, end row, texts)`` of at most about ``max_bytes``; a longer text gets its own slice."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = int(ends[first - 1]) if first else 0
        end = min(first + max_rows, max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right"))))
        yield first, end, texts.slice(first, end - first)
        first = end


def words_of(texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False) -> Words:
    """Words of a block, A-Z lower-cased (with ``fold_case`` all letters); nulls have none.

    Bytes are hashed piece by piece, so besides its words a text of any length takes little memory.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if fold_case:
        texts = pc.utf8_lower(texts)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and len(texts) else np.empty(0, np.uint8)
    counts = np.zeros(len(texts), np.int64)
    if not len(data):
        return Words(np.empty(0, np.uint64), counts)
    bounds = bounds - bounds[0]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    values, lengths = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for at in range(0, len(data), _PIECE):
        value, length, starts, goes_on = _fragments(data, at, is_word, bounds)
        if goes_on:  # the first fragment is the rest of the last word so far
            values[-1][-1] = (int(values[-1][-1]) + pow(_BASE, int(lengths[-1][-1]), 2**64) * int(value[0])) % 2**64
            lengths[-1][-1] += length[0]
            value, length, starts = value[1:], length[1:], starts[1:]
        if len(value):
            values.append(value)
            lengths.append(length)
            counts += np.bincount(np.searchsorted(bounds, starts, side="right") - 1, minlength=len(texts))
    return Words(mixed(np.concatenate(values) + np.concatenate(lengths).astype(np.uint64)), counts)


def _fragments(data: np.ndarray, at: int, is_word: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """Polynomials, lengths and places of the words in the piece at ``at``, and whether the first began before it."""
    piece = data[at : at + _PIECE]
    inside = is_word[piece]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    ends_here = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, at + len(piece), side="right")] - at
    new = ends_here[ends_here < len(piece)]  # words end where their text ends
    first[new] = inside[new]
    old = ends_here[ends_here > 0] - 1
    last[old] = inside[old]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = _BYTE_CODES.copy()
    codes[65:91] = codes[97:123]
    sums = np.zeros(len(piece) + 1, np.uint64)
    np.cumsum(codes[piece] * _powers(_BASE, len(piece)), out=sums[1:])
    goes_on = bool(at and inside[0] and is_word[data[at - 1]] and 0 not in new)
    return (sums[ends] - sums[starts]) * _powers(_INVERSE, len(piece))[starts], ends - starts, starts + at, goes_on


def shingles_of(words: Words, n: int) -> Words:
    """Hashes of every run of ``n`` words; a text with fewer words gives its whole sequence as one."""
    places = np.arange(len(words.hashes)) - np.repeat(words.starts, words.counts)
    lengths = np.repeat(words.counts, words.counts)
    at = np.flatnonzero(places <= np.maximum(0, lengths - n))
    left = (lengths - places)[at]
    padded = np.concatenate([words.hashes, np.zeros(n, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total += np.where(left > k, padded[at + k] * _PLACE_CODES[k], np.uint64(0))
    counts = np.where(words.counts > 0, np.maximum(1, words.counts - n + 1), 0)
    return Words(mixed(total), counts)


def distinct(words: Words) -> Words:
    """Each text's distinct hashes, ascending."""
    text_of = words.text_of
    order = np.lexsort((words.hashes, text_of))
    hashes, text_of = words.hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return Words(hashes[new], np.bincount(text_of[new], minlength=len(words.counts)))
