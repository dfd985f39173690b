"""Array routines that split Arrow text columns into hashed words and 5-word shingles.

Texts are handled in slices of about a quarter megabyte, so the working arrays stay in the
processor's cache and memory does not grow with the batch. A single longer text is one
slice. Words are runs of bytes other than space and 0x09-0x0D; A-Z is lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = np.array([pow(0xD1342543DE82EF95, j, 2**64) for j in range(SHINGLE_WORDS)], np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``size`` of each."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


class Slice(NamedTuple):
    """Some consecutive texts: their first row, bytes, and byte offsets (one more than texts)."""

    row: int
    data: np.ndarray
    offsets: np.ndarray


def slices(text: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a text column into slices of whole texts; a null is an empty text."""
    if text.null_count:
        text = text.fill_null("")
    large = pa.types.is_large_string(text.type)
    _, offsets, data = text.buffers()
    if not len(text):
        return
    ends = np.frombuffer(offsets, np.int64 if large else np.int32)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(text):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, "right")) - 1)
        stop = min(stop, len(text))
        yield Slice(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop


def word_spans(part: Slice, separator: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of a slice, and the first word of each text (one more than texts)."""
    inside = ~separator[part.data]
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(part.offsets), np.int64)
    first = np.empty(len(inside), bool)
    first[0] = True
    np.logical_not(inside[:-1], out=first[1:])
    cuts = part.offsets[(part.offsets < len(inside))]
    first[cuts] = True
    first &= inside
    last = np.empty(len(inside), bool)
    last[-1] = True
    np.logical_not(inside[1:], out=last[:-1])
    last[cuts[cuts > 0] - 1] = True
    last &= inside
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


def word_hashes(part: Slice, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal for equal words wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(part.data) + 1)
    sums = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[part.data] * up[: len(part.data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and each text's first (one more than texts).

    A text of fewer than five words has its whole word sequence as one shingle; a text
    without words has none.
    """
    starts, ends, first = word_spans(part)
    words = word_hashes(part, starts, ends)
    counts = np.diff(first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - first[:-1][text] if len(words) else text
    left = counts[text] - place
    used = (left >= SHINGLE_WORDS) | ((place == 0) & (counts[text] < SHINGLE_WORDS))
    total = np.zeros(len(words), np.uint64)
    for j in range(SHINGLE_WORDS):
        n = max(0, len(words) - j)
        total[:n] += np.where(left[:n] > j, words[j:] * _WORD_BASE[j], np.uint64(0))
    hashes = mix(total[used] + np.minimum(left[used], SHINGLE_WORDS).astype(np.uint64))
    text = text[used]
    bounds = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    if len(hashes):
        fresh = np.ones(len(hashes), bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[fresh], text[fresh]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))
