"""Vectorised 64-bit hashes of words and word shingles over Arrow string columns.

Words are runs of bytes other than space and `\\t \\n \\v \\f \\r`.  A word's hash is a
polynomial over its bytes, read off one running sum per slice of text, so no
Python object is made for a word.  Two different words or shingles share a hash
with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MIX_1 = np.uint64(0xFF51AFD7ED558CCD)
_MIX_2 = np.uint64(0xC4CEB9FE1A85EC53)


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """`base ** i` modulo 2**64 for i below `size`; of the inverse base if asked."""
    base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
    steps = np.full(size, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; equal results mean equal values."""
    values = (values ^ (values >> np.uint64(33))) * _MIX_1
    values = (values ^ (values >> np.uint64(29))) * _MIX_2
    return values ^ (values >> np.uint64(32))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """`(first row, end row)` ranges that hold about `slice_bytes` each, one row at least."""
    ends = _offsets(texts)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(ends, ends[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end
        row = end


def _offsets(texts: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffer = texts.buffers()[1]
    if buffer is None:
        return np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(buffer, dtype=width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, with A-Z taken as a-z, and the first word's index for each text.

    The second array has one more entry than there are texts: text i holds the
    words from entry i up to entry i + 1.  The texts must not be null.
    """
    ends = _offsets(texts)
    first, last = int(ends[0]), int(ends[-1])
    if first == last:
        return np.empty(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    ends = ends - first
    in_word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[ends] = True
    starts = in_word.copy()
    starts[1:] &= ~in_word[:-1] | breaks[1:-1]
    stops = in_word.copy()
    stops[:-1] &= ~in_word[1:] | breaks[1:-1]
    starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
    size = 1 << max(len(data), SLICE_BYTES).bit_length()
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(33), np.uint8(1))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(lower * _powers(size, False)[: len(data)], out=sums[1:])
    hashes = (sums[stops] - sums[starts]) * _powers(size, True)[starts]
    return mix(hashes), np.searchsorted(starts, ends)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` words; one text's or several texts' words in a row."""
    total = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for place in range(width):
        total = (total + words[place : place + len(total)]) * np.uint64(_BASE)
    return mix(total + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles of `width` words.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words has none.
    """
    words, firsts = hash_words(texts)
    windows = hash_windows(words, width)
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - first >= width:
            yield np.unique(windows[first : end - width + 1])
        elif end > first:
            yield hash_windows(words[first:end], end - first)
        else:
            yield windows[:0]
