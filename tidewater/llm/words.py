"""Words of whole texts as NumPy arrays, read straight from Arrow string columns.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.  Words
are represented by 64-bit hashes of their bytes, so the work per text is a few
vectorised passes instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets where each begins; a null is an empty text."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def portions(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``most`` bytes or elements in ``column`` each; a longer row comes alone."""
    values = batch.column(column)
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(length(values), 0).to_numpy().astype(np.int64))
    row = 0
    while row < len(ends):
        upto = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most, "right")))
        yield batch.slice(row, upto - row)
        row = upto


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word; words never cross the border of two texts.

    ``between`` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~between[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each word's bytes, with A-Z lowered if asked; memory is bounded by the longest word."""
    codes = _LOWER_CODES if lower else _CODES
    out = np.empty(len(begins), np.uint64)
    at = 0
    while at < len(begins):
        first = begins[at]
        upto = max(at + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        chunk = data[first:ends[upto - 1]]
        up, down = _power_tables(len(chunk) + 1)
        sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(codes[chunk] * up[:len(chunk)], out=sums[1:])
        b, e = begins[at:upto] - first, ends[at:upto] - first
        out[at:upto] = (sums[e] - sums[b]) * down[b]
        at = upto
    return mix(out)


def texts_as_words(column: pa.Array, lower: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Groups of texts of about PIECE_BYTES each: first row, row past the last, word hashes, word offsets by text.

    A text longer than that comes alone and whole.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1)
        part, at = data[offsets[row]:offsets[upto]], offsets[row:upto + 1] - offsets[row]
        begins, ends = word_bounds(part, at)
        yield row, upto, word_hashes(part, begins, ends, lower), np.searchsorted(begins, at)
        row = upto


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; a shorter text counts as one run, an empty one has none."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i:len(words) - width + 1 + i]
    return mix(total + np.uint64(width))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of exactly ``width`` words, put together from runs of 1, 2, 4, .. words."""
    out, done, part, size = None, 0, words, 1
    while size <= width:
        if width & size:
            out, done = (part if out is None else _joined(out, done, part, size)), done + size
        part, size = _joined(part, size, part, size), 2 * size
    return mix(out + np.uint64(width))


def _joined(a: np.ndarray, length_a: int, b: np.ndarray, length_b: int) -> np.ndarray:
    """Unmixed hashes of runs of ``length_a`` words followed by ``length_b`` more, from those of both parts."""
    b = b[length_a:]
    return a[:len(b)] * np.uint64(pow(_BASE, length_b, 2**64)) + b[:len(a)]
