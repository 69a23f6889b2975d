"""Flat byte and word arrays over a column of texts, shared by the vectorised operators.

An Arrow string column already is one run of UTF-8 bytes with row offsets.
The operators scan that run with numpy instead of looping over rows; these
helpers cut it into slices of bounded size and into words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words(NamedTuple):
    """Words of a slice: byte range of each, and the first word of each row (with the total at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in runs of rows whose texts hold about `limit` bytes (one row may exceed it)."""
    index = batch.schema.get_field_index(column)
    _, bounds = flat_bytes(batch.column(index))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def split_words(data: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> Words:
    """Maximal runs of bytes that aren't separators, never across rows.

    Separators are ASCII, so a character of several bytes is never cut.
    """
    inside = ~separator[data]
    if not len(data):
        empty = np.zeros(0, np.int64)
        return Words(empty, empty, np.zeros(len(bounds), np.int64))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    row_starts = bounds[:-1][bounds[:-1] < len(data)]
    begins[row_starts] = inside[row_starts]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    row_ends = bounds[1:][bounds[1:] > 0] - 1
    stops[row_ends] = inside[row_ends]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(starts, ends, np.searchsorted(starts, bounds))


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges as one Arrow binary column; ranges are in order and don't overlap."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    keep = np.zeros(len(data) + 1, np.int8)
    filled = lengths > 0
    keep[starts[filled]] += 1
    keep[ends[filled]] -= 1
    body = data[np.cumsum(keep[:-1], dtype=np.int8).astype(bool)]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(body))]
    )


def piece_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Equal byte ranges get equal numbers, exact within the slice."""
    if not len(starts):
        return np.zeros(0, np.int64)
    return pieces(data, starts, ends).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def scramble(values: np.ndarray) -> np.ndarray:
    """A 64-bit mix in which every input bit moves every output bit; one-to-one."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + _GOLDEN
        x = (x ^ (x >> np.uint64(30))) * _MIX_1
        x = (x ^ (x >> np.uint64(27))) * _MIX_2
        return x ^ (x >> np.uint64(31))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of `values` over the rows that `first` delimits."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]
