"""Vectorised word work on Arrow text columns, shared by the text operators.

Texts stay in Arrow's byte buffers: a block of rows is one byte array with
row offsets, and words, word hashes and shingles are found for the whole
block by numpy. A block holds a bounded number of bytes, or one row where a
single text is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20

_SEED = np.random.default_rng(20240229)
_BYTE_CODES = _SEED.integers(1, 2**63, size=256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = 0xC2B2AE3D27D4EB4F

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])

#: True for bytes of words split by ASCII white space.
SPACED = np.ones(256, dtype=bool)
SPACED[list(WHITE_SPACE)] = False

#: True for bytes of plain words: digits, letters and everything beyond ASCII.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[0x30:0x3A] = PLAIN[0x41:0x5B] = PLAIN[0x61:0x7B] = PLAIN[0x80:] = True

_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[0x41:0x5B] = _BYTE_CODES[0x61:0x7B]


class Block(NamedTuple):
    """Some rows of a text column: row r is data[offsets[r]:offsets[r + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """The words of a block in order: byte bounds, and per row the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    row_starts: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string or binary column into blocks of at most `limit` bytes, or one longer row; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(block: Block, letters: np.ndarray) -> Words:
    """Maximal runs of the bytes marked in `letters`; no word crosses a row's end."""
    inside = np.zeros(len(block.data) + 2, dtype=bool)
    inside[1:-1] = letters[block.data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = block.offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts[joined] = ends[joined] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hasher(block: Block) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of (starts, ends) that hashes byte spans of the block to 64 bits.

    A-Z reads as a-z, and equal spans hash alike in every block.
    """
    size = 1 << max(20, int(len(block.data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(block.data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER_CODES[block.data] * up[: len(block.data)], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of `length` consecutive word hashes; entry i starts at word i."""
    count = max(0, len(hashes) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length):
        out = out * np.uint64(_STEP) + hashes[k : k + count]
    return mix(out)


def map_batches(
    frame: DataFrame, columns: list[str], fn: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Run `fn` on each Arrow batch of the named columns; `schema` describes what it returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = fn(batch)
            if out is not None and out.num_rows:
                yield out

    return frame.select(*columns).mapInArrow(run, schema)
