"""Count-min sketches of a whole dataset, built in every partition and merged.

A sketch has a fixed number of cells, so it may be broadcast however large
the data are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 19
ROWS = 2


def cells(keys: np.ndarray, bits: int) -> list[np.ndarray]:
    """The cell of each key in every row of the sketch."""
    keys = keys.view(np.uint64)
    return [(keys >> np.uint64(64 - bits)).astype(np.int64), (keys * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)).astype(np.int64)]


def merged_counts(df: DataFrame, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, rows: int = ROWS, most: int = 2) -> np.ndarray:
    """How often the keys of each cell occur in all of ``df``, counted up to ``most``.

    ``keys`` gives the 64-bit keys of a batch.  Collisions only ever raise a
    count.  For ``most`` = 2 the result has one packed bit per cell instead,
    set where the count is two.
    """
    kind = np.uint8 if most < 128 else np.uint32
    size = min(_BLOCK, 1 << bits)
    pack = np.packbits if most == 2 else np.asarray
    length = size // 8 if most == 2 else size * np.dtype(kind).itemsize

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((rows, 1 << bits), kind)
        for part in parts:
            for some in keys(part):
                for own, at in zip(counts, cells(some, bits)):
                    at, n = np.unique(at, return_counts=True)
                    own[at] = np.minimum(own[at] + n, most)
        yield from _blocks(enumerate(counts.reshape(-1, size)))

    def merge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for block, data in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                own = np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, "zstd"), kind)
                total[block] = np.minimum(total[block] + own, most).astype(kind) if block in total else own
        yield from _blocks((block, pack(own > 1) if most == 2 else own) for block, own in total.items())

    merged = df.mapInArrow(count, "block int, counts binary").repartition("block").mapInArrow(merge, "block int, counts binary")
    out = np.zeros((rows << bits) // size * length, np.uint8)
    for block, data in merged.collect():
        out[block * length : (block + 1) * length] = np.frombuffer(pa.decompress(bytes(data), length, "zstd"), np.uint8)
    return out.reshape(rows, -1) if most == 2 else out.view(kind).reshape(rows, -1)


def _blocks(blocks: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Blocks that hold anything, packed; most cells of one partition are empty."""
    found = [(i, pa.compress(b.tobytes(), "zstd", asbytes=True)) for i, b in blocks if b.any()]
    if found:
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in found], pa.int32()), pa.array([b for _, b in found], pa.binary())], ["block", "counts"])


def may_repeat(sketch: np.ndarray, keys: np.ndarray, bits: int) -> np.ndarray:
    """Which keys may occur more than once; none that does is missed."""
    found = np.ones(len(keys), bool)
    for own, at in zip(sketch, cells(keys, bits)):
        found &= (own[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
    return found
