"""Bring equal 64-bit keys of very many entries together in a compact shuffle.

Entries travel as packed records instead of rows: each task writes one block per
slice of the key space, and a slice is small enough for one task to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MOST = 1 << 18  # records that a task packs at once, which takes some 20 MB


def slice_count(documents: DataFrame) -> int:
    """Slices of the key space: several for each shuffle partition, which the user sizes to the data."""
    return 8 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def blocks(keys: np.ndarray, records: np.ndarray, slices: int) -> pa.RecordBatch:
    """Records cut by slice.  Their field ``key`` receives the part of each key that the slice doesn't tell."""
    place = (((keys >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int32)
    records["key"] = keys & np.uint64(0xFFFFFFFF)
    order = np.argsort(place, kind="stable")
    place, data = place[order], records[order].view(np.uint8).reshape(len(records), -1)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    cuts = np.append(first, len(place))
    # All first bytes, then all second ones: the shuffle compresses those that seldom change.
    return pa.RecordBatch.from_arrays(
        [pa.array(place[first]), pa.array([data[a:b].T.tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())], ["slice", "block"])


def packed(parts: Iterator[tuple[np.ndarray, np.ndarray]], slices: int) -> Iterator[pa.RecordBatch]:
    """Blocks of all parts (keys, records), made whenever ``MOST`` records have come together."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for part in parts:
        held.append(part)
        if sum(len(keys) for keys, _ in held) >= MOST:
            yield blocks(*map(np.concatenate, zip(*held)), slices)
            held = []
    if any(len(keys) for keys, _ in held):
        yield blocks(*map(np.concatenate, zip(*held)), slices)


def _unpacked(block: bytes, kind: np.dtype) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(block, np.uint8).reshape(kind.itemsize, -1).T).view(kind)[:, 0]


def meet(packed: DataFrame, kind: np.dtype, found: Callable[[np.ndarray, np.ndarray, int], pa.Table], schema: str) -> DataFrame:
    """Apply ``found(records, first, slice)`` to each slice.

    It gets the records whose key occurs twice or more, sorted by key, and where each key's begin.
    """

    def of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        records = np.concatenate([_unpacked(block, kind) for block in table.column("block").to_pylist()])
        records = records[np.argsort(records["key"], kind="stable")]
        first = np.flatnonzero(np.diff(records["key"].astype(np.int64), prepend=-1))
        size = np.diff(np.append(first, len(records)))
        again = np.repeat(size > 1, size)
        kept = size[size > 1]
        return found(records[again], np.concatenate([[0], np.cumsum(kept)]), key[0].as_py())

    return packed.groupBy("slice").applyInArrow(of, schema)
