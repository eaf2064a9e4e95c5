"""Document fingerprints from closed syncmers.

A closed syncmer is a run of ``K`` characters whose smallest inner run of ``S``
characters (by hash) stands at one of its two ends.  Whether a run is chosen
depends on its own characters alone, so an edit elsewhere never changes the
anchors of the text that stayed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.textbytes import mix

K, S = 12, 5
BINS = 128


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places (in characters) and hashes of a text's anchors.

    A text of fewer than ``K`` characters is one anchor; an empty one has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if len(codes) < K:
        whole = mix(np.cumsum(mix(codes + (np.arange(len(codes), dtype=np.uint64) << np.uint64(32))), dtype=np.uint64))
        return np.zeros(min(1, len(codes)), np.int64), whole[-1:]
    inner = codes[:len(codes) - S + 1].copy()
    for i in range(1, S):
        inner = inner * np.uint64(0x9E3779B97F4A7C15) + codes[i:len(codes) - S + 1 + i]
    inner = mix(inner)
    span = K - S  # a run's inner runs begin at 0 to span
    least, width = inner, 1
    while width < span + 1:
        step = min(width, span + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = np.flatnonzero((inner[:-span] == least) | (inner[span:] == least))
    run = inner[at] + np.uint64(3) * inner[at + S] + np.uint64(5) * inner[at + span]
    return at, mix(run)


def sketch(hashes: np.ndarray) -> bytes:
    """One byte for each of ``BINS`` groups of hashes: from the group's least, 0 if it has none."""
    hashes = np.sort(hashes)
    group = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(group, prepend=-1))
    found = np.zeros(BINS, np.uint8)
    found[group[first]] = hashes[first] % np.uint64(255) + np.uint64(1)
    return found.tobytes()


def fingerprint(texts: Column) -> Column:
    """A text's fingerprint, hexadecimal; null counts as empty.  Equal texts have equal fingerprints."""

    @F.arrow_udf("string")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([sketch(syncmers(text.as_py() or "")[1]).hex() for text in batch], pa.string())

    return of(texts)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of anchors (0 to 1) that two fingerprints have in common; 1 for two empty texts."""

    @F.arrow_udf("double")
    def of(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in batches:
            a, b = (np.frombuffer(bytes.fromhex("".join(x.to_pylist())), np.uint8).reshape(-1, BINS) for x in pair)
            filled = ((a > 0) | (b > 0)).sum(axis=1)
            same = ((a == b) & (a > 0)).sum(axis=1)
            yield pa.array(np.where(filled > 0, same / np.maximum(filled, 1), 1.0))

    return of(left, right)


def anchors(documents: DataFrame) -> DataFrame:
    """Every anchor for matching by position: doc_id, position (in characters), anchor (hash).

    A null or empty text has no anchors; repeated rows repeat theirs.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                at, hashes = syncmers(text.as_py() or "")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id.as_py()] * len(at), pa.int64()), pa.array(at), pa.array(hashes.view(np.int64))],
                    ["doc_id", "position", "anchor"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, position long, anchor long")
