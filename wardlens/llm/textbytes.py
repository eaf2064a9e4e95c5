"""Hash every word of many texts at once, over the UTF-8 bytes of an Arrow column.

Words are runs of bytes other than the six ASCII white-space characters.  All
arithmetic wraps at 64 bits; hashes are the same in every task and on every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SHINGLE = 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(1 << bits, np.uint64)
    up, down = ones * BASE, ones * INVERSE
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """Words of consecutive texts: hash, byte span, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # length texts + 1


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins (one more at the end)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, at - at[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span."""
    up, down = _powers(max(16, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def words(texts: pa.Array, lower: bool = True, space: np.ndarray = SPACE) -> Words:
    """Words of every text; with ``lower``, A-Z count as a-z.  ``space``: which bytes stand between words."""
    data, at = raw(texts)
    if lower:
        data = LOWER[data]
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~space[data]
    begins = solid[1:-1] & ~solid[:-2]
    ends = solid[1:-1] & ~solid[2:]
    inner = at[(at > 0) & (at < len(data))]
    begins[inner] = solid[1:-1][inner]
    ends[inner - 1] = solid[1:-1][inner - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, at))


def shingles(found: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each text's begin.

    A text with fewer words has one shingle, all its words; one without words has none.
    """
    n = np.diff(found.first)
    total = np.zeros(len(found.hashes), np.uint64)
    last = np.repeat(found.first[1:], n)
    place = np.arange(len(found.hashes))
    for k in range(size):
        part = np.zeros_like(total)
        part[:max(0, len(total) - k)] = found.hashes[k:] * np.uint64(2 * k + 3)
        part[place + k >= last] = 0
        total = mix(total + part)
    keep = (place + size <= last) | (place == np.repeat(found.first[:-1], n))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return total[keep], kept[found.first]


def slices(batch: pa.RecordBatch, column: str, most: int = 1 << 18) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``most`` bytes of text, and one row at least."""
    _, at = raw(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most, side="right")) - 1)
        end = min(end, begin + 16384, batch.num_rows)
        yield batch.slice(begin, end - begin)
        begin = end


def lists(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and the place where each row's begin."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values, kind))
