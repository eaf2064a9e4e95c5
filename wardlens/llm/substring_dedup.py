"""Find passages that several documents share, and delete all but the first copy.

Whole paragraphs are compared by MinHash bands and clustered (``paragraphs``).  Passages
that begin or end inside a paragraph are found by runs of twelve words: of every few in a
row, the one with the smallest hash is kept (winnowing), so a passage of ``SHORTEST`` words
keeps a run in common with each of its copies, however the texts around them differ.
From there the match is extended word by word both ways, and past a few changed, added
or missing words as long as the two passages stay similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm import buckets
from wardlens.llm.paragraphs import SHORTEST, SIMILAR, repeated_paragraphs
from wardlens.llm.storage import hinted, stored
from wardlens.llm.textbytes import SHINGLE, Words, lists, mix, raw, slices, words

RUN = 12  # words of a run that is looked up
CHANGED = 8  # words; longer changes inside a passage are text of its own, which stays
#: A run: where it is, and a hash of the five words before and after it (0: there are fewer).
SEED = np.dtype([("key", "<u4"), ("doc_id", "<i8"), ("start", "<u4"), ("before", "u1"), ("after", "u1")])


def seeds(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the runs to look up: the smallest of those in each ``SHORTEST`` words of a text."""
    begin = np.arange(max(0, len(found.hashes) - SHORTEST + 1))
    begin = begin[begin + SHORTEST <= np.repeat(found.first[1:], np.diff(found.first))[:len(begin)]]
    if not len(begin):
        return begin, np.zeros(0, np.uint64)
    two = mix(found.hashes[:-1] * np.uint64(3) + found.hashes[1:])
    four = mix(two[:-2] * np.uint64(3) + two[2:])
    runs = mix(four[:-8] * np.uint64(5) + four[4:-4] * np.uint64(3) + four[8:])
    least, at = runs[begin], begin.copy()
    for step in range(1, SHORTEST - RUN + 1):
        smaller = runs[begin + step] < least
        least = np.where(smaller, runs[begin + step], least)
        at[smaller] = begin[smaller] + step
    at = np.unique(at)
    return at, runs[at]


def _entries(documents: DataFrame) -> DataFrame:
    count = buckets.slice_count(documents)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                start, runs = seeds(found)
                text = np.searchsorted(found.first, start, side="right") - 1
                record = np.zeros(len(start), SEED)
                record["doc_id"] = part.column("doc_id").to_numpy()[text]
                record["start"] = start - found.first[text]
                for side, at in (("before", start - SHINGLE), ("after", start + RUN)):
                    inside = (at >= found.first[text]) & (at + SHINGLE <= found.first[text + 1])
                    near = sum((found.hashes[at[inside] + k] * np.uint64(2 * k + 3) for k in range(SHINGLE)), np.uint64(0))
                    record[side][inside] = mix(near) % np.uint64(255) + np.uint64(1)
                yield runs, record

    return documents.mapInArrow(lambda batches: buckets.packed(parts(batches), count), "slice int, block binary")


def _earlier(records: np.ndarray, first: np.ndarray, _: int) -> pa.Table:
    """Each run with earlier copies: the first, and those that may share more of the text around.

    These are the first with the same words before it, the first with the same words after it and, where the
    very first has others on either side, the last one before this.
    """
    bucket = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort([records["start"], records["doc_id"], bucket])
    records, every = records[order], np.arange(len(records))
    start = first[bucket]
    same = (records["before"] == records["before"][start]) & (records["after"] == records["after"][start])
    sources = [start, np.where(same, start, np.maximum(every - 1, start))]
    for side in ("before", "after"):
        alike = np.lexsort([every, records[side], bucket])
        new = np.flatnonzero(np.diff(bucket[alike], prepend=-1).astype(bool) | np.diff(records[side][alike].astype(int), prepend=-1).astype(bool))
        source = np.zeros_like(every)
        source[alike] = np.repeat(alike[new], np.diff(np.append(new, len(every))))
        sources.append(np.where(records[side] > 0, source, start))
    pairs = np.unique(np.tile(every, len(sources)) * max(1, len(every)) + np.concatenate(sources))
    here, there = (records[at] for at in np.divmod(pairs, max(1, len(every))))
    new = (here["doc_id"] != there["doc_id"]) | (here["start"] != there["start"])
    return pa.table({"doc_id": here["doc_id"][new], "source": there["doc_id"][new],
                     "here": here["start"][new].astype("i4"), "there": there["start"][new].astype("i4")})


def _word_hashes(documents: DataFrame) -> DataFrame:
    """doc_id, words: a hash of each word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists(found.hashes.astype(np.uint32).view(np.int32), found.first, pa.int32())], ["doc_id", "words"])

    return documents.mapInArrow(find, "doc_id long, words array<int>")


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many words both begin with."""
    size, at, step = min(len(a), len(b)), 0, 64
    while at < size:
        end = min(size, at + step)
        other = a[at:end] != b[at:end]
        if other.any():
            return at + int(other.argmax())
        at, step = end, 2 * step
    return size


def _resume(a: np.ndarray, b: np.ndarray) -> tuple[int, int] | None:
    """The nearest places, after ``CHANGED`` words at most, from where both have five words in common."""
    a, b = a[:CHANGED + SHINGLE], b[:CHANGED + SHINGLE]
    if min(len(a), len(b)) < SHINGLE:
        return None
    view = np.lib.stride_tricks.sliding_window_view
    i, j = np.nonzero((view(a, SHINGLE)[:, None] == view(b, SHINGLE)).all(axis=2))
    best = np.argmin(i + j) if len(i) else None
    return None if best is None else (int(i[best]), int(j[best]))


def shared_passage(mine: np.ndarray, theirs: np.ndarray, here: int, there: int, same: bool) -> tuple[int, int, int] | None:
    """Where the passage around a common run begins and ends in ``mine``, and where it begins in ``theirs``.

    ``same``: both are one text, whose passages are compared with earlier places only.
    """
    sides = [(mine[here:], theirs[there:]), (mine[:here][::-1], theirs[:there][::-1])]
    reach = [[size, size] for size in (_alike(*side) for side in sides)]
    if reach[0][0] < RUN:
        return None
    common, apart = reach[0][0] + reach[1][0] - SHINGLE + 1, 0
    going = [0, 1]
    while going:
        for side in list(going):
            (a, b), (x, y) = sides[side], reach[side]
            step = _resume(a[x:], b[y:])
            if step:
                x, y = x + step[0], y + step[1]
                size = _alike(a[x:], b[y:])
                now, other = common + size - SHINGLE + 1, apart + sum(step) + 2 * (SHINGLE - 1)
                shift = here - there + (x - y if side == 0 else y - x)
                if now >= SIMILAR * (now + other) and not (same and shift <= 0):
                    common, apart, reach[side] = now, other, [x + size, y + size]
                    going = [0, 1]
                    continue
            going = [s for s in going if s != side]
    return here - reach[1][0], here + reach[0][0], there - reach[1][1]


def _extend(matches: DataFrame) -> DataFrame:
    """The passages around all matches: doc_id, start, stop, source (doc_id, start)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch.column(name) for name in ("words", "earlier")]
            ids = zip(batch.column("doc_id").to_pylist(), batch.column("source").to_pylist(), batch.column("starts").to_pylist())
            for k, (doc_id, source, starts) in enumerate(ids):
                mine, theirs = (column[k].values.to_numpy() for column in columns)
                found: list[tuple[int, int, int]] = []
                reached = [0, 0]
                for start in sorted(starts, key=lambda s: (s["here"], s["there"])):
                    if reached[0] <= start["here"] and start["here"] + RUN <= reached[1]:
                        continue
                    passage = shared_passage(mine, theirs, start["here"], start["there"], doc_id == source)
                    if passage:
                        found.append(passage)
                        reached = max(reached, list(passage[:2]), key=lambda r: r[1])
                rows += [(doc_id, a, b, source, c) for a, b, c in set(found)]
            names = ["doc_id", "start", "stop", "source_id", "source_start"]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names)

    return matches.mapInArrow(find, "doc_id long, start int, stop int, source_id long, source_start int")


def _open(matches: DataFrame, whole: DataFrame) -> DataFrame:
    """The matches without runs that only tell what ``whole``, the repeated paragraphs, says already.

    Of paragraphs in a row, those are the runs from which no ``SHORTEST`` words reach beyond the first or the last one.
    """
    spans = F.expr("""aggregate(array_sort(collect_set(struct(start, stop))), cast(array() as array<struct<start: int, stop: int>>), (runs, p) ->
        if(try_element_at(runs, -1).stop >= p.start,
           concat(slice(runs, 1, size(runs) - 1), array(named_struct('start', element_at(runs, -1).start, 'stop', p.stop))),
           concat(runs, array(p))))""")
    known = whole.groupBy(F.col("doc_id").alias("__id")).agg(spans.alias("spans"))
    told = f"exists(spans, p -> s.here >= p.start + {SHORTEST - RUN} and s.here <= p.stop - {SHORTEST})"
    left = F.expr(f"if(spans is null, starts, filter(starts, s -> not {told}))")
    return matches.join(known, F.col("doc_id") == F.col("__id"), "left").select("doc_id", "source", left.alias("starts")).where("size(starts) > 0")


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages that an earlier document or place has too.

    doc_id, start, size: the passage, in words (runs of non-space characters); source_id,
    source_start: the earliest copy of its beginning; source_ids: the documents with copies of
    its parts.  Copies may have some words changed.  Each common run is extended along its first copy, along
    the first ones with the same five words before or after it, and at the ends of a match along the latest one.
    Repeats of fewer than ``SHORTEST`` words are left alone.  Null ids and texts have no passages;
    rows of one id count as one document.
    """
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    whole = stored(repeated_paragraphs(documents))
    met = buckets.meet(_entries(documents), SEED, _earlier, "doc_id long, source long, here int, there int")
    matches = stored(_open(met.groupBy("doc_id", "source").agg(F.collect_set(F.struct("here", "there")).alias("starts")), whole))
    wanted = stored(matches.select(F.explode(F.array("doc_id", "source")).alias("doc_id")).distinct())
    content = _word_hashes(documents.join(hinted(wanted), "doc_id", "left_semi")).dropDuplicates(["doc_id"])
    both = (matches.join(content.select(F.col("doc_id").alias("source"), F.col("words").alias("earlier")), "source")
            .join(content, "doc_id").select("doc_id", "source", "starts", "words", "earlier"))
    # Passages that overlap or touch make one.
    inside = F.expr("""aggregate(parts, cast(array() as array<struct<start: int, stop: int, source: struct<id: long, start: int>, sources: array<long>>>),
        (runs, p) -> if(size(runs) > 0 and element_at(runs, -1).stop >= p.start,
            concat(slice(runs, 1, size(runs) - 1), array(named_struct('start', element_at(runs, -1).start, 'stop', greatest(element_at(runs, -1).stop, p.stop),
                'source', element_at(runs, -1).source, 'sources', array_union(element_at(runs, -1).sources, array(p.source.id))))),
            concat(runs, array(named_struct('start', p.start, 'stop', p.stop, 'source', p.source, 'sources', array(p.source.id))))))""")
    source = F.struct(F.col("source_id").alias("id"), F.col("source_start").alias("start")).alias("source")
    found = stored(_extend(both)).union(whole)
    return (found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", source, "stop"))).alias("parts"))
            .select("doc_id", F.explode(inside).alias("run"))
            .selectExpr("doc_id", "run.start", "run.stop - run.start as size", "run.source.id as source_id",
                        "run.source.start as source_start", "run.sources as source_ids")
            .where(F.col("size") >= SHORTEST))


def delete_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """``documents`` with the passages (doc_id, start, size in words) deleted from text; other columns stay."""
    cuts = passages.groupBy(F.col("doc_id").alias("__cut_id")).agg(F.collect_list(F.struct("start", "size")).alias("__cuts"))

    @F.arrow_udf("string")
    def without(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            found = []
            for text, cut in zip(texts, spans.to_pylist()):
                if not cut or not text.is_valid:
                    found.append(text.as_py())
                    continue
                one = pa.array([text.as_py()])
                data, at = raw(one)[0].tobytes(), words(one)
                end, parts = 0, []
                for span in sorted(cut, key=lambda c: c["start"]):
                    parts.append(data[end:at.starts[span["start"]]])
                    end = at.ends[span["start"] + span["size"] - 1]
                found.append(b"".join([*parts, data[end:]]).decode())
            yield pa.array(found, pa.string())

    joined = documents.join(cuts, documents["doc_id"] == F.col("__cut_id"), "left")
    return joined.select(*(without("text", "__cuts").alias(c) if c == "text" else F.col(c) for c in documents.columns))
