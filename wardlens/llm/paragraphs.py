"""Find paragraphs that are nearly the same, by MinHash bands.

A paragraph is a line of ``SHORTEST`` words or more, its content the set of its runs of five
words.  The smallest hashes of a set under several hash functions tell how similar it is to
others: two sets agree on each with a probability equal to their similarity.  They are
grouped into bands of ``ROWS``; contents that agree on a whole band are candidates.
Each is first compared with a few that are likely to be near, which joins most clusters.
Then candidates of different clusters are looked up by their rarest runs, which finds every
similar pair, however many share a band, or if they share none.  Similar ones are clustered by
connected components.
Equal paragraphs are brought together first, so however often one is copied, it is compared
once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm import buckets
from wardlens.llm.components import components
from wardlens.llm.storage import hinted, stored
from wardlens.llm.textbytes import Words, lists, mix, raw, shingles, slices, words

SHORTEST = 16  # words; shorter repeats are common phrases, which stay
SIMILAR = 0.75  # shared runs of five words, of all that either of two paragraphs has
BANDS = 6
ROWS = 3  # of two contents with just that similarity, 96 % agree on a band
SLOTS = 1 << 18  # runs are counted by this many remainders of their hashes, to tell common ones
SKETCH = 4  # numbers of 64 bits that tell most sets apart without their shingles
MET = 4  # runs; contents with fewer in common, of those looked up, aren't similar
#: A run to look up: whose it is, and how many of them similar contents have in common.
ENTRY = np.dtype([("key", "<u4"), ("content", "<i8"), ("needed", "u1")])
FUNCTIONS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _paragraphs(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all long paragraphs, each as a text of its own; which text each lies in, and its first word there."""
    found = words(texts)
    breaks = np.concatenate([[0], np.cumsum(raw(texts)[0] == 0x0A)])[found.starts]
    text = np.repeat(np.arange(len(texts)), np.diff(found.first))
    first = np.flatnonzero(np.diff(breaks, prepend=-1).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    size = np.diff(np.append(first, len(text)))
    long = size >= SHORTEST
    inside = np.repeat(long, size)
    first, size = first[long], size[long]
    own = Words(found.hashes[inside], found.starts[inside], found.ends[inside], np.concatenate([[0], np.cumsum(size)]))
    return own, text[first], first - found.first[text[first]]


def _content(own: Words) -> np.ndarray:
    """A hash of each paragraph's words in their order."""
    place = np.arange(len(own.hashes)) - np.repeat(own.first[:-1], np.diff(own.first))
    return np.add.reduceat(mix(own.hashes + place.astype(np.uint64)), own.first[:-1]).view(np.int64)


def _sorted_runs(own: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct runs of five words of each chosen paragraph, and how many each has."""
    found, first = shingles(own)
    size = np.diff(first)
    keep, owner = np.repeat(chosen, size), np.repeat(np.cumsum(chosen) - 1, size)
    found, owner = found[keep], owner[keep]
    order = np.lexsort([found, owner])
    found, owner = found[order], owner[order]
    new = (np.diff(owner, prepend=-1) != 0) | (np.diff(found, prepend=found[:1]) != 0)
    return found[new], np.bincount(owner[new], minlength=np.count_nonzero(chosen))


def bands(own: Words) -> np.ndarray:
    """Of each paragraph, a hash per band."""
    sets, first = shingles(own)
    keys = np.zeros((len(first) - 1, BANDS), np.uint64)
    for number, function in enumerate(FUNCTIONS):
        keys[:, number // ROWS] = mix(keys[:, number // ROWS] + np.minimum.reduceat(sets * function, first[:-1]))
    return keys.view(np.int64)


def _marks(documents: DataFrame) -> DataFrame:
    """Every long paragraph: doc_id, start, size (in words), content, bands."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own, text, start = _paragraphs(part.column("text"))
                if len(start):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(np.diff(own.first).astype(np.int32)),
                         pa.array(_content(own)), lists(bands(own).ravel(), np.arange(len(start) + 1) * BANDS, pa.int64())],
                        ["doc_id", "start", "size", "content", "bands"])

    return documents.mapInArrow(find, "doc_id long, start int, size int, content long, bands array<long>")


def _sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """content, shingles (hashes of its runs of five words) of the paragraphs ``wanted``: doc_id, start, content."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                own, text, start = _paragraphs(part.column("text"))
                starts = part.column("starts")
                asked = (np.repeat(np.arange(len(starts)), starts.value_lengths().to_numpy()) << 32) + starts.flatten().to_numpy()
                chosen = np.isin((text << 32) + start, asked)
                if chosen.any():
                    found, size = _sorted_runs(own, chosen)
                    yield pa.RecordBatch.from_arrays([pa.array(_content(own)[chosen]), lists(found.view(np.int64), np.cumsum([0, *size]), pa.int64())],
                                                     ["content", "shingles"])

    own = wanted.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
    return (documents.join(hinted(stored(own)), "doc_id").select("text", "starts")
            .mapInArrow(find, "content long, shingles array<long>").dropDuplicates(["content"]))


def _meeting(documents: DataFrame) -> DataFrame:
    """content of every paragraph that has enough runs in common with others to be similar to one.

    Similar sets share three quarters of either.  So of the runs that they share, the first ones in order of their
    hashes are in the first quarter of both, or as many places behind it.
    """
    count = buckets.slice_count(documents)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in slices(batch, "text"):
                own, _, start = _paragraphs(part.column("text"))
                if not len(start):
                    continue
                content = _content(own)
                once = np.zeros(len(content), bool)
                once[np.unique(content, return_index=True)[1]] = True
                found, size = _sorted_runs(own, once)
                place = np.arange(len(found)) - np.repeat(np.cumsum(size) - size, size)
                early = place < np.repeat(size // 4 + MET, size)
                records = np.zeros(np.count_nonzero(early), ENTRY)
                records["content"] = np.repeat(content[once], size)[early]
                records["needed"] = np.repeat(np.minimum(MET, np.ceil(SIMILAR * size)), size)[early]
                yield found[early], records

    def shared(records: np.ndarray, first: np.ndarray, _: int) -> pa.Table:
        bucket = np.repeat(np.arange(len(first) - 1), np.diff(first))
        order = np.lexsort([records["content"], bucket])
        records = records[order]
        new = (np.diff(bucket, prepend=-1) != 0) | (np.diff(records["content"], prepend=records["content"][:1]) != 0)
        several = np.bincount(bucket, new, len(first) - 1) > 1
        met = records[new & several[bucket]]
        return pa.table({"content": met["content"], "needed": met["needed"].astype("i4")})

    packed = documents.select("text").mapInArrow(lambda batches: buckets.packed(parts(batches), count), "slice int, block binary")
    return (buckets.meet(packed, ENTRY, shared, "content long, needed int").groupBy("content")
            .agg(F.count("*").alias("met"), F.max("needed").alias("needed")).where("met >= needed").select("content"))


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a, b of contents that are similar indeed."""
    both = (pairs.join(sets.select(F.col("content").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("content").alias("b"), F.col("shingles").alias("y")), "b"))
    common = F.size(F.array_intersect("x", "y"))
    return both.where(common >= SIMILAR * (F.size("x") + F.size("y") - common)).select("a", "b")


def sketches(shingle: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``SKETCH`` numbers for each set of shingles; each of their bits tells if an odd number of its share of hashes is in the set.

    A shingle that only one of two sets has changes one bit, so two sets differ in as many shingles as bits, or more.
    """
    place = shingle.view(np.uint64) >> np.uint64(64 - 6 - SKETCH.bit_length() + 1)
    bits = np.zeros((len(shingle), SKETCH), np.uint64)
    bits[np.arange(len(shingle)), place >> np.uint64(6)] = np.uint64(1) << (place & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, np.cumsum(size) - size).view(np.int64) if len(size) else bits.view(np.int64)


def _rarest(sets: DataFrame) -> DataFrame:
    """The rarest quarter of each set's shingles, and one more: content, size (of the set), common, sketch, place (0: the rarest), shingle.

    common: how much the whole set has in common with others; most in the text that copies were made from.

    Similar sets share three quarters of either, so the rarest one that they share is in both quarters.
    """
    slots = sets.select(F.explode("shingles").alias("shingle")).groupBy(F.expr(f"shingle & {SLOTS - 1}").alias("slot")).count().toPandas()
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"]] = slots["count"]
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle = batch.column("shingles").flatten().to_numpy()
            size = batch.column("shingles").value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(size)), size)
            often = shared.value[shingle & (SLOTS - 1)]
            order = np.lexsort([shingle, often, owner])
            common = np.bincount(owner, np.log(often), len(size)) / np.maximum(size, 1)
            place = np.arange(len(order)) - np.repeat(np.cumsum(size) - size, size)
            rare = place <= size[owner] // 4
            of = pa.array(owner[rare])
            sketch = lists(sketches(shingle, size).ravel(), np.arange(len(size) + 1) * SKETCH, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("content").take(of), pa.array(size[owner[rare]].astype(np.int32)), pa.array(common[owner[rare]]), sketch.take(of),
                 pa.array(place[rare].astype(np.int32)), pa.array(shingle[order[rare]])], ["content", "size", "common", "sketch", "place", "shingle"])

    return sets.select("content", "shingles").mapInArrow(find, "content long, size int, common double, sketch array<long>, place int, shingle long")


def _grouped(rare: DataFrame, links: DataFrame) -> DataFrame:
    """The rarest shingles with the group that ``links`` put their content in: content, size, sketch, place, shingle, group."""
    return stored(rare.join(hinted(components(links)), F.col("content") == F.col("node"), "left")
                  .select("content", "size", "sketch", "place", "shingle", F.coalesce("component", "content").alias("group")))


def _one_each(known: DataFrame) -> DataFrame:
    """Pairs a, b: each content with one of those that have a rare shingle of it, any one, if that is in another group.

    A content that is similar to some of a large group soon meets one of them, and needn't be compared with all.
    """
    any_one = F.max(F.struct(F.xxhash64("content", "shingle").alias("order"), "content", "size", "group"))
    return (known.alias("x").join(known.groupBy("shingle").agg(any_one.alias("y")), "shingle")
            .where(f"x.group <> y.group and least(x.size, y.size) >= {SIMILAR} * greatest(x.size, y.size)")
            .select(F.least("x.content", "y.content").alias("a"), F.greatest("x.content", "y.content").alias("b")).distinct())


def _left_apart(known: DataFrame) -> DataFrame:
    """Pairs a, b of contents in different groups that can be similar: by a rare shingle of both, their sizes and their sketches."""
    mixed = (known.groupBy("shingle").agg(F.mode("group").alias("most"), F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("shingle", "most"))
    shared = known.join(hinted(stored(mixed)), "shingle")
    # Of two groups, one isn't the largest that has the shingle; its members ask.
    # Similar sets of n and m shingles share 3(n + m)/7, none of them rarer than the rarest that they share,
    # and differ in (n + m)/7 at most.
    apart = " + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(SKETCH))
    return (shared.where("group <> most").alias("x").join(shared.alias("y"), "shingle")
            .where("x.group <> y.group and (y.group = x.most or x.group < y.group)")
            .where("7 * least(x.size - x.place, y.size - y.place) >= 3 * (x.size + y.size)")
            .where(f"7 * ({apart}) <= x.size + y.size")
            .select(F.least("x.content", "y.content").alias("a"), F.greatest("x.content", "y.content").alias("b")).distinct())


def similar_contents(documents: DataFrame, contents: DataFrame) -> DataFrame:
    """Links a, b between similar contents; they connect all similar ones.

    In each band, a content is compared with the first of those that share it, and with the one
    before it in order of the next band, which is likely to be its nearest; then with the one that
    has most in common with others, of those that share its rarest shingles, and with any one of another group for
    each of these.  What these links leave in different groups is compared wherever it can be similar, with or
    without a common band.
    """
    entry = contents.select("content", F.posexplode("bands").alias("band", "key"), "bands").select(
        "content", F.xxhash64("band", "key").alias("key"), F.hash(F.element_at("bands", (F.col("band") + 1) % BANDS + 1)).alias("next"))
    together = Window.partitionBy("key").orderBy("next", "content")
    others = F.array(F.first("content").over(together), F.lag("content").over(together))
    pairs = stored(entry.select(F.col("content").alias("a"), others.alias("others")).select("a", F.explode("others").alias("b"))
                   .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    sets = stored(_sets(documents, contents.join(hinted(stored(_meeting(documents))), "content", "left_semi").select("first.*")))
    rare = stored(_rarest(sets))
    hubs = rare.groupBy("shingle").agg(F.max(F.struct("common", F.col("content").alias("hub"))).alias("centre")).select("shingle", "centre.hub")
    near = (rare.join(hubs, "shingle").where("content <> hub").groupBy("content").agg(F.mode("hub").alias("hub"))
            .select(F.least("content", "hub").alias("a"), F.greatest("content", "hub").alias("b")))
    links = stored(_similar(pairs.union(near).distinct(), sets))
    links = stored(links.union(_similar(_one_each(_grouped(rare, links)), sets)))
    return links.union(_similar(stored(_left_apart(_grouped(rare, links))), sets))


def repeated_paragraphs(documents: DataFrame) -> DataFrame:
    """All paragraphs but the first of each cluster: doc_id, start, stop (in words), source_id, source_start (the first one).

    ``documents`` has doc_id and text without nulls.  Rows of one id count as one document.
    """
    marks = stored(_marks(documents))
    place = F.struct("doc_id", "start")
    contents = stored(marks.groupBy("content").agg(F.any_value("bands").alias("bands"), F.min(place).alias("first")))
    cluster = components(similar_contents(documents, contents))
    known = marks.join(hinted(stored(cluster)), F.col("content") == F.col("node"), "left").select(
        "doc_id", "start", "size", F.coalesce("component", "content").alias("cluster"))
    first = known.groupBy("cluster").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    return (known.join(first, "cluster").where(place != F.col("first"))
            .select("doc_id", "start", (F.col("start") + F.col("size")).alias("stop"), F.col("first.doc_id").alias("source_id"),
                    F.col("first.start").alias("source_start")))
