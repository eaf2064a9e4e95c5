"""Find all documents whose sets of word shingles are similar, without missing a pair.

The space of shingle hashes is cut into more segments than two similar sets can
differ in, so they agree on one segment at least (the pigeonhole principle).  Sets
are looked up by their segments' contents; sets of other sizes use other cuts.  In
small sets, segments may also differ by one shingle: they are looked up with each
shingle left out as well.  A set asks only for its cheapest segments, those that
few others share, as long as they are enough for the principle to hold.  Where
that still brings together many sets of different groups, those are looked up once
more by the finest segments, of one shingle each, again the rarest first.  Whatever
is found this way is compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm import buckets
from wardlens.llm.components import components
from wardlens.llm.storage import hinted, stored
from wardlens.llm.textbytes import lists, mix, shingles, slices, words

SIMILAR = 75  # percent: shared shingles of all shingles of two documents
SMALL = 64  # sets below this size also look up segments that differ by one shingle
ENTRY = np.dtype([("key", "<u4"), ("owner", "<i8")])


def sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, first = shingles(words(texts))
    for a, b in zip(first[:-1], first[1:]):
        found = np.sort(hashes[a:b])
        yield found[np.diff(found, prepend=~found[:1]) != 0] if b > a else found


def owner(shingle_set: np.ndarray) -> int:
    """A signed, even number that stands for a set; equal sets have equal ones."""
    total = mix(shingle_set + np.uint64(len(shingle_set))).sum(dtype=np.uint64)
    return int((mix(total + np.arange(1, dtype=np.uint64))[0] & ~np.uint64(1)).astype(np.int64))


def segments(shingle_set: np.ndarray, cut: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the set's non-empty segments, and of those with one shingle left out, in one cut.

    Cut c serves sets of fewer than 2**c shingles and has segments for all their possible
    differences, with some to spare for empty ones.
    """
    count = int(0.32 * 2**cut) + 16
    place = ((shingle_set >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(place.astype(np.int64), prepend=-1))
    parts = mix(shingle_set)
    sums = np.add.reduceat(parts, first)
    salt = place * np.uint64(64) + np.uint64(cut)
    full = mix(sums ^ mix(salt[first]))
    if 2**cut > SMALL:
        return full, full[:0]
    size = np.diff(np.append(first, len(parts)))
    return full, mix((np.repeat(sums, size) - parts) ^ mix(salt))[np.repeat(size > 1, size)]


def cuts(shingle_set: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """Segment keys of a set in each cut that it needs, and whether the set may ask for them."""
    own = len(shingle_set).bit_length()
    for cut in (own, own + 1)[:1 + (4 * len(shingle_set) >= 3 * 2**own)]:
        for keys in segments(shingle_set, cut):
            yield keys, cut == own


def single(shingle_set: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """The finest cut: a segment for each shingle."""
    yield shingle_set, True


def _entries(documents: DataFrame, keys_of: Callable[[np.ndarray], Iterator[tuple[np.ndarray, bool]]]) -> DataFrame:
    """All segment keys of all sets.  The owner's lowest bit tells that the set may ask for this segment."""
    count = buckets.slice_count(documents)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen = set()
        for batch in batches:
            for part in slices(batch, "text"):
                keys, owners, asks = [], [], []
                for found in sets(part.column("text")):
                    if not len(found) or (who := owner(found)) in seen:
                        continue
                    seen.add(who)
                    for key, ask in keys_of(found):
                        keys.append(key)
                        owners.append(who)
                        asks.append(ask)
                if keys:
                    size = [len(key) for key in keys]
                    records = np.zeros(sum(size), ENTRY)
                    records["owner"] = np.repeat(np.array(owners, np.int64) | np.array(asks, np.int64), size)
                    yield np.concatenate(keys), records

    return documents.select("text").mapInArrow(lambda batches: buckets.packed(parts(batches), count), "slice int, block binary")


def _meet(documents: DataFrame, keys_of: Callable[[np.ndarray], Iterator[tuple[np.ndarray, bool]]]) -> DataFrame:
    return stored(buckets.meet(_entries(documents, keys_of), ENTRY, _shared, "bucket long, owner long, asks boolean, cost long"))


def _shared(records: np.ndarray, first: np.ndarray, place: int) -> pa.Table:
    """Segments that several sets have and one of them asks for: bucket, owner, asks, cost (how many have it)."""
    bucket = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.unique(np.stack([bucket, records["owner"]], axis=1), axis=0) if len(records) else np.zeros((0, 2), np.int64)
    bucket, asks, who = pairs[:, 0], pairs[:, 1] & 1, pairs[:, 1] & ~1
    new = np.append(True, (np.diff(bucket) != 0) | (np.diff(who) != 0))[:len(who)]
    cost, asked = np.bincount(bucket, new, len(first) - 1), np.bincount(bucket, asks, len(first) - 1)
    keep = (cost[bucket] > 1) & (asked[bucket] > 0)
    bucket = bucket[keep]
    names = (np.int64(place) << 32) + records["key"][first[bucket]].astype(np.int64)
    return pa.table({"bucket": names, "owner": who[keep], "asks": asks[keep] == 1, "cost": cost[bucket].astype(np.int64)})


def shingle_sets(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, n_segments (in the set's own cut), owner (null: no shingles)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [(len(s), len(segments(s, len(s).bit_length())[0]), owner(s)) if len(s) else (0, 0, None)
                        for s in sets(part.column("text"))]
                size, count, who = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (size, count, who))],
                                                 ["doc_id", "n_shingles", "n_segments", "owner"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, n_shingles long, n_segments long, owner long")


def _contents(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """owner, shingles array<long> of the documents in ``ids`` (doc_id)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [s for s in sets(part.column("text")) if len(s)]
                flat = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([owner(s) for s in found], pa.int64()),
                                                  lists(flat, np.cumsum([0, *map(len, found)]), pa.int64())], ["owner", "shingles"])

    return documents.select("doc_id", "text").join(hinted(ids), "doc_id", "left_semi").select("text").mapInArrow(find, "owner long, shingles array<long>")


def _similar(pairs: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar indeed."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("owner")).distinct()
    content = stored(_contents(documents, classes.join(wanted, "owner").select("doc_id")))
    both = (pairs.join(content.select(F.col("owner").alias("a"), F.col("shingles").alias("x")), "a")
            .join(content.select(F.col("owner").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", F.size("x").alias("nx"), F.size("y").alias("ny"), F.size(F.array_intersect("x", "y")).alias("common")))
    return both.where(f"100 * common >= {SIMILAR} * (nx + ny - common)").select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """Groups of similar documents: doc_id, n_shingles, component_id.

    Words are lower-cased (A-Z).  A document's set holds its distinct runs of five words; with
    fewer words, all of them as one.  Two documents are linked when they share 75 percent of
    the shingles that either has; component_id is the smallest doc_id that links lead to.
    A null or wordless text is linked with nothing.  Equal sets are compared once, whatever
    their number.  Repeated rows each give a row; null ids belong to no group (null component_id
    unless the text has a group).  Sets stand for themselves by 64-bit hashes.
    """
    found = stored(shingle_sets(documents))
    classes = stored(found.where("owner is not null and doc_id is not null").groupBy("owner")
                     .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("n_segments").alias("n_segments")))
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    shared = _meet(documents, cuts)
    # A set differs from a similar one that isn't larger in at most 2n/7 shingles.  Segments that
    # no one else has use up that number; the cheapest others are asked for until it is covered.
    mine = stored(shared.where("asks").groupBy("owner")
                  .agg(F.sort_array(F.collect_list(F.struct("cost", "bucket"))).alias("mine"), F.sum("cost").alias("common"))
                  .join(classes.select("owner", "n", "n_segments"), "owner")
                  .withColumn("needed", F.expr(f"if(n < {SMALL}, size(mine), int(n * 2 div 7 + 1 - n_segments + size(mine)))"))
                  .where("needed > 0").select(F.col("owner").alias("a"), "n", (F.col("common") / F.col("n_segments")).alias("common"),
                                              F.slice("mine.bucket", F.lit(1), F.col("needed")).alias("asks")))
    # First each set is compared with the one that has most in common with others, often the text that
    # all copies were made from; that joins most groups.
    centre = F.struct("common", F.col("owner").alias("hub"))
    hubs = (shared.select("bucket", "owner").join(hinted(mine.select(F.col("a").alias("owner"), "common")), "owner")
            .groupBy("bucket").agg(F.max(centre).alias("centre")).select("bucket", "centre.hub"))
    first = stored(mine.select("a", F.explode("asks").alias("bucket")).join(hubs, "bucket").groupBy("a").agg(F.mode("hub").alias("hub"))
                   .select(F.least("a", "hub").alias("a"), F.greatest("a", "hub").alias("b")).where("a <> b").distinct())
    links = stored(_similar(first, documents, classes))
    joined = stored(components(links))
    labels = hinted(joined.select(F.col("node").alias("owner"), "component"))

    def group(who: str) -> Column:
        return F.coalesce(F.col("component"), F.col(who))

    # Then sets of different groups that meet in a segment are looked up by their single shingles.
    members = shared.select("bucket", "owner").join(labels, "owner", "left").select("bucket", "owner", group("owner").alias("group"))
    mixed = hinted(stored(members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                          .where("low <> high").select("bucket")
                          .join(mine.select(F.explode("asks").alias("bucket")).distinct(), "bucket", "left_semi")))
    near = stored(members.join(mixed, "bucket", "left_semi").select("owner", "group").distinct().join(classes, "owner")
                  .select("owner", "group", "n", "doc_id"))
    fine = _meet(documents.join(hinted(near.select("doc_id")), "doc_id", "left_semi"), single)
    # Similar sets of n and m shingles share 3(n + m)/7.  So the rarest one that they share has at most
    # (4n - 3m)/7 rarer ones before it in the first set: a shingle is asked for only among sets that small.
    # One set of each pair asks, the one whose rarest shingles fewer others have.
    asking = stored(fine.groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("cost", "bucket"))).alias("ask")).join(near, "owner")
                    .withColumn("alone", F.expr("n - size(ask)"))
                    .withColumn("effort", F.struct(F.expr("aggregate(slice(ask, 1, greatest(0, int(n div 7 + 1 - alone))), 0L, (sum, x) -> sum + x.cost)"), "owner"))
                    .select("owner", "group", "n", "effort", "alone", F.slice("ask.bucket", F.lit(1), F.expr("greatest(0, int(n div 4 + 1 - alone))")).alias("ask")))
    rare = (asking.select(F.col("owner").alias("a"), F.col("group").alias("ga"), "n", F.col("effort").alias("ea"), "alone", F.posexplode("ask").alias("place", "bucket"))
            .withColumn("most", F.expr("(4 * n - 7 * (alone + place)) div 3")).drop("alone", "place"))
    asked = fine.select("bucket", "owner").join(asking.selectExpr("owner", "owner as b", "group as gb", "n as m", "effort as eb"), "owner").drop("owner")
    rest = (rare.join(asked, "bucket").where(f"ga <> gb and ea < eb and m <= most and 100 * least(n, m) >= {SIMILAR} * greatest(n, m)")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(first, ["a", "b"], "left_anti"))
    groups = components(links.union(_similar(stored(rest), documents, classes)))
    named = classes.join(groups.withColumnRenamed("node", "owner"), "owner", "left").select("owner", "doc_id", group("owner").alias("component"))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = named.join(smallest, "component").select("owner", "component_id")
    return (found.join(ids, "owner", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
