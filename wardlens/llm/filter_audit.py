"""How filters overlap: what each removes, finds removed already, or alone would catch, in every order.

Each document gets one bit per filter that it fails.  Filters on the text alone are
expressions; the filter for copies is a semi-join of the documents with themselves.
Counting documents by their bits once is enough to replay the filters in any order.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import hinted, stored

COPIES_PER_TASK = 256  # more copies of one text than this are compared in several tasks
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def text_failures(text: Column) -> Column:
    """One bit for each of A: under 50 words; B: under 65 % different words; C: over 5 % capitals; D: markup characters."""
    found = words(text)
    count, different = F.size(found), F.size(F.array_distinct(found))
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    failed = (count < 50, F.lit(100) * different < F.lit(65) * count, F.lit(100) * capitals > F.lit(5) * F.length(text), F.rlike(text, F.lit("[#$%&*|]")))
    bits = F.lit(0)
    for place, fails in enumerate(failed):
        bits = bits + fails.cast("int") * (1 << place)
    return bits


def later_copies(documents: DataFrame) -> DataFrame:
    """doc_id of each document whose text one with a smaller doc_id has too, a null text being an empty one."""
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    shared = stored(texts.groupBy("hash").agg(F.ceil(F.count("*") / COPIES_PER_TASK).alias("tasks"), F.count("*").alias("copies"))
                    .where("copies > 1").drop("copies"))
    texts = texts.join(hinted(shared), "hash")
    first = (texts.groupBy("hash", "text", "tasks").agg(F.min("doc_id").alias("first"))
             .select("hash", "text", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task")))
    texts = texts.withColumn("task", F.pmod(F.xxhash64("doc_id"), "tasks"))
    same = (texts["hash"] == first["hash"]) & (texts["task"] == first["task"]) & (texts["text"] == first["text"])
    return texts.join(first, same & (first["first"] < texts["doc_id"]), "left_semi").select("doc_id")


def failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: doc_id, part (its source, or an empty string), failed (one bit per filter), good, toxic (labels; false if unknown).

    Null texts count as empty.  Rows without an id are left out; rows of one id are one document,
    which fails what any of them fails.
    """
    text = F.coalesce("text", F.lit(""))
    none = F.lit(False)
    found = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_failures(text).alias("failed"), none.alias("good"), none.alias("toxic"))
    copies = later_copies(documents).select("doc_id", F.lit(None).cast("string"), F.lit(COPY), none, none)
    labelled = labels.select("doc_id", F.lit(None).cast("string"), F.lit(0), *(F.coalesce(F.col(c) == 1, none) for c in ("quality", "toxic")))
    return (found.union(copies).union(labelled).where("doc_id is not null").groupBy("doc_id")
            .agg(F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.bool_or("good").alias("good"), F.bool_or("toxic").alias("toxic"))
            .where("part is not null"))


def _steps(filters: Sequence[str]) -> str:
    """As JSON: each filter (own, a bit) after each set of earlier ones (before, bits), with the orders and steps in which that happens."""
    found: dict[tuple[int, int], list] = {}
    for order in permutations(range(len(filters))):
        before = 0
        for step, place in enumerate(order, 1):
            found.setdefault((1 << place, before), []).append({"filter_order": "".join(filters[i] for i in order), "step": step})
            before |= 1 << place
    return json.dumps([{"own": own, "before": before, "orders": orders} for (own, before), orders in found.items()])


def interactions(failed: DataFrame, filters: Sequence[str] = FILTERS) -> DataFrame:
    """For each part, order of the filters and step in it, counts of documents.

    Takes the rows of ``failures``.  kept: left after this step; removed: by it; redundant: fail
    its filter, but are gone already; unique_fails: fail its filter only; good_lost and toxic_lost:
    removed by it and labelled so; shapley: removed by its filter, summed over all orders.  A part
    without documents has no rows.
    """
    orders = factorial(len(filters))
    steps = F.from_json(F.lit(_steps(filters)), "array<struct<own: int, before: int, orders: array<struct<filter_order: string, step: int>>>>")
    counted = failed.groupBy("part", "failed", "good", "toxic").agg(F.count("*").alias("n"))
    fails, gone, n = F.expr("failed & own <> 0"), F.expr("failed & before <> 0"), F.col("n")

    def total(condition: Column, value: Column = n) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    counts = (counted.select("*", F.inline(steps)).groupBy("part", "own", "before", "orders").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"), total(fails & ~gone & F.col("good")).alias("good_lost"),
        total(fails & ~gone & F.col("toxic")).alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in an equal share of all orders.
        total(fails, F.call_function("div", n * orders, F.greatest(F.bit_count("failed"), F.lit(1)))).alias("shapley")))
    names = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    return counts.select("part", F.inline("orders"), *names)
