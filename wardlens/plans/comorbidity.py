"""Diagnoses that occur together in one encounter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlens.operators.lookups import lookup
from wardlens.plans.common import warehouse
from wardlens.sources.warehouse import Warehouse

# An encounter with more codes is paired in several tasks, so many codes to so many at a time.
BLOCK = 256
ALL = 0  # stands for a code that every encounter has


def numbered_codes(wh: Warehouse) -> DataFrame:
    """Every different (code_system, code) with a number from 1 in byte order, per diagnosis key.

    One row per known code goes to one task: the code list doesn't grow with the encounters.
    """
    codes = lookup(wh.dim_diagnosis, wh.dim_code_system, "code_system_key", "code_system_key",
                   {"code_system": "code_system_desc"}).where("code is not null and code_system is not null")
    order = F.dense_rank().over(Window.orderBy("code_system", "code"))
    return codes.select("diagnosis_key", "code_system", "code", order.alias("number"))


def code_pairs(codes: DataFrame, block: int) -> DataFrame:
    """Pairs of numbers in one list, smaller one first: ``a, b`` for each list they are in.

    ``codes`` has a key and a sorted list of different ``numbers``.  Long lists are cut into blocks, and
    each two blocks are paired by a task of their own, so that no task gets all pairs of a list.
    """
    few = codes.where(F.size("numbers") <= block).select(F.col("numbers").alias("left"), F.col("numbers").alias("right"))
    starts = F.sequence(F.lit(1), F.size("numbers"), F.lit(block))
    many = (codes.where(F.size("numbers") > block)
            .select("*", F.explode(starts).alias("i")).select("*", F.explode(starts).alias("j")).where("i <= j")
            .repartition("encounter_key", "i", "j")
            .select(F.slice("numbers", F.col("i"), block).alias("left"), F.slice("numbers", F.col("j"), block).alias("right")))
    return (few.union(many).select(F.explode("left").alias("a"), "right")
            .select("a", F.explode(F.filter("right", lambda b: b > F.col("a"))).alias("b")))


def comorbidity_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per two diagnoses: encounters that have both, and how many times more than if they were independent.

    A diagnosis is a code in its system; an encounter has it once, however often it is recorded.
    """
    wh = warehouse(spark, root)
    names = numbered_codes(wh)
    coded = wh.rel_encounter_diagnosis.join(names.select("diagnosis_key", "number"), "diagnosis_key")
    codes = coded.groupBy("encounter_key").agg(F.sort_array(F.collect_set("number")).alias("numbers"))
    single = (codes.select(F.explode(F.array_append("numbers", ALL)).alias("number"))
              .groupBy("number").agg(F.count(F.lit(1)).alias("encounters")))
    everyone = F.max(F.when(F.col("number") == ALL, F.col("encounters"))).over(Window.partitionBy())
    described = (single.withColumn("total", everyone)
                 .join(names.select("number", "code_system", "code").distinct(), "number"))
    pairs = code_pairs(codes, BLOCK).groupBy("a", "b").agg(F.count(F.lit(1)).alias("encounters"))
    for side in "ab":
        own = described.select(F.col("number").alias(side), F.col("code_system").alias(f"code_system_{side}"),
                               F.col("code").alias(f"code_{side}"), F.col("encounters").alias(f"with_{side}"), F.col("total").alias(f"total_{side}"))
        pairs = pairs.join(own, side)
    expected = F.col("with_a").cast("double") * F.col("with_b")
    return pairs.select("code_system_a", "code_a", "code_system_b", "code_b", "encounters",
                        (F.col("encounters").cast("double") * F.col("total_a") / expected).alias("lift"))
