"""Mix sources to target weights: how many words of each document go into training data.

Every source gets a budget of words.  Its documents are put in random order by a hash of
their id and text, and taken in that order until the budget is used up exactly; a budget
above the source's own size repeats all its documents first.  The hashes are spread
evenly, so ranges of them cut a source into parts of like size that are sorted and summed
by different tasks, however large the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.storage import stored

WEIGHTS = (1.0, 2.0, 3.0)
REPEATS = 3
ROWS_PER_RANGE = 10_000


def word_count(text: Column) -> Column:
    """Runs of characters between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def budgets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Adds target, the words to take from each source, to the rows source, source_size.

    In order of their names, nulls last, the sources weigh ``weights``, over and over.  Together
    they get as many words as they have, but none more than ``repeats`` times its own; what is
    above that is shared among the others by weight.  One row per source goes to one task.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(repeats))
    # Sources reach their limits in order of limit / weight; the rest share by one level per unit of weight.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(later)).withColumn("place", F.row_number().over(filling))
    below = F.col("limit") >= F.col("level") * F.col("weight")
    level = F.min_by("level", F.when(below, F.col("place"))).over(everyone)
    return rows.select("source", "source_size", F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target"))


def mixture(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """Per document: doc_id, source, size (words), source_size, target (its source's budget), taken.

    taken is the number of words that go into the mix: all of them once per whole repeat, and once
    more for the first ones in random order; the last of these is cut where the budget ends, so a
    source's taken words are its target, rounded.  Each row is a document of its own, also with
    a null or repeated id; without words it takes none.  The same rows always give the same result.
    """
    rows = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("key")))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    shares = (budgets(sources.select("source", "source_size"), weights, repeats)
              .join(sources.select(F.col("source").alias("name"), "documents"), F.col("source").eqNullSafe(F.col("name")))
              .select("name", "source_size", "target", F.ceil(F.col("documents") / ROWS_PER_RANGE).alias("ranges")))
    spread = F.shiftright("key", 32) + F.lit(1 << 31)  # from 0 to 2^32 - 1, in the order of the keys
    placed = (rows.join(shares, F.col("source").eqNullSafe(F.col("name"))).drop("name")
              .withColumn("range", F.shiftright(spread * F.col("ranges"), 32)))
    by_range = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
              .select(F.col("source").alias("name"), F.col("range").alias("part"), F.coalesce(F.sum("words").over(by_range), F.lit(0)).alias("before")))
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("earlier", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    summed = summed.join(before, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("part")))
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.call_function("div", budget, F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size") - F.col("before") - F.col("earlier")
    taken = F.col("size") * whole + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return summed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_texts(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The texts to train on: doc_id, repeat (from 0), text; the last one of a source ends at its budget.

    ``taken`` holds doc_id, size and taken, as ``mixture`` returns them.  Needs ids that are neither null nor repeated.
    """
    repeat = F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1))
    rows = taken.where("taken > 0").select("doc_id", "taken", "size", repeat.alias("repeat"))
    own = F.least("size", F.col("taken") - F.col("size") * F.col("repeat"))
    spaced = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), 0)
    beginning = F.array_join(F.slice(spaced, F.lit(1), F.col("own").cast("int")), "")
    return (rows.withColumn("own", own).join(documents.select("doc_id", "text"), "doc_id")
            .select("doc_id", "repeat", F.when(F.col("own") == F.col("size"), F.col("text")).otherwise(beginning).alias("text")))
