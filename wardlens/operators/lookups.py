"""Dimension lookups: swap a fact's keys for codes from small tables.

Each lookup is a left join, so a NULL or unmatched key gives NULL fields and
never drops the fact row.  No broadcast hint is written here: Spark broadcasts
a dimension only when its size estimate is under
``spark.sql.autoBroadcastJoinThreshold`` and, with adaptive execution, re-checks
the real size at run time; a dimension that grows past the limit falls back to
a sort-merge join (with skew splitting of hot keys) instead of failing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: Mapping[str, str]) -> DataFrame:
    """Left-join ``dim`` on ``fact_key == dim_key`` and add ``columns``.

    ``columns`` maps output names to dimension column names.  The dimension
    key is not carried into the result.
    """
    probe = f"__lk_{dim_key}"
    right = dim.select(F.col(dim_key).alias(probe),
                       *[F.col(src).alias(out) for out, src in columns.items()])
    return (fact.join(right, fact[fact_key] == right[probe], "left").drop(probe))


def lookup_as_of(fact: DataFrame, versions: DataFrame, fact_key: str, at: str, key: str, since: str,
                 latest: str, columns: Mapping[str, str]) -> DataFrame:
    """Add ``columns`` of the version of ``key`` that was valid at the time ``at`` of each fact.

    A version is valid from ``since`` until the next one of its key; of several with
    the same start, the one with the largest ``latest`` counts, whatever it holds.  A fact
    before the first version, or without key or time, gets NULLs.  Versions become
    spans of time first, so each fact meets one row instead of all of its key's history.
    """
    rows = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(
        F.col(key).alias("__key"), F.col(since).alias("__since")).agg(
        F.max_by(F.struct(*[F.col(src).alias(out) for out, src in columns.items()]), latest).alias("__version"))
    until = F.lead("__since").over(Window.partitionBy("__key").orderBy("__since"))
    spans = rows.select("__key", "__since", until.alias("__until"), "__version.*")
    valid = ((fact[fact_key] == spans["__key"]) & (fact[at] >= spans["__since"])
             & (spans["__until"].isNull() | (fact[at] < spans["__until"])))
    return fact.join(spans, valid, "left").drop("__key", "__since", "__until")


def semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is among ``keys`` (``IN (subquery)``)."""
    return df.join(keys.select(key), on=key, how="left_semi")


def anti_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not among ``keys`` (NULL keys never match)."""
    return df.join(keys.select(key).where(F.col(key).isNotNull()), on=key, how="left_anti")
