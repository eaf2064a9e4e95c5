"""Documents: children nested as an array of structs under their parent row.

Children are grouped once per key (a partial then final aggregate, so each
map task combines its own rows before the shuffle) and attached to the
parents with a left join on the same key.  The grouped side comes out of the
aggregate already hash-partitioned on the key, so the join only shuffles the
parents.  A parent without children gets a NULL list, not an empty one, and
the parent row count never changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_structs(children: DataFrame, key: str, fields: Sequence[str], name: str,
                    sort_by: Sequence[str] | None = None) -> DataFrame:
    """Per ``key``, the list of ``fields`` structs of its rows; repeats kept.

    Elements are sorted by ``sort_by`` (default: ``fields`` in order), NULLs
    first, so the list is deterministic.  Rows with a NULL key are dropped
    before the shuffle.
    """
    sort_by = list(sort_by or fields)
    order = sort_by + [f for f in fields if f not in sort_by]
    packed = F.sort_array(F.collect_list(F.struct(*[F.col(f) for f in order])))
    if order != list(fields):
        packed = F.transform(packed, lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    return (children.where(F.col(key).isNotNull())
            .groupBy(key).agg(packed.alias(name)))


def nest_children(parents: DataFrame, grouped: DataFrame, key: str) -> DataFrame:
    """Attach grouped children to every parent row (left join on ``key``)."""
    return parents.join(grouped, on=key, how="left")


def count_children(children: DataFrame, key: str, name: str,
                   where: Column | None = None) -> DataFrame:
    """Per ``key``, the number of child rows (optionally only matching ``where``)."""
    rows = children.where(F.col(key).isNotNull())
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias(name))
