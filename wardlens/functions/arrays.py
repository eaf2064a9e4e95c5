"""Expressions over a document's nested child list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_count(arr: Column) -> Column:
    """Number of elements; 0 for a NULL list."""
    return F.coalesce(F.array_size(arr), F.lit(0)).cast("int")


def array_any(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """True if some element matches; false (never NULL) for a NULL list."""
    return F.coalesce(F.exists(arr, lambda e: F.coalesce(pred(e), F.lit(False))), F.lit(False))


def array_keep(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """Elements that match; a NULL list stays NULL, no match gives []."""
    return F.filter(arr, lambda e: F.coalesce(pred(e), F.lit(False)))


def array_first(arr: Column, pred: Callable[[Column], Column]) -> Column:
    """First matching element, or NULL."""
    return F.get(array_keep(arr, pred), 0)
