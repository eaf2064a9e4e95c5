"""Binding rows to a declared model by column name.

``conform_schema`` checks names and types (nested ones too) before any job
runs and then reorders columns into the declared order, so a missing column
or a BIGINT where INT is declared fails loudly instead of being silently
padded with NULL or narrowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The input does not fit the declared schema."""


def _check(path: str, have: T.DataType, want: T.DataType, problems: list[str]) -> None:
    if isinstance(want, T.StructType):
        if not isinstance(have, T.StructType):
            problems.append(f"{path}: expected struct, found {have.simpleString()}")
            return
        fields = {f.name: f for f in have.fields}
        for f in want.fields:
            sub = f"{path}.{f.name}" if path else f.name
            if f.name not in fields:
                problems.append(f"{sub}: missing")
            else:
                _check(sub, fields[f.name].dataType, f.dataType, problems)
    elif isinstance(want, T.ArrayType):
        if not isinstance(have, T.ArrayType):
            problems.append(f"{path}: expected array, found {have.simpleString()}")
        else:
            _check(f"{path}[]", have.elementType, want.elementType, problems)
    elif type(have) is not type(want):
        problems.append(f"{path}: expected {want.simpleString()}, found {have.simpleString()}")


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Return ``df`` with exactly the declared columns, in declared order."""
    problems: list[str] = []
    _check("", df.schema, schema, problems)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.to(schema)
