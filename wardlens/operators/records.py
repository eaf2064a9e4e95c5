"""User-supplied Python functions applied record by record.

A measure may be written as a plain Python function of one input record
(a dict) returning one output record.  ``map_records`` binds the input to a
declared schema by name (failing before any job on a mismatch), prunes to
those columns and filters upstream, and then runs the function inside
``mapInArrow`` tasks: rows travel as Arrow batches, the function itself runs
once per record.  Nested lists arrive as lists of dicts, a NULL list as None.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.operators.schema import conform_schema

RecordFn = Callable[[dict], dict]

# Functions of this package travel to the Python workers by value, so the
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


def map_records(df: DataFrame, fn: RecordFn, in_schema: T.StructType,
                out_schema: T.StructType) -> DataFrame:
    """Apply ``fn`` to every record of ``df``; exactly one record out per record in."""
    bound = conform_schema(df, in_schema)
    arrow_out = to_arrow_schema(out_schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [fn(rec) for rec in batch.to_pylist()]
            cols = {n: [r.get(n) for r in results] for n in names}
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_out)

    return bound.mapInArrow(run, out_schema)


map_documents = map_records
