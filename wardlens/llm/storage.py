"""Keep intermediate results where every executor can read them again."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
MOST_ROWS = 1000  # whole texts or sets that a Python function holds at once: some MB
SMALL_ROWS = 500_000  # rows of a few numbers: some 30 MB in each executor


def shared_folder(spark: SparkSession) -> str:
    """Where results between jobs go: the session's checkpoint folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
    return folder


def _batch_rows(spark: SparkSession) -> int:
    """``MOST_ROWS``, or fewer if the session asks for that; 0 or less there means no limit."""
    own = int(spark.conf.get(BATCH))
    return min(own, MOST_ROWS) if own > 0 else MOST_ROWS


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings of the session for a while."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def stored(rows: DataFrame) -> DataFrame:
    """The same rows from a compressed table in the shared folder; later steps don't compute them again.

    The shuffle files behind them go at once, rather than when the garbage of the session is collected.
    Python functions behind them get small batches, whatever the size of a row.
    """
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/rows-{uuid.uuid4().hex}"
    with _settings(spark, {CLEANUP: "true", BATCH: str(_batch_rows(spark))}):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def hinted(rows: DataFrame) -> DataFrame:
    """For joins: copied to every executor if it has few rows, shuffled otherwise."""
    with _settings(rows.sparkSession, {CLEANUP: "true"}):
        few = rows.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS
    return F.broadcast(rows) if few else rows
