"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    from pyspark.sql import SparkSession

    os.environ.setdefault("PYTHONPATH", ROOT)
    builder = (SparkSession.builder.master("local[*]").appName("wardlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


def write_warehouse(spark, folder: str, **tables: list[dict]) -> str:
    """A warehouse folder with the given rows; columns that a row leaves out are NULL, other tables empty."""
    from wardlens.sources.warehouse import TABLE_SCHEMAS, table_path

    for name, schema in TABLE_SCHEMAS.items():
        rows = [tuple(row.get(field.name) for field in schema) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture
def small(spark, scratch):
    """Writes a small warehouse made up of the given rows and returns its folder."""
    return lambda **tables: write_warehouse(spark, tempfile.mkdtemp(prefix="warehouse-", dir=scratch), **tables)
