"""Catalog tables: scans, Parquet results and external table registration.

A measure job overwrites its Parquet result and registers an external table
over the files.  The existing table, if any, is checked *before* the write: a
table with another schema or location is an error, so an outdated definition
is never silently kept.  After the write the table's cached file list is
refreshed, so the same session sees the new rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableConflict(RuntimeError):
    """An existing catalog table does not match the result being published."""


def table_scan(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a catalog table by qualified name, or from ``database``."""
    return spark.table(f"{database}.{name}" if database else name)


def parquet_sink(df: DataFrame, path: str) -> None:
    """Replace the Parquet data at ``path``."""
    df.write.mode("overwrite").parquet(path)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and absolute path), as the catalog stores it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def _norm(path: str) -> str:
    p = path.rstrip("/")
    for prefix in ("file://", "file:"):
        if p.startswith(prefix):
            p = p[len(prefix):]
    return p


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _location(spark: SparkSession, table: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row[0] == "Location":
            return row[1]
    return None


def _same_columns(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == \
        [(f.name, f.dataType.simpleString()) for f in b.fields]


def check_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> bool:
    """True if ``table`` exists and matches; False if absent; raise on conflict."""
    if not spark.catalog.tableExists(table):
        return False
    have = spark.table(table).schema
    if not _same_columns(have, schema):
        raise TableConflict(f"{table} has columns {have.simpleString()}, "
                            f"result has {schema.simpleString()}")
    loc = _location(spark, table)
    if loc is not None and _norm(loc) != _norm(path):
        raise TableConflict(f"{table} is located at {loc}, result goes to {path}")
    return True


def external_table(spark: SparkSession, table: str, schema: T.StructType, path: str) -> None:
    """Register ``table`` as an external Parquet table over ``path`` unless it exists."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.')[0]}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(schema)}) USING parquet "
              f"LOCATION '{path}'")


def publish(df: DataFrame, path: str, table: str) -> DataFrame:
    """Overwrite the result at ``path``, register ``table`` over it, return the table."""
    spark = df.sparkSession
    schema = df.schema
    path = qualify(spark, path)
    existed = check_table(spark, table, schema, path)
    parquet_sink(df, path)
    if not existed:
        external_table(spark, table, schema, path)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def results_root(spark: SparkSession) -> str:
    """Folder for published results: the session's warehouse directory."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/wardlens_results"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that keep state need "
                           "a shared folder for checkpoints")
    return path.rstrip("/")


def catalog_inspect(spark: SparkSession, database: str | None = None,
                    table: str | None = None) -> DataFrame:
    """List databases, the tables of ``database``, or describe ``table``."""
    if table is not None:
        return spark.sql(f"DESCRIBE TABLE {database + '.' if database else ''}{table}")
    if database is not None:
        return spark.sql(f"SHOW TABLES IN `{database}`")
    return spark.sql("SHOW DATABASES")
