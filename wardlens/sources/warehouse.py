"""The warehouse star schema: table names, declared schemas and readers.

Every table is read with its declared schema, never an inferred one, so a
changed column type fails at analysis time instead of producing wrong
numbers later.  Tables live as ``<root>/<name>.parquet`` (a file or a folder
of part files), or in a catalog database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_B = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "dim_encounter": _schema(
        ("encounter_key", _B), ("patient_key", _B), ("admission_date", _TS),
        ("discharge_date", _TS), ("source_product", _S), ("admission_source_key", _B),
        ("discharge_disposition_key", _B), ("ms_drg_key", _B), ("apr_drg_key", _B),
        ("loaded_at", _TS)),
    "dim_patient": _schema(
        ("patient_key", _B), ("patient_name", _S), ("date_of_birth", _TS), ("gender", _S)),
    "rel_encounter_diagnosis": _schema(
        ("encounter_key", _B), ("diagnosis_key", _B), ("diagnosis_sequence", _I),
        ("poa_key", _B), ("loaded_at", _TS)),
    "rel_encounter_procedure": _schema(
        ("encounter_key", _B), ("procedure_key", _B), ("procedure_sequence", _I),
        ("loaded_at", _TS)),
    "dim_diagnosis": _schema(
        ("diagnosis_key", _B), ("code", _S), ("code_system_key", _B), ("diagnosis_desc", _S)),
    "dim_procedure": _schema(
        ("procedure_key", _B), ("code", _S), ("code_system_key", _B), ("procedure_desc", _S)),
    "dim_code_system": _schema(("code_system_key", _B), ("code_system_desc", _S)),
    "dim_poa": _schema(("poa_key", _B), ("poa_code", _S), ("poa_desc", _S)),
    "dim_admission_source": _schema(
        ("admission_source_key", _B), ("admission_source_code", _S),
        ("admission_type_key", _B), ("admission_source_desc", _S)),
    "dim_admission_type": _schema(
        ("admission_type_key", _B), ("admission_type_code", _S), ("admission_type_desc", _S)),
    "dim_discharge_disposition": _schema(
        ("discharge_disposition_key", _B), ("disposition_code", _S), ("disposition_desc", _S)),
    "dim_drg": _schema(
        ("drg_key", _B), ("drg_type", _S), ("drg_code", _S), ("drg_desc", _S)),
    "ms_drg_weight": _schema(
        ("drg_weight_key", _B), ("drg_code", _S), ("effective_from", _TS),
        ("relative_weight", T.DoubleType())),
}

# Published lists from outside the warehouse, joined by code.
REFERENCE_TABLES = ("ms_drg_weight",)
WAREHOUSE_TABLES: tuple[str, ...] = tuple(t for t in TABLE_SCHEMAS if t not in REFERENCE_TABLES)


def table_path(root: str, name: str) -> str:
    """Location of a warehouse table below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one warehouse table from Parquet with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Warehouse:
    """Handle on the warehouse tables, from Parquet files or a catalog database.

    ``Warehouse(spark, root="/data/wh")`` reads ``/data/wh/<table>.parquet``;
    ``Warehouse(spark, database="wh")`` reads catalog tables ``wh.<table>``.
    Attribute access (``wh.dim_encounter``) returns a fresh lazy DataFrame.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 database: str | None = None):
        if (root is None) == (database is None):
            raise ValueError("give exactly one of root or database")
        self.spark = spark
        self.root = root
        self.database = database

    def table(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise KeyError(f"unknown warehouse table {name!r}")
        if self.root is not None:
            return read_table(self.spark, self.root, name)
        df = self.spark.table(f"{self.database}.{name}")
        wanted = TABLE_SCHEMAS[name]
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in wanted.fields])

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


# Tables keyed by encounter that most jobs group or join on that key.
ENCOUNTER_KEYED = ("dim_encounter", "rel_encounter_diagnosis", "rel_encounter_procedure")


def store_bucketed(spark: SparkSession, source_root: str, database: str, location: str,
                   buckets: int = 256) -> Warehouse:
    """Copy the warehouse into catalog tables, bucketing the encounter-keyed ones.

    The encounter, diagnosis and procedure tables are bucketed and sorted by
    ``encounter_key`` into the same number of buckets, so jobs reading them
    through the returned handle join and group by encounter without a
    shuffle; the other tables are copied as they are.  Tables are external,
    under ``location``, and a rerun replaces them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in TABLE_SCHEMAS:
        df = read_table(spark, source_root, name)
        writer = df.write.mode("overwrite").format("parquet").option(
            "path", f"{location.rstrip('/')}/{name}")
        if name in ENCOUNTER_KEYED:
            writer = writer.bucketBy(buckets, "encounter_key").sortBy("encounter_key")
        writer.saveAsTable(f"{database}.{name}")
    return Warehouse(spark, database=database)
