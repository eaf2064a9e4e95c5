r"""Pipe-delimited feeds: writer and strict loader.

A feed is UTF-8 text with a header line and '|' between fields.  Values that
contain the separator or a quote are quoted, and line breaks are written as \n
and \r (a backslash as two), so no value can corrupt a row; NULL and the empty string are both written as an empty field
and read back as NULL.  Feeds are written as part files by many tasks.

The loader reads every field as text with a declared field list (never an
inferred schema); Spark checks each file's header against that list.  It
then parses typed fields itself, so that a line with a wrong field count or
an unparsable value is kept aside with the reason instead of being silently
nulled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.dates import utc_midnight

# Feed header fields, in file order, with the type each field loads as.
FEEDS: dict[str, tuple[tuple[str, str], ...]] = {
    "encounters": (
        ("EncounterID", "string"), ("PatientID", "string"), ("AdmissionDatetime", "timestamp"),
        ("DischargeDatetime", "timestamp"), ("InpatientOutpatientFlag", "string"),
        ("AdmissionSource", "string"), ("AdmissionType", "string"),
        ("DischargeDisposition", "string"), ("MSDRG", "string"), ("APRDRG", "string")),
    "patients": (
        ("PatientID", "string"), ("FirstName", "string"), ("LastName", "string"),
        ("DateofBirth", "timestamp"), ("Gender", "string")),
    "diagnoses": (
        ("EncounterID", "string"), ("Code", "string"), ("CodeSystem", "string"),
        ("Sequence", "int"), ("PresentOnAdmission", "string")),
    "procedures": (
        ("EncounterID", "string"), ("Code", "string"), ("CodeSystem", "string"),
        ("Sequence", "int")),
}

DATE_PATTERN = "yyyy-MM-dd"
CORRUPT = "_corrupt_line"

WRITE_OPTIONS = {
    "sep": "|", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "emptyValue": "", "nullValue": "", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
READ_OPTIONS = {
    "sep": "|", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "enforceSchema": "false", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def snake_case(name: str) -> str:
    """'EncounterID' -> 'encounter_id', 'DateofBirth' -> 'dateof_birth', 'MSDRG' -> 'msdrg'."""
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name).lower()


def feed_columns(feed: str) -> list[str]:
    return [snake_case(h) for h, _ in FEEDS[feed]]


def feed_schema(feed: str) -> T.StructType:
    """The typed schema a feed loads as, with snake-case names."""
    types = {"string": T.StringType(), "timestamp": T.TimestampType(), "int": T.IntegerType()}
    return T.StructType([T.StructField(snake_case(h), types[t], True) for h, t in FEEDS[feed]])


def feed_sink(df: DataFrame, feed: str, path: str) -> None:
    """Write ``df`` (snake-case columns in feed order) as a feed at ``path``."""
    headers = [h for h, _ in FEEDS[feed]]
    if df.columns != feed_columns(feed):
        raise ValueError(f"{feed} feed needs columns {feed_columns(feed)}, got {df.columns}")
    out = df.select(*[one_line(F.col(c).cast("string")).alias(h) for c, h in zip(df.columns, headers)])
    out.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def one_line(value: Column) -> Column:
    """Text without line breaks; ``as_written`` gives them back."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        value = F.replace(value, F.lit(plain), F.lit(escaped))
    return value


def as_written(value: Column) -> Column:
    """The text that ``one_line`` escaped: split at double backslashes, unescape, join again."""
    parts = F.transform(F.split(value, r"\\\\"), lambda part: F.replace(
        F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(value, F.lit("\\")), F.array_join(parts, "\\")).otherwise(value)


def _parse(raw: Column, kind: str) -> Column:
    if kind == "timestamp":
        return utc_midnight(F.to_date(F.try_to_timestamp(raw, F.lit(DATE_PATTERN))))
    if kind == "int":
        return raw.try_cast("int")
    return as_written(raw)


def feed_source(spark: SparkSession, feed: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Load a feed: (typed rows with snake-case names, rejected lines with a reason).

    Dates load as midnight UTC, empty fields as NULL and ids keep their text.
    """
    fields = FEEDS[feed]
    schema = T.StructType([T.StructField(h, T.StringType(), True) for h, _ in fields]
                          + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    parsed = [_parse(F.col(h), kind).alias(snake_case(h)) for h, kind in fields]
    bad_value = [F.when(F.col(h).isNotNull() & _parse(F.col(h), kind).isNull(), F.lit(h))
                 for h, kind in fields if kind != "string"]
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field count")).otherwise(
        F.concat_ws(",", *[F.concat(F.lit("value: "), b) for b in bad_value])
        if bad_value else F.lit(""))
    checked = raw.select(*parsed, reason.alias("_reason"),
                         F.coalesce(F.col(CORRUPT), F.concat_ws("|", *[F.coalesce(F.col(h), F.lit(""))
                                                                    for h, _ in fields])).alias("_line"))
    checked = checked.withColumn("_reason", F.when(F.col("_reason") == "", None).otherwise(F.col("_reason")))
    loaded = checked.where(F.col("_reason").isNull()).select(
        *[snake_case(h) for h, _ in fields]).to(feed_schema(feed))
    rejected = checked.where(F.col("_reason").isNotNull()).select(
        F.col("_line").alias("line"), F.col("_reason").alias("reason"))
    return loaded, rejected
