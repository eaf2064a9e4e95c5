"""Encounters released for research without anything that identifies a patient.

Keys are replaced by codes that only the holder of a secret can compute or turn back:
each key is encrypted as one block, so two keys never share a code.  Ages above 89,
dates finer than a year, names and load times stay behind, and rows are stored in the
order of their codes, which says nothing about the order of the keys.
"""

from __future__ import annotations

import hashlib
import secrets
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import setting_flag
from wardlens.functions.dates import age_at, utc_year
from wardlens.functions.stay import los_calendar_days
from wardlens.operators.lookups import lookup, semi_join
from wardlens.plans.common import coded_diagnoses_of, coded_procedures_of, warehouse
from wardlens.sources.catalog import publish, results_root

RELEASE_DATABASE = "wardlens_release"
SECRET_SETTING = "spark.wardlens.release.secret"  # Spark hides settings called "secret" in its logs
OLDEST = 90


@cache
def _own_secret() -> str:
    return secrets.token_hex(32)


class Pseudonyms:
    """Codes for whole-number keys under a secret, another set of codes for each ``kind`` of key."""

    def __init__(self, spark: SparkSession, secret: str):
        self.spark = spark
        self.secret = secret.encode()

    def _hidden(self, kind: str) -> Column:
        own = hashlib.blake2b(kind.encode(), key=hashlib.sha256(self.secret).digest(), digest_size=32).digest()
        # Read from a table of one row at run time: as a literal, the secret would stand in every plan.
        return self.spark.createDataFrame([(bytearray(own),)], "k binary").scalar()

    def code(self, key: str, kind: str) -> Column:
        """The code of a key column as text; NULL for NULL."""
        block = F.unhex(F.lpad(F.hex(F.col(key).cast("long")), 16, "0"))
        return F.lower(F.hex(F.aes_encrypt(block, self._hidden(kind), F.lit("ECB"), F.lit("PKCS"))))

    def key(self, code: str, kind: str) -> Column:
        """The key that a code stands for, for those who may trace a case back."""
        block = F.aes_decrypt(F.unhex(F.col(code)), self._hidden(kind), F.lit("ECB"), F.lit("PKCS"))
        return F.conv(F.hex(block), 16, -10).cast("long")


def deidentified_encounters(spark: SparkSession, root: str, secret: str | None = None,
                            database: str = RELEASE_DATABASE, location: str | None = None) -> DataFrame:
    """Every encounter under codes for its keys, with year, capped age, gender, setting, MS-DRG and length of stay.

    The diagnoses and procedures of the encounters are written under the same encounter codes to the
    tables ``diagnoses`` and ``procedures`` of ``database``, beside ``encounters``, which is returned.
    The same secret gives the same codes in every run.  It comes from the argument or the setting
    ``spark.wardlens.release.secret``; without either, the process draws one that nobody else knows,
    and releases of different processes can't be linked.
    """
    wh = warehouse(spark, root)
    codes = Pseudonyms(spark, secret or spark.conf.get(SECRET_SETTING, None) or _own_secret())
    rows = lookup(wh.dim_encounter, wh.dim_patient, "patient_key", "patient_key", {"gender": "gender", "born": "date_of_birth"})
    rows = lookup(rows, wh.dim_drg, "ms_drg_key", "drg_key", {"msdrg": "drg_code"})
    admitted, discharged = F.col("admission_date"), F.col("discharge_date")
    age = age_at(F.col("born"), admitted)
    released = {
        "encounters": rows.select(
            codes.code("encounter_key", "encounter").alias("encounter_code"), codes.code("patient_key", "patient").alias("patient_code"),
            utc_year(admitted).alias("admission_year"), F.when(age >= OLDEST, OLDEST).otherwise(age).alias("age"), "gender",
            setting_flag(F.col("source_product")).alias("setting"), "msdrg", los_calendar_days(admitted, discharged).alias("los")),
    }
    for name, coded in (("diagnoses", coded_diagnoses_of(wh)), ("procedures", coded_procedures_of(wh))):
        released[name] = semi_join(coded, wh.dim_encounter, "encounter_key").select(
            codes.code("encounter_key", "encounter").alias("encounter_code"), "code", "code_system", "sequence")
    location = (location or f"{results_root(spark)}/{database}").rstrip("/")
    tables = {name: publish(rows.repartition("encounter_code").sortWithinPartitions("encounter_code"), f"{location}/{name}", f"{database}.{name}")
              for name, rows in released.items()}
    return tables["encounters"]
