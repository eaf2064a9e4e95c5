"""Code recoding, banding and code-set expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Care settings as the source system names them, mapped to the feed's flag.
SETTING_FLAGS: dict[str, str] = {"CCC_OP": "O", "CCC_IP": "I"}
INPATIENT = "CCC_IP"
OUTPATIENT = "CCC_OP"

# Patient gender recoding of the patient feed: only 'U' changes.
GENDER_RECODE: dict[str, str] = {"U": "UN"}

# Liveborn primary diagnosis codes: (code system, code) pairs.
LIVEBORN_CODES: tuple[tuple[str, str], ...] = (("ICD-9-CM", "V3000"), ("ICD-10-CM", "Z3800"))

# Procedure code systems counted as ICD procedures, by prefix (case-sensitive).
ICD_PREFIXES: tuple[str, ...] = ("ICD-9", "ICD-10")

# Share-of-diagnoses bands: upper bounds checked in order, then the last label.
POA_BANDS: tuple[tuple[str, float, str], ...] = (("<=", 0.0, "Empty"), ("<", 20.0, "Low"),
                                                 ("<", 95.0, "Normal"))
POA_BAND_REST = "Full"


def recode_or_null(c: Column, mapping: Mapping[str, str]) -> Column:
    """Map listed values exactly; anything else (NULL included) becomes NULL."""
    out = None
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)) if out is None else out.when(c == F.lit(src), F.lit(dst))
    return out if out is not None else F.lit(None).cast("string")


def recode_or_keep(c: Column, mapping: Mapping[str, str]) -> Column:
    """Map listed values exactly; anything else passes through unchanged."""
    out = None
    for src, dst in mapping.items():
        out = F.when(c == F.lit(src), F.lit(dst)) if out is None else out.when(c == F.lit(src), F.lit(dst))
    return c if out is None else out.otherwise(c)


def setting_flag(source_product: Column) -> Column:
    """'O' for exactly CCC_OP, 'I' for exactly CCC_IP, else NULL."""
    return recode_or_null(source_product, SETTING_FLAGS)


def band(value: Column, bands: Sequence[tuple[str, float, str]] = POA_BANDS,
         rest: str = POA_BAND_REST) -> Column:
    """First matching band of ``value``; NULL stays NULL."""
    out = None
    for op, bound, label in bands:
        cond = value <= F.lit(bound) if op == "<=" else value < F.lit(bound)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(out.otherwise(F.lit(rest)))


def starts_with_any(c: Column, prefixes: Iterable[str] = ICD_PREFIXES) -> Column:
    """True when ``c`` starts with one of ``prefixes`` (case-sensitive); NULL-safe false."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | F.coalesce(c.startswith(p), F.lit(False))
    return cond


def pair_in(code_system: Column, code: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Exact (code_system, code) membership; NULLs never match."""
    cond = F.lit(False)
    for cs, cd in pairs:
        cond = cond | F.coalesce((code_system == F.lit(cs)) & (code == F.lit(cd)), F.lit(False))
    return cond
