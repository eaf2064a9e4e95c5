"""Patient-name expressions: the feed's last-name, first-name split.

A name is meant as ``LAST, FIRST``.  It is split at every comma: the first
part is the last name, the second the first name ('' when there is none) and
later parts (suffixes such as ``JR``) are dropped.  Both parts lose leading and
trailing white space in the Unicode sense, tabs included.  A NULL name gives
two empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; (?U) makes \s match Unicode white space.
OUTER_SPACE = r"(?U)^\s+|\s+$"
INNER_SPACE_RUN = r"(?U)\s+"
ONLY_SPACE = r"(?U)^\s*$"
STARTS_OR_ENDS_WITH_SPACE = r"(?U)^\s|\s$"


def strip_space(c: Column) -> Column:
    return F.regexp_replace(c, OUTER_SPACE, "")


def name_parts(full_name: Column) -> Column:
    return F.split(full_name, ",", -1)


def last_name(full_name: Column) -> Column:
    return F.coalesce(strip_space(F.get(name_parts(full_name), 0)), F.lit(""))


def first_name(full_name: Column) -> Column:
    return F.coalesce(strip_space(F.get(name_parts(full_name), 1)), F.lit(""))


def normalise_name_part(part: Column) -> Column:
    """Lower case (Unicode) with inner white-space runs reduced to one space."""
    return F.lower(F.regexp_replace(strip_space(part), INNER_SPACE_RUN, " "))


def name_issues(full_name: Column) -> Column:
    """Array of the split problems a name has (empty array when clean).

    ``null``: NULL name (and nothing else); ``blank``: empty or white space;
    ``no_comma``: not blank and without a comma; ``extra_parts``: more than
    one comma; ``outer_space``: leading or trailing white space;
    ``empty_last`` / ``empty_first``: a comma is present but the part before
    the first comma / between the first and second comma is empty once
    stripped.
    """
    parts = name_parts(full_name)
    has_comma = F.instr(full_name, ",") > 0
    blank = full_name.rlike(ONLY_SPACE)
    checks = [
        ("blank", blank),
        ("no_comma", ~blank & ~has_comma),
        ("extra_parts", F.size(parts) > 2),
        ("outer_space", full_name.rlike(STARTS_OR_ENDS_WITH_SPACE)),
        ("empty_last", has_comma & (strip_space(F.get(parts, 0)) == "")),
        ("empty_first", has_comma & (strip_space(F.get(parts, 1)) == "")),
    ]
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.when(full_name.isNull(), F.array(F.lit("null"))).otherwise(
        F.filter(flagged, lambda x: x.isNotNull()))
