"""Column expressions on hand-made edge cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wardlens.functions.codes import band, recode_or_keep, recode_or_null, setting_flag
from wardlens.functions.dates import age_at, format_date
from wardlens.functions.names import first_name, last_name, name_issues
from wardlens.functions.stay import los_calendar_days, los_elapsed_days

T = dt.datetime
UTC = dt.timezone.utc

STAYS = [
    (T(2021, 1, 1, 8), T(2021, 1, 1, 17), 1, 1),
    (T(2021, 1, 1, 0), T(2021, 1, 4, 0), 3, 3),
    (T(2021, 1, 1, 23), T(2021, 1, 3, 1), 2, 1),
    (T(2020, 2, 28, 12), T(2020, 3, 2, 11, 59, 59), 3, 2),
    (T(2021, 1, 5, 0), T(2021, 1, 1, 0), 1, 1),
    (None, T(2021, 1, 4, 0), 1, 1),
    (T(2021, 1, 1, 0), None, 1, 1),
]


def _utc(v):
    return None if v is None else v.replace(tzinfo=UTC)


@pytest.mark.parametrize("start,end,calendar,elapsed", STAYS)
def test_length_of_stay(spark, start, end, calendar, elapsed):
    df = spark.createDataFrame([(_utc(start), _utc(end))], "a timestamp, d timestamp")
    row = df.select(los_calendar_days(F.col("a"), F.col("d")).alias("c"),
                    los_elapsed_days(F.col("a"), F.col("d")).alias("e")).first()
    assert (row["c"], row["e"]) == (calendar, elapsed)


def test_stay_across_clock_change_does_not_depend_on_session_zone(spark):
    # 2021-03-12 00:00 New York (05:00 UTC) to 2021-03-15 00:00 New York (04:00 UTC).
    start, end = T(2021, 3, 12, 5, tzinfo=UTC), T(2021, 3, 15, 4, tzinfo=UTC)
    df = spark.createDataFrame([(start, end)], "a timestamp, d timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(los_calendar_days(F.col("a"), F.col("d")).alias("c"),
                            los_elapsed_days(F.col("a"), F.col("d")).alias("e"),
                            format_date(F.col("a")).alias("f")).first()
            assert (row["c"], row["e"], row["f"]) == (3, 2, "2021-03-12")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("birth,event,age", [
    (T(2000, 6, 15), T(2018, 6, 14, 23), 17), (T(2000, 6, 15), T(2018, 6, 15), 18),
    (T(2000, 6, 15), T(2031, 6, 14), 30), (T(2000, 6, 15), T(2031, 6, 15), 31),
    (T(2000, 2, 29), T(2018, 2, 28), 17), (T(2000, 2, 29), T(2018, 3, 1), 18),
    (T(2000, 2, 29), T(2004, 2, 29), 4), (T(2020, 5, 1), T(2019, 6, 1), -1),
    (T(2020, 5, 20), T(2019, 5, 10), -2), (None, T(2019, 5, 10), None),
])
def test_age_in_completed_years(spark, birth, event, age):
    df = spark.createDataFrame([(_utc(birth), _utc(event))], "b timestamp, e timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Sao_Paulo", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(age_at(F.col("b"), F.col("e"))).first()[0] == age
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


# Made-up names covering the split's edge cases.
NAMES = [
    ("Doe, Ann", "Doe", "Ann"), ("Doe", "Doe", ""), ("Doe, Ann, Jr", "Doe", "Ann"),
    (", Ann", "", "Ann"), (None, "", ""), ("", "", ""), (" Doe ,Ann ", "Doe", "Ann"),
    ("\tDOE, Ann　", "DOE", "Ann"), ("O'Neil-Smith,  Mary  Ann", "O'Neil-Smith", "Mary  Ann"),
]


@pytest.mark.parametrize("name,last,first", NAMES)
def test_name_split(spark, name, last, first):
    df = spark.createDataFrame([(name,)], "n string")
    row = df.select(last_name(F.col("n")), first_name(F.col("n"))).first()
    assert tuple(row) == (last, first)


@pytest.mark.parametrize("name,issues", [
    (None, ["null"]), ("  ", ["blank", "outer_space"]), ("Doe", ["no_comma"]),
    ("Doe, Ann, Jr", ["extra_parts"]), (" Doe, Ann", ["outer_space"]), (", Ann", ["empty_last"]),
    ("Doe,", ["empty_first"]), ("Doe, Ann", []), (",", ["empty_last", "empty_first"]),
])
def test_name_issues(spark, name, issues):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(name_issues(F.col("n"))).first()[0] == issues


def test_recoding_and_bands(spark):
    df = spark.createDataFrame([("CCC_OP", "U", -1.0), ("CCC_IP", "F", 0.0), ("ccc_op", None, 19.99),
                                ("CCC_IP ", "u", 20.0), (None, "M", 95.0), ("CCC_ED", "F", None)],
                               "p string, g string, v double")
    rows = df.select(setting_flag(F.col("p")), recode_or_keep(F.col("g"), {"U": "UN"}),
                     recode_or_null(F.col("g"), {"F": "female"}), band(F.col("v"))).collect()
    assert [tuple(r) for r in rows] == [
        ("O", "UN", None, "Empty"), ("I", "F", "female", "Empty"), (None, None, None, "Low"),
        (None, "u", None, "Normal"), (None, "M", None, "Full"), (None, "F", "female", None)]


# Characters with the Unicode White_Space property (what (?U)\s matches in Java).
UNICODE_WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                       "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def _py_split(name):
    if name is None:
        return "", ""
    parts = name.split(",")

    def strip(p):
        return p.strip(UNICODE_WHITE_SPACE)

    return strip(parts[0]), strip(parts[1]) if len(parts) > 1 else ""


def test_name_split_matches_plain_rule_on_random_names(spark):
    import random

    rnd = random.Random(11)
    alphabet = list("abcXYZéÖ-'.,,, ") + list(UNICODE_WHITE_SPACE) + ["\x1f"]
    # Made-up names: random mixes of letters, commas and white space.
    names = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 14))) for _ in range(400)]
    names.append(None)
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = {r["i"]: (r[1], r[2]) for r in df.select(
        "i", last_name(F.col("n")), first_name(F.col("n"))).collect()}
    for i, n in enumerate(names):
        assert got[i] == _py_split(n), repr(n)


def test_last_microsecond_of_a_far_day(spark):
    row = spark.sql("select timestamp_micros(253402214399999999) as t").select(format_date(F.col("t")).alias("d")).first()
    assert row["d"] == "9999-12-30"


def test_record_length_of_stay_counts_whole_milliseconds():
    from wardlens.plans.jobs import elapsed_los_record

    record = {"encounter_id": "1", "admission_datetime": T(2020, 1, 1, 0, 0, 0, 900), "discharge_datetime": T(2020, 1, 3, 0, 0, 0, 100)}
    assert elapsed_los_record(record)["los"] == 2
