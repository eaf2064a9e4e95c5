"""Case mix, long stays and coding completeness on small made-up warehouses."""

import datetime as dt
import math

import pytest

from wardlens.plans.casemix import case_mix_index_by_month, los_outliers_by_ms_drg
from wardlens.plans.quality import diagnosis_coding_completeness


def at(year, month, day, hour=0):
    return dt.datetime(year, month, day, hour)


def stay(key, drg, discharge, days=1, product="CCC_IP"):
    admission = discharge and discharge - dt.timedelta(days=days)
    return {"encounter_key": key, "patient_key": None if key % 2 else key, "ms_drg_key": drg, "source_product": product,
            "admission_date": admission, "discharge_date": discharge}


def test_weights_in_force_at_discharge(spark, small):
    october = at(2020, 10, 1)
    weights = [  # key, code, from, weight
        (1, "001", at(2019, 10, 1), 1.0), (2, "001", october, 2.0), (4, "001", october, 3.0), (3, "001", october, 9.0),
        (5, "002", at(2019, 10, 1), 5.0), (6, "002", october, None), (7, "003", october, math.nan), (8, "003", at(2019, 10, 1), 7.0)]
    root = small(
        dim_drg=[{"drg_key": k, "drg_type": "MS", "drg_code": c} for k, c in ((10, "001"), (11, "001"), (20, "002"), (30, "003"), (40, None))],
        ms_drg_weight=[dict(zip(("drg_weight_key", "drg_code", "effective_from", "relative_weight"), w)) for w in weights],
        dim_encounter=[
            stay(1, 10, at(2020, 9, 30, 23)), stay(2, 20, at(2020, 9, 1)),                # the older list
            stay(3, 10, october), stay(4, 11, at(2020, 10, 31, 23)),                      # the new one, corrected twice
            stay(5, 20, at(2020, 10, 2)), stay(6, 30, at(2020, 10, 2)),                   # NULL and NaN: no older row steps in
            stay(7, 40, at(2020, 10, 3)), stay(8, None, at(2020, 10, 3)), stay(9, 99, at(2020, 10, 3)),
            stay(10, 10, at(2018, 1, 5)),                                                 # before the first list
            stay(11, 10, None), stay(12, 10, october, product="CCC_IP ")])
    found = {r.month: tuple(r)[1:] for r in case_mix_index_by_month(spark, root).collect()}
    assert found == {dt.date(2020, 9, 1): (2, 2, 3.0), dt.date(2020, 10, 1): (7, 2, 3.0), dt.date(2018, 1, 1): (1, 0, None)}


@pytest.mark.parametrize(("lengths", "limit"), [(range(1, 10), 9), (range(1, 11), 9), ([1] * 18 + [2, 3], 1), ([2] * 9 + [5], 2), ([4], 4),
                                               (range(1, 26), 23)])
def test_only_stays_above_the_ninetieth_percentile(spark, small, lengths, limit):
    lengths = list(lengths)
    drgs = [{"drg_key": k, "drg_type": "MS", "drg_code": "x"} for k in (1, 2)] + [{"drg_key": 3, "drg_type": "MS"}]
    stays = [stay(i, 1 + i % 2, at(2020, 5, 20), days) for i, days in enumerate(lengths)]
    root = small(dim_drg=drgs, dim_encounter=[*stays, stay(900, 3, at(2020, 5, 20), 99), stay(901, 8, at(2020, 5, 20), 99)])
    found = {tuple(r) for r in los_outliers_by_ms_drg(spark, root).collect()}
    assert found == {(i, None if i % 2 else i, "x", days, limit) for i, days in enumerate(lengths) if days > limit}
    assert len(found) <= len(lengths) / 10


def test_completeness_counts_each_row_when_it_first_arrives(spark, small):
    def row(encounter, diagnosis, loaded):
        return {"encounter_key": encounter, "diagnosis_key": diagnosis, "diagnosis_sequence": 1, "loaded_at": loaded}

    root = small(
        dim_encounter=[stay(1, None, at(2020, 12, 31, 23)), stay(2, None, at(2020, 12, 1)), stay(3, None, None), stay(4, None, at(2021, 2, 1))],
        rel_encounter_diagnosis=[
            row(1, 5, at(2020, 12, 31, 23)), row(1, 6, at(2021, 1, 1)), row(1, 6, at(2021, 1, 1)), row(1, 6, at(2022, 1, 1)),
            row(2, 5, at(2022, 1, 31)), row(2, None, at(2020, 11, 1)), row(2, None, at(2021, 11, 1)),
            row(3, 5, at(2021, 1, 1)), row(99, 5, at(2021, 1, 1)), row(4, 5, at(2021, 5, 1))])
    found = sorted(tuple(r) for r in diagnosis_coding_completeness(spark, root).collect())
    december, february = dt.date(2020, 12, 1), dt.date(2021, 2, 1)
    assert found == [(december, 0, 2, 2, 0.5), (december, 1, 1, 3, 0.75), (december, 13, 1, 4, 1.0), (february, 3, 1, 1, 1.0)]
