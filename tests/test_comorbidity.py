"""Pairs of diagnoses on small made-up warehouses."""

from itertools import combinations

import pytest

from wardlens.plans import comorbidity


def plainly(encounters):
    """Pairs, their encounters and lift by looking at every pair of every encounter."""
    having, both = {}, {}
    for codes in encounters.values():
        for code in codes:
            having[code] = having.get(code, 0) + 1
        for pair in combinations(sorted(codes, key=lambda c: [part.encode() for part in c]), 2):
            both[pair] = both.get(pair, 0) + 1
    return {(*a, *b, n): pytest.approx(n * len(encounters) / (having[a] * having[b])) for (a, b), n in both.items()}


@pytest.mark.parametrize("block", [1, 3, 256])
def test_equals_all_pairs_also_of_long_encounters(spark, small, monkeypatch, block):
    monkeypatch.setattr(comorbidity, "BLOCK", block)
    names = ["a", "B", "é", "Z", "\U0001f600", "\uffff", "a ", "10", "9"]  # made up: codes whose byte order differs from others
    codes = [{"diagnosis_key": 10 * i + k, "code": name, "code_system_key": k} for i, name in enumerate(names) for k in (1, 2, 3, 4)]
    codes += [{"diagnosis_key": 500, "code": "a", "code_system_key": 1}, {"diagnosis_key": 501, "code_system_key": 1}]
    systems = {1: "ICD", 2: "ICD ", 3: None}
    known = {row["diagnosis_key"]: (systems[row["code_system_key"]], row["code"]) for row in codes
             if row.get("code") and systems.get(row["code_system_key"])}
    recorded = {1: [*known], 2: [1, 500], 3: [1, 12, 501, 777], 4: [2, 12, 12, 21], 5: [501], 6: [33], 7: [1]}
    root = small(dim_diagnosis=codes, dim_code_system=[{"code_system_key": k, "code_system_desc": d} for k, d in systems.items()],
                 rel_encounter_diagnosis=[{"encounter_key": e, "diagnosis_key": d} for e, keys in recorded.items() for d in [*keys, *keys[:1]]])
    encounters = {e: {known[d] for d in keys if d in known} for e, keys in recorded.items()}
    found = [tuple(r) for r in comorbidity.comorbidity_pairs(spark, root).collect()]
    want = plainly({e: c for e, c in encounters.items() if c})
    assert len(found) == len(want) and all(want[row[:5]] == row[5] for row in found)


def test_no_diagnoses_no_pairs(spark, small):
    assert comorbidity.comorbidity_pairs(spark, small()).count() == 0
