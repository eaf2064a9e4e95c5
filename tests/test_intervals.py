"""Bucketed interval operators against brute-force Python, with tiny buckets.

Small bucket widths force histories across many bucket edges, which is where
the carried values between buckets matter.
"""

import random

import pytest

from wardlens.operators.intervals import chain_episodes, next_start_within, overlapping_pairs


def _rows(seed, n=300, patients=4, span=200):
    rnd = random.Random(seed)
    out = []
    for k in range(n):
        s = rnd.randrange(span)
        e = s + rnd.choice([0, 0, 1, 2, 3, 5, 8, 20, -3])
        out.append((rnd.randrange(patients), k, s, e))
    return out


def _df(spark, rows):
    return spark.createDataFrame(rows, "g long, k long, s long, e long")


def brute_next(rows, horizon):
    res = {}
    for g, k, s, e in rows:
        cands = [(s2, k2) for g2, k2, s2, e2 in rows
                 if g2 == g and k2 != k and e < s2 <= e + horizon]
        res[k] = min(cands)[1] if cands else None
    return res


def brute_episodes(rows, gap):
    res = {}
    by_g = {}
    for r in rows:
        by_g.setdefault(r[0], []).append(r)
    for g, rs in by_g.items():
        rs.sort(key=lambda r: (r[2], r[1]))
        latest, start, pos0 = None, None, 0
        for i, (_, k, s, e) in enumerate(rs):
            if latest is None or s > latest + gap:
                start, pos0 = k, i
            res[k] = (start, i - pos0 + 1)
            latest = e if latest is None else max(latest, e)
    return res


def brute_overlaps(rows):
    out = set()
    for g, k, s, e in rows:
        for g2, k2, s2, e2 in rows:
            if g == g2 and k < k2 and s < e2 and s2 < e:
                out.add((g, k, k2, min(e, e2) - max(s, s2)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("horizon", [1, 7, 30])
def test_next_start_within(spark, seed, horizon):
    rows = _rows(seed)
    got = {r["k"]: r["next_key"] for r in
           next_start_within(_df(spark, rows), "g", "k", "s", "e", horizon).collect()}
    assert got == brute_next(rows, horizon)


@pytest.mark.parametrize("seed", [4, 5])
@pytest.mark.parametrize("width", [1, 3, 1000])
def test_chain_episodes(spark, seed, width):
    rows = [(g, k, s, max(s, e)) for g, k, s, e in _rows(seed)]
    got = {r["k"]: (r["episode_key"], r["episode_seq"]) for r in
           chain_episodes(_df(spark, rows), "g", "k", "s", "e", 2, bucket_width=width).collect()}
    assert got == brute_episodes(rows, 2)


@pytest.mark.parametrize("seed", [6, 7])
@pytest.mark.parametrize("width", [1, 2, 4, 1000])
def test_overlapping_pairs(spark, seed, width):
    rows = [r for r in _rows(seed, n=150) if r[3] >= r[2]]
    # A few very long intervals, some of them overlapping each other.
    rows += [(0, 1000, 5, 180), (0, 1001, 50, 400), (1, 1002, -100, 90), (2, 1003, 0, 10**6)]
    found = [tuple(r) for r in overlapping_pairs(_df(spark, rows), "g", "k", "s", "e",
                                                 bucket_width=width).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_overlaps(rows)
