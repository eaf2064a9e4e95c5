"""Source mixing on small tables made up for these tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wardlens.llm import mixing

COLUMNS = "doc_id long, source string, text string, target string, size string"


def shares(sizes: list[int], weights: list[float], repeats: int) -> list[float]:
    """Targets by sharing again and again what is above the limits."""
    targets, full, left = [0.0] * len(sizes), set(), float(sum(sizes))
    while left > 1e-9 and len(full) < len(sizes):
        level = left / sum(w for i, w in enumerate(weights) if i not in full)
        left = 0.0
        for i, weight in enumerate(weights):
            if i not in full:
                targets[i] += level * weight
                if targets[i] >= repeats * sizes[i]:
                    left += targets[i] - repeats * sizes[i]
                    targets[i] = repeats * sizes[i]
                    full.add(i)
    return targets


@pytest.mark.parametrize("sizes", [[10, 20, 30, 40], [1000, 1, 1, 5], [0, 7, 0], [5], [3, 300, 30, 3, 300, 30, 3000]])
@pytest.mark.parametrize("repeats", [1, 3])
def test_targets_share_what_is_above_the_limits(spark, sizes, repeats):
    names = ["A", "B", "a", "é", "日", "\U0001f600", None][:len(sizes) - 1] + [None]
    frame = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in mixing.budgets(frame, repeats=repeats).collect()}
    expected = shares(sizes, [(1.0, 2.0, 3.0)[i % 3] for i in range(len(sizes))], repeats)
    assert [found[name] for name in names] == pytest.approx(expected)


@pytest.fixture(scope="module")
def documents(spark):
    """A source with most rows, repeated and null ids, null, empty and repeated texts."""
    rows = [(i, "large", " ".join(["word"] * (i % 7)), "x", "y") for i in range(300)]
    rows += [(1000 + i, "small", f"one\n two\t{i}  three ", None, None) for i in range(10)]
    rows += [(None, None, "a b c", None, None)] * 2 + [(5000, None, None, None, None), (5001, "blank", " \n", None, None), rows[5]]
    return spark.createDataFrame(rows, COLUMNS)


def test_each_source_gives_its_target(spark, documents, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RANGE", 25)
    found = mixing.mixture(documents).collect()
    assert len(found) == documents.count()
    by_source: dict = {}
    for r in found:
        by_source.setdefault(r.source, []).append(r)
    total = sum(r.size for r in found)
    assert total == sum(len(re.findall(r"\S+", r.text or "")) for r in documents.collect())
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(total)
    for own in by_source.values():
        assert {(r.source_size, r.target) for r in own} == {(sum(r.size for r in own), own[0].target)}
        assert sum(r.taken for r in own) == round(own[0].target)
        times = {r.taken / r.size for r in own if r.size}
        assert all(0 <= t <= 3 for t in times) and sum(t != int(t) for t in times) <= 1
        assert max(times, default=0) - min(times, default=0) <= 1
    again = mixing.mixture(documents.repartition(5)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert mixing.mixture(documents.where("false")).count() == 0


def test_texts_end_at_the_budget(spark, documents):
    known = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    taken = mixing.mixture(known)
    texts = mixing.mixed_texts(known, taken)
    words = {r.doc_id: r.n for r in texts.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in taken.collect() if r.taken}
    whole = {r.doc_id: r.text for r in known.collect()}
    assert all(whole[r.doc_id].startswith(r.text) for r in texts.collect())
