"""The filter audit against running the filters one after the other, in every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from wardlens.llm import filter_audit

COLUMNS = "doc_id long, source string, text string, failed int, good string"


def plainly(documents: list[tuple], labels: dict) -> dict:
    first: dict[str, int] = {}
    for key, _, text in documents:
        first[text or ""] = min(key, first.get(text or "", key))
    tests = {
        "A": lambda key, text, words: len(words) < 50,
        "B": lambda key, text, words: 100 * len(set(words)) < 65 * len(words),
        "C": lambda key, text, words: 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": lambda key, text, words: bool(re.search(r"[#$%&*|]", text)),
        "E": lambda key, text, words: first[text] < key,
    }
    rows = []
    for key, source, text in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rows.append((source or "", {name for name, fails in tests.items() if fails(key, text, words)}, *labels.get(key, (None, None))))
    found: dict = {}
    total: Counter = Counter()
    for order in permutations("ABCDE"):
        for part in {row[0] for row in rows}:
            left = [row for row in rows if row[0] == part]
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                failing = sum(row[0] == part and name in row[1] for row in rows)
                alone = sum(row[0] == part and row[1] == {name} for row in rows)
                left = [row for row in left if name not in row[1]]
                total[part, name] += len(gone)
                found[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone,
                                                     sum(row[2] == 1 for row in gone), sum(row[3] == 1 for row in gone))
    return {key: (*row, total[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_equals_running_the_filters(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 2)
    long = " ".join(f"w{i}" for i in range(60))
    texts = [long, long, long, None, "", " ", "short", "short", long + " #", long.upper(), " ".join(["a", "b\tc"] * 40), long + " | X",
             "A" * 3 + "b" * 57, " ".join(["Word word"] * 25), long.replace(" ", "\n\v"), long]
    documents = [(100 - 3 * i, ["x", None, "y", ""][i % 4], text) for i, text in enumerate(texts)]
    labels = {100: (1, 0), 97: (1, 1), 94: (None, 1), 79: (0, 1), 12345: (1, 1)}
    frame = spark.createDataFrame([(*row, 9, "own") for row in documents], COLUMNS)
    labelled = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.interactions(filter_audit.failures(frame, labelled)).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == plainly(documents, labels)
    assert len(found) == 3 * 120 * 5


def test_repeated_rows_count_once_and_no_rows_give_none(spark):
    frame = spark.createDataFrame([(1, "x", "same", 0, ""), (1, "x", "same", 0, ""), (None, "x", "same", 0, "")], COLUMNS)
    labels = spark.createDataFrame([(1, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert [tuple(r) for r in filter_audit.failures(frame, labels).collect()] == [(1, "x", 1, False, False)]
    assert filter_audit.interactions(filter_audit.failures(frame.where("false"), labels)).count() == 0
