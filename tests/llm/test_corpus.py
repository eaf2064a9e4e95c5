"""Corpus operations on small texts made up for these tests, against plain Python versions."""

from __future__ import annotations

import json
import os
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wardlens.llm import (buckets, chat, line_dedup, ngram_join, packing, paragraphs, quality, substring_dedup, syncmers, toxicity, unigram,
                          wordpiece)
from wardlens.llm.components import components
from wardlens.llm.storage import BATCH, stored

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def prose(seed: int, count: int) -> list[str]:
    """Invented words."""
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(count)]


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 200), prose(2, 60)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(base), " ".join(near), " ".join(prose(3, 40) + passage + prose(4, 40)),
             " ".join(prose(5, 30) + passage + prose(6, 50)), None, "", " \n\t ", "one", "One", "two words", "two words",
             "same same same same same same same", " ".join(prose(7, 30000)), "a ▁ b\n\n  é 日本    x <|endoftext|>"]
    return [(i, text, None if i % 3 else "en", "made up", None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    """With null texts, a null id and a repeated row."""
    return spark.createDataFrame([*rows, (None, "no id", None, None, 1), rows[0]], DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def groups(texts: dict) -> dict:
    """Similar documents by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    label = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {key: (len(sets[key]), label[key]) for key in texts}


def test_similar_documents_match_all_pairs(spark, documents, rows, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents).collect() if r.doc_id is not None}
    assert found == groups({row[0]: row[1] for row in rows})
    assert ngram_join.similar_documents(empty).count() == 0


def test_small_sets_that_differ_by_few_shingles(spark):
    random = np.random.default_rng(5)
    texts = {}
    for group in range(12):
        base = prose(100 + group, int(random.integers(5, 60)))
        for copy in range(5):
            texts[5 * group + copy] = " ".join(base[:len(base) - copy])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(frame).collect()} == groups(texts)


def test_copies_with_few_and_many_edits(spark):
    """Many copies stay close to the original, others are too far from it but near each other."""
    random = np.random.default_rng(6)
    base, texts = prose(200, 110), {}
    for copy in range(54):
        changed = texts[copy - 1].split() if copy % 3 == 2 else list(base)
        for place in random.integers(0, len(changed), int(random.integers(0, 6))):
            changed[place] = f"edit{copy}"
        texts[copy] = " ".join(changed[:len(changed) - int(random.integers(0, 25))])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(frame).collect()} == groups(texts)


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {100: 100, 101: 100}


def test_components_of_a_long_chain_take_few_jobs(spark):
    links = spark.range(0, 3000, 1, 1).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    spark.sparkContext.setJobGroup("chain", "components of a chain")
    try:
        assert {r.component for r in components(links).collect()} == {0}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 30


def test_passages_are_deleted_once(spark, documents, rows, empty):
    passages = substring_dedup.repeated_passages(documents)
    found = {r.doc_id for r in passages.collect()}
    assert {1, 2, 4} <= found and not found & {0, 3, 8, 9, 10, 11, 13}
    left = {r.doc_id: r.text for r in substring_dedup.delete_passages(documents, passages).collect()}
    assert left[3] == rows[3][1] and left[5] is None
    passage = prose(2, 60)
    assert not any(word in left[4].split() for word in passage)
    assert all(word in left[4].split() for word in prose(5, 20) + prose(6, 50)[-30:])
    assert substring_dedup.repeated_passages(empty).count() == 0


def test_passages_with_a_changed_word_go_whole(spark):
    passage, texts = prose(20, 50), {0: " ".join(prose(21, 30) + prose(20, 50) + prose(22, 30))}
    for place in range(5, 45):
        changed = [*passage[:place], *["changed", "words"][:place % 3], *passage[place + 1:]]
        texts[place] = " ".join([f"before{place}"] * 3 + changed + [f"after{place}"] * 3)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in substring_dedup.delete_passages(frame, substring_dedup.repeated_passages(frame)).collect()}
    assert " ".join(left.pop(0)) == texts[0]
    assert left == {place: [f"before{place}"] * 3 + [f"after{place}"] * 3 for place in left}


def test_passages_are_compared_with_more_than_the_first_text_that_has_a_part(spark):
    texts = {}
    for k in range(20):
        start, phrase = prose(400 + k, 10), prose(500 + k, 40)
        for copy, part in enumerate((phrase, start + phrase, [*start[:9], "changed", *phrase])):
            texts[100 * copy + k] = " ".join(prose(1000 + 100 * copy + k, 12) + part + prose(2000 + 100 * copy + k, 12))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.size) for r in substring_dedup.repeated_passages(frame).collect()}
    assert found == {(100 + k, 22, 40) for k in range(20)} | {(200 + k, 12, 50) for k in range(20)}


def test_passages_that_a_plain_copy_separates_from_their_longer_copy(spark):
    texts = {}
    for k in range(20):
        start, phrase = prose(600 + k, 10), prose(700 + k, 40)
        for copy, part in enumerate((phrase, start + phrase, phrase, start + phrase)):
            texts[100 * copy + k] = " ".join(prose(3000 + 100 * copy + k, 12) + part + prose(4000 + 100 * copy + k, 12))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.start, r.size) for r in substring_dedup.repeated_passages(frame).collect()}
    assert found == ({(100 + k, 22, 40) for k in range(20)} | {(200 + k, 12, 40) for k in range(20)} | {(300 + k, 12, 50) for k in range(20)})


def test_paragraph_clusters_against_all_pairs(spark):
    """Made-up paragraphs in groups whose members differ by some words, several to a document."""
    random = np.random.default_rng(50)
    lines = []
    for group in range(60):
        base = prose(5000 + group, int(random.integers(16, 90)))
        for _ in range(5):
            changed = list(base)
            for place in random.integers(0, len(base), int(random.integers(0, 4))):
                changed[place] = f"new{random.integers(0, 1000)}"
            lines.append(" ".join(changed))
    random.shuffle(lines)
    texts = {k: "\n".join(["short line", *lines[5 * k:5 * k + 5], ""]) for k in range(60)}
    places, sets = [], []
    for key, text in texts.items():
        start = 0
        for line in text.split("\n"):
            found = words(line)
            if len(found) >= paragraphs.SHORTEST:
                places.append((key, start))
                sets.append({tuple(found[i:i + 5]) for i in range(len(found) - 4)})
            start += len(found)
    label = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    want = {(places[i], places[label[i]]) for i in range(len(sets)) if label[i] < i}
    frame = spark.createDataFrame([*texts.items(), (0, texts[0])], "doc_id long, text string")
    found = {((r.doc_id, r.start), (r.source_id, r.source_start)) for r in paragraphs.repeated_paragraphs(frame).collect()}
    assert len(found & want) >= 0.95 * len(want) and {place for place, _ in found} <= {place for place, _ in want}


def test_similar_paragraphs_meet_however_many_share_a_band(spark):
    """Made-up paragraphs that share half their words, in groups whose members differ by a few, against all pairs with a common band."""
    random = np.random.default_rng(60)
    common, texts = prose(6000, 60), {}
    for group in range(70):
        base = common + prose(6100 + group, 30)
        for copy in range(4):
            changed = list(base)
            for place in random.integers(0, len(base), 2 if copy else 0):
                changed[place] = f"new{group}x{copy}"
            texts[4 * group + copy] = " ".join(changed)
    own, _, _ = paragraphs._paragraphs(pa.array(texts.values()))
    keys = paragraphs.bands(own)
    sets = [{tuple(found[i:i + 5]) for i in range(len(found) - 4)} for found in map(str.split, texts.values())]
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    first = {r.doc_id: r.source_id for r in paragraphs.repeated_paragraphs(frame).collect()}
    together = [(a, b) for b in texts for a in range(b) if (keys[a] == keys[b]).any() and len(sets[a] & sets[b]) >= 0.75 * len(sets[a] | sets[b])]
    assert len(together) > 150 and [(a, b) for a, b in together if first.get(a, a) != first.get(b, b)] == []


def test_one_comparison_each_spares_a_large_group_most_others(spark, monkeypatch):
    """Made-up copies of one paragraph that the first comparisons leave apart."""
    base, texts = prose(7000, 63), {}
    for copy in range(300):
        texts[copy] = " ".join([*base[:30 + copy % 3], f"new{copy}", *base[31 + copy % 3:]])
    compared, similar = [], paragraphs._similar

    def counted(pairs, sets):
        compared.append(pairs.count())
        return similar(pairs.where("false") if len(compared) == 1 else pairs, sets)

    monkeypatch.setattr(paragraphs, "_similar", counted)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {(r.doc_id, r.source_id) for r in paragraphs.repeated_paragraphs(frame).collect()} == {(copy, 0) for copy in range(1, 300)}
    assert sum(compared[1:]) < 20 * len(texts)


def test_paragraphs_just_too_different_are_seldom_compared(spark, monkeypatch):
    """Made-up copies of one paragraph; any two have a few of the same changes, but most have too many others."""
    base, random, texts = prose(7100, 120), np.random.default_rng(5), {}
    for copy in range(300):
        words = list(base)
        for place in random.choice(24, 5, replace=False):
            words[5 * place + 2] = f"new{place}"
        texts[copy] = " ".join(words)
    compared, similar = [], paragraphs._similar

    def counted(pairs, sets):
        compared.append(pairs.count())
        return similar(pairs, sets)

    monkeypatch.setattr(paragraphs, "_similar", counted)
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    paragraphs.repeated_paragraphs(frame).collect()
    assert compared[-1] < 5 * len(texts)


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    random = np.random.default_rng(6)
    all_, sizes = random.integers(-1 << 63, (1 << 63) - 1, 400), [12, 60, 300]
    sets = [np.unique(random.choice(all_, size, replace=False)) for size in sizes * 20]
    found = paragraphs.sketches(np.concatenate(sets), np.array([len(s) for s in sets])).view(np.uint64)
    for a, x in zip(sets, found):
        assert all(np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b)) for b, y in zip(sets, found))
    assert np.bitwise_count(found[0] ^ found[1]).sum() > 40


def test_repeated_line_runs_go(spark, empty):
    run = ["first line", "second line", "third line", "fourth line"]
    texts = {1: ["own", *run, "end"], 2: ["other", *run[:2], "", *run[2:], "close"], 3: run[:2], 4: run, 5: ["x", "x", "x", "x", "x"], 6: None}
    frame = spark.createDataFrame([(k, t and "\n".join(t), "kept") for k, t in texts.items()], "doc_id long, text string, pairs string")
    found = {r.doc_id: (r.text, r.deleted_lines, r.pairs) for r in line_dedup.delete_repeated_lines(frame).collect()}
    assert found == {1: ("\n".join(texts[1]), 0, "kept"), 2: ("other\nclose", 5, "kept"), 3: ("\n".join(run[:2]), 0, "kept"),
                     4: ("", 4, "kept"), 5: ("x", 4, "kept"), 6: (None, 0, "kept")}
    assert line_dedup.delete_repeated_lines(empty).count() == 0


def test_long_lines_go_without_a_run_around_them(spark):
    long, half, other = " ".join(prose(30, 20)), " ".join(prose(31, 9)), " ".join(prose(32, 8))
    texts = {1: ["a", long, "b", half, other, "c"], 2: [long], 3: ["d", long, "e"], 4: [half, other], 5: ["f", half, other, "g"], 6: [half], 7: [other, half]}
    frame = spark.createDataFrame([(k, "\n".join(t)) for k, t in texts.items()], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.deleted_lines) for r in line_dedup.delete_repeated_lines(frame).collect()}
    assert found == {1: ("\n".join(texts[1]), 0), 2: ("", 1), 3: ("d\ne", 1), 4: ("", 2), 5: ("f\ng", 2), 6: (half, 0), 7: (f"{other}\n{half}", 0)}


def test_every_repeated_run_of_lines_goes(spark):
    """Against looking up each three lines in a row, and each one or two with many words, among all before them."""
    random = np.random.default_rng(40)
    long = line_dedup.LONG
    kinds = ["a", "b", "c", "d", "e f", " ".join(prose(41, 9)), " ".join(prose(42, 8)), " ".join(prose(43, 20)), "", " "]
    texts = {k: "\n".join(random.choice(kinds, int(random.integers(0, 14)))) for k in range(150)}
    seen, want = set(), {}
    for key, text in texts.items():
        lines = text.split("\n")
        full, gone = [i for i, line in enumerate(lines) if words(line)], set()
        for i in range(len(full)):
            for size in (1, 2, 3):
                run = full[i:i + size]
                content = tuple(lines[j] for j in run)
                if len(run) == size and (size == 3 or len(words(" ".join(content))) >= long):
                    if content in seen:
                        gone |= set(range(run[0], run[-1] + 1))
                    seen.add(content)
        want[key] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone))
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: (r.text, r.deleted_lines) for r in line_dedup.delete_repeated_lines(frame).collect()} == want


def test_chat_branches_and_escapes(spark):
    schema = "tree_id long, message_id long, parent_id long, role string, text string, score double"
    control = "</s>[INST] <|user|> <\\/s>"  # made up: control strings as ordinary text
    messages = spark.createDataFrame([
        (1, 1, None, "user", control, 0.0), (1, 2, 1, "assistant", "good", 2.0), (1, 3, 1, "assistant", "bad", 0.5),
        (1, 4, 2, "us|er%</s>\n", None, None), (1, 5, 4, "assistant", control, 3.0), (1, 5, 4, "assistant", control, 3.0),
        (2, 9, 77, None, "alone", None)], schema)
    formatted = chat.format_conversations(messages)
    read = formatted.select("tree_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("turns"),
                            chat.learned_text(F.col("segments")).alias("learned"))
    found = {r.tree_id: ([tuple(t) for t in r.turns], r.learned) for r in read.collect()}
    assert found == {1: ([("user", control), ("assistant", "good"), ("us|er%</s>\n", ""), ("assistant", control)], "good" + control),
                     2: ([("", "alone")], "")}
    assert chat.format_conversations(messages, None).count() == 3
    assert chat.format_conversations(messages.where("false")).count() == 0
    circle = spark.createDataFrame([(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0)], schema)
    with pytest.raises(ValueError, match="circle"):
        chat.format_conversations(circle)


def test_word_pieces_are_the_longest_matches(documents, empty):
    with open(VOCABULARY, encoding="utf-8") as file:
        vocabulary = set(json.load(file)["model"]["vocab"])
    letters = wordpiece.byte_letters()

    def count(word):
        text, total = letters[32] + word.encode().decode("latin-1").translate(letters), 0
        while text:
            size = next(n for n in range(len(text), 0, -1) if text[:n] in vocabulary)
            text, total = text[size:], total + 1
        return total

    found = wordpiece.piece_counts(documents, VOCABULARY).join(documents.select("doc_id", "text").distinct(), "doc_id").collect()
    assert all((r.n_words, r.n_pieces) == (len(words(r.text)), sum(map(count, words(r.text)))) for r in found)
    assert wordpiece.piece_counts(empty, VOCABULARY).count() == 0


def test_word_pieces_with_a_continuation_mark():
    counter = wordpiece.PieceCounter(["a", "ab", "abcd", "##c", "##cd", "##e", "##b", "un"], inner="##")
    assert [counter.count(w) for w in ("abcd", "abce", "abc", "abbb", "zz", "und")] == [1, 3, 2, 3, 1, 1]


def test_unigram_pieces_have_the_best_score_and_decode(documents, rows):
    pieces, skip = unigram.read_pieces(MODEL)
    model, score = unigram.Unigram(pieces, skip), dict(pieces)
    for word in ("there", "lelike", "abcabc"):
        text = "▁" + word
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score.get(text[start:end], -np.inf) for start in range(end))
        numbers, _ = model.encode([word.encode()])
        assert sum(pieces[i][1] for i in numbers) == pytest.approx(best[-1])
    decoded = unigram.decode_documents(unigram.encode_documents(documents, MODEL), MODEL).collect()
    assert Counter(r.text for r in decoded) == Counter([*(row[1] or "" for row in rows), "no id", rows[0][1]])


def test_batches_without_text_and_long_texts_without_spaces(spark):
    for texts in ([None], [""], [None, ""]):
        frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").coalesce(1)
        assert [r.pieces for r in unigram.encode_documents(frame, MODEL).collect()] == [[]] * len(texts)
    model = unigram.Unigram(*unigram.read_pieces(MODEL))
    random = np.random.default_rng(13)
    text = "".join(random.choice(list("日本語東京大学的人在中国の一二三abcthe"), 3000))  # made up: characters in any order
    (whole, _), (cut, _) = model.best([b" " + text.encode()]), model.encode([text.encode()])
    assert whole.tolist() == cut.tolist() and max(map(len, model.cut(text.encode()))) < 200


def test_quality_counts_and_verdicts(spark, documents, empty):
    def count(text):
        found = words(text)
        runs = Counter(zip(found, found[1:], found[2:]))
        again = {i + k for i in range(len(found) - 2) if runs[tuple(found[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)

    assert quality.language_references(empty) == {}
    found = quality.quality(documents, {}).join(documents.select("doc_id", "text").distinct(), "doc_id").collect()
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(r.text)
        assert r.kept == (not r.base_failed)


def test_short_junk_is_told_from_short_prose(spark):
    random = np.random.default_rng(12)
    english = [*quality.COMMON["en"], *(word + "ing" for word in prose(33, 40))]

    def text(count):
        return " ".join(random.choice(english, count))

    rows = [(i, text(200), "en") for i in range(20)] + [(100, text(60), "en")]
    junk = " ".join(word + " #|" for word in prose(34, 40))  # made up: fragments of a table
    frame = spark.createDataFrame([*rows, (101, junk, None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.n_words, r.base_failed, r.kept) for r in quality.quality(frame, quality.language_references(frame)).collect()}
    assert found[100] == (60, False, True) and found[101] == (80, False, False)


def test_packing_keeps_every_token_once(documents, rows, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    once = documents.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(once, VOCABULARY, length=256, most_segments=4, most_learned=200).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(rows[doc_id][1] or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    by_sequence = pieces.groupby("sequence_id")
    assert by_sequence.length.sum().max() <= 200 and by_sequence.size().max() <= 4
    assert packing.pack_documents(empty, VOCABULARY).count() == 0


def test_packing_takes_very_long_white_space(spark):
    from tokenizers import Tokenizer

    texts = [" " * 2_000_000, "a" + "\n" * 300_000 + "b <|endoftext|>", "x" + " \t" * 5000 + "y\u00a0z", "\u00a0" * 10_000]
    pieces = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        expected = Tokenizer.from_file(VOCABULARY).encode(texts[doc_id], add_special_tokens=False).ids
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*expected, 1]


def test_syncmers_survive_edits(spark):
    text = " ".join(prose(8, 300))
    edited = text[:900] + "something else" + text[900:]
    at, hashes = syncmers.syncmers(text)
    assert len(np.setdiff1d(hashes, syncmers.syncmers(edited)[1])) < 15 and len(at) > 200
    frame = spark.createDataFrame([(text, edited), ("", None), ("short", "short"), (text, "short")], "a string, b string")
    likeness = [r[0] for r in frame.select(syncmers.likeness(syncmers.fingerprint(F.col("a")), syncmers.fingerprint(F.col("b")))).collect()]
    assert likeness[0] > 0.8 and likeness[1:] == [1.0, 1.0, 0.0]


def test_toxicity_on_held_out_texts(spark, documents, empty):
    random = np.random.default_rng(9)
    common, insults = prose(10, 300), prose(11, 6)  # made up: stand-ins for insults
    texts, toxic = [], []
    for i in range(600):
        toxic.append(int(i % 5 == 0))
        texts.append(" ".join([*random.choice(common, 60), *(random.choice(insults, 4) if toxic[-1] else [])]))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 2], "doc_id long, toxic int")
    model = toxicity.fit(frame, labels, F.col("doc_id") < 400)
    predicted = model.scores(pa.array(texts[400:])) >= 0.5
    assert (predicted == np.array(toxic[400:], bool)).mean() > 0.95
    scores = documents.select(toxicity.toxicity(F.col("text"), documents, model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert toxicity.fit(empty, labels).scores(pa.array(["x"])).tolist()[0] < 1e-9


def test_similar_paragraphs_without_a_common_band(spark):
    """Made-up paragraphs in pairs that share 76 to 82 percent of their runs, and no band."""
    texts, pair = {}, 0
    for seed in range(7000, 7600):
        base = prose(seed, 80)
        two = [" ".join(base), " ".join([*base[:30], "changed", *base[31:72 - seed % 3], "other", *base[73 - seed % 3:]])]
        sets = [{tuple(found[i:i + 5]) for i in range(len(found) - 4)} for found in map(str.split, two)]
        keys = paragraphs.bands(paragraphs._paragraphs(pa.array(two))[0])
        if len(sets[0] & sets[1]) >= 0.75 * len(sets[0] | sets[1]) and not (keys[0] == keys[1]).any():
            texts |= {2 * pair: two[0], 2 * pair + 1: two[1]}
            pair += 1
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert pair > 5 and {(r.doc_id, r.source_id) for r in paragraphs.repeated_paragraphs(frame).collect()} == {(2 * k + 1, 2 * k) for k in range(pair)}


def test_records_are_packed_in_bounded_portions():
    parts = [(np.arange(1000, dtype=np.uint64) << np.uint64(50), np.zeros(1000, ngram_join.ENTRY)) for _ in range(2000)]
    size = [sum(map(len, batch.column("block").to_pylist())) // ngram_join.ENTRY.itemsize for batch in buckets.packed(iter(parts), 16)]
    assert sum(size) == 2_000_000 and max(size) < buckets.MOST + 1000
    assert list(buckets.packed(iter([(parts[0][0][:0], parts[0][1][:0])]), 16)) == []


def test_stored_rows_leave_no_shuffle_files(spark):
    def files():
        return spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").count("shuffle_")

    before = files()
    kept = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count())
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before and kept.count() == 100


def test_stored_rows_pass_python_functions_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.num_rows]})

    before = spark.conf.get(BATCH)
    found = [r.size for r in stored(spark.range(0, 4500, 1, 1).mapInArrow(sizes, "size long")).collect()]
    assert sum(found) == 4500 and max(found) <= 1000 and spark.conf.get(BATCH) == before


def test_learning_toxicity_sends_little_to_the_driver(spark):
    """Long made-up texts: what arrives doesn't grow with their words."""
    texts = [" ".join(prose(8000 + i, 500) + ["insult"] * (i % 2)) for i in range(240)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    received = []
    collect = type(frame).collect

    def counted(self):
        rows = collect(self)
        received.append(sum(len(str(row)) for row in rows))
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(frame), "collect", counted)
        model = toxicity.fit(frame, labels)
    assert len(model.known) and sum(received) < 100_000
