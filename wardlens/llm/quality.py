"""Rules that tell natural prose from junk.

Simple counts reject texts that are short or repeat themselves.  The others are
compared with their language: the mix of character classes and of common words in
a text must not be far (by Jensen-Shannon distance) from that of the corpus.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
#: The most common words of some languages; every other word counts as one more class.
COMMON = {
    "en": "the of and to in is that for it as with on be at by this are was".split(),
    "de": "der die das und in zu den mit von ist sich auf für nicht ein eine im dem".split(),
    "fr": "de la le et les des en un une du que est pour qui dans au par sur".split(),
    "es": "de la que el en y los se del las un por con una su para es al".split(),
}
WORDS = sorted({word for words in COMMON.values() for word in words})
#: Character classes by the characters they hold; vowels count apart from other letters, and the rest is one more class.
CLASSES = {
    "vowels": "aeiouAEIOU",
    "letters": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": "0123456789",
    "stops": ".,;:!?'\"()-",
    "symbols": SYMBOLS,
}
REFERENCE_WORDS = 100  # shorter texts are too noisy to tell what a language is like
FAR = {"class": 0.13, "word": 0.25}  # prose strays this far in one of the two at times, junk in both


def _long_array(values: list[float]) -> str:
    return "array(" + ", ".join(f"{v!r}D" for v in values) + ")"


def _distance(shares: str, reference: str) -> str:
    """Jensen-Shannon distance of two histograms (arrays of shares), 0 to 1."""
    part = "if(a > 0, a * log2(2 * a / (a + b)), 0D) + if(b > 0, b * log2(2 * b / (a + b)), 0D)"
    return f"sqrt(greatest(0D, aggregate(zip_with({shares}, {reference}, (a, b) -> {part}), 0D, (s, x) -> s + x) / 2))"


def histograms(documents: DataFrame) -> DataFrame:
    """Adds the words of each text, their number, and its shares by character class and common word."""
    listed = ", ".join(f"'{word}'" for word in WORDS)
    classes = [F.length(F.regexp_replace("text", "[^" + "".join("\\" + c if not c.isalnum() else c for c in chars) + "]+", ""))
               for chars in CLASSES.values()]
    return (documents
            .withColumn("words", F.expr(f"filter(split(text, '{SPACE}'), w -> w <> '')"))
            .withColumn("n_words", F.size("words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
            .withColumn("counts", F.array(*classes))
            .withColumn("n_symbols", F.element_at("counts", -1).cast("long"))
            .withColumn("by_class", F.expr("transform(counts, (x, i) -> if(i = 1, x - counts[0], x))"))
            # Each listed word is added once, so that in order its first place tells how many stand before it.
            .withColumn("common", F.expr(f"sort_array(concat(filter(transform(words, w -> lower(w)), w -> w in ({listed})), array({listed})))"))
            .withColumn("places", F.expr(f"transform(array({listed}), w -> array_position(common, w))"))
            .withColumn("by_word", F.expr("transform(places, (p, i) -> coalesce(get(places, i + 1), size(common) + 1L) - p - 1)"))
            .withColumn("class_shares", F.expr("transform(concat(by_class, array(word_chars - aggregate(by_class, 0L, (s, x) -> s + x))), x -> x / greatest(word_chars, 1L))"))
            .withColumn("word_shares", F.expr("transform(concat(by_word, array(n_words - aggregate(by_word, 0L, (s, x) -> s + x))), x -> x / greatest(n_words, 1L))"))
            .drop("places", "common", "counts", "by_class", "by_word"))


def language_references(documents: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Mean shares by character class and by common word of each language in ``COMMON``."""
    sizes = {"class_shares": len(CLASSES) + 1, "word_shares": len(WORDS) + 1}
    means = [F.array(*(F.avg(F.col(name)[i]) for i in range(size))).alias(name) for name, size in sizes.items()]
    rows = (histograms(documents.select(F.coalesce("text", F.lit("")).alias("text"), "lang").where(F.col("lang").isin(*COMMON)))
            .where(F.col("n_words") >= REFERENCE_WORDS).groupBy("lang").agg(*means).collect())
    return {row.lang: (row.class_shares, row.word_shares) for row in rows}


def quality(documents: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """Counts and verdict per document (doc_id, text, lang; other columns are ignored).

    n_words; word_chars: characters in words; n_symbols: characters of ``SYMBOLS``;
    n_dup_lines: lines with a word that equal an earlier line; n_repeat_words: words in runs
    of three that the text has at least twice; base_failed: fewer than 50 words, or more than
    half of them repeated; class_distance and word_distance: from the nearest reference;
    kept: neither base_failed nor far from every language in both.
    A null text has no words; repeated rows each give a row.  Without references (an empty
    corpus, or none in a listed language) the distances are null and only the counts decide.
    """
    found = histograms(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    # A run of three words is one hash; sorted, equal ones stand side by side.
    found = (found
             .withColumn("hashes", F.expr("transform(words, w -> xxhash64(w))"))
             .withColumn("runs", F.expr("""if(n_words < 4, array(), sort_array(transform(sequence(0, int(n_words) - 3),
                 i -> struct(xxhash64(get(hashes, i), get(hashes, i + 1), get(hashes, i + 2)) as run, i as at))))"""))
             .withColumn("again", F.expr("""sort_array(transform(filter(runs, (x, i) ->
                 coalesce(get(runs, i + 1).run = x.run, false) or coalesce(get(runs, i - 1).run = x.run, false)), x -> x.at))"""))
             .withColumn("n_repeat_words", F.expr("""aggregate(transform(again,
                 (p, i) -> least(3, coalesce(get(again, i + 1) - p, 3))), 0L, (s, x) -> s + x)"""))
             .withColumn("lines", F.expr(r"filter(split(text, '\n'), l -> l rlike '[^ \t-\r]')"))
             .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
             .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")))
    for i, name in enumerate(("class", "word")):
        far = [_distance(f"{name}_shares", _long_array(pair[i])) for pair in references.values()]
        found = found.withColumn(f"{name}_distance", F.expr(f"array_min(array({', '.join(far)}))" if far else "double(null)"))
    near = F.coalesce((F.col("class_distance") <= FAR["class"]) | (F.col("word_distance") <= FAR["word"]), F.lit(True))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & near).alias("kept"),
                        "class_distance", "word_distance")
