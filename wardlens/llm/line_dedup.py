"""Delete runs of lines that an earlier document, or an earlier place, already has.

Every two lines in a row have a hash, and of every two such hashes in a row the
smaller is kept (winnowing).  So any repeated run of three lines or more keeps a
hash in common with each earlier copy, however the documents around it differ.
A kept hash is looked up twice, with the line before and with the line after.  That
extends a match both ways: each line of a run is compared with the first copy that
has its neighbours too, which needn't be the first copy of the rest.  Lines, and two
lines in a row, of ``LONG`` words or more are looked up by themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.storage import stored
from wardlens.llm.textbytes import SPACE, lists, mix, raw, slices, words

BREAK = np.zeros(256, bool)
BREAK[0x0A] = True
LONG = 16  # words; repeats of one or two lines with fewer are common phrases, which stay


def _marks(documents: DataFrame) -> DataFrame:
    """doc_id, and for each run of lines to look up: keys (its hash), here (its first line), low, high (its line numbers in the text).

    ``here`` counts lines with a word only.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                data, at = raw(part.column("text"))
                found = words(part.column("text"), lower=False, space=BREAK)
                begins = ~SPACE[data]
                begins[1:] &= SPACE[data[:-1]]
                begins[at[at < len(data)]] = ~SPACE[data[at[at < len(data)]]]
                begins = np.concatenate([[0], np.cumsum(begins)])
                breaks = np.concatenate([[0], np.cumsum(data == 0x0A)])
                n_words = begins[found.ends] - begins[found.starts]
                full = n_words > 0
                n_words = n_words[full]
                text = np.repeat(np.arange(part.num_rows), np.diff(found.first))[full]
                lines = found.hashes[full]
                place = (breaks[found.starts[full]] - breaks[at[text]]).astype(np.int32)
                first = np.searchsorted(text, np.arange(part.num_rows + 1))
                pair = mix(lines[:-1] * np.uint64(3) + lines[1:])
                inside = text[:-1] == text[1:]  # this line and the next lie in one text
                both = inside[:-1] & inside[1:]
                smaller = pair[:-1] < pair[1:]
                kept = np.zeros(len(pair), bool)
                kept[:-1] |= both & smaller
                kept[1:] |= both & ~smaller
                kept = np.flatnonzero(kept)
                before, after = kept[kept > 0], kept[kept < len(both)]
                before, after = before[inside[before - 1]], after[both[after]]
                long = np.flatnonzero(n_words >= LONG)
                two = np.flatnonzero(inside & (n_words[:-1] + n_words[1:] >= LONG))
                here = np.concatenate([before - 1, after, two, long])
                last = np.concatenate([before + 1, after + 2, two + 1, long])
                keys = np.concatenate([mix(pair[before] * np.uint64(5) + lines[before - 1]), mix(pair[after] * np.uint64(7) + lines[after + 2]),
                                       pair[two], mix(lines[long] + np.uint64(1))])
                order = np.argsort(here, kind="stable")
                here, last, keys = here[order], last[order], keys[order]
                own = np.searchsorted(here, first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists(keys.view(np.int64), own, pa.int64()), lists((here - first[text[here]]).astype(np.int32), own, pa.int32()),
                     lists(place[here], own, pa.int32()), lists(place[last], own, pa.int32())], ["doc_id", "keys", "here", "low", "high"])

    return (documents.select("doc_id", "text").where("doc_id is not null and text is not null")
            .mapInArrow(find, "doc_id long, keys array<long>, here array<int>, low array<int>, high array<int>"))


#: Ranges of lines (an array ``cuts`` of low, high) as few as they can be, so that each line is compared with few.
JOINED = """aggregate(sort_array(cuts), cast(array() as array<struct<low: int, high: int>>), (runs, c) ->
    if(c.low <= try_element_at(runs, -1).high + 1,
       concat(slice(runs, 1, size(runs) - 1), array(named_struct('low', try_element_at(runs, -1).low, 'high', greatest(try_element_at(runs, -1).high, c.high)))),
       concat(runs, array(named_struct('low', c.low, 'high', c.high)))))"""


def delete_repeated_lines(documents: DataFrame) -> DataFrame:
    """All columns of ``documents``, with later copies of line runs deleted from text, and deleted_lines.

    A run has three lines with a word or ``LONG`` words at least; lines without a word go with the run around them.
    The copy with the smallest (doc_id, line) stays.  Rows with a null id or text stay as they
    are, and rows of one id count as one document.  A text that is all copies becomes empty.
    """
    marks = (stored(_marks(documents).dropDuplicates(["doc_id"]))
             .select("doc_id", F.inline(F.arrays_zip("keys", "here", "low", "high"))))
    first = (marks.groupBy("keys").agg(F.min(F.struct("doc_id", "here")).alias("first"), F.count("*").alias("copies"))
             .where("copies > 1").select("keys", "first"))
    cuts = (marks.join(first, "keys").where(F.struct("doc_id", "here") != F.col("first"))
            .groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("cuts"))
            .select("doc_id", F.expr(JOINED).alias("cuts")))
    names = documents.columns
    cuts = cuts.select(F.col("doc_id").alias("__cut_id"), F.col("cuts").alias("__cuts"))
    joined = documents.join(cuts, documents["doc_id"] == F.col("__cut_id"), "left")
    stay = F.expr("filter(split(text, '\\n'), (l, i) -> not exists(__cuts, c -> i between c.low and c.high))")
    text = F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.array_join(stay, "\n"))
    gone = F.when(F.col("__cuts").isNull(), F.lit(0)).otherwise(F.size(F.split("text", "\n")) - F.size(stay))
    return joined.select(*(text.alias(c) if c == "text" else F.col(c) for c in names if c != "deleted_lines"),
                         gone.cast("long").alias("deleted_lines"))
