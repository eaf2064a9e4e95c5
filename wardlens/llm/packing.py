"""Pack tokenized examples into sequences of one length with little padding.

An example needs several things of a sequence at once: tokens, one segment, and a
share of the tokens that bear loss.  Into each sequence goes, again and again, the
example whose needs point most along what is left (the largest dot product).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardlens.llm.wordpiece import byte_letters

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space, then the rest: tokens never go on from the rest of one part into the next.
PART = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
#: With other white space the parts may join, and special tokens must be seen whole.
WHOLE = re.compile("[\\x1c-\\x1f\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]")
LONG = 4096
LONG_SPACE = re.compile(rf"\s{{{LONG}}}")
REMEMBERED = 1 << 19
END = np.uint32(1).tobytes()
WAITING = 1024  # examples that a task chooses from
SHORTEST = 16  # tokens; no example is cut to fill a smaller gap


class Encoder(dict):
    """Token ids (little-endian, 32 bits) by a byte-level vocabulary, remembered by word."""

    def __init__(self, vocabulary: str) -> None:
        import tiktoken

        super().__init__()
        self.vocabulary, self.other = vocabulary, None
        content = json.loads(vocabulary)
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        byte = {letter: value for value, letter in byte_letters().items()}
        ranks = {bytes(map(byte.__getitem__, piece)): rank for piece, rank in content["model"]["vocab"].items()
                 if piece not in self.special}
        self.tokens = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self._slowly(part) if len(part) >= LONG and LONG_SPACE.search(part) else self.tokens.encode_ordinary(part)
        found = self[part] = np.array(found, "<u4").tobytes()
        return found

    def _slowly(self, text: str) -> list[int]:
        """The same ids from a library that long white space doesn't exhaust."""
        from tokenizers import Tokenizer

        if self.other is None:
            self.other = Tokenizer.from_str(self.vocabulary)
        return self.other.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        if WHOLE.search(text) or any(token in text for token in self.special):
            found = self._slowly(text) if LONG_SPACE.search(text) else self.tokens.encode(text, allowed_special="all")
            return np.array(found, "<u4").tobytes()
        return b"".join(map(self.__getitem__, PART.findall(text)))


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


class Packer:
    """Sequences filled from the examples that wait; one per task.

    An example is (id, ids, first learned token).  Long ones are cut at the sequence length,
    and another is cut when a gap is left that none fits.
    """

    def __init__(self, length: int, segments: int, learned: int, number: int) -> None:
        self.limits = np.array([length, segments, learned], float)
        self.length, self.number = length, number
        self.pieces: list[tuple] = []
        self.needs = np.zeros((0, 3))

    def add(self, examples: list[tuple[int | None, bytes, int]]) -> Iterator[tuple]:
        new = []
        for doc_id, ids, learned in examples:
            size = len(ids) // 4
            step = int(min(self.length, self.limits[2]))
            for start in range(0, size, step):
                piece = (doc_id, start, min(size, start + step), ids, learned)
                if piece[2] - start == self.length:
                    yield from self._close([piece])
                else:
                    new.append(piece)
        self._wait(new)
        while len(self.pieces) > WAITING:
            yield from self.fill()

    def _wait(self, new: list[tuple]) -> None:
        if new:
            needs = [(stop - start, 1, max(0, stop - max(start, learned))) for _, start, stop, _, learned in new]
            self.pieces += new
            self.needs = np.concatenate([self.needs, np.array(needs, float)])

    def fill(self) -> Iterator[tuple]:
        """One sequence from the waiting pieces."""
        left, chosen = self.limits.copy(), []
        open_ = np.ones(len(self.pieces), bool)
        while True:
            fits = np.flatnonzero(open_ & (self.needs <= left).all(axis=1))
            if not len(fits):
                break
            best = fits[np.argmax((self.needs[fits] / self.limits) @ (left / self.limits))]
            open_[best] = False
            left -= self.needs[best]
            chosen.append(self.pieces[best])
        gap, rest = int(min(left[0], left[2])), []
        if open_.any() and gap >= SHORTEST and left[1] >= 1:
            best = int(np.argmax(np.where(open_, self.needs[:, 0], -1)))
            doc_id, start, stop, ids, learned = self.pieces[best]
            if stop - start > gap:
                open_[best] = False
                chosen.append((doc_id, start, start + gap, ids, learned))
                rest = [(doc_id, start + gap, stop, ids, learned)]
        self.pieces = [self.pieces[i] for i in np.flatnonzero(open_)]
        self.needs = self.needs[open_]
        self._wait(rest)
        yield from self._close(chosen)

    def _close(self, chosen: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, stop, ids, _ in chosen:
            yield doc_id, start, stop - start, ids[4 * start:4 * stop], len(ids) // 4, self.number, offset
            offset += stop - start
        self.number += 1


def pack_documents(documents: DataFrame, vocabulary_path: str, *, length: int = 2048, most_segments: int = 256,
                   most_learned: int | None = None, prompt: str | None = None) -> DataFrame:
    """Token sequences of at most ``length`` tokens, one row per piece of a document.

    doc_id; start: the document's tokens before the piece; length; ids: its tokens
    (little-endian, 32 bits each); doc_tokens: all of the document, with an end token (1);
    sequence_id; offset: where the piece begins in its sequence.  Sequences hold at most
    ``most_segments`` pieces and ``most_learned`` loss-bearing tokens (all by default); the
    tokens of a text column ``prompt`` stand before the text's and bear no loss.  Each task packs
    the rows it reads, so that nothing is shuffled, and leaves one sequence partly filled.
    Null texts count as empty: just the end token.  Repeated rows are packed each.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        packer = Packer(length, most_segments, most_learned or length, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for begin in range(0, batch.num_rows, WAITING):
                examples = []
                for doc_id, text, before in zip(*(column.to_pylist() for column in batch.slice(begin, WAITING).columns)):
                    first = encoder.encode(before or "")
                    examples.append((doc_id, first + encoder.encode(text or "") + END, len(first) // 4))
                if rows := list(packer.add(examples)):
                    yield table(rows)
        rows = []
        while packer.pieces:
            rows += packer.fill()
        if rows:
            yield table(rows)

    texts = documents.selectExpr("doc_id", "text", f"`{prompt}` as prompt" if prompt else "'' as prompt")
    return texts.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
