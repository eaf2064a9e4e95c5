"""Encode texts into unigram pieces and decode them again, exactly.

The best segmentation maximises the sum of the pieces' log scores (Viterbi).
Pieces are looked up in a double-array trie over UTF-8 bytes.  Characters without
a piece are written as byte pieces, so decoding gives the text back whole.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardlens.llm.textbytes import lists, slices

MARK = "▁"  # stands for a space in pieces
UNKNOWN = 10.0  # a character without a piece scores this much less than the worst piece
LONG = 256  # bytes; longer stretches without spaces are cut further where no piece can lie
CHUNK = re.compile(rb" *[^ ]+| +")
Piece = tuple[str, float]


class DoubleArray:
    """A trie in two arrays: the child of node s for byte b is base[s] + b if check there is s."""

    def __init__(self, keys: Sequence[bytes]) -> None:
        self.base, self.check, self.value = [0] * 1024, [-1] * 1024, [-1] * 1024
        self.check[0] = 0
        order = sorted(range(len(keys)), key=keys.__getitem__)
        free = dense = 256  # lower places would need a base below 1
        pending = [(0, 0, len(order), 0)]
        while pending:
            node, begin, end, depth = pending.pop()
            if begin < end and len(keys[order[begin]]) == depth:
                self.value[node] = order[begin]
                begin += 1
            groups: list[tuple[int, int, int]] = []
            for i in range(begin, end):
                byte = keys[order[i]][depth]
                if not groups or groups[-1][0] != byte:
                    groups.append((byte, i, i + 1))
                else:
                    groups[-1] = (byte, groups[-1][1], i + 1)
            if not groups:
                continue
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            base = tried = max(1, (free if len(groups) == 1 else max(free, dense)) - groups[0][0])
            while True:
                self._grow(base + 256)
                if all(self.check[base + byte] < 0 for byte, _, _ in groups):
                    break
                base += 1
            if base - tried > 64:  # few gaps fit several children there: begin later next time
                dense = base + groups[0][0]
            self.base[node] = base
            for byte, low, high in groups:
                self.check[base + byte] = node
                pending.append((base + byte, low, high, depth + 1))
        self._grow(max(self.base) + 257)

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = size + len(self.check) // 2 - len(self.check)
            self.base += [0] * more
            self.check += [-1] * more
            self.value += [-1] * more

    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return tuple(np.array(x, np.int32) for x in (self.base, self.check, self.value))


class Unigram:
    """Best segmentations of many text chunks at once.

    ``pieces``: (text, log score) by number; byte pieces are called ``<0x00>`` to
    ``<0xFF>``; ``skip`` holds the numbers of control pieces, never used.
    """

    def __init__(self, pieces: Sequence[Piece], skip: frozenset[int]) -> None:
        byte_pieces = [-1] * 256
        self.text: list[bytes] = []
        usable = []
        for number, (piece, _) in enumerate(pieces):
            byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
            if byte and number not in skip:
                byte_pieces[int(byte[1], 16)] = number
                self.text.append(bytes([int(byte[1], 16)]))
            else:
                self.text.append(piece.replace(MARK, " ").encode())
                if number not in skip:
                    usable.append(number)
        if -1 in byte_pieces:
            raise ValueError("The vocabulary must have a piece for each of the 256 bytes.")
        self.bytes = np.array(byte_pieces)
        self.base, self.check, self.value = DoubleArray([self.text[number] for number in usable]).arrays()
        self.number = np.array(usable)
        self.score = np.array([float(pieces[number][1]) for number in usable])
        self.fallback = min(self.score, default=0.0) - UNKNOWN
        usable_texts = [self.text[number].decode() for number in usable]
        self.pairs = {pair for text in usable_texts for pair in zip(text, text[1:])}
        self.whole = any(b" " in piece.lstrip(b" ") for piece in map(self.text.__getitem__, usable))

    def best(self, chunks: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of the best-scoring segmentation of each chunk, and where each chunk's begin.

        All chunks move on together, one byte at a time; of equal scores the longest last piece wins.
        """
        if not chunks:
            return np.zeros(0, np.int32), np.zeros(1, np.int64)
        size = np.array([len(c) for c in chunks])
        order = np.argsort(-size, kind="stable")
        longest = int(size.max(initial=0))
        first = np.concatenate([[0], np.cumsum(size + 1)])[:-1]
        data = np.frombuffer(b"\0".join([*chunks, b""]), np.uint8).astype(np.int32)
        follows = np.append(data & 0xC0 == 0x80, [False] * 4)
        widths = 1 + follows[1:-3] * (1 + follows[2:-2] * (1 + follows[3:-1] * 1))
        score, came, by = np.full(len(data), -np.inf), np.zeros(len(data), np.int64), np.zeros(len(data), np.int64)
        score[first] = 0.0
        sizes = -size[order]
        for at in range(longest):
            some = order[:np.searchsorted(sizes, -at)]
            start = first[some] + at
            inner, width = follows[start], widths[start]
            single = inner.copy()
            here, node, left, origin = start, np.zeros(len(start), np.int32), size[some] - at, np.arange(len(start))
            depth = 0
            while len(here):
                child = self.base[node] + data[here + depth]
                good = np.flatnonzero((self.check[child] == node) & (depth < left))
                here, node, left, origin = here[good], child[good], left[good], origin[good]
                depth += 1
                key = self.value[node]
                full = np.flatnonzero(key >= 0)
                single[origin[full][width[origin[full]] == depth]] = True
                end, new = here[full] + depth, score[here[full]] + self.score[key[full]]
                better = np.flatnonzero(new > score[end])
                end = end[better]
                score[end], came[end], by[end] = new[better], here[full][better], self.number[key[full][better]]
            # The bytes of a character without a piece: the first costs, the others follow.
            cost = np.where(inner, 0.0, self.fallback)
            new = score[start] + cost
            lone = (inner | ~single) & (new > score[start + 1])
            start = start[lone]
            score[start + 1], came[start + 1], by[start + 1] = new[lone], start, self.bytes[data[start]]
        place, begin, who = first + size, first, np.arange(len(chunks))
        steps = []
        while len(who := who[place > begin]):
            place, begin = place[place > begin], begin[place > begin]
            steps.append((who, by[place]))
            place = came[place]
        counts = np.zeros(len(chunks), np.int64)
        for who, _ in steps:
            counts[who] += 1
        starts = np.concatenate([[0], np.cumsum(counts)])
        numbers = np.zeros(starts[-1], np.int32)
        for back, (who, piece) in enumerate(steps):
            numbers[starts[who + 1] - 1 - back] = piece
        return numbers, starts

    def cut(self, chunk: bytes) -> list[bytes]:
        """The chunk cut wherever no piece has its two neighbouring characters in a row."""
        text = chunk.decode()
        cuts = [at for at, pair in enumerate(zip(text, text[1:]), 1) if pair not in self.pairs]
        return [text[a:b].encode() for a, b in zip([0, *cuts], [*cuts, len(text)])]

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of the texts, and where each text's begin.  A text is read with a space before it."""
        index: defaultdict[bytes, int] = defaultdict(count().__next__)
        codes, first = [], [0]
        for text in texts:
            # No piece goes on after an inner space, so the best way through each chunk is best for all.
            parts = CHUNK.findall(b" " + text) if text and not self.whole else [b" " + text] * bool(text)
            if len(text) >= LONG and max(map(len, parts)) >= LONG:
                parts = [piece for part in parts for piece in (self.cut(part) if len(part) >= LONG else [part])]
            codes += map(index.__getitem__, parts)
            first.append(len(codes))
        numbers, starts = self.best(list(index))
        code = np.array(codes, np.int64)
        length = np.diff(starts)[code]
        ends = np.concatenate([[0], np.cumsum(length)])
        flat = numbers[np.repeat(starts[code] - ends[:-1], length) + np.arange(ends[-1])]
        return flat, ends[first]

    def decode(self, numbers: np.ndarray) -> bytes:
        """The text that was encoded."""
        return b"".join(map(self.text.__getitem__, numbers.tolist()))[1:]


@lru_cache(maxsize=1)
def _model(pieces: tuple[Piece, ...], skip: frozenset[int]) -> Unigram:
    return Unigram(pieces, skip)


def read_pieces(model_path: str) -> tuple[tuple[Piece, ...], frozenset[int]]:
    """Pieces with log scores, and the numbers of control and unused ones, of a SentencePiece file.

    Files of merge-based vocabularies store ranks (whole numbers) instead of log
    scores; by Zipf's law, the piece of rank r then scores -log(r).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    numbers = range(model.get_piece_size())
    skip = frozenset(i for i in numbers if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    scores = [model.get_score(i) for i in numbers]
    if all(score == int(score) for score in scores):
        scores = [-math.log(i + 1) for i in numbers]
    return tuple(zip(map(model.id_to_piece, numbers), scores)), skip


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """Piece numbers of every document: doc_id, pieces array<int>.

    A null or empty text has an empty list; repeated rows each give a row; other
    columns are ignored.
    """
    model = documents.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(*model.value)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                flat, first = pieces.encode([t.as_buffer().to_pybytes() if t.is_valid else b""
                                             for t in part.column("text").cast(pa.large_binary())])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists(flat, first, pa.int32())],
                                                 ["doc_id", "pieces"])

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, pieces array<int>")


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """The texts of encoded documents: doc_id, pieces, text (null lists give empty texts)."""
    model = encoded.sparkSession.sparkContext.broadcast(read_pieces(model_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _model(*model.value)
        for batch in batches:
            numbers = batch.column("pieces")
            flat = numbers.flatten().to_numpy(zero_copy_only=False)
            first = np.cumsum([0, *(numbers.value_lengths().fill_null(0).to_pylist())])
            texts = [pieces.decode(flat[a:b]).decode("utf-8", "replace") for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), numbers, pa.array(texts, pa.string())],
                                             ["doc_id", "pieces", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, pieces array<int>, text string")
