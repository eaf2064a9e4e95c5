"""Count the word pieces of texts without building the pieces.

A greedy tokenizer takes the longest vocabulary piece at each place.  A trie with
failure links does so in one pass over a word: each link stores how many pieces
are complete when it is followed, so a count is a sum of stored numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

REMEMBERED = 1 << 18


class PieceCounter(dict):
    """Pieces per word, by greedy longest match.

    ``start`` stands before every word and ``inner`` before every piece that
    continues one (``"##"`` in many vocabularies).  A word that cannot be written
    with the vocabulary counts as one unknown piece.  Words seen are remembered,
    up to ``REMEMBERED`` of them.
    """

    def __init__(self, pieces: Iterable[str], start: str = "", inner: str = "") -> None:
        super().__init__()
        self.start = start
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in pieces:
            if piece and piece != inner:
                ends.add(self._path(piece))
        self.inner = self._path(inner)
        self._link(ends)

    def _path(self, piece: str) -> int:
        node = 0
        for char in piece:
            step = self.next[node]
            if char not in step:
                step[char] = len(self.next)
                self.next.append({})
            node = step[char]
        return node

    def _link(self, ends: set[int]) -> None:
        """Breadth first: where to go on when no child fits, and how many pieces that completes."""
        self.fail = [-1] * len(self.next)
        self.done = [0] * len(self.next)
        level = [0] + [self.inner] * (self.inner > 0)
        skip = set(level)
        while level:
            below = []
            for parent in level:
                for char, node in self.next[parent].items():
                    if node in skip:
                        continue
                    below.append(node)
                    if node in ends:
                        self.fail[node], self.done[node] = self.inner, 1
                        continue
                    back, count = self.fail[parent], self.done[parent]
                    while back >= 0 and char not in self.next[back]:
                        count += self.done[back]
                        back = self.fail[back]
                    if back >= 0:
                        self.fail[node], self.done[node] = self.next[back][char], count
            level = below
        self.steps: list[dict[str, tuple[int, int]]] = [{} for _ in self.next]

    def _step(self, node: int, char: str) -> tuple[int, int]:
        """The node after a character and the pieces completed on the way; node -1: no such piece."""
        origin, total = node, 0
        while node >= 0 and char not in self.next[node]:
            total += self.done[node]
            node = self.fail[node]
        found = self.steps[origin][char] = (self.next[node][char] if node >= 0 else -1, total)
        return found

    def count(self, word: str) -> int:
        node, total, steps = 0, 0, self.steps
        for char in self.start + word:
            node, done = steps[node].get(char) or self._step(node, char)
            if node < 0:
                return 1
            total += done
        while node != self.inner:
            total += self.done[node]
            node = self.fail[node]
            if node < 0:
                return 1
        return total

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.count(self.spell(word))
        return found

    def spell(self, word: bytes) -> str:
        return word.decode()


class ByteLevelCounter(PieceCounter):
    """For vocabularies that write each byte of a text as one printable character."""

    def __init__(self, pieces: Iterable[str]) -> None:
        self.letters = byte_letters()
        super().__init__(pieces, start=self.letters[0x20])

    def spell(self, word: bytes) -> str:
        return word.decode("latin-1").translate(self.letters)


def byte_letters() -> dict[int, str]:
    """Printable Latin-1 characters stand for themselves, the other bytes for U+0100 onwards."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def _counter(vocabulary: str) -> ByteLevelCounter:
    return ByteLevelCounter(json.loads(vocabulary)["model"]["vocab"])


def piece_counts(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Words and greedy word pieces per document: doc_id, n_words, n_pieces.

    ``vocabulary_path``: a byte-level vocabulary in the ``tokenizers`` JSON format,
    read on the driver.  A null or empty text has none of either; repeated rows each
    give a row; other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counter(vocabulary.value)
        for batch in batches:
            words, found = [], []
            for text in batch.column("text"):
                parts = (text.as_buffer() or pa.py_buffer(b"")).to_pybytes().split() if text.is_valid else []
                words.append(len(parts))
                found.append(sum(map(pieces.__getitem__, parts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(found, pa.int64())],
                ["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_pieces long")
