"""Token counts of a unigram tokenizer without building its tokens.

An Aho-Corasick automaton finds every vocabulary piece that ends at a character, and dynamic
programming carries the best score and its number of pieces. Ties go as in the tokenizer: a
later candidate must score strictly more, so the piece that starts first wins.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.columns import read

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
Vocabulary = list[tuple[str, float]]


def load_vocabulary(path: str) -> Vocabulary:
    """Pieces and scores of a SentencePiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class Counter:
    """Counts the pieces of texts; characters outside the vocabulary count as their UTF-8 bytes."""

    def __init__(self, vocabulary: Vocabulary, cached: int = 400_000):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.line_ends = not any("\n" in piece for piece, _ in vocabulary)
        self.counts: dict[str, int] = {}
        self.cached = cached

    def word(self, word: str) -> int:
        """Pieces on the best path through one word."""
        n = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(n)]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)  # longest first: in order of their start
        best, count = [0.0] * (n + 1), [0] * (n + 1)
        for end in range(n):
            top, pieces, single = None, 0, False
            for length, score in ending[end]:
                start = end + 1 - length
                score += best[start]
                single |= length == 1
                if top is None or score > top:
                    top, pieces = score, count[start] + 1
            if not single and (top is None or best[end] + self.unknown > top):
                top, pieces = best[end] + self.unknown, count[end] + len(word[end].encode())
            best[end + 1], count[end + 1] = top, pieces
        return count[n]

    def text(self, text: str) -> int:
        """Pieces of a text. Spaces become the space mark, which begins a word, as does the text."""
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        if text[0] != SPACE:
            text = SPACE + text
        # no piece holds a line end, so the best path breaks on both sides of it
        lines = text.split("\n") if self.line_ends else [text]
        total, counts = len(lines) - 1, self.counts
        for line in lines:
            first, *words = line.split(SPACE)
            if first:
                total += self._cached(first)
            for word in words:
                n = counts.get(SPACE + word)
                total += self._cached(SPACE + word) if n is None else n
        return total

    def _cached(self, word: str) -> int:
        n = self.counts.get(word)
        if n is None:
            n = self.word(word)
            if len(word) < 200:
                if len(self.counts) >= self.cached:
                    self.counts.clear()
                self.counts[word] = n
        return n


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``n_tokens`` for every row; NULL and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one entry per piece, tens of thousands

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(shared.value)
        for batch in batches:
            yield pd.DataFrame({"key": batch["key"], "n_tokens": [counter.text(t) for t in batch["text"]]})

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text"))
    return rows.mapInPandas(count, "key string, n_tokens long").select(F.col("key").cast(kind).alias(key), "n_tokens")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents, with the vocabulary in the folder TOKENIZER_DIR."""
    return count_tokens(read(spark, tables, "documents"), load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
