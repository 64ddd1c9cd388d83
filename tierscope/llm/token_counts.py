"""Token counts for unigram vocabularies, without building the tokens.

A unigram tokenizer splits a word into the pieces with the highest total
score.  For a count only the score and the number of pieces of the best split
matter, so these two are all that is carried from letter to letter.  An
Aho-Corasick automaton names the pieces that end at each letter.

Ties go as in the tokenizers library: a later split replaces an earlier one
only if its score is higher, and of pieces with one end the longest is first.
A letter that no piece covers alone costs ten below the least score and
counts as its bytes.
"""

from __future__ import annotations

import os

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
WORDS_REMEMBERED = 600_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """(piece, score) of a SentencePiece file, in the order of its ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of texts; remembers the counts of words it has met."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        single = [False] * len(word)
        for end, (length, score) in self.pieces.iter(word):
            ends[end].append((length, score))
            single[end] = single[end] or length == 1
        best = [(0.0, 0)]
        for end, letter in enumerate(word):
            top, pieces = None, 0
            for length, score in ends[end]:
                before = best[end + 1 - length]
                if top is None or score + before[0] > top:
                    top, pieces = score + before[0], before[1] + 1
            if not single[end] and (top is None or self.unknown + best[end][0] > top):
                top, pieces = self.unknown + best[end][0], best[end][1] + len(letter.encode("utf-8", "replace"))
            best.append((top, pieces))
        return best[-1][1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        known, total = self.words, 0
        for word in text.removeprefix(" ").split(" "):
            n = known.get(word)
            if n is None:
                n = self.count_word(SPACE + word)
                if len(known) < WORDS_REMEMBERED:
                    known[word] = n
            total += n
        return total


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens``; null and empty texts have none."""
    pieces = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary or default_vocabulary()))
    counters: list[PieceCounter] = []

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        if not counters:
            counters.append(PieceCounter(pieces.value))
        return texts.map(counters[0].count).astype("int64")

    return docs.withColumn("n_tokens", counted(F.coalesce("text", F.lit(""))))
