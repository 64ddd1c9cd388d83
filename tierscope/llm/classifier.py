"""Quality classifier: a factorisation machine over words and structure.

A text becomes a sparse vector: its hashed words, statistics of its structure
in steps, and metadata in steps.  The machine adds a weight for each feature
and, for each pair of features, the product of their low-rank vectors; the
sum-of-squares identity gives all pairs in time linear in the text.

The machine learns on the driver from a bounded sample of labelled texts
(``MOST_LABELLED``); scoring runs on the executors over whole texts.
"""

from __future__ import annotations

import math
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_LABELLED = 8_000
WORD_BITS = 15
STEPS = 24
RANK = 6
ACCEPTED = 0.7
WORDS_REMEMBERED = 500_000
STRUCTURE = {name: re.compile(pattern) for name, pattern in {
    "capitals": r"[A-Z]", "digits": r"[0-9]", "symbols": r"[#*$%&|<>@^~\\{}\[\]_=+]", "marks": r"[!?]",
    "stops": r"[.,;:]"}.items()}


class Features:
    """Turns texts into sparse vectors; keeps the hashes of words it has met."""

    def __init__(self) -> None:
        self.words: dict[str, int] = {}
        self.size = (1 << WORD_BITS) + STEPS * (len(STRUCTURE) + 5)

    def _word(self, word: str) -> int:
        found = zlib.crc32(word.encode("utf-8", "replace")) >> (32 - WORD_BITS)
        if len(self.words) < WORDS_REMEMBERED:
            self.words[word] = found
        return found

    def vector(self, text: str | None, declared_chars: float | None) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and their values."""
        text = text or ""
        words = text.split()
        known = self.words.get
        hashes = np.array([h if (h := known(w)) is not None else self._word(w) for w in words], dtype=np.int64)
        distinct = np.unique(hashes)
        n, chars = max(1, len(words)), max(1, len(text))
        # Shares on a logarithmic scale, so that rare and frequent signs both tell.
        shares = [len(pattern.findall(text)) / chars for pattern in STRUCTURE.values()]
        shares += [1 - len(set(words)) / n, text.count("\n") / n]
        steps = [min(STEPS - 1, int(2 * math.log2(1 + 2000 * share))) for share in shares]
        steps += [min(STEPS - 1, int(2 * len(text) / n)), min(STEPS - 1, int(math.log2(1 + len(text))))]
        missing = declared_chars is None or not declared_chars >= 0
        steps.append(STEPS - 1 if missing else min(STEPS - 2, int(math.log2(1 + declared_chars))))
        structure = (1 << WORD_BITS) + STEPS * np.arange(len(steps)) + np.array(steps)
        values = np.concatenate([np.full(len(distinct), 1 / math.sqrt(max(1, len(distinct)))),
                                 np.full(len(steps), 1 / math.sqrt(len(steps)))])
        return np.concatenate([distinct, structure]), values.astype(np.float32)


def _stack(vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.cumsum([0] + [len(i) for i, _ in vectors[:-1]])
    return np.concatenate([i for i, _ in vectors]), np.concatenate([v for _, v in vectors]), starts


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and the sums of factors that its pairs need."""
        scaled = self.factors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled * scaled, starts)
        linear = np.add.reduceat(self.weights[index] * value, starts)
        return self.bias + linear + 0.5 * (sums * sums - squares).sum(axis=1), sums

    def score(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(*_stack(vectors))[0], -30, 30)))


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, steps: int = 750,
        batch: int = 128, rate: float = 0.08, decay: float = 1e-4, seed: int = 7) -> FactorisationMachine:
    """Gradient descent with a step size for each parameter (Adagrad), for about ``steps`` batches."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = FactorisationMachine(math.log(share / (1 - share)), np.zeros(size, np.float32),
                                   rng.normal(0, 0.05, (size, RANK)).astype(np.float32))
    seen_w, seen_f = np.full(size, 1e-2, np.float32), np.full((size, RANK), 1e-2, np.float32)
    for _ in range(math.ceil(steps * batch / len(vectors))):
        order = rng.permutation(len(vectors))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            index, value, starts = _stack([vectors[i] for i in chosen])
            raw, sums = machine.raw(index, value, starts)
            error = 1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[chosen]
            row = np.repeat(np.arange(len(chosen)), np.diff(np.append(starts, len(index))))
            slope = (error[row] * value).astype(np.float32)
            touched, where = np.unique(index, return_inverse=True)
            own = machine.factors[index]
            by_factor = slope[:, None] * (sums[row] - own * value[:, None])
            grad_w = np.bincount(where, slope, len(touched)) / len(chosen) + decay * machine.weights[touched]
            grad_f = np.stack([np.bincount(where, by_factor[:, k], len(touched)) for k in range(RANK)], axis=1)
            grad_f = grad_f / len(chosen) + decay * machine.factors[touched]
            seen_w[touched] += grad_w**2
            seen_f[touched] += grad_f**2
            machine.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            machine.factors[touched] -= rate * grad_f / np.sqrt(seen_f[touched])
            machine.bias -= rate * float(error.mean())
    return machine


def held_out():
    """True for the quarter of documents whose labels are never learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> FactorisationMachine:
    """Learn ``labels.quality`` from at most ``most`` documents outside the held-out quarter.

    The sample is the first ``most`` labelled ids in an order given by a hash.
    Null labels are left out.  Without labels every text scores one half.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    rows = (docs.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
            .select("text", F.col("n_chars").cast("double"), "quality").toPandas())
    features = Features()
    if rows.empty:
        return FactorisationMachine(0.0, np.zeros(features.size, np.float32),
                                    np.zeros((features.size, RANK), np.float32))
    vectors = [features.vector(text, chars) for text, chars in zip(rows.text, rows.n_chars)]
    return fit(vectors, rows.quality.to_numpy(dtype=np.float64), features.size)


def score(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good."""
    features = Features()

    @F.pandas_udf("double")
    def scored(text: pd.Series, chars: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(text), 200):
            part = [features.vector(t, c) for t, c in zip(text[at:at + 200], chars[at:at + 200])]
            out.append(machine.score(part))
        return pd.Series(np.concatenate(out) if out else [], dtype="float64")

    return docs.withColumn("score", scored("text", F.col("n_chars").cast("double")))


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (score of at least 0.7) of every document.

    Only the text and its declared length enter a score.  Null and empty
    texts are scored too.
    """
    return score(docs.select("doc_id", "text", "n_chars"), train(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def accepted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with their own columns."""
    return score(docs, train(docs, labels)).where(F.col("score") >= ACCEPTED).select(*docs.columns)
