"""Ranked lexical search of a set of items in all documents.

The terms of all items form one automaton, which every task gets.  It finds
and counts them in whole texts in one go; a term is guarded by the spaces
around it, so it never matches inside another one.  Each match leads to the
items that hold the term.  Documents are read twice, first for the statistics
of the corpus and then for the scores, and no index of them is built or kept.

A task keeps the best documents of each item and forgets the rest.  Items with
more terms than one automaton should hold are searched in several blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.ranking import leading, leading_rows

MOST_FOUND = 50
# Letters, digits and everything beyond ASCII make up terms.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LARGE, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The same on UTF-8 bytes: small letters stay, all that parts terms becomes a space.
WRITTEN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Terms of the items (one for each item that has it) in one automaton, and scores worked out at once.
TERMS_AT_ONCE = 500_000
SCORES_AT_ONCE = 2_000_000
NO_ID = -(2**63)
# Places of the corpus totals next to the counts of terms.
DOCUMENTS, TERMS = -1, -2


class TermCounter:
    """Counts the given terms (UTF-8) in texts; other terms are only counted as such."""

    def __init__(self, terms: list[bytes]) -> None:
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def count(self, text: bytes | None) -> tuple[int, Counter]:
        """All terms of a text with repeats, and how often each given one (by its place) is among them."""
        text = (text or b"").translate(WRITTEN)
        return len(text.split()), Counter(map(itemgetter(1), self.automaton.iter(f" {text.decode('latin-1')} ")))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct ``terms``; rows that share an id are one item."""
    terms = F.regexp_extract_all(F.translate("text", LARGE, SMALL), F.lit(TERM), F.lit(0))
    return items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list(terms))).alias("terms"))


def term_weights(documents: int, holders: np.ndarray) -> np.ndarray:
    """Weight of terms that so many documents hold."""
    return np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)


def impacts(times: np.ndarray, measure: int) -> np.ndarray:
    """What a term's occurrences in a document of the given length measure are worth."""
    return (1_000_000_000 * times) // (1000 * times + 20 * measure)


def _counts(docs: DataFrame, terms: list[bytes]) -> dict[int, int]:
    """Documents that hold each term (by its place), and the corpus totals."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, holders, n_docs, n_terms = TermCounter(terms), Counter(), 0, 0
        for frame in frames:
            for text in frame.text:
                n, found = counter.count(text)
                n_docs, n_terms = n_docs + (n > 0), n_terms + n
                holders.update(found.keys())
        holders.update({DOCUMENTS: n_docs, TERMS: n_terms})
        yield pd.DataFrame({"term": list(holders.keys()), "n": list(holders.values())})

    found = docs.select("text").mapInPandas(count, "term INT, n BIGINT").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in found.collect()}


def _search_block(docs: DataFrame, items: list[tuple[int | None, list[str]]], most: int) -> DataFrame:
    """The best documents of items whose terms fit one automaton."""
    terms = sorted({t for _, own in items for t in own})
    place = {t: i for i, t in enumerate(terms)}
    pairs = np.array(sorted((place[t], i) for i, (_, own) in enumerate(items) for t in own), np.int64).reshape(-1, 2)
    starts, item_of = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1)), pairs[:, 1]
    ids = np.array([NO_ID if item_id is None else item_id for item_id, _ in items], np.int64)
    terms = [t.encode() for t in terms]
    counts = _counts(docs, terms) if terms else {}
    n_docs, n_terms = counts.get(DOCUMENTS, 0), counts.get(TERMS, 0)
    weights = term_weights(n_docs, np.array([counts.get(i, 0) for i in range(len(terms))], np.int64))
    at_once = max(1, SCORES_AT_ONCE // max(1, len(items)))

    def scores(counter: TermCounter, texts: list[bytes | None]) -> np.ndarray:
        """The score of every item (column) in every text (row)."""
        rows, places, worth = [], [], []
        for row, text in enumerate(texts):
            n, found = counter.count(text)
            if found:
                at = np.fromiter(found.keys(), np.int64, len(found))
                times = np.fromiter(found.values(), np.int64, len(found))
                rows.append(np.full(len(at), row))
                places.append(at)
                worth.append(weights[at] * impacts(times, 100 - 50 + 50 * n * n_docs // n_terms))
        if not rows:
            return np.zeros((len(texts), len(items)), np.int64)
        rows, places, worth = map(np.concatenate, (rows, places, worth))
        sizes = starts[places + 1] - starts[places]
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        cells = np.repeat(rows * len(items), sizes) + item_of[np.repeat(starts[places], sizes) + within]
        # Sums stay far below 2**53, so doubles hold them exactly.
        total = np.bincount(cells, np.repeat(worth, sizes), len(texts) * len(items))
        return total.astype(np.int64).reshape(len(texts), len(items))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, least = TermCounter(terms), np.ones(len(items), np.int64)
        best = [np.zeros(0, np.int64)] * 3
        for frame in frames:
            for start in range(0, len(frame), at_once):
                part = frame.iloc[start:start + at_once]
                found = scores(counter, part.text.tolist())
                row, item = np.nonzero(found >= least)
                new = item, found[row, item], part.doc_id.to_numpy(np.int64)[row]
                best = [np.concatenate(both) for both in zip(best, new)]
                kept = leading(*best, most)
                best = [column[kept] for column in best]
                full = np.bincount(best[0], minlength=len(items)) >= most
                lowest = np.full(len(items), np.iinfo(np.int64).max)
                np.minimum.at(lowest, best[0], best[1])
                least = np.where(full, lowest, 1)
        yield pd.DataFrame({"item_id": ids[best[0]], "doc_id": best[2], "score": best[1]})

    schema = "item_id BIGINT, doc_id BIGINT, score BIGINT"
    if not n_terms:
        return docs.sparkSession.createDataFrame([], schema)
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(search, schema)


def search(docs: DataFrame, items: DataFrame, most: int = MOST_FOUND) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``most`` best documents of each item.

    Equal scores rank by ascending ``doc_id``.  Null or empty texts have no
    terms: such documents count nowhere, such items find nothing.  Rows of
    ``items`` that share an id are one item with the terms of all.  Repeated
    documents count and rank each for itself, documents without an id as well.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    terms = item_terms(items).where(F.size("terms") > 0)
    blocks = math.ceil((terms.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS_AT_ONCE)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks)))
    found = [_search_block(docs, [(r.item_id, r.terms) for r in terms.where(block == i).collect()], most)
             for i in range(max(1, blocks))]
    ranked = leading_rows(reduce(DataFrame.union, found), "item_id", "score", "doc_id", most)
    return ranked.select(F.nullif("item_id", F.lit(NO_ID)).alias("item_id"), "rank",
                         F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
