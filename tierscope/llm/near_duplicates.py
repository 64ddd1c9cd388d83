"""Similarity join of documents on the Jaccard similarity of their word n-grams.

1. Equal texts become one text that remembers how many documents have it.
2. Each text gets MinHash values.  Texts that agree on a whole band of them
   are candidates; a pair at the threshold is missed about once in 200,000.
3. Candidates are compared value by value.  After every few values a pair is
   dropped if, given the matches so far, the probability that it reaches the
   threshold has fallen below a tolerance (Bayes' rule with an even prior).
4. What survives is verified exactly, on all n-grams.

Pairs never become rows.  Groups are compared in cells of bounded size, each
within one task, and a cell returns one row for each of its texts: how many
links it has there, and a text it belongs with.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.components import components
from tierscope.llm.tables import stored

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 40, 6
VALUES = BANDS * ROWS
STEP = 24
TOLERANCE = 1e-6
# Texts in a cell: two blocks of at most about this many.
BLOCK = 400
WORDS_REMEMBERED = 500_000
# Bits, 64 to a row, of the filter that keeps most texts out of a shuffle: at most half a million rows.
FILTER_BITS = 1 << 25
MIX = np.uint64(0x9E3779B97F4A7C15)


class Shingles:
    """Hashes of a text's word n-grams; a shorter text is one n-gram of all its words."""

    def __init__(self, words: int = WORDS) -> None:
        self.n, self.known = words, {}

    def _word(self, word: str) -> int:
        found = xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace"))
        if len(self.known) < WORDS_REMEMBERED:
            self.known[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        known = self.known.get
        hashes = np.array([known(w) or self._word(w) for w in (text or "").split()], dtype=np.uint64)
        n = min(self.n, len(hashes))
        if not n:
            return hashes
        count = len(hashes) - n + 1
        grams = np.full(count, n, dtype=np.uint64)
        for i in range(n):
            grams = (grams ^ (grams >> np.uint64(29))) * MIX + hashes[i:i + count]
        grams = (grams ^ (grams >> np.uint64(32))) * MIX
        return np.unique(grams ^ (grams >> np.uint64(29)))


def min_hashes(grams: np.ndarray, multipliers: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The least of each hash function over all n-grams, in bounded memory."""
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(grams), 2048):
        hashed = grams[None, at:at + 2048] * multipliers[:, None] + shifts[:, None]
        least = np.minimum(least, (hashed >> np.uint64(16)).min(axis=1))
    return least


def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """Matches that a pair must have after so many values to stay a candidate.

    One byte is kept of each value, so unequal ones match once in 256.
    """
    p, needed = threshold + (1 - threshold) / 256, {}
    for n in range(STEP, VALUES + 1, STEP):
        below, m = 0.0, -1
        while below < tolerance:
            m += 1
            below += math.comb(n + 1, m) * p**m * (1 - p)**(n + 1 - m)
        needed[n] = m
    return needed


def likely_pairs(left: np.ndarray, right: np.ndarray, needed: dict[int, int]) -> np.ndarray:
    """Which rows of ``left`` and ``right`` may reach the threshold, as a matrix."""
    first = (left[:, None, :STEP] == right[None, :, :STEP]).sum(axis=2)
    i, j = np.nonzero(first >= needed[STEP])
    matches = first[i, j]
    for n in range(2 * STEP, VALUES + 1, STEP):
        matches = matches + (left[i, n - STEP:n] == right[j, n - STEP:n]).sum(axis=1)
        stay = matches >= needed[n]
        i, j, matches = i[stay], j[stay], matches[stay]
    likely = np.zeros((len(left), len(right)), dtype=bool)
    likely[i, j] = True
    return likely


def similar_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have a Jaccard similarity of ``threshold`` or more, exactly."""
    sizes = np.array([len(x) for x in right])
    grams, codes = np.unique(np.concatenate(right), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    similar = np.zeros((len(left), len(right)), dtype=bool)
    for i, own in enumerate(left):
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        held = np.zeros(len(grams), dtype=np.int32)
        held[at[grams[at] == own]] = 1
        common = np.add.reduceat(held[codes], starts)
        similar[i] = common >= threshold * (len(own) + sizes - common) - 1e-9
    return similar


def _groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames sorted by ``cell``, cut so that no cell spans two of them."""
    rest = None
    for frame in frames:
        if len(frame):
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            last = frame.cell.searchsorted(frame.cell.iloc[-1])
            rest = frame.iloc[last:]
            if last:
                yield frame.iloc[:last]
    if rest is not None:
        yield rest


def _linked(node: np.ndarray, side: np.ndarray, copies: np.ndarray,
            compare: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A root within the cell, and the number of linked documents, for each text of a cell.

    ``side`` is 0 for texts that meet all others of the cell, else 1 or 2 for
    the two blocks whose members meet only those of the other one.
    """
    n = len(node)
    links = np.zeros((n, n), dtype=bool)
    if side[0] == 0:
        links[:] = compare(np.arange(n), np.arange(n))
        np.fill_diagonal(links, False)
    else:
        a, b = np.flatnonzero(side == 1), np.flatnonzero(side == 2)
        if len(a) and len(b):
            links[np.ix_(a, b)] = compare(a, b)
            links |= links.T
    root = node.copy()
    while True:
        least = np.minimum(root, np.where(links, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            return root, links @ copies
        root = least


def compare_cells(members: DataFrame, group: str, data: DataFrame, exact: bool) -> DataFrame:
    """``a`` (a text), ``b`` (a text it belongs with) and ``links`` for every text and cell.

    ``members`` has the texts (``node``) of each ``group``, ``data`` their
    ``data`` and ``copies``.  A group of up to ``BLOCK`` texts is one cell;
    a larger one is dealt into blocks, and every two blocks make a cell.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.col("other")
    dealt = (
        members.join(sizes.where("n > 1"), group).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("node", F.xxhash64(group, F.least("own", other), F.greatest("own", other)).alias("cell"),
                F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2).alias("side"))
        .join(data, "node")
    )
    needed = least_matches()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _groups(frames):
            cell, node, side, copies = (frame[c].to_numpy() for c in ("cell", "node", "side", "copies"))
            kind = np.uint64 if exact else np.uint8
            rows = [np.frombuffer(x, dtype=kind) for x in frame.data]
            rows = rows if exact else np.stack(rows)
            cuts = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
            roots, links = node.copy(), np.zeros(len(node), dtype=np.int64)
            for start, end in zip(cuts[:-1], cuts[1:]):
                own = rows[start:end]
                if end - start > 1:
                    test = ((lambda a, b: similar_pairs([own[i] for i in a], [own[j] for j in b])) if exact
                            else (lambda a, b: likely_pairs(own[a], own[b], needed)))
                    roots[start:end], links[start:end] = _linked(
                        node[start:end], side[start:end], copies[start:end], test)
            found = roots != node if not exact else np.ones(len(node), dtype=bool)
            yield pd.DataFrame({"a": node[found], "b": roots[found], "links": links[found]})

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInPandas(
        compare, "a BIGINT, b BIGINT, links BIGINT")


def signatures(texts: DataFrame) -> DataFrame:
    """``node``, its band keys (``bands``) and one byte of each MinHash value (``data``)."""
    rng = np.random.default_rng(5)
    multipliers = rng.integers(0, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 2**63, VALUES, dtype=np.uint64)

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for frame in frames:
            rows = []
            for node, text in zip(frame.node, frame.text):
                grams = shingles.of(text)
                if len(grams):
                    least = min_hashes(grams, multipliers, shifts)
                    bands = [xxhash.xxh3_64_intdigest(least[ROWS * i:ROWS * (i + 1)].tobytes(), seed=i) - 2**63
                             for i in range(BANDS)]
                    rows.append((node, bands, (least & np.uint64(255)).astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["node", "bands", "data"])

    return texts.select("node", "text").mapInPandas(sign, "node BIGINT, bands ARRAY<BIGINT>, data BINARY")


def possibly_among(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``node`` may be in ``wanted``; few others pass.

    Every task gets a filter of fixed size, so only the texts that pass need
    shuffling.  With very many wanted nodes it lets more pass, and loses none.
    """
    bit = F.pmod("node", F.lit(FILTER_BITS))
    word, mask = F.shiftright(bit, 6), F.expr(f"shiftleft(1L, CAST(pmod(node, {FILTER_BITS}) % 64 AS INT))")
    words = wanted.groupBy(word.alias("filter_word")).agg(F.bit_or(mask).alias("filter_bits"))
    found = texts.join(F.broadcast(words), word == F.col("filter_word"))
    return found.where(F.col("filter_bits").bitwiseAND(mask) != 0).select(*texts.columns)


def _shingle_sets(texts: DataFrame) -> DataFrame:
    def sets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingles()
        for frame in frames:
            yield frame.assign(data=[shingles.of(t).tobytes() for t in frame.text])[["node", "copies", "data"]]

    return texts.select("node", "copies", "text").mapInPandas(sets, "node BIGINT, copies BIGINT, data BINARY")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    Two documents are linked if at least four fifths of the five-word
    n-grams of both together are common to them.  Documents that links
    connect, directly or through others, share the class named after the
    least ``doc_id`` in it.  ``n_links`` counts a document's links, equal
    texts included.  Texts without words (also null) are linked to nothing
    but texts equal to them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", F.xxhash64("text"))
    holders = stored(texts.select("doc_id", "node"), "holders")
    classes = holders.groupBy("node").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    signed = stored(signatures(texts).dropDuplicates(["node"]), "signatures")
    sketches = signed.select("node", "data", F.lit(1).cast("long").alias("copies"))
    likely = compare_cells(signed.select("node", F.explode("bands").alias("band")), "band", sketches, exact=False)
    clusters = stored(components(stored(likely.select("a", "b").distinct(), "likely")).join(classes, "node"), "clusters")
    held = possibly_among(texts, clusters).withColumnRenamed("node", "text_node").join(
        clusters, F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("text_node") == F.col("node")))
    sets = _shingle_sets(held.select("node", "copies", "text")).dropDuplicates(["node"])
    verified = stored(compare_cells(clusters.select("node", "root"), "root", sets, exact=True), "verified")
    linked = components(verified.select("a", "b")).join(
        verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links")), "node")
    named = classes.join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    ids = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return holders.join(named.join(ids, "root"), "node").select(
        "doc_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document, the one with the least ``doc_id``, of each class."""
    kept = near_duplicates(docs).groupBy("class_id").agg(F.min("doc_id").alias("kept_id")).select("kept_id")
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
