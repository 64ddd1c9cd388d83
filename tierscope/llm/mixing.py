"""Mixing sources by temperature.

The share of each source's tokens is raised to an exponent and normalised.
An exponent of 1 keeps the corpus as it is, 0 gives all sources equal weight.
Bisection finds the exponent that reaches a wanted entropy of the weights, or
the flattest mix in which no source repeats more often than allowed.

The weights become passes over blocks: every source is dealt into equally many
blocks, each pass goes through them in a new order, and the last pass stops
when the source's token budget is spent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCKS = 256
MOST_REPEATS = 2.0
# A plan of at most this many rows (about 50 bytes each) is sent to every task.
BROADCAST_ROWS = 200_000


def temperature_weights(tokens: dict[str | None, int], exponent: float) -> dict[str | None, float]:
    total = sum(tokens.values())
    raised = {s: (n / total) ** exponent for s, n in tokens.items() if n}
    return {s: w / sum(raised.values()) for s, w in raised.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repeats(tokens: dict[str | None, int], weights: dict, budget: int | None) -> dict[str | None, float]:
    """Passes over each source that spend ``budget`` tokens by weight.

    Without a budget it is the least one that shows every document once.
    """
    budget = budget or max(tokens[s] / w for s, w in weights.items())
    return {s: w * budget / tokens[s] for s, w in weights.items()}


def find_exponent(tokens: dict[str | None, int], budget: int | None = None, target_entropy: float | None = None,
                  most_repeats: float = MOST_REPEATS) -> float:
    """The exponent whose weights reach ``target_entropy``, else the least one within ``most_repeats``.

    Both measures move one way as the exponent falls from 1 to 0.  If even
    an end of that span misses the target, the nearer end is returned.
    """
    def flat_enough(exponent: float) -> bool:
        weights = temperature_weights(tokens, exponent)
        if target_entropy is not None:
            return entropy(weights) >= target_entropy
        return max(repeats(tokens, weights, budget).values()) > most_repeats

    if flat_enough(1.0):
        return 1.0
    if not flat_enough(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return high


def _tokens(text: Column) -> Column:
    """Tokens of a text, counted as its words; an empty one counts as one token."""
    return F.greatest(F.size(F.split(F.coalesce(text, F.lit("")), " ")), F.lit(1)).cast("long")


def mix(docs: DataFrame, budget: int | None = None, target_entropy: float | None = None,
        most_repeats: float = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """Rows of ``docs``, each as often as the mix shows it, with ``mix_pass`` and ``mix_position``.

    ``mix_position`` lies between 0 and 1; read in its order, every stretch of
    the mix holds the sources by their weights.  Without a ``budget`` no
    document is left out.  With one, each source meets its share to within one
    of its blocks.  A null source is a source of its own.  Repeated rows
    are kept and count each time.
    """
    names = docs.columns
    dealt = docs.select(F.struct(*names).alias("doc"), F.col("source").alias("mix_source"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int").alias("mix_block"),
                        _tokens(F.col("text")).alias("mix_tokens"))
    blocks = dealt.groupBy("mix_source", "mix_block").agg(F.sum("mix_tokens").alias("tokens"))
    # One number for each source: sources are named collections, not documents.
    tokens = {r.mix_source: r.tokens for r in
              blocks.groupBy("mix_source").agg(F.sum("tokens").alias("tokens")).collect()}
    spark = docs.sparkSession
    passes = {}
    if tokens:
        exponent = find_exponent(tokens, budget, target_entropy, most_repeats)
        passes = repeats(tokens, temperature_weights(tokens, exponent), budget)
    sources = spark.createDataFrame([(s, float(p), tokens[s]) for s, p in passes.items()],
                                    "source STRING, passes DOUBLE, source_tokens BIGINT")
    order = Window.partitionBy("mix_source", "pass").orderBy(
        F.xxhash64(F.lit(seed), "mix_source", "pass", "mix_block"), "mix_block")
    before = F.coalesce(F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = (
        blocks.join(F.broadcast(sources), F.col("mix_source").eqNullSafe(F.col("source"))).drop("source")
        .withColumn("last_pass", F.greatest(F.ceil(F.col("passes") - 1e-9), F.lit(1)).cast("int") - 1)
        .withColumn("pass", F.explode(F.sequence(F.lit(0), "last_pass")))
        .withColumn("before", before)
        .where(F.col("before") < (F.col("passes") - F.col("pass") - 1e-9) * F.col("source_tokens"))
        .select(F.col("mix_source").alias("plan_source"), F.col("mix_block").alias("plan_block"),
                "pass", "passes", (F.col("before") / F.col("source_tokens")).alias("start"),
                (F.col("tokens") / F.col("source_tokens")).alias("length"))
    )
    rows = BLOCKS * sum(math.ceil(p) for p in passes.values())
    plan = F.broadcast(plan) if rows <= BROADCAST_ROWS else plan
    within = F.pmod(F.xxhash64("doc.doc_id", "pass", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    # The share of its budget that the source has spent by then, so all sources spend theirs at the same pace.
    position = (F.col("pass") + F.col("start") + within * F.col("length")) / F.col("passes")
    return (
        dealt.join(plan, F.col("mix_source").eqNullSafe(F.col("plan_source"))
                   & (F.col("mix_block") == F.col("plan_block")))
        .select(*[F.col(f"doc.`{c}`").alias(c) for c in names], F.col("pass").alias("mix_pass"),
                F.least(position, F.lit(1.0)).alias("mix_position"))
    )
