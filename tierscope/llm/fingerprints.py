"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its words, each weighing as often as it occurs.
For every sample, each word draws two Gamma(2, 1) values and a uniform one
from a hash of the word, and from them an arrival time that its weight
shortens.  The word that arrives first, with its quantised weight, is the
sample.  Two texts agree on a sample with a probability equal to their
generalised Jaccard similarity, sum(min weight) / sum(max weight), so the
share of equal samples estimates it.
With 32 samples, about one estimate in five is off by more than 0.1 where the
similarity is 0.6 to 0.8; with 64 samples, fewer than one in ten.

Everything runs as DataFrame expressions: words are counted inside the row,
and the first arrivals are plain minima of 64-bit integers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 32
SAMPLE_BITS = 24
# Words draw gamma values from two tables of quantiles.  Half of each table has
# 2**bits equal steps; the other half divides the one step that decides which of
# very many words comes first: the lowest arrivals and the highest rates.
RATE_BITS = 7
ARRIVAL_BITS = 9
LOWEST_ID = -(2**63)
# Ranges are named in the query plan, so their number is bounded; rows are not.
MOST_RANGES = 10_000


def gamma_quantile(p: float) -> float:
    """The value below which a Gamma(2, 1) draw falls with probability ``p``."""
    x = math.sqrt(2 * p) if p < 0.5 else 2 - math.log(1 - p)
    for _ in range(50):
        step = ((1 - (1 + x) * math.exp(-x)) - p) / (x * math.exp(-x))
        x = max(x - step, x / 4)
        if abs(step) < 1e-12 * x:
            break
    return x


def quantiles(bits: int, refined: int) -> list[float]:
    """Quantiles at the centres of ``2**bits`` equal steps, then of as many equal parts of step ``refined``."""
    steps = 1 << bits
    return ([gamma_quantile((i + 0.5) / steps) for i in range(steps)]
            + [gamma_quantile((refined + (i + 0.5) / steps) / steps) for i in range(steps)])


def _constant(values: list[float]) -> Column:
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def weighted_words(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row (``keys``, ``word``, ``log_weight``) for each distinct word of every text.

    Words are hashed and sorted inside the row, so the length of the run of a
    hash is the word's weight.  A text without words has the empty word.
    """
    words = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"\s+"), lambda w: w != "")
    return (
        texts.select(*keys, words.alias("words"))
        .select(*keys, F.sort_array(F.transform(
            F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit(""))),
            lambda w: F.xxhash64(w))).alias("hashes"))
        .select("*", F.expr("filter(sequence(0, size(hashes) - 1), i -> i = 0 or hashes[i] <> hashes[i - 1])")
                .alias("starts"))
        .select("*", F.expr("concat(slice(starts, 2, size(starts)), array(size(hashes)))").alias("ends"))
        .select(*keys, F.inline(F.expr(
            "zip_with(starts, ends, (a, b) -> struct(hashes[a] as word, ln(b - a) as log_weight))")))
    )


def _first_arrival(sample: int, rates: Column, arrivals: Column) -> Column:
    """The least arrival time over a text's words, with the tag of its word and weight.

    The time is kept as a logarithm in the upper bits, the tag in the lower
    ones, so that one integer minimum carries both.
    """
    draw = F.xxhash64("word", F.lit(sample))

    def bits(start: int, n: int) -> Column:
        return F.shiftrightunsigned(draw, start).bitwiseAND(F.lit((1 << n) - 1)).cast("int")

    def drawn(table: Column, start: int, n: int, refined: int) -> Column:
        step = bits(start, n)
        return table[F.when(step == refined, bits(start + n, n) + (1 << n)).otherwise(step)]

    rate = drawn(rates, 0, RATE_BITS, (1 << RATE_BITS) - 1)
    arrival = drawn(arrivals, 2 * RATE_BITS, ARRIVAL_BITS, 0)
    shift = (F.shiftrightunsigned(draw, 32) + 0.5) * 2.0**-32
    level = F.floor(F.col("log_weight") / rate + shift)
    log_time = arrival - rate * (level - shift + 1)
    tag = (F.shiftrightunsigned(draw, 32) + level).bitwiseAND(F.lit((1 << SAMPLE_BITS) - 1))
    return F.min(F.shiftleft((log_time * 2.0**20).cast("long"), SAMPLE_BITS).bitwiseOR(tag))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples`` (an array of integers) of every row's text.

    ``keys`` must tell rows apart; rows equal in all of them would be taken
    for one text.  Null texts count as empty, and all empty texts are alike.
    """
    rates = _constant(quantiles(RATE_BITS, (1 << RATE_BITS) - 1))
    arrivals = _constant([math.log(x) for x in quantiles(ARRIVAL_BITS, 0)])
    columns = [f"sample_{i}" for i in range(samples)]
    firsts = weighted_words(texts, keys, text).groupBy(*keys).agg(*[_first_arrival(i, rates, arrivals).alias(c) for i, c in enumerate(columns)])
    tag = F.lit((1 << SAMPLE_BITS) - 1)
    return firsts.select(*keys, F.array(*[F.col(c).bitwiseAND(tag).cast("int") for c in columns]).alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples of two fingerprints, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample."""
    return F.lower(F.array_join(F.transform(samples, lambda x: F.lpad(F.hex(x), SAMPLE_BITS // 4, "0")), ""))


def id_ranges(docs: DataFrame, key: str, ranges: int) -> list[int]:
    """The highest key of each of about ``ranges`` ranges that hold equally many rows."""
    tops = (docs.select(key).repartitionByRange(ranges, key)
            .groupBy(F.spark_partition_id().alias("range")).agg(F.max(key).alias("top")))
    return sorted({row.top for row in tops.collect()})


def range_of(key: str, tops: list[int]) -> Column:
    """Index of the range a key falls into, by two short searches instead of a long one."""
    width = max(1, math.isqrt(len(tops)))
    groups = [tops[i:i + width] for i in range(0, len(tops), width)]
    outer = F.size(F.filter(F.lit([g[-1] for g in groups]), lambda top: top < F.col(key)))
    inner = F.get(F.lit([g + g[-1:] * (width - len(g)) for g in groups]), outer)
    return outer * width + F.size(F.filter(inner, lambda top: top < F.col(key)))


def with_next(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Each document beside the next one's text, in descending order of ``doc_id``.

    The last document is followed by the first.  Documents are dealt out by
    ranges of their id; each range also gets a copy (``guest`` true) of the
    document that follows its last one, so no range waits for another and
    texts are shuffled once.  ``place`` counts within a ``range``.  Null ids
    come last; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    ranges = ranges or min(MOST_RANGES, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    docs = docs.withColumn("order_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)))
    tops = id_ranges(docs, "order_key", ranges) or [LOWEST_ID]
    own = F.col("own_range")
    follows = F.when(F.get(F.lit(tops), own) == F.col("order_key"), F.array(own, (own + 1) % len(tops)))
    dealt = (docs.withColumn("own_range", range_of("order_key", tops))
             .select("*", F.posexplode(F.coalesce(follows, F.array(own))).alias("guest", "range")))
    order = Window.partitionBy("range").orderBy("guest", F.desc("order_key"), "text")
    return (dealt.select("*", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text"))
            .withColumn("guest", F.col("guest") == 1).drop("own_range", "order_key"))


def edit_stability(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of documents, and how far they survive an edit.

    The edit replaces the last third of a text by the beginning of the next
    document's (``with_next``).  Returns ``doc_id``, ``n_chars`` (code
    points), ``edited_sha256``, both fingerprints, and the likeness of the
    document's fingerprint to that of its edited text (``near_edited``) and
    of the next document (``near_next``).  Null texts count as empty; an
    empty text has a fingerprint too.  Every input row gives one row.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - length(text) div 3)"), F.left("next_text", third))
    versions = (
        with_next(texts)
        .select("range", "place", "guest", "doc_id", n_chars.cast("long").alias("n_chars"), "text",
                F.when(~F.col("guest"), edited).alias("edited"))
        .withColumn("edited_sha256", F.sha2("edited", 256))
        .select("range", "place", "guest", "doc_id", "n_chars", "edited_sha256",
                F.posexplode(F.when(F.col("guest"), F.array("text")).otherwise(F.array("text", "edited")))
                .alias("version", "text"))
    )
    keys = ["range", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprints(versions, [*keys, "version"], samples=samples)
    order = Window.partitionBy("range").orderBy("place", "version")
    by_version = prints.select(
        "*", F.lead("samples").over(order).alias("edited"), F.lead("samples", 2).over(order).alias("next"))
    return (
        by_version.where("version = 0 and not guest")
        .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("samples")).alias("fingerprint"),
                as_text(F.col("edited")).alias("edited_fingerprint"),
                likeness(F.col("samples"), F.col("edited")).alias("near_edited"),
                likeness(F.col("samples"), F.col("next")).alias("near_next"))
    )
