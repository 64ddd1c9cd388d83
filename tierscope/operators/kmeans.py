"""K-Means segmentation of persons on (transaction count, spend).

Each person is a point ``(n, s)``: ``n`` base rows and exact spend ``s``,
unscaled, with weight ``n``.  Persons with equal points are one row that
counts them in ``m``.  This weighted point set has the same K-Means objective
as clustering every base row, at a fraction of the size.

Every Lloyd round is one Spark job: each task assigns its points to the
nearest centroid with a plain column expression over the centroid literals
and pre-sums ``n*n``, ``n*s``, ``n`` and ``n*d`` per cluster; only ``k`` rows
per run reach the driver.  Several runs (starts, or values of k) share one
pass over the points per round.  Sums are exact decimals and are divided
once, so the centroids do not depend on partitioning.

Methods
-------
``exact``       Farthest-first seeding from the point smallest by (spend,
                count), then Lloyd rounds to a fixed point (at most 40).
                Deterministic; backs every tier result.
``multistart``  Ten starts run side by side, keeping the least inertia:
                nine k-means++ starts (weighted by ``n * d^2``) and the
                farthest-first one.
``mllib``       ``pyspark.ml.clustering.KMeans`` with ``weightCol``, one fit
                per seed, the cheapest kept, then polished by exact Lloyd
                rounds so that the result is a true fixed point.
``sampled``     Fits on a uniform sample of persons and on those few that
                carry much of the spread, then measures the clusters on all
                persons.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.labels import tier_name
from tierscope.session import checkpointed

Centroid = tuple[float, float]

EXACT_MAX_ROUNDS = 40
FREE_MAX_ROUNDS = 300
# k-means++ starts of the sampled fit, besides the farthest-first start.
SAMPLED_STARTS = 3
# Persons with a larger share of the spread than this are in every sample.
HEAVY_SHARE = 0.001

SEGMENT_SCHEMA = ("cluster INT, name STRING, centroid_count DOUBLE, centroid_spend DOUBLE, "
                  "persons BIGINT, weight BIGINT, inertia DOUBLE")


@dataclass(frozen=True)
class ClusterStats:
    persons: int
    weight: int
    inertia: float


@dataclass(frozen=True)
class Segments:
    """A fitted clustering, numbered by ascending centroid spend, then count.

    ``centroids`` are in the order used while fitting (ties of distance go to
    the lower fitting index); ``order[i]`` is the fitting index of cluster i.
    """

    k: int
    centroids: tuple[Centroid, ...]
    order: tuple[int, ...]
    stats: tuple[ClusterStats | None, ...]
    rounds: int

    @property
    def total_inertia(self) -> float:
        return sum(s.inertia for s in self.stats if s is not None)

    def cluster_centroid(self, cluster: int) -> Centroid:
        return self.centroids[self.order[cluster]]

    def rows(self) -> list[tuple]:
        """(cluster, name, centroid_count, centroid_spend, persons, weight, inertia)."""
        out = []
        for cluster, fit_index in enumerate(self.order):
            st = self.stats[fit_index]
            if st is None or st.persons == 0:
                continue
            cx, cy = self.centroids[fit_index]
            out.append((cluster, f"Tier {self.k - cluster}", cx, cy, st.persons, st.weight, st.inertia))
        return out

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), SEGMENT_SCHEMA)

    def cluster_of(self, count: str | Column = "total_transaction_customer",
                   spend: str | Column = "total_payment_customer") -> Column:
        """Cluster of a person's point, as an expression; null features give null."""
        n = F.col(count) if isinstance(count, str) else count
        s = F.col(spend) if isinstance(spend, str) else spend
        x, y = n.cast("double"), s.cast("double")
        fit_index = nearest(self.centroids, x, y).getField("i")
        rank = {fit: cluster for cluster, fit in enumerate(self.order)}
        lookup = F.array(*[F.lit(rank[i]) for i in range(len(self.centroids))])
        return F.when(n.isNotNull() & s.isNotNull(), F.element_at(lookup, fit_index + 1)).cast("int")

    def name_of(self, cluster: str | Column) -> Column:
        return tier_name(cluster, self.k)


# ---------------------------------------------------------------------------
# points and distances

def person_points(features: DataFrame) -> DataFrame:
    """Weighted points ``(n, s, m, x, y)`` from person features; ``m`` persons share a point."""
    return (
        features.groupBy(F.col("total_transaction_customer").alias("n"), F.col("total_payment_customer").alias("s"))
        .agg(F.count(F.lit(1)).alias("m"))
        .withColumns({"x": F.col("n").cast("double"), "y": F.col("s").cast("double")})
    )


def squared_distance(c: Centroid, x: Column, y: Column) -> Column:
    """``(x - cx)^2 + (y - cy)^2`` in doubles, the distance every fit uses."""
    dx = x - F.lit(float(c[0]))
    dy = y - F.lit(float(c[1]))
    return dx * dx + dy * dy


def nearest(centroids: Iterable[Centroid], x: Column | None = None, y: Column | None = None) -> Column:
    """struct(d, i): least squared distance and its centroid index (ties: lower i)."""
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    parts = [F.struct(squared_distance(c, x, y).alias("d"), F.lit(i).alias("i"))
             for i, c in enumerate(centroids)]
    return parts[0] if len(parts) == 1 else F.least(*parts)


# ---------------------------------------------------------------------------
# Lloyd rounds over several runs at once

def _labelled_by_literals(points: DataFrame, runs: dict[int, tuple[Centroid, ...]]) -> DataFrame:
    """(run, c, d) per point and run, with the centroids written into the expression."""
    if len(runs) == 1:
        (run, cents), = runs.items()
        best = nearest(cents)
        return points.select("n", "s", "m", F.lit(run).alias("run"), best.getField("i").alias("c"),
                             best.getField("d").alias("d"))
    per_run = []
    for run, cents in runs.items():
        best = nearest(cents)
        per_run.append(F.struct(F.lit(run).alias("run"), best.getField("i").alias("c"),
                                best.getField("d").alias("d")))
    return points.select("n", "s", "m", F.inline(F.array(*per_run)))


def _labelled_by_table(points: DataFrame, runs: dict[int, tuple[Centroid, ...]]) -> DataFrame:
    """(run, c, d) per point and run, with the centroids joined from a broadcast table.

    With many runs a literal expression grows to runs x k distance terms and
    is compiled afresh every round.  Here the centroids are data: one row
    per run (at most ``runs`` rows, so the broadcast is bounded), joined on
    the run id, and the generated code is the same in every round.
    """
    spark = points.sparkSession
    k = max(len(c) for c in runs.values())
    table = spark.createDataFrame(
        [(r, [float(c[0]) for c in cs], [float(c[1]) for c in cs]) for r, cs in runs.items()],
        "run INT, cx ARRAY<DOUBLE>, cy ARRAY<DOUBLE>")
    run_ids = F.array(*[F.lit(r) for r in runs])
    exploded = points.select("n", "s", "m", "x", "y", F.explode(run_ids).alias("run"))
    joined = exploded.join(F.broadcast(table), on="run", how="inner")
    x, y = F.col("x"), F.col("y")
    parts = []
    for i in range(k):
        dx = x - F.element_at("cx", i + 1)
        dy = y - F.element_at("cy", i + 1)
        d = F.when(F.size("cx") > i, dx * dx + dy * dy).otherwise(F.lit(float("inf")))
        parts.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    best = parts[0] if len(parts) == 1 else F.least(*parts)
    return joined.select("run", "n", "s", "m", best.getField("i").alias("c"), best.getField("d").alias("d"))


def _round(points: DataFrame, runs: dict[int, tuple[Centroid, ...]]) -> dict[tuple[int, int], object]:
    """Assign points to each run's centroids and sum per (run, cluster)."""
    labelled = _labelled_by_literals(points, runs) if len(runs) == 1 else _labelled_by_table(points, runs)
    n, weight = F.col("n").cast("decimal(19,0)"), F.col("m") * F.col("n")
    exact_weight = weight.cast("decimal(19,0)")
    sums = labelled.groupBy("run", "c").agg(
        F.sum(exact_weight * n).alias("snn"),
        F.sum((exact_weight * F.col("s")).cast("decimal(38,2)")).alias("sns"),
        F.sum(weight).alias("sn"),
        F.sum("m").alias("persons"),
        F.sum(weight * F.col("d")).alias("inertia"),
    )
    return {(r.run, r.c): r for r in sums.collect()}


def _updated(cents: tuple[Centroid, ...], sums: dict, run: int) -> tuple[Centroid, ...]:
    new = []
    for c, old in enumerate(cents):
        row = sums.get((run, c))
        if row is None or not row.sn:
            new.append(old)  # an empty cluster keeps its centroid
        else:
            w = float(row.sn)
            new.append((float(row.snn) / w, float(row.sns) / w))
    return tuple(new)


def _stats(cents: tuple[Centroid, ...], sums: dict, run: int) -> tuple[ClusterStats | None, ...]:
    out = []
    for c in range(len(cents)):
        row = sums.get((run, c))
        out.append(None if row is None else ClusterStats(int(row.persons), int(row.sn), float(row.inertia)))
    return tuple(out)


def lloyd(points: DataFrame, runs: dict[int, tuple[Centroid, ...]],
          max_rounds: int) -> dict[int, tuple[tuple[Centroid, ...], tuple, int]]:
    """Run Lloyd rounds for every run until its centroids stop moving.

    Returns, per run, the final centroids, the statistics of every point
    joining its nearest final centroid, and the number of rounds.  A round
    whose update leaves the centroids unchanged is a fixed point, so its
    assignment is the final one.
    """
    active = dict(runs)
    done: dict[int, tuple] = {}
    rounds = 0
    while active and rounds < max_rounds:
        rounds += 1
        sums = _round(points, active)
        still = {}
        for run, cents in active.items():
            new = _updated(cents, sums, run)
            if new == cents:
                done[run] = (cents, _stats(cents, sums, run), rounds)
            else:
                still[run] = new
        active = still
    if active:
        sums = _round(points, active)
        for run, cents in active.items():
            done[run] = (cents, _stats(cents, sums, run), rounds)
    return done


def _segments(k: int, cents: tuple[Centroid, ...], stats: tuple, rounds: int) -> Segments:
    order = tuple(sorted(range(len(cents)), key=lambda i: (cents[i][1], cents[i][0], i)))
    return Segments(k=k, centroids=cents, order=order, stats=stats, rounds=rounds)


# ---------------------------------------------------------------------------
# seeding

def farthest_first(points: DataFrame, k: int) -> list[Centroid]:
    """Seeds: the point smallest by (spend, count), then k-1 times the point
    farthest from its nearest seed (ties to smaller spend, count), stopping
    early when every point coincides with a seed."""
    first = points.orderBy("s", "n").select("x", "y").first()
    if first is None:
        return []
    seeds = [(first.x, first.y)]
    while len(seeds) < k:
        far = (points.select("x", "y", "s", "n", nearest(seeds).getField("d").alias("d"))
               .orderBy(F.desc("d"), "s", "n").first())
        if far is None or far.d == 0:
            break
        seeds.append((far.x, far.y))
    return seeds


def kmeans_pp(points: DataFrame, k: int, n_init: int, seed: int) -> dict[int, tuple[Centroid, ...]]:
    """k-means++ seeds for ``n_init`` runs at once, one job per seed.

    Each run draws its next seed with probability proportional to
    ``n * d^2`` (``n`` for the first), using exponential keys
    ``-ln(u) / weight``: the point with the least key is a weighted draw, and
    the least key is a plain aggregate.
    """
    runs: dict[int, list[Centroid]] = {r: [] for r in range(n_init)}
    n = (F.col("n") * F.col("m")).cast("double")
    for step in range(k):
        parts = []
        for r in range(n_init):
            if step > 0 and len(runs[r]) < step:
                continue  # this run ran out of distinct points
            weight = n if not runs[r] else n * nearest(runs[r]).getField("d")
            u = F.rand(seed * 1_000_003 + r * 1009 + step)
            key = F.when(weight > 0, -F.log(u) / weight)
            parts.append(F.struct(F.lit(r).alias("run"), key.alias("key"), F.col("x"), F.col("y")))
        if not parts:
            break
        picks = (points.select(F.inline(F.array(*parts))).where(F.col("key").isNotNull())
                 .groupBy("run").agg(F.min_by(F.struct("x", "y"), "key").alias("p")))
        for row in picks.collect():
            runs[row.run].append((row.p.x, row.p.y))
    return {r: tuple(c) for r, c in runs.items() if c}


# ---------------------------------------------------------------------------
# fitting methods

def fit_exact_many(points: DataFrame, ks: Iterable[int] = (3,),
                   max_rounds: int = EXACT_MAX_ROUNDS) -> dict[int, Segments]:
    """Exact segments for several k at once; farthest-first seeds are nested."""
    ks = list(ks)
    seeds = farthest_first(points, max(ks))
    runs = {k: tuple(seeds[:k]) for k in ks if seeds}
    fitted = lloyd(points, runs, max_rounds)
    return {k: _segments(k, *fitted[k]) for k in ks if k in fitted}


def fit_exact(points: DataFrame, k: int = 3, max_rounds: int = EXACT_MAX_ROUNDS) -> Segments | None:
    """The deterministic segments: farthest-first seeds, Lloyd to a fixed point."""
    return fit_exact_many(points, [k], max_rounds).get(k)


def fit_multistart(points: DataFrame, k: int = 3, n_init: int = 10, seed: int = 42,
                   max_rounds: int = FREE_MAX_ROUNDS,
                   include_farthest_first: bool = True) -> Segments | None:
    """Best of ``n_init`` starts (least inertia), all run side by side.

    One of them is the farthest-first start, unless left out; the others are
    k-means++ starts.
    """
    runs = kmeans_pp(points, k, max(0, n_init - include_farthest_first), seed)
    if include_farthest_first:
        seeds = farthest_first(points, k)
        if seeds:
            runs[n_init] = tuple(seeds)
    if not runs:
        return None
    fitted = lloyd(points, runs, max_rounds)
    best = min(fitted, key=lambda r: (sum(s.inertia for s in fitted[r][1] if s), r))
    return _segments(k, *fitted[best])


def fit_mllib(points: DataFrame, k: int = 3, n_init: int = 10, seed: int = 42,
              max_iter: int = FREE_MAX_ROUNDS) -> Segments | None:
    """MLlib K-Means per seed (weighted), cheapest kept, polished to a fixed point."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        points.withColumn("w", (F.col("n") * F.col("m")).cast("double")))
    best = None
    for s in range(seed, seed + n_init):
        model = KMeans(k=k, seed=s, maxIter=max_iter, weightCol="w", tol=0.0).fit(vectors)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, tuple((float(c[0]), float(c[1])) for c in model.clusterCenters()))
    if best is None:
        return None
    fitted = lloyd(points, {0: best[1]}, max_rounds=max_iter)
    return _segments(k, *fitted[0])


def measure(points: DataFrame, k: int, centroids: tuple[Centroid, ...], rounds: int = 0) -> Segments:
    """Statistics of every point joining its nearest centroid among ``centroids``."""
    sums = _round(points, {0: centroids})
    return _segments(k, centroids, _stats(centroids, sums, 0), rounds)


def sampled_points(points: DataFrame, seeds: list[Centroid], share: int = 10, seed: int = 42) -> DataFrame:
    """One person in ``share``, standing for that many, and all persons who carry much of the spread.

    A few persons may hold most of the distance to the ``seeds``; a sample
    that misses them would put the segments in the wrong place.  So the seeds
    and whoever has more than ``HEAVY_SHARE`` of it are always kept (at most
    ``1 / HEAVY_SHARE`` points besides the seeds).
    """
    spread = F.col("n") * F.col("m") * nearest(seeds).getField("d")
    total = points.agg(F.sum(spread)).first()[0] or 0.0
    heavy = (spread > HEAVY_SHARE * total) | (nearest(seeds).getField("d") == 0)
    drawn = (F.floor(F.col("m") / share + F.rand(seed)) * share).cast("long")
    return points.withColumn("m", F.when(heavy, F.col("m")).otherwise(drawn)).where("m > 0")


def fit_sampled(points: DataFrame, k: int = 3, share: int = 10, seed: int = 42,
                n_init: int = SAMPLED_STARTS) -> Segments | None:
    """Fit on a sample of persons (``sampled_points``), then measure on all of them."""
    seeds = farthest_first(points, k)
    if not seeds:
        return None
    sample = checkpointed(sampled_points(points, seeds, share, seed))
    runs = {**kmeans_pp(sample, k, n_init, seed), n_init: tuple(seeds)}
    fitted = lloyd(sample, runs, FREE_MAX_ROUNDS)
    best = min(fitted, key=lambda r: (sum(s.inertia for s in fitted[r][1] if s), r))
    return measure(points, k, fitted[best][0], fitted[best][2])


def fit_segments(points: DataFrame, k: int = 3, method: str = "exact", seed: int = 42,
                 n_init: int = 10) -> Segments | None:
    """Fit ``k`` segments with the named method (see the module notes)."""
    if method == "exact":
        return fit_exact(points, k)
    if method == "multistart":
        return fit_multistart(points, k, n_init=n_init, seed=seed)
    if method == "mllib":
        return fit_mllib(points, k, n_init=n_init, seed=seed)
    if method == "sampled":
        return fit_sampled(points, k, seed=seed, n_init=SAMPLED_STARTS)
    raise ValueError(f"unknown K-Means method: {method}")


def elbow_rows(points: DataFrame, ks: Iterable[int] = range(1, 6)) -> list[tuple[int, float]]:
    """(k, total inertia) of the exact segments for each k."""
    fitted = fit_exact_many(points, ks)
    return [(k, fitted[k].total_inertia) for k in ks if k in fitted]
