"""Each person's chance of buying again within half a year.

The chance is learned from the past: persons as they were known half a year
before the scoring day, and whether they bought again until then.  Persons
with equally many orders and an equally old last order behave alike in the
model, so they are counted together first.  The fit then sees one row for
each such group, a few hundred at most, however many persons there are.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.session import checkpointed

PERSON = "customer_unique_id"
# Persons with this many orders or more count alike.
MANY_ORDERS = 4
# Last orders this many months old or older count alike.
OLD_MONTHS = 60
LOWEST, HIGHEST = 0.001, 0.999


def _day(day: str) -> Column:
    return F.lit(f"{day} 00:00:00").cast("timestamp_ntz")


def person_orders(base: DataFrame) -> DataFrame:
    """One row for each order of a known person: when it was placed and from when on it is known.

    Partial minima per task come before the shuffle, so a hot order or person costs no more.
    """
    return base.where(F.col(PERSON).isNotNull()).groupBy(PERSON, "order_id").agg(
        F.min("order_purchase_ts").alias("placed"), F.min("loaded_ts").alias("loaded"))


def _known(day: str) -> Column:
    return (F.col("placed") < _day(day)) & (F.col("loaded") < _day(day))


def _habits(orders: str, last: str, day: str) -> list[Column]:
    """Number of orders and age of the last one in months, both up to a limit."""
    months = F.floor(F.datediff(F.lit(day).cast("date"), F.col(last)) / 30)
    return [F.least(F.col(orders), F.lit(MANY_ORDERS)).cast("int").alias("orders"),
            F.least(months, F.lit(OLD_MONTHS)).cast("int").alias("months")]


def _traits() -> list[Column]:
    """What the fit sees of a group: flags for its number of orders, and the age of the last one."""
    counts = [(F.col("orders") == n).cast("double") for n in range(2, MANY_ORDERS + 1)]
    return [*counts, F.log1p(F.col("months").cast("double"))]


def learned_chances(habits: DataFrame) -> DataFrame:
    """The chance for each (orders, months) from counted ``habits`` with their ``persons`` and ``buyers``.

    Where nobody, or everybody, bought again there is nothing to fit: all get that share.
    """
    total = habits.agg(F.sum("persons").alias("persons"), F.sum("buyers").alias("buyers")).first()
    cells = habits.sparkSession.range(1, MANY_ORDERS + 1).select(F.col("id").cast("int").alias("orders")).select(
        "orders", F.explode(F.sequence(F.lit(0), F.lit(OLD_MONTHS))).alias("months"))
    if not total.persons:
        chance = F.lit(0.5)
    elif total.buyers in (0, total.persons):
        chance = F.lit(float(total.buyers > 0))
    else:
        outcomes = habits.select("orders", "months", F.inline(F.array(
            F.struct(F.lit(1.0).alias("label"), F.col("buyers").cast("double").alias("weight")),
            F.struct(F.lit(0.0).alias("label"), (F.col("persons") - F.col("buyers")).cast("double").alias("weight")))))
        model = LogisticRegression(weightCol="weight", maxIter=100, tol=1e-9).fit(
            outcomes.where("weight > 0").withColumn("features", array_to_vector(F.array(*_traits()))))
        margin = sum((F.lit(float(w)) * t for w, t in zip(model.coefficients, _traits())), F.lit(float(model.intercept)))
        chance = 1 / (1 + F.exp(-margin))
    return cells.withColumn("score", F.least(F.greatest(chance, F.lit(LOWEST)), F.lit(HIGHEST)))


def repurchase_scores(base: DataFrame, learn_day: str, score_day: str) -> DataFrame:
    """``(customer_unique_id, score)`` for every person with an order known on ``score_day``.

    Learns from the persons known on ``learn_day`` and what was known of them
    on ``score_day``.  Nothing that became known later has any effect.
    """
    before, now = _known(learn_day), _known(score_day)
    persons = person_orders(base).where(now).groupBy(PERSON).agg(
        F.count_if(before).alias("orders_before"), F.max(F.when(before, F.col("placed"))).alias("last_before"),
        F.max((F.col("placed") >= _day(learn_day)).cast("int")).alias("bought"),
        F.count(F.lit(1)).alias("orders_now"), F.max("placed").alias("last_now"))
    persons = checkpointed(persons)
    habits = persons.where("orders_before > 0").select(*_habits("orders_before", "last_before", learn_day), "bought")
    counted = checkpointed(habits.groupBy("orders", "months").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("bought").alias("buyers")))
    chances = learned_chances(counted)  # MANY_ORDERS x (OLD_MONTHS + 1) rows
    return persons.select(PERSON, *_habits("orders_now", "last_now", score_day)).join(
        F.broadcast(chances), ["orders", "months"]).select(PERSON, "score")
