"""Names shown on the dashboard: tiers, loyalty status and their translations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loyalty status of a person by transaction count.
ONE_TIME = "One-time"
RECURRING = "Recurring"

# Indonesian dashboard labels: the tier word and the two loyalty statuses.
TIER_WORD = "Tier"
TIER_WORD_LOCAL = "Tingkat"
ONE_TIME_LOCAL = "Sekali Beli"
RECURRING_LOCAL = "Berulang"


def tier_name(cluster: str | Column, k: int | Column = 3) -> Column:
    """``'Tier ' || (k - cluster)``: cluster k-1 (highest spend) is Tier 1."""
    c = F.col(cluster) if isinstance(cluster, str) else cluster
    kk = F.lit(k) if isinstance(k, int) else k
    return F.when(c.isNotNull(), F.concat(F.lit(f"{TIER_WORD} "), (kk - c).cast("string")))


def loyalty_status(count: str | Column) -> Column:
    """``One-time`` for a count of exactly 1, ``Recurring`` otherwise; null stays null."""
    c = F.col(count) if isinstance(count, str) else count
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c == 1, ONE_TIME).otherwise(RECURRING)


def localize_tier(label: str | Column) -> Column:
    """Replace every occurrence of ``Tier`` with ``Tingkat``, case-sensitive."""
    c = F.col(label) if isinstance(label, str) else label
    return F.replace(c, F.lit(TIER_WORD), F.lit(TIER_WORD_LOCAL))


def localize_status(label: str | Column) -> Column:
    """``Sekali Beli`` for exactly ``One-time``, else ``Berulang``."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c.eqNullSafe(F.lit(ONE_TIME)), ONE_TIME_LOCAL).otherwise(RECURRING_LOCAL)


def series_name(cluster: str | Column, k: int = 3) -> Column:
    """Scatter series name of a cluster: ``'Tingkat ' || (k - cluster)``."""
    return localize_tier(tier_name(cluster, k))
