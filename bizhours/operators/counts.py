"""Counts of listings per group: how many there are, and how many are open at a time of day.

Every count is a sum that Spark aggregates partially on the map side, so a hot group costs one
partial row per task before the shuffle, whatever its size. Groups compare keys exactly as stored;
a null key is a group of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizhours.functions import schedule as S
from bizhours.operators.filters import trading_with_hours
from bizhours.schemas import DAYS

# Number of half-hour instants in a day: 00:00, 00:30, ..., 23:30.
HALF_HOURS = 48


def group_sizes(listings: DataFrame, keys: Sequence[str], name: str = "businesses") -> DataFrame:
    """Rows per group of the trading listings with hours."""
    return trading_with_hours(listings).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _opening_intervals(listings: DataFrame, *cols: str) -> DataFrame:
    """``cols`` and each day's opening and closing keys (``_o_<day>``, ``_c_<day>``), read once per row."""
    keys = []
    for d in DAYS:
        o, c = S.open_interval(F.col("hours").getField(d))
        keys += [o.alias(f"_o_{d}"), c.alias(f"_c_{d}")]
    return trading_with_hours(listings).select(*cols, *keys)


def count_open_at(listings: DataFrame, keys: Sequence[str], t: str = "21:00") -> DataFrame:
    """Per group, how many trading listings with hours are open at ``t`` on each weekday.

    Groups with nothing open get zeros; an invalid ``t`` gives zeros everywhere.
    """
    at = S.literal_time_key(t)
    counts = [F.count_if(S.open_between(F.col(f"_o_{d}"), F.col(f"_c_{d}"), at)).alias(d) for d in DAYS]
    return _opening_intervals(listings, *keys).groupBy(*keys).agg(*counts)


def open_counts_rollup(listings: DataFrame, t: str = "21:00") -> DataFrame:
    """Open-at-``t`` counts per city, per state and overall: the counts per city, rolled up.

    ``level`` tells the rows apart, so a null state or city in the data never mixes with the
    rolled-up rows. Without any listing there is still the overall row, of zeros.
    """
    cities = count_open_at(listings, ["state", "city"], t)
    sums = [F.sum(d).alias(d) for d in DAYS]
    grouped = cities.rollup("state", "city").agg(*sums, F.grouping_id().alias("_gid")).where("_gid < 3")
    level = F.when(F.col("_gid") == 0, "city").otherwise("state")
    overall = cities.agg(*[F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias(d) for d in DAYS])
    nothing = F.lit(None).cast("string")
    return grouped.select(level.alias("level"), "state", "city", *DAYS).union(
        overall.select(F.lit("all"), nothing, nothing, *DAYS)
    )


def _slot_of(key: F.Column) -> F.Column:
    """Index of the first half-hour instant at or after a time key (48 if none in the day)."""
    hh = F.floor(key / 100)
    mm = key % 100
    step = F.when(mm == 0, 0).when(mm <= 30, 1).otherwise(2)
    return F.least(hh * 2 + step, F.lit(HALF_HOURS)).cast("int")


def half_hour_label(slot: F.Column) -> F.Column:
    return F.format_string("%02d:%02d", F.floor(slot / 2).cast("int"), (slot % 2) * 30)


def open_counts_half_hourly(listings: DataFrame, keys: Sequence[str] = ("state", "city")) -> DataFrame:
    """Per group and half hour of the day, how many listings are open on each weekday.

    Instead of testing every listing at all 48 instants, each usable day entry becomes at most
    two events, +1 at the first half hour it is open and -1 at the first half hour it is closed
    again; events are summed per group and half hour, and a running sum over the 48 half hours of
    each group gives the counts. Rows shuffled grow with listings, not with listings times 48, and
    every group gets all 48 rows, zeros included.
    """
    keys = list(keys)
    base = trading_with_hours(listings)
    keyed = _opening_intervals(listings, *keys)
    events = []
    for d in DAYS:
        o, c = F.col(f"_o_{d}"), F.col(f"_c_{d}")
        usable = o.isNotNull() & (o != c)
        start = _slot_of(o)
        end = F.when(c > o, _slot_of(c)).otherwise(F.lit(HALF_HOURS))
        live = usable & (start < end)
        events.append(F.struct(F.lit(d).alias("day"), start.alias("slot"), F.lit(1).alias("delta"), live.alias("live")))
        events.append(F.struct(F.lit(d).alias("day"), end.alias("slot"), F.lit(-1).alias("delta"), (live & (end < HALF_HOURS)).alias("live")))
    exploded = keyed.select(*keys, F.inline(F.array(*events))).where(F.col("live") & (F.col("slot") < HALF_HOURS))
    event_rows = exploded.select(
        *keys, "slot", *[F.when(F.col("day") == d, F.col("delta")).otherwise(0).alias(d) for d in DAYS]
    )
    groups = base.select(*keys).distinct()
    grid = groups.select(
        *keys, F.explode(F.sequence(F.lit(0), F.lit(HALF_HOURS - 1))).alias("slot"), *[F.lit(0).alias(d) for d in DAYS]
    )
    deltas = event_rows.unionByName(grid).groupBy(*keys, "slot").agg(*[F.sum(d).alias(d) for d in DAYS])
    w = Window.partitionBy(*keys).orderBy("slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(
        *keys,
        half_hour_label(F.col("slot")).alias("t"),
        *[F.sum(d).over(w).cast("bigint").alias(d) for d in DAYS],
    )


def categories_of(categories: F.Column) -> F.Column:
    """Distinct category names of a comma-and-space separated list; empty names are dropped."""
    names = F.array_distinct(F.split(categories, ", ", -1))
    return F.filter(names, lambda n: n != "")


def open_counts_by_category(listings: DataFrame, t: str = "21:00") -> DataFrame:
    """Per category and weekday, how many trading listings with hours are open at ``t``.

    ``listings`` carries a ``categories`` column; a listing counts once in each of its categories.
    """
    per_category = trading_with_hours(listings).select("hours", F.explode(categories_of(F.col("categories"))).alias("category"))
    return count_open_at(per_category, ["category"], t)
