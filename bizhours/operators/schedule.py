"""Per-listing views of the weekly schedule: cleaned times, weekday rows, open flags, bad entries.

Repeated listing rows are exact copies, so views keyed by listing id keep one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.functions import schedule as S
from bizhours.schemas import DAYS


def _day(d: str) -> F.Column:
    return F.col("hours").getField(d)


def _distinct_listings(listings: DataFrame) -> DataFrame:
    return listings.dropDuplicates(["business_id"])


def normalize_times(listings: DataFrame) -> DataFrame:
    """Each distinct time text found in any schedule, with its ``HH:MM`` form or null."""
    entries = listings.select(F.explode(F.array(*[_day(d) for d in DAYS])).alias("entry")).where(
        F.col("entry").isNotNull()
    )
    pieces = entries.select(F.explode(S.schedule_pieces("entry")).alias("raw")).distinct()
    return pieces.select("raw", S.normalize_time("raw").alias("hhmm"))


def opening_hours(listings: DataFrame) -> DataFrame:
    """Per listing id, the cleaned opening time of each weekday."""
    return _distinct_listings(listings).select(
        "business_id", *[S.format_time_key(S.opening_key(_day(d))).alias(d) for d in DAYS]
    )


def closing_hours(listings: DataFrame) -> DataFrame:
    """Per listing id, the cleaned closing time of each weekday."""
    return _distinct_listings(listings).select(
        "business_id", *[S.format_time_key(S.closing_key(_day(d))).alias(d) for d in DAYS]
    )


def weekday_rows(listings: DataFrame) -> DataFrame:
    """Seven rows per listing id, Monday to Sunday, with the raw entry or null."""
    days = F.array(
        *[F.struct(F.lit(d).alias("day"), F.lit(i).alias("day_index"), _day(d).alias("schedule")) for i, d in enumerate(DAYS)]
    )
    return _distinct_listings(listings).select("business_id", F.inline(days))


def open_at(listings: DataFrame, t: str = "21:00") -> DataFrame:
    """Seven rows per listing id: whether it is open at time ``t`` on that weekday."""
    at = S.literal_time_key(t)
    days = F.array(*[F.struct(F.lit(d).alias("day"), S.open_at(_day(d), at).alias("open")) for d in DAYS])
    return _distinct_listings(listings).select("business_id", F.inline(days))


def schedule_parse_errors(listings: DataFrame) -> DataFrame:
    """Listing days whose raw entry cannot be fully used, with what could be read from it.

    An entry is unusable when its opening or closing time cannot be read or it does not split
    into exactly two pieces, that is, unless it is two valid times; the details are worked out
    only for the unusable entries.
    """
    rows = F.array(*[F.struct(F.lit(d).alias("day"), _day(d).alias("schedule")) for d in DAYS])
    laid_out = _distinct_listings(listings).select("business_id", F.inline(rows))
    bad = laid_out.where(F.col("schedule").isNotNull() & ~S.is_usable("schedule"))
    return bad.select(
        "business_id",
        "day",
        "schedule",
        S.format_time_key(S.opening_key("schedule")).alias("opening"),
        S.format_time_key(S.closing_key("schedule")).alias("closing"),
        S.has_two_parts("schedule").alias("two_parts"),
    )


def unusable_entry_count() -> F.Column:
    """Per listing row, how many of its seven entries are present but unusable."""
    flags = []
    for d in DAYS:
        e = _day(d)
        flags.append(F.when(e.isNotNull() & ~S.is_usable(e), 1).otherwise(0))
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total


# Minutes in a day.
DAY_MINUTES = 1440


def _first_minute_at_or_after(key: F.Column) -> F.Column:
    """Index of the first minute of the day whose time key is at least ``key`` (1440 if none)."""
    hh = F.floor(key / 100)
    mm = key % 100
    minute = F.when(mm < 60, hh * 60 + mm).otherwise((hh + 1) * 60)
    return F.least(minute, F.lit(DAY_MINUTES)).cast("int")


def minutes_between(o: F.Column, c: F.Column) -> F.Column:
    """Minutes of the day open for opening and closing keys of a usable entry (0 when null).

    Counts exactly the minutes ``t`` of 00:00-23:59 for which the open-at test holds: from the
    opening time up to the closing time, or up to midnight when the closing time is earlier.
    """
    start = _first_minute_at_or_after(o)
    end = F.when(c > o, _first_minute_at_or_after(c)).when(c < o, F.lit(DAY_MINUTES)).otherwise(start)
    return F.coalesce(F.greatest(end - start, F.lit(0)), F.lit(0)).cast("int")


def weekly_open_minutes(listings: DataFrame) -> DataFrame:
    """Per listing id with hours: minutes open on each weekday and over the whole week.

    Each day's opening and closing keys are projected once, so the per-day arithmetic stays
    small enough for whole-stage code generation.
    """
    intervals = []
    for d in DAYS:
        o, c = S.open_interval(_day(d))
        intervals += [o.alias(f"_o_{d}"), c.alias(f"_c_{d}")]
    keyed = _distinct_listings(listings.where(F.col("hours").isNotNull())).select("business_id", *intervals)
    days = keyed.select("business_id", *[minutes_between(F.col(f"_o_{d}"), F.col(f"_c_{d}")).alias(d) for d in DAYS])
    total = sum((F.col(d) for d in DAYS[1:]), F.col(DAYS[0]))
    return days.select("business_id", *DAYS, total.cast("int").alias("week"))


def schedule_error_rate(listings: DataFrame, keys) -> DataFrame:
    """Per group of listing rows with hours: present day entries, unusable ones, and their share."""
    present = sum((F.when(_day(d).isNotNull(), 1).otherwise(0) for d in DAYS[1:]), F.when(_day(DAYS[0]).isNotNull(), 1).otherwise(0))
    rows = listings.where(F.col("hours").isNotNull()).select(*keys, present.alias("_present"), unusable_entry_count().alias("_bad"))
    agg = rows.groupBy(*keys).agg(F.sum("_present").cast("bigint").alias("entries"), F.sum("_bad").cast("bigint").alias("unusable"))
    share = F.when(F.col("entries") > 0, F.col("unusable") / F.col("entries"))
    return agg.select(*keys, "entries", "unusable", share.alias("unusable_share"))
