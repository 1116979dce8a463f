"""Row filters over listing and review frames.

All are plain ``Column`` predicates, so Catalyst pushes them toward the scan and, on columnar
input, into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.schemas import DAYS


def with_hours(listings: DataFrame) -> DataFrame:
    """Listings whose hours are present; a present week with every day null is kept."""
    return listings.where(F.col("hours").isNotNull())


def still_trading(listings: DataFrame) -> DataFrame:
    """Listings that have not shut down; a null trading flag counts as shut down."""
    return listings.where(F.coalesce(F.col("is_open"), F.lit(False)))


def trading_with_hours(listings: DataFrame) -> DataFrame:
    """The input of every report: trading listings that have hours."""
    return still_trading(with_hours(listings))


def check_day(day: str) -> str:
    d = day.lower()
    if d not in DAYS:
        raise ValueError(f"unknown weekday {day!r}; expected one of {DAYS}")
    return d


def closed_on(day: str) -> F.Column:
    """True when the listing's raw entry for ``day`` is absent (an empty string is an entry)."""
    return F.col("hours").getField(check_day(day)).isNull()


def closed_on_day(listings: DataFrame, day: str = "sunday") -> DataFrame:
    """Trading listings with hours that have no entry for ``day``."""
    return trading_with_hours(listings).where(closed_on(day))


def cool_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with at least one cool vote; null, zero and negative votes are dropped."""
    return reviews.where(F.col("cool") > 0)


def week_is_empty() -> F.Column:
    """True when a present week has no entry on any day; any string, even empty, is an entry."""
    return F.coalesce(*[F.col("hours").getField(d) for d in DAYS]).isNull()


def empty_week(listings: DataFrame) -> DataFrame:
    """One row per listing id with hours: whether its week has no entry on any day."""
    return (
        with_hours(listings)
        .select("business_id", week_is_empty().alias("empty"))
        .dropDuplicates(["business_id"])
    )
