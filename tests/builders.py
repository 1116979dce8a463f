"""Small listing and review frames built inside tests."""

from __future__ import annotations

import itertools

from bizhours.schemas import DAYS, LISTING, REVIEW

_ids = itertools.count()


def listing(week: dict | None = None, *, business_id=None, is_open=True, state="S", city="C", postal_code="P", no_hours=False):
    """One listing row; ``week`` maps weekday names to raw entries."""
    bid = business_id or f"b{next(_ids)}"
    hours = None if no_hours else tuple((week or {}).get(d) for d in DAYS)
    return (bid, is_open, state, city, postal_code, hours)


def listings_df(spark, rows, partitions: int = 3):
    return spark.createDataFrame(rows, LISTING).repartition(partitions)


def reviews_df(spark, rows, partitions: int = 3):
    """``rows`` are (business_id, cool) pairs; review ids are generated."""
    full = [(f"r{next(_ids)}", b, c) for b, c in rows]
    return spark.createDataFrame(full, REVIEW).repartition(partitions)
