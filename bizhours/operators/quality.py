"""Data-quality checks over listings and reviews, to make bad input visible before reports run.

Reviews are aggregated per business id before they meet the listing ids, so a listing with a
tenth of all reviews is combined map-side and the anti-join sees one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizhours.operators.filters import week_is_empty
from bizhours.operators.schedule import unusable_entry_count


def repeated_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Ids occurring in two or more rows, with ``copies`` = their row count."""
    return df.groupBy(id_col).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def review_counts_by_business(reviews: DataFrame) -> DataFrame:
    """Per non-null reviewed business id: review rows and the sum of positive cool votes."""
    return (
        reviews.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.coalesce(F.sum(F.when(F.col("cool") > 0, F.col("cool"))), F.lit(0)).cast("bigint").alias("positive_cool"),
        )
    )


def orphan_review_votes(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed business ids that no listing row has, with the reviews and votes a join loses.

    Reviews are summed per id first and then outer-joined to the distinct listing ids, keeping
    the ids without a partner. An anti-join here would be pushed below the aggregate by the
    optimizer and shuffle every review row, hot listings included, before any combining.
    """
    ids = listings.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(F.lit(True).alias("_listed"))
    joined = review_counts_by_business(reviews).join(ids, on="business_id", how="left_outer")
    return joined.where(F.col("_listed").isNull()).select("business_id", "reviews", "positive_cool")


# Names of the checks, in report order.
CHECKS = [
    "business_rows",
    "repeated_business_rows",
    "null_hours",
    "empty_week",
    "null_is_open",
    "shut_down",
    "unusable_day_entries",
    "review_rows",
    "repeated_review_rows",
    "null_review_business",
    "null_cool",
    "negative_cool",
    "orphan_reviews",
]


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.selectExpr(f"stack({len(names)}, {pairs}) as (check, count)")


def input_quality_summary(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per check with its count, all present even when zero; rows count with repeats.

    ``listings`` is the listing frame (``is_open`` null when missing, ``hours`` null when absent).
    """
    has_hours = F.col("hours").isNotNull()
    b = listings.agg(
        F.count(F.lit(1)).alias("business_rows"),
        (F.count(F.lit(1)) - F.count_distinct("business_id")).alias("repeated_business_rows"),
        F.count_if(~has_hours).alias("null_hours"),
        F.count_if(has_hours & week_is_empty()).alias("empty_week"),
        F.count_if(F.col("is_open").isNull()).alias("null_is_open"),
        F.count_if(~F.col("is_open")).alias("shut_down"),
        F.coalesce(F.sum(F.when(has_hours, unusable_entry_count())), F.lit(0)).cast("bigint").alias("unusable_day_entries"),
    )
    r = reviews.agg(
        F.count(F.lit(1)).alias("review_rows"),
        (F.count(F.lit(1)) - F.count_distinct("review_id")).alias("repeated_review_rows"),
        F.count_if(F.col("business_id").isNull()).alias("null_review_business"),
        F.count_if(F.col("cool").isNull()).alias("null_cool"),
        F.count_if(F.col("cool") < 0).alias("negative_cool"),
    )
    o = orphan_review_votes(listings, reviews).agg(F.coalesce(F.sum("reviews"), F.lit(0)).cast("bigint").alias("orphan_reviews"))
    rows = _as_rows(b, CHECKS[:7]).unionByName(_as_rows(r, CHECKS[7:12])).unionByName(_as_rows(o, CHECKS[12:]))
    return rows.select("check", F.col("count").cast("bigint").alias("count"))
