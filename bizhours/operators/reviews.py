"""What reviews say over time and in words, and keys cleaned for grouping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space of any script, and the control characters that count as such.
_BLANKS = r"[\p{IsWhite_Space}\x1C-\x1F]+"
_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def clean_key(name: str) -> Column:
    """Column ``name`` in lower case without white space around it; null stays null."""
    return F.lower(F.regexp_replace(name, rf"^{_BLANKS}|{_BLANKS}\z", ""))


def is_date(name: str) -> Column:
    """Whether column ``name`` is a real ``yyyy-MM-dd HH:mm:ss``."""
    return F.col(name).rlike(_DATE) & F.col(name).try_cast("timestamp_ntz").isNotNull()


def rating_history(reviews: DataFrame) -> DataFrame:
    """Per reviewed id and month: reviews and mean stars, in the month and up to its end.

    Rows without an id or stars, or whose date is no real ``yyyy-MM-dd HH:mm:ss``, do not count.
    Reviews are summed per month first, so the running sums see one row per id and month.
    """
    dated = reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull() & is_date("date"))
    months = dated.groupBy("business_id", F.substring("date", 1, 7).alias("month")).agg(
        F.count("stars").alias("reviews"), F.sum("stars").alias("_stars")
    )
    so_far = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    to_date = F.sum("reviews").over(so_far)
    return months.select(
        "business_id",
        "month",
        "reviews",
        (F.col("_stars") / F.col("reviews")).alias("mean_stars"),
        to_date.alias("reviews_to_date"),
        (F.sum("_stars").over(so_far) / to_date).alias("mean_stars_to_date"),
    )


def word_ratings(reviews: DataFrame) -> DataFrame:
    """Per word in lower case: how many reviews with text and stars use it, and their mean stars.

    A word is a letter with the letters and combining marks that follow it. Common words are
    combined within each task before the shuffle.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    used = reviews.where(F.col("stars").isNotNull()).select("stars", F.explode(words).alias("word"))
    return used.groupBy("word").agg(F.count("stars").alias("reviews"), F.avg("stars").alias("mean_stars"))
