"""Bind stored listing and review tables to the frames the operators take.

The stored tables hold every field as a JSON-lines reader with a declared schema binds them:
``hours`` is a struct with capitalised day names, ``is_open`` a 0/1 number. These functions keep
only what the reports read, so a scan of a columnar table prunes every other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizhours.schemas import DAYS


def trading_flag(is_open) -> F.Column:
    """0/1 number as a boolean: true if non-zero, false if 0, null if null."""
    return F.col(is_open) != 0 if isinstance(is_open, str) else is_open != 0


def listings_from_table(business: DataFrame, *extra: str) -> DataFrame:
    """Listing frame from a stored business table: id, trading flag, keys and a lower-case week.

    ``hours`` stays null when the stored hours are null; a present week keeps its null days.
    The stored day fields may be spelled in any case. ``extra`` columns are carried along.
    """
    hours_fields = {f.name.lower(): f.name for f in business.schema["hours"].dataType.fields}
    week = F.struct(*[F.col("hours").getField(hours_fields[d]).alias(d) if d in hours_fields else F.lit(None).cast("string").alias(d) for d in DAYS])
    return business.select(
        "business_id",
        trading_flag("is_open").alias("is_open"),
        "state",
        "city",
        "postal_code",
        F.when(F.col("hours").isNotNull(), week).alias("hours"),
        *extra,
    )


def reviews_from_table(review: DataFrame) -> DataFrame:
    """Review frame from a stored review table: id, business id and cool votes."""
    return review.select("review_id", "business_id", "cool")


def flatten_week(listings: DataFrame, *leading: str) -> DataFrame:
    """The given columns followed by the seven raw day entries as flat columns."""
    return listings.select(*leading, *[F.col("hours").getField(d).alias(d) for d in DAYS])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table ``name`` under ``data_dir`` (a Parquet file or folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing frame of the ``business`` table under ``data_dir``."""
    return listings_from_table(read_table(spark, data_dir, "business"))


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review frame of the ``review`` table under ``data_dir``."""
    return reviews_from_table(read_table(spark, data_dir, "review"))
