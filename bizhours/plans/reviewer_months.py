"""Different reviewers of each city over any run of months, from small stored monthly summaries.

Counts of different people cannot be added up: one who writes in three months counts once in each.
So each state, city and month has a HyperLogLog sketch of its reviewers, of a few kilobytes at most.
Sketches of any months combine into that of all their reviewers, and adding the same reviews again
leaves them as they are. Counts of a few dozen are exact; larger ones are off by less than one per
cent as a rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizhours.operators.reviews import is_date
from bizhours.schemas import CITY_KEYS
from bizhours.streaming import layers

PRECISION = 14  # 2**14 registers in a sketch at most
KEYS = [*CITY_KEYS, "month"]
SUMMARIES = T.StructType([*[T.StructField(k, T.StringType()) for k in KEYS], T.StructField("reviewers", T.BinaryType())])


def monthly_summaries(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """``state``, ``city``, ``month`` (``yyyy-MM``) and ``reviewers``, the sketch of who wrote reviews there.

    Reviews without a reviewer or a real date, or of ids that no listing has, do not count. They are
    summarised per listing and month first, so a listing with very many is no burden to the join.
    """
    dated = reviews.where(F.col("user_id").isNotNull() & is_date("date"))
    # of hashes, since sketches pass over empty texts
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), PRECISION).alias("reviewers")
    by_listing = dated.groupBy("business_id", F.substring("date", 1, 7).alias("month")).agg(sketch)
    places = listings.select("business_id", *CITY_KEYS).dropDuplicates(["business_id"])
    return by_listing.join(places, "business_id").groupBy(*KEYS).agg(F.hll_union_agg("reviewers").alias("reviewers"))


def add_reviews(store: str, listings: DataFrame, reviews: DataFrame, version: int) -> None:
    """Add reviews to the summaries in folder ``store``; repeating a version gives the same."""
    layers.upsert(monthly_summaries(listings, reviews), store, KEYS, version, combine=F.hll_union_agg)


def read_summaries(spark: SparkSession, store: str) -> DataFrame:
    return layers.read(spark, store, SUMMARIES, KEYS, combine=F.hll_union_agg)


def reviewers_over(summaries: DataFrame, months: int) -> DataFrame:
    """For each state, city and month: different ``reviewers`` in the ``months`` months that end with it."""
    place = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int")
    period = Window.partitionBy(*CITY_KEYS).orderBy(place).rangeBetween(1 - months, Window.currentRow)
    return summaries.select(*KEYS, F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(period)).alias("reviewers"))
