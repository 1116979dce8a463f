"""Cool-vote totals per listing and the coolest listing per group.

Votes are summed per business id before any join, so the join sees one row per listing however
many reviews a listing has: a listing holding a tenth of all reviews is reduced by partial
aggregation on the map side, and never lands whole in one task. Winners come from aggregates
with map-side combine or from a window whose row limit Spark applies before the shuffle, so a
hot postal code is never gathered whole either. Neither side of the join has a size bound,
so no broadcast is forced; adaptive execution picks one at runtime when a side is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bizhours.operators.filters import closed_on, check_day, cool_reviews, trading_with_hours
from bizhours.schemas import DAYS, POSTAL_KEYS


def coolness_totals(reviews: DataFrame) -> DataFrame:
    """Sum of positive cool votes per reviewed business id (votes, not reviews, are summed)."""
    return (
        cool_reviews(reviews)
        .where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.sum("cool").cast("bigint").alias("cool_total"))
    )


def distinct_listings(listings: DataFrame, *cols: str) -> DataFrame:
    """One row per business id (repeated listing rows are copies)."""
    return listings.select("business_id", *cols).dropDuplicates(["business_id"])


def join_coolness(listings: DataFrame, totals: DataFrame, keys: Sequence[str] = POSTAL_KEYS, distinct: bool = True) -> DataFrame:
    """Inner join of listings to their vote totals; either side without a partner vanishes.

    With ``distinct`` each listing id appears once; the de-duplication shuffles on the id, so the
    join that follows reuses that partitioning.
    """
    side = distinct_listings(listings, *keys) if distinct else listings.select("business_id", *keys)
    return side.join(totals, on="business_id", how="inner")


def candidate_scores(candidates: DataFrame, reviews: DataFrame, keys: Sequence[str] = POSTAL_KEYS) -> DataFrame:
    """Each candidate listing with a positive vote total: its keys, id and ``cool_count``."""
    joined = join_coolness(candidates, coolness_totals(reviews), keys)
    return joined.select(*keys, "business_id", F.col("cool_total").alias("cool_count"))


def top_per_group(df: DataFrame, keys: Sequence[str], member: str, score: str) -> DataFrame:
    """Arg-max per group: the member with the highest score, ties to the smallest member.

    ``min`` over ``(-score, member)`` is one aggregate with partial aggregation, so the result
    does not depend on row order or partitioning and a hot group is combined map-side.
    """
    best = F.min(F.struct((-F.col(score)).alias("neg"), F.col(member).alias("m"))).alias("_best")
    agg = df.where(F.col(score).isNotNull() & F.col(member).isNotNull()).groupBy(*keys).agg(best)
    return agg.select(*keys, F.col("_best.m").alias(member), (-F.col("_best.neg")).cast("bigint").alias(score))


def coolest_business(listings: DataFrame, reviews: DataFrame, keys: Sequence[str] = POSTAL_KEYS) -> DataFrame:
    """Per group, the listing of the given set whose reviews carry the most positive cool votes.

    Repeated listing rows are copies, so they only repeat an (id, score) pair, which the arg-max
    ignores: no de-duplication shuffle is needed.
    """
    joined = join_coolness(listings, coolness_totals(reviews), keys, distinct=False)
    scores = joined.select(*keys, "business_id", F.col("cool_total").alias("cool_count"))
    return top_per_group(scores, keys, "business_id", "cool_count")


def coolest_closed_on(listings: DataFrame, reviews: DataFrame, day: str = "sunday", keys: Sequence[str] = POSTAL_KEYS) -> DataFrame:
    """Per group, the coolest trading listing with hours that has no entry for ``day``."""
    candidates = trading_with_hours(listings).where(closed_on(check_day(day)))
    return coolest_business(candidates, reviews, keys)


def coolest_closed_each_day(listings: DataFrame, reviews: DataFrame, keys: Sequence[str] = POSTAL_KEYS) -> DataFrame:
    """For every weekday, per group, the coolest trading listing with hours closed that day.

    Listings are scored once; each scored listing then appears once per day it is closed, and a
    single aggregation picks all seven days' winners.
    """
    keys = list(keys)
    listed = trading_with_hours(listings).select("business_id", *keys, *[F.col("hours").getField(d).isNull().alias(f"_closed_{d}") for d in DAYS])
    scored = join_coolness(listed, coolness_totals(reviews), [*keys, *[f"_closed_{d}" for d in DAYS]], distinct=False)
    days = F.array(*[F.when(F.col(f"_closed_{d}"), F.lit(d)) for d in DAYS])
    per_day = scored.select(*keys, F.explode(days).alias("day"), "business_id", F.col("cool_total").alias("cool_count"))
    per_day = per_day.where(F.col("day").isNotNull())
    winners = top_per_group(per_day, [*keys, "day"], "business_id", "cool_count")
    return winners.select(*keys, "day", "business_id", "cool_count")


def top_k_per_group(df: DataFrame, keys: Sequence[str], member: str, score: str, k: int) -> DataFrame:
    """The ``k`` best members per group, by score descending then member ascending, ranked 1..k.

    The filter on ``row_number`` lets Spark insert a partial per-group limit before the shuffle,
    so each task sends at most ``k`` rows per group.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(member).asc())
    ranked = df.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(*keys, F.col("rank").cast("int"), member, score)


def coolness_ties(scores: DataFrame, keys: Sequence[str] = POSTAL_KEYS) -> DataFrame:
    """Groups whose best score is shared by two or more candidates: score, tie size, winner.

    ``scores`` holds one row per candidate. Two aggregations, both with map-side combine: per
    group and score, the candidate count and smallest id; then per group, those of the highest
    score.
    """
    keys = list(keys)
    per_score = scores.groupBy(*keys, "cool_count").agg(
        F.count(F.lit(1)).alias("tied"), F.min("business_id").alias("winner")
    )
    best = per_score.groupBy(*keys).agg(
        F.max_by(F.struct("cool_count", "tied", "winner"), F.col("cool_count")).alias("_b")
    )
    out = best.select(*keys, F.col("_b.cool_count").alias("cool_count"), F.col("_b.tied").cast("bigint").alias("tied"), F.col("_b.winner").alias("winner"))
    return out.where(F.col("tied") >= 2)
