"""Where else to go: listings that share reviewers, and the nearest one that is open on Sundays."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.operators.filters import trading_with_hours
from bizhours.sinks.storage import kept

BLOCK = 256  # listings of one reviewer that are paired in one row
EARTH_KM = 6371.0088
#: Edges of the search cubes on a sphere of radius 1; the last ones hold all of it.
CELLS = [4.0**-k for k in range(7, 0, -1)] + [2.0]


def also_reviewed(listings: DataFrame, reviews: DataFrame, most: int = 10) -> DataFrame:
    """For each trading listing with hours, the ``most`` others with most reviewers in common.

    ``reviews`` has ``user_id`` and ``business_id``. Returns ``business_id``, ``rank``, ``other_id`` and
    ``shared_reviewers``; equal numbers go by id. A reviewer counts once for each pair, and rows without
    a reviewer or of other listings do not count. The listings of a reviewer are dealt into blocks,
    and every two blocks meet in a row of their own, so that the pairs of a very active reviewer are
    made by many tasks and summed up there before they move. Listings go by numbers until the end, which
    take a fraction of the room of their ids.
    """
    trading = trading_with_hours(listings).select("business_id").distinct().orderBy("business_id")
    trading = kept(trading.withColumn("number", F.monotonically_increasing_id()), "numbered-listings")
    seen = reviews.where(F.col("user_id").isNotNull()).select("user_id", "business_id").distinct().join(trading, "business_id")
    seen = kept(seen.select("user_id", "number"), "reviewed-listings")
    active = seen.groupBy("user_id").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("n")).where("n > 1")
    blocks = (
        seen.join(active, "user_id")
        .withColumn("block", F.pmod(F.xxhash64("number"), F.col("blocks")))
        .groupBy("user_id", "block", "blocks")
        .agg(F.collect_list("number").alias("ids"))
    )
    left = blocks.select("user_id", "block", "ids")
    across = left.join(left.select("user_id", F.col("block").alias("later"), F.col("ids").alias("others")), "user_id").where("block <= later")
    pairs = (
        across.repartition("user_id", "block", "later")  # the blocks of few reviewers would stay in few tasks
        .select((F.col("block") == F.col("later")).alias("same"), "ids", "others")
        .select("same", F.explode("ids").alias("one"), "others")
        .select("same", "one", F.explode("others").alias("other"))
        .where("one < other or not same")  # a block meets itself in both orders
    )
    shared = pairs.groupBy(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).agg(F.count("*").alias("shared_reviewers"))
    ends = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    order = Window.partitionBy("one").orderBy(F.desc("shared_reviewers"), "other")  # numbers are in the order of ids
    ranked = shared.select("shared_reviewers", F.inline(ends)).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return (
        ranked.join(trading.withColumnRenamed("number", "one"), "one")
        .join(trading.select(F.col("number").alias("other"), F.col("business_id").alias("other_id")), "other")
        .select("business_id", "rank", "other_id", "shared_reviewers")
    )


def _km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance by the haversine formula."""
    up, along = (F.pow(F.sin(F.radians(y - x) / 2), 2) for x, y in ((lat1, lat2), (lon1, lon2)))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.lit(1.0), up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along)))


def _cell(edge: float) -> list[Column]:
    """The cube of a position on the sphere; cubes know neither poles nor a 180th meridian."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(x / edge) for x in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def nearest_open_instead(listings: DataFrame, day: str = "sunday") -> DataFrame:
    """For each trading listing closed on ``day``, the nearest one of a shared category that is not.

    ``listings`` is a listing frame with ``latitude``, ``longitude`` and ``categories``. Returns
    ``business_id``, ``nearest_id`` and ``distance_km``; equal distances go to the smaller id. Listings
    without a position on the globe take no part, and those without such a neighbour anywhere have
    no row. Neighbours are looked for in cubes around each place, small ones first: what is found
    within a cube's edge is the nearest, and only the rest goes on to larger cubes.
    """
    placed = trading_with_hours(listings).where("latitude between -90 and 90 and longitude between -180 and 180").dropDuplicates(["business_id"])
    kinds = F.explode(F.array_distinct(F.filter(F.split("categories", ", "), lambda x: x != ""))).alias("kind")
    of_kind = kept(placed.select("business_id", "latitude", "longitude", F.col("hours").getField(day).isNull().alias("closed"), kinds), "places-by-category")
    # of several open listings at one place, the smallest id stands for all
    open_ = kept(of_kind.where("not closed").groupBy("kind", "latitude", "longitude").agg(F.min("business_id").alias("nearest_id")), "open-places")
    looking, found = of_kind.where("closed").drop("closed"), []
    steps = F.explode(F.array(*[F.array(*map(F.lit, step)) for step in product((-1, 0, 1), repeat=3)])).alias("step")
    for edge in CELLS:
        cell = dict(zip("xyz", _cell(edge), strict=True))
        here = looking.select("*", steps).withColumns({n: c + F.col("step")[i] for i, (n, c) in enumerate(cell.items())})
        there = open_.select("kind", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "nearest_id", *[c.alias(n) for n, c in cell.items()])
        distance = _km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
        near = here.join(there, ["kind", *"xyz"]).groupBy("business_id").agg(F.min(F.struct(distance.alias("distance_km"), "nearest_id")).alias("best"))
        # an arc is longer than its chord, so nothing nearer lies outside
        certain = F.lit(edge == CELLS[-1]) | (F.col("best.distance_km") <= edge * EARTH_KM * (1 - 1e-9))
        near = kept(near.where(certain).select("business_id", "best.nearest_id", "best.distance_km"), "nearest-open")
        found.append(near)
        looking = looking.join(near, "business_id", "left_anti")
    return reduce(DataFrame.union, found)
