"""Structured Streaming jobs that keep report tables up to date as rows arrive.

Each job reads a table as a file stream (any number of micro-batches, rows in any order; no row
is dropped for its age, so there is no watermark) and keeps progress in a checkpoint folder.
Jobs with keyed results upsert their table after every micro-batch as a new layer named by the
batch id (see :mod:`bizhours.streaming.layers`); the line ingest writes each micro-batch into its
own folder. A restart resumes from the checkpoint: a batch that was cut short is replayed with the
same id and rewrites the same layer or folder, so rows are neither lost nor counted twice.

Running totals live in Spark's state store (``update`` output mode), so each micro-batch emits
only the keys it changed, and a hot key is combined map-side within the batch.

Without a ``trigger`` a job processes everything available now and returns when done; with one
(for example ``{"processingTime": "1 minute"}``) it returns the running query.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizhours.functions import schedule as S
from bizhours.operators.coolness import top_per_group
from bizhours.operators.filters import closed_on, trading_with_hours
from bizhours.plans.ingest import QUARANTINE
from bizhours.schemas import CITY_KEYS, DAYS, POSTAL_KEYS, REVIEW_RECORD
from bizhours.sources import json_lines as J
from bizhours.sources.tables import listings_from_table
from bizhours.streaming import layers

TOTALS = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("cool_total", T.LongType())])
WINNERS = T.StructType(
    [T.StructField(k, T.StringType()) for k in POSTAL_KEYS]
    + [T.StructField("business_id", T.StringType()), T.StructField("cool_count", T.LongType())]
)
OPEN_COUNTS = T.StructType([T.StructField(k, T.StringType()) for k in CITY_KEYS] + [T.StructField(d, T.LongType()) for d in DAYS])


def stream_table(spark: SparkSession, source_dir: str, schema: T.StructType, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stored Parquet table read as a file stream.

    ``source_dir`` is the folder new files arrive in; ``glob`` optionally keeps only matching file
    names; ``files_per_batch`` caps how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def _run(query_df: DataFrame, output_mode: str, on_batch, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a streaming query; without ``trigger``, run it over everything available now and wait."""
    writer = query_df.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    if trigger is None:
        query.awaitTermination()
        exc = query.exception()
        if exc is not None:
            raise exc
    return query


def stream_coolness_totals(reviews: DataFrame, table_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain positive cool vote totals per business id from a stream of review rows."""
    totals = (
        reviews.where((F.col("cool") > 0) & F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.sum("cool").cast("bigint").alias("cool_total"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        layers.upsert(batch, table_dir, ["business_id"], batch_id)

    layers.create(reviews.sparkSession, table_dir)
    return _run(totals, "update", on_batch, checkpoint_dir, trigger)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    return layers.read(spark, table_dir, TOTALS, ["business_id"])


def stream_coolest_closed_sunday(
    listings: DataFrame, reviews: DataFrame, work_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain the per-postal-code coolest Sunday-closed listing as reviews stream in.

    ``listings`` is a fixed listing frame; ``reviews`` a stream. Positive votes are summed per
    business id in the state store first, so a listing that draws a tenth of all reviews is
    combined within each micro-batch before anything is joined. Each micro-batch then joins only
    the totals it changed to the candidate listings (computed once and kept for the run). Totals
    only grow, so a postal code's winner is the best of those and the winner it had before.
    With a ``trigger`` the candidates stay cached while the returned query runs; unpersist them
    (or clear the cache) after stopping it.
    """
    candidates = trading_with_hours(listings).where(closed_on("sunday")).select("business_id", *POSTAL_KEYS)
    candidates = candidates.dropDuplicates(["business_id"]).persist(StorageLevel.MEMORY_AND_DISK)
    totals = (
        reviews.where((F.col("cool") > 0) & F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.sum("cool").cast("bigint").alias("cool_count"))
    )
    winners_dir = f"{work_dir}/winners"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        best = top_per_group(batch.join(candidates, on="business_id"), POSTAL_KEYS, "business_id", "cool_count")
        before = layers.read(batch.sparkSession, winners_dir, WINNERS, POSTAL_KEYS, below=batch_id)
        both = best.alias("new").join(before.alias("old"), [F.col(f"new.{k}").eqNullSafe(F.col(f"old.{k}")) for k in POSTAL_KEYS], "left")
        stays = (F.col("old.cool_count") > F.col("new.cool_count")) | (
            (F.col("old.cool_count") == F.col("new.cool_count")) & (F.col("old.business_id") < F.col("new.business_id"))
        )
        winners = both.select(*[F.when(stays, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) for c in WINNERS.fieldNames()])
        layers.upsert(winners, winners_dir, POSTAL_KEYS, batch_id)

    layers.create(reviews.sparkSession, winners_dir)
    query = _run(totals, "update", on_batch, checkpoint_dir, trigger)
    if trigger is None:
        candidates.unpersist()
    return query


def read_winners(spark: SparkSession, work_dir: str) -> DataFrame:
    return layers.read(spark, f"{work_dir}/winners", WINNERS, POSTAL_KEYS)


def stream_open_counts(
    business: DataFrame, table_dir: str, checkpoint_dir: str, t: str = "21:00", trigger: dict | None = None
) -> StreamingQuery:
    """Maintain per-city counts of trading listings with hours open at ``t`` from a listing stream.

    ``business`` is a stream of stored business rows.
    """
    at = S.literal_time_key(t)
    listings = trading_with_hours(listings_from_table(business))
    counts = listings.groupBy(*CITY_KEYS).agg(
        *[F.count_if(S.open_at(F.col("hours").getField(d), at)).alias(d) for d in DAYS]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        layers.upsert(batch, table_dir, CITY_KEYS, batch_id)

    layers.create(business.sparkSession, table_dir)
    return _run(counts, "update", on_batch, checkpoint_dir, trigger)


def read_open_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return layers.read(spark, table_dir, OPEN_COUNTS, CITY_KEYS)


def stream_review_lines_ingest(
    lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str, value_col: str = "value", trigger: dict | None = None
) -> StreamingQuery:
    """Append the valid lines of a stream of raw review lines to a typed table, broken ones to quarantine.

    Each micro-batch writes into its own ``batch_id=<n>`` folder of both outputs, replaced if it
    exists, so a replayed batch overwrites its own rows instead of adding them again. An empty
    ``batch_id=-1`` folder gives both outputs their schema before the first batch arrives.
    """

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = J.parse_review_lines(batch, value_col).persist()
        try:
            J.valid_records(parsed).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
            J.rejected_lines(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    spark = lines.sparkSession
    spark.createDataFrame([], REVIEW_RECORD).write.mode("append").parquet(f"{table_dir}/batch_id=-1")
    spark.createDataFrame([], QUARANTINE).write.mode("append").parquet(f"{quarantine_dir}/batch_id=-1")
    return _run(lines.select(value_col), "append", on_batch, checkpoint_dir, trigger)


def read_appended(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """Rows of a table appended batch by batch, without the batch folder column."""
    with_batch = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(with_batch).parquet(table_dir).drop("batch_id")


def read_review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_appended(spark, table_dir, REVIEW_RECORD)

