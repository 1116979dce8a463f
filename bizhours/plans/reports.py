"""The four reports and the batch job that writes them.

* opening and closing time percentiles (median and 95th) per postal code and weekday;
* how many listings are open at 21:00 per city and weekday;
* the coolest listing closed on Sundays per postal code.

All four read trading listings that have hours. The batch job parses the listing file once,
keeps only the columns the reports read, caches that, and computes the two percentile reports
from a single aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizhours.operators.coolness import coolest_closed_on
from bizhours.operators.counts import count_open_at
from bizhours.operators.filters import trading_with_hours
from bizhours.operators.percentiles import opening_and_closing_percentiles, report_percentiles
from bizhours.schemas import CITY_KEYS, DAYS, OPEN_COUNT_TIME, PERCENTILE_FRACTIONS, POSTAL_KEYS
from bizhours.sinks.csv import read_csv, write_csv
from bizhours.sinks.storage import write_parquet
from bizhours.sources.json_lines import listings_with_hours_from_lines, reviews_from_lines

OPEN_COUNTS_OUTPUT = "openpast-2100"
WINNERS_OUTPUT = "coolestBusinessNotOpenOnSunday"

PERCENTILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [*POSTAL_KEYS, *DAYS]])
OPEN_COUNTS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CITY_KEYS] + [T.StructField(d, T.LongType()) for d in DAYS]
)
WINNERS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [*POSTAL_KEYS, "business_id"]] + [T.StructField("cool_count", T.LongType())]
)


def percentile_output_name(which: str, p: float) -> str:
    """Output name of one fraction of a percentile report, e.g. ``opening-0.95``."""
    return f"{which}-{float(p)!r}"


def report_opening_percentiles(listings: DataFrame, ps=PERCENTILE_FRACTIONS) -> DataFrame:
    """Median and 95th percentile opening time per postal code and weekday."""
    return report_percentiles(listings, POSTAL_KEYS, ps, "opening")


def report_closing_percentiles(listings: DataFrame, ps=PERCENTILE_FRACTIONS) -> DataFrame:
    """Median and 95th percentile closing time per postal code and weekday."""
    return report_percentiles(listings, POSTAL_KEYS, ps, "closing")


def report_open_at_2100(listings: DataFrame) -> DataFrame:
    """Per state and city, how many trading listings with hours are open at 21:00 each weekday."""
    return count_open_at(listings, CITY_KEYS, OPEN_COUNT_TIME)


def report_coolest_closed_sunday(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per postal code, the trading listing closed on Sundays with the most positive cool votes."""
    return coolest_closed_on(listings, reviews, "sunday", POSTAL_KEYS)


Writer = Callable[[DataFrame, str], None]
Reader = Callable[[SparkSession, str, T.StructType], DataFrame]


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


FORMATS: dict[str, tuple[Writer, Reader]] = {
    "csv": (write_csv, read_csv),
    "parquet": (write_parquet, _read_parquet),
}


def write_counted(writer: Writer, df: DataFrame, path: str) -> int:
    """Write ``df`` with ``writer`` and return how many rows it wrote, counted by the write itself."""
    seen = Observation()
    writer(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get["rows"])


def write_percentile_outputs(pct: DataFrame, which: str, ps, out_dir: str, fmt: str = "csv") -> dict[str, int]:
    """One output per fraction, named ``<which>-<p>``, holding that fraction's rows without ``p``.

    Returns the rows written per output name. The report is computed once for all fractions.
    """
    writer, _ = FORMATS[fmt]
    written = {}
    pct = pct.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for p in ps:
            name = percentile_output_name(which, p)
            rows = pct.where(F.col("p") == F.lit(float(p))).select(*PERCENTILE_SCHEMA.fieldNames())
            written[name] = write_counted(writer, rows, f"{out_dir}/{name}")
    finally:
        pct.unpersist()
    return written


def read_output(spark: SparkSession, out_dir: str, name: str, fmt: str = "csv") -> DataFrame:
    """Rows of one report output written by the batch job."""
    _, reader = FORMATS[fmt]
    if name == OPEN_COUNTS_OUTPUT:
        schema = OPEN_COUNTS_SCHEMA
    elif name == WINNERS_OUTPUT:
        schema = WINNERS_SCHEMA
    else:
        schema = PERCENTILE_SCHEMA
    return reader(spark, f"{out_dir}/{name}", schema)


def write_reports(listings: DataFrame, reviews: DataFrame, out_dir: str, fmt: str = "csv", ps=PERCENTILE_FRACTIONS) -> DataFrame:
    """Compute the four reports over a listing frame and a review frame and write six outputs.

    Returns one row per output: its name and the number of data rows written.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {sorted(FORMATS)}")
    spark = listings.sparkSession
    writer, _ = FORMATS[fmt]
    # Keep every column the reports filter on: a filter on a dropped column would make Spark
    # rewrite the projection under it, and the cached rows would no longer be recognised.
    reporting = trading_with_hours(listings).select("business_id", "is_open", *POSTAL_KEYS, "hours")
    reporting = reporting.persist(StorageLevel.MEMORY_AND_DISK)
    pct = None
    try:
        pct = opening_and_closing_percentiles(reporting, POSTAL_KEYS, ps).persist(StorageLevel.MEMORY_AND_DISK)
        written = {}
        for which in ("opening", "closing"):
            written.update(write_percentile_outputs(pct.where(F.col("which") == which), which, ps, out_dir, fmt))
        written[OPEN_COUNTS_OUTPUT] = write_counted(writer, report_open_at_2100(reporting), f"{out_dir}/{OPEN_COUNTS_OUTPUT}")
        winners = report_coolest_closed_sunday(reporting, reviews)
        written[WINNERS_OUTPUT] = write_counted(writer, winners, f"{out_dir}/{WINNERS_OUTPUT}")
    finally:
        if pct is not None:
            pct.unpersist()
        reporting.unpersist()
    return spark.createDataFrame(list(written.items()), "output string, rows bigint")


def run_reports(listing_lines: DataFrame, review_lines: DataFrame, out_dir: str, fmt: str = "csv") -> DataFrame:
    """The batch job over raw JSON-lines inputs (column ``value``): parse, report, write six outputs.

    Broken lines are skipped; listings without hours are dropped. Rerunning replaces every
    output, so a run that stopped part way is made whole by running it again.
    """
    listings = listings_with_hours_from_lines(listing_lines)
    reviews = reviews_from_lines(review_lines)
    return write_reports(listings, reviews, out_dir, fmt)


def run_reports_from_files(spark: SparkSession, input_dir: str, out_dir: str, fmt: str = "csv") -> DataFrame:
    """The batch job over ``business.json`` and ``review.json`` in ``input_dir``."""
    base = input_dir.rstrip("/")
    return run_reports(spark.read.text(f"{base}/business.json"), spark.read.text(f"{base}/review.json"), out_dir, fmt)
