"""Keep stored listings, reviews and their reports up to date as new files of lines are delivered.

A store is a folder with two versioned tables (see :mod:`bizhours.streaming.snapshots`), ``listing``
and ``review``, and the six report outputs. A delivery replaces whole rows: every stored row whose
id a valid line has goes, and each valid line becomes a row. Sending the same lines again therefore
changes nothing, whatever the delivery is called.

A run may stop anywhere. Each table's version is logged only once it is complete and names its
delivery, so a rerun passes over the tables that are done, and it replaces all outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizhours.plans import ingest, reports
from bizhours.schemas import DAYS, LISTING_RECORD, POSTAL_KEYS, REVIEW_RECORD
from bizhours.sources.json_lines import listings_from_records
from bizhours.streaming import snapshots

TABLES = {"listing": (LISTING_RECORD, "business_id"), "review": (REVIEW_RECORD, "review_id")}


def _as(value: Column, found: T.DataType, wanted: T.DataType) -> Column:
    """A column in the wanted type; fields of structs are found by name, in any case."""
    if not isinstance(wanted, T.StructType):
        return value.cast(wanted)
    names = {f.name.lower(): f for f in found.fields}
    fields = [_as(value.getField(names[f.name].name), names[f.name].dataType, f.dataType) if f.name in names else F.lit(None).cast(f.dataType) for f in wanted]
    return F.when(value.isNotNull(), F.struct(*[c.alias(f.name) for c, f in zip(fields, wanted, strict=True)]))


def records(table: DataFrame, kind: str) -> DataFrame:
    """A table of whole ``"listing"`` or ``"review"`` rows with the declared fields and types."""
    schema, _ = TABLES[kind]
    return table.select([_as(F.col(f.name), table.schema[f.name].dataType, f.dataType).alias(f.name) for f in schema])


def create_store(store: str, listings: DataFrame, reviews: DataFrame) -> None:
    """Start a store with the rows of two tables."""
    for kind, table in (("listing", listings), ("review", reviews)):
        snapshots.write_version(records(table, kind), f"{store}/{kind}", 0, note="")


def merge_rows(stored: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """``delivered`` and the stored rows whose ``key`` it does not have; a null key replaces nothing."""
    return stored.join(delivered.select(key).distinct(), key, "left_anti").select(stored.columns).unionByName(delivered)


def merge_delivery(store: str, name: str, listing_lines: DataFrame, review_lines: DataFrame) -> list[str]:
    """Merge lines (column ``value``) into the store's tables; returns those that were not done before.

    Valid lines are kept as typed rows and broken ones with their reasons, in ``deliveries/<name>``.
    """
    spark, merged = listing_lines.sparkSession, []
    for kind, lines in (("listing", listing_lines), ("review", review_lines)):
        table, folder = f"{store}/{kind}", f"{store}/deliveries/{name}/{kind}"
        if not snapshots.log(spark, table).where(F.col("note") == name).isEmpty():
            continue
        ingest.ingest_lines(lines, kind, f"{folder}/rows", f"{folder}/quarantine")
        schema, key = TABLES[kind]
        version = snapshots.latest_version(spark, table)
        rows = merge_rows(snapshots.read(spark, table, schema, version), ingest.read_ingested(spark, kind, f"{folder}/rows"), key)
        snapshots.write_version(rows, table, version + 1, note=name)
        merged.append(kind)
    return merged


def refresh_reports(spark: SparkSession, store: str) -> list[str]:
    """Compute the reports over the store's tables and replace its six outputs; returns their names."""
    listings = listings_from_records(snapshots.read(spark, f"{store}/listing", LISTING_RECORD)).where(F.col("hours").isNotNull())
    reviews = snapshots.read(spark, f"{store}/review", REVIEW_RECORD).select("review_id", "business_id", "cool")
    return [row["output"] for row in reports.write_reports(listings, reviews, f"{store}/reports").collect()]


def report_values(spark: SparkSession, store: str, names: list[str]) -> DataFrame:
    """What the outputs hold, a row for each ``output``, group (``state``, ``city``, ``postal_code``) and ``field``."""

    def values(name: str) -> DataFrame:
        rows = reports.read_output(spark, f"{store}/reports", name)
        fields = ["business_id", "cool_count"] if name == reports.WINNERS_OUTPUT else DAYS
        keys = [F.col(k) if k in rows.columns else F.lit(None).cast("string").alias(k) for k in POSTAL_KEYS]
        pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        return rows.select(F.lit(name).alias("output"), *keys, F.inline(pairs))

    return reduce(DataFrame.union, map(values, names))
