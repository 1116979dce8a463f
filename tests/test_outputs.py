"""CSV and Parquet outputs: one header line, standard quoting, exact round trips, replacement."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from bizhours.plans import reports as R
from bizhours.sinks.csv import read_csv, write_csv
from builders import listing, listings_df, reviews_df

SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("a", "b", "c")] + [T.StructField("n", T.LongType())])

ROWS = [
    ("plain", "comma, inside", 'quote " inside', 1),
    (" leading blank", "trailing blank ", "line\nbreak", 2),
    ("", None, "crlf\r\nbreak", None),
    ('""', "tab\there", "é 😀 中", -3),
    ("state", "city", "c", 4),
]


def _files(path):
    return sorted(f for f in glob.glob(f"{path}/part-*"))


def test_round_trip_is_exact(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    out = str(tmp_path / "o")
    write_csv(df, out)
    back = read_csv(spark, out, SCHEMA)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_one_header_line_first(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    out = str(tmp_path / "o")
    write_csv(df, out)
    text = "".join(open(f, encoding="utf-8", newline="").read() for f in _files(out))
    assert text.startswith("a,b,c,n\n")
    assert text.count("a,b,c,n\n") == 1
    assert '"comma, inside"' in text and '"quote "" inside"' in text and '"line\nbreak"' in text
    assert '\n"",,"crlf\r\nbreak",\n' in text


def test_output_is_replaced(spark, tmp_path):
    out = str(tmp_path / "o")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), out)
    write_csv(spark.createDataFrame(ROWS[:1], SCHEMA), out)
    assert read_csv(spark, out, SCHEMA).count() == 1


def test_empty_output_still_has_its_header(spark, tmp_path):
    out = str(tmp_path / "o")
    write_csv(spark.createDataFrame([], SCHEMA), out)
    assert "".join(open(f).read() for f in _files(out)) == "a,b,c,n\n"
    assert read_csv(spark, out, SCHEMA).count() == 0


def test_batch_job_writes_six_outputs_and_reruns(spark, tmp_path):
    rows = [listing({"monday": "9:0-22:0"}, business_id="a", city='Odd, "City"'), listing({"tuesday": "10:0-1:0"}, business_id="b")]
    listings, reviews = listings_df(spark, rows), reviews_df(spark, [("a", 3), ("b", 1)])
    out = str(tmp_path / "reports")
    for _ in range(2):
        counts = {r["output"]: r["rows"] for r in R.write_reports(listings, reviews, out).collect()}
    assert counts == {"opening-0.5": 2, "opening-0.95": 2, "closing-0.5": 2, "closing-0.95": 2, "openpast-2100": 2,
                      "coolestBusinessNotOpenOnSunday": 2}
    assert sorted(os.listdir(out)) == sorted(counts)
    cities = {r["city"] for r in R.read_output(spark, out, "openpast-2100").collect()}
    assert cities == {'Odd, "City"', "C"}
    winners = R.read_output(spark, out, "coolestBusinessNotOpenOnSunday").collect()
    assert sorted((r["business_id"], r["cool_count"]) for r in winners) == [("a", 3), ("b", 1)]


def test_parquet_outputs_are_typed(spark, tmp_path):
    rows = [listing({"monday": "9:0-22:0"}, business_id="a")]
    out = str(tmp_path / "reports")
    R.write_reports(listings_df(spark, rows), reviews_df(spark, [("a", 2)]), out, fmt="parquet")
    counts = spark.read.parquet(f"{out}/openpast-2100")
    assert dict(counts.dtypes)["monday"] == "bigint"
    assert dict(spark.read.parquet(f"{out}/opening-0.5").dtypes)["monday"] == "string"
    assert "p" not in spark.read.parquet(f"{out}/opening-0.5").columns
