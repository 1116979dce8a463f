"""Streaming jobs reach the batch result, and survive stops and replayed micro-batches."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from bizhours.operators import coolness as C
from bizhours.plans import reports as R
from bizhours.schemas import REVIEW
from bizhours.streaming import jobs as ST
from builders import listing, listings_df


def _write_parts(spark, rows, folder, schema, start=0):
    """Write each chunk of made-up review rows as its own file in ``folder``."""
    for i, chunk in enumerate(rows):
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp{start + i}")
        part = glob.glob(f"{folder}/tmp{start + i}/part-*.parquet")[0]
        os.rename(part, f"{folder}/chunk-{start + i:03d}.parquet")


def _chunks():
    # made-up reviews: a hot listing "h", votes of every sign, repeats and null ids
    rows = []
    for i in range(60):
        rows.append((f"r{i}", "h" if i % 3 == 0 else f"b{i % 7}", i % 5 - 1))
    rows += [("r0", "h", -1), ("dup", "b1", 2), ("dup", "b1", 2), ("n", None, 4)]
    return [rows[i : i + 10] for i in range(0, len(rows), 10)]


def _forget_last_commit(ckpt):
    """Drop the last commit record, as if the job stopped before committing that batch."""
    commits = sorted(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _totals(df):
    return sorted((r["business_id"], r["cool_total"]) for r in df.collect())


def test_totals_survive_stop_and_replay(spark, tmp_path):
    chunks = _chunks()
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "tbl"), str(tmp_path / "ckpt")
    os.makedirs(source)
    _write_parts(spark, chunks[:3], source, REVIEW)
    ST.stream_coolness_totals(ST.stream_table(spark, source, REVIEW, files_per_batch=1), table, ckpt)
    _write_parts(spark, chunks[3:], source, REVIEW, start=3)
    _forget_last_commit(ckpt)
    ST.stream_coolness_totals(ST.stream_table(spark, source, REVIEW, files_per_batch=2), table, ckpt)
    expected = C.coolness_totals(spark.createDataFrame([r for c in chunks for r in c], REVIEW))
    assert _totals(ST.read_totals(spark, table)) == _totals(expected)


def test_coolest_closed_sunday_stream_equals_batch(spark, tmp_path):
    chunks = _chunks()
    ids = ["h"] + [f"b{i}" for i in range(7)]
    rows = [listing({"monday": "9:0-17:0"} if i % 4 else {"sunday": "9:0-10:0"}, business_id=b, postal_code=f"p{i % 2}") for i, b in enumerate(ids)]
    listings = listings_df(spark, rows)
    source, work, ckpt = str(tmp_path / "src"), str(tmp_path / "work"), str(tmp_path / "ckpt")
    os.makedirs(source)
    _write_parts(spark, chunks, source, REVIEW)
    ST.stream_coolest_closed_sunday(listings, ST.stream_table(spark, source, REVIEW, files_per_batch=2), work, ckpt)
    got = sorted(tuple(r) for r in ST.read_winners(spark, work).collect())
    reviews = spark.createDataFrame([r for c in chunks for r in c], REVIEW)
    want = sorted(tuple(r) for r in R.report_coolest_closed_sunday(listings, reviews).select(*ST.WINNERS.fieldNames()).collect())
    assert got == want and got


def test_review_lines_stream_appends_each_line_once(spark, tmp_path):
    # made-up raw review lines, some broken
    lines = [f'{{"review_id":"r{i}","cool":{i}}}' for i in range(25)] + ["{broken", '{"cool":1}', '{"review_id":"r1","cool":1}']
    source, table, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "tbl", "q", "ckpt"))
    os.makedirs(source)
    schema = "value string"
    _write_parts(spark, [[(line,) for line in lines[i : i + 7]] for i in range(0, len(lines), 7)], source, schema)
    stream = ST.stream_table(spark, source, spark.createDataFrame([], schema).schema, files_per_batch=1)
    ST.stream_review_lines_ingest(stream, table, quarantine, ckpt)
    _forget_last_commit(ckpt)
    ST.stream_review_lines_ingest(ST.stream_table(spark, source, spark.createDataFrame([], schema).schema), table, quarantine, ckpt)
    got = ST.read_review_table(spark, table)
    assert got.count() == 26
    assert got.where(F.col("review_id") == "r1").count() == 2
    assert spark.read.parquet(quarantine).count() == 2


def test_open_counts_stream_keeps_running_with_a_trigger(spark, tmp_path):
    from bizhours.sources.tables import listings_from_table

    # made-up stored business rows, written as two files of the source folder
    rows = [("a", 1, "S", "C", "P", ("9:0-22:0", None, None, None, None, None, None)),
            ("b", 1, "S", "C", "P", ("21:0-1:0", None, None, None, None, None, None)),
            ("c", None, "S", "D", "P", ("9:0-22:0", None, None, None, None, None, None)),
            ("d", 1, "S", "D", "P", ("9:0-10:0", None, None, None, None, None, None)),
            ("e", 1, "S", "E", "P", None)]
    schema = "business_id string, is_open bigint, state string, city string, postal_code string, hours struct<Monday:string,Tuesday:string,Wednesday:string,Thursday:string,Friday:string,Saturday:string,Sunday:string>"
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "tbl"), str(tmp_path / "ckpt")
    os.makedirs(source)
    _write_parts(spark, [rows[:2], rows[2:]], source, schema)
    stored_schema = spark.createDataFrame([], schema).schema
    query = ST.stream_open_counts(ST.stream_table(spark, source, stored_schema), table, ckpt, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = sorted((r["city"], r["monday"]) for r in ST.read_open_counts(spark, table).collect())
    batch = R.report_open_at_2100(listings_from_table(spark.createDataFrame(rows, schema)))
    assert got == sorted((r["city"], r["monday"]) for r in batch.collect()) == [("C", 2), ("D", 0)]
