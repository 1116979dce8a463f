"""Schedule texts: cleaned times, pieces and the open-at rule, including malformed entries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizhours.functions import schedule as S
from bizhours.operators import schedule as SC
from builders import listing, listings_df

# (entry, opening, closing, at, open)
CASES = [
    ("21:0-23:0", "21:00", "23:00", "21:00", True),
    ("9:0-21:0", "09:00", "21:00", "21:00", False),
    ("22:0-23:0", "22:00", "23:00", "21:00", False),
    ("9:0-0:0", "09:00", "00:00", "23:59", True),
    ("10:0-1:0", "10:00", "01:00", "20:00", True),
    ("10:0-1:0", "10:00", "01:00", "00:30", False),
    ("0:0-0:0", "00:00", "00:00", "21:00", False),
    ("9:0-22:0", "09:00", "22:00", "noon", False),
    ("9:0-22:0-23:0", "09:00", "22:00", "21:00", False),
    ("9:0-22:0-", "09:00", "22:00", "21:00", True),
    ("9:0-22:0--", "09:00", "22:00", "21:00", True),
    ("9:0:-22:0", "09:00", "22:00", "21:00", True),
    ("9-22", None, None, "21:00", False),
    ("9:0:0-22:0", None, "22:00", "21:00", False),
    ("9:0-25:99", "09:00", "25:99", "21:00", True),
    ("9:0", "09:00", None, "21:00", False),
    ("a:b-22:0", None, "22:00", "21:00", False),
    ("9:0-100:0", "09:00", None, "21:00", False),
    ("09:00-17:00", "09:00", "17:00", "12:00", True),
    (" 9:0-17:0", None, "17:00", "12:00", False),
    ("9:0 - 17:0", None, None, "12:00", False),
    ("", None, None, "12:00", False),
    ("-9:0-17:0", None, "09:00", "12:00", False),
    ("24:0-2:0", "24:00", "02:00", "21:00", False),
    ("9:0-17:0\n", "09:00", None, "12:00", False),
    ("9:0\n-17:0", None, "17:00", "12:00", False),
    ("9:0-\n", "09:00", None, "12:00", False),
    ("-", None, None, "12:00", False),
    ("--9:0", None, None, "12:00", False),
    ("9:0-17:0---", "09:00", "17:00", "12:00", True),
    ("123:0-17:0", None, "17:00", "12:00", False),
    ("9:123-17:0", None, "17:00", "12:00", False),
]


@pytest.mark.parametrize("entry, opening, closing, at, is_open", CASES)
def test_entry(spark, entry, opening, closing, at, is_open):
    df = spark.createDataFrame([(entry,)], "e string")
    row = df.select(
        S.format_time_key(S.opening_key("e")).alias("o"),
        S.format_time_key(S.closing_key("e")).alias("c"),
        S.open_at(F.col("e"), S.literal_time_key(at)).alias("open"),
    ).first()
    assert (row["o"], row["c"], row["open"]) == (opening, closing, is_open)


@pytest.mark.parametrize(
    "text, hhmm",
    [("9:0", "09:00"), ("9:30:", "09:30"), ("09:00", "09:00"), ("25:99", "25:99"), ("9", None), ("9:0:0", None),
     ("100:0", None), ("a:b", None), (" 9:0", None), ("noon", None), ("", None), ("٩:٠", None), ("9:00::", "09:00"), ("9:0\n", None), ("9:0-", None)],
)
def test_normalize_time(spark, text, hhmm):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(S.normalize_time("t").alias("n")).first()["n"] == hhmm


def test_null_entry_is_closed_and_has_no_times(spark):
    df = spark.createDataFrame([(None,)], "e string")
    row = df.select(S.opening_key("e").alias("o"), S.closing_key("e").alias("c"), S.open_at(F.col("e"), S.literal_time_key("12:00")).alias("x")).first()
    assert (row["o"], row["c"], row["x"]) == (None, None, False)


def test_weekday_rows_are_seven_per_listing(spark):
    rows = [listing({"monday": "9:0-17:0"}, business_id="a"), listing({"monday": "9:0-17:0"}, business_id="a"), listing(business_id="b", no_hours=True)]
    out = SC.weekday_rows(listings_df(spark, rows)).collect()
    assert len(out) == 14
    assert sorted((r["business_id"], r["day_index"]) for r in out if r["schedule"] is not None) == [("a", 0)]


def test_open_at_invalid_time_is_closed(spark):
    rows = [listing({d: "0:0-23:59" for d in ["monday", "sunday"]}, business_id="a")]
    out = SC.open_at(listings_df(spark, rows), "25").collect()
    assert not any(r["open"] for r in out)


def test_parse_errors_list_unusable_entries(spark):
    week = {"monday": "9-22", "tuesday": "9:0-25:99", "wednesday": "", "thursday": "9:0-22:0-23:0", "friday": "9:0-22:0-", "saturday": "9:0"}
    out = SC.schedule_parse_errors(listings_df(spark, [listing(week, business_id="a")])).collect()
    assert sorted(r["day"] for r in out) == ["monday", "saturday", "thursday", "wednesday"]
    thursday = [r for r in out if r["day"] == "thursday"][0]
    assert (thursday["opening"], thursday["closing"], thursday["two_parts"]) == ("09:00", "22:00", False)
