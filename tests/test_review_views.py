"""Rating history, words in reviews and cleaned group keys, on rows made up for the test."""

from __future__ import annotations

from bizhours.operators.reviews import clean_key, rating_history, word_ratings


def test_rating_history_runs_over_the_months_in_order(spark):
    rows = [
        ("b", 4.0, "2021-03-05 10:00:00"),
        ("b", 1.0, "2020-12-31 23:59:59"),
        ("b", 2.0, "2021-03-01 00:00:00"),
        ("b", 5.0, "2021-02-30 00:00:00"),  # no such day
        ("b", 5.0, "2021-03-01"),
        ("b", None, "2021-03-01 00:00:00"),
        (None, 5.0, "2021-03-01 00:00:00"),
    ]
    found = rating_history(spark.createDataFrame(rows, "business_id string, stars double, date string"))
    assert sorted(map(tuple, found.collect())) == [("b", "2020-12", 1, 1.0, 1, 1.0), ("b", "2021-03", 2, 3.0, 3, 7 / 3)]


def test_each_review_counts_once_for_a_word(spark):
    rows = [("Don't, DON'T", 2.0), ("caf\u00e9 don 5x", 5.0), ("cafe\u0301", 1.0), (None, 3.0), ("don", None), ("", 1.0)]
    found = {r["word"]: (r["reviews"], r["mean_stars"]) for r in word_ratings(spark.createDataFrame(rows, "text string, stars double")).collect()}
    assert found == {"don": (2, 3.5), "t": (1, 2.0), "caf\u00e9": (1, 5.0), "x": (1, 5.0), "cafe\u0301": (1, 1.0)}


def test_keys_lose_case_and_outer_white_space_only(spark):
    rows = [("\u00a0 New  \u00c9TOWN\t\n",), ("  ",), (None,), ("\u3000x\u2003",)]
    found = spark.createDataFrame(rows, "k string").select(clean_key("k").alias("k")).collect()
    assert [r["k"] for r in found] == ["new  \u00e9town", "", None, "x"]
