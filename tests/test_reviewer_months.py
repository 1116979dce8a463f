"""Reviewers over periods, from monthly summaries, against sets of all reviewers."""

from __future__ import annotations

from math import ceil

import pytest

from bizhours.plans import reviewer_months as RM

# made-up listings, one of them twice, and reviews: many in one city, few in others, and some that do not count
LISTINGS = [("a", "S", "C"), ("a", "S", "C"), ("b", "S", "C"), ("c", None, "D"), ("d", "T", "C")]
REVIEWS = [
    *[("ab"[i % 2], f"u{i * 7 % 4001}", f"20{10 + i % 3}-{1 + i % 12:02d}-15 10:00:00") for i in range(9000)],
    ("c", "u1", "2010-01-31 00:00:00"), ("c", "u1", "2010-12-01 00:00:00"), ("c", "", "2010-12-01 00:00:00"), ("c", "u2", "2011-01-01 00:00:00"),
    ("d", None, "2010-01-01 00:00:00"), ("d", "u1", "2010-02-30 00:00:00"), ("d", "u1", None), ("x", "u1", "2010-01-01 00:00:00"), (None, "u1", "2010-01-01 00:00:00"),
]


def _exact(months):
    seen = {}
    places = {listing: (state, city) for listing, state, city in LISTINGS}
    for listing, user, date in REVIEWS:
        if listing in places and user is not None and date and date[5:10] != "02-30":
            seen.setdefault((*places[listing], int(date[:4]) * 12 + int(date[5:7]) - 1), set()).add(user)
    return {
        (state, city, f"{at // 12}-{at % 12 + 1:02d}"): len(set().union(*(seen.get((state, city, at - i), ()) for i in range(months))))
        for state, city, at in seen
    }


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Reviews added in two parts that overlap, and then all of them again."""
    folder = str(tmp_path_factory.mktemp("months"))
    listings = spark.createDataFrame(LISTINGS, "business_id string, state string, city string")
    for version, part in enumerate((REVIEWS[:6000], REVIEWS[3000:], REVIEWS)):
        RM.add_reviews(folder, listings, spark.createDataFrame(part, "business_id string, user_id string, date string"), version)
    return folder


@pytest.mark.parametrize("months", [1, 12, 30])
def test_reviewers_count_once_in_a_period(spark, store, months):
    got = {(r["state"], r["city"], r["month"]): r["reviewers"] for r in RM.reviewers_over(RM.read_summaries(spark, store), months).collect()}
    want = _exact(months)
    assert got.keys() == want.keys()
    assert all(abs(got[key] - n) <= (ceil(n / 20) if n > 50 else 0) for key, n in want.items())
