"""Golden cases of the reports and their operators, built from small listing and review rows."""

from __future__ import annotations

import pytest

from bizhours.operators import coolness as C
from bizhours.operators import counts as N
from bizhours.operators import filters as FL
from bizhours.plans import reports as R
from bizhours.schemas import CITY_KEYS, DAYS, POSTAL_KEYS
from builders import listing, listings_df, reviews_df


def _week(row):
    return tuple(row[d] for d in DAYS)


def test_trading_filter_drops_shut_and_unknown(spark):
    rows = [listing({"monday": "9:0-17:0"}, business_id="a"), listing({"monday": "9:0-17:0"}, business_id="b", is_open=False),
            listing({"monday": "9:0-17:0"}, business_id="c", is_open=None)]
    assert [r["business_id"] for r in FL.still_trading(listings_df(spark, rows)).collect()] == ["a"]


def test_open_counts_include_opening_and_exclude_closing(spark):
    # wednesday: opens or closes exactly at 21:00; saturday: a minute to either side
    rows = [listing({"wednesday": w, "saturday": s}) for w, s in [("21:0-23:15", "20:59-21:1"), ("6:30-21:0", "6:30-20:59"), ("21:0-21:0", "21:1-23:15")]]
    (row,) = R.report_open_at_2100(listings_df(spark, rows)).collect()
    assert _week(row) == (0, 0, 1, 0, 0, 1, 0)


def test_hours_past_midnight_count_on_the_opening_day(spark):
    rows = [listing({"thursday": t}) for t in ["18:30-2:45", "21:30-4:0", "0:15-21:45"]]
    (row,) = R.report_open_at_2100(listings_df(spark, rows)).collect()
    assert _week(row) == (0, 0, 0, 2, 0, 0, 0)
    assert _week(N.count_open_at(listings_df(spark, rows), CITY_KEYS, "01:00").first()) == (0, 0, 0, 1, 0, 0, 0)


def test_city_with_nothing_open_gets_zeros(spark):
    rows = [listing({}, city="Empty"), listing({"monday": "9:0-10:0"}, city="Early")]
    out = {r["city"]: _week(r) for r in R.report_open_at_2100(listings_df(spark, rows)).collect()}
    assert out == {"Empty": (0,) * 7, "Early": (0,) * 7}


def test_sparse_days_percentiles(spark):
    rows = [listing({"monday": "9:00-10:00"}), listing({"tuesday": "10:00-11:00"})]
    out = R.report_opening_percentiles(listings_df(spark, rows)).collect()
    assert sorted(r["p"] for r in out) == [0.5, 0.95]
    for r in out:
        assert _week(r) == ("09:00", "10:00", None, None, None, None, None)


def test_percentiles_are_times_that_occur(spark):
    # six opening times on fridays, three on sundays: ranks 3 and 6, 2 and 3
    fridays, sundays = ["5:40", "6:10", "7:25", "7:55", "11:5", "13:0"], ["8:20", "10:50", "12:35"]
    rows = [listing({"friday": f"{t}-22:0"}) for t in fridays] + [listing({"sunday": f"{t}-22:0"}) for t in sundays]
    out = {r["p"]: (r["friday"], r["sunday"]) for r in R.report_opening_percentiles(listings_df(spark, rows)).collect()}
    assert out == {0.5: ("07:25", "10:50"), 0.95: ("13:00", "12:35")}


def test_closing_sorts_by_clock_face(spark):
    rows = [listing({"monday": f"9:0-{c}"}) for c in ("1:0", "17:0", "22:0")]
    out = {r["p"]: r["monday"] for r in R.report_closing_percentiles(listings_df(spark, rows)).collect()}
    assert out == {0.5: "17:00", 0.95: "22:00"}


def test_empty_week_group_gets_null_percentiles_and_zero_counts(spark):
    df = listings_df(spark, [listing({}, postal_code="Z")])
    pct = R.report_opening_percentiles(df).collect()
    assert len(pct) == 2 and all(_week(r) == (None,) * 7 for r in pct)
    assert _week(R.report_open_at_2100(df).first()) == (0,) * 7
    assert FL.closed_on_day(df, "sunday").count() == 1


def test_coolest_business_has_most_votes_not_most_reviews(spark):
    # one street with a much reviewed bakery and a florist whose single review drew more votes
    streets = {"10115": ["bakery", "florist"], "80331": ["museum", "tailor", "cinema"], None: ["kiosk"], "50667": ["unvoted"]}
    rows = [listing({"friday": "7:15-18:45"}, business_id=b, postal_code=code) for code, names in streets.items() for b in names]
    votes = [("bakery", 3)] * 4 + [("florist", 17), ("museum", 6), ("tailor", 2), ("tailor", 9), ("cinema", 10), ("kiosk", 4), ("moved away", 99)]
    found = C.coolest_business(listings_df(spark, rows), reviews_df(spark, votes)).collect()
    assert {(r["postal_code"], r["business_id"], r["cool_count"]) for r in found} == {("10115", "florist", 17), ("80331", "tailor", 11), (None, "kiosk", 4)}


def test_votes_are_summed_and_non_positive_ignored(spark):
    rows = [listing({}, business_id="a"), listing({}, business_id="b")]
    votes = [("a", 5), ("a", -9), ("a", 0), ("a", None), ("b", 1), ("b", 1), ("b", 1)]
    out = C.coolest_business(listings_df(spark, rows), reviews_df(spark, votes)).collect()
    assert [(r["business_id"], r["cool_count"]) for r in out] == [("a", 5)]


def test_ties_go_to_smallest_id_and_repeated_listing_counts_once(spark):
    rows = [listing({}, business_id="b"), listing({}, business_id="a"), listing({}, business_id="c"), listing({}, business_id="c")]
    votes = [("a", 2), ("b", 2), ("c", 1)]
    out = C.coolest_business(listings_df(spark, rows), reviews_df(spark, votes)).collect()
    assert [(r["business_id"], r["cool_count"]) for r in out] == [("a", 2)]
    rows = [listing({}, business_id="a"), listing({}, business_id="a")]
    out = C.coolest_business(listings_df(spark, rows), reviews_df(spark, [("a", 1), ("a", 2)])).collect()
    assert [(r["business_id"], r["cool_count"]) for r in out] == [("a", 3)]


def test_sunday_filter_counts_empty_string_as_an_entry(spark):
    rows = [listing({"sunday": ""}, business_id="x"), listing({"monday": "9:0-10:0"}, business_id="y")]
    assert [r["business_id"] for r in FL.closed_on_day(listings_df(spark, rows), "sunday").collect()] == ["y"]


def test_null_keys_are_groups_of_their_own(spark):
    rows = [listing({"monday": "20:0-22:0"}, state=None, city=None), listing({"monday": "20:0-22:0"}, state="S", city=None)]
    out = sorted((r["state"] or "-", r["monday"]) for r in R.report_open_at_2100(listings_df(spark, rows)).collect())
    assert out == [("-", 1), ("S", 1)]


def test_ties_report(spark):
    rows = [listing({}, business_id=b) for b in ("c", "a", "b")]
    votes = [("a", 2), ("b", 2), ("c", 1)]
    scores = C.candidate_scores(listings_df(spark, rows), reviews_df(spark, votes))
    out = C.coolness_ties(scores).collect()
    assert [(r["cool_count"], r["tied"], r["winner"]) for r in out] == [(2, 2, "a")]


def test_top_three_ranked(spark):
    rows = [listing({}, business_id=b) for b in "abcde"]
    votes = [("a", 1), ("b", 5), ("c", 5), ("d", 3)]
    scores = C.candidate_scores(listings_df(spark, rows), reviews_df(spark, votes))
    out = C.top_k_per_group(scores, POSTAL_KEYS, "business_id", "cool_count", 3).orderBy("rank").collect()
    assert [(r["rank"], r["business_id"], r["cool_count"]) for r in out] == [(1, "b", 5), (2, "c", 5), (3, "d", 3)]


def test_half_hourly_counts_match_open_at_every_instant(spark):
    entries = ["9:0-17:0", "10:15-1:0", "0:0-0:0", "9:0-25:99", "22:45-23:59", "23:30-0:0", "9:0", "7:30-7:31", "24:0-2:0", "0:0-0:30"]
    rows = [listing({"monday": e, "friday": e}, city=f"c{i % 3}") for i, e in enumerate(entries)]
    df = listings_df(spark, rows)
    half = {(r["city"], r["t"]): _week(r) for r in N.open_counts_half_hourly(df, CITY_KEYS).collect()}
    assert len(half) == 3 * 48
    for slot in range(48):
        t = f"{slot // 2:02d}:{(slot % 2) * 30:02d}"
        direct = {r["city"]: _week(r) for r in N.count_open_at(df, CITY_KEYS, t).collect()}
        for city, week in direct.items():
            assert half[(city, t)] == week, (city, t)


def test_rollup_levels_add_up(spark):
    rows = [listing({"monday": "20:0-22:0"}, state=s, city=c) for s, c in [("A", "x"), ("A", "y"), ("B", "x"), (None, None)]]
    out = {(r["level"], r["state"], r["city"]): r["monday"] for r in N.open_counts_rollup(listings_df(spark, rows)).collect()}
    assert out[("all", None, None)] == 4
    assert out[("state", "A", None)] == 2 and out[("city", "A", "x")] == 1
    assert out[("city", None, None)] == 1 and out[("state", None, None)] == 1


def test_open_counts_by_category(spark):
    rows = [
        ("a", True, "Pizza, Pizza, Cafe", {"monday": "20:0-23:0"}),
        ("b", True, "Cafe, , Bar", {"monday": "9:0-17:0"}),
        ("c", True, None, {"monday": "20:0-23:0"}),
        ("d", False, "Bar", {"monday": "20:0-23:0"}),
        ("e", True, "Bar,Pub", {"monday": "21:0-2:0"}),
    ]
    listings = listings_df(spark, [listing(w, business_id=b, is_open=o) for b, o, _, w in rows])
    categories = spark.createDataFrame([(b, c) for b, _, c, _ in rows], "business_id string, categories string")
    out = {r["category"]: r["monday"] for r in N.open_counts_by_category(listings.join(categories, "business_id")).collect()}
    assert out == {"Pizza": 1, "Cafe": 1, "Bar": 0, "Bar,Pub": 1}


@pytest.mark.parametrize("partitions", [1, 7, 13])
def test_reports_do_not_depend_on_partitioning(spark, odd, partitions):
    from bizhours.sources.tables import load_listings, load_reviews

    listings, reviews = load_listings(spark, odd), load_reviews(spark, odd)
    shuffled_l = listings.repartition(partitions).sortWithinPartitions("city")
    shuffled_r = reviews.repartition(partitions)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows(R.report_opening_percentiles(shuffled_l)) == rows(R.report_opening_percentiles(listings))
    assert rows(R.report_open_at_2100(shuffled_l)) == rows(R.report_open_at_2100(listings))
    assert rows(R.report_coolest_closed_sunday(shuffled_l, shuffled_r)) == rows(R.report_coolest_closed_sunday(listings, reviews))
