"""Suggestions of other listings: very active reviewers, and places near the poles and the 180th meridian."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import pytest

from bizhours.operators import suggestions as S
from builders import listing, listings_df

OPEN = {"monday": "9:0-17:0", "sunday": "9:0-17:0"}


def test_very_active_reviewers_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK", 4)
    shops = [f"s{i:02}" for i in range(30)]
    visits = {"everyone": shops, "half": shops[::2], "few": shops[:3], "one": ["s05"], None: shops, "elsewhere": ["s01", "gone"]}
    rows = [(user, shop) for user, own in visits.items() for shop in own + own[:2]]
    found = S.also_reviewed(listings_df(spark, [listing(OPEN, business_id=s) for s in shops]), spark.createDataFrame(rows, "user_id string, business_id string"), most=5)
    shared = Counter(pair for user, own in visits.items() if user for pair in permutations(sorted(set(own) - {"gone"}), 2))
    want = []
    for shop in shops:
        others = sorted((-n, other) for (one, other), n in shared.items() if one == shop)[:5]
        want += [(shop, rank, other, -n) for rank, (n, other) in enumerate(others, 1)]
    assert sorted(tuple(r) for r in found.select("business_id", "rank", "other_id", "shared_reviewers").collect()) == want


def test_pairs_of_listings_are_counted_by_number(spark, monkeypatch):
    written = {}

    def keep(df, name, kept=S.kept):
        written[name] = df.dtypes
        return kept(df, name)

    monkeypatch.setattr(S, "kept", keep)
    shops = ["b", "a", "ä", "B", "10", "9"]
    rows = [(user, shop) for user in ("one", "two") for shop in shops]
    found = S.also_reviewed(listings_df(spark, [listing(OPEN, business_id=s) for s in shops]), spark.createDataFrame(rows, "user_id string, business_id string"), most=3)
    assert written["reviewed-listings"] == [("user_id", "string"), ("number", "bigint")]  # ids of listings would fill the shuffle of pairs
    want = [(shop, rank, other, 2) for shop in shops for rank, other in enumerate(sorted(set(shops) - {shop})[:3], 1)]
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_nearest_open_place_anywhere_on_the_globe(spark):
    places = [
        # id, latitude, longitude, categories, open on Sundays
        ("fiji", -17.0, 179.9, "Cafes", False),
        ("across the meridian", -17.0, -179.9, "Cafes, Bars", True),
        ("same side", -17.0, 178.0, "Cafes", True),
        ("north pole", 90.0, 10.0, "Ice, , Huts", False),
        ("beyond the pole", 89.9, -170.0, "Huts", True),
        ("below the pole", 89.0, 10.0, "Huts", True),
        ("far away", 40.0, 0.0, "Opera", False),
        ("other end", -40.0, 180.0, "Opera", True),
        ("twin b", 10.0, 10.0, "Zoos", True),
        ("twin a", 10.0, 10.0, "Zoos", True),
        ("at the twins", 10.0, 10.0, "Zoos, Opera", False),
        ("nothing like it", 0.0, 0.0, "Moats", False),
        ("off the globe", 91.0, 0.0, "Cafes", False),
        ("no kind", 0.0, 0.0, None, False),
    ]
    frame = listings_df(spark, [listing(OPEN if sunday else {"monday": "9:0-17:0"}, business_id=i) for i, *_, sunday in places])
    where = spark.createDataFrame([p[:4] for p in places], "business_id string, latitude double, longitude double, categories string")
    found = {r["business_id"]: (r["nearest_id"], r["distance_km"]) for r in S.nearest_open_instead(frame.join(where, "business_id")).collect()}
    assert {i: near for i, (near, _) in found.items()} == {
        "fiji": "across the meridian",
        "north pole": "beyond the pole",
        "far away": "other end",
        "at the twins": "twin a",
    }
    assert found["at the twins"][1] == 0
    assert found["north pole"][1] == pytest.approx(11.1195, abs=1e-3)
    assert found["far away"][1] == pytest.approx(20015.1148, abs=1e-3)
