"""Deliveries of lines merged into stored tables, and the reports kept up to date with them."""

from __future__ import annotations

import json

import pytest

from bizhours.plans import delivery as D
from bizhours.schemas import LISTING_RECORD, REVIEW_RECORD
from bizhours.streaming import snapshots


def lines(spark, texts):
    return spark.createDataFrame([(t if isinstance(t, str) else json.dumps(t),) for t in texts], "value string")


@pytest.fixture
def store(spark, tmp_path):
    """A made-up town: a bakery and a florist closed on Sundays, with two reviews."""
    week = (("9:0-17:0",) + (None,) * 6,)
    listings = spark.createDataFrame([(i, 1, "S", "C", code) + week for i, code in (("bakery", "1"), ("florist", "1"), (None, "1"))], "business_id string, is_open int, state string, city string, postal_code string, hours struct<Monday:string,Tuesday:string,Wednesday:string,Thursday:string,Friday:string,Saturday:string,Sunday:string>")
    missing = {f.name: None for f in LISTING_RECORD if f.name not in listings.columns}
    listings = listings.selectExpr("*", *[f"cast(null as {LISTING_RECORD[n].dataType.simpleString()}) as {n}" for n in missing])
    reviews = spark.createDataFrame([("r1", "bakery", 5), ("r2", "florist", 3)], "review_id string, business_id string, cool long")
    reviews = reviews.selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in REVIEW_RECORD if f.name not in reviews.columns])
    folder = str(tmp_path / "store")
    D.create_store(folder, listings, reviews)
    return folder


DELIVERED = [
    {"business_id": "florist", "is_open": 1, "state": "S", "city": "C", "postal_code": "2", "hours": {"Tuesday": "8:0-22:0"}},
    {"business_id": "museum", "is_open": 1, "state": "S", "city": "C", "postal_code": "1", "hours": {"monday": "10:0-21:30"}},
    '{"business_id":"broken"',
]
REVIEWS = [{"review_id": "r1", "business_id": "museum", "cool": 7}, {"review_id": "r3", "business_id": "florist", "cool": 1}, {"review_id": "r3", "business_id": "florist", "cool": 1}, "#"]


def winners(spark, store):
    values = D.report_values(spark, store, D.refresh_reports(spark, store)).where("output like 'coolest%'").collect()
    return {(r["postal_code"], r["field"]): r["value"] for r in values}


def test_a_rerun_after_a_stop_does_what_is_left(spark, store, monkeypatch):
    sent = lines(spark, DELIVERED), lines(spark, REVIEWS)
    write, calls = snapshots.write_version, []

    def stops(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:  # the listings are merged, the reviews are not
            raise RuntimeError("stopped")
        write(*args, **kwargs)

    monkeypatch.setattr(snapshots, "write_version", stops)
    with pytest.raises(RuntimeError):
        D.merge_delivery(store, "may", *sent)
    assert D.merge_delivery(store, "may", *sent) == ["review"]
    assert D.merge_delivery(store, "may", *sent) == []
    assert winners(spark, store)[("1", "business_id")] == "museum"
