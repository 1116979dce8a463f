"""The batch job over JSON-lines files: broken lines skipped, six outputs, reruns replace them."""

from __future__ import annotations

import json

from bizhours.__main__ import main
from bizhours.plans import reports as R

# Made-up listing and review lines for the test, a few of them broken.
LISTINGS = [
    {"business_id": "a", "is_open": 1, "state": "ON", "city": "Town", "postal_code": "P1", "hours": {"Monday": "9:0-22:0", "Tuesday": "8:0-1:0"}},
    {"business_id": "b", "is_open": 1, "state": "ON", "city": "Town", "postal_code": "P1", "hours": {"monday": "10:0-21:0", "Sunday": "9:0-17:0"}},
    {"business_id": "c", "is_open": 0, "state": "ON", "city": "Town", "postal_code": "P1", "hours": {"Monday": "9:0-23:0"}},
    {"business_id": "d", "is_open": 1, "state": "ON", "city": "Town, \"Old\"", "postal_code": "P2", "hours": None},
    {"business_id": "e", "is_open": 1, "state": "QC", "city": "Ville", "postal_code": "H1", "hours": {}},
]
REVIEWS = [
    {"review_id": "r1", "business_id": "a", "cool": 3},
    {"review_id": "r2", "business_id": "a", "cool": -2},
    {"review_id": "r3", "business_id": "b", "cool": 9},
    {"review_id": "r4", "business_id": "e", "cool": 1},
    {"review_id": "r5", "business_id": "zz", "cool": 5},
]


def _write_inputs(folder):
    folder.mkdir()
    lines = [json.dumps(x) for x in LISTINGS] + ['{"business_id":"x"', "#{}", ""]
    (folder / "business.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    lines = [json.dumps(x) for x in REVIEWS] + ['{"review_id":"r9","cool":1}}']
    (folder / "review.json").write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_batch_job_from_files(spark, tmp_path, capsys):
    _write_inputs(tmp_path / "in")
    out = str(tmp_path / "out")
    for _ in range(2):
        main([str(tmp_path / "in"), out])
    printed = capsys.readouterr().out.strip().splitlines()
    counts = {line.split("\t")[0].rsplit("/", 1)[1]: int(line.split("\t")[1]) for line in printed[-6:]}
    assert counts == {"opening-0.5": 2, "opening-0.95": 2, "closing-0.5": 2, "closing-0.95": 2, "openpast-2100": 2,
                      "coolestBusinessNotOpenOnSunday": 2}
    opening = {(r["city"], r["postal_code"]): (r["monday"], r["tuesday"]) for r in R.read_output(spark, out, "opening-0.5").collect()}
    assert opening == {("Town", "P1"): ("09:00", "08:00"), ("Ville", "H1"): (None, None)}
    open_counts = {r["city"]: (r["monday"], r["tuesday"]) for r in R.read_output(spark, out, "openpast-2100").collect()}
    assert open_counts == {"Town": (1, 1), "Ville": (0, 0)}
    winners = {r["postal_code"]: (r["business_id"], r["cool_count"]) for r in R.read_output(spark, out, "coolestBusinessNotOpenOnSunday").collect()}
    assert winners == {"P1": ("a", 3), "H1": ("e", 1)}
    assert spark.sparkContext._jsc is not None
