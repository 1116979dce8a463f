"""Upserts in layers equal a plain dictionary, write few rows, and can be repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bizhours.streaming import layers

SCHEMA = "id string, n long"


def _rows(df):
    return {r["id"]: r["n"] for r in df.collect()}


def _read(spark, table, **options):
    return _rows(layers.read(spark, table, spark.createDataFrame([], SCHEMA).schema, ["id"], **options))


def _changes():
    """Made-up changes: many keys first, then a few that are new or replace others, or none."""
    yield {f"k{i}": 0 for i in range(60)} | {None: 0}
    for i in range(1, 7):
        yield {} if i == 4 else {f"k{i}": i, None: i, f"new{i}": i}


@pytest.mark.parametrize("add", [False, True])
def test_layers_equal_a_dictionary_and_stay_few(spark, tmp_path, add):
    table, want = str(tmp_path / "t"), {}
    layers.create(spark, table)
    assert _read(spark, table) == {}
    for version, changes in enumerate(_changes()):
        layers.upsert(spark.createDataFrame(list(changes.items()), SCHEMA), table, ["id"], version, combine=F.sum if add else None)
        want |= {key: n + want.get(key, 0) * add for key, n in changes.items()}
        assert _read(spark, table, combine=F.sum if add else None) == want
    held = {row["version"]: [tuple(x) for x in row["layers"]] for row in layers.log(spark, table).collect()}
    assert held[3] == [(3, 4)]
    assert held[6] == [(6, 1), (5, 2), (3, 4)]  # what the first four upserts wrote is left alone


def test_repeated_version_starts_from_the_one_before(spark, tmp_path):
    table = str(tmp_path / "t")
    for version, n in ((0, 1), (1, 2), (1, 3)):
        layers.upsert(spark.createDataFrame([("a", n), (f"v{n}", n)], SCHEMA), table, ["id"], version)
    assert _read(spark, table) == {"a": 3, "v1": 1, "v3": 3}  # nothing of the first try stays
    assert _read(spark, table, below=1) == {"a": 1, "v1": 1}
