"""Connected components against a plain search over the same links."""

import random

import pytest

from bizhours.llm import components as module


def searched(links):
    near = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [] if start in found else [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


CHAIN = [(i, i + 1) for i in range(200)]
HUB = [(7, i) for i in range(300, 900)] + [(900, 899), (900, 5)]
ODD = [(None, 1), (2, None), (3, 3), (-4, 9), (9, -4), (9, -4)]


@pytest.mark.parametrize("together", [1, 1_000_000])
def test_components_match_a_search(spark, monkeypatch, together):
    monkeypatch.setattr(module, "TOGETHER", together)
    links = [*CHAIN, *HUB, *ODD, *((random.Random(i).randrange(1000, 1400), 1000 + i) for i in range(300))]
    random.Random(1).shuffle(links)
    rows = module.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert len(rows) == len({r.node for r in rows})
    assert {r.node: r.component for r in rows} == searched(links)


def test_no_links_give_no_components(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).collect() == []
