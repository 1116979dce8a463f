"""Near copies against a comparison of all pairs, over small made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from bizhours.llm import near_copies as N

DOCS = "doc_id long, text string, node string, family string"  # the last two clash with inner names


def shingles(text: str | None, size: int) -> frozenset:
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, min(len(words), 1))))


def expected(texts: list[tuple[int | None, str | None]], size: int, percent: int) -> list[tuple]:
    sets = [shingles(text, size) for _, text in texts]
    group = list(range(len(texts)))
    for x, one in enumerate(sets):
        for y, other in enumerate(sets[:x]):
            if one and 100 * len(one & other) >= percent * len(one | other) and group[x] != group[y]:
                group = [group[y] if g == group[x] else g for g in group]
    found = []
    for (i, _), own, g in zip(texts, sets, group, strict=True):
        least = min((j for (j, _), h in zip(texts, group, strict=True) if g == h and j is not None), default=None)
        found.append((str(i), len(own), str(least), i == least))
    return sorted(found)


def result(spark, texts, size=4, percent=80):
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS).repartition(3)
    rows = N.near_copies(table, words=size, percent=percent).select("doc_id", "n_shingles", "component_id", "kept").collect()
    return sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in rows)


def changed(words: list[str], share: float, draw: random.Random) -> str:
    return " ".join(f"new{draw.random()}" if draw.random() < share else w for w in words)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)
    found = [(None, "alone but for words"), (None, "alone but for Words"), (3, None), (4, ""), (5, " \n"), (6, "One"), (7, "one"), (8, "one two"), (9, "é 漢字"), (9, "twice the same id"), (9, "twice the same id")]
    for family in range(12):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([5, 40, 300]))]
        found += [(100 * family + 1000 + i, changed(words, draw.choice([0, 0.01, 0.03, 0.06]), draw)) for i in range(12)]
    long = [f"l{draw.randrange(10**6)}" for _ in range(60_000)]
    return [*found, (50, " ".join(long)), (51, " ".join(long[:50_000])), (52, " ".join(long[:40_000]))]


def test_groups_match_a_comparison_of_all_pairs(spark, texts):
    assert result(spark, texts) == expected(texts, 4, 80)


def test_families_dealt_over_tasks_and_large_buckets(spark, texts, monkeypatch):
    monkeypatch.setattr(N, "SHARE", 700)
    monkeypatch.setattr(N, "BUCKET", 3)
    assert result(spark, texts[:-3]) == expected(texts[:-3], 4, 80)


def test_no_documents(spark):
    assert result(spark, []) == []


def test_equal_registers_estimate_the_similarity():
    draw = np.random.default_rng(3)
    errors = []
    for n in (5, 60, 2000):
        for _ in range(30):
            values = draw.integers(0, 2**63, 12 * n // 10, dtype=np.uint64)
            one, other = N.signatures([values[:n], values[-n:]])
            errors.append((one == other).mean() - (2 * n - len(values)) / len(values))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.055
