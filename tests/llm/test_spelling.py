"""Spelling variants against a comparison of all pairs of words, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bizhours.llm.spelling import LONGEST, spelling_variants

DOCS = "doc_id long, text string, word string, n string"  # the last two clash with result columns
CAPITALS = {i: i + 32 for i in range(65, 91)}


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts: list[str | None]) -> dict:
    counts = Counter(w.translate(CAPITALS) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}
    found = {}
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        found[word] = (form, root, n, len(near[word]), counts.get(form))
    return found


def result(spark, texts):
    rows = spelling_variants(spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)).collect()
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}
    assert len(found) == len(rows)
    return found


def test_variants_match_a_comparison_of_all_pairs(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(120)]
    texts = [" ".join(draw.choices(words, k=400)) for _ in range(3)]
    texts += ["bright " * 40 + "brighT, brigt; " * 9 + "brigte\n" * 4, "ÉTÉÉÉ étééé " * 3, None, "", "a\tbb 123 été", "tie-tie"] + ["aaaaa aaaaaa aaaaaaa"] * 3
    found, want = result(spark, texts), expected(texts)
    assert found == want
    assert want["brigte"][:2] == ("brigt", "bright")


def test_words_longer_than_the_tries(spark):
    long = "abcdefghij" * (LONGEST // 10 + 1)
    words = [long[:LONGEST], long[: LONGEST + 1], long[1 : LONGEST + 1], long, "x" + long, long[:-1] + "é", "y" * 100_000, "y" * 99_999, "y" * 50_000 + "z" + "y" * 49_999]
    texts = [" ".join(words)] * 3 + [long] * 4
    assert result(spark, texts) == expected(texts)


@pytest.mark.parametrize("texts", [[], [None], ["", "few words"]])
def test_no_words(spark, texts):
    assert result(spark, texts) == {}
