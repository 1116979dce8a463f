"""Alignment of two tokenizers against a comparison of all their tokens, over small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import pytest

from bizhours.llm import token_alignment
from bizhours.llm.token_alignment import align_tokenizers, byte_symbols

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
pytestmark = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the tokenizer files in TOKENIZER_DIR")

TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    "word ",
    "word  ",
    " two  blanks \n and\n\n  lines\t end\n",
    "It's <s> plain </s> text <|endoftext|> and <0x41>.",
    "déjà vu, naïveté — “quoted” 漢字 and \U0001f600\U0001f469‍\U0001f52c!",
    "a▁b",
    "no break   wide\r\n blanks \x1c here",
    "ﬁne ｆｕｌｌ é",
    "internationalisation 1234567 {x: [1, 2]}",
    "x" * 30_000 + " end",
    "the cat sat",
    "the cat sat",
]


def expected(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second, symbols = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_symbols()
    first.encode_special_tokens = True

    def piece(i: int) -> bytes:
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    described, holders = [], defaultdict(set)
    for at, text in enumerate(texts):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [[bytes(symbols[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]]
        if not text or any(b"".join(side) != (" " + text).encode() for side in sides):
            described.append(([], [], [], ""))
            continue
        spans = []
        for side in sides:
            ends = [sum(map(len, side[: i + 1])) for i in range(len(side))] if len(side) < 5000 else None
            if ends is None:
                ends, total = [], 0
                for x in side:
                    total += len(x)
                    ends.append(total)
            spans.append(list(zip([0, *ends], ends)))
        links, low = [], 0
        for x, (begin, end) in zip(a, spans[0], strict=True):
            while spans[1][low][1] <= begin:
                low += 1
            for y in range(low, len(b)):
                if spans[1][y][0] >= end:
                    break
                links.append((x, b[y]))
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups, begin = [], 0
        for cut in cuts:
            sides = [",".join(str(i) for i, (x, y) in zip(ids, span, strict=True) if begin <= x and y <= cut) for ids, span in zip((a, b), spans, strict=True)]
            groups.append("|".join(sides))
            begin = cut
        for pair in links:
            holders[pair].add(at)
        described.append((a, b, links, ";".join(groups)))
    best = defaultdict(int)
    for (x, _), docs in holders.items():
        best[x] = max(best[x], len(docs))
    return [
        (at, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), sum(len(holders[p]) == best[p[0]] for p in links), sum(len(holders[p]) for p in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for at, (a, b, links, groups) in enumerate(described)
    ]


def result(spark, texts):
    table = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, run string").repartition(3)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return sorted(tuple(row) for row in align_tokenizers(table, *FILES).select(columns).collect())


def test_alignment_matches_all_pairs_of_tokens(spark):
    draw = random.Random(1)
    pieces = ["the", "und", "été", "Haus", "  ", "\n", "\t", "'s", "2024", "...", " ", "zzxq", "Ü", "-", "的"]
    texts = TEXTS + ["".join(draw.choice(pieces) + draw.choice(["", " "]) for _ in range(60)) for _ in range(40)]
    assert result(spark, texts) == expected(texts)


def test_many_runs_and_rounds_of_merging(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "TOGETHER", 2)
    monkeypatch.setattr(token_alignment, "RUN", 1)
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["alpha", "beta", "gamma", "delta,", "naïve"], k=30)) for _ in range(50)]
    assert result(spark, texts) == expected(texts)


def test_rows_without_text_or_id(spark):
    assert result(spark, []) == []
    table = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(str(row.doc_id) + str(row.count_sum) for row in align_tokenizers(table, *FILES).collect()) == ["16", "16", "None6"]
