"""Operators on documents against plain-Python versions over small made-up tables.

All texts here are invented for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizhours.llm import language_id, shingle_join, source_mix
from bizhours.llm.exact_dedup import CuckooIndex, digests, exact_duplicates, update_index
from bizhours.llm.line_dedup import drop_repeated_blocks, patience
from bizhours.llm.packed_ids import pack, unpack
from bizhours.llm.passages import chains, shared_passages
from bizhours.llm.shingle_join import one_of_each_group, similar_documents
from bizhours.llm.source_mix import mixed_documents, words_taken
from bizhours.llm.tables import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, digest string, node string"  # the last two clash with inner names


def prose(seed: int, n: int) -> list[str]:
    """``n`` invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choices("abdefiklmnorstu", k=draw.randint(2, 9))) for _ in range(n)]


def table(spark, texts: list[tuple[int | None, str | None]]):
    return spark.createDataFrame([(i, text, f"s{(i or 0) % 3}", "x", "y") for i, text in texts], DOCS)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "one"), (5, "!?"), (6, "One  one"), (7, "été \U0001f600")]


# Exact duplicates


def test_exact_duplicates_match_a_dictionary(spark):
    texts = [*ODD, (20, "a b"), (11, "a \n\tb"), (12, "a b "), (13, "x" * 300_000), (14, "x" * 300_000)]
    groups: dict[str, list] = {}
    for i, text in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = sorted(
        (str(i), str(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    rows = exact_duplicates(table(spark, texts)).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)


def test_deleted_texts_leave_the_index(spark):
    first = update_index(digests(table(spark, [(1, "a"), (2, "a"), (3, "b")])))
    later = update_index(digests(table(spark, [(9, "b"), (8, "c"), (7, "a")])), first, digests(table(spark, [(0, "a")])))
    assert sorted((r.keep_id, r.group_size) for r in later.collect()) == [(3, 2), (7, 1), (8, 1)]


def test_cuckoo_index_grows_and_deletes():
    index, keys = CuckooIndex(slots=2), [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    for i, key in enumerate(keys):
        index.insert(key, i)
    for key in keys[::3]:
        index.delete(key)
    assert [index.find(key) is None for key in keys] == [i % 3 == 0 for i in range(3000)]
    assert len(list(index.items())) == 2000


# Near duplicates


def groups_by_hand(texts, size: int, percent: int) -> dict:
    sets = {}
    for i, text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, size, percent):
    draw, texts = random.Random(size), [(i, t) for i, t in ODD if i not in (None, 4)]
    for base in range(12):
        words = prose(base, draw.choice([4, 12, 60, 200, 900]))
        for copy in range(6):
            changed = list(words)
            for _ in range(copy * len(words) // 60):
                changed[draw.randrange(len(changed))] = "other"
            texts.append((100 + base * 10 + copy, " ".join(changed)))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts), size, percent).collect()}
    assert found == groups_by_hand(texts, size, percent)


def test_large_components_are_searched_without_a_broadcast_of_documents(spark, monkeypatch):
    def refuse(df):
        raise AssertionError("rows of documents are not to pass through the driver")

    monkeypatch.setattr(shingle_join, "BLOCK", 300)
    monkeypatch.setattr(F, "broadcast", refuse)
    quoted = prose(50, 20)
    texts = [(i, " ".join(quoted + prose(51 + i // 3, 30 + i // 3) + ["more"] * (i % 3))) for i in range(60)]
    docs = table(spark, texts)
    found = similar_documents(docs, 3, 90)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == groups_by_hand(texts, 3, 90)
    assert one_of_each_group(docs, found).count() == len({component for _, component in groups_by_hand(texts, 3, 90).values()})


def test_copies_to_search_do_not_grow_with_a_group(spark, monkeypatch):
    searched = []

    def count(rows, percent, found=shingle_join._found):
        searched.append(rows.count())
        return found(rows, percent)

    monkeypatch.setattr(shingle_join, "BLOCK", 2000)
    monkeypatch.setattr(shingle_join, "_found", count)
    one = prose(60, 200)
    texts = [(i, " ".join(one[:i] + ["other"] + one[i + 1 :])) for i in range(150)]  # 15 blocks
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts), 3, 90).collect()}
    assert found == groups_by_hand(texts, 3, 90)
    assert sum(searched) <= 4 * len(texts)


def test_short_texts_with_a_common_phrase_are_not_searched(spark, monkeypatch):
    searched = []

    def count(rows, percent, found=shingle_join._found):
        searched.append(rows.count())
        return found(rows, percent)

    monkeypatch.setattr(shingle_join, "_found", count)
    phrase = prose(70, 20)
    texts = [(i, " ".join(phrase + prose(71 + i, 40))) for i in range(100)] + [(200, " ".join(phrase + prose(71, 40) + ["more"]))]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(table(spark, texts), 3, 90).collect()}
    assert found == groups_by_hand(texts, 3, 90)
    assert searched == [2]


def test_one_document_of_each_group_stays(spark):
    same = " ".join(prose(1, 80))
    docs = table(spark, [(3, same), (2, same + " more"), (2, same + " more"), (9, "else"), (None, same), (4, None)])
    left = one_of_each_group(docs, similar_documents(docs, 5, 80))
    assert left.columns == docs.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == ["2", "4", "9", "None"]


# Lines and passages


def test_patience_aligns_moved_and_repeated_lines():
    assert patience([1, 2, 3, 2, 4], [9, 1, 2, 8, 4]) == [(0, 1), (1, 2), (4, 4)]
    assert patience([1, 1], [1, 1, 1]) == [(0, 0), (1, 1)]
    assert patience([], [1]) == []


def test_repeated_blocks_go_from_the_later_document(spark):
    block = "\n".join(" ".join(prose(i, 8)) for i in range(5))
    texts = [*ODD, (10, f"first\n{block}\nend"), (11, f"own words\n\n{block}\nlast"), (12, f"first\n{block}\nend"), (13, "own words")]
    rows = {(r.doc_id, r.text): r.dropped_lines for r in drop_repeated_blocks(table(spark, texts)).collect()}
    assert rows[(10, texts[-4][1])] == 0
    assert rows[(11, "own words\n\nlast")] == 5
    assert rows[(12, "")] == 7
    assert rows[(13, "own words")] == 0  # too short to count
    assert {(i, t) for i, t in ODD} <= set(rows)


def test_blocks_of_lines_that_also_stand_alone_go(spark):
    a, b, c = ("".join(prose(i, 30))[:60] for i in (1, 2, 3))
    texts = [(1, a), (2, b), (3, f"{a}\n{b}\n{c}"), (4, f"own\n{a}\n{b}\nend"), (5, f"{b}\n{c}\n-\n{a}\n{b}"), (6, f"{a}\nown\n{b}")]
    rows = {r.doc_id: (r.text, r.dropped_lines) for r in drop_repeated_blocks(table(spark, texts)).collect()}
    assert rows == {**{i: (text, 0) for i, text in texts}, 4: ("own\nend", 2), 5: ("-", 4)}


def test_aligned_lines_around_a_changed_line_go(spark):
    head, mid, tail = "".join(prose(1, 40))[:120], "contact the office", "thank you"
    texts = [
        (1, f"{head}\n12 May\n{mid}\n1\n2\n3\n{tail}"),
        (2, f"own\n{head}\n13 June\n{mid}\n4\n5\n6\n{tail}"),  # `tail` stands three changed lines away
        (3, f"{mid}\nown too\n{tail}"),  # no run that counts
        (4, f"{mid}\n{head}\nlast"),  # in another order
    ]
    docs = table(spark, texts)
    whole = {r.doc_id: r.text for r in drop_repeated_blocks(docs, gap=2).collect()}
    assert whole == {1: texts[0][1], 2: f"own\n13 June\n4\n5\n6\n{tail}", 3: texts[2][1], 4: f"{mid}\nlast"}
    assert {r.doc_id: r.text for r in drop_repeated_blocks(docs).collect()}[2] == texts[1][1].replace(f"{head}\n", "")


def test_every_line_of_repeated_blocks_goes(spark):
    draw = random.Random(4)
    lines = ["".join(prose(i, 30))[: draw.choice((5, 20, 45, 60, 110))] for i in range(12)]
    texts = {i: [draw.choice(lines) for _ in range(draw.randint(1, 12))] for i in range(60)}
    want, known = {}, set()
    for i, own in texts.items():
        spans = [(x, y) for x in range(len(own)) for y in range(x + 1, len(own) + 1) if sum(map(len, own[x:y])) >= 100]
        gone = {n for x, y in spans if tuple(own[x:y]) in known for n in range(x, y)}
        known |= {tuple(own[x:y]) for x, y in spans}
        want[i] = "\n".join(line for n, line in enumerate(own) if n not in gone)
    rows = drop_repeated_blocks(table(spark, [(i, "\n".join(own)) for i, own in texts.items()])).collect()
    assert {r.doc_id: r.text for r in rows} == want


def test_chains_follow_both_documents():
    assert chains([0, 20, 40, 60], [100, 120, 5, 160]) == [[0, 1, 3], [2]]
    assert chains([], []) == []


def test_shared_passages_are_found_with_small_changes(spark):
    passage = prose(5, 120)
    changed = [*passage[:50], "new", *passage[51:]]
    texts = [*ODD, (30, " ".join(prose(6, 70) + passage + prose(7, 10))), (31, " ".join(prose(8, 33) + changed + prose(9, 40))), (32, " ".join(prose(10, 400)))]
    (row,) = shared_passages(table(spark, texts)).collect()
    assert (row.doc_id, row.start, row.n_words, row.other_id, row.other_start) == (31, 33, 120, 30, 70)
    assert row.agreement == pytest.approx(119 / 120)


def test_repeated_rows_share_a_passage_once(spark):
    same = " ".join(prose(5, 90))
    docs = table(spark, [(1, same), (1, same), (2, f"own {same}"), (2, f"own {same}")])
    assert [(r.doc_id, r.start, r.n_words) for r in shared_passages(docs).collect()] == [(2, 1, 90)]


# Token ids


def test_packed_ids_round_trip():
    draw = np.random.default_rng(3)
    for n in (0, 1, 1023, 1024, 1025, 5000):
        for most in (1, 2, 300, 60_000, 2**31, 2**59):
            ids = draw.integers(0, most, n).astype(np.uint64)
            assert (unpack(*pack(ids), n) == ids).all()


@pytest.mark.parametrize("file_bytes", [1 << 25, 300])
def test_token_files_hold_every_id(spark, tmp_path, monkeypatch, file_bytes):
    tokenizers = pytest.importorskip("tokenizers")
    import os

    from bizhours.llm import token_ids
    from bizhours.llm.token_ids import read_token_ids, write_token_ids

    monkeypatch.setattr(token_ids, "FILE", file_bytes)

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    texts = [*ODD, (10, " ".join(prose(1, 500)) + " It's, we'll... ÉTÉ ΣΟΣ <|endoftext|> a\u001cb é"), (8, "12, 3.5"), (21, "It ends <|ENDOFTEXT|> here"), (22, "x" * 90 + ". x")]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = f"{tmp_path}/{name}"
        write_token_ids(table(spark, texts), path, os.path.join(folder, name), end=2)
        tokenizer, want, start = tokenizers.Tokenizer.from_file(os.path.join(folder, name)), [], 0
        for i, text in sorted(((-1 if i is None else i), text or "") for i, text in texts):
            ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
            want.append((i, start, len(ids) // 4, zlib.crc32(ids)))
            start += len(ids) // 4
        rows = read_token_ids(spark, path).collect()
        assert sorted((r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in rows) == want


def test_frequent_words_are_encoded_once(monkeypatch):
    pytest.importorskip("tokenizers")
    import os

    from bizhours.llm import token_ids

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    asked, ask = [], token_ids._Words._ask_model
    monkeypatch.setattr(token_ids._Words, "_ask_model", lambda self, word: asked.append(word) or ask(self, word))
    monkeypatch.setattr(token_ids, "KNOWN", 40)
    monkeypatch.setattr(token_ids, "RECENT", 10, raising=False)
    encoder, draw = token_ids.Encoder(os.path.join(folder, "word_bpe_49k.json")), random.Random(8)
    asked.clear()
    for _ in range(300):
        rare = "".join(draw.choices("abcdeiou\u00e9", k=9))
        text = f"often {rare}, often!? ({rare}'s) {rare}'... it's. often_ {rare}7;"
        assert encoder.encode(text) == token_ids.encode(encoder.tokenizer, text)
    assert asked.count("often") == 1


# Languages


def test_held_out_texts_get_their_language(spark):
    # invented languages that differ in their letters
    make = {"aa": "abcdeo", "bb": "bcdfiu", "cc": "klmnae"}
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices(letters, k=5)) for _ in range(30)), lang) for i, (lang, letters) in enumerate(list(make.items()) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 80"))
    found = language_id.predict(docs.where("doc_id >= 80"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)
    assert 0.05 < model.temperature < 20  # the ends of the range that is tried
    clashing = docs.where("doc_id = 80").selectExpr("doc_id", "text", "'x' as score", "1 as lang_pred")
    assert language_id.predict(clashing, model).select("doc_id", "lang_pred", "score").first().lang_pred == "cc"
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?½")], "doc_id long, text string")
    assert {(r.lang_pred, r.score) for r in language_id.predict(odd, model).collect()} == {("und", 0.0)}
    nothing = language_id.train(docs.where("false"))
    assert {r.lang_pred for r in language_id.predict(docs.limit(3), nothing).collect()} == {"und"}


# Mixing


def test_mix_meets_targets_to_the_word(spark):
    draw = random.Random(4)
    texts = [(i, " ".join(["w"] * draw.randint(0, 90))) for i in range(10, 200)] + [(i, t) for i, t in ODD if i not in (None, 4)]
    docs = table(spark, texts)
    rows = words_taken(docs, weights=(3, 1, 2), total=1.5, repeat=2).collect()
    assert len(rows) == len(texts)
    taken, target, size = {}, {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
        target[r.source_size], size[r.source_size] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert sorted(map(tuple, rows)) == sorted(map(tuple, words_taken(docs.repartition(5), weights=(3, 1, 2), total=1.5, repeat=2).collect()))
    written = mixed_documents(docs)
    assert written.columns == docs.columns
    assert sum(len(r.text.split()) for r in written.collect()) == sum(taken.values())


def test_mixed_files_and_slots_follow_the_targets(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOT", 16)
    monkeypatch.setattr(source_mix, "PART", 64)
    docs = table(spark, [(i, " ".join([f"w{i}"] * 20)) for i in range(600)])
    slots, known = source_mix.mix_sources(docs)
    targets = {r.source: r.target for r in known.select("source", "target").distinct().collect()}
    source = {r.doc_key.doc_id: r.source for r in known.collect()}
    words = [(r.slot, source[r.doc_key.doc_id], r.high - r.low) for r in slots.collect()]
    written = [(r.source, len(r.text.split())) for r in stored(mixed_documents(docs), "mix").orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    last = max(slot for slot, _, _ in words)
    for tenth in range(10):  # every tenth of the slots, and of the files' rows, has each source's share
        here = [(s, n) for slot, s, n in words if tenth * last <= 10 * slot < (tenth + 1) * last]
        rows = written[tenth * len(written) // 10 : (tenth + 1) * len(written) // 10]
        for part, allowed in ((here, 0.03), (rows, 0.06)):
            for name, target in targets.items():
                share = sum(n for s, n in part if s == name) / sum(n for _, n in part)
                assert abs(share - target / sum(targets.values())) < allowed
    first: dict = {}
    for r in slots.collect():
        first[r.doc_key.doc_id] = min(r.slot, first.get(r.doc_key.doc_id, r.slot))
    assert {r.doc_id: r.first_slot for r in words_taken(docs).collect()} == {i: first.get(i) for i in range(600)}


@pytest.mark.parametrize(
    "run",
    [
        exact_duplicates,
        similar_documents,
        drop_repeated_blocks,
        shared_passages,
        words_taken,
        mixed_documents,
    ],
)
def test_empty_and_odd_tables(spark, run):
    docs = table(spark, ODD)
    assert run(docs.where("false")).count() == 0
    run(docs).collect()
