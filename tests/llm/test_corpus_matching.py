"""Matching documents with benchmark items, address rules and licence notices.

All texts and addresses here are invented for the tests.
"""

from __future__ import annotations

import random

from bizhours.llm.decontaminate import find_leaks
from bizhours.llm.licenses import file_licenses
from bizhours.llm.url_rules import judge_urls


def prose(draw: random.Random, n: int) -> str:
    """``n`` invented words from a vocabulary of some thousands."""
    return " ".join(f"{draw.choice('bdfgklmnprst')}{draw.choice('aeiou')}{draw.choice('lmnrst')}{draw.choice('aeiou')}{draw.choice('kmnst')}" for _ in range(n))


def test_copies_and_paraphrases_of_items_are_found(spark):
    draw = random.Random(1)
    items = [(i, f"{prose(draw, 24)}? {prose(draw, 6)}.") for i in range(20)]
    docs = [(i, prose(draw, 300)) for i in range(200)]
    docs[7] = (7, f"{prose(draw, 55)} {items[3][1].upper()} {prose(draw, 80)}")
    words = items[5][1].split()
    docs[8] = (8, f"{prose(draw, 31)} {' '.join(w for n, w in enumerate(words) if n % 4 or n >= 24)} {prose(draw, 31)}")
    docs += [(900, None), (901, ""), (902, items[3][1])]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(7, 3), (8, 5), (902, 3)]
    assert find_leaks(spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_items_of_all_lengths_are_found(spark):
    draw = random.Random(2)
    items = [(i, prose(draw, n)) for i, n in enumerate([*range(5, 60), 75, 100, 150, 200, 300, 400, 500])]
    docs = [(i, f"{prose(draw, 100 + i % 17)} {text} {prose(draw, 150)}") for i, text in items]
    words = items[-3][1].split()
    docs.append((900, f"{prose(draw, 33)} {' '.join(prose(draw, 1) if n % 6 == 5 else w for n, w in enumerate(words))} {prose(draw, 80)}"))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i, _ in items), (900, items[-3][0])]


def test_accented_letters_match_in_any_case(spark):
    draw = random.Random(5)
    accents = str.maketrans("aeiou", "àéîõü")
    items = [(i, prose(draw, 15).translate(accents)) for i in range(10)]
    docs = [(i, f"{prose(draw, 60)} {text.upper()} {prose(draw, 60)}") for i, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(10)]


RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"), ("example.com", "/x", "block")]


def judged_by_hand(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, verdict) for h, p, verdict in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_verdicts_match_the_rules_read_one_by_one(spark):
    hosts = ["a.example.net", "EXAMPLE.com", "x.y.org", "notexample.com", "net", "", "b..net", "example.com:80"]
    paths = ["", "/", "/en/1", "/de/", "/de", "/fr/a?b=/en/", "/xy#z", "?q=/de/", "#/", "//en/", "/en" + "/a" * 3000]
    urls = [None, "", "no-scheme/en/", *(f"https://{h}{p}" for h in hosts for p in paths), "http://a.net/://b.org/fr/", "http://a\nb.org/fr/\n"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls[:5]])], "page_id long, url string, rule string")
    found = {(r.page_id): (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string")).collect()}
    assert found == {i: judged_by_hand(u) for i, u in enumerate([*urls, *urls[:5]])}


def test_notices_are_found_whatever_the_lines(spark):
    draw = random.Random(3)
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files".split()
    files = [
        ("min.js", f"/*! {prose(draw, 9)} | Released under the MIT License. */{prose(draw, 200)}"),
        ("README", f"{prose(draw, 40)}. This work is licensed under the GNU General Public License, version 3. {prose(draw, 30)}\n{prose(draw, 9)}"),
        ("wrapped.c", "\n".join([prose(draw, 20), *(f" * {' '.join(grant[i : i + 3])}" for i in range(0, len(grant), 3)), prose(draw, 20)])),
        ("plain", prose(draw, 300)),
        ("apart", f"{prose(draw, 5)} released under\n{prose(draw, 9)} the MIT"),
        ("next", "License"),
    ]
    found = {r.path: r.license for r in file_licenses(spark.createDataFrame(files, "path string, text string").coalesce(1)).collect()}
    assert found == {"min.js": "MIT", "README": "GPL-3.0", "wrapped.c": "MIT", "plain": None, "apart": None, "next": None}


def test_versions_and_variants_of_licenses_are_told_apart(spark):
    gnu = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {}General Public License as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n"
    files = {
        "GPL-2.0": gnu.format(";", "", ";", "2"),
        "GPL-3.0": gnu.format(":", "", ",", "3"),
        "LGPL-2.1": gnu.format(";", "Lesser ", ";", "2.1"),
        "LGPL-3.0": gnu.format(":", "Lesser ", ",", "3"),
        "AGPL-3.0": gnu.format(":", "Affero ", ",", "3"),
        "CC-BY-SA-4.0": "The texts are licensed under CC BY-SA 4.0.",
        "CC-BY-4.0": "This work is licensed under a Creative Commons\nAttribution 4.0 International License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": f"{bsd}3. Neither the name of the copyright holder nor the names of its contributors\nmay be used to endorse or promote products derived from this software\nwithout specific prior written permission.",
    }
    rows = [(f"{name}/{n}", f"{prose(random.Random(n), 40)}\n{text}\n{prose(random.Random(n + 50), 60)}") for name, text in files.items() for n in range(3)]
    found = {r.path: r.license for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: path.split("/")[0] for path, _ in rows}


def test_files_inherit_the_nearest_license(spark):
    code = "def area(a, b):\n    return a * b\n"
    files = [
        ("a/LICENSE", "Released under the MIT License.\n\nCopyright someone"),
        ("a/b/COPYING.txt", "This work is licensed under the\nGNU General Public License, version 3."),
        ("a/one.py", code),
        ("a/b/c/d/two.py", code),
        ("a/b/three.py", f"# Licensed under the Apache License, Version 2.0.\n{code}"),
        ("b/four.py", code),
        ("top.py", None),
        (None, code),
    ]
    found = {r.path: (r.license, r.license_path) for r in file_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/COPYING.txt": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/one.py": ("MIT", "a/LICENSE"),
        "a/b/c/d/two.py": ("GPL-3.0", "a/b/COPYING.txt"),
        "a/b/three.py": ("Apache-2.0", "a/b/three.py"),
        "b/four.py": (None, None),
        "top.py": (None, None),
        None: (None, None),
    }
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
