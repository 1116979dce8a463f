"""Licences of files in source trees.

Every line of a file, every two lines in a row, and every run of as many words as a notice has,
whatever the lines, is compared with the notices of known licences by the cosine of their TF-IDF
vectors. So a notice is found in a header, within a long line or wrapped over many lines alike. A file without a notice of its own takes the licence of the nearest folder above it that
has a licence file.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizhours.llm.tables import mapped, sent, stored
from bizhours.llm.words import slices, utf8, word_hashes

#: Usual notices and opening or telling sentences of licence texts, by SPDX licence identifier. Of
#: notices that fit a file equally well, the first counts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
LEAST = 0.75  # cosine of a notice
EQUAL = 1e-4  # difference of cosines that does not count


def _vocabulary(notices: list[str]) -> np.ndarray:
    return np.unique(word_hashes(pa.array(notices, pa.string()), plain=True)[0])


def _known(words: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the vocabulary, or its length for other words."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at, len(vocabulary))


def _frequencies(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many files each word of the vocabulary occurs; the number of files comes last."""
    found = np.zeros(len(vocabulary) + 1, np.int64)
    for batch in slices(batches, "text"):
        words, starts = word_hashes(batch.column("text"), plain=True)
        known = _known(words, vocabulary)
        file = np.repeat(np.arange(len(batch)), np.diff(starts))
        use = known < len(vocabulary)
        pairs = np.unique(file[use] * len(vocabulary) + known[use])
        found[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
        found[-1] += len(batch)
    words = np.flatnonzero(found)
    yield pa.record_batch([pa.array(words), pa.array(found[words])], names=["word", "n"])


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of a column, and the text of each."""
    parts = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    return parts.flatten(), pc.list_parent_indices(parts).to_numpy()


def _windows(known: np.ndarray, ends: np.ndarray, size: int, target: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the runs of ``size`` words that may be near a notice; ``ends`` is where each word's file ends.

    A word that occurs twice makes a run's vector longer than the sum used here, never shorter.
    """
    dots, squares = np.zeros(len(known) + 1), np.zeros(len(known) + 1)
    np.cumsum((np.append(target, 0) * idf)[known], out=dots[1:])
    np.cumsum((idf.astype(float) ** 2)[known], out=squares[1:])
    low = np.arange(len(known))
    high = np.minimum(low + size, ends)
    near = np.flatnonzero(dots[high] - dots[low] > LEAST * np.sqrt(np.maximum(squares[high] - squares[low], 0)) - 1e-6)
    return low[near], high[near]


def _classify(batches: Iterator[pa.RecordBatch], names: list[str], notices: list[str], idf: np.ndarray, vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    size = len(vocabulary)

    def offer(row: int, notice: int, near: float) -> None:
        """Take the notice for the file if it is nearer than the best so far, or as near and named before it."""
        ahead = near - score[row]
        if near > LEAST and (ahead > EQUAL or (ahead >= -EQUAL and notice < best[row])):
            best[row], score[row] = notice, near

    def vectors(known: np.ndarray, line: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
        """Weighted counts of the vocabulary's words by line, and lengths with all other words."""
        counts = np.zeros((lines, size + 1), np.float32)
        np.add.at(counts, (line, known), 1)
        counts *= idf
        return counts[:, :size], np.sqrt((counts[:, :size] ** 2).sum(axis=1) + counts[:, size] * idf[size])

    words, starts = word_hashes(pa.array(notices, pa.string()), plain=True)
    notice_words = np.diff(starts)
    targets, lengths = vectors(_known(words, vocabulary), np.repeat(np.arange(len(notices)), np.diff(starts)), len(notices))
    targets = (targets / lengths[:, None]).T
    for batch in slices(batches, "text"):
        lines, file = _lines(batch.column("text"))
        words, starts = word_hashes(lines, plain=True)
        known, line = _known(words, vocabulary), np.repeat(np.arange(len(lines)), np.diff(starts))
        # a line can only be near a notice if most of it is made of the notices' words
        ours, all_words = np.bincount(line[known < size], minlength=len(lines)), np.bincount(line, minlength=len(lines))
        telling = (ours > 0) & (2 * ours >= all_words)
        best, score = np.full(len(batch), -1), np.zeros(len(batch))
        some = np.flatnonzero(telling)
        for at in range(0, len(some), 4096):
            chosen = np.unique(np.concatenate([some[at : at + 4096], np.minimum(some[at : at + 4096] + 1, len(lines) - 1)]))
            number = np.full(len(lines), -1)
            number[chosen] = np.arange(len(chosen))
            use = number[line] >= 0
            own, length = vectors(known[use], number[line[use]], len(chosen))
            follows = np.flatnonzero((np.diff(chosen) == 1) & (file[chosen[1:]] == file[chosen[:-1]]))
            joined = own[follows] + own[follows + 1]
            others = length**2 - (own**2).sum(axis=1)
            joined_length = np.sqrt((joined**2).sum(axis=1) + others[follows] + others[follows + 1])
            cosine = np.vstack([own, joined]) @ targets / np.maximum(np.concatenate([length, joined_length]), 1e-9)[:, None]
            for row, top in zip(np.concatenate([chosen, chosen[follows]]), range(len(cosine)), strict=True):
                nearest = cosine[top].max()
                if nearest > LEAST:
                    offer(file[row], int((cosine[top] >= nearest - EQUAL).argmax()), nearest)
        file_of = file[line]
        ends = np.searchsorted(file_of, file_of, side="right")
        for notice, n in enumerate(notice_words.tolist()):
            lows, highs = _windows(known, ends, n, targets[:, notice], idf)
            for at in range(0, len(lows), 4096):
                low, count = lows[at : at + 4096], (highs - lows)[at : at + 4096]
                window = np.repeat(np.arange(len(low)), count)
                own, length = vectors(known[np.arange(len(window)) + np.repeat(low - np.cumsum(count) + count, count)], window, len(low))
                cosine = own @ targets[:, notice] / np.maximum(length, 1e-9)
                for row, near in zip(file_of[low].tolist(), cosine.tolist(), strict=True):
                    offer(row, notice, near)
        licences = pa.array([names[i] if i >= 0 else None for i in best], pa.string())
        yield pa.record_batch([batch.column("path"), licences, pa.array(np.where(best >= 0, score, 0.0))], names=["path", "license", "score"])


def own_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """``path``, ``license`` and ``score`` of the best notice in each whole file; null without one."""
    names, texts = map(list, zip(*(notices or NOTICES), strict=True))
    vocabulary = _vocabulary(texts)
    found = mapped(files.select("text"), partial(_frequencies, vocabulary=vocabulary), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(vocabulary) + 1)
    counts[found["word"].to_numpy(int)] = found["n"].to_numpy(float)
    files_with = np.append(counts[:-1], 0.0)  # a word outside all notices weighs as much as one seen nowhere
    idf = np.log1p(max(counts[-1], 1) / (1 + files_with)).astype(np.float32)
    classify = partial(_classify, names=names, notices=texts, idf=idf, vocabulary=vocabulary)
    return mapped(files.select("path", "text"), classify, "path string, license string, score double")


def _ancestors(folder: str) -> Column:
    """The folder itself and all above it, up to the root, each with its final slash."""
    parts = F.split(folder, "/")
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def file_licenses(files: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence that holds for each row of ``files`` (``path``, ``text``).

    Returns ``path``, ``license``, ``score`` and ``license_path``: the file that has the notice,
    which is the row's own path or the licence file of the nearest folder above. Where a folder has
    several licence files, the best score counts, then the first path. All three are null where no
    licence is found, and for a null path without a notice. ``notices`` are pairs of licence and
    text, by default :data:`NOTICES`.
    """
    own = stored(own_licenses(files, notices), "own-licenses")
    folder = F.regexp_replace("path", r"[^/]*$", "")
    best = F.row_number().over(Window.partitionBy("folder").orderBy(F.desc("score"), "path", "license"))
    folders = (
        own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .withColumn("folder", folder)
        .withColumn("best", best)
        .where("best = 1")
        .select("folder", F.struct("license", "score", F.col("path").alias("license_path")).alias("above"))
    )
    bare = own.where(F.col("license").isNull() & F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    inherited = (
        bare.withColumn("parent", F.explode(_ancestors("folder")))
        .join(sent(stored(folders.withColumnRenamed("folder", "parent"), "folder-licenses")), "parent")
        .groupBy("folder")
        .agg(F.max_by("above", F.length("parent")).alias("above"))
    )
    return (
        own.withColumn("folder", F.when(F.col("license").isNull(), folder))
        .join(inherited, "folder", "left")
        .select(
            "path",
            F.coalesce("license", "above.license").alias("license"),
            F.when(F.col("license").isNotNull(), F.col("score")).otherwise(F.col("above.score")).alias("score"),
            F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above.license_path")).alias("license_path"),
        )
    )
