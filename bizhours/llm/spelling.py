"""Spelling variants: words one letter apart, and the common spelling that each one leads to.

The words form tries, whose edges lie in a table of (depth, node, next letters), a node being the
letters that lead to it. A search is a table of states (word, place in it, node, edits) that joins
the edges of its depth, level by level: a state moves along its word's own letter, and once it may
take another letter or leave one out. States that end on a word after one edit are neighbours.

Near its root a trie branches into everything, so no search begins there. If two words differ by
one letter, either their first or their second halves agree: every word starts in the middle of one
trie of words and in the middle of one of reversed words, where few words are left.

Words of more than ``LONGEST`` letters, of which no language has many, would need a level for each
letter. They meet words with an equal half instead, and the other halves are compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from bizhours.llm.tables import mapped, stored
from bizhours.llm.words import slices

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
TOGETHER = 1 << 24
LONGEST = 48
AHEAD, BACK = ">", "<"  # first letter of a node: which trie it is in


def runs(text: str | None) -> list[str]:
    """The runs of letters in a text, A-Z as a-z."""
    return LETTERS.findall((text or "").encode().lower().decode())  # of bytes: ASCII only


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each ``TOGETHER`` bytes of text with their counts."""
    counts, size = Counter(), 0

    def counted() -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for batch in slices(batches, "text"):
        for text in batch.column("text"):
            counts.update(runs(text.as_py()))
        size += batch.nbytes
        if size >= TOGETHER:
            yield counted()
            counts, size = Counter(), 0
    yield counted()


def word_counts(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts, A-Z taken as a-z."""
    words = mapped(docs.select(F.col("text").cast("string").alias("text")), _count, "word string, n long")
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _searches(words: DataFrame) -> DataFrame:
    """Each word ahead and back: ``spelled``, its ``letters`` and the depth where its search starts."""
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    ways = F.array(
        F.struct(F.concat(F.lit(AHEAD), "word").alias("spelled"), size.alias("size"), half.alias("start")),
        F.struct(F.concat(F.lit(BACK), F.reverse("word")).alias("spelled"), size.alias("size"), (size - half).alias("start")),
    )
    return words.where(size <= LONGEST).select(F.inline(ways))


def _edges(searches: DataFrame) -> DataFrame:
    """The tries from where searches may start: next letters of each node, and whether a word ends there."""
    nodes = searches.select("spelled", F.explode(F.sequence(F.floor(F.col("size") / 2).cast("int"), "size")).alias("depth"))
    letter = F.substring("spelled", F.col("depth") + 2, F.lit(1))
    return (
        nodes.select("depth", F.substring("spelled", F.lit(1), F.col("depth") + 1).alias("node"), F.when(letter != "", letter).alias("letter"))
        .groupBy("depth", "node")
        .agg(F.collect_set("letter").alias("next"), F.max(F.col("letter").isNull()).alias("ends"))
        .sortWithinPartitions("depth")  # a level then reads its own pages only
    )


def _moves() -> Column:
    """Where a state goes from its node; at the end of its word, to that node if it is a neighbour."""
    # of two words that differ in a letter, the one with the smaller letter finds the other
    letters = F.filter("next", lambda x: (x == F.col("own")) | ((F.col("edits") == 0) & (x > F.col("own"))))
    onward = F.transform(
        letters,
        lambda x: F.struct(
            (F.col("at") + 1).alias("at"),
            F.concat("node", x).alias("node"),
            F.when(x == F.col("own"), F.col("edits")).otherwise(1).alias("edits"),
            F.lit(False).alias("found"),
        ),
    )
    here = F.array(F.struct("at", "node", "edits", F.lit(True).alias("found")))
    return F.when(F.col("at") < F.col("size"), onward).when(F.col("ends") & (F.col("edits") == 1), here)


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of words one edit apart, each pair at least once."""
    searches = stored(_searches(words), "word-searches")
    edges = stored(_edges(searches), "trie-edges")
    first, last = searches.agg(F.min("start"), F.max("size")).first()
    levels, moved = [], None
    for depth in range(first or 0, (last or -1) + 1):
        node = F.substring("spelled", F.lit(1), F.lit(depth + 1))
        states = searches.where(F.col("start") == depth).select("spelled", "size", F.lit(depth).alias("at"), node.alias("node"), F.lit(0).alias("edits"))
        states = states.union(moved) if moved else states
        left_out = F.struct((F.col("at") + 1).alias("at"), F.lit(1).alias("edits"))
        ways = F.array(F.struct("at", "edits"), F.when((F.col("edits") == 0) & (F.col("at") < F.col("size")), left_out))
        states = states.select("spelled", "size", "node", F.explode(F.array_compact(ways)).alias("way")).select("spelled", "size", "node", "way.*")
        met = states.join(edges.where(F.col("depth") == depth), "node").withColumn("own", F.substring("spelled", F.col("at") + 2, F.lit(1)))
        level = stored(met.select("spelled", "size", F.inline(_moves())), "trie-level")
        levels.append(level.where("found").select("spelled", "node"))
        moved = level.where("not found").select("spelled", "size", "at", "node", "edits")
    if not levels:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)

    def read(name: str) -> Column:
        word = F.expr(f"substring({name}, 2)")
        return F.when(F.col(name).startswith(BACK), F.reverse(word)).otherwise(word)

    return reduce(DataFrame.union, levels).select(read("spelled").alias("a"), read("node").alias("b"))


@F.pandas_udf(BooleanType())
def _one_edit(longer: pd.Series, other: pd.Series) -> pd.Series:
    """Whether a word becomes the other, as long or a letter shorter, by changing or dropping a letter."""

    def near(a: str, b: str) -> bool:
        x, y = (np.frombuffer(word.encode("utf-32-le"), np.uint32) for word in (a, b))
        apart = np.flatnonzero(x[: len(y)] != y)
        at = apart[0] if len(apart) else len(y)
        return np.array_equal(x[at + 1 :], y[at + (len(x) == len(y)) :])

    return pd.Series([near(a, b) for a, b in zip(longer, other, strict=True)], dtype=bool)


def _long_neighbours(words: DataFrame) -> DataFrame:
    """The same for words of more than ``LONGEST`` letters, by equal halves."""
    size = F.char_length("word")

    def halves(of: Column) -> Column:
        """Halves of a word as one of ``of`` letters would share them."""
        head = F.floor(of / 2).cast("int")
        return F.array(F.struct(of.alias("of"), F.lit(AHEAD).alias("side"), F.left("word", head).alias("half")), F.struct(of.alias("of"), F.lit(BACK).alias("side"), F.right("word", of - head).alias("half")))

    longer = words.where(size > LONGEST).select(F.col("word").alias("a"), F.inline(halves(size)))
    other = words.where(size >= LONGEST).select(F.col("word").alias("b"), F.inline(F.concat(halves(size), halves(size + 1))))
    return longer.join(other, ["of", "side", "half"]).where("a <> b").where(_one_edit("a", "b")).select("a", "b")


def neighbours(words: DataFrame) -> DataFrame:
    """All ordered pairs ``a``, ``b`` of words that differ by one inserted, deleted or replaced letter."""
    found = stored(_trie_neighbours(words).union(_long_neighbours(words)), "near-words")
    return found.union(found.select("b", "a")).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """For every word that has a form, the last word reached by following forms.

    A form is at least twice as frequent as its word, so the way ends; each round doubles the steps.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root")), "word-roots")


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words of all texts of ``docs`` (``text``) with the more common word that each is a variant of.

    A word is a whole run of Latin letters, A-Z taken as a-z, of at least ``least_letters`` letters
    that occurs ``least_count`` times or more. Returns one row per word: ``word``; ``form``, of the
    words one letter apart the most frequent one (ties: the smallest by code point), if it occurs at
    least ``ratio`` times as often, else null; ``root``, the word reached by following forms, the word
    itself if it has none; ``n``; ``n_near``, the number of words one letter apart; ``form_n``. Texts
    that are null or hold no such run add nothing, and repeated rows count each time.
    """
    words = stored(word_counts(docs, least_letters, least_count), "words")
    sized = neighbours(words).join(words.select(F.col("word").alias("b"), F.col("n").alias("other_n")), "b")
    near = sized.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), F.col("b").alias("form"))).alias("top"))
    common = -F.col("top.less") >= ratio * F.col("n")
    judged = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(common, F.col("top.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(common, -F.col("top.less")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
