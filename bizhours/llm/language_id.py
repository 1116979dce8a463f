"""Language identification by a sparse linear model over character n-grams.

A text becomes a TF-IDF vector of its hashed character pairs and triples. Multinomial logistic
regression is trained on it by follow-the-regularised-leader with L1 and L2 penalties, which sets
most weights to zero, and a temperature fitted on texts kept aside makes its scores honest
probabilities. Document frequencies come from all training texts; the regression is fitted on a
bounded sample of them, the same number for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizhours.llm.tables import mapped

FEATURES = 1 << 14
PIECE = 1 << 20  # characters counted at once
UNKNOWN = "und"


def _letters() -> np.ndarray:
    """1 for the code points that are letters."""
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def count_grams(text: str, letters: np.ndarray) -> np.ndarray | None:
    """Counts of the hashed character pairs and triples of a text; None without any letter.

    Letters count in lower case; everything else counts as a gap between words.
    """
    counts = np.zeros(FEATURES)
    some = False
    for at in range(0, len(text), PIECE):
        part = text[max(at - 2, 0) : at + PIECE].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        known = letters[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
        if (codes > 0xFFFF).any():
            known &= np.array([c <= 0xFFFF or chr(c).isalpha() for c in codes.tolist()])
        if not known.any():
            continue
        some = True
        codes = np.where(known, codes, np.uint32(32)) * np.uint32(0x9E3779B1)
        pairs = codes[:-1] * np.uint32(0x85EBCA6B) + (codes[1:] ^ codes[1:] >> np.uint32(15))
        triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:]
        for grams, spaces in ((pairs, ~known[:-1] & ~known[1:]), (triples, ~known[1:-1])):
            grams = ((grams ^ grams >> np.uint32(13)) * np.uint32(0x27D4EB2F)) >> np.uint32(18)
            counts += np.bincount(grams[~spaces], minlength=FEATURES)
    return counts if some else None


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each feature occurs; the count of texts comes last."""
    letters, found = _letters(), np.zeros(FEATURES + 1, np.int64)
    for batch in batches:
        for text in batch.column("text"):
            counts = count_grams(text.as_py() or "", letters)
            if counts is not None:
                found[:-1] += counts > 0
                found[-1] += 1
    features = np.flatnonzero(found)
    yield pa.record_batch([pa.array(features), pa.array(found[features])], names=["feature", "n"])


def _vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    letters = _letters()
    for rows in batches:
        for lang, text in zip(rows["lang"], rows["text"], strict=True):
            counts = count_grams(text or "", letters)
            if counts is not None:
                features = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": [lang], "features": [features.astype(np.int32)], "counts": [counts[features]]})


@dataclass
class Model:
    """Languages with their weights and biases, feature weights and temperature."""

    languages: list[str]
    weights: np.ndarray
    idf: np.ndarray
    temperature: float = 1.0

    def vector(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """TF-IDF of the features, at unit length, and a constant for the bias."""
        values = np.log1p(counts) * self.idf[features]
        return np.append(values / max(np.linalg.norm(values), 1e-12), 1.0)

    def scores(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of each language."""
        return softmax(self.weights[:, np.append(features, FEATURES)] @ self.vector(features, counts) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(model: Model, rows: list[tuple[int, np.ndarray, np.ndarray]], epochs: int = 4, rate: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Fit weights and temperature to (language number, features, counts); every fifth row is kept for the temperature."""
    rest, kept = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for language, features, counts in rest:
            at, x = np.append(features, FEATURES), model.vector(features, counts)
            own_z, own_n = z[:, at], n[:, at]
            w = -np.sign(own_z) * np.maximum(np.abs(own_z) - l1, 0) / ((1 + np.sqrt(own_n)) / rate + l2)
            error = softmax(w @ x)
            error[language] -= 1
            g = error[:, None] * x
            step = (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / rate
            z[:, at] = own_z + g - step * w
            n[:, at] = own_n + g * g
    model.weights = -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)
    if kept:
        logits = np.array([model.weights[:, np.append(f, FEATURES)] @ model.vector(f, c) for _, f, c in kept])
        truth = np.array([language for language, _, _ in kept])

        # as if one more text had gone wrong: languages told apart without a fault leave some doubt too
        doubt = 1 / (len(truth) + 2)
        wanted = np.full(logits.shape, doubt / max(logits.shape[1] - 1, 1))
        wanted[np.arange(len(truth)), truth] = 1 - doubt

        def loss(t: float) -> float:
            return -(wanted * np.log(softmax(logits / t) + 1e-12)).sum(axis=1).mean()

        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))


def train(labelled: DataFrame, sample: int = 500) -> Model:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Texts without letters and rows without a language teach nothing. The regression sees about
    ``sample`` texts of each language, chosen by a hash of their ids.
    """
    known = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    found = mapped(known.select("text"), _frequencies, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(FEATURES + 1)
    frequencies[found["feature"].to_numpy(int)] = found["n"].to_numpy(float)
    model = Model(languages, np.zeros((len(languages), FEATURES + 1)), np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1)
    if not languages:
        return model
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, min(1.0, sample / size)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003))
    chosen = known.where(place < share * 1_000_003).withColumn("place", place).orderBy("place", "doc_id").drop("place", "doc_id")
    rows = chosen.mapInPandas(_vectors, "lang string, features array<int>, counts array<double>").toPandas()
    number = {language: i for i, language in enumerate(languages)}
    fit(model, [(number[r.lang], np.asarray(r.features), np.asarray(r.counts)) for r in rows.itertuples()])
    model.weights = model.weights.astype(np.float32)
    return model


REPLACED = ("text", "lang_pred", "score")


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    letters = _letters()
    for batch in batches:
        found = []
        for text in batch.column("text"):
            counts = count_grams(text.as_py() or "", letters) if model.languages else None
            if counts is None:
                found.append((UNKNOWN, 0.0))
            else:
                features = np.flatnonzero(counts)
                scores = model.scores(features, counts[features])
                found.append((model.languages[scores.argmax()], float(scores.max())))
        names = [name for name in batch.schema.names if name not in REPLACED]
        columns = [batch.column(name) for name in names]
        predicted = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
        yield pa.record_batch([*columns, *predicted], names=[*names, "lang_pred", "score"])


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of ``text`` and of columns of those names.

    A null text, and one without any letter, is ``und`` with score 0, as is every text where the
    model knows no language. Only the text decides.
    """
    fields = [f for f in docs.schema.fields if f.name not in REPLACED]
    schema = T.StructType([*fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return mapped(docs, partial(_predict, model=model), schema)
