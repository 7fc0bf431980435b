"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed letter n-grams of unit length.  Each language
has several centroids, found by clustering a bounded sample of its labelled texts,
since one language holds many kinds of text.  A text gets the language of the
centroid with the highest cosine, which is also its score.  It is marked as
rejected if it lies farther from that centroid than nearly all texts of its cluster.

Document frequencies cover all labelled texts; only the clustering is fitted on
a sample, of about ``sample_size`` texts per language.

Defined results: a null text, or one without a letter, is ``und`` with score 0,
as is every text if there are no labels.  Texts are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 1 << 12
CLUSTERS = 4
SAMPLE_SIZE = 2000
#: The share of a cluster's texts that lie beyond its limit.
REJECTED_SHARE = 0.005
ROWS_AT_ONCE = 512
#: Everything in ASCII that is no letter counts as a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
ANY_LETTER = regex.compile(r"\p{L}")


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of two to four bytes occurs in the lower-cased text."""
    data = b" " + b" ".join((text or "").lower().encode().translate(LETTERS).split()) + b" "
    codes = np.frombuffer(data, dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    grams = codes
    for size in range(2, 5):
        if len(codes) < size:
            break
        grams = grams[:-1] * np.uint32(257) + codes[size - 1 :]
        hashed = (grams * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(hashed, minlength=FEATURES)
    return counts


def vectors(texts: list[str | None], idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(np.array([ngram_counts(text) for text in texts]).reshape(-1, FEATURES)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def cluster(points: np.ndarray, clusters: int = CLUSTERS, turns: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit length and, for each, the cosine below which a text is far away."""
    centroids = points.mean(axis=0, keepdims=True)
    while len(centroids) < min(clusters, len(points)):  # the next seed is the point farthest from all seeds
        centroids = np.vstack([centroids, points[(points @ centroids.T).max(axis=1).argmin()]])
    for _ in range(turns):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        nearest = (points @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = np.array([points[nearest == c].mean(axis=0) for c in used])
    centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    cosines = points @ centroids.T
    nearest = cosines.argmax(axis=1)
    limits = [np.quantile(cosines[nearest == c, c], REJECTED_SHARE) if (nearest == c).any() else 0.0 for c in range(len(centroids))]
    return centroids, np.array(limits)


@dataclass
class LanguageModel:
    idf: np.ndarray
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    limits: np.ndarray

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, bool]]:
        """Language, cosine and whether the text lies too far away."""
        if not self.languages:
            return [(UNKNOWN, 0.0, True)] * len(texts)
        cosines = vectors(texts, self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return [
            (self.languages[c], min(1.0, max(0.0, float(row[c]))), bool(row[c] < self.limits[c]))
            if text and ANY_LETTER.search(text)
            else (UNKNOWN, 0.0, True)
            for text, row, c in zip(texts, cosines, best)
        ]


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram occurs, and the number of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(FEATURES + 1, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                found[:-1] += ngram_counts(text) > 0
            found[-1] += len(batch)
        yield pd.DataFrame({"feature": np.arange(FEATURES + 1), "n": found})

    # One row per feature comes to the driver, whatever the size of the corpus.
    totals = texts.mapInPandas(count, "feature int, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(FEATURES + 1, dtype=np.int64)
    frequencies[totals["feature"]] = totals["n"]
    return frequencies[:-1], int(frequencies[-1])


def fit_languages(labelled: DataFrame, sample_size: int = SAMPLE_SIZE) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows without either are left out."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    frequencies, n = document_frequencies(labelled)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    shares = F.broadcast(labelled.groupBy("lang").agg((F.lit(float(sample_size)) / F.count("*")).alias("share")))
    sample = labelled.join(shares, "lang").where(draw < F.col("share")).select("lang", "text")

    def fit(texts: pd.DataFrame) -> pd.DataFrame:
        centroids, limits = cluster(vectors(texts["text"].tolist(), idf))
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centroids.astype(np.float32)), "far": limits})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid array<float>, far double").toPandas()
    fitted = fitted.sort_values("lang", kind="stable")
    centroids = np.array(fitted["centroid"].tolist(), dtype=np.float64).reshape(-1, FEATURES)
    return LanguageModel(idf, fitted["lang"].tolist(), centroids, fitted["far"].to_numpy())


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct of lang, score and rejected."""

    def predicted(texts: pd.Series) -> pd.DataFrame:
        parts = (texts.iloc[at : at + ROWS_AT_ONCE].tolist() for at in range(0, len(texts), ROWS_AT_ONCE))
        return pd.DataFrame([row for part in parts for row in model.predict(part)], columns=["lang", "score", "rejected"])

    return F.pandas_udf(predicted, "lang string, score double, rejected boolean")(text)
