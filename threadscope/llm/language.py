"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte trigrams, scaled to length one. Each language
has several centroids, found by clustering its training texts, and a text gets the language of
the centroid with the largest cosine. Texts far from every centroid are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.tables import fold, sample_per_class, table

BITS = 12
BLOCK = 1 << 20
UNKNOWN = "und"
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str | None) -> bool:
    """Whether a text has a letter; numerals such as ½ or Ⅷ are none."""
    return text is not None and any(map(str.isalpha, text))


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's byte trigrams, hashed to 2**BITS cells; runs of non-letters do not count."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" ", np.uint8)
    counts = np.zeros(1 << BITS, np.int64)
    for at in range(0, len(data) - 2, BLOCK):
        b = data[at:at + BLOCK + 2].astype(np.uint32)
        cells = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B)
                 + b[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(32 - BITS)
        counts += np.bincount(cells[(b[:-2] | b[1:-1] | b[2:]) != 32], minlength=1 << BITS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    owner: np.ndarray       # index into languages of each centroid
    centroids: np.ndarray   # rows of length one
    idf: np.ndarray
    reject_below: float     # smallest accepted cosine

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts.astype(np.float32)) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine to the nearest centroid (0 to 1) and whether the text is rejected."""
        known = np.array([has_letter(t) for t in texts], bool)
        names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        at = np.flatnonzero(known)
        for some in np.array_split(at, len(at) // 512 + 1):
            if len(some):
                cosines = self.vectors(np.stack([trigram_counts(texts[i]) for i in some])) @ self.centroids.T
                best = cosines.argmax(axis=1)
                names[some] = np.array(self.languages, object)[self.owner[best]]
                score[some] = cosines[np.arange(len(some)), best].clip(0, 1)
        return list(names), score, ~known | (score < self.reject_below)


def _clusters(rows: np.ndarray, k: int, rounds: int, seed: int) -> np.ndarray:
    """Spherical k-means; a cluster that runs empty keeps its last centre."""
    centres = rows[np.random.default_rng(seed).permutation(len(rows))[:k]]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c
                                  for i, c in enumerate(centres)]))
    return centres


def fit_language_model(labelled: DataFrame, per_language: int = 500, clusters: int = 4,
                       margin: float = 0.5, seed: int = 7) -> LanguageModel:
    """Learn from the columns doc_id, text and lang of `labelled`.

    At most about `per_language` texts of each language are used, and the driver receives their
    trigram counts only. A text is rejected later if its cosine is under `margin` times the
    lowest that one in a thousand training texts has. Rows without text, letters or lang are
    left out; with no usable row the model knows no language and rejects every text.
    """
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    chosen = sample_per_class(usable.select("doc_id", "text", "lang"), "lang", "doc_id", per_language)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch.text]]
            yield pd.DataFrame({"lang": batch.lang, "counts": [
                trigram_counts(t).astype("<f4").tobytes() for t in batch.text]})

    rows = chosen.mapInPandas(count, "lang string, counts binary").toPandas().sort_values(["lang", "counts"])
    if rows.empty:
        return LanguageModel([UNKNOWN], np.zeros(1, int), np.zeros((1, 1 << BITS), np.float32),
                             np.ones(1 << BITS, np.float32), 1.0)
    counts = np.stack([np.frombuffer(c, "<f4") for c in rows.counts])
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = LanguageModel(sorted(rows.lang.unique()), np.zeros(0, int), np.zeros((0, 0)), idf, 0.0)
    vectors = model.vectors(counts)
    found = [_clusters(vectors[(rows.lang == name).to_numpy()], clusters, 12, seed) for name in model.languages]
    model.owner = np.repeat(np.arange(len(found)), [len(c) for c in found])
    model.centroids = np.concatenate(found).astype(np.float32)
    model.reject_below = margin * float(np.quantile((vectors @ model.centroids.T).max(axis=1), 0.001))
    return model


def identify(model: LanguageModel, text: Column | str = "text") -> Column:
    """Column of structs (lang, score, rejected) for a text column.

    Null texts and texts without a letter get the language `und`, score 0 and are rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score, rejected = model.predict([t if isinstance(t, str) else None for t in texts])
        return pd.DataFrame({"lang": lang, "score": score, "rejected": rejected})

    return predict(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them (held_out marks the rest)."""
    docs = table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"),
        F.col("p.rejected").alias("rejected"))
