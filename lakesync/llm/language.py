"""Language identification with a string kernel."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesync.sources.folder import read_table

UNDETERMINED = "und"
# Rows of each language that the model is fitted on at most, and landmarks among them.
FITTED_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 32
# A text's set of n-grams (1 to 3 bytes) is kept as this many presence bits.
GRAM_BITS = 1 << 15
RIDGE = 1e-2
BATCH_ROWS = 128


def gram_presence(text: str) -> np.ndarray:
    """Which n-grams of one to three UTF-8 bytes the whole lower-case text holds."""
    present = np.zeros(GRAM_BITS, bool)
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    step = 1 << 22
    for start in range(0, len(data), step):  # long texts in blocks that overlap by two bytes
        one = data[start:start + step + 2].astype(np.uint32)
        two = one[:-1] << 8 | one[1:]
        three = two[:-1] << 8 | one[2:]
        for size, grams in enumerate((one, two, three), 1):
            present[(grams + np.uint32(size << 24)) * np.uint32(2654435761) >> np.uint32(17)] = True
    return present


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


class KernelModel(NamedTuple):
    """Nyström features of landmark texts and a ridge regression per language."""

    languages: list[str]
    landmarks: np.ndarray  # n-gram presence, unit length, one column per landmark
    weights: np.ndarray    # from kernel values to one score per language

    def scores(self, presence: np.ndarray) -> np.ndarray:
        """One score per row and language, by two matrix products."""
        return kernel(presence, self.landmarks) @ self.weights


def unit(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))


def kernel(presence: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared n-grams over the geometric mean of both texts' n-grams."""
    return unit(presence.astype(np.float32)) @ landmarks


def fit(labelled: DataFrame) -> KernelModel:
    """Fit on at most ``FITTED_PER_LANGUAGE`` different texts of each ``lang``, taken in hash order.

    The hashes alone are compared to find the last one taken; then only presence bits (4 kB a
    text) are moved. Rows without language or letters teach nothing; with none left, the model
    knows no language.
    """
    @F.pandas_udf("binary")
    def presence_bits(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.packbits(gram_presence(text)).tobytes())

    texts = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", F.xxhash64("text").alias("place"), "text"))
    order = Window.partitionBy("lang").orderBy("place")
    last = (texts.select("lang", "place").distinct().withColumn("n", F.row_number().over(order))
            .where(F.col("n") <= FITTED_PER_LANGUAGE).groupBy("lang").agg(F.max("place").alias("last")))
    # One row per language, a small part of what the model holds of it, so that no text is moved.
    taken = (texts.join(F.broadcast(last), "lang").where("place <= last")
             .select("lang", "place", presence_bits("text").alias("bits")))
    rows = taken.groupBy("lang", "place").agg(F.min("bits").alias("bits")).orderBy("lang", "place").collect()
    languages = sorted({row["lang"] for row in rows})
    if not rows:
        return KernelModel([], np.zeros((GRAM_BITS, 0), np.float32), np.zeros((0, 0), np.float32))
    presence = np.stack([np.unpackbits(np.frombuffer(row["bits"], np.uint8)) for row in rows])
    truth = np.array([languages.index(row["lang"]) for row in rows])
    chosen = np.concatenate([np.flatnonzero(truth == k)[:LANDMARKS_PER_LANGUAGE] for k in range(len(languages))])
    landmarks = unit(presence[chosen].astype(np.float32)).T.copy()
    # Nyström map: kernel values times the inverse square root of the landmarks' own kernel.
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(float))
    mapped = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = np.concatenate([kernel(presence[i:i + BATCH_ROWS], landmarks)
                               for i in range(0, len(presence), BATCH_ROWS)]) @ mapped
    # One language against the rest, each language with the same weight.
    share = (1 / np.bincount(truth))[truth][:, None]
    targets = np.where(truth[:, None] == np.arange(len(languages)), 1.0, 0.0)
    solved = np.linalg.solve(features.T @ (features * share) + RIDGE / len(chosen) * np.eye(len(chosen)),
                             features.T @ (targets * share))
    return KernelModel(languages, landmarks, (mapped @ solved).astype(np.float32))


def predict_language(text: Column, model: KernelModel) -> Column:
    """``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A NULL text or one without letters is ``und`` with score 0, as is any text if the model
    knows no language.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            rows = [i for i, text in enumerate(texts) if known.languages and has_letter(text)]
            for start in range(0, len(rows), BATCH_ROWS):
                block = rows[start:start + BATCH_ROWS]
                scores = np.clip(known.scores(np.stack([gram_presence(texts.iloc[i]) for i in block])), 0, 1)
                best = scores.argmax(axis=1)
                out.loc[block, "lang_pred"] = [known.languages[k] for k in best]
                out.loc[block, "score"] = scores[np.arange(len(block)), best].astype(float)
            yield out

    # Spark would run a deterministic function again for each use of its column.
    return F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def identify(documents: DataFrame) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score``, learned from those not held out.

    Columns of these names are replaced. NULL texts and those without letters are ``und``, repeated
    rows repeat, and an empty table stays empty. See ``fit`` for ties and ``predict_language``.
    """
    model = fit(documents.where(~held_out(F.col("doc_id"))))
    found = predict_language(F.col("text"), model)
    columns = [c for c in documents.columns if c not in ("lang_pred", "score", "_found")]
    return documents.withColumn("_found", found).select(*columns, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document and whether it was held out from training."""
    documents = read_table(spark, folder, "documents", "doc_id", "text", "lang")
    return identify(documents).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
