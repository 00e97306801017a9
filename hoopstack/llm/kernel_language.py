"""Language identification with a string kernel.

Two texts are as alike as the share of character n-grams, of lengths 1 to 3,
that both contain (a blended-spectrum presence kernel). Landmark texts turn the
kernel into a fixed number of features (Nystroem's method), on which one ridge
regression per language is fitted. N-grams are hashed, so scoring a batch of
texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopstack.llm.storage import share_package, slices, stored

SPACE_BITS = 14
LANDMARKS = 128  # and one for each language, where there are more
DOCUMENTS_PER_LANGUAGE = 2000
TRAINING_TASKS = 8
RIDGE = 1e-3
BATCH = 256
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row per text with 1 where a hashed n-gram of the whole text falls, scaled to length 1."""
    rows = np.zeros((len(texts), 1 << SPACE_BITS), dtype="float32")
    mixer, shift = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - SPACE_BITS)
    for row, text in zip(rows, texts, strict=True):
        codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype="<u4").astype("uint64")
        for start in range(0, len(codes), 1_000_000):
            gram = codes[start : start + 1_000_002] + np.uint64(1)
            letters = gram
            for length in range(3):
                if length:
                    gram = (gram[:-1] << np.uint64(21)) | letters[length:]
                row[(gram * mixer) >> shift] = 1
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageKernel:
    """Presence rows of the landmarks, their whitening and a regression per language."""

    languages: list[str]
    landmarks: np.ndarray
    whitening: np.ndarray
    weights: np.ndarray | None = None

    def features(self, texts: list[str]) -> np.ndarray:
        return presence(texts) @ self.landmarks.T @ self.whitening

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """The best language of each text and its regression value, cut to 0 to 1."""
        names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        written = [i for i, text in enumerate(texts) if text and any(map(str.isalpha, text))] if self.languages else []
        for start in range(0, len(written), BATCH):
            rows = written[start : start + BATCH]
            values = self.features([texts.iloc[i] for i in rows]) @ self.weights
            best = values.argmax(axis=1)
            names[rows] = np.array(self.languages, dtype=object)[best]
            scores[rows] = np.clip(values[np.arange(len(rows)), best], 0, 1)
        return pd.DataFrame({"lang_pred": names, "score": scores})


def is_held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` modulo ``folds``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def fit_language_kernel(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageKernel:
    """A classifier of ``docs.lang`` from about ``per_language`` texts of each language.

    Rows that are held out, lack an id or a language, or have no letter are not learned
    from. The sample is drawn by hash and evenly over languages, all of which are
    learned. Without any, the classifier knows no language.
    """
    spark = docs.sparkSession
    share_package(spark)
    usable = F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id"))
    known = docs.select("doc_id", "text", "lang").where(usable)
    counts = known.groupBy("lang").count().collect()
    languages = sorted(row["lang"] for row in counts)
    if not languages:
        return LanguageKernel([], np.zeros((0, 1 << SPACE_BITS)), np.zeros((0, 0)))
    shares = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, per_language / row["count"]))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(F.col("text").rlike(r"\p{L}") & (draw < shares[F.col("lang")]))
    sample = stored(drawn.limit(2 * per_language * len(languages)).repartition(TRAINING_TASKS), "language-sample")

    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit(1)), "text")
    each = -(-LANDMARKS // len(languages))
    chosen = sample.withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= each)
    landmarks = presence([row["text"] for row in chosen.orderBy("lang", "place").select("text").collect()])
    if not len(landmarks):
        return LanguageKernel([], landmarks, np.zeros((0, 0)))
    values, axes = np.linalg.eigh((landmarks @ landmarks.T).astype("float64"))
    whitening = (axes / np.sqrt(np.maximum(values, 1e-6))).astype("float32")
    kernel = LanguageKernel(languages, landmarks, whitening)
    shared = spark.sparkContext.broadcast(kernel)

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        size = own.whitening.shape[1]
        total = np.zeros((size, size + len(own.languages)))
        for frame in frames:
            for start in range(0, len(frame), BATCH):
                part = frame.iloc[start : start + BATCH]
                x = own.features(part["text"].tolist()).astype("float64")
                y = part["lang"].to_numpy()[:, None] == np.array(own.languages, dtype=object)[None]
                total += x.T @ np.hstack([x, y.astype("float64")])
        yield pd.DataFrame({"total": [total.tobytes()]})

    sums = np.zeros((whitening.shape[1], whitening.shape[1] + len(languages)))
    for row in sample.select("text", "lang").coalesce(TRAINING_TASKS).mapInPandas(products, "total binary").collect():
        sums += np.frombuffer(row["total"]).reshape(sums.shape)
    gram, targets = sums[:, : len(sums)], sums[:, len(sums) :]
    ridge = RIDGE * max(np.trace(gram), 1.0) / len(gram)
    kernel.weights = np.linalg.solve(gram + ridge * np.eye(len(gram)), targets).astype("float32")
    return kernel


def with_language(docs: DataFrame, kernel: LanguageKernel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs``.

    A null text, or one without letters, is ``und`` with score 0. Other columns
    are not read.
    """
    share_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(kernel)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            yield shared.value.predict(texts)

    return docs.select("doc_id", predicted("text").alias("predicted")).select("doc_id", "predicted.*")
