"""Language identification by averaged subword embeddings and a linear softmax.

A text's letters are cut into short runs that do not leave a word; each run
hashes to one of ``buckets`` embeddings.  The mean embedding of the whole text
feeds a linear softmax.  The model is trained by stochastic gradient descent
on a bounded sample of labelled texts.  Part of the sample is set aside to
scale the scores to real chances and to find the score below which a text is
rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
ADDED = ("language", "language_score", "language_accepted")
BUCKETS = 4096
WIDTH = 16
SAMPLE_TEXTS = 6000
PIECE_CHARS = 1 << 18
RUNS = (1, 2, 3)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subword_counts(text: str, buckets: int = BUCKETS) -> np.ndarray:
    """How many of the text's letter runs fall in each bucket; all zero without letters."""
    counts = np.zeros(buckets, np.int64)
    for start in range(0, len(text), PIECE_CHARS):
        piece = " " + text[start:start + PIECE_CHARS].lower() + " "
        codes = np.frombuffer(piece.encode("utf-32-le"), "<u4")
        inside = _letters()[codes]
        codes = np.where(inside, codes, 0).astype(np.uint64)
        for n in RUNS:
            edge = len(codes) - n + 1
            value = np.full(edge, n, np.uint64)
            for i in range(n):
                value = value * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + edge]
            value = (value * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
            kept = inside[n // 2:n // 2 + edge]
            counts += np.bincount((value[kept] % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the softmax weights of each bucket, and the lowest accepted score."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    least_score: float

    def predict(self, counts: np.ndarray) -> tuple[str, float]:
        """The most likely language of a text's subword counts, and its chance."""
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0
        chances = softmax((counts / counts.sum()) @ self.weights + self.bias)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(values: np.ndarray) -> np.ndarray:
    grown = np.exp(values - values.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str], buckets: int = BUCKETS, width: int = WIDTH,
        epochs: int = 40, rate: float = 4.0, reject_share: float = 0.001, seed: int = 1) -> LanguageModel:
    """Train on subword counts and calibrate on every fifth text.

    A text's counts are the numbers of the buckets it uses and how often it uses
    each.  Full rows of buckets are made for a few texts at a time, as a table of
    all texts would be mostly zeros.  ``reject_share`` is the share of rightly placed texts whose score may fall
    below the threshold; the threshold is never above one half.
    """
    languages, target = np.unique(np.array(labels, object).astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    shares = [(at, n.astype(np.float32) / np.float32(n.sum())) for at, n in counts]

    def means(texts: np.ndarray) -> np.ndarray:
        table = np.zeros((len(texts), buckets), np.float32)
        for row, text in zip(table, texts):
            at, share = shares[text]
            row[at] = share
        return table

    order = rng.permutation(len(shares))
    held, used = (order[::5], np.setdiff1d(order, order[::5])) if len(order) >= 50 else (order, order)
    embed = rng.normal(0, 0.1, (buckets, width)).astype(np.float32)
    linear, bias = rng.normal(0, 0.1, (width, len(languages))).astype(np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
            some = means(part)
            hidden = some @ embed
            error = softmax(hidden @ linear + bias)
            error[np.arange(len(part)), target[part]] -= 1
            error /= len(part)
            back = some.T @ (error @ linear.T)
            linear -= 0.1 * step * hidden.T @ error
            bias -= 0.1 * step * error.sum(axis=0)
            embed -= 20 * step * back
    values = (means(held) @ embed @ linear + bias).astype(np.float64)
    right = (np.arange(len(held)), target[held])
    scale = min(np.geomspace(0.05, 5, 60), key=lambda s: -np.log(softmax(values * s)[right] + 1e-12).sum())
    chances = softmax(values * scale)
    good = chances.max(axis=1)[chances.argmax(axis=1) == target[held]]
    least = float(min(0.5, np.quantile(good, reject_share))) if len(good) else 0.0
    return LanguageModel(languages.tolist(), (embed @ linear * scale).astype(np.float64),
                         (bias * scale).astype(np.float64), least)


def train(df: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_texts: int = SAMPLE_TEXTS,
          buckets: int = BUCKETS) -> LanguageModel:
    """Fit a model on at most ``sample_texts`` different labelled texts of ``df``, evenly over its languages.

    The texts are chosen by a hash of their content and read whole; only their
    subword counts leave the executors, compressed.  The model learns the
    ``sample_texts // 8`` most frequent languages.  Rows without text, letters
    or label teach nothing; without any such row the model knows no language.
    """
    rows = df.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(sample_texts // 8).collect()
    place = F.pmod(F.xxhash64(F.lit(5), "text"), F.lit(1 << 30))
    chosen = F.lit(False)
    for row in sizes:
        share = min(1.0, sample_texts / len(sizes) / row["count"])
        chosen |= (F.col("lang") == row["lang"]) & (place < F.lit(int(share * (1 << 30))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subword_counts(t.as_py(), buckets) for t in batch.column(1)]
            used = [np.stack([at := np.flatnonzero(c), c[at]]).astype("<i4").tobytes() for c in found]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array([zlib.compress(u, 1) if u else b"" for u in used], pa.binary())],
                ["lang", "place", "counts"])

    sample = (rows.where(chosen).select("lang", "text", F.xxhash64("text").alias("place"))
              .mapInArrow(count, "lang string, place bigint, counts binary")
              .where(F.length("counts") > 0).dropDuplicates(["lang", "place"])
              .orderBy("place", "lang").limit(sample_texts).toArrow())
    if not sample.num_rows:
        return LanguageModel([], np.zeros((buckets, 0)), np.zeros(0), 0.0)
    counts = []
    for packed in sample["counts"]:
        at, n = np.frombuffer(zlib.decompress(packed.as_py()), "<i4").reshape(2, -1)
        counts.append((at, n))
    return fit(counts, sample["lang"].to_pylist(), buckets)


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``df`` with the columns language, language_score and language_accepted, which replace any of these names.

    Whole texts are scored.  A text that is NULL or has no letter is ``und``
    with score 0 and not accepted.  Others get the most likely language the
    model knows and its chance; they are accepted from the model's threshold on.
    """
    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(subword_counts(t or "", len(model.weights))) for t in texts],
                            columns=["language", "score"])

    found = df.withColumn("__found", predict(F.col(text_col)))
    return found.select(
        *[c for c in df.columns if c not in ADDED], F.col("__found.language").alias("language"), F.col("__found.score").alias("language_score"),
        ((F.col("__found.language") != UNKNOWN) & (F.col("__found.score") >= model.least_score))
        .alias("language_accepted"))
