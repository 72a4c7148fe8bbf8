"""Score the toxicity of texts from the character n-grams they contain.

Each n-gram is a feature, present or absent, worth its naive Bayes log-count ratio: how
much more often toxic training texts contain it than others.  The ratios come from all
labelled texts.  A logistic regression over the features that tell the classes apart is
then fitted on a bounded sample of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from fleetlife.llm.frames import add_columns, pieces, releasing
from fleetlife.llm.language import letters

LENGTHS = (5, 6, 7)
BUCKET_BITS = 18
# Arrays over all n-grams take about a hundred times the bytes of their texts.
PIECE_BYTES = 1 << 19
# Keeps n-grams from reaching into the next text.
GAP = b" " * max(LENGTHS)


@dataclass
class ToxicityModel:
    """Weight of each n-gram bucket and the score (log-odds) of a text without features."""

    weights: np.ndarray
    bias: float


def gram_buckets(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The text's row and the hash bucket of every n-gram, as long as all texts together
    for each length.  Case, digits and punctuation do not count."""
    bodies = [b" " + letters((t or b"").decode()) + GAP for t in texts]
    data = np.frombuffer(b"".join(bodies) + GAP, np.uint8).astype(np.uint64)
    size = len(data) - max(LENGTHS)
    rows = np.repeat(np.arange(len(bodies)), [len(b) for b in bodies])[:size]
    packed, buckets = np.zeros(size, np.uint64), []
    for k in range(max(LENGTHS)):
        packed |= data[k:k + size] << np.uint64(8 * k)
        if k + 1 in LENGTHS:
            mixed = (packed ^ np.uint64((k + 1) << 58)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.tile(rows, len(LENGTHS)), np.concatenate(buckets)


def distinct_features(texts: list[bytes | None], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each feature once per text; only ``chosen`` buckets if given."""
    rows, buckets = gram_buckets(texts)
    if chosen is not None:
        kept = np.flatnonzero(chosen[buckets])
        rows, buckets = rows[kept], buckets[kept]
    pairs = np.unique((rows << BUCKET_BITS) | buckets)
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each class that contain a bucket, summed over one task."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        for piece in pieces(batch, 0, PIECE_BYTES):
            rows, buckets = distinct_features(piece.column(0).to_pylist())
            toxic = np.array(piece.column(1).to_pylist(), bool)[rows]
            counts[0] += np.bincount(buckets[~toxic], minlength=counts.shape[1])
            counts[1] += np.bincount(buckets[toxic], minlength=counts.shape[1])
    found = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(found), pa.array(counts[1, found]), pa.array(counts[0, found])], ["bucket", "toxic", "other"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", min_texts: int = 10, min_ratio: float = 1.0,
                   sample: int = 20_000, toxic_weight: float = 6.0) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks with 0 or 1.

    Log-count ratios cover every labelled text.  Features found in at least ``min_texts``
    texts, with a ratio of at least ``min_ratio`` either way, go into a logistic regression
    on about ``sample`` texts, chosen by a hash of their ids.  Toxic texts, the rarer class,
    count ``toxic_weight`` times.  Rows without a label are left out; without texts of both
    classes every text scores the class that there is, or 0.
    """
    marks = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("toxic")).hint("merge")
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("text"))
    sizes = {r.toxic: r.n for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    size = 1 << BUCKET_BITS
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(size, np.float32), 30.0 if sizes.get(True) else -30.0)

    counted = (texts.join(marks, "_id").select("text", "toxic")
               .mapInArrow(releasing(_count), "bucket long, toxic long, other long")
               .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
               .where(F.col("toxic") + F.col("other") >= min_texts).toPandas())
    ratio = (np.log((counted.toxic + 1) / (sizes[True] + 2)) - np.log((counted.other + 1) / (sizes[False] + 2)))
    ratios = np.zeros(size)
    ratios[counted.bucket] = np.where(abs(ratio) >= min_ratio, ratio, 0)

    shared = docs.sparkSession.sparkContext.broadcast(ratios != 0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0, PIECE_BYTES):
                rows, buckets = distinct_features(piece.column(0).to_pylist(), shared.value)
                parts = np.split(buckets.astype("<i4"), np.searchsorted(rows, np.arange(1, piece.num_rows)))
                yield pa.RecordBatch.from_arrays(
                    [piece.column(1), pa.array([p.tobytes() for p in parts], pa.binary())], ["toxic", "buckets"])

    chosen = F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    rows = (texts.where(chosen).join(marks.where(chosen), "_id").select("text", "toxic")
            .mapInArrow(releasing(features), "toxic boolean, buckets binary").toPandas())
    return _fit(ratios, [np.frombuffer(b, "<i4") for b in rows.buckets],
                rows.toxic.to_numpy(float), toxic_weight)


def _fit(ratios: np.ndarray, found: list[np.ndarray], toxic: np.ndarray, toxic_weight: float,
         steps: int = 60, decay: float = 1e-4, scale: float = 1 / 30) -> ToxicityModel:
    """Logistic regression by gradient descent with a step size per feature."""
    if not found:
        return ToxicityModel(np.zeros(len(ratios), np.float32), -30.0)
    buckets = np.concatenate(found)
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    values = ratios[buckets] * scale
    share = np.where(toxic == 1, toxic_weight, 1.0)
    share /= share.sum()
    weights, squares, bias = np.zeros(len(ratios)), np.full(len(ratios), 1e-12), 0.0
    for _ in range(steps):
        odds = np.bincount(rows, weights[buckets] * values, len(found)) + bias
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * share
        slope = np.bincount(buckets, error[rows] * values, len(ratios)) + decay * weights
        squares += slope * slope
        weights -= 0.5 * slope / np.sqrt(squares)
        bias -= error.sum()
    return ToxicityModel((weights * ratios * scale).astype(np.float32), float(bias))


def _scorer(shared) -> Callable:
    def start():
        model = shared.value

        def score(texts: list[bytes | None]) -> list[np.ndarray]:
            rows, buckets = distinct_features(texts, model.weights != 0)
            odds = np.bincount(rows, model.weights[buckets], len(texts)) + model.bias
            return [1 / (1 + np.exp(-np.clip(odds, -30, 30)))]
        return score
    return start


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """Add ``score_col``, from 0 to 1: how likely the whole text is toxic.

    Null, empty and letterless texts get the score of a text without features.  A column
    of that name is replaced, all others pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text_col, [StructField(score_col, DoubleType())], _scorer(shared),
                       piece_bytes=PIECE_BYTES)
