"""Quality classifier: ordinal regression on graded ratings.

A document is rated 0 (toxic), 1 (poor) or 2 (good). The cumulative-link model keeps one weight
vector over hashed features for all grades, and one threshold between neighbouring grades:
P(grade <= k) = sigmoid(threshold_k - weights . features). It yields an expected grade to rank
by, and the probability of the top grade to select by.

The features of a text are its distinct words, hashed, its share of each ASCII character, and
how often a word follows itself. The model is fitted on at most ``MOST_RATED`` rated documents,
chosen by hash; every document is then scored where it lies, without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_RATED = 10_000
LEAST_RATED = 6
BUCKETS = 1 << 17
DENSE = 129  # ASCII characters, then words that repeat the one before
GRADES = 3


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of a text: distinct buckets and their values."""
    data = text.encode("utf-8", "replace")
    lowered = data.lower().split()
    named = np.fromiter(map(zlib.crc32, set(lowered)), np.uint32) % np.uint32(BUCKETS - DENSE) + np.uint32(DENSE)
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)[:128]
    repeats = sum(map(eq, lowered, lowered[1:]))
    dense = np.sqrt(np.append(chars / max(len(data), 1), repeats / max(len(lowered), 1)))
    named = np.unique(named)
    values = np.concatenate([2 * dense, np.full(len(named), 2 / np.sqrt(max(len(named), 1)))])
    return np.concatenate([np.arange(DENSE), named]).astype(np.int32), values.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_grades(index: np.ndarray, value: np.ndarray, size: np.ndarray, grades: np.ndarray, steps: int = 200, decay: float = 1e-4):
    """Fits (weights, thresholds) by full-batch Adam; thresholds stay in order by construction.

    ``index`` and ``value`` hold the features of all documents in a row, ``size`` of each.
    Features of fewer than ``LEAST_RATED`` documents are left out: they would only memorise
    which documents were rated by mistake.
    """
    weights, cuts = np.zeros(BUCKETS), np.array([-2.0, 1.0])  # the first threshold, and the log of the gap
    if not len(grades):
        return weights.astype(np.float32), np.array([-2.0, -1.0])
    value = np.where(np.bincount(index, minlength=BUCKETS)[index] >= LEAST_RATED, value, 0)
    start, row = np.cumsum(size) - size, np.arange(len(grades))
    moments = [(np.zeros(BUCKETS), np.zeros(BUCKETS)), (np.zeros(2), np.zeros(2))]
    for step in range(1, steps + 1):
        score = np.add.reduceat(weights[index] * value, start)
        bounds = np.array([cuts[0], cuts[0] + np.exp(cuts[1])])
        below = np.column_stack([np.zeros(len(row)), _sigmoid(bounds - score[:, None]), np.ones(len(row))])
        slope = below * (1 - below)
        chance = np.maximum(below[row, grades + 1] - below[row, grades], 1e-9)
        pull = np.zeros((len(row), GRADES + 1))  # of the log chance, by bound
        pull[row, grades + 1] += slope[row, grades + 1] / chance
        pull[row, grades] -= slope[row, grades] / chance
        by_cut = pull[:, 1:-1].sum(axis=0)
        gradient = np.bincount(index, np.repeat(pull.sum(axis=1), size) * value, BUCKETS) / len(row) + decay * weights
        of_cuts = -np.array([by_cut.sum(), by_cut[1] * np.exp(cuts[1])]) / len(row)
        for at, g, (m, v) in ((weights, gradient, moments[0]), (cuts, of_cuts, moments[1])):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            at -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return weights.astype(np.float32), np.array([cuts[0], cuts[0] + np.exp(cuts[1])])


def _graded(texts: pa.Array, weights: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected grade and probability of the top grade; both 0 for a text without words."""
    texts = [t.as_py() or "" for t in texts]
    scores = np.array([weights[i] @ v for i, v in map(features, texts)], float)
    below = _sigmoid(cuts - scores[:, None])
    some = np.array([not t.isspace() and t != "" for t in texts], bool)
    return np.where(some, GRADES - 1 - below.sum(axis=1), 0.0), np.where(some, 1 - below[:, 1], 0.0)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t) for t in batch.column(0).to_pylist()]
        yield pa.record_batch({
            "grade": batch.column(1),
            "index": pa.array([i for i, _ in rows], pa.list_(pa.int32())),
            "value": pa.array([v for _, v in rows], pa.list_(pa.float32())),
        })


def learn_grades(documents: DataFrame, labels: DataFrame, most_rated: int = MOST_RATED):
    """Fits the model on at most ``most_rated`` documents that ``labels`` (doc_id, quality, toxic) rates."""
    grade = F.when(F.col("toxic") == 1, 0).otherwise(F.when(F.col("quality") == 1, 2).otherwise(1))
    rated = labels.where("quality is not null and toxic is not null").select(F.col("doc_id").alias("of"), grade.alias("grade"))
    rated = rated.orderBy(F.xxhash64("of"), "of", "grade").limit(most_rated)
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(rated), F.col("doc_id") == F.col("of"))
    rows = texts.select("text", "grade").mapInArrow(_featured, "grade int, index array<int>, value array<float>").toArrow()
    index, value = rows["index"].combine_chunks(), rows["value"].combine_chunks()
    size = index.value_lengths().to_numpy(zero_copy_only=False)
    return fit_grades(index.flatten().to_numpy(), value.flatten().to_numpy(), size, rows["grade"].to_numpy())


def grade_documents(documents: DataFrame, model, least_good: float = 0.5) -> DataFrame:
    """Scores ``documents`` (doc_id, text) by a model of ``learn_grades``.

    One row for each row: doc_id, grade (expected, 0 to 2), good (probability of the top grade)
    and kept (good is at least ``least_good``). A null text counts as empty. An empty text holds
    nothing to learn from and is never kept. Without any rated document, all others are kept.
    Other columns are ignored. An empty table gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grade, good = _graded(batch.column(1), *shared.value)
            yield pa.record_batch({"doc_id": batch.column(0), "grade": grade, "good": good, "kept": good >= least_good})

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id long, grade double, good double, kept boolean")


def good_documents(documents: DataFrame, model, least_good: float = 0.5) -> DataFrame:
    """The rows of ``documents``, with all their columns, that ``grade_documents`` keeps."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    column = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_graded(batch.column(column), *shared.value)[1] >= least_good))

    return documents.mapInArrow(choose, documents.schema)


def graded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Expected grade, probability of being good, and verdict of every document."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_grades(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return grade_documents(documents, model)
