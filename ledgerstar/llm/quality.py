"""Document quality by the votes of the most similar labelled documents.

A text becomes a vector of hashed byte trigrams and of words said over and
over, weighted by how rare each is in the corpus and projected onto the leading
directions of the labelled sample (latent semantic analysis).  The labelled vectors are few and go to
every task, which multiplies them with its documents block by block, so every
document meets every labelled one and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIGRAMS = 4096
# Repetition is one fact about a text; several buckets let it weigh as much as many trigrams.
REPEATS = 4
BUCKETS = TRIGRAMS + REPEATS
BLOCK = 256


@dataclass(frozen=True)
class QualityModel:
    """Trigram weights, projection, and the labelled vectors with their labels."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def term_counts(text: bytes | None) -> np.ndarray:
    """How often each hashed byte trigram occurs in the whole text; none for null.

    The last buckets count the places where a word comes three times running.
    """
    data = np.frombuffer(text or b"", dtype=np.uint8)
    if len(data) < 3:
        return np.zeros(BUCKETS, dtype=np.int64)
    codes = data[:-2].astype(np.uint32)
    codes |= data[1:-1].astype(np.uint32) << 8
    codes |= data[2:].astype(np.uint32) << 16
    codes *= np.uint32(2654435761)
    codes >>= 20
    counts = np.bincount(codes, minlength=BUCKETS)
    words = text.split()
    twice = np.fromiter(map(eq, words, words[1:]), dtype=bool)
    counts[TRIGRAMS:] = np.count_nonzero(twice[:-1] & twice[1:])
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts).astype(np.float32) * weights)


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many documents each term occurs, over the whole corpus.

    Each task sends one row per bucket; the last element counts documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[:BUCKETS] += term_counts(text.as_py()) > 0
                found[BUCKETS] += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKETS + 1), pa.int32()), pa.array(found)],
                                         names=["bucket", "n"])

    rows = (texts.mapInArrow(count, "bucket int, n long").groupBy("bucket")
            .agg(F.sum("n").alias("n")).collect())
    result = np.zeros(BUCKETS + 1, dtype=np.int64)
    for row in rows:
        result[row["bucket"]] = row["n"]
    return result


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_labelled: int = 4000,
                      dimensions: int = 64, neighbours: int = 25) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality 0 or 1) over ``docs`` (doc_id, text).

    At most ``max_labelled`` labelled documents are used, picked by a hash of
    their ids, so the model has the same size for any corpus.  Trigram weights
    come from all documents.  Null labels and ids are left out; without any
    labelled document every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("body"))
    frequencies = document_frequencies(texts.select("body"))
    weights = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])).astype(np.float32) + 0.1
    chosen = (labels.select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled))

    @F.pandas_udf("binary")
    def counts(bodies: pd.Series) -> pd.Series:
        return bodies.map(lambda body: np.minimum(term_counts(body), 65535).astype("<u2").tobytes())

    rows = (texts.join(F.broadcast(chosen), "id").select("id", "label", counts("body").alias("counts"))
            .limit(max_labelled).collect())
    if not rows:
        return QualityModel(weights, np.zeros((BUCKETS, 1), np.float32), np.zeros((1, 1), np.float32),
                            np.array([0.5], np.float32), 1)
    rows.sort(key=lambda row: (row["id"], row["label"], row["counts"]))
    matrix = _weighted(np.stack([np.frombuffer(row["counts"], "<u2") for row in rows]), weights)
    # Leading right singular vectors, by subspace iteration from a fixed start.
    basis = np.random.default_rng(7).standard_normal((BUCKETS, dimensions)).astype(np.float32)
    for _ in range(6):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    target = np.array([row["label"] for row in rows], dtype=np.float32)
    return QualityModel(weights, basis, _unit(matrix @ basis), target, min(neighbours, len(rows)))


def vote(model: QualityModel, counts: np.ndarray) -> np.ndarray:
    """The similarity-weighted share of good labels among the nearest labelled vectors."""
    similarity = _unit(_weighted(counts, model.weights) @ model.projection) @ model.vectors.T
    nearest = np.argpartition(-similarity, model.neighbours - 1, axis=1)[:, :model.neighbours]
    weight = np.maximum(np.take_along_axis(similarity, nearest, 1), 0) ** 4 + 1e-6
    score = (weight * model.labels[nearest]).sum(1) / weight.sum(1)
    # A text without trigrams resembles nothing: it gets the share of good labels.
    return np.where(counts.any(axis=1), score, model.labels.mean())


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """A column with the score, 0 to 1, of the whole text; null and empty texts have one too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(bodies: pd.Series) -> pd.Series:
        blocks = [vote(shared.value, np.stack([term_counts(body) for body in bodies[i:i + BLOCK]]))
                  for i in range(0, len(bodies), BLOCK)]
        return pd.Series(np.concatenate(blocks) if blocks else [], dtype="float64")

    return score(docs[text].cast("binary"))
