"""Quality classifier: a support vector machine over n-gram indicators scaled by naive Bayes.

Each distinct n-gram of a document counts once, scaled by how much likelier it is in good
documents than in bad ones (the log-count ratio of the two classes). A linear hinge-loss
model over these features is fitted by dual coordinate descent, and a sigmoid fitted on a
part of the sample turns its margin into a score.

N-grams are triples of bytes, and runs of words that repeat the word before them, which
show text that stutters whatever its vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavla.llm import labelled, textbytes

SAMPLE_ROWS = 5000
KEEP_SCORE = 0.3

_GRAM_BINS = 1 << 18
_ECHO_RUN = 4
BINS = _GRAM_BINS + (1 << _ECHO_RUN)


@dataclass(frozen=True)
class QualityModel:
    """Weights per n-gram bin, the squared scales for the length norm, and the calibration."""

    weights: np.ndarray
    squares: np.ndarray
    bias: float
    slope: float
    offset: float


def _block_features(data: np.ndarray, offsets: np.ndarray, scratch: np.ndarray):
    """Distinct n-gram bins of each document of a block."""
    wide = data.astype(np.uint32)
    grams = (((wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:]) * np.uint32(2654435761) >> np.uint32(14)).astype(np.int32) if len(data) > 2 else np.zeros(0, np.int32)
    starts, ends, first = textbytes.word_spans(data, offsets)
    hashes = textbytes.word_hashes(data, starts, ends)
    echo = np.concatenate([[False], hashes[1:] == hashes[:-1]]).astype(np.int32) if len(hashes) else np.zeros(0, np.int32)
    runs = np.zeros(max(0, len(echo) - _ECHO_RUN + 1), np.int32)
    for k in range(_ECHO_RUN if len(runs) else 0):
        runs = runs * 2 + echo[k : k + len(runs)]
    for row in range(len(offsets) - 1):
        own = grams[offsets[row] : max(offsets[row], offsets[row + 1] - 2)]
        echoes = runs[first[row] + 1 : max(first[row] + 1, first[row + 1] - _ECHO_RUN + 1)]
        ids = np.concatenate([own, np.unique(echoes) + _GRAM_BINS])
        yield ids[textbytes.distinct_mask(ids, scratch)]


def ngram_ids(texts: pa.Array) -> list[np.ndarray]:
    """The distinct n-gram bins of every text."""
    scratch = np.zeros(BINS, np.int32)
    return [ids for _, data, offsets in textbytes.text_blocks(texts) for ids in _block_features(data, offsets, scratch)]


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 12) -> QualityModel:
    """Fit the model to lists of n-gram bins with labels 0 and 1.

    Without examples of both classes every text gets the same score: the share of label
    1, or 0.5 without any example.
    """
    zero = np.zeros(BINS, np.float32)
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        return QualityModel(zero, zero, 0.0, 0.0, float(np.log(share / (1 - share))))
    random = np.random.default_rng(7)
    order = random.permutation(len(labels))
    fitting, calibrating = order[len(order) // 5 :], order[: len(order) // 5]

    counts = np.ones((2, BINS))
    for i in fitting:
        counts[labels[i], features[i]] += 1
    scales = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    signs = np.where(labels == 1, 1.0, -1.0)
    scaled = {i: scales[features[i]] / max(np.sqrt((scales[features[i]] ** 2).sum()), 1e-9) for i in fitting}
    weights, bias, duals = np.zeros(BINS), 0.0, np.zeros(len(labels))
    limit = {s: cost * len(fitting) / (2 * max(1, (signs[fitting] == s).sum())) for s in (-1.0, 1.0)}
    for _ in range(passes):
        for i in random.permutation(fitting):
            ids, x, y = features[i], scaled[i], signs[i]
            slack = y * (weights[ids] @ x + bias) - 1
            dual = min(max(duals[i] - slack / 2, 0.0), limit[y])  # |x|^2 + 1 for the bias is 2
            if dual != duals[i]:
                step = (dual - duals[i]) * y
                weights[ids] += step * x
                bias += step
                duals[i] = dual

    model = QualityModel((weights * scales).astype(np.float32), (scales**2).astype(np.float32), bias, 1.0, 0.0)
    chosen = calibrating if len(set(labels[calibrating].tolist())) == 2 else order
    margins = np.array([_margin(model, features[i]) for i in chosen])
    slope, offset = labelled.fit_sigmoid(margins, labels[chosen])
    return QualityModel(model.weights, model.squares, bias, slope, offset)


def _margin(model: QualityModel, ids: np.ndarray) -> float:
    norm = float(np.sqrt(model.squares[ids].sum())) if len(ids) else 0.0
    return float(model.weights[ids].sum()) / norm + model.bias if norm > 0 else model.bias


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model to at most ``sample_rows`` labelled documents outside the held-out part."""
    ids = labelled.labelled_ids(labels, "quality", sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    return fit(*labelled.collect_features(rows, ngram_ids))


def score(model: QualityModel, text: Column | str) -> Column:
    """The quality score of a text column, 0 to 1; a null text counts as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        scratch = np.zeros(BINS, np.int32)
        margins = [
            _margin(model, ids)
            for _, data, offsets in textbytes.text_blocks(texts)
            for ids in _block_features(data, offsets, scratch)
        ]
        return pa.array(labelled.sigmoid(model.slope * np.array(margins, float) + model.offset))

    return F.arrow_udf(score_batch, "double")(text)


def good_documents(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The documents that score at least ``keep_score``, with their columns unchanged."""
    return docs.filter(score(train(docs, labels), F.col("text")) >= keep_score)


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``KEEP_SCORE`` on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", labelled.held_out().alias("held_out"), score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )
