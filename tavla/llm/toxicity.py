"""Toxicity classifier learnt from confirmed toxic documents and unlabelled text.

Nobody confirms that a text is harmless, so the model never sees a negative label. It
minimises the non-negative positive-unlabelled risk (Kiryo et al., "Positive-Unlabeled
Learning with Non-Negative Risk Estimator", NeurIPS 2017): the loss on positives taken as
positive, plus the loss of unlabelled text taken as negative less the share of it that
the class prior says is due to hidden positives, held at zero or above.

Features are the distinct words of a text and their beginnings; letters only, so marks
stuck to a word do not hide it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavla.llm import labelled, textbytes

POSITIVE_ROWS = 4000
UNLABELLED_ROWS = 12000
TOXIC_SCORE = 0.5

# How many standard deviations a word's excess in toxic texts must reach to be a feature.
TELLING_DEVIATIONS = 4.0

BINS = 1 << 20
_PREFIX_BYTES = (5, 7)


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float


def _block_features(data: np.ndarray, offsets: np.ndarray, scratch: np.ndarray):
    """Distinct word and word-beginning bins of each document of a block."""
    starts, ends, first = textbytes.word_spans(data, offsets, textbytes.NOT_LETTER)
    columns = [textbytes.word_hashes(data, starts, ends)]
    for size in _PREFIX_BYTES:
        columns.append(textbytes.mixed(textbytes.word_hashes(data, starts, np.minimum(ends, starts + size)) + np.uint64(size)))
    bins = (np.stack(columns, 1) & np.uint64(BINS - 1)).astype(np.int32)
    for row in range(len(offsets) - 1):
        ids = bins[first[row] : first[row + 1]].ravel()
        yield ids[textbytes.distinct_mask(ids, scratch)]


def word_ids(texts: pa.Array) -> list[np.ndarray]:
    """The distinct word bins of every text."""
    scratch = np.zeros(BINS, np.int32)
    return [ids for _, data, offsets in textbytes.text_blocks(texts) for ids in _block_features(data, offsets, scratch)]


def _telling_bins(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Bins found in clearly more toxic texts than unlabelled ones, beyond what chance gives.

    Anything else would only let the model learn its few positives by heart.
    """
    in_positive = np.bincount(np.concatenate(positive), minlength=BINS)
    in_unlabelled = np.bincount(np.concatenate(unlabelled), minlength=BINS)
    share = (in_positive + in_unlabelled) / (len(positive) + len(unlabelled))
    spread = np.sqrt(share * (1 - share) * (1 / len(positive) + 1 / len(unlabelled))) + 1e-12
    excess = in_positive / len(positive) - in_unlabelled / len(unlabelled)
    return np.flatnonzero((in_positive >= 5) & (excess > TELLING_DEVIATIONS * spread))


def fit(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 200, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk with Adam over the whole sample.

    Without a confirmed toxic text, every text scores near 0.
    """
    weights = np.zeros(BINS, np.float32)
    if not positive or not unlabelled:
        return ToxicityModel(weights, -6.0)
    texts = positive + unlabelled
    bins = _telling_bins(positive, unlabelled)
    if not len(bins):
        return ToxicityModel(weights, float(np.log(prior / (1 - prior))))
    place = np.full(BINS, -1, np.int32)
    place[bins] = np.arange(len(bins))
    ids = [place[x][place[x] >= 0] for x in texts]
    lengths = np.array([len(x) for x in ids])
    flat, rows = np.concatenate(ids), np.repeat(np.arange(len(ids)), lengths)
    is_positive = np.arange(len(texts)) < len(positive)
    w, bias = np.zeros(len(bins)), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(len(bins) + 1), np.zeros(len(bins) + 1)
    share_p, share_u = prior / len(positive), 1 / len(unlabelled)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, w[flat], minlength=len(texts)) + bias
        p = labelled.sigmoid(margin)
        negative_loss = np.logaddexp(0, margin)
        hidden = share_u * negative_loss[~is_positive].sum() - share_p * negative_loss[is_positive].sum()
        if hidden >= 0:
            slope = np.where(is_positive, share_p * (p - 1) - share_p * p, share_u * p)
        else:  # the estimate went below zero, so the model fits chance: step back from it
            slope = np.where(is_positive, share_p * p, -share_u * p)
        gradient = np.append(np.bincount(flat, slope[rows], minlength=len(bins)) + decay * w, slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
        w, bias = w - move[:-1], bias - float(move[-1])
    weights[bins] = w
    return ToxicityModel(weights, bias)


def train(docs: DataFrame, labels: DataFrame, positive_rows: int = POSITIVE_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> ToxicityModel:
    """Fit to bounded samples of confirmed toxic documents and of all other text.

    Both samples leave out the held-out documents. The class prior is the share of toxic
    documents among the labelled ones.
    """
    toxic = labelled.labelled_ids(labels, "toxic", positive_rows, value=1)
    known = labels.filter(F.col("toxic").isin(0, 1) & ~labelled.held_out()).agg(F.avg("toxic")).first()[0]
    prior = float(np.clip(known or 0.01, 0.001, 0.5))
    texts = docs.select("doc_id", "text")
    chosen = (
        texts.select("doc_id").filter(~labelled.held_out() & F.col("doc_id").isNotNull())
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled_rows)
        .select("doc_id", F.lit(0).alias("label"))
    )
    rows = texts.join(F.broadcast(toxic.unionByName(chosen)), "doc_id")
    ids, kinds = labelled.collect_features(rows, word_ids)
    return fit([x for x, k in zip(ids, kinds) if k == 1], [x for x, k in zip(ids, kinds) if k == 0], prior)


def score(model: ToxicityModel, text: Column | str) -> Column:
    """The toxicity score of a text column, 0 to 1; a null text counts as empty."""

    def score_batch(texts: pa.Array) -> pa.Array:
        scratch = np.zeros(BINS, np.int32)
        margins = [
            float(model.weights[ids].sum())
            for _, data, offsets in textbytes.text_blocks(texts)
            for ids in _block_features(data, offsets, scratch)
        ]
        return pa.array(labelled.sigmoid(np.array(margins, float) + model.bias))

    return F.arrow_udf(score_batch, "double")(text)


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from ``TOXIC_SCORE`` on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", labelled.held_out().alias("held_out"), score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_SCORE).cast("int")
    )
