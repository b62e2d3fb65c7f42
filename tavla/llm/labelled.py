"""Bounded samples of labelled documents for fitting classifiers, and calibrated scores.

A fifth of all documents, chosen by a checksum of the id, is held out: its labels are
never read for fitting, so they can measure a model honestly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_PARTS = 5


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels only serve measuring; false for a null id."""
    part = F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(HOLD_OUT_PARTS))
    return F.coalesce(part == 0, F.lit(False))


def labelled_ids(labels: DataFrame, label: str, limit: int, value: int | None = None) -> DataFrame:
    """At most ``limit`` ids outside the held-out part with their label, an even choice by hash.

    Ids whose label rows contradict each other, and null labels, are left out.
    """
    rows = (
        labels.filter(F.col(label).isin(0, 1) & ~held_out() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
        .filter(F.col("label") == F.col("_other"))
    )
    if value is not None:
        rows = rows.filter(F.col("label") == value)
    return rows.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def collect_features(rows: DataFrame, features: Callable[[pa.Array], list[np.ndarray]]) -> tuple[list[np.ndarray], np.ndarray]:
    """Feature ids and labels of the sample ``rows`` (``text``, ``label``), computed in tasks.

    Only the feature ids of the sample reach the driver, in a fixed order.
    """

    def extract(batches):
        for batch in batches:
            found = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.astype(np.int32).tobytes() for x in found], pa.binary()), batch.column("label").cast(pa.int32())],
                names=["ids", "label"],
            )

    table = rows.select("text", "label").mapInArrow(extract, "ids binary, label int").toArrow()
    pairs = sorted(zip(table["ids"].to_pylist(), table["label"].to_pylist()))
    return [np.frombuffer(ids, np.int32) for ids, _ in pairs], np.array([y for _, y in pairs], np.int64)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Platt's calibration: (slope, offset) so that sigmoid(slope * margin + offset) is a probability."""
    positive, negative = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (positive + 1) / (positive + 2), 1 / (negative + 2))
    columns = np.stack([margins, np.ones_like(margins)], 1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = sigmoid(columns @ weights)
        gradient = columns.T @ (p - target) + 1e-6 * weights
        hessian = (columns * (p * (1 - p))[:, None]).T @ columns + 1e-3 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(weights[0]), float(weights[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))
