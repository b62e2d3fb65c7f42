"""Find secrets in texts: known patterns, and a character convolutional network for the rest.

Patterns find values assigned to names like ``password``, access keys and long hexadecimal
strings. They also label the examples from which a small convolutional network learns what
a secret looks like with its surroundings; the network then judges every other long token
that has a digit. Its scores are calibrated, and its threshold is the highest that keeps
the wanted recall on findings it has not been fitted to.

Spans count code points, with the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavla.llm import labelled, textbytes

SAMPLE_DOCS = 40_000
SAMPLE_FINDINGS = 2_000
SAMPLE_OTHERS = 6_000
RECALL = 0.99

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_DIGIT = re.compile(r"[0-9]")

_NOT_TOKEN = np.ones(256, bool)
_NOT_TOKEN[[ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]] = False

# The network sees this many characters before, of, and after a candidate.
_BEFORE, _HEAD, _TAIL, _AFTER = 20, 28, 16, 8
_LENGTH = _BEFORE + _HEAD + _TAIL + _AFTER
_SYMBOLS = 96
_WIDTH, _FILTERS = 5, 16


def known_spans(text: str) -> list[tuple[int, str, int]]:
    """Pattern findings as (start, kind, end)."""
    found = [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text) if m.end() - m.start() >= 24]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Long tokens with a digit, as (start, end)."""
    return [m.span() for m in _CANDIDATE.finditer(text) if _DIGIT.search(text, *m.span())]


def encoded(text: str, start: int, end: int) -> np.ndarray:
    """A candidate and its surroundings as symbols; those of the candidate have their own range."""
    def symbols(part: str, length: int, left: bool) -> np.ndarray:
        codes = np.frombuffer(part.encode("ascii", "replace"), np.uint8).astype(np.int16) - 31
        codes = np.where((codes > 0) & (codes < _SYMBOLS), codes, 1)
        gap = np.zeros(length - len(codes), np.int16)
        return np.concatenate([gap, codes] if left else [codes, gap])

    token = text[start:end]
    inside = np.concatenate([symbols(token[:_HEAD], _HEAD, False), symbols(token[_HEAD:][-_TAIL:], _TAIL, True)])
    return np.concatenate(
        [symbols(text[max(0, start - _BEFORE) : start], _BEFORE, True), inside + _SYMBOLS, symbols(text[end : end + _AFTER], _AFTER, False)]
    ).astype(np.uint8)


@dataclass
class SecretNetwork:
    """Convolution over characters, the largest response of each filter, and a linear output."""

    kernel: np.ndarray  # position in the window, symbol, filter
    bias: np.ndarray
    output: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    def responses(self, codes: np.ndarray) -> np.ndarray:
        size = codes.shape[1] - _WIDTH + 1
        total = np.broadcast_to(self.bias, (len(codes), size, _FILTERS)).copy()
        for k in range(_WIDTH):
            total += self.kernel[k][codes[:, k : k + size]]
        return total

    def margins(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self.responses(codes[i : i + 512]).max(1), 0) @ self.output + self.offset for i in range(0, len(codes), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return labelled.sigmoid(self.slope * self.margins(codes) + self.shift)


def fit(codes: np.ndarray, labels: np.ndarray, recall: float = RECALL, passes: int = 15) -> SecretNetwork | None:
    """Fit, calibrate and set the threshold; without examples of both kinds there is no network."""
    if min(labels.sum(), len(labels) - labels.sum()) < 8:
        return None
    random = np.random.default_rng(5)
    order = random.permutation(len(labels))
    checking, fitting = order[: len(order) // 4], order[len(order) // 4 :]
    if len(set(labels[checking].tolist())) < 2:
        checking = order
    net = SecretNetwork(
        random.normal(0, 0.1, (_WIDTH, 2 * _SYMBOLS, _FILTERS)).astype(np.float32), np.zeros(_FILTERS, np.float32), random.normal(0, 0.3, _FILTERS).astype(np.float32), 0.0
    )
    parameters = [net.kernel, net.bias, net.output, np.zeros(1, np.float32)]
    squares = [np.full_like(x, 1e-3) for x in parameters]
    share = labels[fitting].mean()
    for _ in range(passes):
        for batch in np.array_split(random.permutation(fitting), max(1, len(fitting) // 64)):
            x, y = codes[batch], labels[batch]
            found = net.responses(x)
            place = found.argmax(1)
            pooled = np.take_along_axis(found, place[:, None], 1)[:, 0]
            active = np.maximum(pooled, 0)
            error = (labelled.sigmoid(active @ net.output + net.offset) - y) * np.where(y == 1, 0.5 / share, 0.5 / (1 - share)) / len(batch)
            back = error[:, None] * net.output * (pooled > 0)
            kernel = np.zeros_like(net.kernel)
            filters = np.broadcast_to(np.arange(_FILTERS), place.shape)
            for k in range(_WIDTH):
                np.add.at(kernel[k], (np.take_along_axis(x, place + k, 1), filters), back)
            for value, square, gradient in zip(parameters, squares, (kernel, back.sum(0), active.T @ error, error.sum(keepdims=True))):
                square += gradient**2
                value -= (0.1 * gradient / np.sqrt(square)).astype(np.float32)
            net.offset = float(parameters[3][0])
    net.slope, net.shift = labelled.fit_sigmoid(net.margins(codes[checking]), labels[checking])
    known = net.probabilities(codes[checking][labels[checking] == 1])
    net.threshold = float(np.quantile(known, 1 - recall, method="lower"))
    return net


def _texts_to_search(column: pa.Array):
    """(row, text) of texts that can hold a secret: with a long token, or with a sign of assignment."""
    for first, data, offsets in textbytes.text_blocks(column):
        starts, ends, _ = textbytes.word_spans(data, offsets, _NOT_TOKEN)
        at = np.concatenate([starts[ends - starts >= 16], np.flatnonzero((data == 58) | (data == 61))])
        for row in np.unique(np.searchsorted(offsets, at, "right") - 1).tolist():
            yield first + row, data[offsets[row] : offsets[row + 1]].tobytes().decode("utf-8", "replace")


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> SecretNetwork | None:
    """Learn from the pattern findings and the other candidates of a bounded sample of documents."""
    def examples(batches):
        for batch in batches:
            codes, labels = [], []
            for _, text in _texts_to_search(batch.column("text")):
                known = known_spans(text)
                for start, end in candidates(text):
                    codes.append(encoded(text, start, end).tobytes())
                    labels.append(int(any(a < end and start < b for a, _, b in known)))
            yield pa.RecordBatch.from_arrays([pa.array(codes, pa.binary()), pa.array(labels, pa.int32())], names=["codes", "label"])

    ids = docs.select("doc_id").filter("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text").mapInArrow(examples, "codes binary, label int").distinct()
    by_hash = found.orderBy(F.xxhash64("codes"), "codes")
    rows = by_hash.filter("label = 1").limit(SAMPLE_FINDINGS).unionByName(by_hash.filter("label = 0").limit(SAMPLE_OTHERS)).toArrow()
    pairs = sorted(zip(rows["codes"].to_pylist(), rows["label"].to_pylist()))
    codes = np.frombuffer(b"".join(x for x, _ in pairs), np.uint8).reshape(-1, _LENGTH)
    return fit(codes, np.array([y for _, y in pairs], np.int64))


def find_secrets(docs: DataFrame, network: SecretNetwork | None) -> DataFrame:
    """All secrets of each text: ``doc_id, found``, an array of (kind, start, end) by start.

    A null text counts as empty. Without a network only the patterns count.
    """
    def search(batches):
        for batch in batches:
            found: list[list] = [[] for _ in range(batch.num_rows)]
            asked: list[tuple[int, int, int]] = []
            codes: list[np.ndarray] = []
            for row, text in _texts_to_search(batch.column("text")):
                found[row] = known_spans(text)
                for start, end in candidates(text) if network else ():
                    if not any(a < end and start < b for a, _, b in found[row]):
                        asked.append((row, start, end))
                        codes.append(encoded(text, start, end))
            if codes:
                for (row, start, end), p in zip(asked, network.probabilities(np.stack(codes))):
                    if p >= network.threshold:
                        found[row].append((start, "model", end))
            spans = [[{"kind": k, "start": a, "end": b} for a, k, b in sorted(x, key=lambda x: (x[0], KINDS.index(x[1])))] for x in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "found"])

    columns = docs.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(search, f"doc_id {kind}, found array<struct<kind: string, start: bigint, end: bigint>>")


def secret_spans(spark, data_dir: str) -> DataFrame:
    """Find the secrets of all documents, with counts by pattern and a digest of the pattern spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    return find_secrets(docs, train(docs)).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(written(F.filter("found", lambda x: x["kind"] != "model")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
        count("model").alias("n_model"),
    )
