"""Fill-in-the-middle examples: a text's middle moves to its end, to be learned from both sides.

A text is cut at two places drawn from its id. To find them, the UTF-8 bytes of many texts
lie end to end in blocks of fixed size, and a Fenwick tree holds how many units and code
points begin in each block. All cuts go down the tree together, halving the step each time,
to the block they fall into; only that block is then searched. Units are code points, words
or lines; a word or line takes the white space after it along.

With prefix, middle and suffix, the output reads in the form ``psm``
``<P>prefix<S>suffix<M>middle``, in the form ``spm`` ``<S>suffix<P>prefix<M>middle``. Some
texts stay ``plain``, also empty ones and those that contain one of the three marks, so that
:func:`restored` always finds the text again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavla.llm.textbytes import text_blocks, word_spans

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
UNITS = ("code_point", "word", "line")

# Bytes in a block of the tree.
BLOCK_BYTES = 256


class Counts:
    """A Fenwick tree of what begins in each block: rows are blocks, columns kinds of things."""

    def __init__(self, per_block: np.ndarray):
        self.nodes = np.concatenate([np.zeros((1, per_block.shape[1]), np.int64), per_block])
        step = 1
        while 2 * step < len(self.nodes):
            above = np.arange(2 * step, len(self.nodes), 2 * step)
            self.nodes[above] += self.nodes[above - step]
            step *= 2
        self.top = step

    def descend(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block in which the ``targets``-th thing of the first kind begins, and the counts before that block."""
        block = np.zeros(len(targets), np.int64)
        before = np.zeros((len(targets), self.nodes.shape[1]), np.int64)
        step = self.top
        while step:
            ahead = np.minimum(block + step, len(self.nodes) - 1)
            counts = before + self.nodes[ahead]
            on = (block + step < len(self.nodes)) & (counts[:, 0] <= targets)
            block, before = np.where(on, ahead, block), np.where(on[:, None], counts, before)
            step //= 2
        return block, before


def unit_starts(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """True at each byte with which a unit begins; the first unit begins with the text."""
    if unit == "code_point":
        return (data & 0xC0) != 0x80
    marks = np.zeros(len(data), bool)
    if unit == "word":
        starts, _, first = word_spans(data, offsets)
        marks[np.delete(starts, first[:-1][first[:-1] < first[1:]])] = True
    elif unit == "line":
        marks[1:] = data[:-1] == 10
    else:
        raise ValueError(f"unit must be one of {UNITS}")
    marks[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return marks


def cut_places(data: np.ndarray, offsets: np.ndarray, unit: str, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts are cut: units per text, byte offsets of the two cuts, and code points before each.

    ``draws`` has two numbers for each text; modulo the units plus one, they say after how
    many units to cut.
    """
    begins = np.stack([unit_starts(data, offsets, unit), (data & 0xC0) != 0x80], 1)
    blocks = np.arange(0, len(data), BLOCK_BYTES)
    tree = Counts(np.add.reduceat(begins, blocks, dtype=np.int64) if len(data) else np.zeros((0, 2), np.int64))
    totals = np.concatenate([np.zeros((1, 2), np.int64), np.cumsum(begins, axis=0)])[offsets]
    size = np.diff(totals[:, 0])
    cuts = np.sort(draws % (size + 1)[:, None], axis=1)
    places, chars = np.repeat(offsets[1:, None], 2, 1), np.repeat(totals[1:, 1:], 2, 1)
    inside = cuts < size[:, None]  # a cut after the last unit is the end of the text
    targets = (totals[:-1, :1] + cuts)[inside]
    found, chars_found = np.zeros(len(targets), np.int64), np.zeros(len(targets), np.int64)
    for n, (target, block, before) in enumerate(zip(targets, *tree.descend(targets))):
        own = begins[block * BLOCK_BYTES : (block + 1) * BLOCK_BYTES]
        at = np.flatnonzero(own[:, 0])[target - before[0]]
        found[n], chars_found[n] = block * BLOCK_BYTES + at, before[1] + np.count_nonzero(own[:at, 1])
    places[inside], chars[inside] = found, chars_found
    return size, places, chars - totals[:-1, 1:]


def transform(docs: DataFrame, seed: int = 1, unit: str = "code_point", plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Turn the text of every document into a fill-in-the-middle example.

    Returns ``doc_id, n, form, prefix_chars, middle_chars, output``: ``n`` units, and code
    points of prefix and middle (null if plain). All draws come from the SHA-256 of
    ``<seed>:<doc_id>``, so repeated rows and runs agree; a null id counts as no characters, a
    null text as empty. Columns other than ``doc_id`` and ``text`` are not read.
    """

    def rows(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            for row, data, offsets in text_blocks(batch.column("text")):
                own = ids[row : row + len(offsets) - 1]
                drawn = [hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in own]
                draws = np.frombuffer(b"".join(drawn), ">u4").reshape(-1, 4).astype(np.int64)
                size, places, chars = cut_places(data, offsets, unit, draws[:, :2])
                plain = draws[:, 2] % 100 >= 100 - plain_percent
                suffix_first = draws[:, 3] % 100 < spm_percent
                forms, outputs = [], []
                for n, (first, second) in enumerate(places.tolist()):
                    text = data[offsets[n] : offsets[n + 1]].tobytes()
                    if plain[n] or not text or PREFIX in text or SUFFIX in text or MIDDLE in text:
                        forms.append("plain")
                        outputs.append(text)
                        continue
                    start = int(offsets[n])
                    prefix, middle, suffix = text[: first - start], text[first - start : second - start], text[second - start :]
                    forms.append("spm" if suffix_first[n] else "psm")
                    parts = (SUFFIX, suffix, PREFIX, prefix) if suffix_first[n] else (PREFIX, prefix, SUFFIX, suffix)
                    outputs.append(b"".join([*parts, MIDDLE, middle]))
                cut = np.array([form != "plain" for form in forms])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(row, len(own)), pa.array(size), pa.array(forms, pa.string()),
                        pa.array(chars[:, 0], mask=~cut), pa.array(chars[:, 1] - chars[:, 0], mask=~cut),
                        pa.array(outputs, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
                )

    columns = docs.select("doc_id", "text")
    kind = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(rows, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "<[PSM]>", -1)
    in_order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(in_order)


def middle_examples(spark, data_dir: str) -> DataFrame:
    """Make examples of all documents, cut by code points; return digests of outputs and restored texts."""
    examples = transform(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored("output", "form").cast("binary"), 256).alias("restored_sha256"),
    )
