"""Near-duplicate groups from bottom-k sketches, confirmed on full shingle sets.

One hash function orders all five-word shingles. A document's sketch holds its smallest
hashes. Two sketches that share enough of their union must share one of their rarest values,
so each is listed under those only: passages that many documents quote hardly bring any
together. Within a list, similarity is estimated on the union of two sketches;
pairs that may reach the limit tie their documents into a group of suspects. Only suspects
have their full sets compared, and only links between different sets are ever formed, so
copies cost nothing and no list is turned into all of its pairs.

Many documents may be near copies of each other, or hold little but one passage. Lists are
dealt into blocks, differently for every list, which ties dense groups together at little
cost. Sets of a list with several blocks that are still in different groups afterwards may not
have met, so every two blocks that hold such sets are then compared once. No link thus depends on
how long a list is. Large groups of suspects are treated in the same way.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavla.llm import bloom, textbytes
from tavla.operators.graph import connected_components
from tavla.session import fresh_location

SHINGLE_WORDS = 5
LIMIT_PERCENT = 85
# Below this, sketches are too short to find all pairs.
LEAST_LIMIT_PERCENT = 80

SKETCH = 64
# Estimates on 64 values are off by less than this but for one pair in some hundred thousand.
_MARGIN_PERCENT = 20

LIST_BLOCK = 2048
SET_BLOCK = 512
# Groups of up to this many blocks have every block compared with every other.
PAIRED_BLOCKS = 8
# Sets of larger groups first meet in this many lists each, before all that are still apart are compared.
_FIRST_LISTS = 4


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words than a shingle has its whole sequence as one; without words
    the set is empty.
    """
    for _, data, offsets in textbytes.text_blocks(texts):
        starts, ends, first = textbytes.word_spans(data, offsets)
        words = textbytes.word_hashes(data, starts, ends)
        for row in range(len(offsets) - 1):
            own = words[first[row] : first[row + 1]]
            if len(own) >= SHINGLE_WORDS:
                yield np.unique(_shingles(own))
            elif len(own):
                yield _shingles(own, len(own))
            else:
                yield own


def _shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = textbytes.mixed(total + words[k : k + count])
    return total


def _set_key(own: np.ndarray) -> int | None:
    """The same key for equal sets; none for an empty one."""
    return int(textbytes.mixed(textbytes.mixed(own) + np.uint64(len(own))).sum().view(np.int64)) if len(own) else None


def _sketched(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_key, sketch``; equal sets have equal keys, empty ones null."""

    def sketch(batches):
        for batch in batches:
            sizes, keys, sketches = [], [], []
            for own in shingle_sets(batch.column("text")):
                sizes.append(len(own))
                keys.append(_set_key(own))
                sketches.append((own[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_key", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, n_shingles long, set_key long, sketch binary")


class _Groups:
    """Sets joined into groups, with the links that joined them."""

    def __init__(self):
        self.above: dict[int, int] = {}
        self.links: list[tuple[int, int]] = []

    def of(self, key: int) -> int:
        while (above := self.above.get(key, key)) != key:
            self.above[key] = self.above.get(above, above)
            key = above
        return key

    def join(self, a: int, b: int) -> None:
        first, second = self.of(a), self.of(b)
        if first != second:
            self.above[second] = first
            self.links.append((a, b))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """The number of values that each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - low] = 1
        total += held @ held.T
    return total


def _join_similar(keys: list[int], near: np.ndarray, groups: _Groups) -> None:
    """Join the sets that ``near`` relates, walking from each set to those not reached yet."""
    left = np.ones(len(keys), bool)
    for start in range(len(keys)):
        if left[start]:
            left[start] = False
            waiting = [start]
            while waiting:
                at = waiting.pop()
                found = np.flatnonzero(near[at] & left)
                left[found] = False
                for other in found.tolist():
                    groups.join(keys[at], keys[other])
                waiting += found.tolist()


def _join_suspects(keys: list[int], sketches: list[bytes], groups: _Groups, least: float) -> None:
    """Join sets of one inverted list whose sketches allow the wanted similarity."""
    if len({groups.of(key) for key in keys}) == 1:
        return
    values = [np.frombuffer(x, np.uint32) for x in sketches]
    shared = _overlaps(values) if len(keys) > 2 else None
    last = [int(x[-1]) if len(x) == SKETCH else 1 << 32 for x in values]
    if shared is None:
        known = [x.tolist() for x in values]
        upto = min(last)
        sizes = [bisect_right(x, upto) for x in known]
        both = len(set(known[0]).intersection(known[1]))
        if both >= least * (sum(sizes) - both):
            groups.join(*keys)
        return
    # Both sketches are whole up to the smaller of their last values.
    upto = np.array(last, np.int64)
    near = np.zeros(shared.shape, bool)
    sizes = np.array([len(x) for x in values])
    for row in range(len(keys)):
        hopeful = np.flatnonzero(shared[row] >= least * np.minimum(sizes, sizes[row]))
        for other in hopeful[hopeful > row].tolist() if len(hopeful) <= 32 else ():
            edge = min(upto[row], upto[other])
            size = np.searchsorted(values[row], edge, "right") + np.searchsorted(values[other], edge, "right")
            near[row, other] = near[other, row] = shared[row, other] >= least * (size - shared[row, other])
        if len(hopeful) > 32:
            near[row, hopeful] = near[hopeful, row] = True  # too many to weigh one by one; their full sets decide
    _join_similar(keys, near, groups)


def _join_equal_enough(keys: list[int], sets: list[bytes], groups: _Groups, limit_percent: int) -> None:
    """Join sets whose full sets reach the limit."""
    values = [np.frombuffer(x, np.uint64) for x in sets]
    shared = _overlaps(values)
    sizes = np.array([len(x) for x in values], np.float64)
    near = 100 * shared >= limit_percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(near, False)
    _join_similar(keys, near, groups)


Join = Callable[[list[int], list[bytes], _Groups], None]


def _links(rows: DataFrame, join: Join) -> DataFrame:
    """``src, dst`` found by ``join`` in each block of ``rows`` (``block, set_key, content``)."""

    def find(batches):
        groups = _Groups()
        block, keys, contents = None, [], []
        for batch in batches:
            for own, key, content in zip(*(batch.column(name).to_pylist() for name in ("block", "set_key", "content"))):
                if own != block:
                    if len(keys) > 1:
                        join(keys, contents, groups)
                    block, keys, contents = own, [], []
                keys.append(key)
                contents.append(content)
        if len(keys) > 1:
            join(keys, contents, groups)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*groups.links) if groups.links else ([], []))], names=["src", "dst"])

    return rows.select("block", "set_key", "content").repartition("block").sortWithinPartitions("block").mapInArrow(find, "src long, dst long")


def _stored(table: DataFrame, label: str) -> DataFrame:
    at = fresh_location(table.sparkSession, label)
    table.write.parquet(at)
    return table.sparkSession.read.parquet(at)


def _with_length(lists: DataFrame) -> DataFrame:
    """Lists of two or more sets, with their ``length``."""
    return lists.join(lists.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1"), "value")


def _lists(sets: DataFrame, least_percent: int) -> DataFrame:
    """``value, set_key, length``: lists in which all sets meet whose sketches share ``least_percent`` of their union.

    Of ``size`` values such a sketch shares that part at least. Without its rarest ones, down to the first
    that completes the rest, too few would be left; so the rarest of the shared values is among those of both.
    """

    def sketch_values(batches):
        for batch in batches:
            values = [np.unique(np.frombuffer(x, np.uint32)) for x in batch.column("sketch").to_pylist()]
            sizes = [len(x) for x in values]
            columns = np.concatenate(values) if values else [], np.repeat(batch.column("set_key").to_numpy(), sizes), np.repeat(sizes, sizes)
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["value", "set_key", "size"])

    held = _with_length(sets.select("set_key", "sketch").mapInArrow(sketch_values, "value long, set_key long, size long"))
    rising = F.array_sort(F.collect_list(F.struct("length", "value")))
    # Values that no other set has are the rarest of all, and make no lists.
    listed = F.greatest(F.lit(0), F.size("shared") - F.ceil(F.col("size") * least_percent / 100).cast("int") + 1)
    rarest = held.groupBy("set_key").agg(rising.alias("shared"), F.max("size").alias("size"))
    return _with_length(_stored(rarest.select("set_key", F.explode(F.slice("shared.value", F.lit(1), listed)).alias("value")), "rarest-values"))


def _blocks(lists: DataFrame, size: int) -> DataFrame:
    """``block, set_key``: each list (``value, set_key, length``) dealt into blocks of about ``size`` sets."""
    dealt = F.pmod(F.xxhash64("set_key", "value"), F.ceil(F.col("length") / size))
    return lists.select(F.xxhash64("value", dealt).alias("block"), "set_key")


def _links_between_groups(parts: DataFrame, links: DataFrame, contents: DataFrame, size: int, join: Join) -> DataFrame:
    """``src, dst`` that ``join`` finds among the sets of each part (``part, set_key``) that ``links`` leave in different groups.

    Parts are dealt into blocks of about ``size`` sets, and every two blocks are compared once. A group with
    enough sets has blocks of its own, which are compared with those of others only.
    """
    if parts.isEmpty():
        return links.limit(0)
    tied = connected_components(links).select(F.col("node").alias("set_key"), F.col("component").alias("tied"))
    placed = _stored(parts.join(tied, "set_key", "left").withColumn("tied", F.coalesce("tied", "set_key")), "tied-parts")
    counts = placed.groupBy("part", "tied").agg(F.count("*").alias("n"))
    apart = counts.groupBy("part").agg(F.count("*").alias("groups")).filter("groups > 1").select("part")
    pools = _stored(
        counts.join(apart, "part").withColumn("own", F.when(F.col("n") >= size, F.col("tied")))
        .groupBy("part", "own").agg(F.ceil(F.sum("n") / size).alias("blocks")).withColumn("pool", F.xxhash64("part", "own")),
        "pools",
    )
    if pools.isEmpty():
        return links.limit(0)
    large = pools.filter("own is not null").select("part", F.col("own").alias("tied"), "own")
    dealt = (
        placed.join(large, ["part", "tied"], "left").withColumn("pool", F.xxhash64("part", "own")).join(pools.select("pool", "blocks"), "pool")
        .select("set_key", F.xxhash64("pool", F.pmod(F.xxhash64("set_key"), "blocks")).alias("at"))
    )
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = pools.withColumn("number", numbers).select("part", "own", F.xxhash64("pool", "number").alias("at"))
    a, b = blocks.alias("a"), blocks.alias("b")
    differ = F.col("a.own").isNull() | F.col("b.own").isNull() | (F.col("a.own") != F.col("b.own"))
    pairs = a.join(b, (F.col("a.part") == F.col("b.part")) & (F.col("a.at") <= F.col("b.at")) & differ)
    sent = pairs.select(F.xxhash64("a.at", "b.at").alias("block"), F.explode(F.array_distinct(F.array("a.at", "b.at"))).alias("at"))
    return _links(dealt.join(sent, "at").join(contents, "set_key"), join)


def _links_in_large_groups(contents: DataFrame, lists: DataFrame, join: Join) -> DataFrame:
    """``src, dst`` between the sets of each group of ``contents`` (``component, set_key, content``) that reach the limit.

    Sets first meet in a few inverted lists each, which ties dense groups together; all that
    are still apart are then compared.
    """
    own = _with_length(lists.join(contents.select("set_key"), "set_key").select("value", "set_key"))
    blocks = _blocks(own, SET_BLOCK)
    few = blocks.groupBy("set_key").agg(F.slice(F.array_sort(F.collect_set("block")), 1, _FIRST_LISTS).alias("blocks"))
    full = contents.select("set_key", "content")
    first = _stored(_links(few.select("set_key", F.explode("blocks").alias("block")).join(full, "set_key"), join), "first-links")
    parts = contents.select(F.col("component").alias("part"), "set_key")
    return first.unionByName(_links_between_groups(parts, first, full, SET_BLOCK, join))


def near_copies(docs: DataFrame, limit_percent: int = LIMIT_PERCENT) -> DataFrame:
    """The group of each document: ``doc_id, n_shingles, component_id``.

    Documents are linked when their shingle sets share at least ``limit_percent`` of their
    union; ``component_id`` is the smallest ``doc_id`` that links lead to. Texts without
    words are linked with nothing. Rows without an id keep a null one.
    """
    if limit_percent < LEAST_LIMIT_PERCENT:
        raise ValueError(f"the limit must be {LEAST_LIMIT_PERCENT} percent at least")
    join_suspects = partial(_join_suspects, least=(limit_percent - _MARGIN_PERCENT) / 100)
    join_equal_enough = partial(_join_equal_enough, limit_percent=limit_percent)
    sketched = _stored(_sketched(docs), "sketches")
    sets = _stored(
        sketched.filter("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.any_value("sketch").alias("sketch")), "sets"
    )

    # Inverted lists with two or more sets; only these get the sketches.
    lists = _stored(_lists(sets, limit_percent - _MARGIN_PERCENT), "lists")
    sketches = sets.select("set_key", F.col("sketch").alias("content"))
    alike = _stored(_links(_blocks(lists, LIST_BLOCK).join(sketches, "set_key"), join_suspects), "alike")
    several = lists.filter(F.col("length") > LIST_BLOCK).select(F.col("value").alias("part"), "set_key")
    alike = alike.unionByName(_links_between_groups(several, alike, sketches, LIST_BLOCK // 2, join_suspects))
    suspects = connected_components(alike)

    # Full sets of the suspects, made from the text of one document each.
    members = _stored(suspects.withColumnRenamed("node", "set_key").join(sets.select("set_key", "first_id"), "set_key"), "suspects")
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / SET_BLOCK).alias("blocks"))
    ids = members.join(sizes, "component").select("set_key", "component", "blocks", F.col("first_id").alias("doc_id"))
    marked = bloom.with_mark(
        docs.select("doc_id", "text"), bloom.filter_words(ids.select(bloom.position("doc_id").alias("position"))), bloom.position("doc_id")
    )

    def full_sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column("text")))
            keys, contents = pa.array(map(_set_key, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), keys, contents], names=["doc_id", "set_key", "content"])

    full = marked.filter("maybe").select("doc_id", "text").mapInArrow(full_sets, "doc_id long, set_key long, content binary")
    contents = full.join(ids, ["doc_id", "set_key"])
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks"))
    pairs = (
        contents.filter(F.col("blocks") <= PAIRED_BLOCKS)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "set_key", "content")
    )
    links = _links(pairs, join_equal_enough)
    large = F.col("blocks") > PAIRED_BLOCKS
    if not sizes.filter(large).isEmpty():
        stored = _stored(contents.filter(large).select("component", "set_key", "content"), "large-sets")
        links = links.unionByName(_links_in_large_groups(stored, lists, join_equal_enough))
    groups = connected_components(links).select(F.col("node").alias("set_key"), "component")

    classes = sets.select("set_key", "first_id").join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = _stored(classes.join(smallest, "component").select("set_key", "component_id"), "set-components")
    return sketched.join(named, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame, limit_percent: int = LIMIT_PERCENT) -> DataFrame:
    """One document of every group, the one with the smallest id, with its columns unchanged."""
    dropped = near_copies(docs, limit_percent).filter("doc_id != component_id").select(F.col("doc_id")).distinct()
    return bloom.without_ids(docs, _stored(dropped, "dropped"))


def near_copy_groups(spark, data_dir: str) -> DataFrame:
    """Group all documents; ``kept`` marks the one of each group with the smallest id."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_copies(docs).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
