"""Exact top-k search by inner product over a bit-sliced index.

Each component becomes an integer. A block of rows keeps its components, cut to 64 levels,
as bitmaps: one per dimension and bit. A query's rough scores for all rows of the block are
the sum of these bitmaps, shifted by the query's own components and added with carries, so
64 rows are added per machine word. Going down from the most significant bit of the sums
finds the k-th best rough score; rows that the cut levels could still lift above it are the
boundary rows, and only they are scored exactly.

Query blocks meet index blocks one pair at a time, and each pair returns at most k rows a
query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
INDEX_ROWS = 1 << 14
QUERY_ROWS = 1 << 10
INDEX_SHARES = 16
LEVEL_BITS = 6


class BitSlicedIndex:
    """Rows of integer vectors with their ids, searchable for the highest inner products."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.low = int(values.min())
        self.step = max(1, math.ceil((int(values.max()) - self.low + 1) / (1 << LEVEL_BITS)))
        levels = ((values - self.low) // self.step).T
        bits = np.stack([(levels >> bit) & 1 for bit in range(LEVEL_BITS)], 1).astype(np.uint8)
        self.slices = self._packed(bits)  # dimension, bit, machine word
        self.valid = self._packed(np.ones(len(ids), np.uint8))

    @staticmethod
    def _packed(bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, axis=-1, bitorder="little")
        gap = -packed.shape[-1] % 8
        return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, gap)]).view(np.uint64)

    def _rough_sums(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the rough scores, least significant first.

        A negative factor takes the complement of a level, which shifts all sums alike.
        """
        columns: dict[int, list[np.ndarray]] = {}
        for dimension, factor in enumerate(query.tolist()):
            place, rest = 0, abs(factor)
            while rest:
                if rest & 1:
                    digit = 2 - (rest & 3)  # 1 or -1, so that few digits are not 0
                    rest -= digit
                    slices = self.slices[dimension]
                    slices = slices if (digit > 0) == (factor > 0) else ~slices
                    for bit in range(LEVEL_BITS):
                        columns.setdefault(place + bit, []).append(slices[bit])
                rest >>= 1
                place += 1
        sums, place = [], 0
        carried: list[np.ndarray] = []
        while place <= max(columns, default=-1) or carried:
            column = np.concatenate([bits[None] for bits in columns.get(place, [])] + carried or [np.zeros((1, len(self.valid)), np.uint64)])
            carried = []
            while len(column) > 1:
                third = len(column) // 3
                if third:
                    a, b, c = column[:third], column[third : 2 * third], column[2 * third : 3 * third]
                    either = a ^ b
                    carried.append((a & b) | (either & c))
                    column = np.concatenate([either ^ c, column[3 * third :]])
                else:
                    carried.append(column[:1] & column[1:])
                    column = column[:1] ^ column[1:]
            sums.append(column[0])
            place += 1
        return sums

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of the ``k`` best rows but the query's own, ties to smaller ids."""
        sums = self._rough_sums(query)
        wanted = min(k + int((self.ids == own_id).sum()), len(self.ids))
        above, level, kth = np.zeros_like(self.valid), self.valid, 0
        for bits in reversed(sums):
            ones = level & bits
            enough = int(np.bitwise_count(above | ones).sum()) >= wanted
            kth = kth * 2 + enough
            above, level = (above, ones) if enough else (above | ones, level & ~bits)
        # The cut levels hide up to step - 1 per component, on either side.
        least = kth - math.ceil((self.step - 1) * int(np.abs(query).sum()) / self.step)
        above, level = np.zeros_like(self.valid), self.valid
        for place in reversed(range(len(sums))) if least > 0 else ():
            if least >> place & 1:
                level = level & sums[place]
            else:
                above, level = above | (level & sums[place]), level & ~sums[place]
        rows = np.flatnonzero(np.unpackbits((above | level).view(np.uint8), count=len(self.ids), bitorder="little"))
        rows = rows[self.ids[rows] != own_id]
        scores = self.values[rows] @ query
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][order], scores[order]


def _packed_blocks(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of at most ``block_rows`` vectors of one length: ``dims, n, ids, vectors``."""

    def pack(batches):
        waiting: dict[int, list] = {}

        def block(dims, parts):
            ids, values = (np.concatenate(x) for x in zip(*parts))
            return pa.RecordBatch.from_arrays(
                [pa.array([dims], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([ids.tobytes()], pa.binary()), pa.array([values.tobytes()], pa.binary())],
                names=["dims", "n", "ids", "vectors"],
            )

        for batch in batches:
            ids = batch.column("vec_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            column = batch.column("embedding")
            lengths = column.value_lengths().to_numpy(zero_copy_only=False)
            flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            for dims in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == dims)
                values = np.floor(flat[starts[rows][:, None] + np.arange(dims)] * SCALE).astype(np.int64)
                for at in range(0, len(rows), block_rows):
                    part = slice(at, at + block_rows)
                    held = waiting.setdefault(dims, [])
                    if held and sum(len(x[0]) for x in held) + len(rows[part]) > block_rows:
                        yield block(dims, waiting.pop(dims))
                        held = waiting.setdefault(dims, [])
                    held.append((ids[rows[part]], values[part]))
        for dims, parts in waiting.items():
            yield block(dims, parts)

    return vectors.mapInArrow(pack, "dims int, n long, ids binary, vectors binary")


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; components x count as floor(256 * x). A
    row with a query's own id never matches it. Rows without an id, and vectors that are
    null, empty or hold a null or non-finite component, take no part; vectors of another
    length than the query's are not compared with it. A row that occurs several times is as
    many queries, each with its own ranks, and as many candidates.
    """
    def usable(rows: DataFrame) -> DataFrame:
        bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.select("vec_id", "embedding").filter("vec_id is not null and size(embedding) > 0").filter(~bad)

    queries = usable(queries)
    parts = max(1, math.ceil(queries.count() / QUERY_ROWS))
    asked = _packed_blocks(queries.repartition(parts), QUERY_ROWS).select(
        F.spark_partition_id().alias("part"), "dims", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
        F.monotonically_increasing_id().alias("query_block"),
    ).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(INDEX_SHARES - 1))))
    # Every index block is sent to each part of the queries: pairs of blocks, not of rows. The
    # blocks are dealt to shares, so that no task reads the whole index.
    index = _packed_blocks(usable(vectors), INDEX_ROWS).withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(INDEX_SHARES)).cast("int"))
    index = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    names = ["query_block", "query_row", "query_id", "vec_id", "score"]

    def search(batches):
        for batch in batches:
            for pair in batch.to_pylist():
                dims = pair["dims"]
                own = BitSlicedIndex(np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["vectors"], np.int64).reshape(-1, dims))
                found = []
                asked_ids = np.frombuffer(pair["query_ids"], np.int64).tolist()
                for row, (query_id, query) in enumerate(zip(asked_ids, np.frombuffer(pair["query_vectors"], np.int64).reshape(-1, dims))):
                    ids, scores = own.top(query, query_id, k)
                    same = np.ones(len(ids), np.int64)
                    found.append((same * pair["query_block"], same * row, same * query_id, ids, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], names=names)

    pairs = index.join(asked, ["part", "share", "dims"]).select("dims", "ids", "vectors", "query_ids", "query_vectors", "query_block")
    best = pairs.mapInArrow(search, ", ".join(f"{name} long" for name in names))
    rank = F.row_number().over(Window.partitionBy("query_block", "query_row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"), 5)
