"""A Bloom filter as a small table, so that few rows of a large one need a shuffle.

The filter has one bit per hash position, kept as 64-bit words, and is broadcast. Its size
is bounded by ``FILTER_BITS`` whatever the data: with more entries it lets more rows through
to the exact join or grouping that follows, and results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At most FILTER_BITS / 64 words of 16 bytes each are broadcast: 64 MB.
FILTER_BITS = 1 << 28


def position(*columns: Column | str) -> Column:
    """The bit of a value."""
    return F.pmod(F.xxhash64(*columns), F.lit(FILTER_BITS))


def filter_words(positions: DataFrame) -> DataFrame:
    """The filter ``(word, bits)`` of the given ``position`` values."""
    return positions.groupBy(F.shiftright("position", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(position & 63 as int))")).alias("bits")
    )


def with_mark(rows: DataFrame, words: DataFrame, at: Column) -> DataFrame:
    """Add ``maybe``: whether the filter has the bit at ``at``; false means surely not an entry."""
    return (
        rows.withColumn("position", at)
        .withColumn("word", F.shiftright("position", 6))
        .join(F.broadcast(words), "word", "left")
        .withColumn("maybe", F.coalesce(F.expr("getbit(bits, cast(position & 63 as int)) = 1"), F.lit(False)))
        .drop("position", "word", "bits")
    )


def without_ids(rows: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows whose id is not among ``ids``; only rows that the filter lets through are shuffled."""
    packed = rows.select(F.struct("*").alias("row"), rows[id_column].alias("id"))
    marked = with_mark(packed, filter_words(ids.select(position(id_column).alias("position"))), position("id"))
    left = marked.filter("maybe").join(ids.select(F.col(id_column).alias("id")), "id", "left_anti")
    return marked.filter("not maybe").select("row.*").unionByName(left.select("row.*"))
