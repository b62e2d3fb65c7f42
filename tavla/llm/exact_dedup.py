"""Exact de-duplication in two passes over a Bloom filter.

The first pass hashes every text to a bit position and keeps the positions that two or
more rows hit: a filter of possibly repeated texts, stored as 64-bit words. The second
pass tests every row against it. Only rows that pass the test are shuffled to find their
group; all others cannot have a copy and go straight through. A false hit costs a little
shuffling, never a wrong result.

Texts are equal when identical after each run of white space counts as one space; a null
text counts as empty. Of equal texts the row with the smallest ``doc_id`` stays (a null id
counts as largest); of rows that repeat that id and text, one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tavla.llm import bloom
from tavla.session import fresh_location


def normalised(text: Column | str) -> Column:
    """The text with every run of white space as one space; null becomes empty."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    # Single spaces, by far most runs, need no replacing.
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++", " ")


def text_digest(text: Column | str) -> Column:
    """SHA-256 of the normalised text in UTF-8, as lowercase hex."""
    return F.sha2(normalised(text).cast("binary"), 256)


def repeated_filter(digests: DataFrame) -> DataFrame:
    """The filter of all positions that two or more rows of ``digest`` hit."""
    return bloom.filter_words(digests.groupBy(bloom.position("digest").alias("position")).count().filter("count > 1"))


def _by_id(doc_id: str) -> Column:
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with the columns of ``docs`` unchanged."""
    rows = docs.select(F.struct("*").alias("row"), text_digest(docs["text"]).alias("digest"))
    marked = bloom.with_mark(rows, repeated_filter(rows.select("digest")), bloom.position("digest"))
    single = marked.filter("not maybe").select("row.*")
    first = marked.filter("maybe").groupBy("digest").agg(F.min_by("row", _by_id("row.doc_id")).alias("row"))
    return single.unionByName(first.select("row.*"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: which row of its group of equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are read once; what
    follows works on their digests, stored in the shared folder.
    """
    spark = docs.sparkSession
    stored = fresh_location(spark, "digests")
    docs.select("doc_id", F.unhex(text_digest("text")).alias("digest"), F.monotonically_increasing_id().alias("row_no")).write.parquet(stored)
    digests = spark.read.parquet(stored)
    marked = bloom.with_mark(digests, repeated_filter(digests), bloom.position("digest"))
    groups_at = fresh_location(spark, "copy-groups")
    (
        marked.filter("maybe")
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.min(F.struct(_by_id("doc_id").alias("by"), "row_no")).alias("first"))
        .filter("group_size > 1")
        .select("digest", "group_size", F.col("first.by.id").alias("keep_id"), F.col("first.row_no").alias("keep_row"))
        .write.parquet(groups_at)
    )
    groups = spark.read.parquet(groups_at)
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    alone = marked.filter("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    grouped = marked.filter("maybe").join(groups, "digest", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col("row_no"), F.lit(True)).alias("kept"),
        sha,
    )
    return alone.unionByName(grouped)


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
