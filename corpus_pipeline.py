"""Turn a raw document collection into a tokenised training corpus, stage by stage.

Each stage is ``stage(spark, docs, data_dir) -> DataFrame``. A stage gets all that the one
before it kept, reread from storage; all but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tavla.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tavla.session import fresh_location

# Documents that share this much of their shingles count as near-duplicates.
SIMILAR_PERCENT = 80

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_copies(docs, SIMILAR_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add ``tokens``, the byte-level BPE ids of each text."""
    # A batch holds all ids of its texts at once; smaller ones keep Python workers small.
    spark.conf.set(BATCH_SETTING, 1000)
    return docs.withColumn("tokens", bpe.encode("text", bpe.read_ranks()))


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_of_similar),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, storing what each one returns."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    batch_size = spark.conf.get(BATCH_SETTING)
    try:
        for name, stage in STAGES:
            stored = fresh_location(spark, f"corpus-{name}")
            stage(spark, docs, data_dir).write.parquet(stored)
            docs = spark.read.parquet(stored)
    finally:
        spark.conf.set(BATCH_SETTING, batch_size)
    return docs
