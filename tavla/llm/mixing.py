"""Mix documents of many sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled onto a line of words and cut into blocks of equal
length. The mix is a sequence of slots: the multiples of the golden ratio, modulo one,
fall evenly over the sources' cumulative shares, so any stretch of the mix is close to
the target weights. The n-th slot of a source takes its n-th block, starting over after
the last one. A document is taken as often as the blocks that cover it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tavla.session import fresh_location

WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3

# A source has blocks of this many words, but at least LEAST_BLOCKS of them.
BLOCK_WORDS = 16_384
LEAST_BLOCKS = 256

_GOLDEN = (math.sqrt(5) - 1) / 2
_CELLS = 1024
_SLOT_RUN = 1 << 14


def word_count(text: Column | str) -> Column:
    """Number of words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The target words of each source: ``source_key, source_size, target, blocks, low, high``.

    Sources in order, null last, weigh ``weights``, repeating, and share the words of all
    documents. A target stops at ``most_repeats`` times its source's size, and the excess
    goes to the others by weight. All others then get the same words per weight; taking
    the sources as stopped one by one, soonest first, this level is highest at the right
    number of them. ``low`` and ``high`` bound the source's share of the slots.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    sources = (
        sizes.groupBy("source", "source_key")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1).cast("int")))
        .withColumn("most", (F.col("source_size") * most_repeats).cast("double"))
    )
    by_stop = Window.orderBy(F.col("most") / F.col("weight"), F.col("source_key"))
    before, every = by_stop.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = sources.withColumn(
        "level",
        (F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    ).withColumn("level", F.max("level").over(every))
    shares = (
        levels.withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))))
        .withColumn("blocks", F.greatest(F.lit(1), F.least("source_size", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS)))).cast("long"))
        .withColumn("slots", F.when(F.col("source_size") > 0, F.col("target") * F.col("blocks") / F.col("source_size")).otherwise(0.0))
    )
    in_order = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, 0)
    return (
        shares.withColumn("high", F.sum("slots").over(in_order))
        .withColumn("low", F.col("high") - F.col("slots"))
        .select("source_key", "source_size", "target", "blocks", "low", "high")
    )


def schedule(targets: DataFrame) -> DataFrame:
    """The mix as ``slot, source_key, rank, block``: which block of which source comes when."""
    spark = targets.sparkSession
    total = targets.agg(F.max("high")).first()[0] or 0.0
    slots = spark.range(round(total)).select(
        F.col("id").alias("slot"), (F.pmod((F.col("id") + 0.5) * F.lit(_GOLDEN), F.lit(1.0)) * F.lit(total)).alias("point")
    )
    # Sources are looked up by the cells that their shares touch, so no slot meets them all.
    cell = lambda at: F.floor(F.col(at) * F.lit(_CELLS / total if total else 0.0))
    shares = targets.filter("high > low").withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    owned = (
        slots.withColumn("cell", cell("point"))
        .join(shares, "cell")
        .filter("point >= low and point < high")
        .select("slot", "source_key", "blocks", F.floor(F.col("slot") / _SLOT_RUN).alias("run"))
    )
    # Rank within runs of slots first, then shift by what earlier runs hold.
    runs = owned.groupBy("source_key", "run").count().withColumn(
        "earlier", F.coalesce(F.sum("count").over(Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    rank = F.row_number().over(Window.partitionBy("source_key", "run").orderBy("slot")) - 1 + F.col("earlier")
    return owned.join(runs.drop("count"), ["source_key", "run"]).withColumn("rank", rank).select(
        "slot", "source_key", "rank", F.pmod("rank", "blocks").alias("block")
    )


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns one row per row of ``docs``: ``row_no, doc_id, size, source_size, target, taken``.
    No document is taken more than ``most_repeats`` times; empty ones are not taken. The
    order of the shuffle comes from the ids, so reruns agree.
    """
    spark = docs.sparkSession
    stored = fresh_location(spark, "word-counts")
    docs.select(
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("~")).alias("source_key"),
        word_count("text").alias("size"),
        F.xxhash64(F.lit("mix"), "doc_id").alias("place"),
        F.monotonically_increasing_id().alias("row_no"),
    ).write.parquet(stored)
    sizes = spark.read.parquet(stored)
    targets_at = fresh_location(spark, "targets")
    source_targets(sizes, weights, most_repeats).write.parquet(targets_at)
    targets = spark.read.parquet(targets_at)
    uses = schedule(targets).groupBy("source_key", "block").agg(F.least(F.count("*"), F.lit(most_repeats)).alias("uses"))

    # Positions on each source's line: sums over 4,096 stretches of the shuffle, then within each.
    placed = sizes.withColumn("stretch", F.shiftrightunsigned("place", 52))
    earlier = Window.partitionBy("source_key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = placed.groupBy("source_key", "stretch").agg(F.sum("size").alias("words")).select(
        "source_key", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("stretch_start")
    )
    within = Window.partitionBy("source_key", "stretch").orderBy("place", "doc_id", "size", "row_no").rowsBetween(Window.unboundedPreceding, 0)
    lines = (
        placed.withColumn("end", F.sum("size").over(within))
        .join(stretches, ["source_key", "stretch"])
        .join(targets.select("source_key", "source_size", "target", "blocks"), "source_key")
        .withColumn("end", F.col("end") + F.col("stretch_start"))
        .withColumn("start", F.col("end") - F.col("size"))
        .select("row_no", "doc_id", "source_key", "size", "source_size", "target", "blocks", "start", "end")
    )
    # Block b covers the words from b * source_size / blocks on, rounded down.
    edge = lambda block: F.expr(f"cast(({block}) as decimal(38,0)) * source_size div blocks")
    first_block = F.expr("(cast(start + 1 as decimal(38,0)) * blocks - 1) div source_size")
    last_block = F.expr("(cast(end as decimal(38,0)) * blocks - 1) div source_size")
    parts = (
        lines.filter("size > 0")
        .select("row_no", "source_key", "source_size", "blocks", "start", "end", F.explode(F.sequence(first_block, last_block)).alias("block"))
        .withColumn("words", F.least("end", edge("block + 1")) - F.greatest("start", edge("block")))
        .join(uses, ["source_key", "block"])
        .groupBy("row_no")
        .agg(F.sum(F.col("words") * F.col("uses")).cast("long").alias("taken"))
    )
    return lines.join(parts, "row_no", "left").select(
        "row_no", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The documents of the mix: each as many times as the schedule takes it, rounded to whole ones."""
    times = (
        mix(docs, weights, most_repeats)
        .filter("size > 0")
        .groupBy("doc_id")
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
        .filter("times > 0")
    )
    rows = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"))
    joined = rows.join(times, rows["id"].eqNullSafe(times["doc_id"]))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark, data_dir: str) -> DataFrame:
    """Mix all documents by the default weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
