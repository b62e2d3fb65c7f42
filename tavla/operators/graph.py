"""Iterative graph algorithms on edge DataFrames ``(src, dst)`` of ``bigint`` node ids.

Each round is a join and an aggregation; the lineage is cut with ``checkpoint()`` (to
the session's checkpoint folder) every few rounds so plans stay small and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHECKPOINT_EVERY = 4


def _cut(df: DataFrame, round_no: int) -> DataFrame:
    return df.checkpoint(eager=True) if round_no % CHECKPOINT_EVERY == 0 else df


def _same_edges(a: DataFrame, b: DataFrame) -> bool:
    """True when two distinct edge sets are equal: no edge occurs in only one of them."""
    both = a.select("u", "v").unionByName(b.select("u", "v"))
    return both.groupBy("u", "v").count().filter(F.col("count") != 2).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its undirected component.

    Alternates the large-star and small-star operations of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014), which converge in O(log^2 n) rounds
    with no node's neighbour list ever collected in one place: each step only needs
    the minimum over a node's neighbours, an aggregate with map-side combining.
    Returns ``(node, component)``.
    """
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)
    e = (
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .filter(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    e = e.checkpoint(eager=True)
    for round_no in count(1):
        # Large star: every neighbour larger than u points at the minimum of u's closed neighbourhood.
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.filter(F.col("v") > F.col("u"))
            .join(low, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        # Small star: u and its smaller neighbours all point at the minimum of that set.
        oriented = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        low2 = oriented.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            oriented.join(low2, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(low2.select("u", F.col("m").alias("v")))
            .filter(F.col("u") != F.col("v"))
            .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
            .distinct()
        ).checkpoint(eager=True)
        done = _same_edges(small, e)
        e = small
        if done:
            break
    labels = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def shortest_hops(edges: DataFrame, origin: int) -> DataFrame:
    """Fewest directed edges from ``origin`` to every reachable node (breadth-first).

    Each round expands the current frontier by one edge and drops nodes already
    reached. Returns ``(node, hops)`` with the origin at 0.
    """
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    spark = edges.sparkSession
    reached = spark.createDataFrame([(origin, 0)], "node bigint, hops int")
    frontier = reached
    for round_no in count(1):
        step = (
            frontier.join(e, frontier["node"] == e["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(reached, "node", "left_anti")
            .withColumn("hops", F.lit(round_no).cast("int"))
        ).checkpoint(eager=True)
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        reached = _cut(reached, round_no)
        frontier = step
    return reached


def earliest_times(links: DataFrame, start: DataFrame) -> DataFrame:
    """The earliest time ``at`` which each node can be reached over timed links.

    A link ``(src, dst, departs, arrives)`` can be taken by whoever is at ``src`` when it
    departs. ``start`` holds the first node with its time; further columns of it are passed
    on to every node reached. Each round follows the links out of the nodes that were
    reached sooner than before, and only those that the earlier time opens up.
    """
    extra = [c for c in start.columns if c not in ("node", "at")]
    best = start.select("node", "at", *extra)
    news = best.withColumn("before", F.lit(None).cast("timestamp"))
    while not news.isEmpty():
        opened = (F.col("departs") >= F.col("at")) & (F.col("before").isNull() | (F.col("departs") < F.col("before")))
        offers = (
            links.join(news, (F.col("src") == F.col("node")) & opened)
            .groupBy(F.col("dst").alias("node"), *extra).agg(F.min("arrives").alias("offer"))
        )
        merged = best.join(offers, ["node", *extra], "full_outer").select(
            "node", F.least("at", "offer").alias("at"), F.col("at").alias("before"), *extra
        ).checkpoint()
        best = merged.drop("before")
        news = merged.filter("before IS NULL OR at < before")
    return best


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-8, rounds_per_check: int = 10) -> DataFrame:
    """PageRank over distinct directed edges, dangling mass spread uniformly.

    With uniform teleport and uniform dangling redistribution the PageRank vector is
    ``x / sum(x)`` where ``x = 1 + d * M x`` and ``M`` moves ``x[u] / outdeg(u)`` along
    each edge of a node with out-edges. Iterating ``x`` needs no global sum per round;
    the single normalisation happens at the end. A round is one join with the edge list
    and one map-side combined sum, so a hub costs no more than its own edges. Every node
    carries a zero-weight self edge so each round yields every node.

    Rounds are chained ``rounds_per_check`` at a time, then the lineage is cut and the
    largest relative change decides whether to go on. Returns ``(node, rank)``.
    """
    e = edges.select("src", "dst").distinct().checkpoint(eager=True)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = e.join(out_deg, "src").select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
    nodes = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
    nodes = nodes.checkpoint(eager=True)
    loops = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("w"))
    flow = weighted.unionByName(loops).checkpoint(eager=True)
    x = nodes.select("node", F.lit(1.0).alias("x"))
    change = 1.0
    while change is not None and change >= tolerance:
        prev = x
        for _ in range(rounds_per_check):
            moved = flow.join(x, flow["src"] == x["node"]).groupBy(F.col("dst").alias("node"))
            x = moved.agg((F.lit(1.0) + F.sum(F.col("x") * F.col("w"))).alias("x"))
        x = x.checkpoint(eager=True)
        change = (
            x.join(prev.withColumnRenamed("x", "prev"), "node")
            .agg(F.max(F.abs(F.col("x") - F.col("prev")) / F.col("x")).alias("c"))
            .first()["c"]
        )
    total = x.agg(F.sum("x").alias("t")).first()["t"]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
