"""The travel network rebuilt from the boards: journey runs, segments and site graphs.

A stop event is the latest completed snapshot of a (site, journey) pair that has a
scheduled time. Ordering a journey's stop events by scheduled time (then site id) gives
its run across the polled sites; each consecutive pair is a segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavla.functions.timing import delay_seconds, whole_seconds_between
from tavla.operators.graph import connected_components, pagerank, shortest_hops
from tavla.operators.snapshots import completed_rows, journey_segments as segments_of, stop_events
from tavla.session import configure, read_table, storage_root


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    rows = read_table(spark, data_dir, "departure_rows")
    runs = read_table(spark, data_dir, "load_runs")
    return segments_of(stop_events(rows, runs))


def _site_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    storage_root(spark)
    return _segments(spark, data_dir).select(
        F.col("from_site_id").alias("src"), F.col("to_site_id").alias("dst")
    ).distinct()


def journey_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive polled stops of every journey with scheduled times and run time."""
    seg = _segments(spark, data_dir)
    return seg.select(
        F.col("journey__id").alias("journey_id"),
        "seq",
        "from_site_id",
        "to_site_id",
        "departs",
        "arrives",
        whole_seconds_between(F.col("arrives"), F.col("departs")).alias("run_seconds"),
        "line_id",
    )


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a journey's delay changes from one polled stop to the next."""
    seg = _segments(spark, data_dir)
    from_delay = delay_seconds(F.col("from_expected"), F.col("departs"))
    to_delay = delay_seconds(F.col("to_expected"), F.col("arrives"))
    return seg.select(
        F.col("journey__id").alias("journey_id"),
        "seq",
        "from_site_id",
        "to_site_id",
        from_delay.alias("from_delay_seconds"),
        to_delay.alias("to_delay_seconds"),
        (to_delay - from_delay).alias("delay_change_seconds"),
    )


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled run time between each directed pair of consecutive polled sites.

    The lower median is ``percentile_disc(0.5)``, whose buffer counts each distinct run
    time once, so a busy corridor needs memory for its distinct values only.
    """
    seg = _segments(spark, data_dir).withColumn(
        "run_seconds", whole_seconds_between(F.col("arrives"), F.col("departs"))
    )
    return seg.groupBy("from_site_id", "to_site_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.countDistinct("line_id").alias("lines"),
        F.min("run_seconds").alias("min_run_seconds"),
        F.max("run_seconds").alias("max_run_seconds"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY run_seconds)")
        .cast("bigint")
        .alias("median_run_seconds"),
    )


def site_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected parts of the network, sites linked when a journey runs directly between them."""
    labels = connected_components(_site_edges(spark, data_dir))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("site_id"), F.col("component").alias("component_id"), "component_size"
    )


def busiest_site(rows: DataFrame, runs: DataFrame) -> int | None:
    """The site with most completed rows, ties to the smaller id; None without rows."""
    top = (
        completed_rows(rows, runs)
        .groupBy("_site_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("_site_id"))
        .first()
    )
    return None if top is None else top["_site_id"]


def site_hops(spark: SparkSession, data_dir: str, origin: int | None = None) -> DataFrame:
    """Fewest journey segments from an origin site to every site reachable from it."""
    configure(spark)
    if origin is None:
        origin = busiest_site(
            read_table(spark, data_dir, "departure_rows"), read_table(spark, data_dir, "load_runs")
        )
    if origin is None:
        return spark.createDataFrame([], "site_id bigint, hops int")
    hops = shortest_hops(_site_edges(spark, data_dir), origin)
    return hops.select(F.col("node").alias("site_id"), "hops")


def site_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of sites over the directed links journeys make between them (damping 0.85)."""
    ranks = pagerank(_site_edges(spark, data_dir))
    return ranks.select(F.col("node").alias("site_id"), "rank")


# Reference SQL (DuckDB) for the segment jobs.
SEGMENTS_CTE = """
stops AS (
  SELECT * FROM (SELECT DISTINCT r.* FROM departure_rows r
                 WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
                   AND r.journey__id IS NOT NULL AND r.scheduled IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at DESC, _row_id DESC) = 1
),
seq AS (
  SELECT journey__id, _site_id, scheduled, expected, line__id,
         row_number() OVER (PARTITION BY journey__id ORDER BY scheduled, _site_id) AS k
  FROM stops
),
segments AS (
  SELECT a.journey__id AS journey_id, CAST(a.k AS INTEGER) AS seq, a._site_id AS from_site_id,
         b._site_id AS to_site_id, a.scheduled AS departs, b.scheduled AS arrives,
         a.expected AS from_expected, b.expected AS to_expected, a.line__id AS line_id
  FROM seq a JOIN seq b ON a.journey__id = b.journey__id AND b.k = a.k + 1
)
"""

JOURNEY_SEGMENTS_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT journey_id, seq, from_site_id, to_site_id, departs, arrives,
       floor(epoch(arrives) - epoch(departs))::BIGINT AS run_seconds, line_id
FROM segments
"""

DELAY_PROPAGATION_SQL = f"""
WITH {SEGMENTS_CTE}
SELECT journey_id, seq, from_site_id, to_site_id,
       floor(epoch(from_expected) - epoch(departs))::BIGINT AS from_delay_seconds,
       floor(epoch(to_expected) - epoch(arrives))::BIGINT AS to_delay_seconds,
       floor(epoch(to_expected) - epoch(arrives))::BIGINT - floor(epoch(from_expected) - epoch(departs))::BIGINT
         AS delay_change_seconds
FROM segments
"""

SEGMENT_RUN_TIMES_SQL = f"""
WITH {SEGMENTS_CTE},
runs AS (SELECT *, floor(epoch(arrives) - epoch(departs))::BIGINT AS r FROM segments)
SELECT from_site_id, to_site_id, count(*) AS segments, count(DISTINCT line_id) AS lines,
       min(r) AS min_run_seconds, max(r) AS max_run_seconds,
       quantile_disc(r, 0.5) AS median_run_seconds
FROM runs GROUP BY 1, 2
"""

SITE_HOPS_SQL = f"""
WITH RECURSIVE {SEGMENTS_CTE},
edges AS (SELECT DISTINCT from_site_id AS src, to_site_id AS dst FROM segments),
origin AS (
  SELECT _site_id AS site_id FROM (SELECT DISTINCT r.* FROM departure_rows r
    WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed'))
  GROUP BY 1 ORDER BY count(*) DESC, _site_id LIMIT 1
),
walk(site_id, hops) AS (
  SELECT site_id, 0 FROM origin
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.site_id WHERE w.hops < 1000
)
SELECT site_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY site_id
"""
