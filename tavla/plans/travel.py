"""What travellers meet: connections between lines, and how soon they get anywhere."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavla.functions.timing import whole_seconds_between
from tavla.operators.graph import earliest_times
from tavla.operators.snapshots import is_cancelled, journey_segments, latest_snapshots, stop_events
from tavla.session import configure, read_table, storage_root

MIN_CHANGE_MINUTES = 3
MAX_CHANGE_MINUTES = 20


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and pair of lines, planned connections and those that delays or cancellations broke.

    Stops meet within time slots as long as the longest change, so a busy site's stops
    spread over its slots and each one meets only stops planned shortly after it.
    """
    configure(spark)
    stops = latest_snapshots(
        read_table(spark, data_dir, "departure_rows"),
        read_table(spark, data_dir, "load_runs"),
        columns=["line__id", "direction_code", "scheduled", "expected", "state"],
    ).filter("line__id IS NOT NULL AND direction_code IS NOT NULL AND scheduled IS NOT NULL")
    stops = stops.select(
        F.col("_site_id").alias("site_id"),
        "journey__id",
        "line__id",
        "direction_code",
        "scheduled",
        F.coalesce("expected", "scheduled").alias("leaves"),
        is_cancelled().alias("cancelled"),
        F.floor(F.unix_seconds("scheduled") / (MAX_CHANGE_MINUTES * 60)).alias("slot"),
    )
    arriving = stops.filter(~F.col("cancelled")).withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1)))
    # Of stops of one line and direction planned for the same time, only the first can be a connection.
    onward = stops.groupBy("site_id", "slot", "line__id", "direction_code", "scheduled").agg(
        F.min(F.struct("journey__id", "leaves", "cancelled")).alias("stop")
    )
    a, b = arriving.alias("a"), onward.alias("b")
    wait = F.col("b.scheduled") - F.col("a.scheduled")
    met = a.join(
        b,
        (F.col("a.site_id") == F.col("b.site_id"))
        & (F.col("a.slot") == F.col("b.slot"))
        & (F.col("a.line__id") != F.col("b.line__id"))
        & wait.between(F.expr(f"INTERVAL {MIN_CHANGE_MINUTES} MINUTES"), F.expr(f"INTERVAL {MAX_CHANGE_MINUTES} MINUTES")),
    )
    late = F.col("b.stop.leaves") < F.col("a.leaves") + F.expr(f"INTERVAL {MIN_CHANGE_MINUTES} MINUTES")
    planned = met.groupBy(
        F.col("a.site_id").alias("site_id"),
        F.col("a.journey__id").alias("journey"),
        F.col("a.line__id").alias("from_line_id"),
        F.col("b.line__id").alias("to_line_id"),
        F.col("b.direction_code").alias("to_direction"),
    ).agg(F.min_by(F.col("b.stop.cancelled") | late, F.col("b.scheduled")).alias("missed"))
    return (
        planned.groupBy("site_id", "from_line_id", "to_line_id", "to_direction")
        .agg(F.count("*").alias("connections"), F.count_if("missed").alias("missed"))
        .withColumn("missed_share", F.col("missed") / F.col("connections"))
    )


def earliest_arrivals(
    spark: SparkSession, data_dir: str, origin: int | None = None, start: datetime.datetime | None = None
) -> DataFrame:
    """How soon a traveller who leaves ``origin`` at ``start`` can be at every other site.

    By default the traveller starts at the site that most segments depart from, with its
    first departure. Changing journeys takes no time.
    """
    configure(spark)
    storage_root(spark)
    segments = journey_segments(
        stop_events(read_table(spark, data_dir, "departure_rows"), read_table(spark, data_dir, "load_runs"))
    )
    links = (
        segments.groupBy(F.col("from_site_id").alias("src"), F.col("to_site_id").alias("dst"), "departs")
        .agg(F.min("arrives").alias("arrives"), F.count("*").alias("segments"))
        .checkpoint()
    )
    origins = links if origin is None else links.filter(F.col("src") == origin)
    first = (
        origins.groupBy("src").agg(F.sum("segments").alias("n"), F.min("departs").alias("at"))
        .orderBy(F.desc("n"), "src").limit(1)
        .select(F.col("src").alias("node"), (F.col("at") if start is None else F.lit(start)).alias("at"))
        .withColumn("start", F.col("at"))
        .checkpoint()
    )
    return earliest_times(links.drop("segments"), first).select(
        F.col("node").alias("site_id"),
        F.col("at").alias("arrives_at"),
        whole_seconds_between(F.col("at"), F.col("start")).alias("travel_seconds"),
    )


# Reference SQL (DuckDB) for the connections.
MISSED_CONNECTIONS_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed') AND r.journey__id IS NOT NULL
),
latest AS (
  SELECT * FROM completed
  QUALIFY row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at DESC, _row_id DESC) = 1
),
stops AS (
  SELECT *, coalesce(expected, scheduled) AS leaves, coalesce(state = 'CANCELLED', false) AS cancelled FROM latest
  WHERE line__id IS NOT NULL AND direction_code IS NOT NULL AND scheduled IS NOT NULL
),
planned AS (
  SELECT a._site_id AS site_id, a.line__id AS from_line_id, b.line__id AS to_line_id, b.direction_code AS to_direction,
         b.cancelled OR b.leaves < a.leaves + INTERVAL 3 MINUTE AS missed
  FROM stops a JOIN stops b ON a._site_id = b._site_id AND a.line__id <> b.line__id AND NOT a.cancelled
    AND b.scheduled BETWEEN a.scheduled + INTERVAL 3 MINUTE AND a.scheduled + INTERVAL 20 MINUTE
  QUALIFY row_number() OVER (PARTITION BY a._site_id, a.journey__id, b.line__id, b.direction_code
                             ORDER BY b.scheduled, b.journey__id) = 1
)
SELECT site_id, from_line_id, to_line_id, to_direction, count(*) AS connections,
       count(*) FILTER (WHERE missed) AS missed, count(*) FILTER (WHERE missed) / count(*) AS missed_share
FROM planned GROUP BY 1, 2, 3, 4
"""
