"""Disruption reports over the deviation child table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavla.functions.text import squash
from tavla.functions.timing import seconds_between
from tavla.operators.snapshots import PAIR, completed_rows, latest_of, of_completed_loads
from tavla.session import configure, read_table


def _deviations_with_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deviation rows whose parent is a completed raw row, with parent columns.

    Parents are unique after dropping copies, so the join keeps one row per deviation.
    Both sides are shuffled on the row id, which is a uniform hash: no key is hot.
    """
    configure(spark)
    rows = read_table(spark, data_dir, "departure_rows")
    runs = read_table(spark, data_dir, "load_runs")
    children = read_table(spark, data_dir, "departure_deviations").dropDuplicates(["_row_id"])
    parents = completed_rows(rows, runs).select(
        F.col("_row_id").alias("_parent_id"),
        F.col("line__id").alias("line_id"),
        "journey__id",
        "_site_id",
        F.col("_ingested_at").alias("seen_at"),
    )
    return children.join(parents, "_parent_id", "inner")


def deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, importance level and consequence: notices, journeys and sites affected."""
    linked = _deviations_with_parents(spark, data_dir)
    return linked.groupBy("line_id", "level", "consequence").agg(
        F.count(F.lit(1)).alias("notices"),
        F.countDistinct("journey__id").alias("journeys"),
        F.countDistinct("_site_id").alias("sites"),
    )


def top_deviation_messages(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The messages that reached most journeys, compared after white-space and NFC clean-up.

    Rows are first reduced to distinct (raw message, journey) pairs with their notice
    counts, so the Python clean-up runs once per distinct pair rather than per row.
    """
    linked = _deviations_with_parents(spark, data_dir).filter(F.col("message").isNotNull())
    pairs = linked.groupBy("message", "journey__id").agg(F.count(F.lit(1)).alias("_notices"))
    raw_messages = pairs.select("message").distinct()
    cleaned = raw_messages.select("message", squash("message").alias("_clean"))
    normal = pairs.join(cleaned, "message", "inner").filter(
        F.col("_clean").isNotNull() & (F.length("_clean") > 0)
    )
    per_journey = normal.groupBy("_clean", "journey__id").agg(F.sum("_notices").alias("_notices"))
    per_message = per_journey.groupBy(F.col("_clean").alias("message")).agg(
        F.count("journey__id").alias("journeys"),
        F.sum("_notices").cast("bigint").alias("notices"),
    )
    order = Window.orderBy(F.col("journeys").desc(), F.col("notices").desc(), F.col("message"))
    return (
        per_message.orderBy(F.col("journeys").desc(), F.col("notices").desc(), F.col("message"))
        .limit(top)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "message", "journeys", "notices")
    )


EPISODE_GAP_HOURS = 2


def disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each disruption message began and ended on a line, and what it touched.

    Sightings of a message on a line at most two hours apart belong to one episode. All
    sightings within one two-hour slot do, so only slots are put in order, not sightings,
    and a message that is shown all the time is no large group.
    """
    linked = _deviations_with_parents(spark, data_dir).filter("line_id IS NOT NULL AND message IS NOT NULL")
    slot = F.floor(F.unix_micros("seen_at") / (EPISODE_GAP_HOURS * 3_600_000_000))
    touched = (
        linked.withColumn("message", squash("message"))
        .filter("message != ''")
        .groupBy("line_id", "message", slot.alias("slot"), "journey__id", "_site_id")
        .agg(
            F.min("seen_at").alias("first"),
            F.max("seen_at").alias("last"),
            F.count("*").alias("sightings"),
            F.max("level").alias("level"),
        )
    )
    in_order = Window.partitionBy("line_id", "message").orderBy("slot")
    slots = touched.groupBy("line_id", "message", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(in_order)
    begins = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {EPISODE_GAP_HOURS} HOURS"))
    episodes = slots.withColumn("begins", F.when(begins, F.col("first"))).select(
        "line_id", "message", "slot", F.last("begins", ignorenulls=True).over(in_order).alias("started_at")
    )
    return touched.join(episodes, ["line_id", "message", "slot"]).groupBy("line_id", "message", "started_at").agg(
        F.max("last").alias("ended_at"),
        F.sum("sightings").alias("sightings"),
        F.countDistinct("journey__id").alias("journeys"),
        F.countDistinct("_site_id").alias("sites"),
        F.max("level").alias("max_level"),
    )


def disruption_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, how late departures with a disruption notice run beside comparable ones without.

    Comparable are undisrupted departures of the same line in the same hour of the day. A
    notice on any snapshot of a departure makes it disrupted.
    """
    configure(spark)
    rows = of_completed_loads(read_table(spark, data_dir, "departure_rows"), read_table(spark, data_dir, "load_runs"))
    noticed = read_table(spark, data_dir, "departure_deviations").select(F.col("_parent_id").alias("_row_id"))
    disrupted = rows.join(noticed, "_row_id", "left_semi").select(*PAIR).distinct().withColumn("disrupted", F.lit(True))
    departures = (
        latest_of(rows, ["line__id", "scheduled", "expected"])
        .filter("line__id IS NOT NULL AND scheduled IS NOT NULL AND expected IS NOT NULL")
        .join(disrupted, PAIR, "left")
        .groupBy(F.col("line__id").alias("line_id"), F.hour("scheduled").alias("hour"))
    )
    delay = seconds_between(F.col("expected"), F.col("scheduled"))
    # Sums per line and hour hold all that the means need.
    hours = departures.agg(
        F.count("disrupted").alias("disrupted"),
        F.sum(F.when(F.col("disrupted"), delay)).alias("late"),
        F.avg(F.when(F.col("disrupted").isNull(), delay)).alias("usual"),
    ).filter("disrupted > 0 AND usual IS NOT NULL")
    return hours.groupBy("line_id").agg(
        F.sum("disrupted").alias("disrupted"),
        (F.sum("late") / F.sum("disrupted")).alias("mean_delay_seconds"),
        (F.sum(F.col("usual") * F.col("disrupted")) / F.sum("disrupted")).alias("usual_delay_seconds"),
    )


# Reference SQL (DuckDB) for the reports above.
DEVIATIONS_WITH_PARENTS_CTE = """
completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
),
devs AS (SELECT DISTINCT * FROM departure_deviations),
linked AS (
  SELECT d.*, c.line__id AS line_id, c.journey__id, c._site_id, c._ingested_at AS seen_at
  FROM devs d JOIN completed c ON c._row_id = d._parent_id
)
"""

DEVIATION_SUMMARY_SQL = f"""
WITH {DEVIATIONS_WITH_PARENTS_CTE}
SELECT line_id, level, consequence, count(*) AS notices, count(DISTINCT journey__id) AS journeys,
       count(DISTINCT _site_id) AS sites
FROM linked GROUP BY 1, 2, 3
"""

TOP_DEVIATION_MESSAGES_SQL = f"""
WITH {DEVIATIONS_WITH_PARENTS_CTE},
clean AS (
  SELECT trim(regexp_replace(nfc_normalize(message), '\\s+', ' ', 'g')) AS message, journey__id
  FROM linked WHERE message IS NOT NULL
),
per AS (
  SELECT message, count(DISTINCT journey__id) AS journeys, count(*) AS notices
  FROM clean WHERE message <> '' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY journeys DESC, notices DESC, message) AS INTEGER) AS rank,
       message, journeys, notices
FROM per ORDER BY rank LIMIT 20
"""

DISRUPTION_EPISODES_SQL = f"""
WITH {DEVIATIONS_WITH_PARENTS_CTE},
clean AS (
  SELECT * REPLACE (trim(regexp_replace(nfc_normalize(message), '\\s+', ' ', 'g')) AS message)
  FROM linked WHERE message IS NOT NULL AND line_id IS NOT NULL
),
gaps AS (
  SELECT *, CASE WHEN seen_at - lag(seen_at) OVER w <= INTERVAL 2 HOUR THEN 0 ELSE 1 END AS begins
  FROM clean WHERE message <> '' WINDOW w AS (PARTITION BY line_id, message ORDER BY seen_at, _row_id)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY line_id, message ORDER BY seen_at, _row_id) AS episode FROM gaps
)
SELECT line_id, message, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS sightings,
       count(DISTINCT journey__id) AS journeys, count(DISTINCT _site_id) AS sites, max(level) AS max_level
FROM numbered GROUP BY line_id, message, episode
"""

DISRUPTION_DELAYS_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed') AND r.journey__id IS NOT NULL
),
latest AS (
  SELECT * FROM completed
  QUALIFY row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at DESC, _row_id DESC) = 1
),
noticed AS (
  SELECT DISTINCT _site_id, journey__id FROM completed WHERE _row_id IN (SELECT _parent_id FROM departure_deviations)
),
departures AS (
  SELECT l.line__id AS line_id, date_part('hour', l.scheduled) AS hour, n.journey__id IS NOT NULL AS disrupted,
         (epoch_us(l.expected) - epoch_us(l.scheduled)) / 1000000.0 AS delay
  FROM latest l LEFT JOIN noticed n USING (_site_id, journey__id)
  WHERE l.line__id IS NOT NULL AND l.scheduled IS NOT NULL AND l.expected IS NOT NULL
),
usual AS (SELECT line_id, hour, avg(delay) AS usual FROM departures WHERE NOT disrupted GROUP BY 1, 2)
SELECT line_id, count(*) AS disrupted, avg(delay) AS mean_delay_seconds, avg(usual) AS usual_delay_seconds
FROM departures JOIN usual USING (line_id, hour) WHERE disrupted GROUP BY line_id
"""
