"""Upkeep reports on the staging tables: failed loads, orphans, copies, drift, throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tavla.functions.timing import seconds_between
from tavla.operators.snapshots import COMPLETED
from tavla.session import configure, read_table


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, data_dir, name) for name in names]


def failed_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged loads without a completed log entry: failed ones and never-logged ones."""
    rows, children, runs = _read(spark, data_dir, "departure_rows", "departure_deviations", "load_runs")
    per_load = rows.groupBy("_load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )
    logged = runs.select(F.col("load_id").alias("_load_id"), F.col("status").alias("_status"))
    child_counts = children.groupBy("_load_id").agg(F.count(F.lit(1)).alias("child_rows"))
    flagged = per_load.join(logged, "_load_id", "left").filter(
        F.col("_status").isNull() | (F.col("_status") != COMPLETED)
    )
    return flagged.join(child_counts, "_load_id", "left").select(
        "_load_id",
        F.when(F.col("_status").isNull(), "unlogged").otherwise("failed").alias("reason"),
        "rows",
        F.coalesce("child_rows", F.lit(0)).cast("bigint").alias("child_rows"),
        "first_ingested_at",
        "last_ingested_at",
    )


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation rows whose parent row is not in the staging table, with their copy count."""
    rows, children = _read(spark, data_dir, "departure_rows", "departure_deviations")
    parents = rows.select(F.col("_row_id").alias("_parent_id"))
    orphans = children.join(parents, "_parent_id", "left_anti")
    return orphans.groupBy("_row_id").agg(
        F.first("_parent_id").alias("_parent_id"),
        F.first("_load_id").alias("_load_id"),
        F.first("_idx").alias("_idx"),
        F.count(F.lit(1)).alias("copies"),
    )


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and load with stored copies: rows, distinct rows and extra copies."""
    rows, children = _read(spark, data_dir, "departure_rows", "departure_deviations")

    def report(table: DataFrame, name: str) -> DataFrame:
        per_id = table.groupBy("_load_id", "_row_id").agg(F.count(F.lit(1)).alias("_n"))
        return (
            per_id.groupBy("_load_id")
            .agg(
                F.sum("_n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.max("_n").alias("_most"),
            )
            .filter(F.col("_most") > 1)
            .select(
                F.lit(name).alias("table_name"),
                "_load_id",
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
            )
        )

    return report(rows, "departure_rows").unionByName(report(children, "departure_deviations"))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each staged load's rows and ingestion span beside its log status and plan."""
    rows, runs = _read(spark, data_dir, "departure_rows", "load_runs")
    per_id = rows.groupBy("_load_id", "_row_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("_request_idx").alias("_request_idx"),
        F.min("_ingested_at").alias("_first"),
        F.max("_ingested_at").alias("_last"),
    )
    per_load = per_id.groupBy("_load_id").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.countDistinct("_request_idx").alias("requests"),
        F.min("_first").alias("first_ingested_at"),
        F.max("_last").alias("last_ingested_at"),
    )
    logged = runs.select(
        F.col("load_id").alias("_load_id"),
        F.col("status").alias("logged_status"),
        "planned_requests",
    )
    return per_load.join(logged, "_load_id", "left")


def schema_drift_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load: distinct rows and how many filled each optional payload column."""
    (rows,) = _read(spark, data_dir, "departure_rows")
    watched = {
        "platform": "platform_filled",
        "expected": "expected_filled",
        "line__group_of_lines": "group_of_lines_filled",
        "stop_point__designation": "stop_designation_filled",
        "direction_code__as_string": "direction_text_filled",
    }
    distinct = rows.select("_load_id", "_row_id", "_ingested_at", *watched).dropDuplicates(["_row_id"])
    return distinct.groupBy("_load_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingested_at").alias("first_ingested_at"),
        *[F.count(column).alias(alias) for column, alias in watched.items()],
    )


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, rows written and rows per second of every completed load."""
    runs, rows = _read(spark, data_dir, "load_runs", "departure_rows")
    done = runs.filter((F.col("status") == COMPLETED) & F.col("finished_at").isNotNull())
    written = rows.groupBy("_load_id").agg(F.countDistinct("_row_id").alias("_rows"))
    joined = done.join(written, done["load_id"] == written["_load_id"], "left")
    duration = seconds_between(F.col("finished_at"), F.col("started_at"))
    return joined.select(
        "load_id",
        "started_at",
        duration.alias("duration_seconds"),
        F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"),
    ).withColumn(
        "rows_per_second",
        F.when(F.col("duration_seconds") > 0, F.col("rows") / F.col("duration_seconds")),
    )


def table_scan(
    spark: SparkSession,
    data_dir: str,
    site_id: int | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Rows of one site whose scheduled time lies in ``[start, end)``, as a reader filters them.

    ``start`` and ``end`` are UTC timestamps as text. The table is read by name through
    the catalog (``staging.departure_rows``, an external table over the landed file);
    the filter and projection reach the Parquet scan as pushed filters and a pruned read
    schema. A missing site defaults to the one with most stored rows (ties to the
    smaller id), and a missing range to the first UTC day on which that site has a
    scheduled departure.
    """
    from tavla.plans.models import register_sources

    configure(spark)
    register_sources(spark, data_dir, ("departure_rows",))
    rows = spark.table("staging.departure_rows")
    if site_id is None:
        busiest = (
            rows.groupBy("_site_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("_site_id"))
            .first()
        )
        site_id = busiest["_site_id"] if busiest is not None else -1
    if start is None or end is None:
        first_day = F.date_trunc("day", F.min("scheduled"))
        fmt = "yyyy-MM-dd HH:mm:ss"
        bounds = (
            rows.filter(F.col("_site_id") == F.lit(site_id))
            .agg(
                F.date_format(first_day, fmt).alias("start"),
                F.date_format(first_day + F.expr("INTERVAL 1 DAY"), fmt).alias("end"),
            )
            .first()
        )
        start = start or bounds["start"] or "1970-01-01 00:00:00"
        end = end or bounds["end"] or "1970-01-01 00:00:00"
    lower = F.to_timestamp(F.lit(start))
    upper = F.to_timestamp(F.lit(end))
    return rows.filter(
        (F.col("_site_id") == F.lit(site_id))
        & (F.col("scheduled") >= lower)
        & (F.col("scheduled") < upper)
    ).select("_row_id", "_load_id", "journey__id", "line__designation", "scheduled", "expected", "state")


# Reference SQL (DuckDB) for the reports above, over the landed tables as views.
FAILED_LOAD_ROWS_SQL = """
SELECT r._load_id,
       CASE WHEN any_value(l.status) IS NULL THEN 'unlogged' ELSE 'failed' END AS reason,
       count(*) AS rows,
       coalesce((SELECT count(*) FROM departure_deviations d WHERE d._load_id = r._load_id), 0) AS child_rows,
       min(r._ingested_at) AS first_ingested_at, max(r._ingested_at) AS last_ingested_at
FROM departure_rows r LEFT JOIN load_runs l ON l.load_id = r._load_id
WHERE l.status IS NULL OR l.status <> 'completed'
GROUP BY r._load_id
"""

ORPHAN_CHILDREN_SQL = """
SELECT _row_id, any_value(_parent_id) AS _parent_id, any_value(_load_id) AS _load_id,
       any_value(_idx) AS _idx, count(*) AS copies
FROM departure_deviations d
WHERE NOT EXISTS (SELECT 1 FROM departure_rows r WHERE r._row_id = d._parent_id)
GROUP BY _row_id
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'departure_rows' AS table_name, _load_id, count(*) AS rows, count(DISTINCT _row_id) AS distinct_rows,
       count(*) - count(DISTINCT _row_id) AS extra_copies
FROM departure_rows GROUP BY _load_id HAVING count(*) > count(DISTINCT _row_id)
UNION ALL
SELECT 'departure_deviations', _load_id, count(*), count(DISTINCT _row_id), count(*) - count(DISTINCT _row_id)
FROM departure_deviations GROUP BY _load_id HAVING count(*) > count(DISTINCT _row_id)
"""

LOAD_RECONCILIATION_SQL = """
SELECT r._load_id, count(*) AS rows, count(DISTINCT r._row_id) AS distinct_rows,
       count(DISTINCT r._request_idx) AS requests,
       min(r._ingested_at) AS first_ingested_at, max(r._ingested_at) AS last_ingested_at,
       any_value(l.status) AS logged_status, any_value(l.planned_requests) AS planned_requests
FROM departure_rows r LEFT JOIN load_runs l ON l.load_id = r._load_id
GROUP BY r._load_id
"""

SCHEMA_DRIFT_BY_LOAD_SQL = """
WITH d AS (SELECT DISTINCT * FROM departure_rows)
SELECT _load_id, count(*) AS rows, min(_ingested_at) AS first_ingested_at,
       count(platform) AS platform_filled, count(expected) AS expected_filled,
       count(line__group_of_lines) AS group_of_lines_filled,
       count(stop_point__designation) AS stop_designation_filled,
       count(direction_code__as_string) AS direction_text_filled
FROM d GROUP BY _load_id
"""

LOAD_THROUGHPUT_SQL = """
SELECT l.load_id, l.started_at, (epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1000000.0 AS duration_seconds,
       coalesce(w.n, 0) AS rows,
       CASE WHEN (epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1000000.0 > 0
            THEN coalesce(w.n, 0) / ((epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1000000.0) END AS rows_per_second
FROM load_runs l
LEFT JOIN (SELECT _load_id, count(DISTINCT _row_id) AS n FROM departure_rows GROUP BY 1) w
  ON w._load_id = l.load_id
WHERE l.status = 'completed' AND l.finished_at IS NOT NULL
"""

TABLE_SCAN_SQL = """
WITH site AS (
  SELECT _site_id FROM departure_rows GROUP BY 1 ORDER BY count(*) DESC, _site_id LIMIT 1
),
span AS (
  SELECT date_trunc('day', timezone('UTC', min(scheduled))) AS a
  FROM departure_rows WHERE _site_id = (SELECT _site_id FROM site)
)
SELECT _row_id, _load_id, journey__id, line__designation, scheduled, expected, state
FROM departure_rows
WHERE _site_id = (SELECT _site_id FROM site)
  AND timezone('UTC', scheduled) >= (SELECT a FROM span)
  AND timezone('UTC', scheduled) < (SELECT a + INTERVAL 1 DAY FROM span)
"""
