"""Punctuality and delay analytics over the latest snapshot of each departure.

A departure is one (site, journey) pair; its latest completed snapshot holds its final
prediction. Delay is ``expected - scheduled``. All dates and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavla.functions.timing import delay_seconds, seconds_between
from tavla.operators.snapshots import (
    PAIR,
    SNAPSHOT_ORDER,
    is_cancelled,
    journey_partitioned,
    latest_snapshots,
    of_completed_loads,
)
from tavla.session import configure, read_table


WHITE_SPACE = " \t\n\x0b\f\r"


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_table(spark, data_dir, "departure_rows"), read_table(spark, data_dir, "load_runs")


def _latest(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Latest snapshots carrying the named payload columns (all when none are named)."""
    rows, runs = _tables(spark, data_dir)
    return latest_snapshots(rows, runs, columns=list(columns) or None)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def line_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, mode and service date: departures, predictions, mean and worst delay, cancellations."""
    latest = _latest(spark, data_dir, "line__id", "line__transport_mode", "scheduled", "expected").filter(
        F.col("line__id").isNotNull() & F.col("scheduled").isNotNull()
    )
    delay = delay_seconds()
    return latest.groupBy(
        F.col("line__id").alias("line_id"),
        F.col("line__transport_mode").alias("transport_mode"),
        F.to_date("scheduled").alias("service_date"),
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(delay).alias("predicted"),
        F.avg(delay).alias("avg_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
        _count_if(is_cancelled()).alias("cancelled"),
    )


def site_hourly_punctuality(
    spark: SparkSession, data_dir: str, threshold_seconds: int = 180
) -> DataFrame:
    """Per site and scheduled UTC hour: departures within the lateness threshold."""
    latest = _latest(spark, data_dir, "scheduled", "expected").filter(F.col("scheduled").isNotNull())
    delay = delay_seconds()
    counts = latest.groupBy(
        F.col("_site_id").alias("site_id"), F.date_trunc("hour", "scheduled").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.count(delay).alias("predicted"),
        _count_if(delay <= threshold_seconds).alias("on_time"),
        _count_if(delay > threshold_seconds).alias("late"),
        _count_if(is_cancelled()).alias("cancelled"),
    )
    return counts.withColumn(
        "on_time_share",
        F.when(F.col("predicted") > 0, F.col("on_time") / F.col("predicted")),
    )


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest predicted delays per transport mode in whole minutes, clamped to -5 .. 30."""
    latest = _latest(spark, data_dir, "line__transport_mode", "scheduled", "expected").filter(
        F.col("expected").isNotNull() & F.col("scheduled").isNotNull()
    )
    minute = F.floor(seconds_between(F.col("expected"), F.col("scheduled")) / 60)
    bucket = F.least(F.greatest(minute, F.lit(-5)), F.lit(30)).cast("int")
    return latest.groupBy(
        F.col("line__transport_mode").alias("transport_mode"), bucket.alias("delay_minute")
    ).agg(F.count(F.lit(1)).alias("departures"))


def cancellations_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and day: final cancellations against cancellations shown in any snapshot."""
    latest = _latest(spark, data_dir, "line__id", "scheduled")
    departures = latest.filter(F.col("line__id").isNotNull() & F.col("scheduled").isNotNull())
    counts = departures.groupBy(
        F.col("line__id").alias("line_id"), F.to_date("scheduled").alias("service_date")
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        _count_if(is_cancelled()).alias("cancelled_final"),
        _count_if(F.col("ever_cancelled")).alias("cancelled_ever"),
    )
    return counts.withColumn("reinstated", F.col("cancelled_ever") - F.col("cancelled_final"))


def mode_zone_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures by fare zone and mode, with zone subtotals and a grand total.

    ``level`` is 0 for a (zone, mode) cell, 1 for a zone subtotal and 2 for the total;
    it comes from ``grouping_id`` so a null zone or mode in the data stays its own group.
    """
    latest = _latest(spark, data_dir, "line__transport_mode", "scheduled", "expected")
    sites = read_table(spark, data_dir, "transit_sites").select(
        F.col("site_id").alias("_site_id"), "fare_zone"
    )
    placed = latest.join(sites, "_site_id", "left")
    delay = seconds_between(F.col("expected"), F.col("scheduled"))
    rolled = placed.rollup("fare_zone", F.col("line__transport_mode").alias("transport_mode")).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("departures"),
        _count_if(is_cancelled()).alias("cancelled"),
        F.avg(delay).alias("avg_delay_seconds"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"), "fare_zone", "transport_mode", "departures", "cancelled", "avg_delay_seconds"
    )


def prediction_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each departure's prediction moved across its completed snapshots."""
    rows, runs = _tables(spark, data_dir)
    snaps = journey_partitioned(of_completed_loads(rows, runs), ["expected", "scheduled"])
    order = Window.partitionBy(*PAIR).orderBy(*SNAPSHOT_ORDER)
    prev = F.lag("expected").over(order)
    has_prev = F.row_number().over(order) > 1
    stepped = snaps.select(
        *PAIR,
        "_ingested_at",
        "_row_id",
        "expected",
        "scheduled",
        F.when(has_prev, ~F.col("expected").eqNullSafe(prev)).alias("_revised"),
        F.abs(seconds_between(F.col("expected"), prev)).alias("_step"),
    )
    order_key = F.struct(*SNAPSHOT_ORDER)
    per_pair = stepped.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("snapshots"),
        _count_if(F.col("_revised")).alias("revisions"),
        F.min_by("expected", order_key).alias("first_expected"),
        F.max_by("expected", order_key).alias("last_expected"),
        F.max("_step").alias("_max_step"),
        F.max_by("scheduled", order_key).alias("_last_scheduled"),
        F.min("_ingested_at").alias("_first_ingested"),
    )
    return per_pair.select(
        F.col("_site_id").alias("site_id"),
        F.col("journey__id").alias("journey_id"),
        "snapshots",
        "revisions",
        "first_expected",
        "last_expected",
        F.floor(F.col("_max_step")).cast("bigint").alias("max_step_seconds"),
        F.floor(seconds_between(F.col("_last_scheduled"), F.col("_first_ingested")))
        .cast("bigint")
        .alias("lead_seconds"),
    )


def delay_outlier_sites(
    spark: SparkSession, data_dir: str, min_snapshots: int = 20, z_threshold: float = 3.0
) -> DataFrame:
    """Site-days whose mean delay lies at least ``z_threshold`` deviations above the day's sites."""
    latest = _latest(spark, data_dir, "scheduled", "expected").filter(
        F.col("expected").isNotNull() & F.col("scheduled").isNotNull()
    )
    per_site = (
        latest.groupBy(F.col("_site_id").alias("site_id"), F.to_date("scheduled").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.avg(seconds_between(F.col("expected"), F.col("scheduled"))).alias("site_mean"),
        )
        .filter(F.col("snapshots") >= min_snapshots)
    )
    day = Window.partitionBy("day")
    scored = per_site.select(
        "*",
        F.avg("site_mean").over(day).alias("_mean"),
        F.stddev_pop("site_mean").over(day).alias("_sd"),
    )
    return (
        scored.filter(F.col("_sd") > 0)
        .withColumn("z", (F.col("site_mean") - F.col("_mean")) / F.col("_sd"))
        .filter(F.col("z") >= z_threshold)
        .select("site_id", "day", "snapshots", "site_mean", "z")
    )


def headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned gaps between successive observed departures per site, line, direction and day."""
    latest = _latest(spark, data_dir, "line__id", "direction_code", "scheduled").filter(
        F.col("line__id").isNotNull()
        & F.col("direction_code").isNotNull()
        & F.col("scheduled").isNotNull()
    )
    group = ["site_id", "line_id", "direction_code", "service_date"]
    times = latest.select(
        F.col("_site_id").alias("site_id"),
        F.col("line__id").alias("line_id"),
        "direction_code",
        F.to_date("scheduled").alias("service_date"),
        "scheduled",
    ).distinct()
    order = Window.partitionBy(*group).orderBy("scheduled")
    gaps = times.withColumn(
        "_gap", seconds_between(F.col("scheduled"), F.lag("scheduled").over(order))
    )
    return (
        gaps.groupBy(*group)
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.min("_gap").alias("_min"),
            F.max("_gap").alias("_max"),
            F.avg("_gap").alias("avg_headway_seconds"),
        )
        .filter(F.col("departures") >= 2)
        .select(
            *group,
            "departures",
            F.floor("_min").cast("bigint").alias("min_headway_seconds"),
            F.floor("_max").cast("bigint").alias("max_headway_seconds"),
            "avg_headway_seconds",
        )
    )


def line_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average departures per scheduled UTC hour of day for each line."""
    latest = _latest(spark, data_dir, "line__id", "scheduled").filter(
        F.col("line__id").isNotNull() & F.col("scheduled").isNotNull()
    )
    return (
        latest.groupBy(
            F.col("line__id").alias("line_id"), F.hour("scheduled").cast("int").alias("hour_of_day")
        )
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.countDistinct(F.to_date("scheduled")).alias("days"),
        )
        .withColumn("avg_per_day", F.col("departures") / F.col("days"))
    )


def platform_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures whose announced platform changed between successive polls."""
    rows, runs = _tables(spark, data_dir)
    snaps = journey_partitioned(
        of_completed_loads(rows, runs).filter(F.col("platform").isNotNull()), ["platform", "scheduled"]
    ).withColumn("_platform", F.trim("platform", F.lit(WHITE_SPACE)))
    order = Window.partitionBy(*PAIR).orderBy(*SNAPSHOT_ORDER)
    changes = snaps.select(
        *PAIR,
        "_ingested_at",
        "_row_id",
        "scheduled",
        F.lag("_platform").over(order).alias("old_platform"),
        F.col("_platform").alias("new_platform"),
    ).filter(F.col("old_platform").isNotNull() & (F.col("old_platform") != F.col("new_platform")))
    seq = F.row_number().over(order).cast("int")
    return changes.select(
        F.col("_site_id").alias("site_id"),
        F.col("journey__id").alias("journey_id"),
        seq.alias("change_seq"),
        "old_platform",
        "new_platform",
        F.col("_ingested_at").alias("changed_at"),
        "scheduled",
    )


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of earlier predictions against each departure's final one, by lead time."""
    rows, runs = _tables(spark, data_dir)
    snaps = journey_partitioned(
        of_completed_loads(rows, runs), ["line__transport_mode", "scheduled", "expected"]
    )
    newest_first = Window.partitionBy(*PAIR).orderBy(
        F.col("_ingested_at").desc(), F.col("_row_id").desc()
    )
    ranked = snaps.select(
        "line__transport_mode",
        "scheduled",
        "expected",
        "_ingested_at",
        F.row_number().over(newest_first).alias("_rank"),
        F.first("expected").over(newest_first).alias("_final_expected"),
    )
    earlier = ranked.filter(
        (F.col("_rank") > 1)
        & F.col("scheduled").isNotNull()
        & F.col("expected").isNotNull()
        & F.col("_final_expected").isNotNull()
    )
    lead = F.floor(seconds_between(F.col("scheduled"), F.col("_ingested_at")) / 300) * 5
    lead = F.least(F.greatest(lead, F.lit(0)), F.lit(60)).cast("int")
    error = F.abs(seconds_between(F.col("expected"), F.col("_final_expected")))
    return earlier.groupBy(
        F.col("line__transport_mode").alias("transport_mode"), lead.alias("lead_minutes")
    ).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(error).alias("mean_abs_error_seconds"),
        F.floor(F.max(error)).cast("bigint").alias("max_abs_error_seconds"),
    )


def delay_percentiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p95 delay per line from a bounded quantile sketch.

    ``percentile_approx`` keeps a fixed-size sketch per line and merges partial
    sketches across tasks, so a line holding a large share of the rows still needs
    bounded memory. Its rank error is at most ``1 / accuracy`` of the line's count.
    """
    latest = _latest(spark, data_dir, "line__id", "scheduled", "expected").filter(
        F.col("expected").isNotNull() & F.col("scheduled").isNotNull() & F.col("line__id").isNotNull()
    )
    delay = delay_seconds()
    pct = F.percentile_approx(delay, [0.5, 0.9, 0.95], accuracy)
    per_line = latest.groupBy(F.col("line__id").alias("line_id")).agg(
        F.count(F.lit(1)).alias("predicted"), pct.alias("_p")
    )
    return per_line.select(
        "line_id",
        "predicted",
        F.col("_p")[0].cast("bigint").alias("p50"),
        F.col("_p")[1].cast("bigint").alias("p90"),
        F.col("_p")[2].cast("bigint").alias("p95"),
    )


def distinct_journeys_approx(
    spark: SparkSession, data_dir: str, sketch_rsd: float | None = None
) -> DataFrame:
    """Rows and distinct journeys per site and service date, for dashboards.

    By default the distinct count is exact: rows are reduced to distinct
    (site, date, journey) triples inside one hash partitioning, then counted per group,
    with map-side combining at each step. Per group that state is smaller than a
    HyperLogLog++ sketch (about 12 KB each at 1 % error), and HyperLogLog++ drifts by a
    register collision on small groups. ``sketch_rsd`` switches to the sketch
    (``approx_count_distinct``) for groups far wider than the number of groups.
    """
    rows, runs = _tables(spark, data_dir)
    kept = of_completed_loads(rows, runs).filter(
        F.col("journey__id").isNotNull() & F.col("scheduled").isNotNull()
    ).select(
        F.col("_site_id").alias("site_id"),
        F.to_date("scheduled").alias("service_date"),
        "journey__id",
        "_row_id",
    )
    if sketch_rsd is not None:
        distinct_rows = kept.dropDuplicates(["_row_id"])
        return distinct_rows.groupBy("site_id", "service_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("journey__id", sketch_rsd).cast("double").alias("journeys"),
        )
    triples = (
        kept.repartition("site_id", "service_date", "journey__id")
        .dropDuplicates(["site_id", "service_date", "journey__id", "_row_id"])
        .groupBy("site_id", "service_date", "journey__id")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return triples.groupBy("site_id", "service_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("double").alias("journeys"),
    )


def line_reliability_weekly(
    spark: SparkSession, data_dir: str, threshold_seconds: int = 180
) -> DataFrame:
    """Per line and ISO week (Monday start, UTC): departures neither cancelled nor late.

    Over latest snapshots with a line and a scheduled time: ``late`` counts predicted
    delays above the threshold, ``cancelled`` the state ``CANCELLED``, and
    ``reliable_share`` the departures that are neither, as a share of all.
    """
    latest = _latest(spark, data_dir, "line__id", "scheduled", "expected").filter(
        F.col("line__id").isNotNull() & F.col("scheduled").isNotNull()
    )
    delay = delay_seconds()
    late = F.coalesce(delay > threshold_seconds, F.lit(False)) & ~is_cancelled()
    counts = latest.groupBy(
        F.col("line__id").alias("line_id"), F.date_trunc("week", "scheduled").cast("date").alias("week_start")
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        _count_if(is_cancelled()).alias("cancelled"),
        _count_if(late).alias("late"),
    )
    return counts.withColumn(
        "reliable_share",
        (F.col("departures") - F.col("cancelled") - F.col("late")) / F.col("departures"),
    )


def stale_predictions(spark: SparkSession, data_dir: str, min_polls: int = 3) -> DataFrame:
    """Departures whose predicted time stayed frozen over their last polls.

    Per (site, journey) the completed snapshots are taken in poll order; the final run
    of consecutive snapshots sharing one non-null ``expected`` is the frozen stretch.
    Pairs whose frozen stretch spans at least ``min_polls`` snapshots are listed with
    its length, the frozen value, when it began and the last poll. A feed that stops
    updating predictions shows up here long before travellers complain.
    """
    rows, runs = _tables(spark, data_dir)
    snaps = journey_partitioned(of_completed_loads(rows, runs), ["expected"])
    order = Window.partitionBy(*PAIR).orderBy(*SNAPSHOT_ORDER)
    changed = F.when(F.lag("expected").over(order).eqNullSafe(F.col("expected")), 0).otherwise(1)
    runs_of = snaps.withColumn("_change", changed).withColumn(
        "_run", F.sum("_change").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    per_run = runs_of.groupBy(*PAIR, "_run").agg(
        F.count(F.lit(1)).alias("frozen_snapshots"),
        F.first("expected").alias("expected"),
        F.min("_ingested_at").alias("frozen_since"),
        F.max("_ingested_at").alias("last_seen_at"),
    )
    last = Window.partitionBy(*PAIR)
    final = per_run.withColumn("_last_run", F.max("_run").over(last)).filter(
        (F.col("_run") == F.col("_last_run"))
        & F.col("expected").isNotNull()
        & (F.col("frozen_snapshots") >= min_polls)
    )
    return final.select(
        F.col("_site_id").alias("site_id"),
        F.col("journey__id").alias("journey_id"),
        "frozen_snapshots",
        "expected",
        "frozen_since",
        "last_seen_at",
    )


# Reference SQL (DuckDB) for the jobs above, over the landed tables as views of the same
# names. Timestamps are converted to naive UTC before taking dates and hours.
LATEST_SNAPSHOTS_CTE = """
completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
),
pairs AS (
  SELECT *,
    row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at DESC, _row_id DESC) AS _rn,
    count(*) OVER (PARTITION BY _site_id, journey__id) AS _snapshots,
    bool_or(state = 'CANCELLED') OVER (PARTITION BY _site_id, journey__id) AS _ever_cancelled,
    floor(epoch(expected) - epoch(scheduled))::BIGINT AS _delay
  FROM completed WHERE journey__id IS NOT NULL
),
latest AS (SELECT * FROM pairs WHERE _rn = 1)
"""

LINE_DELAY_DAILY_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT line__id AS line_id, line__transport_mode AS transport_mode,
       CAST(timezone('UTC', scheduled) AS DATE) AS service_date,
       count(*) AS departures, count(_delay) AS predicted, avg(_delay) AS avg_delay_seconds,
       max(_delay) AS max_delay_seconds, count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled
FROM latest WHERE line__id IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2, 3
"""

SITE_HOURLY_PUNCTUALITY_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT _site_id AS site_id, date_trunc('hour', timezone('UTC', scheduled)) AS hour,
       count(*) AS departures, count(_delay) AS predicted,
       count(*) FILTER (WHERE _delay <= 180) AS on_time,
       count(*) FILTER (WHERE _delay > 180) AS late,
       count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       CASE WHEN count(_delay) > 0
            THEN count(*) FILTER (WHERE _delay <= 180) / count(_delay) END AS on_time_share
FROM latest WHERE scheduled IS NOT NULL
GROUP BY 1, 2
"""

DELAY_HISTOGRAM_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT line__transport_mode AS transport_mode,
       CAST(least(greatest(floor((epoch(expected) - epoch(scheduled)) / 60), -5), 30) AS INTEGER)
         AS delay_minute,
       count(*) AS departures
FROM latest WHERE expected IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATIONS_BY_LINE_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT line__id AS line_id, CAST(timezone('UTC', scheduled) AS DATE) AS service_date,
       count(*) AS departures,
       count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled_final,
       count(*) FILTER (WHERE _ever_cancelled) AS cancelled_ever,
       count(*) FILTER (WHERE _ever_cancelled) - count(*) FILTER (WHERE state = 'CANCELLED') AS reinstated
FROM latest WHERE line__id IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2
"""

MODE_ZONE_ROLLUP_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT CAST(CASE grouping(s.fare_zone, l.line__transport_mode) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END
            AS INTEGER) AS level,
       s.fare_zone AS fare_zone, l.line__transport_mode AS transport_mode,
       count(*) AS departures, count(*) FILTER (WHERE l.state = 'CANCELLED') AS cancelled,
       avg(epoch(l.expected) - epoch(l.scheduled)) AS avg_delay_seconds
FROM latest l LEFT JOIN transit_sites s ON s.site_id = l._site_id
GROUP BY ROLLUP (s.fare_zone, l.line__transport_mode)
"""

PREDICTION_REVISIONS_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
    AND r.journey__id IS NOT NULL
),
steps AS (
  SELECT *,
    row_number() OVER w AS _pos,
    lag(expected) OVER w AS _prev,
    first_value(expected) OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _first_expected,
    last_value(expected) OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _last_expected,
    last_value(scheduled) OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS _last_scheduled,
    min(_ingested_at) OVER (PARTITION BY _site_id, journey__id) AS _first_ingested
  FROM completed
  WINDOW w AS (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id)
)
SELECT _site_id AS site_id, journey__id AS journey_id, count(*) AS snapshots,
       count(*) FILTER (WHERE _pos > 1 AND expected IS DISTINCT FROM _prev) AS revisions,
       any_value(_first_expected) AS first_expected, any_value(_last_expected) AS last_expected,
       floor(max(abs(epoch(expected) - epoch(_prev))))::BIGINT AS max_step_seconds,
       floor(any_value((epoch_us(_last_scheduled) - epoch_us(_first_ingested)) / 1000000.0))::BIGINT AS lead_seconds
FROM steps GROUP BY 1, 2
"""

DELAY_OUTLIER_SITES_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE},
site_days AS (
  SELECT _site_id AS site_id, CAST(timezone('UTC', scheduled) AS DATE) AS day, count(*) AS snapshots,
         avg(epoch(expected) - epoch(scheduled)) AS site_mean
  FROM latest WHERE expected IS NOT NULL AND scheduled IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 20
),
scored AS (
  SELECT *, avg(site_mean) OVER (PARTITION BY day) AS _m, stddev_pop(site_mean) OVER (PARTITION BY day) AS _sd
  FROM site_days
)
SELECT site_id, day, snapshots, site_mean, (site_mean - _m) / _sd AS z
FROM scored WHERE _sd > 0 AND (site_mean - _m) / _sd >= 3
"""

HEADWAYS_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE},
times AS (
  SELECT DISTINCT _site_id AS site_id, line__id AS line_id, direction_code,
         CAST(timezone('UTC', scheduled) AS DATE) AS service_date, scheduled
  FROM latest WHERE line__id IS NOT NULL AND direction_code IS NOT NULL AND scheduled IS NOT NULL
),
gaps AS (
  SELECT *, epoch(scheduled) - epoch(lag(scheduled) OVER
    (PARTITION BY site_id, line_id, direction_code, service_date ORDER BY scheduled)) AS gap
  FROM times
)
SELECT site_id, line_id, direction_code, service_date, count(*) AS departures,
       floor(min(gap))::BIGINT AS min_headway_seconds, floor(max(gap))::BIGINT AS max_headway_seconds,
       avg(gap) AS avg_headway_seconds
FROM gaps GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

LINE_HOURLY_PROFILE_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT line__id AS line_id, CAST(hour(timezone('UTC', scheduled)) AS INTEGER) AS hour_of_day,
       count(*) AS departures, count(DISTINCT CAST(timezone('UTC', scheduled) AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(timezone('UTC', scheduled) AS DATE)) AS avg_per_day
FROM latest WHERE line__id IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2
"""

PLATFORM_CHANGES_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
    AND r.journey__id IS NOT NULL AND r.platform IS NOT NULL
),
steps AS (
  SELECT _site_id, journey__id, _ingested_at, _row_id, scheduled, trim(platform, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS new_platform,
         lag(trim(platform, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id)
           AS old_platform
  FROM completed
)
SELECT _site_id AS site_id, journey__id AS journey_id,
       CAST(row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id) AS INTEGER)
         AS change_seq,
       old_platform, new_platform, _ingested_at AS changed_at, scheduled
FROM steps WHERE old_platform IS NOT NULL AND old_platform <> new_platform
"""

PREDICTION_ACCURACY_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE},
final AS (SELECT _site_id, journey__id, expected AS final_expected FROM latest)
SELECT p.line__transport_mode AS transport_mode,
       CAST(least(greatest(floor(((epoch_us(p.scheduled) - epoch_us(p._ingested_at)) / 1000000.0) / 300) * 5, 0), 60) AS INTEGER)
         AS lead_minutes,
       count(*) AS predictions,
       avg(abs(epoch(p.expected) - epoch(f.final_expected))) AS mean_abs_error_seconds,
       floor(max(abs(epoch(p.expected) - epoch(f.final_expected))))::BIGINT AS max_abs_error_seconds
FROM pairs p JOIN final f USING (_site_id, journey__id)
WHERE p._rn > 1 AND p.scheduled IS NOT NULL AND p.expected IS NOT NULL AND f.final_expected IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_JOURNEYS_EXACT_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
)
SELECT _site_id AS site_id, CAST(timezone('UTC', scheduled) AS DATE) AS service_date,
       count(*) AS rows, CAST(count(DISTINCT journey__id) AS DOUBLE) AS journeys
FROM completed WHERE journey__id IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2
"""

DELAY_PERCENTILES_EXACT_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE},
delays AS (
  SELECT line__id AS line_id, _delay AS d,
         row_number() OVER (PARTITION BY line__id ORDER BY _delay) AS k,
         count(*) OVER (PARTITION BY line__id) AS n
  FROM latest WHERE expected IS NOT NULL AND scheduled IS NOT NULL AND line__id IS NOT NULL
)
SELECT line_id, any_value(n) AS predicted,
       max(d) FILTER (WHERE k = ceil(0.50 * n)) AS p50,
       max(d) FILTER (WHERE k = ceil(0.90 * n)) AS p90,
       max(d) FILTER (WHERE k = ceil(0.95 * n)) AS p95
FROM delays GROUP BY 1
"""

LINE_RELIABILITY_WEEKLY_SQL = f"""
WITH {LATEST_SNAPSHOTS_CTE}
SELECT line__id AS line_id, CAST(date_trunc('week', timezone('UTC', scheduled)) AS DATE) AS week_start,
       count(*) AS departures, count(*) FILTER (WHERE state = 'CANCELLED') AS cancelled,
       count(*) FILTER (WHERE _delay > 180 AND state IS DISTINCT FROM 'CANCELLED') AS late,
       (count(*) - count(*) FILTER (WHERE state = 'CANCELLED')
        - count(*) FILTER (WHERE _delay > 180 AND state IS DISTINCT FROM 'CANCELLED')) / count(*) AS reliable_share
FROM latest WHERE line__id IS NOT NULL AND scheduled IS NOT NULL
GROUP BY 1, 2
"""

STALE_PREDICTIONS_SQL = """
WITH completed AS (
  SELECT DISTINCT r._site_id, r.journey__id, r._ingested_at, r._row_id, r.expected FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed') AND r.journey__id IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN lag(expected) OVER w IS NOT DISTINCT FROM expected AND row_number() OVER w > 1
                 THEN 0 ELSE 1 END AS change
  FROM completed WINDOW w AS (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id)
),
numbered AS (
  SELECT *, sum(change) OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at, _row_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM marked
),
runs AS (
  SELECT _site_id, journey__id, run, count(*) AS frozen_snapshots, any_value(expected) AS expected,
         min(_ingested_at) AS frozen_since, max(_ingested_at) AS last_seen_at,
         max(run) OVER (PARTITION BY _site_id, journey__id) AS last_run
  FROM numbered GROUP BY 1, 2, 3
)
SELECT _site_id AS site_id, journey__id AS journey_id, frozen_snapshots, expected, frozen_since, last_seen_at
FROM runs WHERE run = last_run AND expected IS NOT NULL AND frozen_snapshots >= 3
"""
