"""The staged raw table as a log of snapshots.

``departure_rows`` stores a departure once per poll that saw it. The building blocks
here pick the rows of completed loads, drop stored copies (rows sharing a ``_row_id``
are identical) and reduce the log to the latest snapshot of each departure, meaning
each (``_site_id``, ``journey__id``) pair.

Partitioning: everything keyed by a journey is hash-partitioned on ``journey__id``
once. Dropping copies, picking the latest snapshot and ordering a journey's stops all
run inside that one partitioning, so the chain costs a single shuffle. A journey's rows
are bounded by the stops and polls of one run, while a busy site's rows spread over
all partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COMPLETED = "completed"
CANCELLED = "CANCELLED"
PAIR = ["_site_id", "journey__id"]

# Order of snapshots within a pair: by ingestion time, ties by the row id.
SNAPSHOT_ORDER = ["_ingested_at", "_row_id"]


def completed_loads(runs: DataFrame) -> DataFrame:
    """Load ids whose log entry has status exactly ``completed``."""
    return runs.filter(F.col("status") == COMPLETED).select(F.col("load_id").alias("_load_id"))


def of_completed_loads(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows (copies kept) whose ``_load_id`` is logged as completed.

    The load log holds one row per load, far smaller than the rows, so the semi join is
    planned as a broadcast when its measured size is under the broadcast threshold and
    as a shuffle join otherwise.
    """
    return rows.join(completed_loads(runs), "_load_id", "left_semi")


def completed_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of completed loads, each distinct ``_row_id`` once."""
    return of_completed_loads(rows, runs).dropDuplicates(["_row_id"])


def journey_partitioned(rows: DataFrame, columns: list[str] | None = None, copies: bool = True) -> DataFrame:
    """Rows with a journey id, hash-partitioned by it and without stored copies.

    ``columns`` lists the payload columns to keep (default: all), so a job reads only
    what it uses from the scan. Copies of a row are identical, so a plain ``distinct``
    over the kept columns drops them with a hash aggregate inside the partitioning.
    ``copies`` is false for rows that are known to have none.
    """
    keep = PAIR + SNAPSHOT_ORDER + [
        c for c in (columns if columns is not None else rows.columns) if c not in PAIR + SNAPSHOT_ORDER
    ]
    keyed = rows.filter(F.col("journey__id").isNotNull()).select(*keep).repartition("journey__id")
    return keyed.distinct() if copies else keyed


def latest_of(rows: DataFrame, columns: list[str] | None = None, copies: bool = True) -> DataFrame:
    """The latest snapshot of every (``_site_id``, ``journey__id``) pair of rows.

    ``rows`` must already be limited to the rows that count. Returns the latest row's
    columns plus ``snapshot_count`` (distinct rows of the pair), ``first_seen_at`` and
    ``last_seen_at`` (least and greatest ``_ingested_at``) and ``ever_cancelled`` (some
    row of the pair had state ``CANCELLED``). ``max_by`` over (ingestion time, row id)
    is an aggregate with map-side combining, so no pair's rows are collected.
    ``columns`` limits the payload carried to those a job uses (``state`` is always
    kept for ``ever_cancelled``). ``copies`` is false for rows that are known to have none.
    """
    if columns is not None and "state" not in columns:
        columns = [*columns, "state"]
    deduped = journey_partitioned(rows, columns, copies)
    payload = [c for c in deduped.columns if c not in PAIR]
    latest = F.max_by(F.struct(*payload), F.struct(*SNAPSHOT_ORDER))
    return (
        deduped.groupBy(*PAIR)
        .agg(
            latest.alias("_latest"),
            F.count(F.lit(1)).alias("snapshot_count"),
            F.min("_ingested_at").alias("first_seen_at"),
            F.max("_ingested_at").alias("last_seen_at"),
            F.max(F.coalesce(F.col("state") == CANCELLED, F.lit(False))).alias("ever_cancelled"),
        )
        .select(*PAIR, "_latest.*", "snapshot_count", "first_seen_at", "last_seen_at", "ever_cancelled")
    )


def latest_snapshots(
    rows: DataFrame,
    runs: DataFrame,
    require: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """The latest completed snapshot of every pair; see :func:`latest_of` for columns.

    ``require`` names columns that must be non-null for a row to take part at all,
    which changes which row counts as the latest.
    """
    base = of_completed_loads(rows, runs)
    for name in require or []:
        base = base.filter(F.col(name).isNotNull())
    return latest_of(base, columns)


def stop_events(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Latest completed snapshot per (site, journey) among rows with a scheduled time."""
    return latest_snapshots(rows, runs, require=["scheduled"], columns=["scheduled", "expected", "line__id"])


def journey_segments(stops: DataFrame) -> DataFrame:
    """Consecutive stop events of each journey, ordered by scheduled time then site.

    One row per segment: ``journey__id``, ``seq`` (1-based), and the ``from_*`` and
    ``to_*`` columns of the earlier and later stop event. The window runs inside the
    journey partitioning of :func:`stop_events`, so it adds no shuffle.
    """
    run = Window.partitionBy("journey__id").orderBy("scheduled", "_site_id")
    carried = ["_site_id", "scheduled", "expected", "line__id"]
    nxt = [F.lead(c).over(run).alias(f"_next_{c}") for c in carried]
    paired = stops.select(
        "journey__id", *carried, F.row_number().over(run).cast("int").alias("seq"), *nxt
    ).filter(F.col("_next__site_id").isNotNull())
    return paired.select(
        "journey__id",
        "seq",
        F.col("_site_id").alias("from_site_id"),
        F.col("_next__site_id").alias("to_site_id"),
        F.col("scheduled").alias("departs"),
        F.col("_next_scheduled").alias("arrives"),
        F.col("expected").alias("from_expected"),
        F.col("_next_expected").alias("to_expected"),
        F.col("line__id").alias("line_id"),
    )


def is_cancelled(state: Column | None = None) -> Column:
    """True when the state (default: the ``state`` column) is exactly ``CANCELLED``."""
    state = F.col("state") if state is None else state
    return F.coalesce(state == CANCELLED, F.lit(False))
