"""The layered models and the jobs that change staged tables in place.

Source tables are registered as external tables over the landed Parquet files, so the
models read them through the catalog like any transform or BI user would:
``staging.departure_rows``, ``staging.load_runs`` and ``staging.transit_sites``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavla.functions.timing import delay_seconds
from tavla.operators.layers import (
    delete_rows,
    ensure_layers,
    insert_rows,
    materialize,
    register_external,
    rewrite_table,
    update_rows,
)
from tavla.operators.load import replace_partitions
from tavla.operators.normalize import RAW_TABLE
from tavla.operators.snapshots import COMPLETED, latest_of, of_completed_loads
from tavla.plans.ingest import fresh_schema, ingest
from tavla.plans.sites import clean_site_names
from tavla.session import configure, fresh_location, read_table, storage_root

SOURCES = ("departure_rows", "load_runs", "transit_sites", "departure_deviations")

# Staging model stg_departures: rows of completed loads, each stored row once. Copies of
# a row are identical, so any one may stay; columns that a reader leaves out are not read.
STG_DEPARTURES_SQL = f"""
SELECT * EXCEPT (_copy) FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r._row_id ORDER BY r._load_id) AS _copy
  FROM staging.departure_rows AS r
  LEFT SEMI JOIN staging.load_runs AS l
    ON r._load_id = l.load_id AND l.status = '{COMPLETED}'
) WHERE _copy = 1
"""

# Payload of a staged row that the fact table keeps from its latest snapshot.
FACT_SOURCE_COLUMNS = [
    "line__id",
    "line__designation",
    "line__transport_mode",
    "direction_code",
    "destination",
    "state",
    "scheduled",
    "expected",
    "platform",
]

FACT_COLUMNS = [
    "site_id",
    "journey_id",
    "line_id",
    "line_designation",
    "transport_mode",
    "direction_code",
    "destination",
    "state",
    "scheduled",
    "expected",
    "platform",
    "delay_seconds",
    "snapshot_count",
    "first_seen_at",
    "last_seen_at",
]


def register_sources(spark: SparkSession, data_dir: str, names=SOURCES) -> None:
    """Define the landed tables of ``data_dir`` as external tables in ``staging``."""
    root = storage_root(spark)
    ensure_layers(spark, root)
    for name in names:
        register_external(spark, f"staging.{name}", f"{data_dir.rstrip('/')}/{name}.parquet")


def fact_departures(latest: DataFrame) -> DataFrame:
    """Fact rows from latest snapshots (see :func:`latest_of`), keeping the tie-break id."""
    return latest.select(
        F.col("_site_id").alias("site_id"),
        F.col("journey__id").alias("journey_id"),
        F.col("line__id").alias("line_id"),
        F.col("line__designation").alias("line_designation"),
        F.col("line__transport_mode").alias("transport_mode"),
        "direction_code",
        "destination",
        "state",
        "scheduled",
        "expected",
        "platform",
        delay_seconds().alias("delay_seconds"),
        "snapshot_count",
        "first_seen_at",
        "last_seen_at",
        F.col("_row_id").alias("latest_row_id"),
    )


def site_daily(staged: DataFrame, names: DataFrame, *more: Column) -> DataFrame:
    """Snapshots and distinct journeys per site and UTC ingestion day, with site names.

    ``more`` are further aggregates to report.
    """
    counts = staged.groupBy(
        F.col("_site_id").alias("site_id"), F.to_date("_ingested_at").alias("ingest_date")
    ).agg(
        F.count(F.lit(1)).alias("departures"),
        F.countDistinct("journey__id").alias("distinct_journeys"),
        *more,
    )
    return counts.join(names, "site_id", "left").select(
        "site_id", "ingest_date", "site_name", *counts.columns[2:]
    )


def build_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    register_sources(spark, data_dir)
    return materialize(spark, STG_DEPARTURES_SQL, "stg_departures", storage_root(spark), "staging")


def build_warehouse(spark: SparkSession) -> DataFrame:
    staged = spark.table("staging.stg_departures")
    # The staging view shows each row once.
    fact = fact_departures(latest_of(staged, FACT_SOURCE_COLUMNS, copies=False)).drop("latest_row_id")
    return materialize(spark, fact, "fct_departures", storage_root(spark), "warehouse")


def build_mart(spark: SparkSession) -> DataFrame:
    staged = spark.table("staging.stg_departures")
    names = clean_site_names(spark.table("staging.transit_sites"))
    return materialize(spark, site_daily(staged, names), "site_daily", storage_root(spark), "mart")


def staging_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging model ``staging.stg_departures``: a view of completed rows, each once."""
    return build_staging(spark, data_dir)


def warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse model ``warehouse.fct_departures``: latest snapshot per site and journey."""
    build_staging(spark, data_dir)
    return build_warehouse(spark)


def mart_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart model ``mart.site_daily``: snapshots per site and UTC day, for BI readers."""
    build_staging(spark, data_dir)
    return build_mart(spark)


def layered_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging, then warehouse, then mart, and list each model with its row count."""
    built = [
        ("staging", "stg_departures", "view", build_staging(spark, data_dir)),
        ("warehouse", "fct_departures", "table", build_warehouse(spark)),
        ("mart", "site_daily", "table", build_mart(spark)),
    ]
    listing = None
    for layer, name, kind, frame in built:
        row = frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("name"), F.lit(kind).alias("kind"), "row_count"
        )
        listing = row if listing is None else listing.unionByName(row)
    return listing


def nightly_refresh(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Load the planned boards, then rebuild the view, the warehouse and the mart over all loads.

    New loads go to the staged table ``table`` (by default one made for the run). The view
    ``staging.stg_departures`` shows the stored rows together with them; a new load takes
    the place of stored rows of the same load id. Repeating a refresh changes nothing.
    """
    configure(spark)
    register_sources(spark, data_dir)
    root = storage_root(spark)
    table = table or f"{fresh_schema(spark, 'staging')}.{RAW_TABLE}"
    ingest(spark, read_table(spark, data_dir, "site_keys"), read_table(spark, data_dir, "departure_responses"), table)
    loaded = set(spark.table(table).columns)
    stored = spark.table("staging.departure_rows").schema
    own = ", ".join(f"`{f.name}`" for f in stored)
    new = ", ".join(f"`{f.name}`" if f.name in loaded else f"CAST(NULL AS {f.dataType.simpleString()})" for f in stored)
    both = f"""
SELECT {own}, false AS _new FROM ({STG_DEPARTURES_SQL}) AS s
LEFT ANTI JOIN {table}_log AS n ON s._load_id = n.load_id
UNION ALL
SELECT {new}, true AS _new FROM {table} AS t
LEFT SEMI JOIN {table}_log AS n ON t._load_id = n.load_id
"""
    staged = materialize(spark, both, "stg_departures", root, "staging")
    build_warehouse(spark)
    mart = site_daily(
        staged.filter("_site_id IS NOT NULL AND _ingested_at IS NOT NULL"),
        clean_site_names(spark.table("staging.transit_sites")),
        F.count_if("_new").alias("new_departures"),
    )
    return materialize(spark, mart, "site_daily", root, "mart")


def merge_fact(stored: DataFrame, increment: DataFrame) -> DataFrame:
    """Upsert fact rows by (site_id, journey_id).

    The newer latest snapshot, by (last_seen_at, latest_row_id), supplies the columns,
    so a late load never overwrites a newer snapshot; counts add up and the seen times
    widen. Both inputs must carry ``latest_row_id`` and count disjoint rows.
    """
    key = ["site_id", "journey_id"]
    payload = [c for c in FACT_COLUMNS if c not in key + ["snapshot_count", "first_seen_at", "last_seen_at"]]
    a = stored.alias("a")
    b = increment.alias("b")
    joined = a.join(b, [F.col(f"a.{k}") == F.col(f"b.{k}") for k in key], "full_outer")
    b_newer = F.col("a.site_id").isNull() | (
        F.col("b.site_id").isNotNull()
        & (
            F.struct(F.col("b.last_seen_at"), F.col("b.latest_row_id"))
            > F.struct(F.col("a.last_seen_at"), F.col("a.latest_row_id"))
        )
    )

    def pick(c: str):
        return F.when(b_newer, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)

    return joined.select(
        *[F.coalesce(F.col(f"a.{k}"), F.col(f"b.{k}")).alias(k) for k in key],
        *[pick(c) for c in payload],
        (F.coalesce(F.col("a.snapshot_count"), F.lit(0)) + F.coalesce(F.col("b.snapshot_count"), F.lit(0))).alias(
            "snapshot_count"
        ),
        F.least(F.col("a.first_seen_at"), F.col("b.first_seen_at")).alias("first_seen_at"),
        F.greatest(F.col("a.last_seen_at"), F.col("b.last_seen_at")).alias("last_seen_at"),
        pick("latest_row_id"),
    )


def incremental_fact_merge(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Build the fact table from loads started before ``cutoff``, then merge the rest in.

    The stored table ``warehouse.fct_departures_incremental`` is first built from the
    earlier loads; the later loads' latest snapshots are then merged into it by key.
    The result equals a full rebuild for any cutoff. Without ``cutoff`` the median
    load start time is used.
    """
    configure(spark)
    register_sources(spark, data_dir, ("departure_rows", "load_runs"))
    rows = spark.table("staging.departure_rows")
    runs = spark.table("staging.load_runs")
    if cutoff is None:
        cutoff = runs.agg(
            F.date_format(
                F.timestamp_micros(F.percentile_approx(F.unix_micros("started_at"), 0.5)),
                "yyyy-MM-dd HH:mm:ss.SSSSSS",
            ).alias("c")
        ).first()["c"]
    before = F.col("started_at") < F.to_timestamp(F.lit(cutoff))
    early_runs = runs.filter(before)
    late_runs = runs.filter(~F.coalesce(before, F.lit(False)))
    root = storage_root(spark)
    name = "fct_departures_incremental"
    stored = materialize(
        spark, fact_departures(latest_of(of_completed_loads(rows, early_runs), FACT_SOURCE_COLUMNS)), name, root, "warehouse"
    )
    increment = fact_departures(latest_of(of_completed_loads(rows, late_runs), FACT_SOURCE_COLUMNS))
    merged = rewrite_table(spark, f"warehouse.{name}", merge_fact(stored, increment), root)
    return merged.select(*FACT_COLUMNS)


def retention_purge(spark: SparkSession, data_dir: str, cutoff: str | None = None) -> DataFrame:
    """Delete raw rows ingested before ``cutoff`` and the child rows they leave parentless.

    A child row goes only when its parent id matches a deleted row and no kept row;
    other children, orphans included, stay. Both tables keep their names and are
    rewritten copy-on-write. Without ``cutoff``, rows older than 14 days before the
    newest ingestion are purged.
    """
    configure(spark)
    register_sources(spark, data_dir, ("departure_rows", "departure_deviations"))
    rows = spark.table("staging.departure_rows")
    children = spark.table("staging.departure_deviations")
    if cutoff is None:
        cutoff = rows.agg(
            F.date_format(F.max("_ingested_at") - F.expr("INTERVAL 14 DAYS"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("c")
        ).first()["c"]
    old = F.coalesce(F.col("_ingested_at") < F.to_timestamp(F.lit(cutoff)), F.lit(False))
    kept_ids = rows.filter(~old).select(F.col("_row_id").alias("_parent_id")).distinct()
    gone_ids = rows.filter(old).select(F.col("_row_id").alias("_parent_id")).distinct().join(
        kept_ids, "_parent_id", "left_anti"
    )
    before_rows = rows.count()
    before_children = children.count()
    root = fresh_location(spark, "retention")
    kept_children = children.join(gone_ids, "_parent_id", "left_anti")
    new_children = rewrite_table(spark, "staging.departure_deviations", kept_children, root)
    new_rows = rewrite_table(spark, "staging.departure_rows", rows.filter(~old), root)
    after_rows = new_rows.count()
    after_children = new_children.count()
    return spark.createDataFrame(
        [
            ("departure_rows", before_rows, before_rows - after_rows, after_rows),
            ("departure_deviations", before_children, before_children - after_children, after_children),
        ],
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def change_rows(
    spark: SparkSession,
    table: str,
    old_site: int,
    new_site: int,
    bad_load: str,
    inserts: DataFrame,
) -> DataFrame:
    """Renumber a site, delete one load's rows and insert rows, in that order, in place.

    Conditions that are null neither update nor delete. The table keeps its name and
    schema. In a table partitioned by ``_load_id`` only the loads concerned are replaced:
    those with rows of the old site, the deleted one and those of the inserted rows. Any
    other table is written anew, copy on write, and repointed.
    """
    current = spark.table(table)

    def changed(rows: DataFrame) -> DataFrame:
        renumbered = update_rows(rows, F.col("_site_id") == F.lit(old_site), {"_site_id": F.lit(new_site).cast("bigint")})
        return insert_rows(delete_rows(renumbered, F.col("_load_id") == F.lit(bad_load)), inserts)

    if "_load_id" not in [c.name for c in spark.catalog.listColumns(table) if c.isPartition]:
        return rewrite_table(spark, table, changed(current), fresh_location(spark, "row-changes"))
    renumbered = current.filter(F.col("_site_id") == old_site).select("_load_id")
    named = spark.createDataFrame([(bad_load,)], "_load_id string").unionByName(insert_rows(current.limit(0), inserts).select("_load_id"))
    storage_root(spark)
    loads = renumbered.unionByName(named).distinct().withColumnRenamed("_load_id", "load_id").checkpoint(eager=True)
    replace_partitions(spark, table, loads, changed(current.join(loads, F.col("_load_id").eqNullSafe(F.col("load_id")), "left_semi")))
    return spark.table(table)


# Reference SQL (DuckDB) for the models, over the landed tables as views.
STAGED_ROWS_CTE = """
stg AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
)
"""

STAGING_VIEW_SQL = f"WITH {STAGED_ROWS_CTE} SELECT * FROM stg"

FCT_DEPARTURES_SQL = f"""
WITH {STAGED_ROWS_CTE},
pairs AS (
  SELECT *, row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at DESC, _row_id DESC) AS rn,
         count(*) OVER (PARTITION BY _site_id, journey__id) AS snapshot_count,
         min(_ingested_at) OVER (PARTITION BY _site_id, journey__id) AS first_seen_at,
         max(_ingested_at) OVER (PARTITION BY _site_id, journey__id) AS last_seen_at
  FROM stg WHERE journey__id IS NOT NULL
)
SELECT _site_id AS site_id, journey__id AS journey_id, line__id AS line_id, line__designation AS line_designation,
       line__transport_mode AS transport_mode, direction_code, destination, state, scheduled, expected, platform,
       floor(epoch(expected) - epoch(scheduled))::BIGINT AS delay_seconds,
       snapshot_count, first_seen_at, last_seen_at
FROM pairs WHERE rn = 1
"""

SITE_DAILY_SQL = f"""
WITH {STAGED_ROWS_CTE}
SELECT s._site_id AS site_id, CAST(timezone('UTC', s._ingested_at) AS DATE) AS ingest_date,
       any_value(trim(nfc_normalize(t.site_name))) AS site_name,
       count(*) AS departures, count(DISTINCT s.journey__id) AS distinct_journeys
FROM stg s LEFT JOIN transit_sites t ON t.site_id = s._site_id
GROUP BY 1, 2
"""

LAYERED_BUILD_SQL = f"""
WITH {STAGED_ROWS_CTE}
SELECT 'staging' AS layer, 'stg_departures' AS name, 'view' AS kind, count(*) AS row_count FROM stg
UNION ALL
SELECT 'warehouse', 'fct_departures', 'table',
       count(*) FROM (SELECT DISTINCT _site_id, journey__id FROM stg WHERE journey__id IS NOT NULL)
UNION ALL
SELECT 'mart', 'site_daily', 'table',
       count(*) FROM (SELECT DISTINCT _site_id, CAST(timezone('UTC', _ingested_at) AS DATE) FROM stg)
"""

RETENTION_PURGE_SQL = """
WITH cutoff AS (SELECT max(_ingested_at) - INTERVAL 14 DAYS AS c FROM departure_rows),
gone AS (
  SELECT DISTINCT _row_id FROM departure_rows WHERE _ingested_at < (SELECT c FROM cutoff)
  EXCEPT
  SELECT DISTINCT _row_id FROM departure_rows WHERE _ingested_at >= (SELECT c FROM cutoff)
)
SELECT 'departure_rows' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE _ingested_at < (SELECT c FROM cutoff)) AS rows_deleted,
       count(*) FILTER (WHERE NOT (_ingested_at < (SELECT c FROM cutoff))) AS rows_after
FROM departure_rows
UNION ALL
SELECT 'departure_deviations', count(*),
       count(*) FILTER (WHERE _parent_id IN (SELECT _row_id FROM gone)),
       count(*) FILTER (WHERE _parent_id NOT IN (SELECT _row_id FROM gone))
FROM departure_deviations
"""
