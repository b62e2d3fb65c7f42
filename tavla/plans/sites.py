"""Site-level reports: the site dimension, busiest boards, registry against observed modes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavla.functions.text import name_key, nfc_strip, squash
from tavla.operators.snapshots import of_completed_loads
from tavla.session import configure, read_table


def clean_site_names(sites: DataFrame) -> DataFrame:
    """``site_id`` with ``site_name`` trimmed and in NFC; one row per registry row."""
    return sites.select("site_id", nfc_strip("site_name").alias("site_name"))


def site_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry sites with cleaned names, a case-insensitive key, name sharing and polling."""
    configure(spark)
    sites = read_table(spark, data_dir, "transit_sites")
    polled_ids = (
        read_table(spark, data_dir, "departure_responses")
        .select("site_id")
        .distinct()
        .withColumn("polled", F.lit(True))
    )
    cleaned = sites.withColumn("site_name_clean", squash("site_name")).withColumn(
        "name_key", name_key("site_name")
    )
    sharing = Window.partitionBy("name_key")
    return cleaned.join(polled_ids, "site_id", "left").select(
        "site_id",
        "site_name_clean",
        "name_key",
        F.count(F.lit(1)).over(sharing).alias("sites_sharing_name"),
        "short_code",
        "fare_zone",
        "latitude",
        "longitude",
        "modes",
        F.coalesce("polled", F.lit(False)).alias("polled"),
    )


def busiest_sites_daily(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top sites per UTC service day by distinct journeys on their boards."""
    configure(spark)
    rows = read_table(spark, data_dir, "departure_rows")
    runs = read_table(spark, data_dir, "load_runs")
    kept = of_completed_loads(rows, runs).filter(F.col("scheduled").isNotNull())
    pairs = kept.select(
        F.col("_site_id").alias("site_id"), F.to_date("scheduled").alias("service_date"), "journey__id"
    ).distinct()
    per_site = pairs.groupBy("site_id", "service_date").agg(F.count("journey__id").alias("departures"))
    order = Window.partitionBy("service_date").orderBy(F.col("departures").desc(), F.col("site_id"))
    ranked = per_site.withColumn("rank", F.row_number().over(order).cast("int")).filter(
        F.col("rank") <= top
    )
    names = clean_site_names(read_table(spark, data_dir, "transit_sites"))
    return ranked.join(names, "site_id", "left").select(
        "service_date", "rank", "site_id", "site_name", "departures"
    )


def site_mode_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites whose registered transport modes differ from the modes seen on their boards."""
    configure(spark)
    rows = read_table(spark, data_dir, "departure_rows")
    runs = read_table(spark, data_dir, "load_runs")
    seen = (
        of_completed_loads(rows, runs)
        .filter(F.col("line__transport_mode").isNotNull())
        .select(F.col("_site_id").alias("site_id"), F.col("line__transport_mode").alias("mode"))
        .distinct()
    )
    present = of_completed_loads(rows, runs).select(F.col("_site_id").alias("site_id")).distinct()
    observed = present.join(
        seen.groupBy("site_id").agg(F.collect_set("mode").alias("_modes")), "site_id", "left"
    ).select("site_id", F.array_sort(F.coalesce("_modes", F.array().cast("array<string>"))).alias("observed"))
    registry = read_table(spark, data_dir, "transit_sites").select(
        "site_id",
        F.array_sort(
            F.array_distinct(
                F.filter(F.coalesce("modes", F.array().cast("array<string>")), lambda m: m.isNotNull())
            )
        ).alias("registered"),
    )
    both = registry.join(observed, "site_id", "inner").filter(F.col("registered") != F.col("observed"))
    return both.select(
        "site_id",
        "registered",
        "observed",
        F.array_sort(F.array_except("registered", "observed")).alias("missing"),
        F.array_sort(F.array_except("observed", "registered")).alias("extra"),
    )



# Reference SQL (DuckDB) for the reports above.
SITE_DIMENSION_SQL = """
WITH c AS (
  SELECT *, trim(regexp_replace(nfc_normalize(site_name), '\\s+', ' ', 'g')) AS site_name_clean
  FROM transit_sites
),
k AS (SELECT *, lower(site_name_clean) AS name_key FROM c)
SELECT site_id, site_name_clean, name_key, count(*) OVER (PARTITION BY name_key) AS sites_sharing_name,
       short_code, fare_zone, latitude, longitude, modes,
       site_id IN (SELECT site_id FROM departure_responses) AS polled
FROM k
"""

BUSIEST_SITES_DAILY_SQL = """
WITH completed AS (
  SELECT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed') AND r.scheduled IS NOT NULL
),
per_site AS (
  SELECT _site_id AS site_id, CAST(timezone('UTC', scheduled) AS DATE) AS service_date,
         count(DISTINCT journey__id) AS departures
  FROM completed GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY service_date ORDER BY departures DESC, site_id) AS INTEGER)
    AS rank FROM per_site
)
SELECT r.service_date, r.rank, r.site_id, trim(nfc_normalize(s.site_name)) AS site_name, r.departures
FROM ranked r LEFT JOIN transit_sites s ON s.site_id = r.site_id
WHERE r.rank <= 10
"""

SITE_MODE_MISMATCH_SQL = """
WITH completed AS (
  SELECT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
),
obs AS (
  SELECT _site_id AS site_id,
         list_sort(coalesce(list(DISTINCT line__transport_mode) FILTER (WHERE line__transport_mode IS NOT NULL),
                            []::VARCHAR[])) AS observed
  FROM completed GROUP BY 1
),
reg AS (
  SELECT site_id, list_sort(list_distinct(list_filter(coalesce(modes, []::VARCHAR[]), lambda m: m IS NOT NULL)))
    AS registered
  FROM transit_sites
)
SELECT site_id, registered, observed,
       list_sort(list_filter(registered, lambda m: NOT list_contains(observed, m))) AS missing,
       list_sort(list_filter(observed, lambda m: NOT list_contains(registered, m))) AS extra
FROM reg JOIN obs USING (site_id)
WHERE registered <> observed
"""
