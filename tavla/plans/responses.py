"""Jobs over the request list and the landed responses.

Every job here reads its tables from ``data_dir`` and returns a DataFrame. Bodies are
decoded and checked in the JVM; for counting jobs only a small per-response summary is
shuffled (see :func:`tavla.operators.records.response_summary`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavla.operators.records import response_summary
from tavla.session import configure, fresh_location, read_table
from tavla.sources.fetch import DEFAULT_TIMEOUT, Connections, fetch, http_get
from tavla.sources.landed import OUTCOME_CLIENT, OUTCOME_SERVER, OUTCOME_TRANSPORT, RESPONSE_KEY
from tavla.sources.requests import DEFAULT_URL_TEMPLATE, build_requests
from tavla.sources.status import classify_status


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def site_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures ingested per requested site and UTC day of fetch, from landed responses.

    A response counts once per (load_id, request_idx) when its status is 200 and its body
    passes the strict checks; each element of its ``departures`` array is one departure.
    """
    configure(spark)
    summary = response_summary(read_table(spark, data_dir, "departure_responses"))
    return (
        summary.filter(F.col("good"))
        .groupBy("site_id", F.to_date("fetched_at").alias("ingest_date"))
        .agg(F.sum("departure_count").cast("bigint").alias("departures"))
        .filter(F.col("departures") > 0)
    )


def request_fanout(
    spark: SparkSession, data_dir: str, url_template: str = DEFAULT_URL_TEMPLATE
) -> DataFrame:
    """One board request per site-key row, repeated keys kept, with its URL."""
    configure(spark)
    return build_requests(read_table(spark, data_dir, "site_keys"), url_template)


def keyed_fetch(
    spark: SparkSession,
    data_dir: str,
    transport=http_get,
    session_factory=Connections,
    timeout: float = DEFAULT_TIMEOUT,
    url_template: str = DEFAULT_URL_TEMPLATE,
    landing: str | None = None,
) -> DataFrame:
    """Fetch the board of every planned request over HTTP and land each response once."""
    configure(spark)
    requests = build_requests(read_table(spark, data_dir, "site_keys"), url_template)
    target = landing or fresh_location(spark, "landed-responses")
    return fetch(requests, target, transport, session_factory, timeout)


def status_check(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Classify each distinct landed response by HTTP outcome.

    Only keys and status are shuffled to drop copies; bodies travel only for the
    rejected responses, which are written with their outcome to a quarantine table
    (Parquet at ``quarantine_path``, a fresh folder under the storage root by default).
    """
    configure(spark)
    landed = read_table(spark, data_dir, "departure_responses")
    distinct = landed.select(*RESPONSE_KEY, "site_id", "status").dropDuplicates(RESPONSE_KEY)
    classified = classify_status(distinct)
    rejected = classify_status(
        landed.filter(F.col("status").isNull() | (F.col("status") != 200)).dropDuplicates(RESPONSE_KEY)
    ).filter(~F.col("accepted"))
    target = quarantine_path or fresh_location(spark, "status-quarantine")
    rejected.write.parquet(target)
    return classified.select("load_id", "request_idx", "site_id", "status", "outcome", "accepted")


def body_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each accepted body, with its departure count when the body is usable."""
    configure(spark)
    summary = response_summary(
        read_table(spark, data_dir, "departure_responses").filter(F.col("status") == 200)
    )
    return summary.select("load_id", "request_idx", "site_id", "verdict", "departure_count")


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day of fetch: polls landed and how they failed."""
    configure(spark)
    summary = response_summary(read_table(spark, data_dir, "departure_responses"))
    ok = F.col("good")
    return summary.groupBy("site_id", F.to_date("fetched_at").alias("poll_date")).agg(
        F.count(F.lit(1)).alias("polls"),
        _count_if(ok).alias("ok"),
        _count_if((F.col("status") == 200) & ~ok).alias("bad_body"),
        _count_if(F.col("outcome") == OUTCOME_CLIENT).alias("client_errors"),
        _count_if(F.col("outcome") == OUTCOME_SERVER).alias("server_errors"),
        _count_if(F.col("outcome") == OUTCOME_TRANSPORT).alias("transport_errors"),
        _count_if(ok & (F.col("departure_count") == 0)).alias("empty_boards"),
    )


def load_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each planned load against what landed: missing, copied and good responses."""
    configure(spark)
    keys = read_table(spark, data_dir, "site_keys").select("load_id", "request_idx")
    responses = read_table(spark, data_dir, "departure_responses")
    copies = responses.groupBy(*RESPONSE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    good = response_summary(responses).select(*RESPONSE_KEY, "good")
    landed = copies.join(good, RESPONSE_KEY, "left")
    per_load = (
        keys.join(landed, RESPONSE_KEY, "left")
        .groupBy("load_id")
        .agg(
            F.count(F.lit(1)).alias("planned"),
            F.count("copies").alias("landed"),
            F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("copy_rows"),
            _count_if(F.col("good")).alias("ok_responses"),
        )
    )
    return per_load.select(
        "load_id",
        "planned",
        "landed",
        (F.col("planned") - F.col("landed")).alias("missing"),
        (F.col("copy_rows") - F.col("landed")).alias("duplicate_copies"),
        "ok_responses",
        (F.col("ok_responses") == F.col("planned")).alias("ingestable"),
    )


def unknown_site_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested site keys missing from the site registry, with request counts and span."""
    configure(spark)
    keys = read_table(spark, data_dir, "site_keys")
    sites = read_table(spark, data_dir, "transit_sites").select("site_id")
    return (
        keys.join(sites, "site_id", "left_anti")
        .groupBy("site_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("load_id").alias("loads"),
            F.min("planned_at").alias("first_planned_at"),
            F.max("planned_at").alias("last_planned_at"),
        )
    )


def board_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site: good responses, mean and largest board, share of empty boards, longest body."""
    configure(spark)
    summary = response_summary(
        read_table(spark, data_dir, "departure_responses").filter(F.col("status") == 200)
    ).filter(F.col("good"))
    return summary.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.avg("departure_count").alias("avg_departures"),
        F.max("departure_count").alias("max_departures"),
        F.avg(F.when(F.col("departure_count") == 0, 1.0).otherwise(0.0)).alias("empty_share"),
        F.max("body_chars").alias("max_body_chars"),
    )


def poll_gaps(spark: SparkSession, data_dir: str, threshold_hours: float = 6.0) -> DataFrame:
    """Gaps longer than the threshold between successive successful fetches of a site.

    The ordered scan is split by UTC day, so a heavily polled site is spread over many
    tasks: gaps inside a day come from a window over (site, day), and gaps across days
    pair each day's first fetch with the last fetch of the site's previous polled day.
    """
    configure(spark)
    fetches = (
        read_table(spark, data_dir, "departure_responses")
        .filter(F.col("status") == 200)
        .select("site_id", "fetched_at", F.to_date("fetched_at").alias("day"))
        .distinct()
    )
    in_day = Window.partitionBy("site_id", "day").orderBy("fetched_at")
    within = fetches.select(
        "site_id",
        F.lag("fetched_at").over(in_day).alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    days = fetches.groupBy("site_id", "day").agg(
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")
    )
    by_day = Window.partitionBy("site_id").orderBy("day")
    across = days.select(
        "site_id",
        F.lag("last_fetch").over(by_day).alias("gap_start"),
        F.col("first_fetch").alias("gap_end"),
    ).filter(F.col("gap_start").isNotNull())
    threshold_us = int(threshold_hours * 3600 * 1_000_000)
    return (
        within.unionByName(across)
        .filter(F.unix_micros("gap_end") - F.unix_micros("gap_start") > threshold_us)
        .select(
            "site_id",
            "gap_start",
            "gap_end",
            F.floor((F.unix_micros("gap_end") - F.unix_micros("gap_start")) / 1_000_000)
            .cast("bigint")
            .alias("gap_seconds"),
        )
    )


def fetch_latency_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after its planned start each load fetched its boards.

    Per load of the request list: requests, landed (requests with a landed response,
    copies once), and the least, mean and greatest seconds from ``planned_at`` to
    ``fetched_at`` over the landed requests, plus the span from first to last fetch.
    A growing latency or span shows the poller falling behind its schedule.
    """
    configure(spark)
    keys = read_table(spark, data_dir, "site_keys").select(*RESPONSE_KEY, "planned_at")
    fetched = (
        read_table(spark, data_dir, "departure_responses")
        .groupBy(*RESPONSE_KEY)
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    lag = (F.unix_micros("fetched_at") - F.unix_micros("planned_at")) / F.lit(1_000_000.0)
    return (
        keys.join(fetched, RESPONSE_KEY, "left")
        .groupBy("load_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count("fetched_at").alias("landed"),
            F.min(lag).alias("min_latency_seconds"),
            F.avg(lag).alias("avg_latency_seconds"),
            F.max(lag).alias("max_latency_seconds"),
            (
                (F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at")))
                / F.lit(1_000_000.0)
            ).alias("fetch_span_seconds"),
        )
    )


# Reference SQL (DuckDB) for the jobs that do not read response bodies.
REQUEST_FANOUT_SQL = """
SELECT request_idx, load_id, site_id,
       replace('https://api.example.invalid/v1/sites/{id}/departures', '{id}', CAST(site_id AS VARCHAR)) AS url
FROM site_keys
"""

STATUS_CHECK_SQL = """
WITH d AS (SELECT DISTINCT ON (load_id, request_idx) * FROM departure_responses)
SELECT load_id, request_idx, site_id, status,
       CASE WHEN status IS NULL THEN 'transport_error' WHEN status = 200 THEN 'ok'
            WHEN status BETWEEN 400 AND 499 THEN 'client_error'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS outcome,
       coalesce(status = 200, false) AS accepted
FROM d
"""

UNKNOWN_SITE_REQUESTS_SQL = """
SELECT site_id, count(*) AS requests, count(DISTINCT load_id) AS loads,
       min(planned_at) AS first_planned_at, max(planned_at) AS last_planned_at
FROM site_keys k
WHERE NOT EXISTS (SELECT 1 FROM transit_sites s WHERE s.site_id = k.site_id)
GROUP BY site_id
"""

POLL_GAPS_SQL = """
WITH f AS (SELECT DISTINCT site_id, fetched_at FROM departure_responses WHERE status = 200),
g AS (SELECT site_id, lag(fetched_at) OVER (PARTITION BY site_id ORDER BY fetched_at) AS gap_start,
             fetched_at AS gap_end FROM f)
SELECT site_id, gap_start, gap_end, floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0)::BIGINT AS gap_seconds
FROM g WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > CAST(6 AS BIGINT) * 3600 * 1000000
"""

FETCH_LATENCY_BY_LOAD_SQL = """
WITH f AS (SELECT load_id, request_idx, min(fetched_at) AS fetched_at FROM departure_responses GROUP BY 1, 2),
j AS (SELECT k.load_id, k.planned_at, f.fetched_at FROM site_keys k LEFT JOIN f USING (load_id, request_idx))
SELECT load_id, count(*) AS requests, count(fetched_at) AS landed,
       min((epoch_us(fetched_at) - epoch_us(planned_at)) / 1000000.0) AS min_latency_seconds,
       avg((epoch_us(fetched_at) - epoch_us(planned_at)) / 1000000.0) AS avg_latency_seconds,
       max((epoch_us(fetched_at) - epoch_us(planned_at)) / 1000000.0) AS max_latency_seconds,
       (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1000000.0 AS fetch_span_seconds
FROM j GROUP BY load_id
"""
