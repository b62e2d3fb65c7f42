"""The dashboard's boards: what each site shows now, and the days its board stayed empty."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavla.functions.timing import whole_seconds_between
from tavla.operators.layers import ensure_layers, materialize
from tavla.operators.records import response_summary
from tavla.operators.snapshots import is_cancelled, latest_of, of_completed_loads
from tavla.plans.sites import clean_site_names
from tavla.session import configure, read_table, storage_root

NEIGHBOURS = 5
EARTH_RADIUS_KM = 6371.0088
FIRST_REACH_KM = 1.0


def ghost_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures that vanish from a site's board before they are due without being cancelled.

    A departure is a ghost if the site had a board after its last snapshot and before it was
    due. Board times are met hour by hour, so a busy site's departures spread over its hours.
    """
    configure(spark)
    rows = of_completed_loads(read_table(spark, data_dir, "departure_rows"), read_table(spark, data_dir, "load_runs"))
    hour = lambda time: F.floor(F.unix_micros(time) / 3_600_000_000)
    boards = rows.groupBy("_site_id", hour(F.col("_ingested_at")).alias("hour")).agg(F.sort_array(F.collect_set("_ingested_at")).alias("times"))
    last = boards.groupBy("_site_id").agg(F.max(F.element_at("times", -1)).alias("last_board_at"))
    due = (
        latest_of(rows, ["line__id", "destination", "state", "scheduled", "expected"])
        .filter(~is_cancelled())
        .withColumn("due_at", F.coalesce("expected", "scheduled"))
        .join(last, "_site_id")
        .withColumn("until", F.least("due_at", "last_board_at"))
        .filter(F.col("until") > F.col("_ingested_at"))
    )
    missing = F.filter("times", lambda time: (time > F.col("_ingested_at")) & (time < F.col("due_at")))
    return (
        due.withColumn("hour", F.explode(F.sequence(hour(F.col("_ingested_at")), hour(F.col("until")))))
        .join(boards, ["_site_id", "hour"])
        .withColumn("missing", missing)
        .filter(F.size("missing") > 0)
        .groupBy(
            F.col("_site_id").alias("site_id"), F.col("journey__id").alias("journey_id"), F.col("line__id").alias("line_id"),
            "destination", "due_at", F.col("_ingested_at").alias("last_seen_at"),
        )
        .agg(F.min(F.element_at("missing", 1)).alias("missing_since"), F.sum(F.size("missing")).alias("boards_without"))
    )


def current_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mart table ``mart.current_boards``: each site's newest board in order of departure.

    Every departure carries the cleaned site name, the minutes left when the board was
    fetched and the message of its gravest disruption notice.
    """
    configure(spark)
    rows = of_completed_loads(read_table(spark, data_dir, "departure_rows"), read_table(spark, data_dir, "load_runs"))
    newest = rows.groupBy("_site_id").agg(F.max(F.struct("_ingested_at", "_request_idx", "_load_id")).alias("newest"))
    board = rows.join(
        newest.select("_site_id", "newest._request_idx", "newest._load_id"), ["_site_id", "_request_idx", "_load_id"], "left_semi"
    ).dropDuplicates(["_row_id"])
    gravity = F.struct(F.col("level").isNull(), -F.col("level"), "_idx", "_row_id")
    notices = (
        read_table(spark, data_dir, "departure_deviations")
        .filter("message IS NOT NULL")
        .join(board.select(F.col("_row_id").alias("_parent_id")), "_parent_id", "left_semi")
        .groupBy(F.col("_parent_id").alias("_row_id"))
        .agg(F.min_by("message", gravity).alias("notice"))
    )
    departs = F.coalesce("expected", "scheduled")
    position = F.row_number().over(Window.partitionBy("_site_id").orderBy(departs.asc_nulls_last(), "_idx", "_row_id"))
    names = clean_site_names(read_table(spark, data_dir, "transit_sites"))
    boards = (
        board.join(notices, "_row_id", "left")
        .select(
            F.col("_site_id").alias("site_id"),
            position.alias("position"),
            F.col("journey__id").alias("journey_id"),
            F.col("line__designation").alias("line_designation"),
            F.col("line__transport_mode").alias("transport_mode"),
            "destination",
            "state",
            "platform",
            departs.alias("departs_at"),
            F.floor(whole_seconds_between(departs, F.col("_ingested_at")) / 60).alias("minutes_left"),
            "notice",
            F.col("_ingested_at").alias("board_at"),
        )
        .join(names, "site_id", "left")
    )
    root = storage_root(spark)
    ensure_layers(spark, root)
    columns = ["site_id", "site_name", *[c for c in boards.columns if c not in ("site_id", "site_name")]]
    return materialize(spark, boards.select(*columns), "current_boards", root, "mart")


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between the coordinates of two aliased site tables."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    across = F.radians(F.col(f"{a}.longitude") - F.col(f"{b}.longitude"))
    half = F.pow(F.sin((lat_a - lat_b) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def nearest_sites(sites: DataFrame, wanted: int = NEIGHBOURS) -> DataFrame:
    """``site_id, neighbour``: the nearest other sites of each site, ties by the smaller id.

    Sites are looked up in cubes around the globe as wide as the reach, so only those in
    adjoining cubes meet. Sites with too few others within reach try again with four times
    the reach. Sites without finite coordinates take no part.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    places = sites.select(
        "site_id", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"),
        (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_KM).alias("z"),
    ).filter(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in "xyz")).checkpoint()
    open_sites, found = places, None
    for step in count():
        reach = FIRST_REACH_KM * 4**step
        everywhere = reach > 4 * EARTH_RADIUS_KM
        own = [F.floor(F.col(c) / reach).alias(f"c{c}") for c in "xyz"]
        around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
        seeking = open_sites.select("*", *own)
        for c in "xyz":
            seeking = seeking.withColumn("d", F.explode(around)).withColumn(f"c{c}", F.col(f"c{c}") + F.col("d")).drop("d")
        a, b = seeking.alias("a"), places.select("*", *own).alias("b")
        same_cube = [F.col(f"a.c{c}") == F.col(f"b.c{c}") for c in "xyz"]
        near = a.join(b, same_cube).filter("a.site_id != b.site_id").select(
            F.col("a.site_id").alias("site_id"), F.col("b.site_id").alias("neighbour"), _distance_km("a", "b").alias("km")
        )
        # The straight line is shorter than the way over ground: within reach, none is missing.
        near = near if everywhere else near.filter(F.col("km") <= reach)
        order = Window.partitionBy("site_id").orderBy("km", "neighbour")
        ranked = near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= wanted).checkpoint()
        full = ranked if everywhere else ranked.join(ranked.filter(F.col("rank") == wanted), "site_id", "left_semi")
        found = full if found is None else found.unionByName(full)
        open_sites = open_sites.join(full, "site_id", "left_anti").checkpoint()
        if everywhere or open_sites.isEmpty():
            return found.select("site_id", "neighbour")


def site_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a site's board had no departure while boards of near sites had some."""
    configure(spark)
    storage_root(spark)
    sites = read_table(spark, data_dir, "transit_sites")
    daily = (
        response_summary(read_table(spark, data_dir, "departure_responses"))
        .groupBy("site_id", F.to_date("fetched_at").alias("service_date"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if("good").alias("good_polls"),
            F.coalesce(F.sum("departure_count"), F.lit(0)).alias("departures"),
        )
        .checkpoint()
    )
    active = daily.filter("departures > 0")
    days = active.groupBy("site_id").agg(F.count("*").alias("active_days"))
    around = active.select(F.col("site_id").alias("neighbour"), "service_date", F.col("departures").alias("shown"))
    silent = daily.filter("departures = 0").join(nearest_sites(sites), "site_id").join(around, ["neighbour", "service_date"])
    return (
        silent.groupBy("site_id", "service_date", "polls", "good_polls")
        .agg(F.count("*").alias("active_neighbours"), F.sum("shown").alias("neighbour_departures"))
        .join(days, "site_id", "left")
        .withColumn("active_days", F.coalesce("active_days", F.lit(0).cast("long")))
    )


# Reference SQL (DuckDB) for the newest boards; names are cleaned as in the site dimension.
CURRENT_BOARDS_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
),
board AS (
  SELECT *, coalesce(expected, scheduled) AS departs_at FROM completed
  QUALIFY rank() OVER (PARTITION BY _site_id ORDER BY _ingested_at DESC, _request_idx DESC, _load_id DESC) = 1
),
notices AS (
  SELECT _parent_id, message FROM departure_deviations WHERE message IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _parent_id ORDER BY level DESC NULLS LAST, _idx, _row_id) = 1
)
SELECT b._site_id AS site_id, regexp_replace(nfc_normalize(s.site_name), '^\\s+|\\s+$', '', 'g') AS site_name,
       row_number() OVER (PARTITION BY b._site_id ORDER BY departs_at NULLS LAST, b._idx, b._row_id) AS position,
       journey__id AS journey_id, line__designation AS line_designation, line__transport_mode AS transport_mode,
       destination, state, platform, departs_at,
       CAST(floor((epoch_us(departs_at) - epoch_us(_ingested_at)) / 60000000) AS BIGINT) AS minutes_left,
       n.message AS notice, _ingested_at AS board_at
FROM board b LEFT JOIN transit_sites s ON s.site_id = b._site_id LEFT JOIN notices n ON n._parent_id = b._row_id
"""

# Reference SQL (DuckDB) for the neighbours.
NEAREST_SITES_SQL = """
WITH places AS (SELECT * FROM transit_sites WHERE isfinite(latitude) AND isfinite(longitude))
SELECT a.site_id, b.site_id AS neighbour
FROM places a JOIN places b ON a.site_id <> b.site_id
QUALIFY row_number() OVER (PARTITION BY a.site_id ORDER BY
  pow(sin(radians(a.latitude - b.latitude) / 2), 2)
  + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2),
  b.site_id) <= 5
"""

GHOST_DEPARTURES_SQL = """
WITH completed AS (
  SELECT DISTINCT r.* FROM departure_rows r
  WHERE r._load_id IN (SELECT load_id FROM load_runs WHERE status = 'completed')
),
latest AS (
  SELECT *, coalesce(expected, scheduled) AS due_at FROM completed WHERE journey__id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _site_id, journey__id ORDER BY _ingested_at DESC, _row_id DESC) = 1
),
boards AS (SELECT DISTINCT _site_id, _ingested_at AS board_at FROM completed)
SELECT l._site_id AS site_id, l.journey__id AS journey_id, any_value(l.line__id) AS line_id,
       any_value(l.destination) AS destination, any_value(l.due_at) AS due_at, any_value(l._ingested_at) AS last_seen_at,
       min(b.board_at) AS missing_since, count(*) AS boards_without
FROM latest l JOIN boards b ON b._site_id = l._site_id AND b.board_at > l._ingested_at AND b.board_at < l.due_at
WHERE l.state IS DISTINCT FROM 'CANCELLED'
GROUP BY 1, 2
"""
