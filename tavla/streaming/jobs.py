"""Structured Streaming versions of the ingest and upkeep jobs.

Every job reads a landed table as a file stream, keeps its state (seen keys, window
counts) in the checkpoint folder, and writes each micro-batch idempotently: sinks are
partitioned by the micro-batch id and a replayed batch overwrites its own partition,
so a restart neither loses nor repeats rows. ``trigger(availableNow=True)`` processes
everything landed so far and stops; the same queries run continuously with any other
trigger.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tavla.functions.timing import delay_seconds
from tavla.operators.load import add_columns, create_table, evolve, replace_partitions, texts_as_stored
from tavla.operators.normalize import (
    RAW_TABLE,
    departure_fields,
    fields_of,
    flatten_records,
    groups_with_collisions,
    nested_tables,
    summarize_fields,
)
from tavla.operators.records import assess_responses, explode_departures
from tavla.operators.snapshots import COMPLETED, SNAPSHOT_ORDER
from tavla.session import configure, fresh_location, read_table, set_aside, storage_root
from tavla.sources.landed import RESPONSE_KEY

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH = "_batch"


def _prepare(spark: SparkSession) -> None:
    configure(spark)
    # Seen-key state grows with the keys, so keep it in RocksDB (on local disk, spilled
    # and snapshotted to the checkpoint) rather than on the JVM heap.
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) in (None, ""):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the landed table ``<data_dir>/<name>.parquet`` with its stored schema.

    The table may be one file or a folder of part files. A plain path would have to be a
    folder; as a pattern, which matches just this name, it may be either.
    """
    schema = read_table(spark, data_dir, name).schema
    return folder_stream(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]", schema, files_per_trigger)


def folder_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Stream every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing whatever an earlier try of it wrote."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def run_available(writer, checkpoint: str) -> None:
    """Run a stream writer over everything landed so far and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _exists(spark: SparkSession, path: str, kind: str = "parquet") -> bool:
    """True once a folder holds readable output, as a rule Parquet."""
    try:
        spark.read.format(kind).load(path).schema
    except AnalysisException:
        return False
    return True


# --- response de-duplication -------------------------------------------------------


def dedup_responses(stream: DataFrame) -> DataFrame:
    """Pass the first arriving row of each (load_id, request_idx); drop copies however late."""
    return stream.dropDuplicates(RESPONSE_KEY)


def stream_response_dedup(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Each landed response once, however often and whenever it lands; a Parquet sink."""
    _prepare(spark)
    root = root or fresh_location(spark, "stream-dedup")
    stream = table_stream(spark, data_dir, "departure_responses", files_per_trigger)
    writer = dedup_responses(stream).writeStream.format("parquet").option("path", f"{root}/responses")
    run_available(writer, f"{root}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{root}/responses")


# --- windowed counts ---------------------------------------------------------------


def window_counts(stream: DataFrame, minutes: int = 15) -> DataFrame:
    """Good responses and their departures per site in tumbling event-time windows.

    Every window stays open, so any late row still counts.
    """
    good = assess_responses(dedup_responses(stream)).filter(F.col("good"))
    return good.groupBy("site_id", F.window("fetched_at", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum("departure_count").cast("bigint").alias("departures"),
    ).select(
        "site_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "responses",
        "departures",
    )


def latest_versions(updates: DataFrame, key: list[str]) -> DataFrame:
    """The newest update of each key across micro-batches."""
    newest = F.max_by(F.struct(*[c for c in updates.columns if c not in key + [BATCH]]), F.col(BATCH))
    return updates.groupBy(*key).agg(newest.alias("_v")).select(*key, "_v.*")


def stream_site_windows(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Per site, good responses and departures in 15-minute windows of fetch time.

    No watermark bounds the state, so rows landing days late still count; the update
    stream writes each changed window's new totals, and the table keeps the newest.
    """
    _prepare(spark)
    root = root or fresh_location(spark, "stream-windows")
    counts = window_counts(table_stream(spark, data_dir, "departure_responses", files_per_trigger))
    sink = f"{root}/window_counts"
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, sink, batch_id)
    )
    run_available(writer, f"{root}/checkpoint")
    if not _exists(spark, sink):
        return spark.createDataFrame([], counts.schema)
    return latest_versions(spark.read.parquet(sink), ["site_id", "window_start"])


# --- streaming ingest --------------------------------------------------------------


def quarantine_reason(assessed: DataFrame) -> F.Column:
    """Why a response is set aside: its HTTP outcome, or its body verdict for status 200."""
    return F.when(F.col("status") == 200, F.col("verdict")).otherwise(F.col("outcome"))


def _batch_table(spark: SparkSession, path: str, known: StructType) -> str:
    """The catalog table over the micro-batches in ``path``, which keeps their schema.

    It begins with the columns ``known``. Only where a new session's catalog has lost the
    table is the schema read from the files again, once.
    """
    name = path.rpartition("/")[2]
    table = f"default.{name}_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    if not spark.catalog.tableExists(table):
        written = _exists(spark, path)
        if written:
            known = spark.read.option("mergeSchema", "true").parquet(path).drop(BATCH).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in known.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}, {BATCH} bigint) USING parquet PARTITIONED BY ({BATCH}) LOCATION '{path}'")
        if written:
            spark.sql(f"MSCK REPAIR TABLE {table}")
    return table


def _write_fitted(spark: SparkSession, path: str, known: DataFrame, build, batch_id: int) -> None:
    """Write the batch that ``build`` makes for the stored schema (at first: of ``known``)."""
    table = _batch_table(spark, path, known.schema)
    stored = spark.table(table).drop(BATCH).schema
    fitted, added = evolve(stored, build(stored))
    add_columns(spark, table, added)
    write_batch(fitted, path, batch_id)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({BATCH} = {batch_id})")
    spark.catalog.refreshTable(table)


def _ingest_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    storage_root(spark)
    # Every evaluation of the batch would run the stream's de-duplication again.
    assessed = set_aside(assess_responses(batch), "checked-responses")
    departures = explode_departures(assessed.filter(F.col("good")))
    request = ["_load_id", "_request_idx"]
    found = summarize_fields(departures)
    # A response can only clash where fields of the whole batch do, so most batches need no summary by response.
    clashing = None
    if not groups_with_collisions(found.withColumn(BATCH, F.lit(batch_id)), [BATCH]).isEmpty():
        found = summarize_fields(departures, carry=request)
        clashing = set_aside(groups_with_collisions(found, request), "clashing-responses")
        found, departures = (frame.join(clashing, request, "left_anti") for frame in (found, departures))
    judged = assessed.withColumn("clashes", F.lit(None).cast("boolean"))
    if clashing is not None:
        clashes = clashing.toDF(*RESPONSE_KEY).withColumn("clashes", F.lit(True))
        judged = assessed.join(clashes, RESPONSE_KEY, "left").withColumn("good", F.col("good") & F.col("clashes").isNull())
    write_batch(judged.select(*RESPONSE_KEY, "site_id", "good", "departure_count"), f"{root}/response_log", batch_id)
    reason = F.when(F.col("clashes"), "name_collision").otherwise(quarantine_reason(judged))
    write_batch(
        judged.filter(~F.col("good")).select(
            "request_idx", "load_id", "site_id", "status", "body", "fetched_at", reason.alias("reason")
        ),
        f"{root}/quarantine",
        batch_id,
    )
    if departures.isEmpty():
        return
    fields = fields_of(found)
    known = departure_fields([])
    _write_fitted(
        spark, f"{root}/{RAW_TABLE}", flatten_records(departures, known),
        lambda stored: flatten_records(departures, texts_as_stored(stored, fields, RAW_TABLE)), batch_id,
    )
    expected = nested_tables(departures, known)
    for name, child in nested_tables(departures, fields).items():
        _write_fitted(
            spark, f"{root}/{name}", expected.get(name, child),
            lambda stored, name=name: nested_tables(departures, texts_as_stored(stored, fields, name))[name], batch_id,
        )


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_trigger: int | None = None,
    landed: DataFrame | None = None,
) -> DataFrame:
    """Ingest landed responses as a stream into raw, child, quarantine and response tables.

    Each response is taken once (stream de-duplication state). A good response adds its
    departures to ``departures_raw`` and deviations to ``departures_raw__deviations``;
    any other response, also one whose own fields collide in name, goes to ``quarantine``
    with its reason and never holds back the rest of its load. Columns keep the type they were first stored with. Returns per
    load the good and quarantined responses and the raw rows appended. ``landed`` may
    supply another stream of responses, such as :func:`folder_stream` over a landing
    folder, instead of the table in ``data_dir``.
    """
    _prepare(spark)
    root = root or fresh_location(spark, "stream-ingest")
    source = landed if landed is not None else table_stream(
        spark, data_dir, "departure_responses", files_per_trigger
    )
    stream = dedup_responses(source)
    writer = stream.writeStream.foreachBatch(lambda df, batch_id: _ingest_batch(df, batch_id, root))
    run_available(writer, f"{root}/checkpoint")
    return ingest_report(spark, root)


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Good and quarantined responses and raw rows per load, from the stream's tables."""
    if not _exists(spark, f"{root}/response_log"):
        return spark.createDataFrame(
            [], "load_id string, good_responses bigint, quarantined_responses bigint, raw_rows bigint"
        )
    log = spark.read.parquet(f"{root}/response_log")
    per_load = log.groupBy("load_id").agg(
        F.count(F.when(F.col("good"), 1)).alias("good_responses"),
        F.count(F.when(~F.col("good"), 1)).alias("quarantined_responses"),
    )
    if _exists(spark, f"{root}/departures_raw"):
        raw = (
            spark.read.schema("_load_id string")
            .parquet(f"{root}/departures_raw")
            .groupBy(F.col("_load_id").alias("load_id"))
            .agg(F.count(F.lit(1)).alias("raw_rows"))
        )
        per_load = per_load.join(raw, "load_id", "left")
    else:
        per_load = per_load.withColumn("raw_rows", F.lit(None).cast("bigint"))
    return per_load.select(
        "load_id", "good_responses", "quarantined_responses",
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
    )


# --- latest-snapshot upsert ---------------------------------------------------------

SNAPSHOT_TABLE_COLUMNS = [
    "site_id", "journey_id", "line_id", "state", "scheduled", "expected",
    "delay_seconds", "snapshot_count", "last_seen_at",
]


SNAPSHOT_KEY = ["site_id", "journey_id"]
SERVICE_DATE = "service_date"


def snapshot_delta(rows: DataFrame) -> DataFrame:
    """Per departure and load: the latest of ``rows``, their number, and when last seen.

    ``waiting_for`` names the load, as its rows count only once it has completed.
    """
    latest = F.max_by(F.struct("line__id", "state", "scheduled", "expected", "_row_id"), F.struct(*SNAPSHOT_ORDER))
    found = rows.groupBy(
        F.col("_site_id").alias("site_id"), F.col("journey__id").alias("journey_id"), F.col("_load_id").alias("waiting_for")
    ).agg(latest.alias("_l"), F.count(F.lit(1)).alias("snapshot_count"), F.max("_ingested_at").alias("last_seen_at"))
    return found.select(
        *SNAPSHOT_KEY, "waiting_for", F.col("_l.line__id").alias("line_id"), "_l.state", "_l.scheduled", "_l.expected",
        "snapshot_count", "last_seen_at", F.col("_l._row_id").alias("latest_row_id"),
        F.coalesce(F.date_format("_l.scheduled", "yyyy-MM-dd"), F.lit("unknown")).alias(SERVICE_DATE),
    )


def merge_snapshots(parts: DataFrame, done: DataFrame, by: list[str]) -> DataFrame:
    """Merge snapshots by key: newer rows win and counts add up.

    Those that wait for a load in ``done`` (``_load_id``) wait no longer; others stay apart.
    """
    completed = done.select(F.col("_load_id").alias("waiting_for"), F.lit(True).alias("_done"))
    payload = F.struct("line_id", "state", "scheduled", "expected", "latest_row_id")
    return (
        parts.join(completed, "waiting_for", "left")
        .groupBy(*by, F.when(F.col("_done").isNull(), F.col("waiting_for")).alias("waiting_for"))
        .agg(
            F.max_by(payload, F.struct("last_seen_at", "latest_row_id")).alias("_l"),
            F.sum("snapshot_count").alias("snapshot_count"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .select(*by, "waiting_for", "_l.*", "snapshot_count", "last_seen_at")
    )


def _completed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that the load log, as it stands now, calls completed."""
    runs = read_table(spark, data_dir, "load_runs").filter(F.col("status") == COMPLETED)
    return runs.select(F.col("load_id").alias("_load_id")).distinct()


def _upsert_batch(batch: DataFrame, batch_id: int, table: str, data_dir: str) -> None:
    """Merge one micro-batch into the table, replacing only the service dates it touches.

    Each row tells which batch last wrote its date, so a repeated try adds nothing to dates
    that an earlier try had already replaced.
    """
    spark = batch.sparkSession
    storage_root(spark)
    delta = snapshot_delta(batch).checkpoint(eager=True)
    dates = [row[0] for row in delta.select(SERVICE_DATE).distinct().collect()]
    if not dates:
        return
    stored = spark.table(table).filter(F.col(SERVICE_DATE).isin(dates))
    merged = stored.filter(F.col(BATCH) >= batch_id).select(SERVICE_DATE).distinct()
    parts = stored.drop(BATCH).unionByName(delta.join(merged, SERVICE_DATE, "left_anti"))
    after = merge_snapshots(parts, _completed_loads(spark, data_dir), [SERVICE_DATE, *SNAPSHOT_KEY])
    replace_partitions(spark, table, delta.select(SERVICE_DATE), after.withColumn(BATCH, F.lit(batch_id).cast("bigint")), SERVICE_DATE)


def stream_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    files_per_trigger: int | None = None,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Keep the latest snapshot per (site, journey) current from streamed staged rows.

    The snapshots are a catalog table partitioned by service date and named after the folder
    ``root``, which keeps the stream's checkpoint. Each ``_row_id`` passes once (stream
    state). Rows of loads not logged as completed wait in the table, apart from the others,
    until they are: every micro-batch reads the load log anew, and so does the returned
    table, so a load logged late still counts. A late row never replaces a newer one.
    """
    _prepare(spark)
    root = root or fresh_location(spark, "stream-upsert")
    source = staged if staged is not None else table_stream(spark, data_dir, "departure_rows", files_per_trigger)
    columns = ["_load_id", "_row_id", "_site_id", "_ingested_at", "journey__id", "line__id", "state", "scheduled", "expected"]
    rows = source.filter("journey__id is not null and _load_id is not null").select(*columns).dropDuplicates(["_row_id"])
    table = "default.latest_snapshots_" + re.sub(r"\W", "_", root.rstrip("/").rpartition("/")[2])
    empty = snapshot_delta(spark.createDataFrame([], rows.schema)).withColumn(BATCH, F.lit(0).cast("bigint"))
    if not spark.catalog.tableExists(table) and _exists(spark, f"{root}/checkpoint/commits", "text"):
        raise ValueError(f"{table} is gone from the catalog, though {root} has merged rows into it")
    create_table(spark, table, empty.schema, SERVICE_DATE)
    writer = rows.writeStream.foreachBatch(lambda df, batch_id: _upsert_batch(df, batch_id, table, data_dir))
    run_available(writer, f"{root}/checkpoint")
    spark.catalog.refreshTable(table)
    # A departure planned anew for another day has a row on both dates.
    latest = merge_snapshots(spark.table(table), _completed_loads(spark, data_dir), SNAPSHOT_KEY).filter("waiting_for is null")
    return latest.withColumn("delay_seconds", delay_seconds()).select(*SNAPSHOT_TABLE_COLUMNS)
