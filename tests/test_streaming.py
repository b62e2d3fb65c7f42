"""Streaming jobs: split landings, late copies, restarts, and agreement with batch jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from helpers import same_rows, spark_rows

from tavla.operators import records as responses
from tavla.operators.load import create_table
from tavla.plans import delays
from tavla.session import fresh_location, read_table
from tavla.streaming import jobs


def landed_in_parts(spark, data_dir, name, parts=3):
    """Copy a table into a folder of files landing one after another, copies included."""
    folder = fresh_location(spark, "landing")
    table = read_table(spark, data_dir, name)
    table.repartition(parts).write.parquet(folder)
    table.limit(50).write.mode("append").parquet(folder)
    return folder, table.schema


def test_dedup_stream_survives_restart(spark, odd):
    root = fresh_location(spark, "dedup")
    first = jobs.stream_response_dedup(spark, odd, root=root, files_per_trigger=1)
    again = jobs.stream_response_dedup(spark, odd, root=root, files_per_trigger=1)
    distinct = read_table(spark, odd, "departure_responses").distinct()
    assert first.count() == again.count() == distinct.count()
    assert first.exceptAll(distinct).isEmpty()


def test_window_counts_match_batch(spark, odd):
    got = jobs.stream_site_windows(spark, odd)
    summary = read_table(spark, odd, "departure_responses")
    from tavla.operators.records import response_summary

    good = response_summary(summary).filter("good")
    expected = good.groupBy("site_id", F.window("fetched_at", "15 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("responses"), F.sum("departure_count").alias("departures")
    ).select("site_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "responses", "departures")
    ok, diff = same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    assert ok, diff


def test_stream_ingest_counts_and_restart(spark, odd):
    root = fresh_location(spark, "stream-ingest")
    report = {r["load_id"]: r for r in jobs.stream_ingest(spark, odd, root=root).collect()}
    again = {r["load_id"]: r for r in jobs.stream_ingest(spark, odd, root=root).collect()}
    assert report == again
    summary = {
        r["load_id"]: r
        for r in responses.response_summary(read_table(spark, odd, "departure_responses"))
        .groupBy("load_id")
        .agg(
            F.count(F.when(F.col("good"), 1)).alias("good"),
            F.count(F.when(~F.col("good"), 1)).alias("bad"),
            F.sum(F.when(F.col("good"), F.col("departure_count"))).alias("rows"),
        )
        .collect()
    }
    assert set(report) == set(summary)
    for load, row in report.items():
        assert row["good_responses"] == summary[load]["good"]
        assert row["quarantined_responses"] == summary[load]["bad"]
        assert row["raw_rows"] == (summary[load]["rows"] or 0)


def test_colliding_response_is_quarantined(spark):
    # Two made-up responses of one load; fields of the second collide in name.
    folder = fresh_location(spark, "landing")
    landed = spark.sql("""
        SELECT * FROM VALUES
          (1L, 'A', 7L, 200, '{"departures": [{"aB": 1}]}', TIMESTAMP '2026-03-02 09:00:00'),
          (2L, 'A', 8L, 200, '{"departures": [{"aB": 1, "a_b": 2}]}', TIMESTAMP '2026-03-02 09:00:00')
        AS t(request_idx, load_id, site_id, status, body, fetched_at)""")
    landed.write.parquet(folder)
    root = fresh_location(spark, "stream-ingest")
    report = jobs.stream_ingest(spark, folder, root=root, landed=jobs.folder_stream(spark, folder, landed.schema))
    assert [tuple(r) for r in report.collect()] == [("A", 1, 1, 1)]
    assert [(r["request_idx"], r["reason"]) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [(2, "name_collision")]


def test_fields_are_summarised_by_response_only_where_names_collide(spark, monkeypatch):
    # A made-up response without colliding fields.
    folder = fresh_location(spark, "landing")
    landed = spark.sql("""
        SELECT 1L AS request_idx, 'A' AS load_id, 7L AS site_id, 200 AS status, '{"departures": [{"aB": 1}]}' AS body,
          TIMESTAMP '2026-03-02 09:00:00' AS fetched_at""")
    landed.write.parquet(folder)
    carried = []
    summarize = jobs.summarize_fields
    monkeypatch.setattr(jobs, "summarize_fields", lambda rows, carry=None: carried.append(carry) or summarize(rows, carry=carry))
    report = jobs.stream_ingest(spark, folder, landed=jobs.folder_stream(spark, folder, landed.schema))
    assert [tuple(r) for r in report.collect()] == [("A", 1, 0, 1)] and carried == [None]


def test_stream_ingest_ignores_batch_boundaries(spark, odd):
    folder, schema = landed_in_parts(spark, odd, "departure_responses", parts=4)
    root = fresh_location(spark, "stream-ingest-parts")
    whole = {tuple(r) for r in jobs.stream_ingest(spark, odd).collect()}
    parts = jobs.stream_ingest(spark, odd, root=root, landed=jobs.folder_stream(spark, folder, schema, 1))
    assert {tuple(r) for r in parts.collect()} == whole
    raw = spark.read.parquet(f"{root}/departures_raw")
    assert raw.count() == raw.select("_row_id").distinct().count()


def test_latest_upsert_matches_batch_fact(spark, odd):
    got = jobs.stream_latest_upsert(spark, odd)
    fact = delays.latest_snapshots(read_table(spark, odd, "departure_rows"), read_table(spark, odd, "load_runs"))
    expected = fact.select(
        F.col("_site_id").alias("site_id"), F.col("journey__id").alias("journey_id"),
        F.col("line__id").alias("line_id"), "state", "scheduled", "expected",
        "snapshot_count", "last_seen_at",
    )
    ok, diff = same_rows(spark_rows(got.select(*expected.columns)), spark_rows(expected))
    assert ok, diff


def test_latest_upsert_over_many_batches(spark, odd):
    folder, schema = landed_in_parts(spark, odd, "departure_rows", parts=5)
    root = fresh_location(spark, "upsert-parts")
    staged = jobs.folder_stream(spark, folder, schema, 1)
    got = jobs.stream_latest_upsert(spark, odd, root=root, staged=staged)
    again = jobs.stream_latest_upsert(spark, odd, root=root, staged=jobs.folder_stream(spark, folder, schema, 1))
    whole = jobs.stream_latest_upsert(spark, odd)
    ok, diff = same_rows(spark_rows(got), spark_rows(whole))
    assert ok, diff
    ok, diff = same_rows(spark_rows(again), spark_rows(whole))
    assert ok, diff


def test_upsert_replaces_only_the_dates_it_touches(spark, odd):
    """A batch of one service date leaves the files of the others; a repeated try changes nothing."""
    rows = read_table(spark, odd, "departure_rows").filter("scheduled is not null and journey__id is not null").dropDuplicates(["_row_id"])
    table = f"default.upsert_{uuid.uuid4().hex[:8]}"
    empty = jobs.snapshot_delta(rows.limit(0)).withColumn(jobs.BATCH, F.lit(0).cast("bigint"))
    create_table(spark, table, empty.schema, jobs.SERVICE_DATE)
    jobs._upsert_batch(rows, 0, table, odd)
    files, before = set(spark.table(table).inputFiles()), spark_rows(spark.table(table).drop(jobs.BATCH))
    date = spark.table(table).agg(F.min(jobs.SERVICE_DATE)).first()[0]
    for batch_id in (0, 1, 1):
        jobs._upsert_batch(rows.filter(F.to_date("scheduled") == date), batch_id, table, odd)
        after = spark.table(table)
        assert all(f"service_date={date}" in name for name in files ^ set(after.inputFiles()))
        if batch_id == 0:
            assert same_rows(spark_rows(after.drop(jobs.BATCH)), before)[0]
    counts = after.groupBy((F.col(jobs.SERVICE_DATE) == date).alias("touched")).agg(F.sum("snapshot_count")).collect()
    plain = rows.groupBy((F.to_date("scheduled") == date).alias("touched")).count().collect()
    assert {t: n for t, n in counts} == {t: n * (2 if t else 1) for t, n in plain}


def test_loads_logged_late_still_count(spark, odd, tmp_path):
    """Rows landed before their load is logged appear once it is, with or without new rows."""
    log, rows = read_table(spark, odd, "load_runs"), read_table(spark, odd, "departure_rows")
    early, first = F.crc32(F.col("load_id").cast("binary")) % 2 == 0, F.crc32(F.col("_row_id").cast("binary")) % 2 == 0
    folder, root = str(tmp_path / "rows"), fresh_location(spark, "upsert-late")
    log.filter(early).write.parquet(str(tmp_path / "load_runs.parquet"))
    rows.filter(first).write.parquet(folder)

    def current():
        return spark_rows(jobs.stream_latest_upsert(spark, str(tmp_path), root=root, staged=jobs.folder_stream(spark, folder, rows.schema)))

    def whole(part):
        at = str(tmp_path / "expected")
        part.write.mode("append").parquet(at)
        return spark_rows(jobs.stream_latest_upsert(spark, odd, staged=jobs.folder_stream(spark, at, rows.schema)))

    assert len(current()) < len(expected := whole(rows.filter(first)))
    log.filter(~early).write.mode("append").parquet(str(tmp_path / "load_runs.parquet"))
    ok, diff = same_rows(current(), expected)
    assert ok, diff
    rows.filter(~first).write.mode("append").parquet(folder)
    ok, diff = same_rows(current(), whole(rows.filter(~first)))
    assert ok, diff


def test_folder_tables_stream_like_files(spark, odd, tmp_path):
    """A table stored as a folder of part files gives the same state as a single file."""
    for name in ("departure_responses", "departure_rows", "load_runs", "site_keys"):
        read_table(spark, odd, name).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.stream_response_dedup, jobs.stream_site_windows, jobs.stream_latest_upsert):
        ok, diff = same_rows(spark_rows(job(spark, str(tmp_path))), spark_rows(job(spark, odd)))
        assert ok, f"{job.__name__}: {diff}"


def test_stream_schema_outlives_its_catalog_entry(spark):
    # Two responses made up for the test; the second brings a new field and a value that does not fit.
    folder, root = fresh_location(spark, "landing"), fresh_location(spark, "stream-ingest")
    schema = "request_idx bigint, load_id string, site_id bigint, status int, body string, fetched_at timestamp"
    for number, departure in enumerate(['{"gate": 1}', '{"gate": "B", "car": 2}', '{"car": 3}']):
        row = f"""SELECT {number}L AS request_idx, 'A' AS load_id, 7L AS site_id, 200 AS status,
                  '{{"departures": [{departure}]}}' AS body, TIMESTAMP '2026-03-02 09:00:00' AS fetched_at"""
        spark.sql(row).write.mode("append").parquet(folder)
        report = jobs.stream_ingest(spark, folder, root=root, landed=jobs.folder_stream(spark, folder, schema))
        assert report.first()["raw_rows"] == number + 1
        table = next(t.name for t in spark.catalog.listTables("default") if spark.catalog.tableExists(f"default.{t.name}")
                     and f"{root}/departures_raw" in str(spark.sql(f"DESCRIBE EXTENDED default.{t.name}").collect()))
        stored = spark.table(f"default.{table}")
        assert stored.count() == number + 1
        if number == 1:  # as in a new session whose catalog does not know the table
            spark.sql(f"DROP TABLE default.{table}")
    rows = stored.orderBy("_request_idx").select("gate", "gate__as_string", "car").collect()
    assert [tuple(r) for r in rows] == [(1, None, None), (None, "B", 2), (None, None, 3)]
