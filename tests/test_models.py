"""Layered models and in-place table changes on small tables built by the test."""

from __future__ import annotations

import datetime
import uuid
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tavla.operators import load
from tavla.operators.layers import ensure_layers, materialize, register_external
from tavla.plans import models
from tavla.session import fresh_location, read_table, storage_root

T0 = datetime.datetime(2026, 3, 2, 8, 0)


def staged_rows(spark, rows):
    schema = (
        "_row_id string, _load_id string, _request_idx bigint, _idx int, _site_id bigint, "
        "_ingested_at timestamp, journey__id bigint, state string, scheduled timestamp, expected timestamp"
    )
    return spark.createDataFrame(rows, schema)


def write_table(spark, name, df):
    location = fresh_location(spark, "test-table")
    df.write.parquet(location)
    return register_external(spark, name, location)


@pytest.fixture()
def small_staging(spark):
    storage_root(spark)
    ensure_layers(spark, storage_root(spark))
    # Made-up rows: a completed load with a stored copy, a failed load and an unlogged one.
    rows = [
        ("r1", "A", 1, 0, 10, T0, 100, "EXPECTED", T0, T0),
        ("r1", "A", 1, 0, 10, T0, 100, "EXPECTED", T0, T0),
        ("r2", "A", 1, 1, 10, T0, 101, "CANCELLED", T0, None),
        ("r3", "B", 2, 0, 11, T0, 100, "EXPECTED", T0, T0),
        ("r4", "C", 3, 0, 12, T0, None, "EXPECTED", T0, T0),
    ]
    write_table(spark, "staging.departure_rows", staged_rows(spark, rows))
    runs = spark.createDataFrame(
        [("A", "completed"), ("B", "failed")], "load_id string, status string"
    )
    write_table(spark, "staging.load_runs", runs)
    return rows


def test_view_shows_later_appends_and_columns(spark, small_staging):
    view = materialize(spark, models.STG_DEPARTURES_SQL, "stg_departures", storage_root(spark), "staging")
    assert sorted(r["_row_id"] for r in view.collect()) == ["r1", "r2"]
    table = materialize(spark, view, "frozen", storage_root(spark), "warehouse")
    spark.sql("ALTER TABLE staging.departure_rows ADD COLUMNS (platform string)")
    extra = staged_rows(spark, [("r5", "A", 4, 0, 13, T0, 102, "EXPECTED", T0, T0)]).withColumn(
        "platform", F.lit("P1")
    )
    extra.write.insertInto("staging.departure_rows")
    spark.sql("INSERT INTO staging.load_runs VALUES ('B', 'completed')")
    after = spark.table("staging.stg_departures")
    assert "platform" in after.columns
    assert sorted(r["_row_id"] for r in after.collect()) == ["r1", "r2", "r3", "r5"]
    assert table.count() == 2


def test_table_in_no_layer_goes_to_default(spark, small_staging):
    built = materialize(spark, "SELECT 1 AS x", "loose_model", storage_root(spark))
    assert spark.catalog.getTable("default.loose_model").tableType == "EXTERNAL"
    assert built.count() == 1


def test_change_rows_in_place(spark, small_staging):
    inserts = spark.createDataFrame([("r9", "D", 12)], "_row_id string, _load_id string, _site_id bigint")
    changed = models.change_rows(spark, "staging.departure_rows", 10, 20, "B", inserts)
    got = sorted((r["_row_id"], r["_site_id"], r["_load_id"], r["state"]) for r in changed.collect())
    assert got == [
        ("r1", 20, "A", "EXPECTED"),
        ("r1", 20, "A", "EXPECTED"),
        ("r2", 20, "A", "CANCELLED"),
        ("r4", 12, "C", "EXPECTED"),
        ("r9", 12, "D", None),
    ]
    assert spark.table("staging.departure_rows").columns == changed.columns


def test_change_rows_leaves_other_loads_files(spark, odd):
    """In a table partitioned by load, deleting one load touches no other load's files."""
    landed = read_table(spark, odd, "departure_rows")
    loads = landed.select(F.col("_load_id").alias("load_id")).distinct()
    table = f"changed_rows_{uuid.uuid4().hex[:8]}"
    load.create_table(spark, table, landed.schema)
    load.replace_partitions(spark, table, loads, landed)
    files = set(spark.table(table).inputFiles())
    bad = loads.orderBy("load_id").first()[0]
    site = landed.filter(F.col("_load_id") != bad).first()["_site_id"]
    none = landed.limit(0)
    after = models.change_rows(spark, table, -1, -2, bad, none)
    assert set(after.inputFiles()) == {f for f in files if f"_load_id={bad}/" not in f.replace("%3A", ":")}
    after = models.change_rows(spark, table, site, -2, "no such load", none.select("_row_id", "_load_id"))
    kept = landed.filter(F.col("_load_id") != bad)
    expected = kept.withColumn("_site_id", F.when(F.col("_site_id") == site, -2).otherwise(F.col("_site_id")))
    after = after.select(*landed.columns)
    assert after.exceptAll(expected).isEmpty() and expected.exceptAll(after).isEmpty()


@pytest.fixture
def by_load(spark):
    """A table partitioned by load with a few made-up rows, some of load ids that folder names must escape."""
    rows = [(f"r{n}", name, n % 3, "x") for n, name in enumerate(["10:00", "a'b\\c", "12", "012", "ö %3A", None] * 3)]
    frame = spark.createDataFrame(rows, "_row_id string, _load_id string, _site_id bigint, state string")
    table = f"by_load_{uuid.uuid4().hex[:8]}"
    load.create_table(spark, table, frame.schema)
    load.replace_partitions(spark, table, frame.select(F.col("_load_id").alias("load_id")), frame)
    return table, rows


def rows_of(frame):
    return Counter(tuple(r) for r in frame.select("_row_id", "_load_id", "_site_id", "state").collect())


def test_rows_inserted_from_the_deleted_load_arrive(spark, by_load):
    table, rows = by_load
    assert rows_of(spark.table(table)) == Counter(rows)
    moved = spark.table(table).filter("_load_id = '10:00'").withColumn("_load_id", F.lit("new"))
    after = models.change_rows(spark, table, 1, 9, "10:00", moved)
    expected = [(i, "new" if name == "10:00" else name, 9 if site == 1 and name != "10:00" else site, state) for i, name, site, state in rows]
    assert rows_of(after) == Counter(expected)


def test_failed_change_leaves_the_rows(spark, by_load):
    table, rows = by_load
    broken = spark.table(table).limit(1).withColumn("state", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        models.change_rows(spark, table, 1, 9, "12", broken)
    assert rows_of(spark.table(table)) == Counter(rows)


@pytest.mark.parametrize("cutoff", ["2026-03-01 00:00:00", "2026-03-10 00:00:00", "2026-03-20 12:00:00", "2026-04-01"])
def test_incremental_merge_equals_rebuild(spark, sf001, cutoff):
    full = {tuple(r) for r in models.warehouse_table(spark, sf001).collect()}
    merged = {tuple(r) for r in models.incremental_fact_merge(spark, sf001, cutoff).collect()}
    assert merged == full


def test_retention_purge_keeps_orphans_and_shared_ids(spark, odd):
    rows = pd.read_parquet(f"{odd}/departure_rows.parquet")
    children = pd.read_parquet(f"{odd}/departure_deviations.parquet")
    cutoff = "2026-03-15 00:00:00"
    old = rows["_ingested_at"] < pd.Timestamp(cutoff, tz="UTC")
    gone = set(rows.loc[old, "_row_id"]) - set(rows.loc[~old, "_row_id"])
    report = {r["table_name"]: r for r in models.retention_purge(spark, odd, cutoff).collect()}
    assert report["departure_rows"]["rows_deleted"] == int(old.sum())
    assert report["departure_rows"]["rows_after"] == int((~old).sum())
    assert report["departure_deviations"]["rows_deleted"] == int(children["_parent_id"].isin(gone).sum())
    assert spark.table("staging.departure_rows").count() == int((~old).sum())
