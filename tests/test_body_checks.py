"""Strict JSON body checks: made-up edge cases and brute-force checks on landed data."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assessed
from tavla.operators.records import assess_responses
from tavla.plans import responses

# Bodies made up for the test, one per edge case of the departures payload.
EDGE_BODIES = [
    ("{}", "ok", 0),
    ('{"departures": []}', "ok", 0),
    ('{"departures": [{}]}', "ok", 1),
    ('{"departures": [{"a": 1}, {"a": 1}], "other": 2}', "ok", 2),
    ('{"departures": [{"a": 1, "a": 2}]}', "ok", 1),
    (' \n{"departures": [{"name": "Södermalm"}]}\t', "ok", 1),
    ('{"departures": null}', "not_array", None),
    ('{"departures": 1}', "not_array", None),
    ('{"departures": {}}', "not_array", None),
    ('{"departures": ""}', "not_array", None),
    ('{"departures": {"a": 1}}', "not_array", None),
    ('{"departures": [null]}', "bad_element", None),
    ('{"departures": [1]}', "bad_element", None),
    ('{"departures": [{"a": 1}, []]}', "bad_element", None),
    ("[1]", "not_object", None),
    ('"text"', "not_object", None),
    ("{bad", "malformed", None),
    ('{"a": NaN}', "malformed", None),
    ('{"a": Infinity}', "malformed", None),
    ('{"departures": []} trailing', "malformed", None),
    ('{"departures": []}}', "malformed", None),
    ('{"departures": []}]', "malformed", None),
    ('{"departures": []},{"x": 1}', "malformed", None),
    ('{"departures": [}', "malformed", None),
    ("", "malformed", None),
    (None, "malformed", None),
]


def test_edge_bodies(spark):
    rows = [(i, 200, body) for i, (body, _, _) in enumerate(EDGE_BODIES)]
    df = spark.createDataFrame(rows, "request_idx bigint, status int, body string")
    got = {
        r["request_idx"]: (r["verdict"], r["n"])
        for r in assess_responses(df)
        .select("request_idx", "verdict", F.size("departures").alias("n"))
        .collect()
    }
    for i, (body, verdict, count) in enumerate(EDGE_BODIES):
        n = got[i][1] if got[i][0] == "ok" else None
        assert (got[i][0], n) == (verdict, count), body


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_body_validation_matches_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = assessed(data_dir)
    expected = expected[expected["status"] == 200]
    got = responses.body_validation(spark, data_dir).toPandas()
    merged = got.merge(expected, on=["load_id", "request_idx"], how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged["verdict_x"] == merged["verdict_y"]).all()
    counts_match = (merged["departure_count"] == merged["count"]) | (
        merged["departure_count"].isna() & merged["count"].isna()
    )
    assert counts_match.all()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_site_daily_ingest_matches_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    frame = assessed(data_dir)
    good = frame[frame["good"]]
    expected = good.groupby(["site_id", "date"])["count"].sum().reset_index()
    expected = {(r.site_id, r.date): r.count for r in expected.itertuples() if r.count > 0}
    got = {(r.site_id, r.ingest_date): r.departures for r in responses.site_daily_ingest(spark, data_dir).collect()}
    assert got == expected


def test_poll_health_and_board_sizes(spark, odd):
    frame = assessed(odd)
    health = {
        (r.site_id, r.poll_date): r for r in responses.poll_health_daily(spark, odd).collect()
    }
    for (site, day), group in frame.groupby(["site_id", "date"]):
        row = health[(site, day)]
        status = group["status"]
        assert row.polls == len(group)
        assert row.ok == int(group["good"].sum())
        assert row.bad_body == int(((status == 200) & ~group["good"]).sum())
        assert row.client_errors == int(status.between(400, 499).sum())
        assert row.server_errors == int(status.between(500, 599).sum())
        assert row.transport_errors == int(status.isna().sum())
        assert row.empty_boards == int((group["good"] & (group["count"] == 0)).sum())
    assert len(health) == frame.groupby(["site_id", "date"]).ngroups
    sizes = {r.site_id: r for r in responses.board_size_profile(spark, odd).collect()}
    good = frame[frame["good"]]
    for site, group in good.groupby("site_id"):
        row = sizes[site]
        assert row.responses == len(group)
        assert row.max_departures == group["count"].max()
        assert row.avg_departures == pytest.approx(group["count"].mean())
        assert row.empty_share == pytest.approx((group["count"] == 0).mean())
        assert row.max_body_chars == group["body"].str.len().max()


def test_load_completeness_matches_python(spark, odd):
    keys = pd.read_parquet(f"{odd}/site_keys.parquet")
    landed = pd.read_parquet(f"{odd}/departure_responses.parquet")
    frame = assessed(odd)
    copies = landed.groupby(["load_id", "request_idx"]).size().rename("copies").reset_index()
    joined = keys.merge(copies, on=["load_id", "request_idx"], how="left").merge(
        frame[["load_id", "request_idx", "good"]], on=["load_id", "request_idx"], how="left"
    )
    got = {r.load_id: r for r in responses.load_completeness(spark, odd).collect()}
    for load, group in joined.groupby("load_id"):
        row = got[load]
        landed_n = int(group["copies"].notna().sum())
        assert row.planned == len(group)
        assert row.landed == landed_n
        assert row.missing == len(group) - landed_n
        assert row.duplicate_copies == int(group["copies"].fillna(0).sum()) - landed_n
        assert row.ok_responses == int(group["good"].fillna(False).astype(bool).sum())
        assert row.ingestable == (row.ok_responses == row.planned)
