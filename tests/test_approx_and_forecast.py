"""Approximate dashboards within their error laws, and the delay forecast's quality law."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from helpers import duckdb_rows
from tavla.plans import delays, forecast
from tavla.session import fresh_location


def test_distinct_journeys_within_five_percent(spark, odd):
    got = {(r["site_id"], r["service_date"]): r for r in delays.distinct_journeys_approx(spark, odd).collect()}
    exact = duckdb_rows(odd, delays.DISTINCT_JOURNEYS_EXACT_SQL, ["site_id", "service_date", "rows", "journeys"])
    assert len(got) == len(exact)
    for site, day, rows, journeys in exact:
        row = got[(site, day)]
        assert row["rows"] == rows
        assert abs(row["journeys"] - journeys) <= 0.05 * journeys


def test_delay_percentiles_within_rank_error(spark, sf001):
    latest = delays._latest(spark, sf001).filter(
        F.col("expected").isNotNull() & F.col("scheduled").isNotNull() & F.col("line__id").isNotNull()
    )
    values = {}
    for r in latest.select("line__id", delays.delay_seconds().alias("d")).collect():
        values.setdefault(r["line__id"], []).append(r["d"])
    for row in delays.delay_percentiles_approx(spark, sf001).collect():
        ordered = sorted(values[row["line_id"]])
        n = len(ordered)
        assert row["predicted"] == n
        slack = max(1, math.floor(0.01 * n))
        for pct, got in ((50, row["p50"]), (90, row["p90"]), (95, row["p95"])):
            target = math.ceil(pct / 100 * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_forecast_beats_line_mean_baseline(spark, sf001):
    report = fresh_location(spark, "forecast-report")
    scored = forecast.delay_forecast(spark, sf001, report_path=report)
    assert scored.count() == scored.select("site_id", "journey_id").distinct().count()
    metrics = spark.read.parquet(report).first()
    assert metrics["test_examples"] == scored.count()
    assert metrics["test_mae"] <= metrics["baseline_mae"]
