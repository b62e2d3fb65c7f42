"""Each job against its reference SQL, run by DuckDB over the same landed tables."""

from __future__ import annotations

import pytest

from helpers import duckdb_rows, same_rows, spark_rows
from tavla.plans import boards, delays, deviations, models, network, responses, sites, source_checks, staging, travel
from tavla.session import read_table

CASES = {
    "line_delay_daily": (delays.line_delay_daily, delays.LINE_DELAY_DAILY_SQL),
    "site_hourly_punctuality": (delays.site_hourly_punctuality, delays.SITE_HOURLY_PUNCTUALITY_SQL),
    "delay_histogram": (delays.delay_histogram, delays.DELAY_HISTOGRAM_SQL),
    "cancellations_by_line": (delays.cancellations_by_line, delays.CANCELLATIONS_BY_LINE_SQL),
    "mode_zone_rollup": (delays.mode_zone_rollup, delays.MODE_ZONE_ROLLUP_SQL),
    "prediction_revisions": (delays.prediction_revisions, delays.PREDICTION_REVISIONS_SQL),
    "delay_outlier_sites": (delays.delay_outlier_sites, delays.DELAY_OUTLIER_SITES_SQL),
    "headways": (delays.headways, delays.HEADWAYS_SQL),
    "line_hourly_profile": (delays.line_hourly_profile, delays.LINE_HOURLY_PROFILE_SQL),
    "platform_changes": (delays.platform_changes, delays.PLATFORM_CHANGES_SQL),
    "prediction_accuracy": (delays.prediction_accuracy, delays.PREDICTION_ACCURACY_SQL),
    "failed_load_rows": (staging.failed_load_rows, staging.FAILED_LOAD_ROWS_SQL),
    "orphan_children": (staging.orphan_children, staging.ORPHAN_CHILDREN_SQL),
    "duplicate_rows_report": (staging.duplicate_rows_report, staging.DUPLICATE_ROWS_REPORT_SQL),
    "load_reconciliation": (staging.load_reconciliation, staging.LOAD_RECONCILIATION_SQL),
    "schema_drift_by_load": (staging.schema_drift_by_load, staging.SCHEMA_DRIFT_BY_LOAD_SQL),
    "load_throughput": (staging.load_throughput, staging.LOAD_THROUGHPUT_SQL),
    "table_scan": (staging.table_scan, staging.TABLE_SCAN_SQL),
    "request_fanout": (responses.request_fanout, responses.REQUEST_FANOUT_SQL),
    "status_check": (responses.status_check, responses.STATUS_CHECK_SQL),
    "unknown_site_requests": (responses.unknown_site_requests, responses.UNKNOWN_SITE_REQUESTS_SQL),
    "poll_gaps": (responses.poll_gaps, responses.POLL_GAPS_SQL),
    "site_dimension": (sites.site_dimension, sites.SITE_DIMENSION_SQL),
    "busiest_sites_daily": (sites.busiest_sites_daily, sites.BUSIEST_SITES_DAILY_SQL),
    "site_mode_mismatch": (sites.site_mode_mismatch, sites.SITE_MODE_MISMATCH_SQL),
    "deviation_summary": (deviations.deviation_summary, deviations.DEVIATION_SUMMARY_SQL),
    "top_deviation_messages": (deviations.top_deviation_messages, deviations.TOP_DEVIATION_MESSAGES_SQL),
    "disruption_episodes": (deviations.disruption_episodes, deviations.DISRUPTION_EPISODES_SQL),
    "disruption_delays": (deviations.disruption_delays, deviations.DISRUPTION_DELAYS_SQL),
    "ghost_departures": (boards.ghost_departures, boards.GHOST_DEPARTURES_SQL),
    "source_tests": (source_checks.source_tests, source_checks.SOURCE_TESTS_SQL),
    "missed_connections": (travel.missed_connections, travel.MISSED_CONNECTIONS_SQL),
    "current_boards": (boards.current_boards, boards.CURRENT_BOARDS_SQL),
    "nearest_sites": (
        lambda spark, data_dir: boards.nearest_sites(read_table(spark, data_dir, "transit_sites")),
        boards.NEAREST_SITES_SQL,
    ),
    "journey_segments": (network.journey_segments, network.JOURNEY_SEGMENTS_SQL),
    "delay_propagation": (network.delay_propagation, network.DELAY_PROPAGATION_SQL),
    "segment_run_times": (network.segment_run_times, network.SEGMENT_RUN_TIMES_SQL),
    "site_hops": (network.site_hops, network.SITE_HOPS_SQL),
    "staging_view": (models.staging_view, models.STAGING_VIEW_SQL),
    "warehouse_table": (models.warehouse_table, models.FCT_DEPARTURES_SQL),
    "incremental_fact_merge": (models.incremental_fact_merge, models.FCT_DEPARTURES_SQL),
    "mart_table": (models.mart_table, models.SITE_DAILY_SQL),
    "layered_build": (models.layered_build, models.LAYERED_BUILD_SQL),
    "retention_purge": (models.retention_purge, models.RETENTION_PURGE_SQL),
    "line_reliability_weekly": (delays.line_reliability_weekly, delays.LINE_RELIABILITY_WEEKLY_SQL),
    "stale_predictions": (delays.stale_predictions, delays.STALE_PREDICTIONS_SQL),
    "fetch_latency_by_load": (responses.fetch_latency_by_load, responses.FETCH_LATENCY_BY_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    df = job(spark, data_dir)
    ok, diff = same_rows(spark_rows(df), duckdb_rows(data_dir, sql, df.columns))
    assert ok, f"{name} on {folder}: {diff}"
