"""Recovering failed loads: against a brute-force version, and on made-up loads."""

from __future__ import annotations

import pandas as pd
import pytest

import oracle
from tavla.operators.records import response_summary
from tavla.plans.recovery import  retry_failed_loads

KEYS = "request_idx bigint, load_id string, site_id bigint, planned_at timestamp"
LANDED = "request_idx bigint, load_id string, site_id bigint, status int, body string, fetched_at timestamp"


def brute_force(data_dir: str) -> dict[str, tuple]:
    """Retried, regained, recovered and rows of each retried load, one request at a time."""
    landed = oracle.assessed(data_dir)
    by_key = {(r.load_id, r.request_idx): r for r in landed.itertuples()}
    by_site = {site: sorted(own.itertuples(), key=lambda r: (r.fetched_at, r.request_idx, r.load_id)) for site, own in landed.groupby("site_id")}
    out = {}
    for load, planned in pd.read_parquet(f"{data_dir}/site_keys.parquet").groupby("load_id"):
        answers = {r.request_idx: by_key.get((load, r.request_idx)) for r in planned.itertuples()}
        bad = [r for r in planned.itertuples() if answers[r.request_idx] is None or not answers[r.request_idx].good]
        if not bad:
            continue
        after = max((a.fetched_at for a in answers.values() if a is not None), default=planned.planned_at.max())
        for r in bad:
            answers[r.request_idx] = next((a for a in by_site.get(r.site_id, []) if a.fetched_at > after), None)
        regained = sum(answers[r.request_idx] is not None and answers[r.request_idx].good for r in bad)
        whole = regained == len(bad)
        out[load] = (len(bad), regained, whole, sum(int(a.count) for a in answers.values()) if whole else 0)
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_retries_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r[0]: tuple(r[1:]) for r in retry_failed_loads(spark, data_dir).collect()}
    assert got == brute_force(data_dir)
    assert got
