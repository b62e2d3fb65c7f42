"""Travel times and silent boards against plain Python over small tables."""

from __future__ import annotations

import pandas as pd
import pytest

from oracle import assessed
from helpers import duckdb_rows
from tavla.plans import boards, network, travel


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_earliest_arrivals_settle_all_segments(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r.site_id: (r.arrives_at, r.travel_seconds) for r in travel.earliest_arrivals(spark, data_dir).collect()}
    links = [(r.from_site_id, r.to_site_id, r.departs, r.arrives) for r in network.journey_segments(spark, data_dir).collect()]
    departures = pd.Series([a for a, *_ in links]).value_counts()
    origin = min(departures[departures == departures.max()].index)
    start = min(departs for site, _, departs, _ in links if site == origin)
    times, changed = {origin: start}, True
    while changed:
        changed = False
        for site, to, departs, arrives in links:
            if site in times and departs >= times[site] and (to not in times or arrives < times[to]):
                times[to], changed = arrives, True
    assert got == {site: (at, int((at - start).total_seconds())) for site, at in times.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_silent_days_beside_active_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    polls = assessed(data_dir)
    shown = polls[polls["good"]].groupby(["site_id", "date"])["count"].sum()
    shown = {key: int(n) for key, n in shown.items() if n > 0}
    near = {}
    for site, neighbour in duckdb_rows(data_dir, boards.NEAREST_SITES_SQL, ["site_id", "neighbour"]):
        near.setdefault(site, []).append(neighbour)
    expected = set()
    for (site, date), own in polls.groupby(["site_id", "date"]):
        around = [shown[n, date] for n in near.get(site, []) if (n, date) in shown]
        if (site, date) not in shown and around:
            days = sum(s == site for s, _ in shown)
            expected.add((site, date, len(own), int(own["good"].sum()), len(around), sum(around), days))
    columns = ["site_id", "service_date", "polls", "good_polls", "active_neighbours", "neighbour_departures", "active_days"]
    got = [tuple(r) for r in boards.site_coverage_gaps(spark, data_dir).select(*columns).collect()]
    assert len(got) == len(expected) and set(got) == expected and expected
