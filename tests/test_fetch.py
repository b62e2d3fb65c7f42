"""The keyed fetch with a made-up transport, and the status quarantine."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from tavla.plans import responses
from tavla.session import fresh_location
from tavla.sources.fetch import Connections, fetch, http_get
from tavla.sources.requests import build_requests

# The transport runs inside tasks, so this module travels with it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def made_up_transport(session, url, timeout):
    """Answers made up for the test: even sites get a board, 13 is unknown, 99 times out."""
    site = int(url.rstrip("/").split("/")[-2])
    if site == 99:
        raise TimeoutError(f"no answer within {timeout} s")
    if site == 13:
        return 404, '{"message": "Site not found"}'
    return 200, '{"departures": [{"journey": {"id": %d}}]}' % site


def test_fetch_lands_one_row_per_request(spark):
    keys = spark.createDataFrame(
        [(1, "L", 10), (2, "L", 10), (3, "L", 13), (4, "L", 99), (5, "M", 12)],
        "request_idx bigint, load_id string, site_id bigint",
    )
    requests = build_requests(keys, "https://boards.example.invalid/sites/{id}/departures")
    assert requests.filter(F.col("request_idx") == 5).first()["url"].endswith("/sites/12/departures")
    landed = fetch(requests, fresh_location(spark, "fetch"), transport=made_up_transport,
                   session_factory=lambda: None, parallelism=3)
    got = {r["request_idx"]: (r["status"], r["body"] is not None, r["fetched_at"] is not None) for r in landed.collect()}
    assert got == {
        1: (200, True, True),
        2: (200, True, True),
        3: (404, True, True),
        4: (None, False, True),
        5: (200, True, True),
    }


def test_status_check_quarantines_rejected(spark, odd):
    target = fresh_location(spark, "quarantine")
    classified = responses.status_check(spark, odd, quarantine_path=target)
    rejected = spark.read.parquet(target)
    assert rejected.count() == classified.filter(~F.col("accepted")).count()
    assert rejected.filter(F.col("outcome") == "ok").count() == 0


class MadeUpConnection:
    """Answers made up for the test; counts what is opened and closes itself after two requests."""

    opened: list[str] = []

    def __init__(self, host, timeout):
        self.opened.append(host)
        self.asked = 0

    def request(self, method, target, headers):
        self.asked += 1
        if self.asked > 2:
            raise ConnectionResetError
        self.target = target

    def getresponse(self):
        return self

    status = property(lambda self: 302 if self.target == "/moved" else 200)

    def getheader(self, name):
        return "/board?x=1"

    def read(self):
        return self.target.encode()

    def close(self):
        pass


def test_requests_share_one_connection_per_host():
    MadeUpConnection.opened.clear()
    session = Connections(secure=MadeUpConnection)
    assert http_get(session, "https://a.invalid/1", 1) == (200, "/1")
    assert http_get(session, "https://b.invalid/moved", 1) == (200, "/board?x=1")
    assert http_get(session, "https://a.invalid/2", 1) == (200, "/2")
    assert MadeUpConnection.opened == ["a.invalid", "b.invalid"]
    # A connection that the host has closed is opened anew.
    assert http_get(session, "https://a.invalid/3", 1) == (200, "/3")
    assert MadeUpConnection.opened == ["a.invalid", "b.invalid", "a.invalid"]
