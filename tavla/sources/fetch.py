"""Keyed HTTP fetch: one GET per request, run in parallel by Spark tasks.

Requests are spread over ``parallelism`` tasks, which also caps the number of
concurrent calls against the API. Each task fetches its requests one after another over one
connection per host, with a fixed timeout and no retry, and hands bodies on in small groups. Responses are landed
to Parquet once and only the landed copy is read afterwards, because a Python source
would otherwise run again on every action (and a GET is not repeatable).
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from urllib.parse import urljoin, urlsplit

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Tasks unpickle the fetch function; shipping it by value means executors need nothing
# but the standard library and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIMEOUT = 10.0
# A task holds this many bodies at most before it passes them on.
BODIES_AT_ONCE = 64
RESPONSE_SCHEMA = (
    "request_idx bigint, load_id string, site_id bigint, status int, body string, fetched_at timestamp"
)

# A transport takes (session, url, timeout) and returns (status, body); it raises on a
# transport failure (``OSError`` or ``HTTPException``), which lands as a null status and
# body. Any other error is a fault in the transport itself and fails the job.
Transport = Callable[[object, str, float], tuple[int, str]]


MOST_REDIRECTS = 10


class Connections:
    """The connections of one task: one per host, kept open for the requests that follow.

    Hosts are contacted directly; where a proxy is needed, pass a transport of your own.
    """

    def __init__(self, secure: Callable = HTTPSConnection, plain: Callable = HTTPConnection):
        self.kinds = {"https": secure, "http": plain}
        self.open: dict[tuple[str, str], HTTPConnection] = {}

    def _ask(self, url: str, timeout: float) -> tuple[int, str | None, bytes]:
        """Status, redirect target and body of one GET."""
        parts = urlsplit(url)
        host = (parts.scheme, parts.netloc)
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        kept = host in self.open
        connection = self.open.pop(host) if kept else self.kinds[parts.scheme](parts.netloc, timeout=timeout)
        try:
            connection.request("GET", target, headers={"Accept": "application/json"})
            response = connection.getresponse()
            status, location, body = response.status, response.getheader("Location"), response.read()
        except (ConnectionError, HTTPException):
            connection.close()
            if kept:  # the host may have closed it since the last request
                return self._ask(url, timeout)
            raise
        except OSError:
            connection.close()
            raise
        self.open[host] = connection
        return status, location, body

    def get(self, url: str, timeout: float) -> tuple[int, str]:
        """Status and text of ``url``, after following its redirects."""
        for _ in range(MOST_REDIRECTS):
            status, location, body = self._ask(url, timeout)
            if status not in (301, 302, 303, 307, 308) or not location:
                return status, body.decode("utf-8", errors="replace")
            url = urljoin(url, location)
        raise HTTPException(f"more than {MOST_REDIRECTS} redirects")

    def close(self) -> None:
        for connection in self.open.values():
            connection.close()
        self.open.clear()


def http_get(session: Connections, url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; an HTTP error status is a response, a network failure raises."""
    return session.get(url, timeout)


def _fetch_partition(
    transport: Transport, session_factory: Callable[[], object], timeout: float
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = session_factory()
        try:
            groups = (batch[at : at + BODIES_AT_ONCE] for batch in batches for at in range(0, len(batch), BODIES_AT_ONCE))
            for batch in groups:
                statuses, bodies, stamps = [], [], []
                for url in batch["url"]:
                    stamp = datetime.now(timezone.utc)
                    try:
                        status, body = transport(session, url, timeout)
                    except (OSError, HTTPException):
                        status, body = None, None
                    statuses.append(status)
                    bodies.append(body)
                    stamps.append(stamp)
                yield pd.DataFrame(
                    {
                        "request_idx": batch["request_idx"],
                        "load_id": batch["load_id"],
                        "site_id": batch["site_id"],
                        "status": pd.array(statuses, dtype="Int32"),
                        "body": bodies,
                        "fetched_at": pd.to_datetime(stamps, utc=True),
                    }
                )
        finally:
            if hasattr(session, "close"):
                session.close()

    return run


def fetch(
    requests: DataFrame,
    landing: str,
    transport: Transport = http_get,
    session_factory: Callable[[], object] = Connections,
    timeout: float = DEFAULT_TIMEOUT,
    parallelism: int | None = None,
) -> DataFrame:
    """Fetch every request and land the responses at ``landing``, a new folder; return the landed copy.

    ``requests`` has ``request_idx, load_id, site_id, url``. The output has one row per
    request: its keys, HTTP ``status`` and ``body`` (both null on a transport failure)
    and ``fetched_at``. ``parallelism`` defaults to the session's default parallelism.
    """
    spark: SparkSession = requests.sparkSession
    tasks = parallelism or spark.sparkContext.defaultParallelism
    fetched = requests.repartition(tasks).mapInPandas(
        _fetch_partition(transport, session_factory, timeout), RESPONSE_SCHEMA
    )
    fetched.write.parquet(landing)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(landing)
