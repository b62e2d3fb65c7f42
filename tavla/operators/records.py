"""From a landed response to one record per departure.

``assess_responses`` decodes and checks each body once; ``explode_departures`` turns an
accepted body into one row per element of its ``departures`` array, tagged with the
requested site and the fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavla.functions.jsonbody import (
    VERDICT_OK,
    body_verdict,
    departure_shells,
    departures_array,
    departures_value,
    strict_document,
)
from tavla.session import configure
from tavla.sources.landed import RESPONSE_KEY, http_outcome

def assess_responses(responses: DataFrame, key: str = "departures") -> DataFrame:
    """Add ``outcome``, ``verdict``, ``good`` and ``departures`` to landed responses.

    ``verdict`` is set for status 200 only. ``departures`` is the ``array<variant>`` of
    departure objects of a good response (empty when the key is absent), else NULL, and
    ``departure_count`` its length; jobs that only count never build the array.
    The session is set so that a repeated key keeps its last value.
    """
    configure(responses.sparkSession)
    checked = (
        responses.withColumn("outcome", http_outcome(F.col("status")))
        .withColumn("_doc", F.when(F.col("status") == 200, strict_document(F.col("body"))))
        .withColumn("_shells", departure_shells(F.col("_doc"), key))
    )
    verdict = F.when(
        F.col("status") == 200,
        body_verdict(F.col("body"), F.col("_doc"), departures_value(F.col("_doc"), key), F.col("_shells")),
    )
    return (
        checked.withColumn("verdict", verdict)
        .withColumn("good", F.coalesce(F.col("verdict") == F.lit(VERDICT_OK), F.lit(False)))
        .withColumn(
            "departure_count",
            F.when(F.col("good"), F.coalesce(F.size("_shells"), F.lit(0)).cast("bigint")),
        )
        .withColumn(
            "departures",
            F.when(
                F.col("good"),
                F.coalesce(departures_array(F.col("_doc"), key), F.array().cast("array<variant>")),
            ),
        )
        .drop("_doc", "_shells")
    )


def response_summary(responses: DataFrame, key: str = "departures") -> DataFrame:
    """One small row per distinct landed response: its outcome, verdict and board size.

    Bodies are checked where they landed and only the summary is shuffled to drop
    copies, so the wide body text never crosses the network.
    """
    assessed = assess_responses(responses, key)
    summary = assessed.select(
        "load_id",
        "request_idx",
        "site_id",
        "status",
        "fetched_at",
        "outcome",
        "verdict",
        "good",
        "departure_count",
        F.char_length("body").cast("bigint").alias("body_chars"),
    )
    return summary.dropDuplicates(RESPONSE_KEY)


def good_responses(responses: DataFrame, key: str = "departures") -> DataFrame:
    """Distinct landed responses whose status is 200 and whose body passes every check."""
    return _assessed_once(responses, key).filter(F.col("good"))


def _assessed_once(responses: DataFrame, key: str = "departures") -> DataFrame:
    return assess_responses(responses.filter(F.col("status") == 200).dropDuplicates(RESPONSE_KEY), key)


def good_departures(responses: DataFrame) -> DataFrame:
    """One row per departure of every good distinct response, with load tags.

    Only good responses have departures, so they need no filter, which would decode each body anew.
    """
    return explode_departures(_assessed_once(responses))


def explode_departures(assessed: DataFrame) -> DataFrame:
    """One row per departure of a good response, with its 0-based position ``_idx``.

    The requested site and the fetch time become ``_site_id`` and ``_ingested_at``; the
    payload is kept as the variant ``departure``, so any ``_site_id`` or ``_ingested_at``
    inside it is superseded by the tags. An empty or absent array gives no row.
    """
    return assessed.select(
        F.col("load_id").alias("_load_id"),
        F.col("request_idx").alias("_request_idx"),
        F.col("site_id").alias("_site_id"),
        F.col("fetched_at").alias("_ingested_at"),
        # The inner form would first filter by the departures, which decodes each body twice.
        F.posexplode_outer("departures").alias("_idx", "departure"),
    ).filter("_idx is not null").withColumn("_idx", F.col("_idx").cast("int"))


def row_id(load_id, request_idx, idx):
    """Stable id of a raw row: hex SHA-256 of the JSON text ``["<load>",<request>,<idx>]``.

    Identical departures keep separate ids because the id hashes position, not content.
    ``to_json`` escapes the load id as a JSON string.
    """
    quoted_load = F.regexp_replace(F.to_json(F.array(load_id)), r"\]$", "")
    return F.sha2(
        F.concat(
            quoted_load,
            F.lit(","),
            request_idx.cast("string"),
            F.lit(","),
            idx.cast("string"),
            F.lit("]"),
        ),
        256,
    )


def child_row_id(parent_id, path: str, idx):
    """Stable id of a child row: hex SHA-256 of ``["<parent id>","<path>",<idx>]``."""
    return F.sha2(
        F.concat(
            F.lit('["'), parent_id, F.lit(f'","{path}",'), idx.cast("string"), F.lit("]")
        ),
        256,
    )
