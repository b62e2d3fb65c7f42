"""Landed responses: one row per fetched request, possibly landed more than once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of a landed response: copies of a response share it and are identical.
RESPONSE_KEY = ["load_id", "request_idx"]

# HTTP outcome classes of a landed response.
OUTCOME_OK = "ok"
OUTCOME_CLIENT = "client_error"
OUTCOME_SERVER = "server_error"
OUTCOME_TRANSPORT = "transport_error"
OUTCOME_OTHER = "other"


def http_outcome(status: Column) -> Column:
    """Outcome class of an HTTP status; a null status means the transport failed."""
    return (
        F.when(status.isNull(), F.lit(OUTCOME_TRANSPORT))
        .when(status == 200, F.lit(OUTCOME_OK))
        .when(status.between(400, 499), F.lit(OUTCOME_CLIENT))
        .when(status.between(500, 599), F.lit(OUTCOME_SERVER))
        .otherwise(F.lit(OUTCOME_OTHER))
    )
