"""Status check: accept HTTP 200 and set every other outcome aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tavla.sources.landed import OUTCOME_OK, http_outcome


def classify_status(responses: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``accepted`` (true only for status 200); the body is not read."""
    outcome = http_outcome(F.col("status"))
    return responses.withColumn("outcome", outcome).withColumn(
        "accepted", F.col("outcome") == F.lit(OUTCOME_OK)
    )
