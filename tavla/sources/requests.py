"""Request fan-out: one board request per planned site key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Departure-board endpoint; ``{id}`` is replaced by the site key in plain decimal.
DEFAULT_URL_TEMPLATE = "https://api.example.invalid/v1/sites/{id}/departures"


def build_requests(site_keys: DataFrame, url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One request per site-key row, repeated sites kept, with its board URL.

    Nothing is fetched. The URL is built in the JVM, so the fan-out is a narrow
    projection that runs wherever the keys already are.
    """
    url = F.replace(F.lit(url_template), F.lit("{id}"), F.col("site_id").cast("string"))
    return site_keys.select("request_idx", "load_id", "site_id", url.alias("url"))
