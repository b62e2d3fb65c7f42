"""Recover failed loads: ask again for the boards that failed and load what is then complete.

The load job takes a load only if every board of it is good, so one bad response costs a
whole load. Here the good answers are kept and only the others are asked for again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tavla.operators.normalize import RAW_TABLE
from tavla.operators.records import response_summary
from tavla.plans.ingest import fresh_schema, ingest
from tavla.session import configure, read_table, set_aside
from tavla.sources.landed import RESPONSE_KEY

# A fetch gets requests (request_idx, load_id, site_id, asked_after) and returns landed
# responses under the same keys; a request may stay without one.
Refetch = Callable[[DataFrame], DataFrame]


def failed_requests(site_keys: DataFrame, judged: DataFrame) -> DataFrame:
    """The planned requests without a good answer, with the time after which to ask again.

    ``judged`` has one row per response (see :func:`response_summary`). ``asked_after`` is
    when the load's last answer came, or its planned start if none did.
    """
    answers = judged.select(*RESPONSE_KEY, "good", "fetched_at")
    planned = site_keys.select(*RESPONSE_KEY, "site_id", "planned_at").join(answers, RESPONSE_KEY, "left")
    good = F.coalesce("good", F.lit(False))
    loads = planned.groupBy("load_id").agg(
        F.coalesce(F.max("fetched_at"), F.max("planned_at")).alias("asked_after"), F.bool_and(good).alias("complete")
    )
    return planned.filter(~good).join(loads.filter("not complete"), "load_id").select(
        "request_idx", "load_id", "site_id", "asked_after"
    )


def _first_after(asks: DataFrame, answers: DataFrame, within: list[str], place: Column) -> DataFrame:
    """Add to each ask the least ``answer`` at a later ``place`` among those alike in ``within``."""
    both = asks.withColumn("answer", F.lit(None).cast(answers.schema["answer"].dataType)).withColumn("asks", F.lit(True))
    both = both.unionByName(answers.withColumn("asks", F.lit(False)), allowMissingColumns=True)
    # Backwards in time, so the frame grows at one end only.
    later = Window.partitionBy(*within).orderBy(-place).rangeBetween(Window.unboundedPreceding, -1)
    return both.withColumn("answer", F.min("answer").over(later)).filter("asks").drop("asks")


def next_answers(asks: DataFrame, judged: DataFrame) -> DataFrame:
    """For each ask, the first response of its site after ``asked_after``, where there is one.

    Returns the columns of ``asks`` with ``answer`` (fetched_at, request_idx, load_id). The
    search runs within the day and then over the first response of each later day, so no
    task gets all responses of a busy site.
    """
    columns = asks.columns
    answers = judged.join(asks.select("site_id").distinct(), "site_id", "left_semi").select(
        "site_id", F.col("fetched_at").alias("at"), F.to_date("fetched_at").alias("day"), F.struct("fetched_at", "request_idx", "load_id").alias("answer")
    )
    asks = asks.withColumns({"at": F.col("asked_after"), "day": F.to_date("asked_after")})
    same_day = _first_after(asks, answers, ["site_id", "day"], F.unix_micros("at"))
    days = answers.groupBy("site_id", "day").agg(F.min("answer").alias("answer"))
    open_days = asks.select("site_id", "day").distinct()
    next_day = _first_after(open_days, days, ["site_id"], F.unix_date("day")).withColumnRenamed("answer", "later")
    return same_day.join(next_day, ["site_id", "day"], "left").select(*columns, F.coalesce("answer", "later").alias("answer"))


def from_landed(landed: DataFrame, judged: DataFrame) -> Refetch:
    """A fetch that answers with what the same site answered next, from responses landed before."""

    def refetch(asks: DataFrame) -> DataFrame:
        # Stored, so that they are broadcast where they are few and no other body is shuffled.
        chosen = set_aside(next_answers(asks, judged).filter("answer IS NOT NULL").select(
            F.col("answer.request_idx").alias("request_idx"), F.col("answer.load_id").alias("load_id"),
            F.struct("request_idx", "load_id").alias("for"),
        ), "chosen-answers")
        # One response may answer several loads.
        found = landed.join(chosen.select(*RESPONSE_KEY).distinct(), RESPONSE_KEY, "left_semi").dropDuplicates(RESPONSE_KEY)
        return found.join(chosen, RESPONSE_KEY).select("for.*", *[c for c in landed.columns if c not in RESPONSE_KEY])

    return refetch


def retry_loads(spark: SparkSession, site_keys: DataFrame, landed: DataFrame, table: str, refetch: Refetch | None = None) -> DataFrame:
    """Retry every failed load of ``site_keys`` once and load those that are then complete.

    A recovered load's departures and child rows go to the staged ``table`` and those beside
    it, then to the load log, as the load job writes them; a rerun replaces them. A load
    that fails again changes nothing. One row per retried load tells what was asked again
    and regained, whether the load is recovered and how many departures it has.
    """
    configure(spark)
    judged = set_aside(response_summary(landed).select(*RESPONSE_KEY, "site_id", "fetched_at", "good"), "judged-responses")
    asks = set_aside(failed_requests(site_keys, judged), "repeated-requests")
    answers = set_aside((refetch or from_landed(landed, judged))(asks), "new-answers")
    regained = response_summary(answers).filter("good").select(*RESPONSE_KEY, F.lit(1).alias("regained"))
    retried = set_aside(
        asks.join(regained, RESPONSE_KEY, "left").groupBy("load_id").agg(F.count("*").alias("retried"), F.count("regained").alias("regained")),
        "retried-loads",
    )

    # Bodies are only moved and decoded again for loads that have all their answers now.
    whole = set_aside(retried.filter("regained = retried").select("load_id"), "regained-loads")
    kept = landed.join(whole, "load_id", "left_semi").join(asks, RESPONSE_KEY, "left_anti")
    log = ingest(spark, site_keys.join(whole, "load_id", "left_semi"), kept.unionByName(answers), table)
    loaded = log.filter(F.col("table_name") == table.split(".")[-1]).select("load_id", "row_count")
    return retried.join(loaded, "load_id", "left").select(
        "load_id", "retried", "regained", F.col("row_count").isNotNull().alias("recovered"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("rows_appended"),
    )


def retry_failed_loads(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Recover the failed loads of the landed responses, which also answer the repeated requests.

    Without ``table`` a new schema is made for the run.
    """
    configure(spark)
    return retry_loads(
        spark, read_table(spark, data_dir, "site_keys"), read_table(spark, data_dir, "departure_responses"),
        table or f"{fresh_schema(spark, 'staging')}.{RAW_TABLE}",
    )
