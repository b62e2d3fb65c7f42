"""Delay forecast: predict a departure's final delay from where, what and when it runs.

The model is a backed-off table of median delays. Medians minimise absolute error, and
each one comes from a bounded quantile sketch (``percentile_approx``), so fitting is a
set of grouped aggregations with no per-group collection. A test departure takes the
median of the most specific group it belongs to that has enough training examples:

1. site, line, direction and hour of day
2. line, direction and hour of day
3. line and hour of day
4. line
5. all training examples

Features are limited to site, line, mode, direction and the UTC hour and weekday of
the scheduled time. The test set is the last seven service dates; everything before is
training. The fit is checked against the per-line mean baseline on the last seven
training dates, and falls back to per-line medians if backing off does not pay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tavla.functions.timing import seconds_between
from tavla.operators.snapshots import latest_snapshots
from tavla.session import configure, fresh_location, read_table

LEVELS = [
    ["_site_id", "line__id", "direction_code", "hour"],
    ["line__id", "direction_code", "hour"],
    ["line__id", "hour"],
    ["line__id"],
]
MIN_SUPPORT = 10
HOLDOUT_DATES = 7


def examples(latest: DataFrame) -> DataFrame:
    """Labelled examples: latest snapshots with a line, a scheduled and an expected time."""
    return latest.filter(
        F.col("line__id").isNotNull() & F.col("scheduled").isNotNull() & F.col("expected").isNotNull()
    ).select(
        "_site_id",
        "journey__id",
        "line__id",
        "line__transport_mode",
        "direction_code",
        F.hour("scheduled").alias("hour"),
        F.dayofweek("scheduled").alias("weekday"),
        F.to_date("scheduled").alias("service_date"),
        seconds_between(F.col("expected"), F.col("scheduled")).alias("label"),
    )


def split_last_dates(frame: DataFrame, dates: int) -> tuple[DataFrame, DataFrame]:
    """(earlier, last) parts: ``last`` holds the rows of the last ``dates`` service dates."""
    ranked = frame.select("service_date").distinct().withColumn(
        "_r", F.dense_rank().over(Window.orderBy(F.col("service_date").desc()))
    )
    late = ranked.filter(F.col("_r") <= dates).select("service_date")
    return frame.join(late, "service_date", "left_anti"), frame.join(late, "service_date", "left_semi")


def fit(train: DataFrame, levels: list[list[str]]) -> list[tuple[list[str], DataFrame]]:
    """Median label and support per group of every level."""
    return [
        (
            keys,
            train.groupBy(*keys).agg(
                F.percentile_approx("label", 0.5, 10000).alias(f"_m{i}"),
                F.count(F.lit(1)).alias(f"_n{i}"),
            ),
        )
        for i, keys in enumerate(levels)
    ]


def predict(rows: DataFrame, model: list[tuple[list[str], DataFrame]], overall: float) -> DataFrame:
    """Each row's prediction from the most specific level with enough support."""
    out = rows
    choices = []
    for i, (keys, table) in enumerate(model):
        out = out.join(table, keys, "left")
        choices.append(F.when(F.col(f"_n{i}") >= MIN_SUPPORT, F.col(f"_m{i}")))
    return out.withColumn("prediction", F.coalesce(*choices, F.lit(overall)).cast("double"))


def line_mean_baseline(train: DataFrame, rows: DataFrame) -> DataFrame:
    """The baseline: the line's mean training label, else the overall training mean."""
    overall = train.agg(F.avg("label")).first()[0]
    means = train.groupBy("line__id").agg(F.avg("label").alias("_mean"))
    return rows.join(means, "line__id", "left").withColumn(
        "baseline", F.coalesce("_mean", F.lit(overall)).cast("double")
    )


def mean_abs(frame: DataFrame, column: str) -> float | None:
    return frame.agg(F.avg(F.abs(F.col(column) - F.col("label")))).first()[0]


def delay_forecast(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Predicted final delay of every departure of the last seven service dates.

    The test mean absolute error and that of the per-line mean baseline are written to
    a report table at ``report_path`` (a fresh folder under the storage root by
    default).
    """
    configure(spark)
    rows = read_table(spark, data_dir, "departure_rows")
    runs = read_table(spark, data_dir, "load_runs")
    needed = ["line__id", "line__transport_mode", "direction_code", "scheduled", "expected"]
    labelled = examples(latest_snapshots(rows, runs, columns=needed)).checkpoint(eager=True)
    train, test = split_last_dates(labelled, HOLDOUT_DATES)
    fit_part, check_part = split_last_dates(train, HOLDOUT_DATES)

    def overall(frame: DataFrame) -> float:
        value = frame.agg(F.percentile_approx("label", 0.5, 10000)).first()[0]
        return float(value) if value is not None else 0.0

    levels = LEVELS
    if check_part.limit(1).count() and fit_part.limit(1).count():
        backed_off = mean_abs(predict(check_part, fit(fit_part, LEVELS), overall(fit_part)), "prediction")
        per_line = mean_abs(predict(check_part, fit(fit_part, LEVELS[-1:]), overall(fit_part)), "prediction")
        if backed_off is not None and per_line is not None and per_line < backed_off:
            levels = LEVELS[-1:]
    scored = predict(test, fit(train, levels), overall(train))
    scored = line_mean_baseline(train, scored).checkpoint(eager=True)
    report = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("test_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("label"))).alias("baseline_mae"),
        F.count(F.lit(1)).alias("test_examples"),
    ).withColumn("levels", F.lit(len(levels)))
    report.write.parquet(report_path or fresh_location(spark, "forecast-report"))
    return scored.select(
        F.col("_site_id").alias("site_id"),
        F.col("journey__id").alias("journey_id"),
        F.col("prediction").alias("predicted_delay_seconds"),
    )
