"""Time arithmetic on timestamps, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double, fraction included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, rounded down; NULL if either is NULL."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def delay_seconds(expected: Column | None = None, scheduled: Column | None = None) -> Column:
    """Delay of a departure, expected minus scheduled, in whole seconds.

    Defaults to the ``expected`` and ``scheduled`` columns.
    """
    return whole_seconds_between(
        F.col("expected") if expected is None else expected,
        F.col("scheduled") if scheduled is None else scheduled,
    )
