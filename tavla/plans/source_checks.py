"""Test the stored tables before models are rebuilt on them, and keep the rows that fail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavla.llm import bloom
from tavla.operators.layers import ensure_layers, materialize
from tavla.session import configure, fresh_location, read_table, storage_root


@dataclass(frozen=True)
class SourceTest:
    """One test of one column; nulls fail ``not_null`` only.

    ``kind`` is ``not_null``, ``unique``, ``accepted_values`` (one of ``values``) or
    ``relationships`` (present in column ``parent[1]`` of table ``parent[0]``).
    """

    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: tuple[str, str] | None = None


DEFAULT_TESTS = (
    SourceTest("departure_rows", "_row_id", "unique"),
    SourceTest("departure_deviations", "_row_id", "unique"),
    SourceTest("departure_rows", "journey__id", "not_null"),
    SourceTest("departure_rows", "line__id", "not_null"),
    SourceTest("departure_rows", "scheduled", "not_null"),
    SourceTest("departure_rows", "state", "accepted_values", ("EXPECTED", "ATSTOP", "CANCELLED")),
    SourceTest("departure_rows", "line__transport_mode", "accepted_values", ("BUS", "METRO", "TRAIN", "TRAM", "SHIP")),
    SourceTest("departure_rows", "_load_id", "relationships", parent=("load_runs", "load_id")),
    SourceTest("departure_rows", "_site_id", "relationships", parent=("transit_sites", "site_id")),
    SourceTest("departure_deviations", "_parent_id", "relationships", parent=("departure_rows", "_row_id")),
)
NAMES = ["table_name", "column_name", "test"]


def _named(test: SourceTest) -> list[Column]:
    return [F.lit(value).alias(name) for value, name in zip((test.table, test.column, test.kind), NAMES)]


def _row_test(test: SourceTest) -> Column:
    """Whether a row fails a test that needs no other row."""
    value = F.col(f"`{test.column}`")
    return value.isNull() if test.kind == "not_null" else value.isNotNull() & ~value.isin(*test.values)


def _maybe(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """The ``rows`` whose ``_tested`` may have one of the filter's ``positions``; all that have one are among them."""
    return bloom.with_mark(rows, bloom.filter_words(positions), bloom.position("_tested")).filter("maybe").drop("maybe")


def failing_rows(tables: dict[str, DataFrame], tests: Sequence[SourceTest]) -> DataFrame:
    """Every row that fails a test, as JSON text ``failing_row`` with the test's names.

    Tests that look at single rows share one scan per table. The others compare keys and store
    the values that repeat, or that the parent lacks; only rows that a filter of those values lets
    through are then shuffled.
    """
    parts = []
    single = [test for test in tests if test.kind in ("not_null", "accepted_values")]
    for table in dict.fromkeys(test.table for test in single):
        failed = [F.when(_row_test(test), F.struct(*_named(test))) for test in single if test.table == table]
        rows = tables[table].select(F.explode(F.array_compact(F.array(*failed))).alias("test"), F.to_json(F.struct("*")).alias("failing_row"))
        parts.append(rows.select("test.*", "failing_row"))
    for test in tests:
        if test in single:
            continue
        tested = F.col(f"`{test.column}`").alias("_tested")
        values = tables[test.table].select(tested).filter("_tested is not null")
        if test.kind == "unique":
            repeated = values.groupBy(bloom.position("_tested").alias("position"), F.xxhash64("_tested")).count().filter("count > 1")
            failed = _maybe(values, repeated).groupBy("_tested").count().filter("count > 1").select("_tested")
        elif test.kind == "relationships":
            table, column = test.parent
            failed = values.distinct().join(tables[table].select(F.col(f"`{column}`").alias("_tested")), "_tested", "left_anti")
        else:
            raise ValueError(f"unknown kind of test: {test.kind}")
        stored = fresh_location(failed.sparkSession, "failing-values")
        failed.write.parquet(stored)
        failed = failed.sparkSession.read.parquet(stored)
        rows = _maybe(tables[test.table].select(F.struct("*").alias("row"), tested), failed.select(bloom.position("_tested").alias("position")))
        parts.append(rows.join(failed, "_tested", "left_semi").select(*_named(test), F.to_json("row").alias("failing_row")))
    return reduce(DataFrame.unionByName, parts)


def run_source_tests(tables: dict[str, DataFrame], tests: Sequence[SourceTest], failures: DataFrame) -> DataFrame:
    """One row per test: rows tested, rows among ``failures`` (see :func:`failing_rows`), and whether it passed."""
    spark = failures.sparkSession
    listed = spark.createDataFrame([(t.table, t.column, t.kind) for t in tests], ", ".join(f"{name} string" for name in NAMES)).distinct()
    sizes = reduce(
        DataFrame.unionByName,
        [tables[name].agg(F.count("*").alias("tested")).select(F.lit(name).alias("table_name"), "tested") for name in {t.table for t in tests}],
    )
    counted = failures.groupBy(*NAMES).agg(F.count("*").alias("failures"))
    return listed.join(sizes, "table_name").join(counted, NAMES, "left").select(
        *NAMES, "tested", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"), F.col("failures").isNull().alias("passed")
    )


def source_tests(spark: SparkSession, data_dir: str, more: Sequence[SourceTest] = ()) -> DataFrame:
    """Run the default tests and ``more`` over the stored tables; failing rows go to ``warehouse.source_test_failures``."""
    configure(spark)
    tests = [*DEFAULT_TESTS, *more]
    names = {test.table for test in tests} | {test.parent[0] for test in tests if test.parent}
    tables = {name: read_table(spark, data_dir, name) for name in names}
    root = storage_root(spark)
    ensure_layers(spark, root)
    failures = materialize(spark, failing_rows(tables, tests), "source_test_failures", root, "warehouse")
    return run_source_tests(tables, tests, failures)


# Reference SQL (DuckDB) for the default tests.
SOURCE_TESTS_SQL = """
WITH failed AS (
  SELECT 'departure_rows' AS table_name, '_row_id' AS column_name, 'unique' AS test,
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM departure_rows WHERE _row_id IS NOT NULL GROUP BY _row_id HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'departure_deviations', '_row_id', 'unique',
         (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM departure_deviations WHERE _row_id IS NOT NULL GROUP BY _row_id HAVING count(*) > 1))
  UNION ALL SELECT 'departure_rows', 'journey__id', 'not_null', (SELECT count(*) FROM departure_rows WHERE journey__id IS NULL)
  UNION ALL SELECT 'departure_rows', 'line__id', 'not_null', (SELECT count(*) FROM departure_rows WHERE line__id IS NULL)
  UNION ALL SELECT 'departure_rows', 'scheduled', 'not_null', (SELECT count(*) FROM departure_rows WHERE scheduled IS NULL)
  UNION ALL SELECT 'departure_rows', 'state', 'accepted_values',
         (SELECT count(*) FROM departure_rows WHERE state NOT IN ('EXPECTED', 'ATSTOP', 'CANCELLED'))
  UNION ALL SELECT 'departure_rows', 'line__transport_mode', 'accepted_values',
         (SELECT count(*) FROM departure_rows WHERE line__transport_mode NOT IN ('BUS', 'METRO', 'TRAIN', 'TRAM', 'SHIP'))
  UNION ALL SELECT 'departure_rows', '_load_id', 'relationships',
         (SELECT count(*) FROM departure_rows r WHERE _load_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_runs l WHERE l.load_id = r._load_id))
  UNION ALL SELECT 'departure_rows', '_site_id', 'relationships',
         (SELECT count(*) FROM departure_rows r WHERE _site_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM transit_sites s WHERE s.site_id = r._site_id))
  UNION ALL SELECT 'departure_deviations', '_parent_id', 'relationships',
         (SELECT count(*) FROM departure_deviations d WHERE _parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departure_rows r WHERE r._row_id = d._parent_id))
)
SELECT table_name, column_name, test,
       CASE table_name WHEN 'departure_rows' THEN (SELECT count(*) FROM departure_rows) ELSE (SELECT count(*) FROM departure_deviations) END AS tested,
       CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM failed
"""
