"""Tests of stored tables on small made-up ones."""

from __future__ import annotations

from tavla.plans.source_checks import SourceTest, failing_rows


def test_failing_rows_are_whole_and_none_is_lost(spark):
    rows = spark.createDataFrame([(i % 97, i % 5 or None, "x" * 50) for i in range(99)], "id long, parent long, note string")
    tables = {"rows": rows, "parents": spark.createDataFrame([(1,), (2,), (3,), (3,)], "id long")}
    tests = [SourceTest("rows", "id", "unique"), SourceTest("rows", "parent", "relationships", parent=("parents", "id"))]
    failures = failing_rows(tables, tests)
    found = sorted((row.test, row.failing_row) for row in failures.select("test", "failing_row").collect())
    note = "x" * 50
    lost = [("relationships", f'{{"id":{i % 97},"parent":4,"note":"{note}"}}') for i in range(99) if i % 5 == 4]
    repeated = [("unique", f'{{"id":{i % 97},' + (f'"parent":{i % 5},' if i % 5 else "") + f'"note":"{note}"}}') for i in (0, 1, 97, 98)]
    assert found == sorted(lost + repeated)


def test_only_failing_rows_are_shuffled(spark, capsys):
    """Before the one shuffle of rows stands the filter that few rows pass."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = spark.createDataFrame([(i // 2 if i < 4 else i, "x" * 50) for i in range(99)], "id long, note string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        failures = failing_rows({"rows": rows}, [SourceTest("rows", "id", "unique")])
        assert failures.count() == 4
        failures.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan[plan.index("hashpartitioning(_tested") :].split("Scan ExistingRDD")[0]
