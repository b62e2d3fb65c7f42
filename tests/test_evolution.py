"""Schema evolution of stored tables: no value is lost and no stored type changes."""

from __future__ import annotations

from tavla.operators.load import evolve


def test_misfits_go_to_their_sibling_even_when_it_is_stored(spark):
    stored = spark.createDataFrame([], "code bigint, code__as_string string, seen timestamp").schema
    batch = spark.createDataFrame([("43X", "9192"), ("43", "2026-03-02T10:00:00"), (None, None)], "code string, seen string")
    fitted, added = evolve(stored, batch)
    rows = fitted.collect()
    assert [(r.code, r.code__as_string) for r in rows] == [(None, "43X"), (43, None), (None, None)]
    assert rows[0].seen is None and rows[0].seen__as_string == "9192"
    assert rows[1].seen is not None and rows[1].seen__as_string is None
    assert added == [("seen__as_string", "string")]


def test_numbers_and_times_do_not_stand_for_one_another(spark):
    stored = spark.createDataFrame([], "seen timestamp, total bigint").schema
    batch = spark.sql("SELECT 43L AS seen, TIMESTAMP '2026-03-02 10:00:00' AS total")
    row = evolve(stored, batch)[0].collect()[0]
    assert row.seen is None and row.seen__as_bigint == 43
    assert row.total is None and row.total__as_timestamp is not None
