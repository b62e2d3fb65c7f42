"""Loading staged tables: schema evolution, replaceable loads and the load log.

A staged table is a catalog table partitioned by the run that wrote its rows, so that the
number of files and partitions follows the size of the data, not the number of loads.
Writing a load again replaces its rows where they are stored, so a rerun never adds
copies, and a load becomes visible by its entry in the load log, written after its data.
Tables partitioned by ``_load_id`` are served as well.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tavla.operators.normalize import ISO_DATETIME, Field
from tavla.session import fresh_location

# The catalog's name of the partition of rows without a value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The run that wrote a row; no payload field gets a name with a hyphen.
RUN = "load-run"


def _fits(value: Column, batch_type: str, stored_type: str) -> tuple[Column, Column]:
    """(cast value, fits) of a batch value written into a column of ``stored_type``."""
    if batch_type == stored_type or stored_type == "string":
        return value.cast(stored_type), F.lit(True)
    cast = value.try_cast(stored_type)
    if stored_type in ("bigint", "int") and batch_type == "double":
        return cast, cast.isNotNull() & (cast.cast("double") == value)
    if stored_type == "timestamp" and batch_type == "string":
        return cast, value.rlike(ISO_DATETIME) & cast.isNotNull()
    numbers = {"int", "bigint", "double"}
    if stored_type in numbers and batch_type in numbers | {"string"}:
        return cast, cast.isNotNull()
    # Truth values, times and numbers do not stand for one another.
    return F.lit(None).cast(stored_type), F.lit(False)


def evolve(stored: StructType, batch: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Fit a batch to a stored schema without changing any stored column's type.

    Returns the batch with the stored columns in stored order and stored types, then
    the batch columns the table lacked in batch order, plus the list of columns to add
    to the table as ``(name, sql_type)``. A batch value that does not fit its stored
    column leaves it null and goes to ``<column>__as_<batch type>`` instead.
    """
    stored_types = {f.name: f.dataType.simpleString() for f in stored.fields}
    batch_types = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    out: dict[str, Column] = {}
    misfits: dict[str, Column] = {}
    for name, stored_type in stored_types.items():
        if name in batch_types and stored_type not in (batch_types[name], "string"):
            value = F.col(f"`{name}`")
            sibling = f"{name}__as_{batch_types[name]}"
            misfit = F.when(value.isNotNull() & ~_fits(value, batch_types[name], stored_type)[1], value)
            misfits[sibling] = F.coalesce(misfit, F.col(f"`{sibling}`")) if sibling in batch_types else misfit
    for name, stored_type in stored_types.items():
        if name in misfits:
            out[name] = misfits.pop(name).cast(stored_type).alias(name)
            continue
        if name not in batch_types:
            out[name] = F.lit(None).cast(stored_type).alias(name)
            continue
        value = F.col(f"`{name}`")
        cast, fits = _fits(value, batch_types[name], stored_type)
        out[name] = F.when(fits, cast).alias(name)
    out |= {name: value.alias(name) for name, value in misfits.items()}
    for name in batch_types:
        if name not in out:
            out[name] = F.col(f"`{name}`").alias(name)
    aligned = batch.select(*out.values())
    added = [
        (f.name, f.dataType.simpleString()) for f in aligned.schema.fields if f.name not in stored_types
    ]
    return aligned, added


def texts_as_stored(stored: StructType, fields: list[Field], table: str) -> list[Field]:
    """``fields``, where those that ``table`` stores as text are read as text, as they were written."""
    texts = {f.name for f in stored.fields if f.dataType.simpleString() == "string"}
    return [replace(f, column_type="string") if f.table == table and f.column in texts else f for f in fields]


def add_columns(spark: SparkSession, table: str, columns: list[tuple[str, str]]) -> None:
    """``ALTER TABLE ... ADD COLUMNS`` for the columns a batch brings."""
    if columns:
        spec = ", ".join(f"`{name}` {kind}" for name, kind in columns)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")


def append_to_table(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Evolve ``table`` for the batch, then append the batch by column name.

    New columns are added to the table first; stored rows are never rewritten and read
    the new columns as null. Returns the table as read afterwards.
    """
    stored = spark.table(table).schema
    aligned, added = evolve(stored, batch)
    add_columns(spark, table, added)
    target = spark.table(table)
    aligned.select(*[F.col(f"`{c}`") for c in target.columns]).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def create_table(spark: SparkSession, table: str, schema: StructType, column: str = "_load_id") -> None:
    """Create the staged table unless it exists; its files go to a new shared folder."""
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        location = fresh_location(spark, table)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{column}`) LOCATION '{location}'")


def _partition(column: str, value: str | None) -> str:
    """A partition in SQL, by the value of the column that the table is partitioned by."""
    text = "null" if value is None else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"PARTITION (`{column}` = {text})"


def _partition_value(folder: str) -> str | None:
    """The value of the partition that ``folder`` (``<column>=<value>``, or a path to it) holds."""
    name = unquote(folder.rpartition("/")[2].partition("=")[2])
    return None if name == NULL_PARTITION else name


def stored_partitions(spark: SparkSession, table: str, column: str = "_load_id") -> set[str | None]:
    """The partitions that the catalog lists for ``table``; no data is read."""
    if [c.name for c in spark.catalog.listColumns(table) if c.isPartition] != [column]:
        raise ValueError(f"{table} is not partitioned by {column}")
    return {_partition_value(row[0]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def replace_partitions(
    spark: SparkSession, table: str, values: DataFrame, batch: DataFrame | None = None, column: str = "_load_id"
) -> None:
    """Make ``batch`` all that the table holds of the partitions in ``values``, be it nothing.

    The table is partitioned by ``column``, as a rule the load id, which is a string; the
    first column of ``values`` lists the loads concerned.

    The table gains the batch's new columns and keeps its types (see :func:`evolve`). The
    batch may be read from the table itself: its partitions are written to a new folder, and
    only then does the catalog point to them and drop those that have no rows left. If
    writing fails, the table is as before; if the catalog fails on the way, each partition
    has either all its old rows or all its new ones. Files are never changed, so readers that
    have begun find what they began with. The rebalance hint groups each partition's rows
    before writing; adaptive execution splits large ones and merges small ones. Runs are few
    and large, so their rows are written where they are.
    """
    stored = stored_partitions(spark, table, column)
    written: dict[str | None, str] = {}
    if batch is not None:
        fitted, added = evolve(spark.table(table).schema, batch)
        add_columns(spark, table, added)
        target = spark.table(table)
        aside = fresh_location(spark, table)
        rows = fitted.select(*[F.col(f"`{c}`") for c in target.columns])
        (rows if column == RUN else rows.hint("rebalance", column)).write.partitionBy(column).parquet(aside)
        # The files' names tell the partitions, so no row is read again.
        files = spark.read.schema(target.schema).parquet(aside).inputFiles()
        written = {_partition_value(folder): folder for folder in {unquote(file).rpartition("/")[0] for file in files}}
    gone = {row[0] for row in values.select(values.columns[0]).distinct().collect()} & stored - set(written)
    new = [f"{_partition(column, name)} LOCATION '{written[name]}'" for name in set(written) - stored]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    for name in set(written) & stored:
        spark.sql(f"ALTER TABLE {table} {_partition(column, name)} SET LOCATION '{written[name]}'")
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(_partition(column, name) for name in gone)}")
    spark.catalog.refreshTable(table)


def create_run_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create a table that :func:`replace_loads` writes, unless it exists."""
    create_table(spark, table, StructType([*schema.fields, StructField(RUN, StringType())]), RUN)


def replace_loads(
    spark: SparkSession, table: str, loads: DataFrame, batch: DataFrame | None = None, column: str = "_load_id"
) -> None:
    """Make ``batch`` all that the table holds of ``loads`` (``load_id``), be it nothing.

    New loads share one new partition. A load that is stored already stays in the partition
    of the run that first wrote it, which is written anew with the other loads' rows as they
    were; so each load has either all its old rows or all its new ones, as
    :func:`replace_partitions` tells. ``column`` is the table's load id.
    """
    current = spark.table(table)
    if RUN not in current.columns:
        return replace_partitions(spark, table, loads, batch, column)
    ids = loads.select(F.col("load_id").alias(column))
    stored = current.select(column, RUN).join(ids, column, "left_semi").distinct().checkpoint()
    runs = stored.select(RUN).distinct()
    known = not stored.isEmpty()
    fitted = None
    if batch is not None:
        fitted, _ = evolve(current.drop(RUN).schema, batch)
        run = F.lit(uuid4().hex)
        fitted = fitted.join(stored, column, "left").withColumn(RUN, F.coalesce(F.col(f"`{RUN}`"), run)) if known else fitted.withColumn(RUN, run)
    if known:
        others = current.join(runs, RUN, "left_semi").join(ids, column, "left_anti")
        fitted = others if fitted is None else fitted.unionByName(others, allowMissingColumns=True)
    if fitted is not None:
        replace_partitions(spark, table, runs, fitted, RUN)


def loaded_rows(tables: dict[str, DataFrame], loads: DataFrame) -> DataFrame:
    """Rows per load and table with the least and greatest ingestion time.

    ``tables`` maps the names to report to staged tables.
    """
    parts = [
        table.join(loads.select(F.col("load_id").alias("_load_id")), "_load_id", "left_semi")
        .groupBy(F.col("_load_id").alias("load_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("_ingested_at").alias("first_ingested_at"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        .withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
