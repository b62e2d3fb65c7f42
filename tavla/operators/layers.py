"""Layered models: staging views, warehouse and mart tables, and copy-on-write changes.

Three schemas hold the models: ``staging`` (views, computed on read), ``warehouse`` and
``mart`` (stored tables rebuilt in full). Stored tables are external Parquet tables:
each build writes a new folder and the table is pointed at it, so a reader never sees
a half-written table and dropping a definition never deletes data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LAYERS = ("staging", "warehouse", "mart")
DEFAULT_KIND = {"staging": "view", "warehouse": "table", "mart": "table"}
UNLAYERED = "default"


def ensure_layers(spark: SparkSession, root: str) -> None:
    """Create the three layer schemas if absent, with their folders under ``root``."""
    for layer in LAYERS:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer} LOCATION '{root}/{layer}.db'")


def _release(spark: SparkSession, name: str) -> None:
    """Drop a view or external table definition; its files stay where they are."""
    if not spark.catalog.tableExists(name):
        return
    kind = spark.catalog.getTable(name).tableType
    if kind == "MANAGED":
        raise ValueError(f"{name} is a managed table; refusing to drop it")
    spark.sql(f"DROP VIEW {name}" if kind == "VIEW" else f"DROP TABLE {name}")


def _is_view(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "VIEW"


def register_external(spark: SparkSession, name: str, location: str) -> DataFrame:
    """(Re)define ``name`` as an external Parquet table over ``location``."""
    _release(spark, name)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")
    return spark.table(name)


def materialize(
    spark: SparkSession,
    model: DataFrame | str,
    name: str,
    root: str,
    layer: str | None = None,
    kind: str | None = None,
) -> DataFrame:
    """Save a model in its layer: a view for staging, a stored table otherwise.

    ``model`` is SQL text (required for views, which must not depend on temporary
    objects) or a DataFrame. A model in no layer is saved as a table in the default
    schema. A table build writes a fresh folder and repoints the table, replacing the
    model in full. Returns the model as read back.
    """
    schema = layer or UNLAYERED
    kind = kind or DEFAULT_KIND.get(layer, "table")
    full = f"{schema}.{name}"
    if kind == "view":
        if not isinstance(model, str):
            raise TypeError("a view model must be SQL text")
        if not _is_view(spark, full):
            _release(spark, full)
        spark.sql(f"CREATE OR REPLACE VIEW {full} WITH SCHEMA EVOLUTION AS {model}")
        return spark.table(full)
    frame = spark.sql(model) if isinstance(model, str) else model
    location = f"{root}/{schema}.db/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(location)
    return register_external(spark, full, location)


def rewrite_table(spark: SparkSession, name: str, content: DataFrame, root: str) -> DataFrame:
    """Replace a table's rows with ``content`` (same name and column order), copy on write.

    The new rows are written to a fresh folder first and the table is then pointed at
    it, so the rewrite may read the table it replaces.
    """
    columns = spark.table(name).columns
    location = f"{root}/{name.replace('.', '/')}-{uuid.uuid4().hex[:12]}"
    content.select(*[F.col(f"`{c}`") for c in columns]).write.parquet(location)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def update_rows(table: DataFrame, where, values: dict) -> DataFrame:
    """Rows with ``values`` set where ``where`` holds; a null condition changes nothing."""
    hit = F.coalesce(where, F.lit(False))
    return table.select(
        *[
            (F.when(hit, values[c]).otherwise(F.col(f"`{c}`"))).alias(c) if c in values else F.col(f"`{c}`")
            for c in table.columns
        ]
    )


def delete_rows(table: DataFrame, where) -> DataFrame:
    """Rows except those where ``where`` holds; a null condition deletes nothing."""
    return table.filter(~F.coalesce(where, F.lit(False)))


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows plus ``rows`` matched by column name; absent columns read as null."""
    types = {f.name: f.dataType for f in table.schema.fields}
    aligned = rows.select(
        *[
            (F.col(f"`{c}`").cast(types[c]) if c in rows.columns else F.lit(None).cast(types[c])).alias(c)
            for c in table.columns
        ]
    )
    return table.unionByName(aligned)
