"""tavla: turn polled departure-board JSON into analytics tables with Spark.

The package is organised by the stage of work a data team runs:

* ``sources``   - build requests, fetch boards, read landed tables, classify HTTP outcomes
* ``functions`` - column expressions: strict JSON checks, naming rules, text clean-up
* ``operators`` - DataFrame -> DataFrame building blocks (unnest, flatten, snapshots, graphs)
* ``plans``     - the named jobs, each a function of ``(spark, data_dir)`` returning a DataFrame
* ``streaming`` - Structured Streaming versions of the ingest and upkeep jobs
"""

__all__ = ["session"]
