"""End-to-end jobs over a folder of Parquet tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; side outputs
(reports, written tables) go below the shared folder named by
``spark.checkpoint.dir``.  Where a job's result can be stated in plain SQL,
the statement sits beside the job as a ``*_SQL`` constant so it can be
audited on another engine.
"""
