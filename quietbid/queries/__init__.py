"""Query entry points, each called as ``query(spark, data_dir)`` on a directory of ``<table>.parquet`` inputs.

Queries use the default config and compute all their dependencies from the inputs. Queries that run
a job create a new warehouse or landing area for it under ``spark.checkpoint.dir``.
"""
