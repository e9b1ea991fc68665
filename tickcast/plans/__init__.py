"""End-to-end jobs. Each job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write
output put it under a fresh folder below the session's ``spark.checkpoint.dir``
unless they are given an ``out_dir``.
"""
