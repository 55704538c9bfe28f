"""Named batch jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the stored tables as ``<name>.parquet``.
"""
