"""The named jobs. Each takes ``(spark, data_dir)`` plus optional parameters and returns
a DataFrame; ``data_dir`` is a folder holding the input tables as ``<name>.parquet``."""
