"""Predefined jobs that run on a snapshot: a directory containing each input table as `<name>.parquet`.

Every job takes `(spark, data_dir)` and returns a DataFrame. Snapshots are read-only. Jobs that persist tables write
to `home`, by default a new directory under `spark.checkpoint.dir`, and initialize them from the snapshot on first use.
"""
