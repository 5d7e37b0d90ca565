"""Tables maintained by jobs: plain Parquet directories, written so that any job can be safely rerun after a failure."""
