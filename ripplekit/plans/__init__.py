"""End-to-end jobs. Each takes ``(spark, data_dir)``: ``data_dir`` holds the
input tables as ``<name>.parquet``; extra arguments name outputs."""
