"""Jobs: each function takes (spark, data_dir), reads the raw feeds under ``data_dir`` and
returns the job's result as a DataFrame.  Reference SQL beside a job states the same result
for an independent engine (DuckDB, tables registered as views under their feed names)."""
