"""Predefined queries over a directory of stored tables (see `paysieve.sources.dataset`).

Every public function in these modules takes `(spark, data_dir)` and returns a DataFrame. Those that
run a job use a new scratch directory and return the job's output. Each module has a matching
`*_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
