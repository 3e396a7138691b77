"""The shop's jobs, one package per domain.

Functions taking `(spark, data_dir)` are queries over a directory of the shop's tables. Functions
named `run_*` are streaming jobs with their own source, sink and checkpoint. Each package's `sql`
module has DuckDB SQL reference implementations of the exact queries, which tests compare against.
"""
