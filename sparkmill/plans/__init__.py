"""Query plans: each function takes (spark, tables_dir) and returns a lazy DataFrame.

``tables_dir`` is a folder holding one Parquet dataset per table
(``<tables_dir>/<name>.parquet``). Reference SQL constants beside the plans
state the same result for DuckDB over views named after the tables.
"""
