"""Named queries: functions that take `(spark, data_dir)` and read a directory of input tables.

Each subpackage defines its queries in `queries.py`. Queries that write tables use a fresh temporary
warehouse. Each query has a DuckDB reference implementation in an adjacent `<name>.sql` file, and
the tests check that both return the same result.
"""
