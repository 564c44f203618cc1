"""Predefined queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also take an `output_dir`, which defaults to a new folder under
`spark.checkpoint.dir`.

Unless documented otherwise, queries run on the usable ratings: rows with no null fields and a
finite rating, without deduplication. A `<QUERY>_SQL` constant is a reference implementation in
plain DuckDB SQL over the same tables. It is not designed to scale; the tests check the query
against it.
"""
