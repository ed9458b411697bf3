"""Predefined queries over a warehouse directory, each a function of `(spark, data_dir)`.

A plan passes the tables of `sources.warehouse.Warehouse` to an operator or job with its default
parameters. Plans that write files also take `output`, which defaults to a new scratch directory.

If a plan can be expressed in SQL, a `*_SQL` constant next to it holds a DuckDB reference query,
written for readability rather than scale. The tests compare the two results.
"""
