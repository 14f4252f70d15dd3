"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

A query runs a plan, batch job or streaming job on the stored tables with its default thresholds.
Any output is written to a new scratch directory. The ``*_SQL`` constant next to a query is the
equivalent DuckDB SQL; the tests compare the two results.
"""
