"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries run the library with its default settings and write any output to a new directory under
``spark.checkpoint.dir``. To choose the output directory, call the underlying jobs directly.

Each ``<topic>_sql`` module is a reference implementation of ``<topic>`` in plain DuckDB SQL,
without the optimizations needed at scale. The tests compare the two.
"""
