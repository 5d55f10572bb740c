"""Predefined queries over a directory of the monitor's tables.

Each query takes a SparkSession and that directory and returns a DataFrame. Queries that write data also accept an
``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
