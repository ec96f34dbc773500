"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``.
"""
