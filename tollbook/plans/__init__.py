"""Batch jobs, grouped by subject area.

Each job comes in two forms: a transformation from DataFrames to a DataFrame, and an entry point
taking ``(spark, data_dir)`` that applies it to the input tables in a directory.
"""
