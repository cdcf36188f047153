"""Operators that turn a crawl of documents and pages into training data.

Each module holds one operator as functions from DataFrames to DataFrames and
the function of ``(spark, data_dir)`` that applies it to the stored tables.
"""
