"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a thin job of ``(spark, folder)`` that applies it to the whole stored table.
"""
