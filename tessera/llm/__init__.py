"""Preparing text collections for language-model training.

One module per operator. Each works on plain DataFrames; the functions taking
``(spark, tables_dir)`` read their table from a folder and return one row per
document, page or vector.
"""
