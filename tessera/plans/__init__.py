"""Whole jobs over named tables: the retail, text, efficiency and salary entry points.

Functions that take ``(spark, tables_dir)`` read the raw tables by name from
that folder and return the job's main result as a lazy DataFrame.
"""
