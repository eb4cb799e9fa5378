"""Tell the rows of a wide table that a join needs from the others before anything is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marks for hashed keys, 64 to a row, so at most 262,144 short rows are sent to every task.
MARKS = 1 << 24


def part_by_keys(rows: DataFrame, keys: list[Column], wanted: DataFrame, wanted_keys: list[Column]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose keys may be among the ``wanted``, and those whose keys are not.

    Only hashes are compared, so the first part can hold some rows too many and still needs
    its join; the second holds none that are wanted. ``rows`` and ``wanted`` are read more than
    once and should be stored tables. Both lists of keys need the same types.
    """
    place = lambda columns: F.pmod(F.xxhash64(*columns), F.lit(MARKS)).alias("_place")
    marks = wanted.select(place(wanted_keys)).groupBy(F.expr("_place div 64").alias("_line"))
    marks = marks.agg(F.expr("bit_or(shiftleft(1L, int(_place % 64)))").alias("_marks"))
    looked = rows.select("*", place(keys)).withColumn("_line", F.expr("_place div 64")).join(F.broadcast(marks), "_line", "left")
    marked = F.expr("coalesce(getbit(_marks, int(_place % 64)), 0) = 1")
    return looked.filter(marked).select(*rows.columns), looked.filter(~marked).select(*rows.columns)
