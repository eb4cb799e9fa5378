"""Player value: efficiency and salary cost per efficiency unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def efficiency(pts: str = "PTS", trb: str = "TRB", ast: str = "AST") -> Column:
    """Points plus rebounds plus assists; NULL when any of them is NULL."""
    return F.col(pts) + F.col(trb) + F.col(ast)


def cost_per_efficiency(salary: str = "Salary", eff: str = "efficiency") -> Column:
    """Salary divided by efficiency; lower is better value.

    NULL when either side is NULL or efficiency is 0, never a division error.
    """
    return F.try_divide(F.col(salary), F.col(eff))
