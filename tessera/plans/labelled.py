"""Return several result tables as one DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_labelled_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Stack differently shaped tables as (table, row) pairs, each row as JSON text.

    Useful where a job produces several named reports and a caller wants them
    in one result; each table keeps all of its rows.
    """
    parts = [
        df.select(F.lit(name).alias("table"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
