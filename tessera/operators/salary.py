"""Salary workbook rows: header normalisation, required-field checks and the salary table's shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workbook headers (and their stored-table spellings) mapped to the salary table's names.
HEADER_NAMES = {
    "Player Name": "player_name",
    "Salary in $": "salary",
    "Season Start": "season_start",
    "Season End": "season_end",
    "Team": "team",
    "Full Team Name": "team_full_name",
    "salary_in_usd": "salary",
    "full_team_name": "team_full_name",
}
DROPPED_HEADERS = ("Register Value", "register_value")

SALARY_SCHEMA = T.StructType(
    [
        T.StructField("player_name", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("season_start", T.IntegerType()),
        T.StructField("season_end", T.IntegerType()),
        T.StructField("team", T.StringType()),
        T.StructField("team_full_name", T.StringType()),
    ]
)
# Headers of the salary workbook's first sheet, in sheet order.
WORKBOOK_HEADERS = [
    "Register Value",
    "Player Name",
    "Salary in $",
    "Season Start",
    "Season End",
    "Team",
    "Full Team Name",
]
REQUIRED = ["player_name", "salary", "season_start", "season_end"]
MATCH_KEYS = ["player_name", "season_end", "team"]
UPDATED = ["salary", "season_start", "team_full_name"]


def normalize_headers(raw: DataFrame) -> DataFrame:
    """Rename workbook headers to the table's column names; drop the register number."""
    renames = {c: HEADER_NAMES[c] for c in raw.columns if c in HEADER_NAMES}
    out = raw.withColumnsRenamed(renames)
    return out.drop(*[c for c in DROPPED_HEADERS if c in out.columns])


def typed_rows(raw: DataFrame) -> DataFrame:
    """Normalised rows typed as the salary table, keeping ``workbook`` (and the register number if present)."""
    norm = normalize_headers(raw)
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SALARY_SCHEMA.fields]
    return norm.select(*typed, "workbook")


def _all_required() -> F.Column:
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def conform(raw: DataFrame) -> DataFrame:
    """Accepted rows: those carrying player name, salary and both seasons; values unchanged."""
    return typed_rows(raw).filter(_all_required())


def rejects(raw: DataFrame, id_col: str = "register_value") -> DataFrame:
    """Rows missing a required field: their id, workbook, and the missing fields joined by commas."""
    norm = normalize_headers(raw.withColumnRenamed(id_col, "_row_id"))
    typed = norm.select(
        "_row_id", "workbook", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SALARY_SCHEMA.fields]
    )
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED])
    return typed.filter(~_all_required()).select(
        F.col("_row_id").alias(id_col), "workbook", missing.alias("missing")
    )
