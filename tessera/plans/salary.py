"""Salary history: load salary workbooks season by season into a versioned table, then report.

Accepted workbook rows are grouped into batches, one per (workbook, season_end),
applied in that order. The versioned table (``tessera.operators.versioned``)
records one version per batch, so the table can be read as it stood at any
commit, and a load that stops resumes with the first uncommitted batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera import workspace
from tessera.operators import salary
from tessera.operators.topn import top_n
from tessera.operators.upsert import upsert
from tessera.operators.versioned import VersionedTable
from tessera.sources.tables import read_table, write_parquet

WORKBOOK_TABLE = "salary_workbook"
LABELS = ["workbook", "season_end"]
FIRST_EDITION = "salaries_edition_1.xlsx"
SECOND_EDITION = "salaries_edition_2.xlsx"


def salary_table(spark: SparkSession, root: str, name: str | None = None) -> VersionedTable:
    """The versioned salary table stored under ``root``, matched on name, season end and team."""
    return VersionedTable(
        spark=spark,
        root=root,
        schema=salary.SALARY_SCHEMA,
        keys=salary.MATCH_KEYS,
        set_cols=salary.UPDATED,
        label_cols=LABELS,
        label_types=[T.StringType(), T.IntegerType()],
        partition_col="season_end",
        name=name,
    )


def run_incremental_load(
    accepted: DataFrame, root: str, *, max_batches: int | None = None, name: str | None = None
) -> VersionedTable:
    """Upsert accepted rows into the table at ``root``, one (workbook, season_end) batch per version.

    Committed batches are skipped, so calling this again after a stop carries
    on where the last commit left off. ``max_batches`` limits one call's work.
    """
    table = salary_table(accepted.sparkSession, root, name)
    table.ensure_table()
    table.apply_batches(accepted, max_batches=max_batches)
    return table


def season_salaries(table: VersionedTable, season: int = 2016) -> DataFrame:
    """All rows of one season, highest salary first; a player's teams stay separate rows."""
    rows = table.read(where=F.col("season_end") == F.lit(season))
    return rows.orderBy(F.desc("salary"), F.asc("player_name"), F.asc_nulls_last("team"))


def top_paid(table: VersionedTable, season: int = 2016, limit: int = 10) -> DataFrame:
    """The ``limit`` best-paid rows of one season."""
    rows = table.read(where=F.col("season_end") == F.lit(season)).select(
        "player_name", "salary", "team", "team_full_name", "season_end"
    )
    order = [F.desc("salary"), F.asc("player_name"), F.asc_nulls_last("team"), F.asc_nulls_last("team_full_name")]
    return top_n(rows, order, limit)


def salary_counts(raw: DataFrame, accepted: DataFrame, table: DataFrame, season: int = 2016) -> DataFrame:
    """Input rows, accepted rows, their seasons, and table rows (all and in ``season``), in one pass."""
    tagged = (
        raw.select(F.lit("input").alias("_src"), F.lit(None).cast("int").alias("season_end"))
        .unionByName(accepted.select(F.lit("accepted").alias("_src"), "season_end"))
        .unionByName(table.select(F.lit("table").alias("_src"), "season_end"))
    )
    src = F.col("_src")
    accepted_season = F.when(src == "accepted", F.col("season_end"))
    return tagged.agg(
        F.count_if(src == "input").alias("input_rows"),
        F.count_if(src == "accepted").alias("accepted_rows"),
        F.count_distinct(accepted_season).alias("seasons"),
        F.min(accepted_season).alias("first_season"),
        F.max(accepted_season).alias("last_season"),
        F.count_if(src == "table").alias("table_rows"),
        F.count_if((src == "table") & (F.col("season_end") == season)).alias(f"season_{season}_rows"),
    )


def as_of_point(table: VersionedTable, edition: str = SECOND_EDITION, last_season: int = 2005):
    """Commit time of the last ``edition`` batch up to ``last_season``, else of the last first-edition batch.

    The commit log has one small row per version, so it is searched on the driver.
    """
    commits = table.commits().collect()
    picked = [c for c in commits if c.workbook == edition and c.season_end <= last_season]
    if not picked:
        picked = [c for c in commits if c.workbook == FIRST_EDITION]
    if not picked:
        raise ValueError("the salary table has no commit to read back to")
    return max(picked, key=lambda c: c.batch_id).committed_at


@dataclass
class SalaryHistory:
    table: VersionedTable
    reports: dict[str, DataFrame]


def run_salary_history(raw: DataFrame, root: str, *, season: int = 2016, name: str | None = None) -> SalaryHistory:
    """The salary-history job: validate, set aside rejects, load every season, then report.

    Rejected rows (a required field missing) are written under ``root/rejects``, each
    run's in a folder of its own, so a run that was stopped can be started again.
    Reports: the season's rows and its top ten, the history, per-version
    details and the load's row counts.
    """
    accepted = salary.conform(raw)
    write_parquet(salary.rejects(raw), f"{root.rstrip('/')}/rejects/run={uuid.uuid4().hex[:12]}")
    table = run_incremental_load(accepted, f"{root.rstrip('/')}/table", name=name)
    current = table.read()
    reports = {
        "season_salaries": season_salaries(table, season),
        "top_paid": top_paid(table, season, 10),
        "history": table.history(),
        "snapshots": table.snapshots(),
        "counts": salary_counts(raw, accepted, current, season),
    }
    return SalaryHistory(table, reports)


# Table-level entry points ---------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WORKBOOK_TABLE)


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary.conform(_raw(spark, tables_dir))


def _run_table(spark: SparkSession, job: str) -> tuple[str, str]:
    """A new folder for one run's salary table and a catalog name for it."""
    root = workspace.run_dir(spark, job)
    return root, f"salary_db.salaries_{root.rsplit('-', 1)[-1]}"


def _loaded(spark: SparkSession, tables_dir: str, job: str) -> VersionedTable:
    root, name = _run_table(spark, job)
    return run_incremental_load(_accepted(spark, tables_dir), root, name=name)


def salary_workbook_conform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted workbook rows."""
    return _accepted(spark, tables_dir)


def salary_batch_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows missing a required field, with the fields named."""
    return salary.rejects(_raw(spark, tables_dir))


def salary_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The salary table after loading every batch."""
    return _loaded(spark, tables_dir, "salary_load").read()


def salary_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first edition merged with the second as one batch."""
    accepted = _accepted(spark, tables_dir)
    cols = salary.SALARY_SCHEMA.fieldNames()
    target = accepted.filter(F.col("workbook") == FIRST_EDITION).select(*cols)
    source = accepted.filter(F.col("workbook") == SECOND_EDITION).select(*cols)
    return upsert(target, source, salary.MATCH_KEYS, salary.UPDATED).table


def salary_snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table as of the last second-edition batch up to season 2005."""
    table = _loaded(spark, tables_dir, "salary_as_of")
    return table.as_of(as_of_point(table))


def salary_table_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versions with parent and commit time."""
    return _loaded(spark, tables_dir, "salary_history_log").history()


def salary_table_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-version row counts."""
    return _loaded(spark, tables_dir, "salary_snapshots").snapshots()


def season_salaries_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season 2016's rows, highest salary first."""
    return season_salaries(_loaded(spark, tables_dir, "season_salaries"), 2016)


def top_paid_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season 2016's ten best-paid rows."""
    return top_paid(_loaded(spark, tables_dir, "top_paid"), 2016, 10)


def salary_counts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input, accepted and table row counts of a full load."""
    raw = _raw(spark, tables_dir)
    accepted = salary.conform(raw)
    table = run_incremental_load(accepted, workspace.run_dir(spark, "salary_counts"))
    return salary_counts(raw, accepted, table.read())


def salary_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole salary-history job; returns the final table."""
    root, name = _run_table(spark, "salary_history")
    return run_salary_history(_raw(spark, tables_dir), root, name=name).table.read()


def salary_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the second workbook edition changed: rows added and removed between the
    version after the last first-edition batch and the final version."""
    table = _loaded(spark, tables_dir, "salary_diff")
    last_first = (
        table.commits().filter(F.col("workbook") == FIRST_EDITION).agg(F.max("batch_id")).first()[0]
    )
    return table.diff(last_first or 0)


def salary_load_restart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load in several sittings (a few batches each) and return the final table.

    Each call resumes after the last committed batch, so the result equals one
    uninterrupted load.
    """
    accepted = _accepted(spark, tables_dir)
    root = workspace.run_dir(spark, "salary_restart")
    table = salary_table(spark, root)
    while table.pending_batches(accepted, 1):
        run_incremental_load(accepted, root, max_batches=17)
    return table.read()


def salary_table_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current salary table, read by nothing but its catalog name."""
    return spark.table(_loaded(spark, tables_dir, "salary_by_name").name)
