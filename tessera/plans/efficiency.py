"""Efficiency jobs: build the season-partitioned efficiency table, then rank best value per season.

``run_efficiency_table`` writes the table with one folder per season, as a
new table (a rebuild goes to a new folder). The ranking jobs read it back, so a filter on ``season_year`` prunes whole
folders and the per-season ranking trims rows before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera import workspace
from tessera.operators import efficiency as eff
from tessera.operators import player_value
from tessera.plans.labelled import as_labelled_rows
from tessera.sources import csv as csv_source
from tessera.sources.tables import read_parquet, read_table, write_parquet, write_partitioned

PLAYERS = "player_register"
SALARIES = "player_salaries"
STATS = "season_stats"
WORKBOOK = "salary_workbook"


# Jobs ---------------------------------------------------------------------


def run_efficiency_table(
    register: DataFrame, salaries: DataFrame, stats: DataFrame, output_path: str
) -> DataFrame:
    """Write the efficiency table at ``output_path``, one folder per season; return it read back."""
    write_partitioned(eff.efficiency_rows(register, salaries, stats), output_path, "season_year")
    return read_efficiency_table(register.sparkSession, output_path)


def read_efficiency_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the stored efficiency table; with its schema given, one without rows can be read too."""
    return spark.read.schema(eff.TABLE_SCHEMA).parquet(table_path)


def run_efficiency_ranking(
    spark: SparkSession, table_path: str, top_n: int = 5, output_path: str | None = None
) -> dict[str, DataFrame]:
    """Best value per season from the stored table: ranking (by season, rank) and summary.

    The ranking is written as Parquet to ``output_path`` when one is given.
    """
    table = read_efficiency_table(spark, table_path)
    ranking = eff.season_leaderboard(eff.top_per_season(table, top_n))
    if output_path:
        write_parquet(ranking, output_path)
        ranking = eff.season_leaderboard(read_parquet(spark, output_path))
    return {"ranking": ranking, "summary": eff.ranking_summary(table, top_n)}


def read_sources_csv(
    spark: SparkSession, players_path: str, salaries_path: str, stats_path: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the register, salary and season-stats exports (CSV, header, inferred types)."""
    return (
        csv_source.read_csv(spark, players_path),
        csv_source.read_csv(spark, salaries_path),
        csv_source.read_csv(spark, stats_path),
    )


def read_season_stats_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read season statistics exported as CSV (header, inferred types) and take the job's columns."""
    return eff.project_season_stats(csv_source.read_csv(spark, path))


# Table-level entry points ---------------------------------------------------


def _sources(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, PLAYERS),
        read_table(spark, tables_dir, SALARIES),
        read_table(spark, tables_dir, STATS),
    )


def _stored_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    path = f"{workspace.run_dir(spark, name)}/efficiency"
    run_efficiency_table(*_sources(spark, tables_dir), path)
    return path


def project_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register ids and names."""
    return eff.project_players(read_table(spark, tables_dir, PLAYERS))


def project_salaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed salary rows."""
    return eff.project_salaries(read_table(spark, tables_dir, SALARIES))


def project_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed season statistics."""
    return eff.project_season_stats(read_table(spark, tables_dir, STATS))


def join_salary_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salary rows with player names."""
    return eff.join_salary_names(project_salaries(spark, tables_dir), project_players(spark, tables_dir))


def join_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named salary rows matched to same-season stats by name."""
    return eff.join_season_stats(
        join_salary_names(spark, tables_dir), project_season_stats(spark, tables_dir)
    )


def efficiency_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows with efficiency and cost per efficiency, unfiltered."""
    return eff.efficiency_scores(join_season_stats(spark, tables_dir))


def efficiency_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored season-partitioned table, in its column order."""
    path = _stored_table(spark, tables_dir, "efficiency_table")
    return read_efficiency_table(spark, path).select(*eff.TABLE_COLUMNS)


def join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of the job."""
    return eff.join_audit(*_sources(spark, tables_dir))


def efficiency_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best-value rows per season, by season and rank."""
    path = _stored_table(spark, tables_dir, "efficiency_ranking")
    return run_efficiency_ranking(spark, path, 5)["ranking"]


def top_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-value rows per season."""
    path = _stored_table(spark, tables_dir, "top_per_season")
    return eff.top_per_season(read_efficiency_table(spark, path), 3)


def ranking_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons, records and selected rows of the top-five ranking."""
    path = _stored_table(spark, tables_dir, "ranking_summary")
    return run_efficiency_ranking(spark, path, 5)["summary"]


def distinct_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons present in the table, ascending."""
    path = _stored_table(spark, tables_dir, "distinct_seasons")
    return eff.distinct_seasons(read_efficiency_table(spark, path))


def season_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of season 2000, read from its folder only."""
    path = _stored_table(spark, tables_dir, "season_slice")
    return eff.season_slice(read_efficiency_table(spark, path), 2000)


def efficiency_task_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build, rank and summarise in one run, as labelled rows."""
    base = workspace.run_dir(spark, "efficiency_all")
    run_efficiency_table(*_sources(spark, tables_dir), f"{base}/efficiency")
    results = run_efficiency_ranking(spark, f"{base}/efficiency", 5, f"{base}/top_players")
    return as_labelled_rows(results)


def player_season_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value row per player and season, with a reason where statistics are missing."""
    return player_value.player_season_value(*_sources(spark, tables_dir))


def team_value_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five teams of each season with the lowest payroll per efficiency unit."""
    tables = (read_table(spark, tables_dir, name) for name in (SALARIES, STATS, WORKBOOK))
    return player_value.team_value_ranking(*tables, 5)
