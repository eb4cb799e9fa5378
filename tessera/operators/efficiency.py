"""Player efficiency: join salaries to names and season stats, score, filter and rank.

The name join is many-to-many on purpose: m salary rows and n stat rows for one
name and season give m * n rows (a traded player's team rows and total row all
match, and namesakes mix). Both joins are plain equi-joins; Spark picks a
broadcast only when a side's measured size is under its threshold, and
adaptive execution splits a skewed join key across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scores import cost_per_efficiency, efficiency
from tessera.operators.topn import rank_within

STAT_COLUMNS = ["PTS", "TRB", "AST"]
TABLE_COLUMNS = [
    "Player",
    "season_year",
    "Team",
    "Salary",
    "PTS",
    "TRB",
    "AST",
    "efficiency",
    "cost_per_efficiency",
]
# As stored: the partition column comes last.
TABLE_SCHEMA = (
    "Player string, Team string, Salary double, PTS double, TRB double, AST double, "
    "efficiency double, cost_per_efficiency double, season_year int"
)


def project_players(register: DataFrame) -> DataFrame:
    """The id-to-name bridge: ``_id`` as player_id, ``name`` as player_name, unchanged."""
    return register.select(F.col("_id").alias("player_id"), F.col("name").alias("player_name"))


def project_salaries(salaries: DataFrame) -> DataFrame:
    """player_id, Salary (double), season_year (the season's end year, int), Team.

    A value that cannot be converted becomes NULL instead of failing the job.
    """
    return salaries.select(
        F.col("player_id"),
        F.col("salary").try_cast("double").alias("Salary"),
        F.col("season_end").try_cast("double").try_cast("int").alias("season_year"),
        F.col("team").alias("Team"),
    )


def project_season_stats(stats: DataFrame) -> DataFrame:
    """season_year (``Year`` through its numeric value, so 1991.0 is 1991), player_name, PTS, TRB, AST."""
    return stats.select(
        F.col("Year").try_cast("double").try_cast("int").alias("season_year"),
        F.col("Player").alias("player_name"),
        *[F.col(c).try_cast("double").alias(c) for c in STAT_COLUMNS],
    )


def join_salary_names(salaries: DataFrame, players: DataFrame) -> DataFrame:
    """Salary rows with the register's player_name; unknown ids drop out."""
    joined = salaries.join(players, "player_id", "inner")
    return joined.select("player_id", "Salary", "season_year", "Team", "player_name")


def join_season_stats(named_salaries: DataFrame, stats: DataFrame) -> DataFrame:
    """Every pair of a named salary row and a stat row with equal name and season."""
    joined = named_salaries.join(stats, ["player_name", "season_year"], "inner")
    return joined.select(
        "player_name", "season_year", "player_id", "Salary", "Team", *STAT_COLUMNS
    )


def efficiency_scores(joined: DataFrame) -> DataFrame:
    """Add efficiency (PTS + TRB + AST) and cost_per_efficiency (Salary / efficiency)."""
    return joined.withColumn("efficiency", efficiency()).withColumn(
        "cost_per_efficiency", cost_per_efficiency()
    )


def _is_valid():
    """Whether salary and all stats are present and efficiency and cost positive."""
    return (
        F.col("Salary").isNotNull()
        & F.col("PTS").isNotNull()
        & F.col("TRB").isNotNull()
        & F.col("AST").isNotNull()
        & (F.col("efficiency") > 0)
        & (F.col("cost_per_efficiency") > 0)
    )


def valid_efficiency(scored: DataFrame) -> DataFrame:
    """Rows with salary and all stats present and positive efficiency and cost, as table columns."""
    return scored.filter(_is_valid()).withColumnRenamed("player_name", "Player").select(*TABLE_COLUMNS)


def efficiency_rows(register: DataFrame, salaries: DataFrame, stats: DataFrame) -> DataFrame:
    """The efficiency table's rows from the three raw sources."""
    named = join_salary_names(project_salaries(salaries), project_players(register))
    joined = join_season_stats(named, project_season_stats(stats))
    return valid_efficiency(efficiency_scores(joined))


def _value_order(columns: list[str]):
    """Cheapest first; ties by whichever of the other columns the table has."""
    ties = {
        "Player": F.asc("Player"),
        "Team": F.asc_nulls_last("Team"),
        **{c: F.asc(c) for c in ("Salary", "PTS", "TRB", "AST", "efficiency")},
    }
    return [F.asc_nulls_first("cost_per_efficiency"), *(order for c, order in ties.items() if c in columns)]


def top_per_season(table: DataFrame, n: int = 5, season_col: str = "season_year") -> DataFrame:
    """The ``n`` cheapest rows per efficiency unit in each season, with ``rank`` from 1.

    Any table with a season and a ``cost_per_efficiency`` can be ranked. A NULL cost ranks
    first; ties fall to Player, Team and the other columns, as far as there are any.
    """
    return rank_within(table, [season_col], _value_order(table.columns), n)


def season_leaderboard(ranked: DataFrame, season_col: str = "season_year") -> DataFrame:
    """Ranked rows in reading order: by season, then rank."""
    return ranked.orderBy(F.asc_nulls_first(season_col), "rank")


def ranking_summary(table: DataFrame, n: int = 5, season_col: str = "season_year") -> DataFrame:
    """One row: seasons (a NULL season counts), records, and rows a top-``n`` ranking selects.

    One aggregation over per-season counts; no ranking is computed.
    """
    per_season = table.groupBy(season_col).agg(F.count(F.lit(1)).alias("rows"))
    return per_season.agg(
        F.count(F.lit(1)).alias("seasons"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.least(F.col("rows"), F.lit(int(max(n, 0))))), F.lit(0))
        .cast("bigint")
        .alias("selected"),
    )


def distinct_seasons(table: DataFrame, season_col: str = "season_year") -> DataFrame:
    """Distinct seasons, ascending, NULL first."""
    return table.select(season_col).distinct().orderBy(F.asc_nulls_first(season_col))


def season_slice(table: DataFrame, season: int, season_col: str = "season_year") -> DataFrame:
    """Rows of one season; on a season-partitioned table only that folder is read."""
    return table.filter(F.col(season_col) == F.lit(season))


def join_audit(register: DataFrame, salaries: DataFrame, stats: DataFrame) -> DataFrame:
    """Row counts at each stage of the efficiency job: inputs, after each join, final rows.

    The last two stages are counted in one pass over the joined rows.
    """
    named = join_salary_names(project_salaries(salaries), project_players(register))
    scored = efficiency_scores(join_season_stats(named, project_season_stats(stats)))
    rows = F.count(F.lit(1))
    stages = [("players", register), ("salaries", salaries), ("season_stats", stats), ("salaries_with_names", named)]
    parts = [df.agg(F.lit(name).alias("stage"), rows.alias("row_count")) for name, df in stages]
    ends = scored.agg(rows.alias("joined"), F.count_if(_is_valid()).alias("efficiency_rows"))
    parts.append(ends.unpivot([], ["joined", "efficiency_rows"], "stage", "row_count"))
    return reduce(DataFrame.unionByName, parts)
