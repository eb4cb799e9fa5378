"""Pay against performance: one row per player and season, and the best-value teams.

Unlike the efficiency table, where every salary row meets every statistics row of the same
name, each player and season gets at most one set of statistics here, or the reason why none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.scores import efficiency
from tessera.operators.efficiency import STAT_COLUMNS, top_per_season

# The team code of a traded player's season total.
TOTAL = "TOT"


def season_candidates(stats: DataFrame) -> DataFrame:
    """(player_name, season_year, candidates, chosen): the statistics a name and season can match.

    Rows that repeat another in all but ``idx`` count once. If there are season totals, only
    they are candidates. A trailing ``*`` isn't part of a name. ``chosen`` holds the numbers of
    the one candidate and means nothing if there are several.
    """
    rows = stats.drop("idx").distinct().select(
        F.regexp_replace("Player", r"\*\z", "").alias("player_name"),
        F.col("Year").try_cast("double").try_cast("int").alias("season_year"),
        (F.coalesce(F.col("Tm"), F.lit("")) == TOTAL).alias("total"),
        F.struct(*(F.col(c).try_cast("double").alias(c) for c in STAT_COLUMNS)).alias("numbers"),
    )
    found = rows.groupBy("player_name", "season_year").agg(
        F.count_if("total").alias("totals"),
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("total"), F.col("numbers"))).alias("total_numbers"),
        F.max("numbers").alias("numbers"),
    )
    return found.select(
        "player_name",
        "season_year",
        F.when(F.col("totals") > 0, F.col("totals")).otherwise(F.col("rows")).alias("candidates"),
        F.when(F.col("totals") > 0, F.col("total_numbers")).otherwise(F.col("numbers")).alias("chosen"),
    )


def player_season_value(register: DataFrame, salaries: DataFrame, stats: DataFrame) -> DataFrame:
    """Pay, statistics and cost per efficiency of every player and season with a salary row.

    Salary rows that repeat another in every column count once; the pay of all teams is added
    up. ``status`` is ``matched``, or why there are no statistics: ``unknown_player`` (not in
    the register), ``shared_name`` (several players have it), ``no_stats`` or ``unclear_stats``
    (several candidates). No player and season is dropped.
    """
    paid = salaries.distinct().groupBy("player_id", F.col("season_end").cast("int").alias("season_year")).agg(
        F.sum(F.col("salary").cast("double")).alias("Salary")
    )
    players = register.select(F.col("_id").alias("player_id"), F.col("name").alias("player_name"))
    shared = players.groupBy("player_name").agg(F.count(F.lit(1)).alias("players")).filter("players > 1")
    named = players.join(shared, "player_name", "left").withColumn("known", F.lit(True))
    joined = paid.join(named, "player_id", "left").join(season_candidates(stats), ["player_name", "season_year"], "left")
    status = (
        F.when(F.col("known").isNull(), "unknown_player")
        .when(F.col("players").isNotNull(), "shared_name")
        .when(F.col("candidates").isNull(), "no_stats")
        .when(F.col("candidates") > 1, "unclear_stats")
        .otherwise("matched")
    )
    rows = joined.select(
        "player_id",
        "season_year",
        "player_name",
        status.alias("status"),
        "Salary",
        *(F.when(status == "matched", F.col(f"chosen.{c}")).alias(c) for c in STAT_COLUMNS),
    ).withColumn("efficiency", efficiency())
    return rows.withColumn("cost_per_efficiency", F.when(F.col("efficiency") > 0, F.col("Salary") / F.col("efficiency")))


def team_names(workbook: DataFrame) -> DataFrame:
    """(code, Team): the full name each team abbreviation stands next to most often, ties by name."""
    known = workbook.filter("team IS NOT NULL AND full_team_name IS NOT NULL")
    counts = known.groupBy(F.col("team").alias("code"), "full_team_name").agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct(-F.col("rows"), F.col("full_team_name").alias("name")))
    return counts.groupBy("code").agg(best.alias("best")).select("code", F.col("best.name").alias("Team"))


def team_value_ranking(salaries: DataFrame, stats: DataFrame, workbook: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` teams of each season with the lowest payroll per efficiency unit, ranked from 1.

    Statistics name teams by abbreviation and salaries in full; ``team_names`` learns from the
    workbook which belong together. Season totals of traded players and statistics with a
    missing number are left out, as are teams without payroll or efficiency.
    """
    payroll = salaries.groupBy(F.col("team").alias("Team"), F.col("season_end").cast("int").alias("season_year")).agg(
        F.sum(F.col("salary").cast("double")).alias("payroll")
    )
    season = F.col("Year").try_cast("double").try_cast("int").alias("season_year")
    scored = stats.filter(F.col("Tm") != TOTAL).select(F.col("Tm").alias("code"), season, efficiency().alias("efficiency"))
    by_code = scored.groupBy("code", "season_year").agg(F.sum("efficiency").alias("efficiency"))
    by_team = by_code.join(team_names(workbook), "code").groupBy("Team", "season_year").agg(F.sum("efficiency").alias("efficiency"))
    teams = payroll.join(by_team, ["Team", "season_year"]).filter("payroll > 0 AND efficiency > 0")
    ranked = top_per_season(teams.withColumn("cost_per_efficiency", F.col("payroll") / F.col("efficiency")), n)
    return ranked.select("season_year", "rank", "Team", "payroll", "efficiency", "cost_per_efficiency")
