"""Efficiency operators on small hand-built rows."""

import math

from tessera.operators import efficiency as eff
from tessera.plans import efficiency as plans
from tests.compare import spark_rows

def test_efficiency_and_cost(spark):
    df = spark.createDataFrame([(31.0, 7.5, 2.25, 8e5), (0.0, 0.0, 0.0, 5.0), (10.0, None, 0.0, 1.0), (-5.0, 1.0, 1.0, 6.0)], "PTS double, TRB double, AST double, Salary double")
    rows = spark_rows(eff.efficiency_scores(df))
    assert math.isclose(rows[0][4], 40.75) and math.isclose(rows[0][5], 8e5 / 40.75)
    assert rows[1][4] == 0.0 and rows[1][5] is None
    assert rows[2][4] is None and rows[2][5] is None
    assert rows[3][4] == -3.0 and rows[3][5] == -2.0


def test_ranks_any_table_with_a_season_and_a_cost(spark):
    rows = [("Ode", 2004, 7.5), ("Bly", 2004, 7.5), ("Ash", 2004, 9.0), ("Cam", 2004, None), ("Ivo", None, 3.0)]
    table = spark.createDataFrame(rows, "Player string, season_year int, cost_per_efficiency double")
    ranked = eff.season_leaderboard(eff.top_per_season(table, 3)).select("season_year", "rank", "Player")
    assert spark_rows(ranked) == [(None, 1, "Ivo"), (2004, 1, "Cam"), (2004, 2, "Bly"), (2004, 3, "Ode")]


def test_equal_costs_fall_to_the_team_with_null_last(spark):
    rows = [("Kit", None, 2011, 4.0), ("Kit", "Yaks", 2011, 4.0), ("Kit", "Elks", 2011, 4.0)]
    table = spark.createDataFrame(rows, "Player string, Team string, season_year int, cost_per_efficiency double")
    assert [r.Team for r in eff.top_per_season(table, 9).orderBy("rank").collect()] == ["Elks", "Yaks", None]


def test_saved_ranking_stays_in_order_and_an_empty_table_reads_back(spark, scratch):
    register = spark.createDataFrame([], "_id string, name string")
    salaries = spark.createDataFrame([], "player_id string, salary bigint, season_end int, team string")
    stats = spark.createDataFrame([], "Year double, Player string, PTS double, TRB double, AST double")
    table = plans.run_efficiency_table(register, salaries, stats, f"{scratch}/none")
    assert table.count() == 0 and table.columns[-1] == "season_year"


def test_reports_without_any_match_are_empty(spark, scratch):
    tables = {
        "player_register": [("p1", "Ann Lee")], "player_salaries": [("p1", 5, 2001, "North")], "season_stats": [(1, 2001.0, "Bo Kim", 1.0, 1.0, 1.0)]
    }
    schemas = ("_id string, name string", "player_id string, salary long, season_end int, team string", "idx long, Year double, Player string, PTS double, TRB double, AST double")
    for (name, rows), schema in zip(tables.items(), schemas):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    for report in (plans.efficiency_table, plans.efficiency_ranking, plans.top_per_season, plans.distinct_seasons, plans.season_slice):
        assert report(spark, scratch).count() == 0
    assert spark_rows(plans.ranking_summary(spark, scratch)) == [(0, 0, 0)]
    assert [r.table for r in plans.efficiency_task_all(spark, scratch).collect()] == ["summary"]


def test_name_join_multiplies_rows(spark):
    named = spark.createDataFrame([("p1", 10.0, 2000, "A", "Sam"), ("p1", 11.0, 2000, "B", "Sam")],
                                  "player_id string, Salary double, season_year int, Team string, player_name string")
    stats = spark.createDataFrame([(2000, "Sam", 1.0, 1.0, 1.0)] * 3 + [(2000, "Sam*", 1.0, 1.0, 1.0), (2000, None, 1.0, 1.0, 1.0)],
                                  "season_year int, player_name string, PTS double, TRB double, AST double")
    assert eff.join_season_stats(named, stats).count() == 6


def test_invalid_rows_drop_without_errors(spark):
    df = spark.createDataFrame(
        [("a", 2000, "p", 100.0, "T", 1.0, 1.0, 1.0), ("b", 2000, "p", 0.0, "T", 1.0, 1.0, 1.0),
         ("c", 2000, "p", 100.0, "T", 0.0, 0.0, 0.0), ("d", 2000, "p", 100.0, "T", -3.0, 1.0, 1.0),
         ("e", 2000, "p", 100.0, "T", None, 1.0, 1.0), ("f", 2000, "p", None, "T", 1.0, 1.0, 1.0)],
        "player_name string, season_year int, player_id string, Salary double, Team string, PTS double, TRB double, AST double",
    )
    rows = spark_rows(eff.valid_efficiency(eff.efficiency_scores(df)))
    assert [r[0] for r in rows] == ["a"]


def test_summary_counts_null_season(spark):
    df = spark.createDataFrame([("A", None), ("B", None), ("C", 1990)] + [("D", 1991)] * 7, "Player string, season_year int")
    assert spark_rows(eff.ranking_summary(df, 5)) == [(3, 10, 2 + 1 + 5)]
