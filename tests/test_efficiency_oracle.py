"""Efficiency job steps against their DuckDB reference SQL."""

import pytest

from tessera.plans import efficiency, efficiency_sql
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import tables_dir

TABLES = ["player_register", "player_salaries", "season_stats", "salary_workbook"]

CASES = [
    (efficiency.project_players, efficiency_sql.PROJECT_PLAYERS_SQL, False),
    (efficiency.project_salaries, efficiency_sql.PROJECT_SALARIES_SQL, False),
    (efficiency.project_season_stats, efficiency_sql.PROJECT_SEASON_STATS_SQL, False),
    (efficiency.join_salary_names, efficiency_sql.JOIN_SALARY_NAMES_SQL, False),
    (efficiency.join_season_stats, efficiency_sql.JOIN_SEASON_STATS_SQL, False),
    (efficiency.efficiency_scores, efficiency_sql.EFFICIENCY_SCORES_SQL, False),
    (efficiency.efficiency_table, efficiency_sql.EFFICIENCY_TABLE_SQL, False),
    (efficiency.efficiency_ranking, efficiency_sql.EFFICIENCY_RANKING_SQL, False),
    (efficiency.top_per_season, efficiency_sql.TOP_PER_SEASON_SQL, False),
    (efficiency.distinct_seasons, efficiency_sql.DISTINCT_SEASONS_SQL, True),
    (efficiency.season_slice, efficiency_sql.SEASON_SLICE_SQL, False),
    (efficiency.ranking_summary, efficiency_sql.RANKING_SUMMARY_SQL, False),
    (efficiency.join_audit, efficiency_sql.JOIN_AUDIT_SQL, False),
    (efficiency.player_season_value, efficiency_sql.PLAYER_SEASON_VALUE_SQL, False),
    (efficiency.team_value_ranking, efficiency_sql.TEAM_VALUE_RANKING_SQL, False),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, query, sql, ordered):
    d = tables_dir(sf)
    actual = spark_rows(query(spark, d))
    expected = duckdb_rows(d, sql, TABLES)
    assert_same_rows(actual, expected, ordered=ordered)


def test_ranking_is_ordered_by_season_then_rank(spark):
    rows = spark_rows(efficiency.efficiency_ranking(spark, tables_dir("sf0.01")))
    keys = [(r[8], r[9]) for r in rows]
    assert keys == sorted(keys)
