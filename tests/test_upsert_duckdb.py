"""The upsert against DuckDB's own MERGE INTO on the stored salary workbook rows."""

import duckdb
import pytest

from tessera.operators import salary
from tessera.operators.upsert import upsert
from tessera.plans import salary as salary_plans
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

ACCEPTED = """
CREATE TABLE accepted AS
SELECT player_name, salary_in_usd AS salary, season_start, season_end, team,
       full_team_name AS team_full_name, workbook
FROM read_parquet('{path}')
WHERE player_name IS NOT NULL AND salary_in_usd IS NOT NULL AND season_start IS NOT NULL
  AND season_end IS NOT NULL
"""

# MERGE raises when two source rows match one target row; those rows are the ones the
# upsert sets aside, so they are left out of DuckDB's source.
MERGE = """
CREATE TABLE t AS SELECT * EXCLUDE (workbook) FROM accepted WHERE workbook = '{first}';
CREATE TABLE s AS SELECT * EXCLUDE (workbook) FROM accepted WHERE workbook = '{second}';
CREATE TABLE s_ok AS
SELECT * FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT player_name, season_end, team FROM s GROUP BY ALL HAVING COUNT(*) > 1) d
  WHERE d.player_name = s.player_name AND d.season_end = s.season_end AND d.team = s.team
    AND EXISTS (SELECT 1 FROM t WHERE t.player_name = d.player_name AND t.season_end = d.season_end
                AND t.team = d.team));
MERGE INTO t USING s_ok
ON t.player_name = s_ok.player_name AND t.season_end = s_ok.season_end AND t.team = s_ok.team
WHEN MATCHED THEN UPDATE SET salary = s_ok.salary, season_start = s_ok.season_start,
                             team_full_name = s_ok.team_full_name
WHEN NOT MATCHED THEN INSERT VALUES (s_ok.player_name, s_ok.salary, s_ok.season_start, s_ok.season_end,
                                     s_ok.team, s_ok.team_full_name);
"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_upsert_matches_duckdb_merge(spark, sf):
    path = f"{tables_dir(sf)}/salary_workbook.parquet"
    con = duckdb.connect()
    con.execute(ACCEPTED.format(path=path))
    con.execute(MERGE.format(first=salary_plans.FIRST_EDITION, second=salary_plans.SECOND_EDITION))
    expected = con.execute("SELECT * FROM t").fetchall()

    accepted = salary.conform(spark.read.parquet(path))
    cols = salary.SALARY_SCHEMA.fieldNames()
    target = accepted.filter(accepted.workbook == salary_plans.FIRST_EDITION).select(*cols)
    source = accepted.filter(accepted.workbook == salary_plans.SECOND_EDITION).select(*cols)
    assert_same_rows(spark_rows(upsert(target, source, salary.MATCH_KEYS, salary.UPDATED).table), expected)
