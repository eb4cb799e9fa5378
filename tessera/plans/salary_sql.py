"""Reference SQL for the salary workbook checks, for DuckDB over ``salary_workbook``."""

SALARY_WORKBOOK_CONFORM_SQL = """
SELECT player_name, salary_in_usd AS salary, season_start, season_end, team,
       full_team_name AS team_full_name, workbook
FROM salary_workbook
WHERE player_name IS NOT NULL AND salary_in_usd IS NOT NULL AND season_start IS NOT NULL
  AND season_end IS NOT NULL
"""

SALARY_BATCH_REJECTS_SQL = """
SELECT register_value, workbook,
       concat_ws(',', CASE WHEN player_name IS NULL THEN 'player_name' END,
                      CASE WHEN salary_in_usd IS NULL THEN 'salary' END,
                      CASE WHEN season_start IS NULL THEN 'season_start' END,
                      CASE WHEN season_end IS NULL THEN 'season_end' END) AS missing
FROM salary_workbook
WHERE player_name IS NULL OR salary_in_usd IS NULL OR season_start IS NULL OR season_end IS NULL
"""
