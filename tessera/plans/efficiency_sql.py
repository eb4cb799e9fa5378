"""Reference SQL for the efficiency job, for DuckDB over the raw tables
``player_register``, ``player_salaries`` and ``season_stats``."""

PROJECT_PLAYERS_SQL = "SELECT _id AS player_id, name AS player_name FROM player_register"

PROJECT_SALARIES_SQL = """
SELECT player_id, CAST(salary AS DOUBLE) AS Salary, CAST(season_end AS INT) AS season_year,
       team AS Team
FROM player_salaries
"""

# Year is a double such as 1991.0; the season is its integer part.
PROJECT_SEASON_STATS_SQL = """
SELECT CAST(trunc(Year) AS INT) AS season_year, Player AS player_name,
       CAST(PTS AS DOUBLE) AS PTS, CAST(TRB AS DOUBLE) AS TRB, CAST(AST AS DOUBLE) AS AST
FROM season_stats
"""

_STEPS = f"""
WITH players AS ({PROJECT_PLAYERS_SQL}),
sal AS ({PROJECT_SALARIES_SQL}),
stats AS ({PROJECT_SEASON_STATS_SQL}),
named AS (
  SELECT s.player_id, s.Salary, s.season_year, s.Team, p.player_name
  FROM sal s JOIN players p ON s.player_id = p.player_id),
joined AS (
  SELECT n.player_name, n.season_year, n.player_id, n.Salary, n.Team, st.PTS, st.TRB, st.AST
  FROM named n JOIN stats st
    ON n.player_name = st.player_name AND n.season_year = st.season_year),
scored AS (
  SELECT *, PTS + TRB + AST AS efficiency,
         CASE WHEN PTS + TRB + AST <> 0 THEN Salary / (PTS + TRB + AST) END AS cost_per_efficiency
  FROM joined),
tbl AS (
  SELECT player_name AS Player, season_year, Team, Salary, PTS, TRB, AST, efficiency,
         cost_per_efficiency
  FROM scored
  WHERE Salary IS NOT NULL AND PTS IS NOT NULL AND TRB IS NOT NULL AND AST IS NOT NULL
    AND efficiency > 0 AND cost_per_efficiency > 0),
ranked AS (
  SELECT Player, Team, Salary, PTS, TRB, AST, efficiency, cost_per_efficiency, season_year,
         CAST(row_number() OVER (PARTITION BY season_year ORDER BY cost_per_efficiency ASC NULLS FIRST,
              Player ASC, Team ASC NULLS LAST, Salary, PTS, TRB, AST, efficiency) AS INT) AS rank
  FROM tbl)
"""

JOIN_SALARY_NAMES_SQL = _STEPS + "SELECT * FROM named"
JOIN_SEASON_STATS_SQL = _STEPS + "SELECT * FROM joined"
EFFICIENCY_SCORES_SQL = _STEPS + "SELECT * FROM scored"
EFFICIENCY_TABLE_SQL = _STEPS + "SELECT * FROM tbl"
EFFICIENCY_RANKING_SQL = _STEPS + "SELECT * FROM ranked WHERE rank <= 5 ORDER BY season_year, rank"
TOP_PER_SEASON_SQL = _STEPS + "SELECT * FROM ranked WHERE rank <= 3"
DISTINCT_SEASONS_SQL = _STEPS + "SELECT DISTINCT season_year FROM tbl ORDER BY season_year NULLS FIRST"
SEASON_SLICE_SQL = _STEPS + """
SELECT Player, Team, Salary, PTS, TRB, AST, efficiency, cost_per_efficiency, season_year
FROM tbl WHERE season_year = 2000
"""
RANKING_SUMMARY_SQL = _STEPS + """
, per AS (SELECT season_year, COUNT(*) AS n FROM tbl GROUP BY season_year)
SELECT COUNT(*) AS seasons, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS records,
       CAST(COALESCE(SUM(LEAST(n, 5)), 0) AS BIGINT) AS selected
FROM per
"""
JOIN_AUDIT_SQL = _STEPS + """
SELECT 'players' AS stage, COUNT(*) AS row_count FROM player_register
UNION ALL SELECT 'salaries', COUNT(*) FROM player_salaries
UNION ALL SELECT 'season_stats', COUNT(*) FROM season_stats
UNION ALL SELECT 'salaries_with_names', COUNT(*) FROM named
UNION ALL SELECT 'joined', COUNT(*) FROM joined
UNION ALL SELECT 'efficiency_rows', COUNT(*) FROM tbl
"""

PLAYER_SEASON_VALUE_SQL = r"""
WITH paid AS (
  SELECT player_id, season_end AS season_year, SUM(CAST(salary AS DOUBLE)) AS Salary
  FROM (SELECT DISTINCT * FROM player_salaries) GROUP BY 1, 2),
stats AS (
  SELECT DISTINCT * EXCLUDE (idx), regexp_replace(Player, '\*$', '') AS player_name, CAST(trunc(Year) AS INT) AS season_year
  FROM season_stats),
candidates AS (
  SELECT s.* FROM stats s
  WHERE Tm = 'TOT' OR NOT EXISTS (
    SELECT 1 FROM stats t WHERE t.player_name = s.player_name AND t.season_year = s.season_year AND t.Tm = 'TOT')),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY player_name, season_year) AS n FROM candidates),
judged AS (
  SELECT DISTINCT p.player_id, p.season_year, r.name AS player_name, Salary,
         CASE WHEN r._id IS NULL THEN 'unknown_player'
              WHEN (SELECT COUNT(*) FROM player_register o WHERE o.name = r.name) > 1 THEN 'shared_name'
              WHEN n IS NULL THEN 'no_stats' WHEN n > 1 THEN 'unclear_stats' ELSE 'matched' END AS status,
         CASE WHEN n = 1 THEN c.PTS END AS PTS, CASE WHEN n = 1 THEN c.TRB END AS TRB, CASE WHEN n = 1 THEN c.AST END AS AST
  FROM paid p LEFT JOIN player_register r ON p.player_id = r._id
  LEFT JOIN counted c ON c.player_name = r.name AND c.season_year = p.season_year)
SELECT player_id, season_year, player_name, status, Salary, PTS, TRB, AST, PTS + TRB + AST AS efficiency,
       CASE WHEN PTS + TRB + AST > 0 THEN Salary / (PTS + TRB + AST) END AS cost_per_efficiency
FROM (SELECT player_id, season_year, player_name, status, Salary, CASE WHEN status = 'matched' THEN PTS END AS PTS,
             CASE WHEN status = 'matched' THEN TRB END AS TRB, CASE WHEN status = 'matched' THEN AST END AS AST FROM judged)
"""

TEAM_VALUE_RANKING_SQL = """
WITH pairs AS (
  SELECT team AS code, full_team_name, COUNT(*) AS n FROM salary_workbook
  WHERE team IS NOT NULL AND full_team_name IS NOT NULL GROUP BY 1, 2),
names AS (
  SELECT code, full_team_name AS Team FROM pairs
  QUALIFY ROW_NUMBER() OVER (PARTITION BY code ORDER BY n DESC, full_team_name) = 1),
payrolls AS (SELECT team AS Team, season_end AS season_year, SUM(CAST(salary AS DOUBLE)) AS payroll FROM player_salaries GROUP BY 1, 2),
scores AS (
  SELECT Team, CAST(trunc(Year) AS INT) AS season_year, SUM(PTS + TRB + AST) AS efficiency
  FROM season_stats JOIN names ON Tm = code WHERE Tm <> 'TOT' GROUP BY 1, 2),
ranked AS (
  SELECT season_year, Team, payroll, efficiency, payroll / efficiency AS cost_per_efficiency,
         CAST(ROW_NUMBER() OVER (PARTITION BY season_year ORDER BY payroll / efficiency, Team) AS INT) AS rank
  FROM payrolls JOIN scores USING (Team, season_year) WHERE payroll > 0 AND efficiency > 0)
SELECT season_year, rank, Team, payroll, efficiency, cost_per_efficiency FROM ranked WHERE rank <= 5
"""
