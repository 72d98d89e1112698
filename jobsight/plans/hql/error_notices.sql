-- Error notices, thinned out by the registered table function throttle: after one
-- notice a project gets none for ${pause_minutes} minutes.
-- Errors of the same instant are one row with a count, as at most the first can give
-- a notice. A run's lines and job_runs may hold copies.
WITH errors AS (
  SELECT DISTINCT run_id, seq, ts FROM run_log_lines WHERE level = 'ERROR' AND ts IS NOT NULL
),
runs AS (
  SELECT DISTINCT run_id, project FROM job_runs
),
instants AS (
  SELECT r.project, e.ts, MIN(STRUCT(e.run_id, e.seq)) AS first, COUNT(*) AS n_lines
  FROM errors e
  LEFT JOIN runs r ON e.run_id = r.run_id
  GROUP BY r.project, e.ts
)
SELECT run_id, seq, ts, project, n_held_back
FROM throttle(
  TABLE(SELECT project, ts, first.run_id, first.seq, n_lines, ${pause_minutes} AS pause_minutes FROM instants)
  PARTITION BY project ORDER BY ts
)
