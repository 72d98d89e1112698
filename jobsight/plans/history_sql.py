"""Reference SQL (DuckDB dialect) for the run-history jobs.

Each constant states, in plain SQL over the raw tables registered as
views under their own names, what the matching job in
:mod:`jobsight.plans.history` returns. Tests run both and compare. The
SQL is written independently of the Spark plans: window functions and
correlated subqueries where the Spark code uses struct reductions.
"""

# Launcher events: one row per distinct (run_id, seq) of a launcher line.
_EVENTS = r"""
ev AS (
  SELECT DISTINCT run_id, seq, ts,
    regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', 1) AS kind,
    regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', 2) AS state,
    NULLIF(NULLIF(regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', 3), ''), 'null') AS app_id
  FROM run_log_lines
  WHERE regexp_matches(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)')
)"""

# Per run: first info id and first terminal state.
_STATES = (
    _EVENTS
    + r""",
st AS (
  SELECT r.run_id,
    (SELECT e.app_id FROM ev e WHERE e.run_id = r.run_id AND e.kind = 'info' AND e.app_id IS NOT NULL
     ORDER BY e.seq LIMIT 1) AS app_id,
    (SELECT e.state FROM ev e WHERE e.run_id = r.run_id AND e.kind = 'state'
       AND e.state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST') ORDER BY e.seq LIMIT 1) AS terminal_state,
    (SELECT e.seq FROM ev e WHERE e.run_id = r.run_id AND e.kind = 'state'
       AND e.state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST') ORDER BY e.seq LIMIT 1) AS ended_seq
  FROM (SELECT DISTINCT run_id FROM ev) r
)"""
)

# Current report per application.
_REPORTS = r"""
rp0 AS (
  SELECT app_id, fetched_at, body,
    CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS readable
  FROM app_reports_raw
),
rp AS (
  SELECT app_id, fetched_at, body, NOT readable AS malformed,
    CASE WHEN readable THEN json_extract_string(body, '$.appState') END AS app_state,
    CASE WHEN readable THEN json_extract_string(body, '$.finalAppStatus') END AS final_status,
    CASE WHEN readable THEN json_extract_string(body, '$.diagnosticsInfo') END AS diagnostics,
    CASE WHEN readable THEN json_extract_string(body, '$.name') END AS name,
    CASE WHEN readable THEN json_extract_string(body, '$.queue') END AS queue,
    CASE WHEN readable THEN json_extract_string(body, '$.type') END AS app_type,
    CASE WHEN readable THEN TRY_CAST(json_extract_string(body, '$.startedTime') AS BIGINT) END AS started_ms,
    CASE WHEN readable THEN TRY_CAST(json_extract_string(body, '$.finishedTime') AS BIGINT) END AS finished_ms,
    CASE WHEN readable THEN TRY_CAST(json_extract_string(body, '$.allocatedMB') AS BIGINT) END AS allocated_mb,
    CASE WHEN readable THEN TRY_CAST(json_extract_string(body, '$.elapsedTime') AS BIGINT) END AS elapsed_ms
  FROM (
    SELECT *, row_number() OVER (PARTITION BY app_id
      ORDER BY fetched_at DESC, readable DESC, body DESC NULLS LAST) AS rn
    FROM rp0
  ) WHERE rn = 1
)"""

_VERDICT_DEFAULT = """
CASE WHEN st.terminal_state IS NULL THEN 'PENDING'
     WHEN rp.final_status = 'SUCCEEDED' OR st.terminal_state = 'FINISHED' THEN 'SUCCESS'
     ELSE 'FAILURE' END"""

_VERDICT_STRICT = """
CASE WHEN st.terminal_state IS NULL THEN 'PENDING'
     WHEN rp.final_status = 'SUCCEEDED' THEN 'SUCCESS'
     WHEN rp.final_status IS NOT NULL THEN 'FAILURE'
     WHEN st.terminal_state = 'FINISHED' THEN 'SUCCESS'
     ELSE 'FAILURE' END"""

_RUNS = """
jr AS (SELECT DISTINCT * EXCLUDE (tags) FROM job_runs)"""

LAUNCHER_EVENTS_SQL = "WITH" + _EVENTS + "\nSELECT run_id, seq, ts, kind, state, app_id FROM ev"

RUN_APP_IDS_SQL = (
    "WITH"
    + _STATES
    + """
SELECT st.run_id, st.app_id,
  (SELECT count(*) FROM ev e WHERE e.run_id = st.run_id AND e.kind = 'info'
     AND e.app_id IS NOT NULL AND e.app_id <> st.app_id) AS id_changes
FROM st"""
)

APP_ID_CONFLICTS_SQL = (
    "WITH"
    + _STATES
    + """
SELECT e.run_id, st.app_id, e.app_id AS other_id, min(e.seq) AS first_seq, count(*) AS times
FROM ev e JOIN st ON e.run_id = st.run_id
WHERE e.kind = 'info' AND e.app_id IS NOT NULL AND e.app_id <> st.app_id
GROUP BY e.run_id, st.app_id, e.app_id"""
)

RUN_TERMINAL_STATES_SQL = "WITH" + _STATES + "\nSELECT run_id, terminal_state, ended_seq FROM st"

RUN_VERDICTS_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + f"""
SELECT st.run_id, st.app_id, st.terminal_state, rp.final_status, {_VERDICT_DEFAULT} AS verdict
FROM st LEFT JOIN rp ON st.app_id = rp.app_id"""
)

RUN_VERDICTS_STRICT_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + f"""
SELECT st.run_id, st.app_id, st.terminal_state, rp.final_status, {_VERDICT_STRICT} AS verdict
FROM st LEFT JOIN rp ON st.app_id = rp.app_id"""
)

RUN_DIAGNOSTICS_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + """
SELECT st.run_id, st.app_id, st.terminal_state, rp.final_status, rp.diagnostics
FROM st JOIN rp ON st.app_id = rp.app_id
WHERE st.terminal_state IS NOT NULL AND NOT rp.malformed
  AND rp.final_status IS NOT NULL AND rp.final_status <> 'SUCCEEDED'"""
)

FINISHED_BUT_FAILED_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + """
SELECT st.run_id, st.app_id, rp.final_status, 'SUCCESS' AS default_verdict, 'FAILURE' AS strict_verdict
FROM st JOIN rp ON st.app_id = rp.app_id
WHERE st.terminal_state = 'FINISHED' AND rp.final_status IS NOT NULL AND rp.final_status <> 'SUCCEEDED'"""
)

_LABEL = """'azk_' || COALESCE(project, 'null') || '_' || COALESCE(flow_id, 'null') || '_'
  || COALESCE(CAST(exec_id AS VARCHAR), 'null') || '.' || COALESCE(CAST(attempt AS VARCHAR), 'null')"""

RUN_LABELS_SQL = "WITH" + _RUNS + f"\nSELECT run_id, {_LABEL} AS label FROM jr"

RUNS_APPS_BY_LABEL_SQL = (
    "WITH"
    + _RUNS
    + ","
    + _REPORTS
    + f"""
SELECT jr.run_id, rp.app_id, rp.app_type, rp.final_status, rp.elapsed_ms
FROM jr JOIN rp ON rp.name = {_LABEL} AND NOT rp.malformed"""
)

APP_STATUS_SQL = (
    "WITH"
    + _EVENTS
    + ","
    + _REPORTS
    + """
SELECT i.app_id, rp.app_state
FROM (SELECT DISTINCT app_id FROM ev WHERE app_id IS NOT NULL) i LEFT JOIN rp ON i.app_id = rp.app_id"""
)

HIVE_RUN_OUTCOMES_SQL = r"""
WITH hr AS (SELECT DISTINCT run_id FROM job_runs WHERE job_type = 'hive'),
ln AS (SELECT DISTINCT run_id, seq, line FROM run_log_lines WHERE line IS NOT NULL),
ex AS (
  SELECT run_id, CAST(regexp_extract(line, 'process exited with code (-?\d+)', 1) AS INTEGER) AS exit_code,
    row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn
  FROM ln WHERE regexp_matches(line, 'process exited with code (-?\d+)')
),
ap AS (
  SELECT run_id, count(DISTINCT a) AS n_apps
  FROM (SELECT run_id, unnest(regexp_extract_all(line, 'application_\d+_\d+')) AS a FROM ln)
  GROUP BY run_id
)
SELECT hr.run_id, ex.exit_code, COALESCE(ap.n_apps, 0) AS n_apps,
  CASE WHEN ex.exit_code IS NULL THEN NULL ELSE ex.exit_code = 0 END AS succeeded
FROM hr LEFT JOIN ex ON hr.run_id = ex.run_id AND ex.rn = 1 LEFT JOIN ap ON hr.run_id = ap.run_id"""

REPORT_INGEST_SQL = (
    "WITH"
    + _REPORTS
    + """
SELECT app_id, fetched_at, app_state, final_status, diagnostics, name, queue, app_type,
  CASE WHEN started_ms <> 0 THEN make_timestamp(started_ms * 1000) END AS started_at,
  CASE WHEN finished_ms <> 0 THEN make_timestamp(finished_ms * 1000) END AS finished_at,
  allocated_mb, malformed, body
FROM rp"""
)

QUEUE_RESOURCE_USAGE_SQL = (
    "WITH"
    + _REPORTS
    + """
SELECT queue, CAST(make_timestamp(started_ms * 1000) AS DATE) AS day, count(*) AS n_apps,
  sum(CAST(allocated_mb AS DOUBLE) * CAST(elapsed_ms AS DOUBLE) / 1000.0) AS mb_seconds,
  count(*) FILTER (WHERE final_status IS DISTINCT FROM 'SUCCEEDED') AS failed_apps
FROM rp
WHERE NOT malformed AND queue IS NOT NULL AND started_ms IS NOT NULL AND started_ms <> 0
  AND finished_ms IS NOT NULL AND finished_ms <> 0
GROUP BY 1, 2"""
)

PROJECT_DAILY_OUTCOMES_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + ","
    + _RUNS
    + f""",
v AS (SELECT st.run_id, {_VERDICT_DEFAULT} AS verdict FROM st LEFT JOIN rp ON st.app_id = rp.app_id)
SELECT jr.project, CAST(jr.submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_runs,
  count(*) FILTER (WHERE verdict = 'SUCCESS') AS n_success,
  count(*) FILTER (WHERE verdict = 'FAILURE') AS n_failure,
  count(*) FILTER (WHERE verdict = 'PENDING') AS n_pending,
  CASE WHEN count(*) FILTER (WHERE verdict <> 'PENDING') > 0 THEN
    CAST(count(*) FILTER (WHERE verdict = 'SUCCESS') AS DOUBLE) / count(*) FILTER (WHERE verdict <> 'PENDING')
  END AS success_rate
FROM v LEFT JOIN jr ON v.run_id = jr.run_id
GROUP BY 1, 2"""
)

FLOW_FAILURE_RATES_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + ","
    + _RUNS
    + f""",
v AS (SELECT st.run_id, {_VERDICT_STRICT} AS verdict FROM st LEFT JOIN rp ON st.app_id = rp.app_id),
f AS (
  SELECT jr.project, jr.flow_id, count(*) AS n_ended, count(*) FILTER (WHERE verdict = 'FAILURE') AS n_failed
  FROM v JOIN jr ON v.run_id = jr.run_id WHERE verdict <> 'PENDING' GROUP BY 1, 2
)
SELECT project, flow_id, n_ended, n_failed, CAST(n_failed AS DOUBLE) / n_ended AS fail_rate,
  CAST(dense_rank() OVER (PARTITION BY project ORDER BY CAST(n_failed AS DOUBLE) / n_ended DESC) AS INTEGER)
    AS rank_in_project
FROM f"""
)

FAILURE_REASON_COUNTS_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + ","
    + _RUNS
    + r""",
d AS (
  SELECT st.run_id, rp.diagnostics FROM st JOIN rp ON st.app_id = rp.app_id
  WHERE st.terminal_state IS NOT NULL AND NOT rp.malformed
    AND rp.final_status IS NOT NULL AND rp.final_status <> 'SUCCEEDED'
),
s AS (
  SELECT run_id, regexp_replace(regexp_replace(split_part(diagnostics, chr(10), 1), '^\s+|\s+$', '', 'g'),
    '\d+', '#', 'g') AS sig FROM d
)
SELECT jr.project, CASE WHEN COALESCE(sig, '') = '' THEN '(none)' ELSE sig END AS signature,
  count(*) AS n_runs, min(s.run_id) AS example_run_id
FROM s LEFT JOIN jr ON s.run_id = jr.run_id
GROUP BY 1, 2"""
)

RETRY_RECOVERY_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + ","
    + _RUNS
    + f""",
v AS (SELECT st.run_id, {_VERDICT_DEFAULT} AS verdict FROM st LEFT JOIN rp ON st.app_id = rp.app_id),
j AS (
  SELECT jr.exec_id, jr.job_id, jr.attempt, jr.submitted_at, jr.run_id, COALESCE(v.verdict, 'PENDING') AS verdict
  FROM jr LEFT JOIN v ON jr.run_id = v.run_id WHERE jr.job_type = 'spark'
),
o AS (
  SELECT *, row_number() OVER (PARTITION BY exec_id, job_id
    ORDER BY attempt DESC NULLS LAST, submitted_at DESC, run_id DESC) AS rn FROM j
)
SELECT exec_id, job_id, count(*) AS n_attempts, max(attempt) AS max_attempt,
  max(verdict) FILTER (WHERE rn = 1) AS last_verdict,
  max(verdict) FILTER (WHERE rn = 1) = 'SUCCESS' AND count(*) FILTER (WHERE verdict = 'FAILURE') > 0 AS recovered
FROM o GROUP BY 1, 2"""
)

STUCK_RUNS_SQL = r"""
WITH seen AS (SELECT * FROM run_log_lines WHERE received_at <= TIMESTAMPTZ '2026-03-30 00:00:00+00'),
ev AS (
  SELECT DISTINCT run_id, seq,
    regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', 1) AS kind,
    regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', 2) AS state,
    NULLIF(NULLIF(regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', 3), ''), 'null') AS app_id
  FROM seen WHERE regexp_matches(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)')
),
open_runs AS (
  SELECT run_id, arg_min(app_id, seq) FILTER (WHERE kind = 'info' AND app_id IS NOT NULL) AS app_id
  FROM ev GROUP BY run_id
  HAVING count(*) FILTER (WHERE kind = 'state' AND state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')) = 0
),
last AS (SELECT run_id, max(ts) AS last_ts FROM seen GROUP BY run_id)
SELECT o.run_id, l.last_ts, o.app_id,
  (epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(l.last_ts)) / 3600e6 AS silent_hours
FROM open_runs o JOIN last l ON o.run_id = l.run_id
WHERE l.last_ts < TIMESTAMPTZ '2026-03-30 00:00:00+00' - INTERVAL 6 HOUR"""

SLA_BREACHES_SQL = (
    "WITH"
    + _RUNS
    + """,
last AS (SELECT run_id, max(ts) AS last_ts FROM run_log_lines GROUP BY run_id HAVING max(ts) IS NOT NULL),
m AS (
  SELECT jr.run_id, p.name AS project, p.sla_minutes,
    (epoch_us(last.last_ts) - epoch_us(jr.submitted_at)) / 60e6 AS minutes
  FROM jr JOIN projects p ON jr.project_id = p.project_id JOIN last ON jr.run_id = last.run_id
  WHERE p.sla_minutes IS NOT NULL
)
SELECT run_id, project, sla_minutes, minutes, minutes - sla_minutes AS over FROM m WHERE minutes > sla_minutes"""
)

FLAKY_JOBS_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + ","
    + _RUNS
    + f""",
v AS (SELECT st.run_id, {_VERDICT_DEFAULT} AS verdict FROM st LEFT JOIN rp ON st.app_id = rp.app_id),
j AS (
  SELECT jr.project, jr.flow_id, jr.job_id, v.verdict,
    lag(v.verdict) OVER (PARTITION BY jr.project, jr.flow_id, jr.job_id ORDER BY jr.submitted_at, jr.run_id) AS prev
  FROM v JOIN jr ON v.run_id = jr.run_id WHERE v.verdict <> 'PENDING'
)
SELECT project, flow_id, job_id, count(*) AS n_runs, count(*) FILTER (WHERE verdict = 'FAILURE') AS n_failures,
  count(*) FILTER (WHERE prev IS NOT NULL AND prev <> verdict) AS flips
FROM j GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> verdict) >= 3"""
)

_DURATIONS = """
dl AS (SELECT DISTINCT run_id, seq, ts, level FROM run_log_lines),
du AS (
  SELECT run_id, min(ts) AS first_ts, max(ts) AS last_ts,
    (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds, count(*) AS n_lines,
    count(*) FILTER (WHERE level = 'INFO') AS n_info, count(*) FILTER (WHERE level = 'WARN') AS n_warn,
    count(*) FILTER (WHERE level = 'ERROR') AS n_error, count(*) FILTER (WHERE level IS NULL) AS n_unlevelled
  FROM dl GROUP BY run_id
)"""

RUN_DURATIONS_SQL = "WITH" + _DURATIONS + "\nSELECT * FROM du"

DURATION_OUTLIERS_SQL = (
    "WITH"
    + _DURATIONS
    + ","
    + _RUNS
    + """,
r AS (SELECT du.run_id, jr.job_id, du.seconds FROM du JOIN jr ON du.run_id = jr.run_id WHERE du.seconds IS NOT NULL),
s AS (SELECT job_id, avg(seconds) AS mean_s, stddev_pop(seconds) AS sd FROM r GROUP BY job_id
      HAVING count(*) >= 5 AND stddev_pop(seconds) > 0)
SELECT r.run_id, r.job_id, r.seconds, s.mean_s, (r.seconds - s.mean_s) / s.sd AS z
FROM r JOIN s ON r.job_id IS NOT DISTINCT FROM s.job_id WHERE r.seconds > s.mean_s + 3 * s.sd"""
)

USER_ACTIVITY_SQL = (
    "WITH"
    + _RUNS
    + """
SELECT submit_user, CAST(submitted_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_runs,
  count(DISTINCT project_id) AS n_projects, count(*) FILTER (WHERE job_type = 'hive') AS n_hive,
  count(*) FILTER (WHERE job_type = 'spark') AS n_spark, count(*) FILTER (WHERE attempt > 0) AS n_retries
FROM jr GROUP BY 1, 2"""
)

ORPHAN_REPORTS_SQL = (
    "WITH"
    + _REPORTS
    + ","
    + _RUNS
    + f""",
lb AS (SELECT DISTINCT {_LABEL} AS label FROM jr)
SELECT rp.app_id, rp.name, rp.app_type, rp.final_status, rp.malformed
FROM rp
WHERE NOT EXISTS (SELECT 1 FROM run_log_lines l WHERE l.line IS NOT NULL AND contains(l.line, rp.app_id))
  AND NOT EXISTS (SELECT 1 FROM lb WHERE lb.label = rp.name)"""
)

LATE_LOG_LINES_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq, ts, received_at FROM run_log_lines WHERE ts IS NOT NULL)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_lines,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 30 * 60e6) AS n_late,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 24 * 3600e6) AS n_very_late,
  max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM d GROUP BY 1"""

LOG_VOLUME_BY_HOUR_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq, ts, level FROM run_log_lines WHERE ts IS NOT NULL),
h AS (SELECT date_trunc('hour', ts AT TIME ZONE 'UTC') AS hour, level, run_id, count(*) AS n FROM d GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY hour, level ORDER BY n DESC, run_id) AS rn FROM h)
SELECT hour, level, sum(n) AS n_lines, count(*) AS n_runs, max(run_id) FILTER (WHERE rn = 1) AS top_run,
  max(n) FILTER (WHERE rn = 1) / sum(n) AS top_share
FROM r GROUP BY 1, 2"""

RUN_LOG_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT run_id, seq, ts FROM run_log_lines WHERE ts IS NOT NULL),
g AS (SELECT *, lag(ts) OVER (PARTITION BY run_id ORDER BY ts, seq) AS prev FROM d),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(ts) - epoch_us(prev) > 30 * 60e6 THEN 1 ELSE 0 END)
  OVER (PARTITION BY run_id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT run_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_lines FROM s GROUP BY run_id, sid"""

_TEMPLATE = r"""regexp_replace(regexp_replace(regexp_replace(split_part(line, chr(10), 1),
  'application_\d+_\d+', '<app>', 'g'), '\d+', '#', 'g'), '^\s+|\s+$', '', 'g')"""

ERROR_LINE_SIGNATURES_SQL = (
    "WITH"
    + _RUNS
    + f""",
d AS (SELECT DISTINCT run_id, seq, ts, level, line FROM run_log_lines
      WHERE level IN ('WARN', 'ERROR') AND line IS NOT NULL)
SELECT jr.project, d.level, {_TEMPLATE} AS template, count(*) AS n_lines, count(DISTINCT d.run_id) AS n_runs,
  min(d.ts) AS first_ts
FROM d LEFT JOIN jr ON d.run_id = jr.run_id
GROUP BY 1, 2, 3"""
)

CREDENTIAL_LEAK_SCAN_SQL = r"""
WITH d AS (SELECT DISTINCT run_id, seq, line FROM run_log_lines WHERE line IS NOT NULL),
t AS (SELECT run_id, seq, line, unnest(regexp_extract_all(line, '(?:^|[\[\s,])-p, ([^,\]]+)', 1)) AS v FROM d)
SELECT run_id, seq,
  regexp_replace(line, '((?:^|[\[\s,])-p, )([^,\]]+)', '\1***', 'g') AS redacted_all,
  bool_or(v <> 'DUMMY') AS leaks
FROM t GROUP BY run_id, seq, line HAVING bool_or(v <> 'DUMMY')"""

RUN_LOG_INGEST_SQL = """
SELECT DISTINCT run_id, seq, ts, level, line, received_at, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day
FROM run_log_lines WHERE ts IS NOT NULL AND line IS NOT NULL"""

LOG_APPEND_DEDUP_SQL = """
SELECT run_id, seq, arg_min(ts, received_at) AS ts, arg_min(level, received_at) AS level,
  arg_min(line, received_at) AS line, min(received_at) AS received_at
FROM run_log_lines GROUP BY run_id, seq"""

REPORT_JSON_EXPORT_SQL = (
    "WITH"
    + _REPORTS
    + "\nSELECT app_id, CAST(json(body) AS VARCHAR) AS doc FROM rp WHERE NOT malformed"
)

QUEUE_WAIT_TIMES_SQL = (
    "WITH"
    + _REPORTS
    + """,
w AS (
  SELECT queue, TRY_CAST(json_extract_string(body, '$.submittedTime') AS BIGINT) AS sub_ms, started_ms
  FROM rp WHERE NOT malformed
)
SELECT queue, date_trunc('hour', make_timestamp(sub_ms * 1000)) AS hour, count(*) AS n_apps,
  avg((started_ms - sub_ms) / 1000.0) AS mean_wait_s,
  quantile_cont((started_ms - sub_ms) / 1000.0, 0.95) AS p95_wait_s,
  max((started_ms - sub_ms) / 1000.0) AS max_wait_s
FROM w WHERE queue IS NOT NULL AND sub_ms > 0 AND started_ms > 0
GROUP BY 1, 2"""
)

# Lines printing a real password after "-p, ", with those values masked.
# RE2 has no look-ahead, so DUMMY placeholders are first shielded with a
# control character, every other value is masked, then the shield removed.
CREDENTIAL_LEAK_SCAN_SQL = r"""
WITH d AS (SELECT DISTINCT run_id, seq, line FROM run_log_lines WHERE line IS NOT NULL),
s AS (
  SELECT run_id, seq, line,
    regexp_replace(line, '((?:^|[\[\s,])-p, )DUMMY([,\]]|$)', '\1' || chr(1) || 'DUMMY\2', 'g') AS shielded
  FROM d
),
m AS (
  SELECT run_id, seq, line, shielded,
    regexp_matches(shielded, '(?:^|[\[\s,])-p, [^,\]\x01][^,\]]*') AS leaks
  FROM s
)
SELECT run_id, seq,
  replace(regexp_replace(shielded, '((?:^|[\[\s,])-p, )[^,\]\x01][^,\]]*', '\1***', 'g'), chr(1), '') AS redacted
FROM m WHERE leaks"""

REPORT_LAG_SQL = (
    "WITH"
    + _EVENTS
    + r""",
t AS (
  SELECT run_id, ts, row_number() OVER (PARTITION BY run_id ORDER BY seq) AS rn
  FROM ev WHERE kind = 'state' AND state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')
),
r AS (
  SELECT i.run_id, i.app_id, t.ts AS ended_at
  FROM (SELECT run_id, arg_min(app_id, seq) AS app_id FROM ev
        WHERE kind = 'info' AND app_id IS NOT NULL GROUP BY run_id) i
  JOIN t ON t.run_id = i.run_id AND t.rn = 1
),
e AS (SELECT * FROM r WHERE app_id IS NOT NULL AND ended_at IS NOT NULL),
l AS (
  SELECT e.run_id,
    (SELECT epoch_us(min(f.fetched_at)) FROM app_reports_raw f
     WHERE f.app_id = e.app_id AND f.fetched_at >= e.ended_at) AS first_us,
    epoch_us(e.ended_at) AS end_us
  FROM e
),
jr AS (SELECT DISTINCT run_id, project FROM job_runs)
SELECT jr.project, count(*) AS n_ended, count(*) FILTER (WHERE first_us IS NULL) AS n_no_report,
  avg((first_us - end_us) / 1e6) AS mean_lag_s,
  quantile_cont((first_us - end_us) / 1e6, 0.5) AS p50_lag_s,
  quantile_cont((first_us - end_us) / 1e6, 0.95) AS p95_lag_s
FROM l LEFT JOIN jr ON l.run_id = jr.run_id
GROUP BY 1"""
)

REPORT_STATE_CHANGES_SQL = """
WITH f AS (
  SELECT DISTINCT app_id, fetched_at, body FROM app_reports_raw
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
p AS (
  SELECT app_id, fetched_at,
    json_extract_string(body, '$.appState') AS state, json_extract_string(body, '$.finalAppStatus') AS final_status,
    lag(fetched_at) OVER w AS prev_fetched_at,
    lag(json_extract_string(body, '$.appState')) OVER w AS prev_state,
    lag(json_extract_string(body, '$.finalAppStatus')) OVER w AS prev_final_status,
    row_number() OVER w AS rn
  FROM f WINDOW w AS (PARTITION BY app_id ORDER BY fetched_at, body)
)
SELECT app_id, prev_fetched_at, fetched_at, prev_state, state, prev_final_status, final_status
FROM p
WHERE rn > 1 AND (prev_state IS DISTINCT FROM state OR prev_final_status IS DISTINCT FROM final_status)"""

QUEUE_CONCURRENCY_PEAKS_SQL = (
    "WITH"
    + _REPORTS
    + """,
apps AS (
  SELECT queue, epoch_ms(started_ms) AS b, COALESCE(epoch_ms(NULLIF(finished_ms, 0)), fetched_at::TIMESTAMP) AS e, COALESCE(allocated_mb, 0) AS mb
  FROM rp WHERE NOT malformed AND queue IS NOT NULL AND started_ms <> 0
),
ok AS (SELECT * FROM apps WHERE b < e),
moments AS (
  SELECT queue, b AS t FROM ok
  UNION SELECT queue, e FROM ok
  UNION SELECT queue, unnest(range(date_trunc('day', b)::TIMESTAMP + INTERVAL 1 DAY, e, INTERVAL 1 DAY)) FROM ok
),
running AS (
  SELECT m.queue, m.t, count(*) AS n, CAST(sum(mb) AS BIGINT) AS mb
  FROM moments m JOIN ok ON ok.queue = m.queue AND ok.b <= m.t AND m.t < ok.e GROUP BY 1, 2
)
SELECT queue, CAST(t AS DATE) AS day, max(n) AS peak_apps, max(mb) AS peak_mb, arg_min(t, (-mb, t)) AS peak_at
FROM running GROUP BY 1, 2"""
)

FAILURE_SIGNALS_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + f""",
v AS (
  SELECT st.run_id, {_VERDICT_STRICT} AS verdict FROM st LEFT JOIN rp ON st.app_id = rp.app_id
),
t AS (
  SELECT DISTINCT run_id, {_TEMPLATE} AS template FROM run_log_lines WHERE level IN ('WARN', 'ERROR') AND line IS NOT NULL
),
c AS (
  SELECT template, count(*) FILTER (verdict = 'FAILURE') AS f, count(*) FILTER (verdict = 'SUCCESS') AS s
  FROM t JOIN v USING (run_id) WHERE verdict <> 'PENDING' GROUP BY template
)
SELECT template, f AS n_failed, s AS n_succeeded, f / (f + s) AS fail_share,
  f / (f + s) / NULLIF((SELECT avg(CAST(verdict = 'FAILURE' AS INTEGER)) FROM v WHERE verdict <> 'PENDING'), 0) AS lift
FROM c"""
)

RUN_HISTORY_TABLE_SQL = (
    "WITH"
    + _STATES
    + ","
    + _REPORTS
    + ","
    + _RUNS
    + rf""",
v AS (SELECT st.run_id, {_VERDICT_DEFAULT} AS verdict FROM st LEFT JOIN rp ON st.app_id = rp.app_id),
h AS ({HIVE_RUN_OUTCOMES_SQL}),
ids AS (SELECT run_id FROM job_runs UNION SELECT run_id FROM run_log_lines),
apps AS (SELECT DISTINCT run_id, unnest(regexp_extract_all(line, 'application_\d+_\d+')) AS app_id FROM run_log_lines),
used AS (
  SELECT run_id, count(*) AS n, sum(CAST(allocated_mb AS DOUBLE) * elapsed_ms / 1000) AS mb_seconds
  FROM apps LEFT JOIN rp USING (app_id) GROUP BY run_id
)
SELECT ids.run_id, p.name, p.owner, jr.flow_id, jr.job_id, jr.job_type, jr.submit_user, jr.submitted_at,
  CASE WHEN jr.job_type = 'hive' THEN CASE h.succeeded WHEN true THEN 'SUCCESS' WHEN false THEN 'FAILURE' ELSE 'PENDING' END
       ELSE COALESCE(v.verdict, 'PENDING') END AS outcome,
  l.last_ts, epoch_us(l.last_ts - jr.submitted_at) / 1e6 AS seconds, COALESCE(used.n, 0) AS n_apps, COALESCE(used.mb_seconds, 0) AS mb_seconds
FROM ids LEFT JOIN jr USING (run_id) LEFT JOIN projects p ON p.project_id = jr.project_id
LEFT JOIN v ON v.run_id = ids.run_id LEFT JOIN h ON h.run_id = ids.run_id LEFT JOIN used ON used.run_id = ids.run_id
LEFT JOIN (SELECT run_id, max(ts) AS last_ts FROM run_log_lines GROUP BY run_id) l ON l.run_id = ids.run_id"""
)

VERDICT_HISTORY_SQL = r"""
WITH ev AS (
  SELECT DISTINCT run_id, seq, received_at, m.kind, m.state, NULLIF(NULLIF(m.app, ''), 'null') AS app_id
  FROM (
    SELECT *, regexp_extract(line, '^\[(info|state) changed\]state = (\w+), appid = (\S*)', ['kind', 'state', 'app']) AS m
    FROM run_log_lines)
  WHERE m.kind <> ''
),
moments AS (
  SELECT run_id, received_at AS t FROM ev
  UNION
  SELECT e.run_id, r.fetched_at FROM (SELECT DISTINCT run_id, app_id FROM ev) e JOIN app_reports_raw r USING (app_id)
  WHERE r.fetched_at >= (SELECT min(received_at) FROM ev x WHERE x.run_id = e.run_id)
),
known AS (
  SELECT m.run_id, m.t,
    arg_min(e.app_id, e.seq) FILTER (e.kind = 'info' AND e.app_id IS NOT NULL) AS app_id,
    arg_min(e.state, e.seq) FILTER (e.kind = 'state' AND e.state IN ('FINISHED', 'FAILED', 'KILLED', 'LOST')) AS ended
  FROM moments m JOIN ev e ON e.run_id = m.run_id AND e.received_at <= m.t GROUP BY 1, 2
),
fetches AS (
  SELECT k.run_id, k.t, CASE WHEN json_valid(r.body) THEN json_type(r.body) = 'OBJECT' ELSE false END AS readable, r.fetched_at, r.body
  FROM known k JOIN app_reports_raw r ON r.app_id = k.app_id AND r.fetched_at <= k.t
),
latest AS (
  SELECT run_id, t, CASE WHEN readable THEN json_extract_string(body, '$.finalAppStatus') END AS status FROM fetches
  QUALIFY row_number() OVER (PARTITION BY run_id, t ORDER BY fetched_at DESC, readable DESC, body DESC NULLS LAST) = 1
),
judged AS (
  SELECT run_id, t, CASE WHEN ended IS NULL THEN 'PENDING' WHEN ended = 'FINISHED' OR status = 'SUCCEEDED' THEN 'SUCCESS' ELSE 'FAILURE' END AS verdict
  FROM known LEFT JOIN latest USING (run_id, t)
),
changes AS (
  SELECT * FROM judged QUALIFY verdict IS DISTINCT FROM lag(verdict) OVER (PARTITION BY run_id ORDER BY t)
)
SELECT run_id, t AS valid_from, lead(t) OVER (PARTITION BY run_id ORDER BY t) AS valid_to, verdict FROM changes"""

ILLEGAL_EVENT_STEPS_SQL = (
    "WITH "
    + _EVENTS
    + r""",
ranked AS (
  SELECT run_id, seq, state,
    CASE state WHEN 'UNKNOWN' THEN 0 WHEN 'CONNECTED' THEN 1 WHEN 'SUBMITTED' THEN 2 WHEN 'RUNNING' THEN 3 ELSE 4 END AS place
  FROM ev WHERE state IN ('UNKNOWN', 'CONNECTED', 'SUBMITTED', 'RUNNING', 'FINISHED', 'FAILED', 'KILLED', 'LOST')
),
steps AS (
  SELECT *, lag(state) OVER w AS from_state, lag(place) OVER w AS from_place FROM ranked WINDOW w AS (PARTITION BY run_id ORDER BY seq)
)
SELECT run_id, MIN(seq) AS seq, arg_min(from_state, seq) AS from_state, arg_min(state, seq) AS to_state, COUNT(*) AS n_illegal
FROM steps WHERE place < from_place OR (place = 4 AND from_place = 4 AND state <> from_state)
GROUP BY run_id
"""
)

# json_tree lists the values at all depths, with paths like $.extra.labels[0].
REPORT_FIELDS_SQL = r"""
WITH fetches AS (
  SELECT DISTINCT app_id, fetched_at, body FROM app_reports_raw
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
found AS (
  SELECT DISTINCT f.app_id, f.fetched_at, f.body,
    regexp_replace(regexp_replace(replace(t.fullkey, '"', ''), '\[\d+\]', '[]', 'g'), '^\$\.', '') AS path,
    CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
      WHEN 'NULL' THEN 'null' ELSE 'number' END AS type
  FROM fetches f, json_tree(f.body) t WHERE t.fullkey <> '$'
)
SELECT path, type, COUNT(*) AS n_fetches, MIN(fetched_at) AS first_seen, MAX(fetched_at) AS last_seen FROM found GROUP BY path, type
"""
