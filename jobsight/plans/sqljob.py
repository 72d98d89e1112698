"""SQL jobs: a HiveQL query or script run with variables and settings.

A job is exactly one of an inline ``query`` or a ``script``, plus two
string maps: ``variables`` (``${x}`` / ``${hivevar:x}``) and ``settings``
(session configuration, readable as ``${hiveconf:x}``). The job runs on
the caller's session, statement by statement, and every setting it
changes -- through ``settings`` or a ``SET`` inside the script -- is put
back afterwards, also when a statement fails.

Jobs run with Hive-compatible defaults unless their settings say
otherwise: dynamic partition overwrite (an ``INSERT OVERWRITE`` replaces
only the partitions it writes), non-ANSI arithmetic and casts (bad values
become NULL), and legacy store assignment (inserting text into a numeric
column casts it).
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jobsight.functions.statements import split_statements
from jobsight.functions.variables import expand

JOB_DEFAULTS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "false",
    "spark.sql.storeAssignmentPolicy": "LEGACY",
}
# Legacy Hive/MapReduce setting keys and the Spark keys they mean.
LEGACY_KEYS = {"mapred.reduce.tasks": "spark.sql.shuffle.partitions"}

_SET = re.compile(r"(?is)^set\s+([^=\s]+)\s*=\s*(.*)$")
_RESET = re.compile(r"(?i)^reset\b")
# Comments and blank space a statement may start with.
_LEADING_COMMENTS = re.compile(r"^(?:\s+|--[^\n]*(?:\n|$)|/\*.*?\*/)*", re.S)


def _without_leading_comments(statement: str) -> str:
    return statement[_LEADING_COMMENTS.match(statement).end() :]


class SqlJobError(RuntimeError):
    """A statement of a job failed; earlier statements keep their effect."""

    def __init__(self, statement_no: int, statement: str, cause: Exception):
        super().__init__(f"statement {statement_no} failed: {cause}")
        self.statement_no = statement_no
        self.statement = statement
        self.cause = cause


def effective_settings(settings: Mapping[str, str] | None) -> dict[str, str]:
    """Job defaults overlaid with the job's settings, legacy keys translated.

    A job's own Spark key wins over the legacy key that maps to it.
    """
    merged = dict(JOB_DEFAULTS)
    settings = dict(settings or {})
    for key, value in settings.items():
        target = LEGACY_KEYS.get(key)
        if target is None:
            merged[key] = value
        elif target not in settings:
            merged[target] = value
    return merged


def _choose_text(spark: SparkSession, query: str | None, script: str | None, script_text: str | None) -> str:
    given = [x for x in (query, script, script_text) if x is not None and x.strip()]
    if len(given) != 1:
        raise ValueError("a SQL job needs exactly one non-empty query or script, got " + str(len(given)))
    if query is not None and query.strip():
        return query
    if script_text is not None and script_text.strip():
        return script_text
    rows = spark.read.text(script, wholetext=True).take(1)
    if not rows:
        raise FileNotFoundError(script)
    return rows[0][0]


class _SettingsScope:
    """Runtime settings changed by a job, put back on exit.

    Every setting a job changes goes through :meth:`set`, which records the
    key's earlier explicit value (or that it had none) the first time, so
    only touched keys are restored. A script that may reset settings in
    bulk (``RESET``) gets a full snapshot instead.
    """

    # Turned off during the job: the job expands ${...} itself and must
    # raise on undefined names instead of silently substituting ''.
    SUBSTITUTE = "spark.sql.variable.substitute"

    def __init__(self, spark: SparkSession, full_snapshot: bool = False):
        self.spark = spark
        self.full_snapshot = full_snapshot

    def __enter__(self) -> "_SettingsScope":
        self.before: dict[str, str | None] = {}
        self.saved = dict(self.spark.conf.getAll) if self.full_snapshot else None
        return self

    def set(self, key: str, value: str) -> None:
        conf = self.spark.conf
        if key not in self.before:
            self.before[key] = conf.get(key, None)
        conf.set(key, value)

    def __exit__(self, *exc) -> None:
        conf = self.spark.conf
        if self.saved is not None:
            now = dict(conf.getAll)
            for key in now:
                if key not in self.saved:
                    self._unset(key)
            for key, value in self.saved.items():
                if now.get(key) != value:
                    conf.set(key, value)
            return
        for key, value in self.before.items():
            if value is None:
                self._unset(key)
            else:
                conf.set(key, value)

    def _unset(self, key: str) -> None:
        try:
            self.spark.conf.unset(key)
        except Exception:  # static keys cannot be unset; no job could have changed them
            pass


def run_sql(
    spark: SparkSession,
    query: str | None = None,
    script: str | None = None,
    variables: Mapping[str, str] | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    script_text: str | None = None,
    job_name: str | None = None,
) -> DataFrame | None:
    """Run a SQL job and return the last statement's ``DataFrame``.

    ``query`` is inline SQL; ``script`` a path to a script file on any
    Hadoop file system; ``script_text`` a script already in hand. Exactly
    one must be non-empty, checked before anything runs.

    Statements run in order on ``spark``; ``SET hivevar:x=v`` defines a
    variable for later statements and ``SET k=v`` a setting. A failing
    statement raises :class:`SqlJobError` with its number; earlier writes
    stay. Settings are restored when the job ends either way. A returned query
    is planned before that, so collecting it runs with the job's settings; what
    is built on top of it or written from it is planned anew, without them.
    """
    text = _choose_text(spark, query, script, script_text)
    job_vars = dict(variables or {})
    job_conf = effective_settings(settings)
    readable = dict(settings or {})
    statements = split_statements(text, escapes=True)
    if not statements:
        raise ValueError("the SQL job has no statement")

    result: DataFrame | None = None
    resets = any(_RESET.match(_without_leading_comments(s)) for s in statements)
    with _SettingsScope(spark, full_snapshot=resets) as scope:
        conf = spark.conf
        scope.set(_SettingsScope.SUBSTITUTE, "false")
        for key, value in job_conf.items():
            scope.set(key, value)
        if job_name:
            spark.sparkContext.setJobDescription(job_name)

        def setting(name: str) -> str | None:
            return readable.get(name, job_conf.get(name)) or conf.get(name, None)

        try:
            for number, statement in enumerate(statements, start=1):
                try:
                    sql = expand(statement, job_vars, setting)
                    assign = _SET.match(_without_leading_comments(sql))
                    if assign:
                        key, value = assign.group(1), assign.group(2).strip()
                        if key.lower().startswith("hivevar:"):
                            job_vars[key[len("hivevar:") :]] = value
                            continue
                        if key.lower().startswith("hiveconf:"):
                            key = key[len("hiveconf:") :]
                        readable[key] = value
                        scope.set(LEGACY_KEYS.get(key, key), value)
                        continue
                    result = spark.sql(sql)
                except Exception as exc:
                    raise SqlJobError(number, statement, exc) from exc
            if result is not None:
                result._jdf.queryExecution().executedPlan()
        finally:
            if job_name:
                spark.sparkContext.setJobDescription(None)
    return result
