"""Job-file parsing, validation and audit on made-up job files.

Passwords below are made up for the test.
"""

import datetime as dt

from jobsight.operators import jobs as J
from jobsight.sources.tables import JOB_FILES_SCHEMA, SQL_SCRIPTS_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

FILES = {
    1: "type=hivejob\r\ndb.url=jdbc:hive2://h:1/db\r\nquery=select ${x} \\\r\n   from t\r\nhivevar.x=1\r\nhivevar.x=2\r\nhiveconf.mapred.reduce.tasks=7\r\nparams.b=1\r\nparams.a=2\r\npassword=Secret1\r\n",
    2: "type: hivejob\nquery=\nscript=\n",
    3: "type = hivejob\nquery = select 1\nscript = s.sql\npassowrd = Pw9\n",
    4: "# spark\ntype sparkjob\nclass=Main\n",
    5: "type=shelljob\n",
    6: "type=hivejob\ndb.url=u\nscript=missing.sql\n",
}


def files_df(spark):
    return spark.createDataFrame(
        [(k, "p", f"job{k}", f"jobs/{k}.job", T0, v) for k, v in FILES.items()], JOB_FILES_SCHEMA
    )


def test_definitions_follow_properties_rules_and_validate(spark):
    defs = {r.file_id: r for r in J.job_definitions(files_df(spark)).collect()}
    one = defs[1]
    assert one.query == "select ${x} from t"
    assert one.variables == {"x": "2"}
    assert one.settings == {"mapred.reduce.tasks": "7"}
    assert one.params == ["a", "b"]
    assert one.has_password and one.valid and one.error is None
    assert not defs[2].valid and defs[2].query is None and defs[2].script is None
    assert not defs[3].valid and defs[3].has_password
    assert defs[4].valid and defs[4].job_type == "sparkjob"
    assert not defs[5].valid
    assert defs[6].valid
    assert "Secret1" not in str([r.asDict() for r in defs.values()])


def test_audit_findings(spark):
    scripts = spark.createDataFrame([(1, "p", "s.sql", "select 1")], SQL_SCRIPTS_SCHEMA)
    found = {(r.file_id, r.finding, r.detail) for r in J.config_findings(files_df(spark), scripts).collect()}
    assert (1, "repeated_key", "hivevar.x") in found
    assert (1, "plaintext_password", "password") in found
    assert (2, "no_query_or_script", None) in found
    assert (2, "no_db_url", None) in found
    assert (3, "both_query_and_script", None) in found
    assert (3, "misspelt_password_key", "passowrd") in found
    assert (5, "unknown_type", "type") in found
    assert (6, "missing_script", "script") in found
    assert not any(f[0] == 4 for f in found)
    assert "Pw9" not in str(found) and "Secret1" not in str(found)


def test_effective_settings_translate_legacy_key(spark):
    got = {(r.file_id, r.setting): r.value for r in J.effective_job_settings(J.job_definitions(files_df(spark))).collect()}
    assert got[(1, "spark.sql.shuffle.partitions")] == "7"
    assert got[(1, "spark.sql.ansi.enabled")] == "false"
    assert (1, "mapred.reduce.tasks") not in got


def test_table_refs_and_lineage_closure(spark):
    body = (
        "-- from ignored_comment\n"
        "insert overwrite table `Stage`.A select * from b join c on 1=1 where x = 'from d';\n"
        "insert into a2 select * from stage.a;\n"
        "create table if not exists b as select * from a2;\n"
        "insert into table t_${hivevar:dt} select 1 from Src"
    )
    scripts = spark.createDataFrame([(1, "p", "s.sql", body)], SQL_SCRIPTS_SCHEMA)
    refs = {(r.stmt_no, r.table_name, r.access) for r in J.script_table_refs(scripts).collect()}
    assert refs == {
        (1, "stage.a", "write"), (1, "b", "read"), (1, "c", "read"),
        (2, "a2", "write"), (2, "stage.a", "read"),
        (3, "b", "write"), (3, "a2", "read"),
        (4, "t_${hivevar:dt}", "write"), (4, "src", "read"),
    }
    closure = {(r.table_name, r.upstream): r.depth for r in J.lineage_closure(J.lineage_edges(J.script_table_refs(scripts))).collect()}
    assert closure[("a2", "stage.a")] == 1
    assert closure[("a2", "b")] == 2
    assert closure[("b", "b")] == 3
    assert closure[("stage.a", "stage.a")] == 3


def test_script_variable_refs_checks_job_files_and_set(spark):
    body = (
        "-- daily load\nset hiveconf:run.dt=2026-03-01;\n"
        "select '${hivevar:dt}', '${dt}', '${hiveconf:run.dt}', '${hiveconf:queue}', '${env:HOME}', '${system:x}';\n"
        "-- ${missing} in a comment counts too"
    )
    scripts = spark.createDataFrame(
        [(1, "p", "s.sql", body), (2, "p", "orphan.sql", "select ${dt}")], SQL_SCRIPTS_SCHEMA
    )
    files = spark.createDataFrame(
        [(10, "p", "j", "jobs/j.job", T0, "type=hivejob\ndb.url=u\nscript=s.sql\nhivevar.dt=1\nhiveconf.queue=q\n")],
        JOB_FILES_SCHEMA,
    )
    got = {
        (r.script_id, r.namespace, r.name): (r.uses, r.defined)
        for r in J.script_variable_refs(scripts, J.job_definitions(files)).collect()
    }
    assert got == {
        (1, "hivevar", "dt"): (2, True),
        (1, "hiveconf", "run.dt"): (1, True),
        (1, "hiveconf", "queue"): (1, True),
        (1, "env", "HOME"): (1, False),
        (1, "system", "x"): (1, False),
        (1, "hivevar", "missing"): (1, False),
        (2, "hivevar", "dt"): (1, False),
    }


def test_variable_expansion_per_job(spark):
    files = spark.createDataFrame(
        [
            (1, "p", "a", "a.job", T0, "type=hivejob\ndb.url=u\nquery=select ${x}, ${hiveconf:q}\nhivevar.x=${y}\nhivevar.y=7\nhiveconf.q=z\n"),
            (2, "p", "b", "b.job", T0, "type=hivejob\ndb.url=u\nquery=select ${env:HOME} ${nope}\n"),
            (3, "p", "c", "c.job", T0, "type=hivejob\ndb.url=u\nscript=none.sql\n"),
            (4, "p", "d", "d.job", T0, "type=hivejob\ndb.url=u\nquery=${a}\nhivevar.a=${a}\n"),
        ],
        JOB_FILES_SCHEMA,
    )
    scripts = spark.createDataFrame([(1, "p", "other.sql", "select 1")], SQL_SCRIPTS_SCHEMA)
    got = {r.file_id: (r.expanded, r.error) for r in J.job_variable_expansion(J.job_definitions(files), scripts).collect()}
    assert got == {
        1: ("select 7, z", None),
        2: (None, "undefined: HOME"),
        3: (None, "missing script"),
        4: (None, "depth"),
    }


def deployed(spark):
    """Definitions and scripts of made-up Hive jobs."""
    queries = {
        1: "script=load.sql\nhivevar.db=dw",
        2: "script=gone.sql",
        3: "query=select * from Dw.`Facts` join ods.raw r where a = '${nope}'",
        4: "query=insert into t select ${a}\nhivevar.a=${b}\nhivevar.b=${a}",
        5: "query=select '${env:HOME}' from ${where}.t, x join dw.made",
        6: "query=select ${a}\nhivevar.a=${a}",
    }
    files = [(k, "p", f"j{k}", f"j{k}.job", T0, f"type=hivejob\ndb.url=u\n{q}\n") for k, q in queries.items()]
    load = """-- day ${day}
        set hivevar:day=7; use ${db}; SET x = ${day};
        create table if not exists made (k int);
        with s as (select * from ods.raw), z as (select 1 from s) insert overwrite table facts select ${hiveconf:x} from z join other;
        create table copies as select * from s; -- ${late}"""
    scripts = [(1, "p", "load.sql", "select * from old"), (2, "p", "load.sql", load)]
    return J.job_definitions(spark.createDataFrame(files, JOB_FILES_SCHEMA)), spark.createDataFrame(scripts, SQL_SCRIPTS_SCHEMA)


def test_preflight_names_what_jobs_lack(spark):
    found = {tuple(r) for r in J.preflight_problems(*deployed(spark)).collect()}
    assert found == {
        (1, "undefined_variable", "day"),
        (1, "undefined_variable", "late"),
        (1, "unwritten_table", "ods.raw"),
        (1, "unwritten_table", "dw.other"),
        (1, "unwritten_table", "dw.s"),
        (2, "missing_script", "gone.sql"),
        (3, "undefined_variable", "nope"),
        (3, "unwritten_table", "ods.raw"),
        (4, "endless_variable", None),
        (5, "undefined_variable", "HOME"),
        (5, "undefined_variable", "where"),
        (5, "unwritten_table", "dw.made"),
        (6, "endless_variable", None),
    }


def test_freshness_counts_failures_since_the_last_success(spark):
    def run(k, hour, file_id=1):
        return (k, file_id, "hive", T0 + dt.timedelta(hours=hour))

    runs = spark.createDataFrame([run(1, 1), run(1, 1), run(2, 2), run(3, 3), run(4, 4), run(5, 9), run(6, 3, 3)], "run_id long, file_id long, job_type string, submitted_at timestamp")
    codes = {1: 1, 2: 0, 3: 1, 5: 1, 6: 1}
    lines = spark.createDataFrame([(k, 1, f"process exited with code {c}") for k, c in codes.items()], "run_id long, seq int, line string")
    definitions, scripts = deployed(spark)
    found = {r.table_name: tuple(r)[1:] for r in J.table_freshness(definitions, scripts, runs, lines, T0 + dt.timedelta(hours=8)).collect()}
    last = (T0 + dt.timedelta(hours=2)).replace(tzinfo=None)
    assert found == {"dw.facts": (1, last, 6.0, 1), "dw.copies": (1, last, 6.0, 1)}
    never = J.table_freshness(definitions, scripts, runs.limit(0), lines, T0).collect()
    assert {tuple(r)[1:] for r in never} == {(1, None, None, 0)}
