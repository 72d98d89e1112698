import pytest

from jobsight.plans.sqljob import SqlJobError, effective_settings, run_sql


def test_job_needs_exactly_one_of_query_and_script(spark):
    spark.sql("CREATE OR REPLACE TEMP VIEW marker AS SELECT 1 AS x")
    for kwargs in ({}, {"query": "  ", "script_text": ""}, {"query": "select 1", "script_text": "select 2"}):
        with pytest.raises(ValueError):
            run_sql(spark, **kwargs)


def test_second_of_three_statements_fails(spark, tmp_path):
    location = str(tmp_path / "t")
    script = (
        f"CREATE TABLE staged_ok (x INT) USING parquet LOCATION '{location}';"
        "SELECT * FROM no_such_table;"
        "INSERT INTO staged_ok VALUES (1)"
    )
    spark.sql("DROP TABLE IF EXISTS staged_ok")
    with pytest.raises(SqlJobError) as err:
        run_sql(spark, script_text=script)
    assert err.value.statement_no == 2
    assert spark.table("staged_ok").count() == 0
    spark.sql("DROP TABLE staged_ok")


def test_settings_are_restored_after_failure_and_success(spark):
    before = dict(spark.conf.getAll)
    with pytest.raises(SqlJobError):
        run_sql(spark, script_text="SET spark.sql.shuffle.partitions=3; SET my.flag=on; SELECT * FROM missing_t")
    run_sql(spark, query="select 1", settings={"mapred.reduce.tasks": "5", "custom.key": "v"})
    assert dict(spark.conf.getAll) == before


def test_variables_settings_and_set_hivevar(spark):
    df = run_sql(
        spark,
        script_text="SET hivevar:b=${a}2; SELECT '${b}' AS b, '${hiveconf:c}' AS c, '${hivevar:c}' AS v",
        variables={"a": "x", "c": "1"},
        settings={"c": "2"},
    )
    assert df.first().asDict() == {"b": "x2", "c": "2", "v": "1"}


def test_undefined_variable_fails_before_running(spark):
    with pytest.raises(SqlJobError) as err:
        run_sql(spark, query="select '${nope}'")
    assert "undefined: nope" in str(err.value)


def test_lenient_defaults_give_nulls(spark):
    row = run_sql(spark, query="SELECT 1/0 AS a, CAST('x' AS INT) AS b, 5 % 0 AS c").first()
    assert (row.a, row.b, row.c) == (None, None, None)


def test_effective_settings_translate_legacy_keys():
    assert effective_settings({"mapred.reduce.tasks": "7"})["spark.sql.shuffle.partitions"] == "7"
    both = effective_settings({"mapred.reduce.tasks": "7", "spark.sql.shuffle.partitions": "9"})
    assert both["spark.sql.shuffle.partitions"] == "9"
    assert effective_settings({})["spark.sql.sources.partitionOverwriteMode"] == "dynamic"


def test_script_path_is_read_from_the_file_system(spark, tmp_path):
    path = tmp_path / "job.sql"
    path.write_text("-- staged; two statements\nSET hivevar:n=3;\nSELECT ${n} * 2 AS six;\n", encoding="utf-8")
    assert run_sql(spark, script=str(path)).first().six == 6


def test_hive_statements_the_job_cannot_run_report_their_number(spark):
    with pytest.raises(SqlJobError) as err:
        run_sql(spark, script_text="SELECT 1; USE no_such_database_here; SELECT 2")
    assert err.value.statement_no == 2


def test_reset_inside_a_job_does_not_clear_the_callers_settings(spark):
    spark.conf.set("caller.flag", "kept")
    before = dict(spark.conf.getAll)
    run_sql(spark, script_text="SET x.y=1; RESET; SELECT 1")
    assert dict(spark.conf.getAll) == before
    spark.conf.unset("caller.flag")


def test_a_backslash_keeps_a_quote_inside_a_string(spark):
    assert run_sql(spark, query=r"select 'it\'s; fine' as t").first().t == "it's; fine"


def test_a_legacy_setting_stays_readable_and_plans_the_returned_query(spark):
    query = "select ${hiveconf:mapred.reduce.tasks} as n, id from range(9) distribute by id"
    result = run_sql(spark, query=query, settings={"mapred.reduce.tasks": "3"})
    assert "hashpartitioning(id#" in (plan := result._jdf.queryExecution().executedPlan().toString())
    assert ", 3)" in plan and {r.n for r in result.collect()} == {3}
