"""Deployed job definitions and SQL scripts: parsing, validation, lineage.

Job files are Java properties text. A Hive job names its SQL either inline
(``query``) or as a script path (``script``), plus ``hivevar.<name>``
variables, ``hiveconf.<key>`` settings and ``params.<flag>`` client flags;
a Spark job names a jar and class. Password values are read only to tell
whether one is present and never leave these functions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsight.functions import columns as C
from jobsight.functions.job_text import examine_col
from jobsight.functions.statements import SET_STATEMENT
from jobsight.functions.variables import REFERENCE_JAVA
from jobsight.operators.runs import hive_run_outcomes
from jobsight.plans.sqljob import JOB_DEFAULTS, LEGACY_KEYS
from jobsight.session import reliable_checkpoint, seconds_between

HIVE_JOB = "hivejob"
SPARK_JOB = "sparkjob"
PASSWORD_KEYS = ("password", "passowrd")


def _prefixed(props: Column, prefix: str) -> Column:
    """Entries of a map whose key starts with ``prefix``, prefix removed."""
    picked = F.map_filter(props, lambda k, _v: k.startswith(prefix))
    return F.transform_keys(picked, lambda k, _v: F.substring(k, len(prefix) + 1, 1 << 30))


def _nonempty(value: Column) -> Column:
    return F.when(value != "", value)


def parsed_job_files(job_files: DataFrame) -> DataFrame:
    """Job files with ``entries`` (every assignment) and ``props`` (later wins)."""
    with_entries = job_files.withColumn("entries", C.property_entries_col(F.col("body")))
    # Later assignments win: keep, for each key, the value of its last entry.
    keys = F.array_distinct(F.transform(F.col("entries"), lambda e: e["key"]))
    last_value = lambda k: F.element_at(F.filter(F.reverse(F.col("entries")), lambda e: e["key"] == k), 1)["value"]
    return with_entries.withColumn("props", F.map_from_arrays(keys, F.transform(keys, last_value)))


def job_definitions(job_files: DataFrame) -> DataFrame:
    """One typed, validated definition per job file (no password values)."""
    p = parsed_job_files(job_files)
    props = F.col("props")
    query = _nonempty(props["query"])
    script = _nonempty(props["script"])
    job_type = props["type"]
    db_url = props["db.url"]
    one_sql = query.isNotNull() != script.isNotNull()
    valid = F.when(job_type == SPARK_JOB, True).when(
        job_type == HIVE_JOB, one_sql & db_url.isNotNull()
    ).otherwise(False)
    error = (
        F.when(valid, None)
        .when(job_type.isNull(), "missing type")
        .when((job_type != HIVE_JOB) & (job_type != SPARK_JOB), F.concat(F.lit("unknown type: "), job_type))
        .when(query.isNotNull() & script.isNotNull(), "both query and script")
        .when(query.isNull() & script.isNull(), "no query or script")
        .otherwise("missing db.url")
    )
    has_password = F.exists(
        F.col("entries"), lambda e: e["key"].isin(*PASSWORD_KEYS)
    ) & F.coalesce(
        (F.coalesce(props["password"], F.lit("")) != "") | (F.coalesce(props["passowrd"], F.lit("")) != ""),
        F.lit(False),
    )
    params = F.array_sort(F.map_keys(_prefixed(props, "params.")))
    return p.select(
        "file_id",
        "project",
        "job_name",
        job_type.alias("job_type"),
        query.alias("query"),
        script.alias("script"),
        _prefixed(props, "hivevar.").alias("variables"),
        _prefixed(props, "hiveconf.").alias("settings"),
        params.alias("params"),
        db_url.alias("db_url"),
        props["user.name"].alias("user_name"),
        has_password.alias("has_password"),
        valid.alias("valid"),
        error.alias("error"),
    )


def config_findings(job_files: DataFrame, sql_scripts: DataFrame) -> DataFrame:
    """Configuration faults per job file: ``file_id, finding, detail``.

    Findings are built as arrays of structs per file and exploded, so the
    only shuffle is the join to the known script paths.
    """
    p = parsed_job_files(job_files)
    props = F.col("props")
    query = _nonempty(props["query"])
    script = _nonempty(props["script"])
    job_type = props["type"]
    is_hive = F.coalesce(job_type == HIVE_JOB, F.lit(False))
    paths = sql_scripts.select(F.col("path").alias("known_path")).distinct()
    p = p.join(paths, script == F.col("known_path"), "left")

    def finding(name: str, when: Column, detail: Column | None = None) -> Column:
        d = detail if detail is not None else F.lit(None).cast("string")
        return F.when(when, F.array(F.struct(F.lit(name).alias("finding"), d.alias("detail")))).otherwise(
            F.array().cast("array<struct<finding:string,detail:string>>")
        )

    key_counts = F.transform(
        F.array_distinct(F.transform(F.col("entries"), lambda e: e["key"])),
        lambda k: F.struct(k.alias("k"), F.size(F.filter(F.col("entries"), lambda e: e["key"] == k)).alias("n")),
    )
    repeated = F.transform(
        F.filter(key_counts, lambda kc: kc["n"] > 1),
        lambda kc: F.struct(F.lit("repeated_key").alias("finding"), kc["k"].alias("detail")),
    )
    plaintext = F.transform(
        F.filter(
            F.array(*[F.lit(k) for k in PASSWORD_KEYS]),
            lambda k: F.coalesce(props[k], F.lit("")) != "",
        ),
        lambda k: F.struct(F.lit("plaintext_password").alias("finding"), k.alias("detail")),
    )
    all_findings = F.concat(
        finding("both_query_and_script", query.isNotNull() & script.isNotNull()),
        finding("no_query_or_script", is_hive & query.isNull() & script.isNull()),
        finding("no_db_url", is_hive & F.coalesce(props["db.url"], F.lit("")).__eq__("")),
        finding("misspelt_password_key", F.map_contains_key(props, "passowrd"), F.lit("passowrd")),
        plaintext,
        finding("missing_script", script.isNotNull() & F.col("known_path").isNull(), F.lit("script")),
        repeated,
        finding(
            "unknown_type", F.coalesce(~job_type.isin(HIVE_JOB, SPARK_JOB), F.lit(True)), F.lit("type")
        ),
    )
    return p.select("file_id", F.explode(all_findings).alias("f")).select(
        "file_id", F.col("f.finding").alias("finding"), F.col("f.detail").alias("detail")
    ).distinct()


def effective_job_settings(definitions: DataFrame) -> DataFrame:
    """Each Hive job's settings: job defaults, then its own, legacy keys translated.

    A job's own Spark key beats the legacy key that maps onto it; both
    beat the defaults. One row per ``(file_id, setting)``.
    """
    hive = definitions.where(F.col("job_type") == HIVE_JOB).select("file_id", "settings")
    defaults = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(v).alias("v"), F.lit(0).alias("rank")) for k, v in JOB_DEFAULTS.items()])
    legacy = F.create_map(*[x for k, v in LEGACY_KEYS.items() for x in (F.lit(k), F.lit(v))])
    own = F.transform(
        F.map_entries(F.col("settings")),
        lambda e: F.struct(
            F.coalesce(legacy[e["key"]], e["key"]).alias("k"),
            e["value"].alias("v"),
            F.when(legacy[e["key"]].isNotNull(), 1).otherwise(2).alias("rank"),
        ),
    )
    entries = hive.select("file_id", F.explode(F.concat(defaults, own)).alias("e"))
    return entries.groupBy("file_id", F.col("e.k").alias("setting")).agg(
        F.max_by("e.v", "e.rank").alias("value")
    )


def script_statements(sql_scripts: DataFrame) -> DataFrame:
    """Statements of each stored script, numbered from 1."""
    return sql_scripts.select(
        "script_id", F.posexplode(C.statements_col(F.col("body"))).alias("pos", "statement")
    ).select("script_id", (F.col("pos") + 1).cast("int").alias("stmt_no"), "statement")


def script_table_refs(sql_scripts: DataFrame) -> DataFrame:
    """Tables each statement reads and writes (comments and strings ignored)."""
    stmts = script_statements(sql_scripts)
    refs = stmts.select(
        "script_id", "stmt_no", F.explode(C.table_refs_col(C.stripped_col(F.col("statement")))).alias("r")
    )
    return refs.select("script_id", "stmt_no", F.col("r.table_name").alias("table_name"), F.col("r.access").alias("access")).distinct()


def qualified_table_refs(sql_scripts: DataFrame) -> DataFrame:
    """``script_id, table_name, access`` of each script, unqualified tables in the database that its last ``USE`` names."""
    clean = script_statements(sql_scripts).withColumn("statement", C.stripped_col(F.col("statement")))
    used = F.regexp_extract("statement", C.USE_STATEMENT, 1)
    before = Window.partitionBy("script_id").orderBy("stmt_no").rowsBetween(Window.unboundedPreceding, -1)
    scoped = clean.withColumn("used", C.table_name_col(F.when(used != "", used))).withColumn("database", F.last("used", ignorenulls=True).over(before))
    refs = scoped.select("script_id", "database", F.explode(C.table_refs_col(F.col("statement"))).alias("r"))
    name = F.when(F.col("r.table_name").contains("."), F.col("r.table_name")).otherwise(F.concat_ws(".", "database", "r.table_name"))
    return refs.select("script_id", name.alias("table_name"), "r.access").distinct()


def lineage_edges(table_refs: DataFrame) -> DataFrame:
    """``(table_name, upstream)``: within a statement, writes depend on reads."""
    w = table_refs.where(F.col("access") == "write").select("script_id", "stmt_no", F.col("table_name"))
    r = table_refs.where(F.col("access") == "read").select("script_id", "stmt_no", F.col("table_name").alias("upstream"))
    return w.join(r, ["script_id", "stmt_no"]).select("table_name", "upstream").distinct()


def lineage_closure(edges: DataFrame) -> DataFrame:
    """Transitive closure of dependency edges with the shortest depth.

    Breadth-first: each round joins the newest pairs with the edges and
    keeps pairs not seen before, until a round adds nothing (pairs are
    finite, so it always ends; the number of rounds is the longest
    shortest path). The edges and each round's new pairs are checkpointed to
    the shared checkpoint folder, so lineage stays one round deep and every
    pair is written once.
    """
    edges = reliable_checkpoint(edges.select("table_name", "upstream").distinct())
    known = reliable_checkpoint(edges.withColumn("depth", F.lit(1)))
    frontier = known
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.upstream") == F.col("e.table_name"))
            .select(F.col("f.table_name").alias("table_name"), F.col("e.upstream").alias("upstream"))
            .distinct()
        )
        new = reliable_checkpoint(
            step.join(known, ["table_name", "upstream"], "left_anti").withColumn("depth", F.lit(depth))
        )
        if new.isEmpty():
            break
        known = known.unionByName(new)
        frontier = new
    return known


def script_variable_refs(sql_scripts: DataFrame, definitions: DataFrame) -> DataFrame:
    """Variable references per script, checked against its job files.

    A reference is defined when a job file that runs the script gives the
    variable (``hivevar``) or setting (``hiveconf``, or a ``SET`` in the
    script itself). Environment and system references are never defined
    for a job.
    """
    refs = sql_scripts.select(
        "script_id", "path", F.explode(F.regexp_extract_all("body", F.lit(REFERENCE_JAVA), 1)).alias("inner")
    )
    ns = F.regexp_extract("inner", r"^(hivevar|hiveconf|env|system):", 1)
    refs = refs.select(
        "script_id",
        "path",
        F.when(ns == "", "hivevar").otherwise(ns).alias("namespace"),
        F.when(ns == "", F.col("inner")).otherwise(F.expr("substring(inner, length(regexp_extract(inner, '^[a-z]+:', 0)) + 1)")).alias("name"),
    )
    counted = refs.groupBy("script_id", "path", "namespace", "name").agg(F.count(F.lit(1)).alias("uses"))

    files = definitions.where(F.col("script").isNotNull()).select(F.col("script").alias("path"), "variables", "settings")
    known = files.select("path", F.lit(True).alias("has_file"), F.explode(F.map_keys("variables")).alias("name"), F.lit("hivevar").alias("namespace")).unionByName(
        files.select("path", F.lit(True).alias("has_file"), F.explode(F.map_keys("settings")).alias("name"), F.lit("hiveconf").alias("namespace"))
    ).distinct()
    named = files.select("path").distinct().withColumn("named", F.lit(True))
    stmts = script_statements(sql_scripts)
    set_keys = stmts.select(
        "script_id",
        F.regexp_extract("statement", SET_STATEMENT, 1).alias("name"),
    ).where((F.col("name") != "") & ~F.lower("name").startswith("hivevar:")).withColumn("namespace", F.lit("hiveconf")).withColumn("script_set", F.lit(True)).distinct()

    defined_by_file = known.select("path", "namespace", "name", F.lit(True).alias("by_file"))
    out = (
        counted.join(named, "path", "left")
        .join(defined_by_file, ["path", "namespace", "name"], "left")
        .join(set_keys, ["script_id", "namespace", "name"], "left")
    )
    defined = (
        F.coalesce(F.col("named"), F.lit(False))
        & F.col("namespace").isin("hivevar", "hiveconf")
        & (F.coalesce(F.col("by_file"), F.lit(False)) | ((F.col("namespace") == "hiveconf") & F.coalesce(F.col("script_set"), F.lit(False))))
    )
    return out.select("script_id", "namespace", "name", "uses", defined.alias("defined"))


def job_variable_expansion(definitions: DataFrame, sql_scripts: DataFrame) -> DataFrame:
    """Each valid Hive job's SQL with variables expanded, or why it cannot be."""
    jobs = definitions.where(F.col("valid") & (F.col("job_type") == HIVE_JOB))
    scripts = sql_scripts.select(F.col("path").alias("script"), F.col("body"))
    joined = jobs.join(scripts, "script", "left")
    text = F.coalesce(F.col("query"), F.col("body"))
    missing = F.col("query").isNull() & F.col("body").isNull()
    result = C.expand_col(text, F.col("variables"), F.col("settings"))
    return joined.select(
        "file_id",
        F.when(missing, F.lit(None).cast("string")).otherwise(result["expanded"]).alias("expanded"),
        F.when(missing, F.lit("missing script")).otherwise(result["error"]).alias("error"),
    )


def examined_jobs(definitions: DataFrame, sql_scripts: DataFrame) -> DataFrame:
    """Valid Hive jobs with what their SQL text reads, loads and lacks (see ``job_text.examine``).

    ``found`` has null fields for a job whose script is missing. Of scripts with
    the same path the one with the greatest ``script_id`` counts.
    """
    jobs = definitions.where(F.col("valid") & (F.col("job_type") == HIVE_JOB))
    scripts = sql_scripts.groupBy(F.col("path").alias("script")).agg(F.max_by("body", "script_id").alias("body"))
    found = examine_col(F.coalesce("query", "body"), F.col("variables"), F.col("settings"))
    return jobs.join(scripts, "script", "left").select("file_id", "script", found.alias("found"))


def preflight_problems(definitions: DataFrame, sql_scripts: DataFrame) -> DataFrame:
    """What would make deployed Hive jobs fail: ``file_id, problem, name``.

    Problems are a ``missing_script``, an ``undefined_variable``, an
    ``endless_variable`` (variables that refer to each other without end; no name)
    and an ``unwritten_table``, which a job reads and no deployed job loads.
    """
    jobs = reliable_checkpoint(examined_jobs(definitions, sql_scripts))
    own = F.concat(
        F.when(F.col("found.endless").isNull(), F.array(F.struct(F.lit("missing_script").alias("problem"), F.col("script").alias("name")))).otherwise(F.array()),
        F.when(F.col("found.endless"), F.array(F.struct(F.lit("endless_variable").alias("problem"), F.lit(None).cast("string").alias("name")))).otherwise(F.array()),
        F.coalesce(F.transform("found.undefined", lambda n: F.struct(F.lit("undefined_variable").alias("problem"), n.alias("name"))), F.array()),
    )
    loaded = jobs.select(F.explode("found.loads").alias("name")).distinct()
    reads = jobs.select("file_id", F.explode("found.reads").alias("name")).where(~F.col("name").contains("${"))
    unwritten = reads.join(loaded, "name", "left_anti").select("file_id", F.lit("unwritten_table").alias("problem"), "name")
    return jobs.select("file_id", F.explode(own).alias("p")).select("file_id", "p.problem", "p.name").unionByName(unwritten).distinct()


def table_freshness(definitions: DataFrame, sql_scripts: DataFrame, job_runs: DataFrame, lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """When each table that Hive jobs load was last loaded, and how many loads failed since.

    Runs succeed or fail by their exit code; those without one, and those
    submitted after ``as_of``, do not count. Tables whose jobs never ran have
    null times. Runs are reduced per job before they meet the jobs' tables.
    """
    loads = reliable_checkpoint(examined_jobs(definitions, sql_scripts).select("file_id", F.explode("found.loads").alias("table_name")).distinct())
    runs = job_runs.where((F.col("submitted_at") <= F.lit(as_of)) & F.col("file_id").isNotNull()).select("run_id", "file_id", "submitted_at").distinct()
    ended = hive_run_outcomes(job_runs, lines).where(F.col("succeeded").isNotNull()).select("run_id", "succeeded")
    ended = reliable_checkpoint(runs.join(ended, "run_id").groupBy("file_id", "submitted_at", "succeeded").agg(F.count(F.lit(1)).alias("n")))
    successes = ended.where("succeeded").groupBy("file_id").agg(F.max("submitted_at").alias("success_at"))
    tables = loads.join(successes, "file_id", "left").groupBy("table_name").agg(F.count("file_id").alias("n_jobs"), F.max("success_at").alias("last_success_at"))
    failures = ended.where(~F.col("succeeded")).join(loads, "file_id").join(tables.select("table_name", "last_success_at"), "table_name")
    failures = failures.where(F.col("last_success_at").isNull() | (F.col("submitted_at") > F.col("last_success_at"))).groupBy("table_name").agg(F.sum("n").alias("n_failed"))
    return tables.join(failures, "table_name", "left").select(
        "table_name",
        "n_jobs",
        "last_success_at",
        (seconds_between(F.lit(as_of), F.col("last_success_at")) / 3600).alias("hours_old"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed_since"),
    )
