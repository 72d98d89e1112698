"""The order of load scripts against an exhaustive search. Scripts and tables are made up."""

import random

import pytest

from jobsight.operators import load_order as steps
from jobsight.operators.jobs import qualified_table_refs
from jobsight.operators.load_order import load_order


def brute_force(n, refs):
    reads, writes = ({(s, t) for s, t, a in refs if a == access} for access in ("read", "write"))
    needs = {a: {b for b in range(n) for t in {t for s, t in reads if s == a} if (b, t) in writes and b != a} for a in range(n)}
    reach = {a: set(needs[a]) for a in needs}
    for _ in range(n):
        reach = {a: reach[a].union(*(reach[b] for b in reach[a])) if reach[a] else set() for a in reach}
    circle = {a: frozenset([a, *(b for b in reach[a] if a in reach[b])]) for a in reach}
    stage = dict.fromkeys(range(n), 1)
    for _ in range(n):
        for a in range(n):
            stage[a] = max([1, *(stage[b] + 1 for m in circle[a] for b in needs[m] if b not in circle[a])])
    return {a: (stage[a], min(circle[a]) if len(circle[a]) > 1 else None) for a in range(n)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_stages_and_circles_equal_an_exhaustive_search(spark, seed):
    rng = random.Random(seed)
    n = 18
    refs = [(rng.randrange(n), f"t{rng.randrange(14)}", rng.choice(["read", "write"])) for _ in range(24 + 4 * seed)] + [(3, None, "read"), (0, "t1", "read"), (0, "t1", "write")]
    scripts = spark.range(n).withColumnRenamed("id", "script_id")
    got = load_order(scripts.union(scripts), spark.createDataFrame(refs, "script_id long, table_name string, access string"))
    assert {r.script_id: (r.stage, r.circle_id) for r in got.collect()} == brute_force(n, refs)


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    n, taken, total = 70, [], steps._total
    monkeypatch.setattr(steps, "_total", lambda *given: taken.append(1) or total(*given))
    refs = [(k, f"t{k + d}", access) for k in range(n) for d, access in ((0, "read"), (1, "write"))]
    got = load_order(spark.range(n).withColumnRenamed("id", "script_id"), spark.createDataFrame(refs, "script_id long, table_name string, access string"))
    assert {r.script_id: (r.stage, r.circle_id) for r in got.collect()} == {k: (k + 1, None) for k in range(n)}
    assert len(taken) < n / 3


def test_no_scripts_give_no_stages(spark):
    assert load_order(spark.range(0).withColumnRenamed("id", "script_id"), spark.createDataFrame([], "script_id long, table_name string, access string")).count() == 0


def test_unqualified_tables_belong_to_the_database_in_use(spark):
    body = "insert into a select * from `B`; use Sales; insert into table c select * from other.d join e; use `x`;\nselect * from f"
    got = qualified_table_refs(spark.createDataFrame([(1, "p", "s.sql", body)], "script_id long, project string, path string, body string"))
    assert {(r.table_name, r.access) for r in got.collect()} == {("a", "write"), ("b", "read"), ("sales.c", "write"), ("other.d", "read"), ("sales.e", "read"), ("x.f", "read")}
