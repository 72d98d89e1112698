"""Fields and users of application reports. All bodies are made up for the test."""

import datetime as dt
import random

from jobsight.functions.reports import is_json_object
from jobsight.operators.queue_users import shared_users, summarise_queue_users
from jobsight.operators.report_fields import report_fields
from jobsight.sources.tables import APP_REPORTS_RAW_SCHEMA

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def fetches(spark, bodies):
    return spark.createDataFrame([(f"app_{i}", T0 + dt.timedelta(hours=i), 200, b) for i, b in enumerate(bodies)], APP_REPORTS_RAW_SCHEMA)


def test_text_after_the_object_makes_a_report_unreadable(spark):
    bodies = {'{"a":1}': True, " {} \n": True, '{"a":1}] <html>': False, '{"a":1} x': False, '{"a":1},{"b":1}': False, '{"a":1': False, "[1]": False, "": False, None: False}
    df = fetches(spark, bodies)
    assert [r[0] for r in df.orderBy("app_id").select(is_json_object(df.body)).collect()] == list(bodies.values())


def test_fields_at_any_depth_with_repeated_and_odd_names(spark):
    bodies = [
        '{"a": {"b": [1, "x", null, {"c": true}, {"c": false}]}, "Ünï code": 1.5}',
        '{"a.b": [], "a": {"b": []}, "n": null}',
        '{"twice": 1, "twice": "text"}',
        "{}",
        "<html>",
        None,
    ]
    df = fetches(spark, bodies)
    got = {(r.path, r.type): (r.n_fetches, r.first_seen.hour, r.last_seen.hour) for r in report_fields(df.union(df)).collect()}
    assert got == {
        ("a", "object"): (2, 0, 1),
        ("a.b", "list"): (2, 0, 1),
        ("a.b[]", "number"): (1, 0, 0),
        ("a.b[]", "string"): (1, 0, 0),
        ("a.b[]", "null"): (1, 0, 0),
        ("a.b[]", "object"): (1, 0, 0),
        ("a.b[].c", "boolean"): (1, 0, 0),
        ("Ünï code", "number"): (1, 0, 0),
        ("n", "null"): (1, 1, 1),
        ("twice", "string"): (1, 2, 2),
    }
    assert report_fields(fetches(spark, bodies[4:])).count() == 0


def test_shared_users_are_close_to_exact_counts(spark):
    rng = random.Random(3)
    start = int(T0.timestamp() * 1000)
    rows = [(rng.choice("ab"), f"user {rng.randrange(40_000)}", rng.randrange(9)) for _ in range(60_000)]
    bodies = [f'{{"queue": "{q}", "user": "{u}", "startedTime": {start + day * 86_400_000}}}' for q, u, day in rows]
    got = {r.last_day.day - 2: r for r in shared_users(summarise_queue_users(fetches(spark, bodies))).collect()}
    assert sorted(got) == list(range(9))
    for last, row in got.items():
        a, b = ({u for q, u, day in rows if q == queue and last - 7 < day <= last} for queue in "ab")
        assert (row.queue_a, row.queue_b) == ("a", "b")
        assert abs(row.users_a - len(a)) <= 0.05 * len(a) and abs(row.users_b - len(b)) <= 0.05 * len(b)
        assert abs(row.users_both - len(a & b)) <= 0.05 * len(a | b)
