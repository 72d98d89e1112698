"""Customers filtered by subqueries. The rows are made up."""

from jobsight.plans.acceptance import hql_exists_subqueries


def test_each_subquery_is_one_join_over_reduced_orders(spark, tmp_path):
    orders = [(1, 1, "O", 10.0), (2, 1, "F", 30.0), (3, 2, "P", 50.0), (4, 3, "O", None), (5, None, "P", 90.0), (6, 4, None, 45.0), (7, 5, "F", 46.0)]
    spark.createDataFrame([(k,) for k in range(1, 7)], "c_custkey long").write.parquet(f"{tmp_path}/customer.parquet")
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double").write.parquet(f"{tmp_path}/orders.parquet")
    got = hql_exists_subqueries(spark, str(tmp_path))
    assert sorted(got.collect(), key=lambda r: r.c_custkey) == [(1, 30.0, False), (3, None, None), (4, 45.0, False), (5, 46.0, True)]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 4
