"""Revenue per nation for one region and date range, as a templated SQL job.

The template names its inputs with ``${region}``, ``${start}`` and
``${end}``; a caller scheduling it daily or per region passes only the
variables. The filter values become literals before Spark parses the
text, so the date range is pushed into the ``orders`` scan and the region
filter into the tiny ``region`` scan, whose join Spark broadcasts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jobsight.plans.sqljob import run_sql
from jobsight.sources.tables import register_views

NATION_REVENUE_SQL = """
SELECT n.n_name,
       COUNT(*) AS n_lines,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))
                * (1 - CAST(l.l_discount AS DECIMAL(4,2)))) AS DECIMAL(28,4)) AS revenue
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE r.r_name = '${region}'
  AND o.o_orderdate >= '${start}'
  AND o.o_orderdate < '${end}'
GROUP BY n.n_name
"""

DEFAULT_VARIABLES = {"region": "ASIA", "start": "1996-01-01", "end": "1997-01-01"}

# Reference result in DuckDB SQL over the same tables, with the default
# variables written in.
NATION_REVENUE_CHECK_SQL = """
SELECT n.n_name,
       COUNT(*) AS n_lines,
       CAST(SUM(CAST(l.l_extendedprice AS DECIMAL(18,2))
                * (1 - CAST(l.l_discount AS DECIMAL(4,2)))) AS DECIMAL(28,4)) AS revenue
FROM lineitem l
JOIN orders o ON l.l_orderkey = o.o_orderkey
JOIN customer c ON o.o_custkey = c.c_custkey
JOIN nation n ON c.c_nationkey = n.n_nationkey
JOIN region r ON n.n_regionkey = r.r_regionkey
WHERE r.r_name = 'ASIA'
  AND o.o_orderdate >= TIMESTAMP '1996-01-01'
  AND o.o_orderdate < TIMESTAMP '1997-01-01'
GROUP BY n.n_name
"""


def nation_revenue(
    spark: SparkSession,
    base_dir: str,
    variables: Mapping[str, str] | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Line count and revenue per nation of ``region`` in ``[start, end)``."""
    register_views(spark, base_dir, ("lineitem", "orders", "customer", "nation", "region"))
    job_vars = dict(DEFAULT_VARIABLES)
    job_vars.update(variables or {})
    return run_sql(spark, query=NATION_REVENUE_SQL, variables=job_vars, settings=settings)
