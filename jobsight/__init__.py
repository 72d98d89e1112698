"""jobsight: SQL jobs and job-run analytics on Spark.

Two halves:

* SQL jobs (:mod:`jobsight.plans.sqljob`): run HiveQL-style queries and
  multi-statement scripts with ``${...}`` variables and per-job session
  settings, the way a workflow scheduler hands them to a warehouse.
* Run history (:mod:`jobsight.operators`): turn scheduler job runs, their
  log lines and the cluster's application reports into tables of launcher
  events, application ids, terminal states, verdicts and diagnostics, in
  batch, as merges into existing tables, and as Structured Streaming jobs.

Every function takes the caller's ``SparkSession`` or ``DataFrame``s and
returns a lazy ``DataFrame``; nothing collects table data to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
