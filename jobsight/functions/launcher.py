"""Column expressions for the Spark launcher lines a run writes.

The launcher prints one line per callback from the application handle::

    [state changed]state = RUNNING, appid = application_1700000000000_0001
    [info changed]state = SUBMITTED, appid = application_1700000000000_0001

``state`` lines report a new application state and ``info`` lines new
application details, in practice the application id. A missing id prints
as ``null``. All parsing is JVM-side regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A launcher callback line: kind, state word, application id (maybe empty).
LAUNCHER_LINE = r"^\[(info|state) changed\]state = (\w+), appid = (\S*)"
# States that end a run: FINISHED is a success, the other three failures.
TERMINAL_STATES = ("FINISHED", "FAILED", "KILLED", "LOST")
# An application id as the cluster's resource manager prints it.
APPLICATION_ID = r"application_\d+_\d+"


def is_launcher_line(line: Column) -> Column:
    return F.coalesce(line.rlike(LAUNCHER_LINE), F.lit(False))


def launcher_kind(line: Column) -> Column:
    return F.regexp_extract(line, LAUNCHER_LINE, 1)


def launcher_state(line: Column) -> Column:
    return F.regexp_extract(line, LAUNCHER_LINE, 2)


def launcher_app_id(line: Column) -> Column:
    """The id after ``appid =``; empty text and ``null`` give NULL."""
    raw = F.regexp_extract(line, LAUNCHER_LINE, 3)
    return F.when((raw != "") & (raw != "null"), raw)


def is_terminal(state: Column) -> Column:
    return state.isin(*TERMINAL_STATES)
