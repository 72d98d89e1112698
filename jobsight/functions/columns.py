"""Arrow-batched column functions around the small text helpers.

Splitting scripts, reading properties files and expanding variables need
a character scan that regular expressions state poorly. These wrappers
run the plain-Python helpers on executors, one Arrow batch at a time, so
the tables they apply to stay distributed; every other step of the jobs
using them is built-in Spark.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from jobsight.functions.properties import property_entries
from jobsight.functions.statements import split_statements, strip_comments_and_strings
from jobsight.functions.variables import expansion_result

# Return types are DataType objects, not DDL text: executors import this
# module without a JVM to parse DDL with.
_S = T.StringType()
ENTRY_TYPE = T.ArrayType(T.StructType([T.StructField("key", _S), T.StructField("value", _S)]))
TABLE_REFS_TYPE = T.ArrayType(T.StructType([T.StructField("table_name", _S), T.StructField("access", _S)]))
EXPANSION_TYPE = T.StructType([T.StructField("expanded", _S), T.StructField("error", _S)])


@pandas_udf(ENTRY_TYPE)
def _properties(bodies: pd.Series) -> pd.Series:
    return bodies.map(lambda b: [{"key": k, "value": v} for k, v in property_entries(b)])


def property_entries_col(body: Column) -> Column:
    """All ``key = value`` assignments of a properties text, in file order."""
    return _properties(body)


@pandas_udf(T.ArrayType(_S))
def _statements(bodies: pd.Series) -> pd.Series:
    return bodies.map(split_statements)


def statements_col(script: Column) -> Column:
    """Statements of a HiveQL script (see :func:`split_statements`)."""
    return _statements(script)


@pandas_udf(_S)
def _stripped(statements: pd.Series) -> pd.Series:
    return statements.map(strip_comments_and_strings)


def stripped_col(statement: Column) -> Column:
    """A statement without comments and quoted strings."""
    return _stripped(statement)


# Table names: identifiers, backtick names and ${...} references, dotted.
_PART = r"(?:`[^`]*`|\$\{[^}]*\}|[A-Za-z0-9_]+)+"
TABLE_NAME = rf"({_PART}(?:\s*\.\s*{_PART})*)"
#: A statement that names the database of the unqualified tables after it.
USE_STATEMENT = rf"(?i)^\s*use\s+{TABLE_NAME}\s*$"
_WRITES = re.compile(
    rf"\b(?:insert\s+overwrite\s+table|insert\s+into\s+table|insert\s+into|create\s+table(?:\s+if\s+not\s+exists)?)\s+{TABLE_NAME}",
    re.IGNORECASE,
)
_READS = re.compile(rf"\b(?:from|join)\s+{TABLE_NAME}", re.IGNORECASE)
_REF = re.compile(r"(\$\{[^}]*\})")
_NOT_TABLES = {"table", "select", "values"}


def normalise_table_name(name: str) -> str:
    """Backticks and blanks around dots removed, lower case outside ``${...}``."""
    name = re.sub(r"(`[^`]*`)|\s*\.\s*", lambda m: m[1] or ".", name).replace("`", "")
    return "".join(p if p.startswith("${") else p.lower() for p in _REF.split(name))


@pandas_udf(_S)
def _table_name(names: pd.Series) -> pd.Series:
    return names.map(normalise_table_name, na_action="ignore")


def table_name_col(name: Column) -> Column:
    """:func:`normalise_table_name` for a column of names."""
    return _table_name(name)


def table_refs(statement: str | None) -> list[dict]:
    """Each table a cleaned statement reads or writes: ``table_name``, ``access`` and whether it ``inserts``."""
    if not statement:
        return []
    refs = []
    for pattern, access in ((_WRITES, "write"), (_READS, "read")):
        for m in pattern.finditer(statement):
            name = normalise_table_name(m.group(1))
            if name and name not in _NOT_TABLES:
                refs.append({"table_name": name, "access": access, "inserts": m[0][:6].lower() == "insert"})
    return refs


@pandas_udf(TABLE_REFS_TYPE)
def _table_refs(statements: pd.Series) -> pd.Series:
    return statements.map(lambda s: [{"table_name": r["table_name"], "access": r["access"]} for r in table_refs(s)])


def table_refs_col(clean_statement: Column) -> Column:
    return _table_refs(clean_statement)


def _as_dict(entries) -> dict:
    if entries is None:
        return {}
    return {e["key"]: e["value"] for e in entries}


@pandas_udf(EXPANSION_TYPE)
def _expand(texts: pd.Series, variables: pd.Series, settings: pd.Series) -> pd.DataFrame:
    rows = [expansion_result(t, _as_dict(v), _as_dict(s)) for t, v, s in zip(texts, variables, settings)]
    return pd.DataFrame(rows, columns=["expanded", "error"])


def expand_col(text: Column, variables: Column, settings: Column) -> Column:
    """Expand ``${...}`` in ``text`` with two maps; ``struct(expanded, error)``."""
    return _expand(text, F.map_entries(variables), F.map_entries(settings))
