"""What a job's HiveQL text does: the tables it reads and loads, and the variables it lacks."""

from __future__ import annotations

import re
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from jobsight.functions.columns import TABLE_NAME, normalise_table_name, table_refs
from jobsight.functions.statements import SET_STATEMENT, split_statements, strip_comments_and_strings
from jobsight.functions.variables import REFERENCE, expand_known, split_reference

_SET = re.compile(SET_STATEMENT + r"\s*(.*)")
_USE = re.compile(rf"\s*use\s+{TABLE_NAME}\s*", re.IGNORECASE)
_WITH = re.compile(r"\bwith\b", re.IGNORECASE)
_WITH_NAME = re.compile(rf"(?:\bwith|,)\s*{TABLE_NAME}\s*(?:\([^()]*\)\s*)?\bas\s*\(", re.IGNORECASE)
_SELECT = re.compile(r"\bselect\b", re.IGNORECASE)


def examine(text: str | None, variables: Mapping[str, str], settings: Mapping[str, str]) -> dict | None:
    """``undefined`` variable names, tables in ``reads`` and ``loads``, and whether variables are ``endless``.

    ``SET`` gives later statements a setting or, as ``hivevar:name``, a variable.
    Unqualified tables belong to the database of the last ``USE``. A statement
    loads the tables it inserts into or creates from a select. With endless
    variables nothing else is known.
    """
    if text is None:
        return None
    variables, settings, database = dict(variables), dict(settings), ""
    undefined, reads, loads = set(), set(), set()
    for raw in split_statements(text, comments=True):
        expanded, done = expand_known(raw, variables, settings)
        if not done:
            return {"undefined": [], "reads": [], "loads": [], "endless": True}
        undefined |= {split_reference(inner)[1] for inner in REFERENCE.findall(expanded)}
        for statement in split_statements(expanded):
            if assigned := _SET.match(statement):
                name, value = assigned[1], assigned[2].strip()
                if name.lower().startswith("hivevar:"):
                    variables[name[len("hivevar:") :]] = value
                else:
                    settings[name] = value
                continue
            clean = strip_comments_and_strings(statement)
            if used := _USE.fullmatch(clean):
                database = normalise_table_name(used[1]) + "."
                continue
            named = {normalise_table_name(n) for n in _WITH_NAME.findall(clean)} if _WITH.search(clean) else set()
            for ref in table_refs(clean):
                name = ref["table_name"]
                full = name if "." in name else database + name
                if ref["access"] == "read" and name not in named:
                    reads.add(full)
                elif ref["access"] == "write" and (ref["inserts"] or _SELECT.search(clean)):
                    loads.add(full)
    return {"undefined": sorted(undefined), "reads": sorted(reads), "loads": sorted(loads), "endless": False}


_NAMES = T.ArrayType(T.StringType())
_FOUND = T.StructType([T.StructField(n, _NAMES) for n in ("undefined", "reads", "loads")] + [T.StructField("endless", T.BooleanType())])


@pandas_udf(_FOUND)
def _examine(texts: pd.Series, variables: pd.Series, settings: pd.Series) -> pd.DataFrame:
    maps = ([{e["key"]: e["value"] for e in ([] if entries is None else entries)} for entries in column] for column in (variables, settings))
    found = [examine(*row) or dict.fromkeys(_FOUND.names) for row in zip(texts, *maps)]
    return pd.DataFrame(found, columns=_FOUND.names)


def examine_col(text: Column, variables: Column, settings: Column) -> Column:
    """:func:`examine` for a column of texts and two of maps; fields are null for a null text."""
    return _examine(text, F.map_entries(variables), F.map_entries(settings))
