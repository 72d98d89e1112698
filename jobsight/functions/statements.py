"""Splitting HiveQL scripts into statements.

A script is cut at each ``;`` that is outside single- or double-quoted
strings (a doubled quote stays inside the string), backtick names, ``--``
line comments and ``/* */`` block comments. This is a character scan, not
a SQL grammar: Spark parses each resulting statement itself.

The helpers are plain Python so the same code serves the driver, when a
job runs a script, and executors, through the Arrow-batched column
functions in :mod:`jobsight.functions.columns`, when a whole table of
stored scripts is split.
"""

from __future__ import annotations

from collections.abc import Iterator

# A SET statement (after any leading comments) and the setting it names.
SET_STATEMENT = r"(?is)^(?:\s+|--[^\n]*(?:\n|$)|/\*.*?\*/)*set\s+(?:hiveconf:)?([^=\s]+)\s*="

# Token kinds produced by the scanner.
TEXT, QUOTED, BACKTICK, LINE_COMMENT, BLOCK_COMMENT, SEMICOLON = range(6)


def _scan(text: str, escapes: bool = False) -> Iterator[tuple[int, str]]:
    """Yield ``(kind, piece)`` tokens covering ``text`` exactly."""
    i, n = 0, len(text)
    start = 0
    while i < n:
        c = text[i]
        if c in ("'", '"'):
            if start < i:
                yield TEXT, text[start:i]
            j = i + 1
            while j < n:
                if escapes and text[j] == "\\":
                    j += 2
                    continue
                if text[j] == c:
                    if j + 1 < n and text[j + 1] == c:
                        j += 2
                        continue
                    break
                j += 1
            j = min(j + 1, n)
            yield QUOTED, text[i:j]
            i = start = j
        elif c == "`":
            if start < i:
                yield TEXT, text[start:i]
            j = text.find("`", i + 1)
            j = n if j < 0 else j + 1
            yield BACKTICK, text[i:j]
            i = start = j
        elif c == "-" and text.startswith("--", i):
            if start < i:
                yield TEXT, text[start:i]
            j = text.find("\n", i)
            j = n if j < 0 else j
            yield LINE_COMMENT, text[i:j]
            i = start = j
        elif c == "/" and text.startswith("/*", i):
            if start < i:
                yield TEXT, text[start:i]
            j = text.find("*/", i + 2)
            j = n if j < 0 else j + 2
            yield BLOCK_COMMENT, text[i:j]
            i = start = j
        elif c == ";":
            if start < i:
                yield TEXT, text[start:i]
            yield SEMICOLON, c
            i += 1
            start = i
        else:
            i += 1
    if start < n:
        yield TEXT, text[start:n]


def _is_blank(tokens: list[tuple[int, str]]) -> bool:
    return all(kind in (LINE_COMMENT, BLOCK_COMMENT) or not piece.strip() for kind, piece in tokens)


def split_statements(text: str | None, escapes: bool = False, comments: bool = False) -> list[str]:
    """Statements of a script, trimmed, without empty or comment-only ones.

    With ``escapes``, a backslash in a string also keeps a quote inside it, as
    it does when HiveQL runs. With ``comments``, those that are only comments stay.
    """
    if not text:
        return []
    out: list[str] = []
    current: list[tuple[int, str]] = []

    def flush() -> None:
        if current and (comments or not _is_blank(current)):
            out.append("".join(piece for _, piece in current).strip())
        current.clear()

    for kind, piece in _scan(text, escapes):
        if kind == SEMICOLON:
            flush()
        else:
            current.append((kind, piece))
    flush()
    return out


def strip_comments_and_strings(statement: str | None) -> str | None:
    """The statement with comments and quoted strings removed.

    Removed pieces become a single space so neighbouring words stay apart.
    Backtick names are kept.
    """
    if statement is None:
        return None
    parts = []
    for kind, piece in _scan(statement):
        if kind in (QUOTED, LINE_COMMENT, BLOCK_COMMENT):
            parts.append(" ")
        else:
            parts.append(piece)
    return "".join(parts)
