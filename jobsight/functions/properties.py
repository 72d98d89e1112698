"""Reading scheduler job files, which are Java ``.properties`` text.

Rules (as ``java.util.Properties.load``): lines end at LF, CR or CRLF;
blank lines and lines whose first non-blank character is ``#`` or ``!``
are skipped; a line ending in an odd number of backslashes continues on
the next line, whose leading blanks are dropped; the key runs to the
first unescaped ``=``, ``:`` or blank, and one ``=``/``:`` plus the blanks
around it separate it from the value; ``\\t``, ``\\n``, ``\\r``, ``\\f``
and ``\\uXXXX`` escapes are decoded and any other escaped character stands
for itself. A key given twice keeps its later value.
"""

from __future__ import annotations

import re

_BLANK = " \t\f"
_LINE_END = re.compile(r"\r\n|\r|\n")
_ESCAPES = {"t": "\t", "n": "\n", "r": "\r", "f": "\f"}


def _logical_lines(text: str):
    lines = _LINE_END.split(text)
    i = 0
    while i < len(lines):
        line = lines[i].lstrip(_BLANK)
        i += 1
        if not line or line[0] in "#!":
            continue
        parts = []
        while True:
            trailing = len(line) - len(line.rstrip("\\"))
            if trailing % 2 == 1 and i < len(lines):
                parts.append(line[:-1])
                line = lines[i].lstrip(_BLANK)
                i += 1
                continue
            if trailing % 2 == 1:
                line = line[:-1]
            parts.append(line)
            break
        yield "".join(parts)


def _unescape(text: str) -> str:
    out = []
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c != "\\" or i + 1 >= n:
            out.append(c)
            i += 1
            continue
        nxt = text[i + 1]
        if nxt == "u" and i + 6 <= n and re.fullmatch(r"[0-9a-fA-F]{4}", text[i + 2 : i + 6]):
            out.append(chr(int(text[i + 2 : i + 6], 16)))
            i += 6
            continue
        out.append(_ESCAPES.get(nxt, nxt))
        i += 2
    return "".join(out)


def _split_key(line: str) -> tuple[str, str]:
    i, n = 0, len(line)
    while i < n:
        c = line[i]
        if c == "\\":
            i += 2
            continue
        if c in "=:" or c in _BLANK:
            break
        i += 1
    key = line[:i]
    j = i
    while j < n and line[j] in _BLANK:
        j += 1
    if j < n and line[j] in "=:":
        j += 1
        while j < n and line[j] in _BLANK:
            j += 1
    return _unescape(key), _unescape(line[j:])


def property_entries(text: str | None) -> list[tuple[str, str]]:
    """Every ``(key, value)`` assignment in file order, repeats included."""
    if text is None:
        return []
    return [_split_key(line) for line in _logical_lines(text)]
