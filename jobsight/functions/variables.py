"""``${...}`` variable references in HiveQL text.

Forms: ``${NAME}`` and ``${hivevar:NAME}`` name a job variable,
``${hiveconf:NAME}`` a session setting, ``${env:NAME}`` and
``${system:NAME}`` the process environment, which jobs never expose.
Expansion is plain text substitution, repeated so a variable may refer to
another, with a fixed depth limit against cycles.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

REFERENCE = re.compile(r"\$\{([^}]*)\}")
# Spark-side pattern for the same references (Java regex syntax).
REFERENCE_JAVA = r"\$\{([^}]*)\}"
NAMESPACES = ("hivevar", "hiveconf", "env", "system")
MAX_ROUNDS = 10


class UndefinedVariable(KeyError):
    """A referenced variable has no value."""

    def __init__(self, name: str):
        super().__init__(name)
        self.name = name

    def __str__(self) -> str:
        return f"undefined: {self.name}"


class ExpansionDepth(ValueError):
    """References remain after the maximum number of expansion rounds."""

    def __str__(self) -> str:
        return "depth"


def split_reference(inner: str) -> tuple[str, str]:
    """``'hiveconf:a.b'`` -> ``('hiveconf', 'a.b')``; bare names are hivevar."""
    prefix, sep, rest = inner.partition(":")
    if sep and prefix in NAMESPACES:
        return prefix, rest
    return "hivevar", inner


def expand(
    text: str,
    variables: Mapping[str, str] | None = None,
    settings: Mapping[str, str] | Callable[[str], str | None] | None = None,
    max_rounds: int = MAX_ROUNDS,
) -> str:
    """Expand references until none remain.

    Raises :class:`UndefinedVariable` for the first undefined reference in
    text order (environment and system references are always undefined)
    and :class:`ExpansionDepth` when ``max_rounds`` rounds leave references.
    """
    variables = variables or {}
    if settings is None:
        lookup_setting: Callable[[str], str | None] = lambda _k: None
    elif callable(settings):
        lookup_setting = settings
    else:
        lookup_setting = settings.get

    def value_of(inner: str) -> str:
        namespace, name = split_reference(inner)
        value = None
        if namespace == "hivevar":
            value = variables.get(name)
        elif namespace == "hiveconf":
            value = lookup_setting(name)
        if value is None:
            raise UndefinedVariable(name)
        return value

    for _ in range(max_rounds):
        if not REFERENCE.search(text):
            return text
        text = REFERENCE.sub(lambda m: value_of(m.group(1)), text)
    if REFERENCE.search(text):
        raise ExpansionDepth()
    return text


def expand_known(text: str, variables: Mapping[str, str], settings: Mapping[str, str], max_rounds: int = MAX_ROUNDS) -> tuple[str, bool]:
    """The text with references replaced where they have a value, and whether ``max_rounds`` rounds were enough."""
    values = {"hivevar": variables, "hiveconf": settings}

    def value_of(inner: str) -> str | None:
        namespace, name = split_reference(inner)
        return values.get(namespace, {}).get(name)

    def replaced(match: re.Match) -> str:
        value = value_of(match[1])
        return match[0] if value is None else value

    for left in range(max_rounds, -1, -1):
        if all(value_of(inner) is None for inner in REFERENCE.findall(text)):
            return text, True
        if left:
            text = REFERENCE.sub(replaced, text)
    return text, False


def expansion_result(
    text: str | None,
    variables: Mapping[str, str] | None,
    settings: Mapping[str, str] | None,
) -> tuple[str | None, str | None]:
    """``(expanded, error)`` without raising; used on table rows."""
    if text is None:
        return None, None
    try:
        return expand(text, variables, settings), None
    except (UndefinedVariable, ExpansionDepth) as exc:
        return None, str(exc)
