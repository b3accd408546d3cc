"""Python-style rule patterns, evaluated by Spark's Java regex engine.

Rule packs are written for Python's ``re`` module. Spark evaluates ``rlike`` and
``regexp_extract`` with ``java.util.regex``, whose defaults differ in a few places:

* ``.`` stops at any line terminator in Java, only at ``\\n`` in Python  -> flag ``d``
* ``\\d``, ``\\w``, ``\\s`` and case folding are ASCII in Java, Unicode in Python -> flag ``U``
* ``(?P<name>...)``, ``(?P=name)`` and ``{,n}`` are Python-only spellings.

``to_java`` rewrites those spellings and prefixes the flags, so a pattern matches the same
text under Spark as under Python. Patterns always travel through the Column API as
literals, never through SQL text.
"""

from __future__ import annotations

import re

# Inline flags that make java.util.regex behave like Python's re on str patterns:
# d = UNIX_LINES ('.' excludes only '\n'), U = UNICODE_CHARACTER_CLASS (implies Unicode case).
TEXT_FLAGS = "(?dU)"
CASELESS_FLAGS = "(?idU)"

_NAMED_GROUP = re.compile(r"\(\?P<")
_NAMED_BACKREF = re.compile(r"\(\?P=(\w+)\)")
_OPEN_LOWER_BOUND = re.compile(r"(?<!\\)\{,(\d+)\}")


class RulePatternError(ValueError):
    """A rule carries a pattern that cannot be compiled."""


def to_java(pattern: str, caseless: bool = False) -> str:
    """Rewrite a Python-style pattern for Spark's regex functions."""
    body = _NAMED_GROUP.sub("(?<", pattern)
    body = _NAMED_BACKREF.sub(r"\\k<\1>", body)
    body = _OPEN_LOWER_BOUND.sub(r"{0,\1}", body)
    return (CASELESS_FLAGS if caseless else TEXT_FLAGS) + body


def check_python(pattern: str, rule: str, field: str, min_groups: int = 0) -> None:
    """Compile with Python's ``re`` and name the rule when the pattern is bad."""
    try:
        compiled = re.compile(pattern)
    except re.error as exc:
        raise RulePatternError(f"rule {rule}: {field} {pattern!r} does not compile: {exc}") from exc
    if compiled.groups < min_groups:
        raise RulePatternError(
            f"rule {rule}: {field} {pattern!r} has {compiled.groups} groups, needs {min_groups}"
        )


_CHECKED: set[tuple[str, tuple]] = set()


def check_java(spark, patterns: list[tuple[str, str, str]]) -> None:
    """Compile every translated pattern in one Spark job; name the rule that fails.

    ``patterns`` holds ``(rule, field, java_pattern)`` triples. A pack already checked in
    this application is not checked again.
    """
    if not patterns:
        return
    try:
        app = spark.sparkContext.applicationId
    except Exception:
        app = spark.conf.get("spark.app.id", "")
    key = (app, tuple(p for _, _, p in patterns))
    if key in _CHECKED:
        return
    from pyspark.sql import functions as F

    df = spark.createDataFrame(patterns, "rule string, field string, pattern string")
    try:
        df.select(F.expr("'' rlike pattern").alias("ok")).collect()
    except Exception as exc:
        text = str(exc)
        for rule, field, pat in patterns:
            if pat in text:
                raise RulePatternError(f"rule {rule}: {field} {pat!r} rejected by Spark") from exc
        raise RulePatternError(f"a rule pattern is rejected by Spark: {text[:500]}") from exc
    _CHECKED.add(key)
