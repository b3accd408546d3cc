"""Pattern predicates compiled from rules into native Column expressions."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.functions.regex import to_java

WORD_CHARS = "A-Za-z0-9_"


# Characters that make a pattern more than a plain literal.
_REGEX_META = set("\\.^$*+?()[]{}|")
# Parts of a pattern: an escape, a character class, a repeat count, or any one character.
_PART = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\{[\d,]+\}|.", re.DOTALL)
# Groups that set flags, such as (?i), under which a text can match without holding the pattern's letters.
_FLAGS = re.compile(r"\(\?[^P:=!<>]")


def literal_alternatives(pattern: str, caseless: bool = False) -> list[str] | None:
    """The literals of a pattern that is a plain literal or an alternation of literals.

    Such a pattern matches exactly when the text contains one of them, so it can be tested
    with a byte search instead of the regex engine. ``None`` for any other pattern, and for
    a case-blind pattern holding characters that have case variants.
    """
    parts = pattern.split("|")
    for part in parts:
        if any(c in _REGEX_META for c in part):
            return None
        if caseless and any(c.lower() != c or c.upper() != c for c in part):
            return None
    return parts


def needed_text(pattern: str) -> str:
    """The longest plain text outside groups that every match of a pattern holds; empty if none is certain."""
    if _FLAGS.search(pattern):
        return ""
    pieces, depth = [""], 0
    for part in _PART.findall(pattern):
        nested = part[0] == "[" and "[" in part[1:]
        if nested or (part[0] == "\\" and part[1].isalnum() and part[1] not in "dDwWsSbB") or (part == "|" and not depth):
            return ""
        if part in ("(", ")"):
            depth += 1 if part == "(" else -1
            pieces.append("")
        elif depth:
            continue
        elif part in ("*", "?") or part[0] == "{":
            pieces[-1] = pieces[-1][:-1]
            pieces.append("")
        elif part in (".", "^", "$", "+") or len(part) > 1:
            pieces.append("")
        else:
            pieces[-1] += part
    return max(pieces, key=len)


def may_match(text: Column, patterns) -> Column:
    """False where the text lacks plain text that one of the patterns needs.

    A search for plain text costs a small part of a regular expression, so this goes before
    a rule whose sender and text patterns rarely match.
    """
    tests = []
    for pattern in patterns:
        if literal_alternatives(pattern) is not None:
            tests.append(found(text, pattern))
        elif needed := needed_text(pattern):
            tests.append(F.coalesce(text.contains(F.lit(needed)), F.lit(False)))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def found(text: Column, pattern: str, caseless: bool = False) -> Column:
    """Pattern searched anywhere in the text; NULL text never matches."""
    if pattern == ".":
        # Any character but a newline: decided by the first character unless it is one.
        first = F.substring(text, 1, 1)
        quick = (F.length(text) > 0) & ((first != F.lit("\n")) | text.rlike(to_java(pattern, caseless)))
        return F.coalesce(quick, F.lit(False))
    literals = literal_alternatives(pattern, caseless)
    if literals is not None:
        hit = reduce(lambda a, b: a | b, [text.contains(lit) for lit in literals])
        return F.coalesce(hit, F.lit(False))
    return F.coalesce(text.rlike(to_java(pattern, caseless)), F.lit(False))


def all_found(text: Column, patterns, veto: str | None = None) -> Column:
    """Every required pattern matches and the veto (if any) does not."""
    cond = reduce(lambda a, b: a & b, [found(text, p) for p in patterns])
    if veto is not None:
        cond = cond & ~found(text, veto)
    return cond


def any_column_matches(columns: list[Column], pattern: str, caseless: bool = False) -> Column:
    """One pattern against several columns; NULL columns do not match."""
    return reduce(lambda a, b: a | b, [found(c, pattern, caseless) for c in columns])


def non_empty(text: Column) -> Column:
    return F.coalesce(F.length(text) > 0, F.lit(False))


def pattern_filter(df: DataFrame, text: str, all_of: list[str], veto: str | None = None) -> DataFrame:
    return df.filter(all_found(F.col(text), all_of, veto))


def java_quote(literal: str) -> str:
    """A Java regex matching ``literal`` exactly."""
    if "\\E" not in literal:
        return "\\Q" + literal + "\\E"
    return "".join(c if c.isalnum() else "\\" + c if c.isascii() else c for c in literal)


def sender_gate(mode: str, sender: str, app: Column, raw: Column) -> Column:
    """A rule's sender condition over the cleaned and the raw sender.

    ``any``: either sender is non-empty. ``exact``: either sender equals the rule's sender.
    ``pattern``: the rule's sender is searched case-blind in either. NULL never matches.
    """
    if mode == "any":
        return non_empty(app) | non_empty(raw)
    if mode == "exact":
        return F.coalesce(app == F.lit(sender), F.lit(False)) | F.coalesce(
            raw == F.lit(sender), F.lit(False)
        )
    if mode == "pattern":
        return found(app, sender, caseless=True) | found(raw, sender, caseless=True)
    raise ValueError(f"unknown sender mode {mode!r}")


def once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that later filters cannot copy them.

    A filter on a projected rule expression would otherwise be pushed below the projection
    with the expression inlined, evaluating every pattern twice. A generator is a barrier
    to that rewrite, and the one-element array keeps the row count unchanged.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
