"""Tokenizing text lines, as column expressions.

A token boundary is one single whitespace character from the set space, tab,
line feed, vertical tab, form feed and carriage return (Java regex ``\\s``).
Every other character, the non-breaking space included, belongs to a token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"


def split_tokens(line: str | Column) -> Column:
    """Tokens of a line with leading and inner empty tokens kept.

    Trailing empty tokens are dropped, so ``' a  b  '`` gives
    ``['', 'a', '', 'b']``; an empty line gives ``['']`` and a whitespace-only
    line gives ``[]``.  Case and punctuation are kept.
    """
    line = F.col(line) if isinstance(line, str) else line
    trimmed = F.regexp_replace(line, WHITESPACE_CLASS + "+\\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS, -1))
    )


def words(line: str | Column) -> Column:
    """Non-empty tokens only."""
    return F.filter(split_tokens(line), lambda t: t != "")
