"""Column expressions for codes, keys and location patterns.

The warehouse database compares text case-insensitively and ignores trailing
spaces, so ``'released  '`` equals ``'RELEASED'``.  Spark compares bytes, so the
loader folds every code and key to one spelling (upper case, trailing spaces
removed) and the reports compare against upper-case literals.  All helpers
build JVM-side expressions; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """A status or type code: trimmed and upper case."""
    return F.upper(F.trim(col_of(c)))


def key(c: str | Column) -> Column:
    """A text key (order, item, carton, label, location): trailing spaces removed, upper case."""
    return F.upper(F.rtrim(col_of(c)))


def any_of(conditions: Iterable[Column]) -> Column:
    conds = list(conditions)
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def all_of(conditions: Iterable[Column]) -> Column:
    conds = list(conditions)
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def starts_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the value starts with one of the prefixes (NULL stays NULL)."""
    column = col_of(c)
    return any_of(column.startswith(p) for p in prefixes)


def contains_any(c: str | Column, parts: Iterable[str]) -> Column:
    column = col_of(c)
    return any_of(column.contains(p) for p in parts)


def isin_codes(c: str | Column, values: Iterable[str]) -> Column:
    """``c IN (values)``; NULL fails both this and its negation, as in SQL."""
    return col_of(c).isin([v.upper() for v in values])


def not_in_codes(c: str | Column, values: Iterable[str]) -> Column:
    """``c NOT IN (values)``, which is NULL (so filtered out) for a NULL code."""
    return ~col_of(c).isin([v.upper() for v in values])


def quoted_key(c: str | Column) -> Column:
    """``'value',`` for pasting into a key list; a NULL value gives ``'',``."""
    return F.concat(F.lit("'"), F.coalesce(col_of(c), F.lit("")), F.lit("',"))

