"""Matching of free-text names that vary in case and trailing spaces.

Names typed by hand (city and pollutant names) come in several spellings:
``Norvale``, ``NORVALE``, ``norvale ``.  Two spellings name the same thing when
they are equal after dropping trailing spaces and ignoring case.  Leading
spaces and every other character still count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The spelling with trailing spaces removed (leading spaces kept)."""
    return F.rtrim(_col(c))


def canonical_key(c: Column | str) -> Column:
    """Grouping key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(_col(c)))


def matches_ignore_case(c: Column | str, value: str) -> Column:
    """True where the name equals ``value`` ignoring case and trailing spaces."""
    return canonical_key(c) == F.lower(F.rtrim(F.lit(value)))


def contains_ignore_case(c: Column | str, needle: str) -> Column:
    """True where the text contains ``needle`` ignoring case; no wildcards.

    A dot in ``needle`` is a literal dot, so ``PM2.5`` does not match
    ``PM2x5`` or ``PM25``.
    """
    return F.contains(F.lower(_col(c)), F.lit(needle.lower()))
