"""Scalar column functions: price moves, percent labels, dates, encodings, hashing.

All of them build native Catalyst expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"\A-?[0-9]+\z"
NUMBER_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_move(open_: Column | str, close: Column | str) -> Column:
    """``|(open - close) / open|`` as a double.

    Null when open is null or zero or close is null, so such rows never rank.
    """
    o, c = _col(open_).cast("double"), _col(close).cast("double")
    return F.when(o.isNotNull() & (o != 0) & c.isNotNull(), F.abs((o - c) / o))


def signed_move_percent(open_: Column | str, close: Column | str) -> Column:
    """``|open - close| / open * 100``: the absolute value covers the numerator only.

    With a negative open the result is negative, while :func:`relative_move`
    (used for ranking) is always non-negative.
    """
    o, c = _col(open_).cast("double"), _col(close).cast("double")
    return F.when(o.isNotNull() & (o != 0) & c.isNotNull(), F.abs(o - c) / o * F.lit(100.0))


def truncate_places(x: Column | str, places: int = 2) -> Column:
    """Cut ``x`` toward zero to ``places`` decimals, without rounding.

    Written as ``floor(x * 10^p) / 10^p`` (``ceil`` for negatives) in double
    arithmetic, which is what the published percent labels use.
    """
    v = _col(x).cast("double")
    scale = F.lit(float(10**places))
    return F.when(v >= 0, F.floor(v * scale) / scale).otherwise(F.ceil(v * scale) / scale)


def percent_label(x: Column | str, places: int = 2) -> Column:
    """Render a truncated percentage as text with exactly ``places`` decimals and ``%``.

    ``45.139`` becomes ``45.13%`` and ``50`` becomes ``50.00%``; null stays null.
    """
    t = truncate_places(x, places)
    return F.concat(t.cast(f"decimal(38,{places})").cast("string"), F.lit("%"))


def year_of(c: Column | str) -> Column:
    """Calendar year of a date as an int."""
    return F.year(_col(c)).cast("int")


def cast_columns(df, types: dict[str, str], strict: bool = False):
    """Cast the named columns; other columns stay as they are.

    Text that does not convert becomes null, or fails the job with
    ``strict`` (a plain cast under ANSI mode).
    """
    out = []
    for name in df.columns:
        if name in types:
            c = F.col(name)
            out.append((c.cast(types[name]) if strict else c.try_cast(types[name])).alias(name))
        else:
            out.append(F.col(name))
    return df.select(*out)


def is_integer_text(c: Column | str) -> Column:
    """True for text that is an optional minus sign and digits 0-9 and fits a bigint; null for null."""
    return _col(c).rlike(INTEGER_TEXT) & _col(c).try_cast("bigint").isNotNull()


def is_number_text(c: Column | str) -> Column:
    """True for text that is an integer, optionally with a point and more digits; null for null.

    A cast alone would also take ``22f``, ``3d``, ``1e3``, ``NaN`` and surrounding spaces for numbers.
    """
    return _col(c).rlike(NUMBER_TEXT)


def binary_encode(c: Column | str, zero_value: str) -> Column:
    """0.0 on an exact match with ``zero_value``, 1.0 for anything else (null and empty included)."""
    v = _col(c)
    return F.when(v.eqNullSafe(F.lit(zero_value)), F.lit(0.0)).otherwise(F.lit(1.0))


def fill_missing(c: Column | str, value: float = 0.0) -> Column:
    """Replace a missing number with a constant (zero by default), not with a mean."""
    return F.coalesce(_col(c), F.lit(value))


def round_half_up(p: Column | str) -> Column:
    """Turn a probability into a 0/1 label; exactly 0.5 becomes 1."""
    return F.when(_col(p) >= F.lit(0.5), F.lit(1.0)).otherwise(F.lit(0.0))


def seeded_bucket(seed: int | str, key: Column | str) -> Column:
    """A 32-bit hash of ``seed`` and ``key``: the first 8 hex digits of ``md5('seed:key')``.

    It depends on the seed and the key alone, never on partitioning, order or
    other rows, and is easy to reproduce in any SQL engine.
    """
    text = F.concat(F.lit(f"{seed}:"), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
