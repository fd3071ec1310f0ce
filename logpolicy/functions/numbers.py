"""Strict parsing of numbers held as text, and plain printing of doubles.

Parsing accepts exactly an optional sign, digits and an optional fraction
after trimming white space; anything else (``NaN``, ``1e2``, ``1,024.50``,
``$12``) is null rather than an error, so ANSI mode stays on.

Printing gives the shortest round-trip decimal without exponent and with at
least one fraction digit, the form learners and oracles agree on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
WHOLE_PATTERN = r"^\s*[+-]?[0-9]+\s*$"


def trim_space(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, carriage returns, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal(c: Column) -> Column:
    """Text to double by the strict decimal rule; null when it does not parse."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))  # the cast skips white space


def parse_whole(c: Column, to: str = "int") -> Column:
    """Text to a whole number by the strict rule; null when it does not parse or overflows."""
    return F.when(c.rlike(WHOLE_PATTERN), c.try_cast(to))


def plain_double(c: Column) -> Column:
    """Shortest round-trip text of a double, never in exponent form.

    Spark prints 1e-4 as ``1.0E-4`` and 1e7 as ``1.0E7``; this shifts the
    decimal point of such output so both print as plain decimals.  The
    mantissa digits are those of the shortest representation, so no digit is
    invented or lost.
    """
    s = c.cast("string")
    m = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, m, 1)
    frac = F.regexp_extract(s, m, 3)
    digits = F.concat(F.regexp_extract(s, m, 2), F.when(frac == "0", F.lit("")).otherwise(frac))
    exp = F.regexp_extract(s, m, 4).try_cast("int")
    n = F.length(digits)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    whole = F.concat(sign, digits, F.repeat(F.lit("0"), exp + 1 - n), F.lit(".0"))
    split = F.concat(sign, F.substring(digits, 1, exp + 1), F.lit("."), F.substr(digits, exp + 2))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(~s.contains("E"), s)
        .when(exp < 0, small)
        .when(n <= exp + 1, whole)
        .otherwise(split)
    )


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))


def whole_text(c: Column) -> Column:
    """Text of a whole number (an integer column, or a double with no fraction)."""
    return c.cast("long").cast("string")
