"""Learner tokens and feature structs.

A categorical feature becomes the token ``name_value`` (spaces removed, and
``:``, ``|``, tab and newline, which would break the text layout, replaced by
``_``); a numeric feature becomes ``name:value``.  The same features as
``struct<name, value>`` form the namespaces of the candidate table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logpolicy.functions.numbers import plain_double, whole_text

FEATURE_TYPE = "array<struct<name:string,value:double>>"


def clean_value(c: Column) -> Column:
    """A categorical value made safe for the text layout."""
    return F.regexp_replace(F.regexp_replace(c, " ", ""), "[:|\t\n]", "_")


def categorical_name(name: str, c: Column) -> Column:
    """``name_value``, the name of a categorical feature; null for a null value."""
    return F.concat(F.lit(f"{name}_"), clean_value(c))


def categorical_token(name: str, c: Column) -> Column:
    """``name_value`` or ``''`` for a null value."""
    return F.coalesce(categorical_name(name, c), F.lit(""))


def number_text(c: Column, whole: bool = False) -> Column:
    return whole_text(c) if whole else plain_double(c)


def numeric_token(name: str, c: Column, whole: bool = False) -> Column:
    """``name:value`` or ``''`` for a null value; zeros are kept."""
    return F.coalesce(F.concat(F.lit(f"{name}:"), number_text(c, whole)), F.lit(""))


def feature(name: Column | str, value: Column | float) -> Column:
    n = F.lit(name) if isinstance(name, str) else name
    v = value if isinstance(value, Column) else F.lit(float(value))
    return F.struct(n.alias("name"), v.cast("double").alias("value"))


def features(*items: tuple[Column | str, Column | float | None]) -> Column:
    """An array of features in the given order, leaving out null values.

    Each item is ``(name, value)``; an item whose value is null is omitted.
    """
    parts = []
    for name, value in items:
        parts.append(F.when(value.isNotNull(), F.array(feature(name, value))).otherwise(F.array().cast(FEATURE_TYPE))
                     if isinstance(value, Column) else F.array(feature(name, value)))
    if not parts:
        return F.array().cast(FEATURE_TYPE)
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def join_tokens(tokens: list[Column]) -> Column:
    """Each token followed by one space, empty tokens included."""
    return F.concat(*[F.concat(t, F.lit(" ")) for t in tokens])
