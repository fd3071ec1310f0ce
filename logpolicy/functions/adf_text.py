"""Edits of ADF text lines.

Text written by a CSV writer with quoting switched off wraps each record in
NUL characters and needs ``$`` marks to keep blank lines; learners need both
removed.  Labels ``action:outcome:prob`` at the start of a line carry raw
outcomes that learners read as costs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading label X:Y:Z and the space after it; no part holds a space, ':' or '|'.
LABEL_PATTERN = r"^([^ :|\x00]+):([^ :|\x00]+):([^ :|\x00]+) "


def strip_markers(c: Column) -> Column:
    """Remove every ``$`` and NUL character, wherever it sits."""
    return F.regexp_replace(c, "[$\\x00]", "")


def relabel_costs(c: Column, success: str = "-1", failure: str = "1") -> Column:
    """Rewrite the outcome of a leading label as a cost: ``1`` -> success cost, ``0`` -> failure cost.

    Only the middle field of a label at the very start of the line changes;
    colons inside feature tokens are never touched.
    """
    y = F.regexp_extract(c, LABEL_PATTERN, 2)
    has = c.rlike(LABEL_PATTERN)
    rest = F.substr(c, F.length(F.regexp_extract(c, LABEL_PATTERN, 0)) + 1)
    label = F.concat(
        F.regexp_extract(c, LABEL_PATTERN, 1), F.lit(":"),
        F.when(y == "1", F.lit(success)).when(y == "0", F.lit(failure)).otherwise(y),
        F.lit(":"), F.regexp_extract(c, LABEL_PATTERN, 3), F.lit(" "),
    )
    return F.when(has, F.concat(label, rest)).otherwise(c)


def drop_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")
