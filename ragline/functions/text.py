"""Text clean-up for the hand-kept rule catalog."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends of catalog fields: space, tab, no-break space.
TRIM_CHARS = " \t\u00a0"

# An integer threshold: an optional sign followed by ASCII digits only.
INT_PATTERN = r"\A[+-]?[0-9]+\z"


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and no-break spaces.

    NULL stays NULL, an all-blank value becomes '' and case is kept.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(TRIM_CHARS))


def trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the given string columns in place, keeping column order."""
    return df.withColumns({name: trim_ws(name) for name in columns})


def int_string(c: Column | str) -> Column:
    """True when the value is an optionally signed string of digits."""
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(INT_PATTERN)


def parse_threshold(c: Column | str) -> Column:
    """Parse a trimmed threshold string as BIGINT; NULL when it is not an integer.

    '07' is 7; '2.5', '1e2', '5%' and '' are NULL, and so is a value too large
    for a BIGINT.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(int_string(col), col.try_cast("bigint"))
