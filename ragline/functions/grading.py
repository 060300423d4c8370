"""Red / Amber / Green grading and the rounding that decides it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grades from best to worst; a grade's severity is its position plus one.
GRADES = ("Green", "Amber", "Red")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grade(value: Column | str, amber: Column | str, red: Column | str) -> Column:
    """Higher is worse and both bounds are inclusive; a NULL value is Green.

    Equal thresholds make Amber unreachable because Red is tested first.
    """
    v, a, r = _col(value), _col(amber), _col(red)
    return (
        F.when(v.isNull(), F.lit("Green"))
        .when(v >= r, F.lit("Red"))
        .when(v >= a, F.lit("Amber"))
        .otherwise(F.lit("Green"))
    )


def severity(g: Column | str) -> Column:
    """1, 2 or 3 for exactly 'Green', 'Amber' or 'Red'; NULL for anything else."""
    c = _col(g)
    return (
        F.when(c == "Green", F.lit(1))
        .when(c == "Amber", F.lit(2))
        .when(c == "Red", F.lit(3))
    )


def severity_ci(g: Column | str) -> Column:
    """Severity ignoring case, where any value other than red or amber is Green."""
    c = F.lower(_col(g))
    return F.when(c == "red", F.lit(3)).when(c == "amber", F.lit(2)).otherwise(F.lit(1))


def grade_of_severity(s: Column | str) -> Column:
    """Map a severity back to its grade name; NULL stays NULL."""
    c = _col(s)
    return (
        F.when(c >= 3, F.lit("Red"))
        .when(c == 2, F.lit("Amber"))
        .when(c.isNotNull(), F.lit("Green"))
    )


def worst_of(*grades: Column | str) -> Column:
    """The worst of several exact grades, skipping NULLs (NULL when all are NULL)."""
    return grade_of_severity(F.greatest(*[severity(g) for g in grades]))


def r2(x: Column | str) -> Column:
    """Round a double to two decimals, ties to even, by scaling by 100.

    This is NumPy's rounding: ``rint(x * 100) / 100``. Spark's ``round`` and
    ``bround`` work on the decimal value and can differ on ties such as 1.015.
    """
    return F.rint(_col(x).cast("double") * F.lit(100.0)) / F.lit(100.0)


def nan_to_null(x: Column | str) -> Column:
    """NaN read as a missing value."""
    c = _col(x)
    return F.when(~F.isnan(c), c)
