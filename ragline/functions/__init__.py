"""Column expressions shared by every job."""

from ragline.functions.text import trim_ws, trim_columns, int_string, parse_threshold
from ragline.functions.grading import (
    GRADES,
    grade,
    severity,
    severity_ci,
    grade_of_severity,
    worst_of,
    r2,
    nan_to_null,
)
from ragline.functions.dates import utc_date

__all__ = [
    "trim_ws",
    "trim_columns",
    "int_string",
    "parse_threshold",
    "GRADES",
    "grade",
    "severity",
    "severity_ci",
    "grade_of_severity",
    "worst_of",
    "r2",
    "nan_to_null",
    "utc_date",
]
