"""Grading invariants: stored rows whose grade contradicts their own numbers.

Each invariant is a predicate; a row violates it when the predicate is true.
SQL's three-valued logic is kept: a predicate that is NULL (for example on a
warm-up result with no value) is not a violation. All history is checked, and
repeated rows count each time. Every invariant over one table is a
conditional count in a single aggregate, so the fourteen checks cost three
scans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

c = F.col


def result_invariants() -> dict[str, Column]:
    """Invariants of stored rule results."""
    return {
        "inv_result_green": (c("result_rag") == "Green")
        & ((c("rule_result") >= c("amber_threshold")) | (c("rule_result") >= c("red_threshold"))),
        "inv_result_amber": (c("result_rag") == "Amber")
        & ((c("rule_result") < c("amber_threshold")) | (c("rule_result") >= c("red_threshold"))),
        "inv_result_red": (c("result_rag") == "Red") & (c("rule_result") < c("red_threshold")),
    }


def element_invariants() -> dict[str, Column]:
    """Invariants of stored column health."""
    return {
        "inv_element_green": (c("data_element_rag") == "Green") & (c("green_rules") != c("total_rules")),
        "inv_element_amber": (c("data_element_rag") == "Amber")
        & ((c("red_rules") > 0) | (c("amber_rules") == 0)),
        "inv_element_red": (c("data_element_rag") == "Red") & (c("red_rules") == 0),
    }


def table_invariants() -> dict[str, Column]:
    """Invariants of stored table health."""
    overall, element, load = c("overall_table_health"), c("data_element_table_health"), c("table_load_health")
    return {
        "inv_table_no_load": load.isNull() & (overall != element),
        "inv_load_green": (load == "Green") & (c("tl_green_rules") != c("tl_total_rules")),
        "inv_load_amber": (load == "Amber") & ((c("tl_red_rules") > 0) | (c("tl_amber_rules") == 0)),
        "inv_load_red": (load == "Red") & (c("tl_red_rules") == 0),
        "inv_overall_green": load.isNotNull()
        & (overall == "Green")
        & ((element != "Green") | (load != "Green")),
        "inv_overall_amber_source": (overall == "Amber") & (element != "Amber") & (load != "Amber"),
        "inv_overall_amber_no_red": (overall == "Amber") & ((element == "Red") | (load == "Red")),
        "inv_overall_red": (overall == "Red") & (element != "Red") & (load != "Red"),
    }


INVARIANT_GROUPS = (result_invariants, element_invariants, table_invariants)


def violation_counts(df: DataFrame, invariants: dict[str, Column]) -> DataFrame:
    """One row with a violation count per invariant, from a single scan."""
    return df.agg(*[F.count_if(pred).alias(name) for name, pred in invariants.items()])


def count_violations(df: DataFrame, name: str) -> DataFrame:
    """One row, ``violations``: rows of ``df`` breaking invariant ``name``."""
    for make in INVARIANT_GROUPS:
        group = make()
        if name in group:
            return df.agg(F.count_if(group[name]).alias("violations"))
    raise KeyError(name)


def violating_rows(df: DataFrame, name: str) -> DataFrame:
    """The rows breaking invariant ``name``, for inspection."""
    for make in INVARIANT_GROUPS:
        group = make()
        if name in group:
            return df.filter(group[name])
    raise KeyError(name)


def invariant_report(results: DataFrame, element_health: DataFrame, table_health: DataFrame) -> DataFrame:
    """(invariant, violations) for every invariant broken at least once."""
    parts = [
        (violation_counts(results, result_invariants()), result_invariants()),
        (violation_counts(element_health, element_invariants()), element_invariants()),
        (violation_counts(table_health, table_invariants()), table_invariants()),
    ]
    long = None
    for wide, group in parts:
        names = list(group)
        melted = wide.unpivot([], names, "invariant", "violations")
        long = melted if long is None else long.unionByName(melted)
    return long.filter(F.col("violations") > 0)
