"""The rule engine against a plain-Python evaluation of the same catalog, rule by rule."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pytest

from ragline import jobs
from ragline.sources.tables import TableFolder

AS_OF = dt.date(2024, 3, 31)
TRIM = " \t\u00a0"
INT = re.compile(r"[+-]?[0-9]+")


def trim(v):
    return None if v is None else v.strip(TRIM)


def parse(v):
    if v is not None and INT.fullmatch(v):
        x = int(v)
        return x if -(2**63) <= x < 2**63 else None
    return None


def r2(x):
    return float(np.rint(x * 100.0) / 100.0)


def grade(v, amber, red):
    if v is None:
        return "Green"
    return "Red" if v >= red else ("Amber" if v >= amber else "Green")


def run_sql(spark, text):
    """One rule query on its own: (value, error code)."""
    if text is None:
        return None, "QUERY_FAILED"
    cleaned = text.strip()
    if cleaned.endswith(";"):
        cleaned = cleaned[:-1].rstrip()
    try:
        rows = spark.sql(f"SELECT * FROM (\n{cleaned}\n) AS q LIMIT 1").collect()
    except Exception:
        return None, "QUERY_FAILED"
    if not rows:
        return None, "EMPTY_RESULT"
    cell = rows[0][0]
    if cell is None:
        return None, None
    try:
        value = float(cell)
    except (TypeError, ValueError):
        return None, None
    return (None if math.isnan(value) else value), None


def expected_outcomes(spark, folder):
    tf = TableFolder(spark, folder)
    spark = tf.rule_session()
    catalog = [r.asDict() for r in tf.read("rule_definition").collect()]
    history = [r.asDict() for r in tf.read("rule_results").distinct().collect()]
    rows = []
    for r in catalog:
        t = {k: (trim(v) if isinstance(v, str) and k not in ("numerator_sql", "denominator_sql") else v) for k, v in r.items()}
        rows.append(t)
    ids = [r["rule_id"] for r in rows]
    out = {}
    cache = {}

    def metric(text):
        if text not in cache:
            cache[text] = run_sql(spark, text)
        return cache[text]

    for r in rows:
        if r["status"] != "Active":
            continue
        rid, beh, tt = r["rule_id"], r["rule_behavior"], r["threshold_type"]
        amber, red = parse(r["amber_threshold"]), parse(r["red_threshold"])
        count = tt is not None and tt.lower() == "count"
        p2p = beh not in ("Standard", "Variance")
        err = None
        if ids.count(rid) > 1:
            err = "DUPLICATE_RULE_ID"
        elif amber is None or red is None:
            err = "THRESHOLD_INVALID"
        elif amber > red:
            err = "THRESHOLD_ORDER"
        elif beh == "Variance" and r["process_days"] is None:
            err = "PROCESS_DAYS_MISSING"
        elif (p2p or (beh == "Standard" and tt is not None and not count)) and r["denominator_sql"] is None:
            err = "DENOMINATOR_SQL_MISSING"
        elif beh != "Variance" and tt is None:
            err = "THRESHOLD_TYPE_MISSING"
        if err:
            out[rid] = (None, None, None, None, err)
            continue
        n, n_err = metric(r["numerator_sql"])
        if beh == "Variance":
            if n_err or n is None:
                out[rid] = (None, None, None, None, n_err or "NULL_NUMERATOR")
                continue
            past = sorted(
                (h for h in history if h["rule_id"].strip(TRIM) == rid and h["snapshot_date"] < AS_OF),
                key=lambda h: (h["snapshot_date"], h["run_seq"], h["execution_start"], h["execution_id"]),
                reverse=True,
            )
            window = int(r["process_days"])
            if len(past) < window:
                out[rid] = (n, None, None, "Green", None)
                continue
            vals = [h["numerator_result"] for h in past[:window] if h["numerator_result"] is not None]
            b = r2(sum(vals) / len(vals)) if vals else None
            if b is None:
                out[rid] = (None, None, None, None, "BASELINE_NULL")
            elif b == 0:
                out[rid] = (None, None, None, None, "BASELINE_ZERO")
            else:
                v = r2(100.0 * abs(n - b) / b)
                out[rid] = (n, b, v, grade(v, amber, red), None)
            continue
        if count:
            if n_err or n is None:
                out[rid] = (None, None, None, None, n_err or "NULL_NUMERATOR")
            else:
                out[rid] = (n, None, n, grade(n, amber, red), None)
            continue
        d, d_err = metric(r["denominator_sql"])
        err = n_err or d_err
        if not err and n is None:
            err = "NULL_NUMERATOR"
        if not err and d is None:
            err = "NULL_DENOMINATOR"
        if not err and p2p and n == 0:
            err = "ZERO_NUMERATOR"
        if not err and not p2p and d == 0:
            err = "ZERO_DENOMINATOR"
        if err:
            out[rid] = (None, None, None, None, err)
            continue
        v = r2(100.0 * (d / n)) if p2p else r2(100.0 * (n / d))
        out[rid] = (n, d, v, grade(v, amber, red), None)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_evaluate_rules_matches_rule_by_rule_python(spark, folder_name):
    from tests.conftest import data_root

    folder = f"{data_root()}/{folder_name}"
    want = expected_outcomes(spark, folder)
    got = {
        r["rule_id"]: (r["numerator_result"], r["denominator_result"], r["rule_result"], r["result_rag"], r["error_code"])
        for r in jobs.evaluate_rules(spark, folder, as_of=str(AS_OF)).collect()
    }
    assert got == want


def test_scalar_metrics_match_running_each_query_alone(spark, sf0001):
    got = {(r["rule_id"], r["role"]): (r["value"], r["error_code"]) for r in jobs.scalar_sql_metric_job(spark, sf0001).collect()}
    tf = TableFolder(spark, sf0001)
    texts = {}
    session = TableFolder(spark, sf0001).rule_session()
    for r in tf.read("rule_definition").collect():
        texts.setdefault(trim(r["rule_id"]), []).append(r)
    for (rid, role), value in got.items():
        (row,) = texts[rid]
        assert value == run_sql(session, row["numerator_sql"] if role == "numerator" else row["denominator_sql"]), (rid, role)


def test_scheduled_run_summary_matches_python(spark, sf0001):
    tf = TableFolder(spark, sf0001)
    outcomes = expected_outcomes(spark, sf0001)
    refresh = tf.read("refresh_metadata").collect()
    state = tf.read("table_run_state").collect()
    waiting = {(s["data_schema"], s["data_table"]) for s in state if s["table_processed_today"] == "N"}
    pending = {
        (e["dataset_id"], e["table_name"])
        for e in refresh
        if e["refreshed_today_flag"] == "Y"
        and e["refreshed_at"].date() == AS_OF
        and (e["dataset_id"], e["table_name"]) in waiting
    }
    owners = {}
    for r in tf.read("rule_definition").collect():
        t = {k: (trim(v) if isinstance(v, str) and k not in ("numerator_sql", "denominator_sql") else v) for k, v in r.asDict().items()}
        if t["status"] == "Active" and (t["data_schema"], t["data_table"]) in pending:
            owners.setdefault(t["rule_id"], t)
    sev = {"Green": 1, "Amber": 2, "Red": 3}
    names = {1: "Green", 2: "Amber", 3: "Red"}
    want = {}
    for rid, owner in owners.items():
        key = (owner["data_schema"], owner["data_table"])
        row = want.setdefault(key, {"attempted": 0, "ok": 0, "col": None, "load": None})
        row["attempted"] += 1
        n, d, v, rag, err = outcomes[rid]
        if err is None:
            row["ok"] += 1
            slot = "col" if owner["data_column"] is not None else "load"
            row[slot] = max(row[slot] or 0, sev[rag])
    expected = {
        k: (w["attempted"], w["ok"], w["attempted"] - w["ok"],
            None if w["col"] is None else names[max(w["col"], w["load"] or 0)])
        for k, w in want.items()
    }
    got = {
        (r["data_schema"], r["data_table"]): (r["rules_attempted"], r["rules_succeeded"], r["rules_failed"], r["overall_table_health"])
        for r in jobs.scheduled_quality_run(spark, sf0001, as_of=str(AS_OF)).collect()
    }
    assert got == expected
