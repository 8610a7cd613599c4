"""Physical plans stay on the JVM and read only what they need."""

from __future__ import annotations

import pytest

from cardsentry.plans import evaluation, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned(spark, small_dir):
    plan = _plan(reports.fraud_rate_by_channel(spark, small_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        for unused in ("merchant_city", "merchant_state", "zip", "mcc", "errors", "user_id"):
            assert f"{unused}#" not in line, unused


def test_score_filter_is_pushed_to_the_scan(spark, small_dir):
    plan = _plan(evaluation.current_scores(spark, small_dir))
    scans = [line for line in plan.splitlines() if "txn_scores" in line and "FileScan" in line]
    assert scans and "PushedFilters: [IsNotNull(model_name), EqualTo(model_name,gbt_balanced_v3)" in scans[0]
