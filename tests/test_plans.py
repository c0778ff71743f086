"""Physical plans stay on the JVM: no Python UDFs, no cartesian products or nested-loop joins."""

from __future__ import annotations

import os

import pytest

from orderclean.plans import analysis, audits, timeline

JOBS = [
    audits.overpayments,
    audits.price_mismatches,
    audits.check_foreign_keys,
    audits.dup_product_identity,
    timeline.date_scorecard,
    timeline.date_scorecard_by_entity,
    timeline.fix_ship_date_from_order,
    timeline.late_signups,
    analysis.brand_spelling_variants,
    analysis.delivery_time_quantiles,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cartesian_steps(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for step in FORBIDDEN:
        assert step not in plan, step


def test_scans_read_only_needed_columns(spark, data_dir):
    df = audits.overpayments(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "payment_method" not in plan and "currency" not in plan and "discount" not in plan
