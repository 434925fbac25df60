"""Plan properties that matter at scale, read from Spark's physical plans."""

import pytest
from pyspark.sql import DataFrame

from conftest import tables
from levyrecon.plans import queries as q
from levyrecon.plans.levy import LevyPlan
from levyrecon.sources.tables import LevyInputs

# Queries that store their result return a plain scan, so the stages behind them are tested.
STAGES = ["charge_pairs", "register_lookup", "levied_legs", "levy_detail", "state_report", "category_summary"]

REPORTS = [
    "transfer_legs",
    "categorized_detail",
    "levy_detail_exclusions",
    "transfer_leg_exclusions",
    "state_report_history",
    "levy_collection_reconciliation",
    "merchant_totals_by_settlement_date",
    "dimension_key_audit",
    "customer_bvn_conflicts",
    "levy_charge_differences",
    "unlevied_credits",
    "levy_detail_restatement",
]


def _plan_text(df) -> str:
    """The formatted physical plan, as df.explain("formatted") prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _stage(spark, name):
    plan = LevyPlan(LevyInputs.from_dir(spark, tables("sf0.01")), "2023-11-19")
    stage = getattr(plan, name)
    return stage if isinstance(stage, DataFrame) else stage()


@pytest.mark.parametrize("name", STAGES + REPORTS)
def test_no_cartesian_product_and_no_python(spark, name):
    df = _stage(spark, name) if name in STAGES else getattr(q, name)(spark, tables("sf0.01"))
    plan = _plan_text(df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                     "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert operator not in plan


def test_run_date_reaches_the_ledger_scan(spark):
    assert "EqualTo(tran_date,2023-11-19)" in _plan_text(_stage(spark, "register_lookup"))


def test_transfer_scan_is_bounded_by_the_matched_dates(spark):
    df = q.transfer_legs(spark, tables("sf0.01"), run_date="2023-11-19")
    assert "Subquery subquery" in _plan_text(df)


def test_levy_pool_credits_are_not_shuffled_by_account(spark):
    physical = _plan_text(_stage(spark, "charge_pairs"))
    assert "BroadcastExchange" in physical
    assert "hashpartitioning(acid" not in physical.replace(" ", "")
