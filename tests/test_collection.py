"""Uncollected and wrongly charged levy, and restated detail, worked out by hand."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from golden import RUN_DATE, golden_inputs
from levyrecon.functions.dates import RunDates
from levyrecon.operators.collection import levy_charge_differences, unlevied_credits
from levyrecon.plans.levy import LEG_COLUMNS, LevyPlan
from levyrecon.plans.restatement import levy_detail_restatement, restated_plans


def test_charges_that_differ_from_the_levy_due(spark):
    i = golden_inputs(spark)
    # S1 takes 20 for one levied credit; S6 and S10 take levy for none. Every leg comes twice.
    is_s1 = (F.col("tran_id") == "S1") & (F.col("part_tran_type") == "D")
    amount = F.when(is_s1, F.lit(20)).otherwise(F.col("tran_amt")).cast("decimal(18,2)")
    ledger = i.ledger.withColumn("tran_amt", amount)
    rows = levy_charge_differences(ledger.union(ledger), i.account_master, i.levy_register)
    got = {
        (r.tran_id, r.foracid, r.charged, r.levied_credits, r.levy_due, r.difference)
        for r in rows.collect()
    }
    d = Decimal
    assert got == {
        ("S1", "1000000001", d(20), 1, d(50), d(-30)),
        ("S6", "1000000001", d(50), 0, d(0), d(50)),
        ("S10", "1000000001", d(100), 0, d(0), d(100)),
    }


def test_credits_without_collected_levy(spark):
    i = golden_inputs(spark)
    register = i.levy_register.where("tran_id <> 'T1'")

    def reasons(**amount):
        rows = unlevied_credits(i.ledger.union(i.ledger), i.account_dim, register, **amount)
        return sorted((r.tran_id, r.part_tran_srl_num, r.account_no, r.reason) for r in rows.collect())

    t1 = ("T1", "2", "1000000001", "NOT_REGISTERED")
    assert reasons() == [t1, ("T6", "2", "1000000001", "NOT_COLLECTED")]
    assert reasons(min_amount="13000.01") == [t1]


def test_late_postings_restate_the_detail(spark):
    i = golden_inputs(spark)
    # Posted a day late: the credit of T1, and the clearing account's debit of T2, without
    # which Ada's account counts as its sender.
    late = F.concat("tran_id", "part_tran_srl_num").isin("T12", "T21")
    posted = F.when(late, F.lit(dt.datetime(2023, 11, 20))).otherwise(F.col("pstd_date"))
    ledger = i.ledger.withColumn("pstd_date", posted.cast("timestamp_ntz"))
    rows = levy_detail_restatement(replace(i, ledger=ledger), RunDates.of(RUN_DATE)).collect()
    assert sorted((r.change, r.tran_id, r.sender_account_name) for r in rows) == [
        ("ADDED", "T1", "Bolt Ltd"),
        ("ADDED", "T2", "Clearing"),
        ("REMOVED", "T2", "Ada"),
    ]
    assert levy_detail_restatement(i, RunDates.of(RUN_DATE)).count() == 0
    # Only the transfers that a late posting touches are worked out twice.
    for plan in restated_plans(replace(i, ledger=ledger), RunDates.of(RUN_DATE)):
        assert {r.tran_id for r in plan.transfer_legs.collect()} == {"T1", "T2"}


def test_late_charges_restate_the_detail(spark):
    i = golden_inputs(spark)
    # The levy of one charge is posted a day late, so the first report lacks what it was collected for.
    late = (F.col("tran_id") == "S1") & (F.col("part_tran_type") == "C")
    posted = F.when(late, F.lit(dt.datetime(2023, 11, 20))).otherwise(F.col("pstd_date"))
    ledger = i.ledger.withColumn("pstd_date", posted.cast("timestamp_ntz"))
    rows = levy_detail_restatement(replace(i, ledger=ledger), RunDates.of(RUN_DATE)).collect()
    assert [(r.change, r.tran_id) for r in rows] == [("ADDED", "T1")]


def test_stored_legs_hold_what_the_detail_reads(spark):
    i = golden_inputs(spark)
    legs = LevyPlan(i, RUN_DATE).transfer_legs
    assert legs.columns == LEG_COLUMNS
    told = legs.where("tran_particular IS NOT NULL")
    assert told.count() == told.where("part_tran_type = 'C' AND pstd_user_id = 'CDCI'").count() > 0
