"""The reconciliation on a hand-made bank whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from golden import RUN_DATE, expected_detail, golden_inputs
from levyrecon.operators import audits, merchants
from levyrecon.plans.levy import LevyPlan


@pytest.fixture(scope="module")
def plan(spark):
    return LevyPlan(golden_inputs(spark), RUN_DATE)


def test_stage_counts(plan):
    assert plan.charge_pairs.count() == 11  # S8 has two credits and two debits: 2 x 2 pairs
    assert plan.register_match.count() == 9
    assert plan.transfer_legs.count() == 15
    assert plan.transfer_sender.count() == 7
    assert plan.levy_detail.count() == 6


def test_charge_debits_are_the_paired_debits(plan):
    paired = {
        (r.dr_tran_id, r.dr_part_tran_srl_num)
        for r in plan.charge_pairs.select("dr_tran_id", "dr_part_tran_srl_num").collect()
    }
    linear = {
        (r.tran_id, r.part_tran_srl_num)
        for r in plan.charge_debits.select("tran_id", "part_tran_srl_num").collect()
    }
    assert linear == paired


def test_levy_detail_rows(plan):
    rows = plan.levy_detail.collect()
    got = {
        (
            r.tran_id,
            r.part_tran_srl_num,
            r.receiving_bank_account_number,
            r.receiving_bank_account_name,
            r.receiving_bvn,
            r.sender_account_number,
            r.sender_account_name,
            r.sender_bvn,
            r.payment_type,
            r.date_of_transaction,
            r.amount,
            r.account_type,
        )
        for r in rows
    }
    assert got == expected_detail()
    assert {(r.week_date, r.account_class, r.country, r.le_book) for r in rows} == {
        (RUN_DATE, 3, "NG", "01")
    }


def test_state_report(plan):
    got = {
        (r.state, r.corporate, r.individual, r.transaction_count, r.cumulative_amount_charged)
        for r in plan.state_report().collect()
    }
    assert got == {("Kano", 2, 0, 2, 100), ("Lagos", 0, 3, 3, 150), ("NA", 0, 1, 1, 50)}


def test_category_by_date(plan):
    got = {
        (r.category, r.count_txn, r.volume_txn, r.date_of_transaction)
        for r in plan.category_by_date.collect()
    }
    assert got == {
        ("CASH", 1, 50, RUN_DATE),
        ("INTERBANK", 1, 50, dt.date(2023, 11, 18)),
        ("INTRABANK", 3, 150, RUN_DATE),
        ("WEB", 1, 50, RUN_DATE),
    }


def test_category_summary(plan):
    got = {(r.category, r.count_txn, r.volume_txn) for r in plan.category_summary().collect()}
    assert got == {
        ("CASH", Decimal("1.0000"), Decimal("50.00")),
        ("INTERBANK", Decimal("1.0000"), Decimal("50.00")),
        ("INTRABANK", Decimal("3.0000"), Decimal("150.00")),
        ("POS_MERCHANT", Decimal("2.5000"), Decimal("125.00")),
        ("WEB", Decimal("1.0000"), Decimal("50.00")),
        ("WEB_MERCHANT", None, None),
    }


def test_merchant_settlement_dates(spark):
    inputs = golden_inputs(spark)
    legs = merchants.merchant_legs(inputs.ledger, inputs.account_master)
    got = {
        (r.tran_id, r.settlement_date) for r in merchants.merchant_settlement_dates(legs).collect()
    }
    assert got == {("M1", dt.date(2023, 11, 18)), ("M2", dt.date(2019, 11, 17))}


def test_exclusions_explain_every_missing_entry(plan):
    excl = audits.levy_detail_exclusions(
        plan.register_match,
        plan.levy_detail,
        plan.transfer_legs,
        plan.sender_profile,
        plan.inputs.account_dim,
    )
    got = {(r.tran_id, r.reason) for r in excl.collect()}
    # T5's receiver is a loan account; T7's credit has a NULL delete flag.
    assert got == {("T5", "INELIGIBLE_ACCOUNT"), ("T7", "NO_CREDIT_LEG")}


def test_unmatched_charges(plan):
    rows = audits.unmatched_levy_charges(plan.charge_debits, plan.inputs.levy_register).collect()
    assert {r.dr_tran_id for r in rows} == {"S6"}  # its register entry was not collected


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_linear_pairing_equals_all_pairs_on_samples(spark, sample):
    from conftest import tables
    from levyrecon.functions.dates import RunDates
    from levyrecon.sources.tables import LevyInputs

    inputs = LevyInputs.from_dir(spark, tables(sample))
    month = LevyPlan(inputs, RunDates.of("2023-10-01", "2023-10-31"))
    pairs = month.charge_pairs
    assert pairs.count() > month.charge_debits.count()  # batch charges fan out
    paired = pairs.select("dr_tran_date", "dr_tran_id", "dr_part_tran_srl_num", "dr_acid")
    linear = month.charge_debits.select("tran_date", "tran_id", "part_tran_srl_num", "acid")
    paired, linear = paired.distinct(), linear.distinct()
    assert sorted(map(tuple, paired.collect())) == sorted(map(tuple, linear.collect()))
