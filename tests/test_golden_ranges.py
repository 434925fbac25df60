"""Range reports and exceptions on the hand-made bank, whose day comes again twelve days later."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from golden import RUN_DATE, golden_inputs
from levyrecon.functions.dates import RunDates
from levyrecon.operators import audits, reports
from levyrecon.plans import history
from levyrecon.plans.levy import LevyPlan

AGAIN = dt.date(2023, 12, 1)
DAYS = RunDates.of("2023-11-18", "2023-12-01")


@pytest.fixture(scope="module")
def bank(spark):
    i = golden_inputs(spark)

    def twice(df):
        moved = {f.name: (F.col(f.name) + F.expr("INTERVAL 12 DAYS")).cast(f.dataType) for f in df.schema if f.dataType.typeName() in ("date", "timestamp_ntz")}
        return df.unionByName(df.withColumns(moved))

    return replace(i, ledger=twice(i.ledger), levy_register=twice(i.levy_register))


@pytest.fixture(scope="module")
def plan(bank):
    return LevyPlan(bank, DAYS)


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=str)


def on_both_days(*found):
    return sorted(((day, *r) for day in (RUN_DATE, AGAIN) for r in found), key=str)


def test_state_report_history(bank):
    report = history.state_report_history(bank, DAYS)
    columns = ["datee", "state", "corporate", "individual", "transaction_count", "cumulative_amount_charged"]
    assert rows(report, *columns) == on_both_days(("Kano", 2, 0, 2, 100), ("Lagos", 0, 3, 3, 150), ("NA", 0, 1, 1, 50))


def test_state_category_report(plan, bank):
    report = reports.state_category_report(plan.categorized, bank.account_dim, bank.branch_state, bank.customer_master)
    assert rows(report) == on_both_days(
        ("Kano", "INTERBANK", 1, 0, 1, 50),
        ("Kano", "INTRABANK", 1, 0, 1, 50),
        ("Lagos", "CASH", 0, 1, 1, 50),
        ("Lagos", "INTRABANK", 0, 2, 2, 100),
        ("NA", "WEB", 0, 1, 1, 50),
    )


def test_detail_code_summary(plan):
    columns = ["week_date", "payment_type", "account_type", "transaction_count", "levy_amount", "amount"]
    assert rows(reports.detail_code_summary(plan.levy_detail), *columns) == on_both_days(
        (1, 3, 1, 50, D(12_000)), (2, 1, 2, 100, D(40_000)), (2, 2, 2, 100, D(45_000)), (3, 2, 1, 50, D(30_000))
    )


def test_levy_charge_lag(bank):
    """T2 was levied a day after the transfer, the seven other matched credits on its day."""
    assert rows(history.levy_charge_lag(bank, DAYS)) == on_both_days((0, 7), (1, 1))


def test_levy_collection_reconciliation(bank):
    """Ten posted pool credits a day, of which six reach the detail; nothing on other days."""
    found = {r.week_date: r[1:] for r in history.levy_collection_reconciliation(bank, DAYS).collect()}
    assert set(found) == set(DAYS.days())
    for day, row in found.items():
        assert row == ((10, D(500), 6, D(300), D(200)) if day in (RUN_DATE, AGAIN) else (0, D(0), 0, D(0), D(0)))


def test_category_monthly_summary(bank):
    """The web merchant credits fall on November 18 and 30, the card ones on the two run dates."""
    same = [("CASH", D(1), D(50), 1), ("INTERBANK", D(1), D(50), 1), ("INTRABANK", D(3), D(150), 1), ("WEB", D(1), D(50), 1), ("POS_MERCHANT", D("2.5"), D(125), 1)]
    want = [(dt.date(2023, month, 1), *r) for month in (11, 12) for r in same]
    want += [(dt.date(2023, 11, 1), "WEB_MERCHANT", D(4), D(200), 2), (dt.date(2023, 12, 1), "WEB_MERCHANT", None, None, 0)]
    assert set(history.category_monthly_summary(bank, DAYS).collect()) == set(want)


def test_merchant_totals(bank):
    web, card = ("WEB_MERCHANT", 1, D(2), D(100)), ("POS_MERCHANT", 1, D("2.5"), D(125))
    eve = dt.timedelta(days=1)
    assert set(history.merchant_totals_history(bank).collect()) == {(RUN_DATE - eve, *web), (RUN_DATE, *card), (AGAIN - eve, *web), (AGAIN, *card)}
    assert set(history.merchant_totals_by_settlement_date(bank).collect()) == {
        ("POS_MERCHANT", dt.date(2023, 11, 18), 2, D(5), D(250), RUN_DATE, AGAIN),
        ("WEB_MERCHANT", dt.date(2019, 11, 17), 2, D(4), D(200), RUN_DATE - eve, AGAIN - eve),
    }


def test_state_report_gaps(plan, bank):
    """Chi's customer record and Bolt's account record are missing."""
    accounts, customers = bank.account_dim.where("customer_id <> 'C2'"), bank.customer_master.where("orgkey <> 'C3'")
    found = rows(reports.state_report_gaps(plan.levy_detail, accounts, customers), "week_date", "tran_id", "part_tran_srl_num", "reason")
    assert found == on_both_days(("T2", "2", "NO_ACCOUNT"), ("T3", "2", "NO_CUSTOMER"), ("T8", "3", "NO_ACCOUNT"))


def test_transfer_leg_exclusions(plan, bank):
    leg = F.concat("tran_id", "part_tran_srl_num")
    ledger = bank.ledger.withColumns({
        "pstd_flg": F.when(leg == "T11", "N").otherwise(F.col("pstd_flg")),
        "del_flg": F.when(leg.isin("T11", "T23"), "Y").otherwise(F.col("del_flg")),
        "acid": F.when(leg == "T31", "A9").otherwise(F.col("acid")),
    })
    found = audits.transfer_leg_exclusions(ledger.unionByName(ledger), bank.account_dim, plan.register_match)
    assert rows(found, "week_date", "tran_id", "part_tran_srl_num", "reason") == on_both_days(
        ("T1", "1", "UNPOSTED"), ("T2", "3", "DELETED"), ("T3", "1", "OUT_OF_SCOPE_ACCOUNT"), ("T7", "2", "DELETE_FLAG_NULL")
    )
