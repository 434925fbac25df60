"""Every report against its DuckDB reference SQL on the sample tables.

Reports without such SQL are tested by hand-computed rows elsewhere.
"""

import datetime as dt
from collections import Counter

import pytest

from conftest import tables
from levyrecon.plans import queries as q
from levyrecon.plans.reference_sql import reference_sql
from sqlcheck import assert_same, duck

DAILY = [
    "levy_register_orphans",
]

WHOLE = [
    "leg_payment_type",
    "account_type_code",
    "account_branch_state",
    "customer_best_bvn",
    "customer_bvn_conflicts",
    "account_snapshot_gaps",
    "dimension_key_audit",
    "levy_register_duplicates",
    "unbalanced_transactions",
    "levy_free_spells",
]

SETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SETS)
def sample(request):
    path = tables(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", DAILY)
@pytest.mark.parametrize("run_date", [dt.date(2023, 11, 19), dt.date(2023, 12, 1)])
def test_daily_report(spark, sample, name, run_date):
    path, con = sample
    df = getattr(q, name)(spark, path, run_date=run_date)
    assert_same(df, con, reference_sql(name, run_date=run_date))


@pytest.mark.parametrize("name", WHOLE)
def test_whole_table_report(spark, sample, name):
    path, con = sample
    assert_same(getattr(q, name)(spark, path), con, reference_sql(name))


def test_day_without_charges_still_reports_merchant_rows(spark, sample):
    path, con = sample
    day = dt.date(2030, 1, 1)
    rows = q.category_summary(spark, path, run_date=day).collect()
    assert sorted(r.category for r in rows) == ["POS_MERCHANT", "WEB_MERCHANT"]
    assert all(r.count_txn is None and r.volume_txn is None for r in rows)
    assert q.levy_detail(spark, path, run_date=day).count() == 0


def test_account_history_agrees_with_receiver_totals(spark):
    path, days = tables("sf0.001"), {"start_date": "2023-11-01", "end_date": "2023-11-30"}
    rows = q.levy_detail_by_account_history(spark, path, **days).collect()
    counts = Counter(r.receiving_bank_account_number for r in rows)
    totals = q.receiver_levy_totals(spark, path, **days).collect()
    assert rows and sum(counts.values()) == sum(r.levied_credits for r in totals)
    account, count = counts.most_common(1)[0]
    own = q.levy_detail_by_account_history(spark, path, **days, account=account)
    assert own.count() == count and len(own.columns) == 16
