"""Data-quality audits on small hand-made rows, odd ones included."""

import datetime as dt
from decimal import Decimal

from levyrecon.operators import audits
from levyrecon.schemas import ACCOUNT_DIM, ACCOUNT_MASTER, BRANCH_STATE, CUSTOMER_MASTER, LEDGER


def test_dimension_key_audit_counts_rows_and_distinct_rows(spark):
    # Made-up accounts and customers for the test.
    master = spark.createDataFrame(
        [
            ("A1", "100", "Ada", "SBA", "C1"),
            ("A1", "100", "Ada", "SBA", "C1"),
            ("A1", "100", "Ada ", "SBA", "C1"),
            ("A2", "200", "Bo", "CAA", None),
            (None, "300", "X", "CAA", None),
            (None, "301", "Y", "CAA", None),
        ],
        ACCOUNT_MASTER,
    )
    dim = spark.createDataFrame(
        [
            ("1", "A1", "C1", "Ada", "SBA", "NGN", "NG01000001", "NG", "01"),
            ("1", "A1", "C1", "Ada", "SBA", "NGN", "NG01000001", "NG", "02"),
            ("2", "A2", "C2", "Bo", "CAA", None, None, "NG", None),
            ("2", "A2", "C2", "Bo", "CAA", "USD", None, "NG", None),
        ],
        ACCOUNT_DIM,
    )
    branches = spark.createDataFrame([("0001", "Lagos"), ("0002", None)], BRANCH_STATE)
    customers = spark.createDataFrame(
        [("C1", "NG", None), ("C1", "NG", None), ("C2", "GH", "")], CUSTOMER_MASTER
    )
    got = {
        (r.table_name, r.key_value, r.row_count, r.distinct_rows)
        for r in audits.dimension_key_audit(master, dim, branches, customers).collect()
    }
    assert got == {
        ("account_master", "A1", 3, 2),
        ("account_master", "", 2, 2),
        ("account_dim", "NG||2", 2, 2),
        ("customer_master", "NG|C1", 2, 1),
    }


def test_register_duplicates_and_bvn_conflicts(spark):
    from levyrecon.schemas import CUSTOMER_BVN, LEVY_REGISTER
    import datetime as dt

    t = dt.datetime(2023, 11, 19, 8)
    reg = spark.createDataFrame(
        [
            ("1", "T1", t, "2", "S1", t, "Y"),
            ("1", "T1", t, "2", "S1", t, "Y"),
            ("1", "T1", t, "2", "S1", t, None),
            ("1", "T1", t, "2", "S1", t, None),
            ("2", "T2", t, "2", "S2", t, "Y"),
        ],
        LEVY_REGISTER,
    )
    got = {(r.tran_id, r.coll_flg, r.copies) for r in audits.levy_register_duplicates(reg).collect()}
    assert got == {("T1", "Y", 2), ("T1", None, 2)}
    # Made-up identity numbers for the test.
    bvn = spark.createDataFrame(
        [
            ("C1", "22000000001"),
            ("C1", "22000000001"),
            ("C1", " 22000000001"),
            ("C2", "22000000002"),
            ("C2", "null"),
            ("C2", None),
            ("C3", "23000000003"),
            ("C3", "22000000003"),
        ],
        CUSTOMER_BVN,
    )
    got = {
        (r.customer_id, r.bvn_count, r.chosen_bvn, r.other_bvn)
        for r in audits.customer_bvn_conflicts(bvn).collect()
    }
    assert got == {
        ("C1", 2, "22000000001", " 22000000001"),
        ("C3", 2, "23000000003", "22000000003"),
    }


def test_balance_gathers_legs_in_small_tasks(spark, monkeypatch):
    # Made-up legs: a balanced transaction in three copies, one with copies that differ, one of odd types.
    day, at = dt.date(2023, 11, 19), dt.datetime(2023, 11, 19, 8)
    legs = [("T1", "1", "D", 5), ("T1", "2", "C", 5)] * 3
    legs += [("T2", "1", "C", 9), ("T2", "1", "D", 4), ("T2", "1", "D", None), ("T2", "2", "C", 1)]
    legs += [("T3", "1", "d", 7), ("T3", "1", "D", 7), ("T3", "2", "C", 3), ("T4", "1", "C", None), ("T4", "2", "CR", 8)]
    rows = [("NG", day, t, leg, kind, "A", amount and Decimal(amount), "T", "CI", "", "", "Y", None, day, at, at) for t, leg, kind, amount in legs]
    ledger = spark.createDataFrame(rows, LEDGER)
    monkeypatch.setattr(audits, "LEGS_PER_TASK", 4)
    found = audits.unbalanced_transactions(ledger)
    assert {(r.tran_id, r.legs, r.debits, r.credits, r.difference) for r in found.collect()} == {("T2", 2, 4, 1, 3), ("T3", 2, 0, 3, -3)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "part_tran_srl_num" in plan and "SortAggregate" not in plan and f", {1 + len(rows) // 4}), REPARTITION_BY_NUM" in plan
