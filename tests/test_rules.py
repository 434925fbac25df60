"""Column rules and narration parsing on small rows, odd ones included."""

import datetime as dt

from pyspark.sql import functions as F

from levyrecon.functions import rules
from levyrecon.functions.text import settlement_date


def test_payment_type(spark):
    rows = [
        ("CDCI", "WEB TRF", 1),
        ("CDCI", "pos/123", 1),
        ("CDCI", " WEB TRF", 3),  # a leading blank is not the WEB prefix
        ("CDCI", None, 3),
        ("CDCI", "TRANSFER", 3),
        ("TELLER", "WEB TRF", 2),
        (None, "POS", 2),
        ("cdci", "POS", 2),
    ]
    df = spark.createDataFrame(rows, "user string, narration string, expected int")
    got = df.select(rules.payment_type("user", "narration").alias("p"), "expected").collect()
    assert [r.p for r in got] == [r.expected for r in got]


def test_account_type_code(spark):
    rows = [
        ("USD", "SBA", 3),
        ("NGN", "CAA", 1),
        ("NGN", "ODA", 1),
        ("NGN", "SBA", 2),
        (None, "SBA", 2),  # a NULL currency counts as local
        ("NGN", "SBA ", None),  # codes compare exactly
        ("NGN", "LAA", None),
        ("GHS", None, 3),
    ]
    df = spark.createDataFrame(rows, "cur string, typ string, expected int")
    got = df.select(rules.account_type_code("cur", "typ").alias("c"), "expected").collect()
    assert [r.c for r in got] == [r.expected for r in got]


def test_channel_category(spark):
    rows = [
        ("C", "CDCI", "WEB", "INTERBANK", "CASH"),
        ("T", "CDCI", "pos shop", "INTERBANK", "WEB"),
        ("T", "TELLER", "WEB PAYROLL", "INTERBANK", "INTERBANK"),
        ("T", "TELLER", "X", "OTHERS", "INTRABANK"),
        ("T", "TELLER", "X", None, "INTRABANK"),
        (None, None, None, None, "INTRABANK"),
    ]
    df = spark.createDataFrame(rows, "t string, u string, n string, s string, expected string")
    got = df.select(rules.channel_category("t", "u", "n", "s").alias("c"), "expected").collect()
    assert [r.c for r in got] == [r.expected for r in got]


def test_office_accounts(spark):
    rows = [
        ("NGN00012508080", True, False),
        ("NGN2508080", True, False),
        ("NGN508080", False, False),  # shorter than prefix + suffix
        ("ngn00012508080", False, False),
        ("USD00011220434", False, True),
        ("NGN00012509558", False, True),
        ("EUR00011220433", False, False),
    ]
    df = spark.createDataFrame(rows, "a string, pool boolean, ib boolean")
    got = df.select(
        rules.is_levy_pool("a").alias("p"), rules.is_interbank("a").alias("i"), "pool", "ib"
    ).collect()
    assert [(r.p, r.i) for r in got] == [(r.pool, r.ib) for r in got]


def test_office_account_roles(spark):
    from levyrecon.operators.audits import gl_account_roles

    roles = {"NGN00012508080": "LEVY_POOL", "USD00011220434": "INTERBANK", "1022334931": "MERCHANT_POOL", "1022334932": None}
    df = spark.createDataFrame([(f"a{k}", k, "name") for k in roles], "acid string, foracid string, acct_name string")
    assert {r.foracid: r.role for r in gl_account_roles(df).collect()} == {k: v for k, v in roles.items() if v}


def test_branch_code(spark):
    rows = [("NG01000001", "0001"), ("NG0100", None), ("NG010012", "12"), (None, None)]
    df = spark.createDataFrame(rows, "v string, expected string")
    got = df.select(rules.branch_code("v").alias("b"), "expected").collect()
    assert [r.b for r in got] == [r.expected for r in got]


def test_settlement_date(spark):
    rows = [
        ("STAMP DUTY POS:7-11-2023", dt.date(2023, 11, 7)),
        ("STAMP DUTY WEB: 07-11-019/", dt.date(2019, 11, 7)),
        ("STAMP DUTY POS:31-02-2023", None),
        ("STAMP DUTY POS:", None),
        ("STAMP DUTY POS:123-11-2023", dt.date(2023, 11, 23)),
        ("STAMP DUTY WEB 1/2-3-2021 and 4-5-2022", dt.date(2021, 3, 12)),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "n string, expected date")
    got = df.select(settlement_date(F.col("n")).alias("d"), "expected").collect()
    assert [r.d for r in got] == [r.expected for r in got]


def test_sizing_conf_targets_partition_size():
    from levyrecon.session import MIB, sizing_conf

    conf = sizing_conf(100 * 1024 * MIB)  # 100 GiB shuffle
    assert conf["spark.sql.shuffle.partitions"] == "400"
    assert conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == str(256 * MIB)
    assert sizing_conf(1)["spark.sql.shuffle.partitions"] == "1"
