"""Declared schemas of the seven input tables and the four daily outputs."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LEDGER = _struct(
    ("bank_id", S),
    ("tran_date", D),
    ("tran_id", S),
    ("part_tran_srl_num", S),
    ("part_tran_type", S),
    ("acid", S),
    ("tran_amt", MONEY),
    ("tran_type", S),
    ("tran_sub_type", S),
    ("tran_particular", S),
    ("pstd_user_id", S),
    ("pstd_flg", S),
    ("del_flg", S),
    ("value_date", D),
    ("pstd_date", TS),
    ("rcre_time", TS),
)

LEVY_REGISTER = _struct(
    ("foracid", S),
    ("tran_id", S),
    ("tran_date", TS),
    ("part_tran_srl_num", S),
    ("chrg_tran_id", S),
    ("coll_date", TS),
    ("coll_flg", S),
)

ACCOUNT_MASTER = _struct(
    ("acid", S), ("foracid", S), ("acct_name", S), ("schm_type", S), ("cif_id", S)
)

ACCOUNT_DIM = _struct(
    ("account_no", S),
    ("internal_acid", S),
    ("customer_id", S),
    ("account_name", S),
    ("account_type", S),
    ("currency", S),
    ("vision_ouc", S),
    ("country", S),
    ("le_book", S),
)

CUSTOMER_BVN = _struct(("customer_id", S), ("bvn", S))

BRANCH_STATE = _struct(("sol_id", S), ("state", S))

CUSTOMER_MASTER = _struct(("orgkey", S), ("bank_id", S), ("corp_id", S))

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "ledger": LEDGER,
    "levy_register": LEVY_REGISTER,
    "account_master": ACCOUNT_MASTER,
    "account_dim": ACCOUNT_DIM,
    "customer_bvn": CUSTOMER_BVN,
    "branch_state": BRANCH_STATE,
    "customer_master": CUSTOMER_MASTER,
}

LEVY_DETAIL = _struct(
    ("week_date", D),
    ("receiving_bank_account_number", S),
    ("receiving_bank_account_name", S),
    ("receiving_bvn", S),
    ("sender_account_number", S),
    ("sender_account_name", S),
    ("sender_bvn", S),
    ("payment_type", T.IntegerType()),
    ("date_of_transaction", D),
    ("amount", MONEY),
    ("account_type", T.IntegerType()),
    ("account_class", T.IntegerType()),
    ("country", S),
    ("le_book", S),
    ("tran_id", S),
    ("part_tran_srl_num", S),
)

STATE_REPORT = _struct(
    ("datee", D),
    ("state", S),
    ("corporate", T.LongType()),
    ("individual", T.LongType()),
    ("transaction_count", T.LongType()),
    ("cumulative_amount_charged", T.LongType()),
)

CATEGORY_BY_DATE = _struct(
    ("category", S),
    ("count_txn", T.LongType()),
    ("volume_txn", T.LongType()),
    ("date_of_transaction", D),
    ("week_date", D),
)

CATEGORY_SUMMARY = _struct(
    ("category", S),
    ("count_txn", T.DecimalType(24, 4)),
    ("volume_txn", T.DecimalType(24, 2)),
    ("week_date", D),
)

OUTPUT_SCHEMAS: dict[str, T.StructType] = {
    "levy_detail": LEVY_DETAIL,
    "state_report": STATE_REPORT,
    "category_by_date": CATEGORY_BY_DATE,
    "category_summary": CATEGORY_SUMMARY,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
