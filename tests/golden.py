"""A small hand-made bank with hand-computed levy results.

All accounts, names, identity numbers and transactions below are made up for the tests.
Run date 2023-11-19. In the CSV blocks an empty field is NULL; the texts NULL and NA are data.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

from pyspark.sql import SparkSession

from levyrecon.schemas import INPUT_SCHEMAS
from levyrecon.sources.tables import LevyInputs

RUN_DATE = dt.date(2023, 11, 19)

ACCOUNTS = """account_no,internal_acid,customer_id,account_name,account_type,currency,vision_ouc
1000000001,A1,C1,Ada,SBA,NGN,NG01000001
1000000002,A2,C2,Bolt Ltd,CAA,NGN,NG01000002
1000000003,A3,C3,Chi,ODA,USD,NG01000009
1000000004,A4,C4,Dayo,LAA,NGN,NG01000001
NGN00012508080,G1,D000,Levy pool,OAB,NGN,NG01000001
NGN00012509558,G2,D000,Clearing,OAB,NGN,NG01000001
NGN00011000001,G3,D000,Till,OAB,NGN,NG01000001
1022334931,G4,D000,Merchant pool,OAB,NGN,NG01000001
"""

LEDGER = """tran_date,tran_id,part_tran_srl_num,part_tran_type,acid,tran_amt,tran_type,tran_sub_type,tran_particular,pstd_user_id,pstd_flg,del_flg
2023-11-19,T1,1,D,A2,20000,T,CI,TRANSFER,TELLER,Y,N
2023-11-19,T1,2,C,A1,20000,T,CI,TRANSFER,TELLER,Y,N
2023-11-18,T2,1,D,G2,10000,T,CI,INWARD,TELLER,Y,N
2023-11-18,T2,2,C,A2,15000,T,CI,INWARD,TELLER,Y,N
2023-11-18,T2,3,D,A1,5000,T,CI,INWARD,TELLER,Y,N
2023-11-19,T3,1,D,A1,12000,T,CI,pos shop,CDCI,Y,N
2023-11-19,T3,2,C,A3,12000,T,CI,pos shop,CDCI,Y,N
2023-11-19,T4,1,D,G3,30000,C,CI,ATM DEPOSIT,CDCI,Y,N
2023-11-19,T4,2,C,A1,30000,C,CI,ATM DEPOSIT,CDCI,Y,N
2023-11-19,T5,1,D,A1,11000,T,CI,TRANSFER,TELLER,Y,N
2023-11-19,T5,2,C,A4,11000,T,CI,TRANSFER,TELLER,Y,N
2023-11-19,T6,1,D,A2,13000,T,CI,TRANSFER,TELLER,Y,N
2023-11-19,T6,2,C,A1,13000,T,CI,TRANSFER,TELLER,Y,N
2023-11-19,T7,1,D,A2,14000,T,CI,TRANSFER,TELLER,Y,N
2023-11-19,T7,2,C,A1,14000,T,CI,TRANSFER,TELLER,Y,
2023-11-19,T8,1,D,A3,50000,T,CI,WEB PAYROLL,TELLER,Y,N
2023-11-19,T8,2,C,A1,25000,T,CI,WEB PAYROLL,TELLER,Y,N
2023-11-19,T8,3,C,A2,25000,T,CI,WEB PAYROLL,TELLER,Y,N
2023-11-19,S1,1,D,A1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S1,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S2,1,D,A2,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S2,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S3,1,D,A3,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S3,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S4,1,D,A1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S4,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S5,1,D,A4,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S5,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S6,1,D,A1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S6,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S7,1,D,A1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S7,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S8,1,D,A1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S8,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S8,3,D,A2,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S8,4,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S9,1,D,A1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,S9,2,C,G1,50,T,CI,LEVY,SYS,N,N
2023-11-19,S10,1,D,A1,100,T,CI,LEVY,SYS,Y,N
2023-11-19,S10,2,C,G1,50,T,CI,LEVY,SYS,Y,N
2023-11-19,M1,1,C,G4,125,T,BI,STAMP DUTY POS:18-11-2023,SYS,Y,N
2023-11-18,M2,1,C,G4,100,T,BI,STAMP DUTY WEB: 17-11-019/,SYS,Y,N
"""

REGISTER = """foracid,tran_id,tran_date,part_tran_srl_num,chrg_tran_id,coll_date,coll_flg
1000000001,T1,2023-11-19 08:00:00,2,S1,2023-11-19 23:00:00,Y
1000000002,T2,2023-11-18 08:00:00,2,S2,2023-11-19 23:00:00,Y
1000000003,T3,2023-11-19 08:00:00,2,S3,2023-11-19 23:00:00,Y
1000000001,T4,2023-11-19 08:00:00,2,S4,2023-11-19 23:00:00,Y
1000000004,T5,2023-11-19 08:00:00,2,S5,2023-11-19 23:00:00,Y
1000000001,T6,2023-11-19 08:00:00,2,S6,2023-11-19 23:00:00,N
1000000001,T7,2023-11-19 08:00:00,2,S7,2023-11-19 23:00:00,Y
1000000001,T8,2023-11-19 08:00:00,2,S8,2023-11-19 23:00:00,Y
1000000002,T8,2023-11-19 08:00:00,3,S8,2023-11-19 23:00:00,Y
"""

BVN = """customer_id,bvn
C1,22000000001
C1,22000000011
C2,
C3,22000000003
C3,NULL
"""

BRANCHES = """sol_id,state
0001,Lagos
0002,Kano
"""

CUSTOMERS = """orgkey,bank_id,corp_id
C1,NG,
C2,NG,CORP2
C3,NG,
C4,NG,
"""


def _rows(text: str) -> list[dict]:
    reader = csv.DictReader(io.StringIO(text))
    return [{k: (v if v != "" else None) for k, v in r.items()} for r in reader]


def _ts(s: str | None):
    return dt.datetime.fromisoformat(s) if s else None


def _frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = INPUT_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def golden_inputs(spark: SparkSession) -> LevyInputs:
    dim = [dict(r, country="NG", le_book="01") for r in _rows(ACCOUNTS)]
    master = [
        {
            "acid": r["internal_acid"],
            "foracid": r["account_no"],
            "acct_name": r["account_name"],
            "schm_type": r["account_type"],
            "cif_id": r["customer_id"],
        }
        for r in dim
    ]
    ledger = []
    for r in _rows(LEDGER):
        day = dt.date.fromisoformat(r["tran_date"])
        at_nine = dt.datetime.combine(day, dt.time(9))
        ledger.append(
            dict(
                r,
                bank_id="NG",
                tran_date=day,
                value_date=day,
                pstd_date=at_nine,
                rcre_time=at_nine,
                tran_amt=Decimal(r["tran_amt"]).quantize(Decimal("0.01")),
            )
        )
    register = [
        dict(r, tran_date=_ts(r["tran_date"]), coll_date=_ts(r["coll_date"]))
        for r in _rows(REGISTER)
    ]
    return LevyInputs(
        ledger=_frame(spark, "ledger", ledger),
        levy_register=_frame(spark, "levy_register", register),
        account_master=_frame(spark, "account_master", master),
        account_dim=_frame(spark, "account_dim", dim),
        customer_bvn=_frame(spark, "customer_bvn", _rows(BVN)),
        branch_state=_frame(spark, "branch_state", _rows(BRANCHES)),
        customer_master=_frame(spark, "customer_master", _rows(CUSTOMERS)),
    )


EXPECTED_DETAIL = """tran_id,part_tran_srl_num,receiving_bank_account_number,receiving_bank_account_name,receiving_bvn,sender_account_number,sender_account_name,sender_bvn,payment_type,date_of_transaction,amount,account_type
T1,2,1000000001,Ada,22000000011,1000000002,Bolt Ltd,,2,2023-11-19,20000.00,2
T2,2,1000000002,Bolt Ltd,,,Clearing,,2,2023-11-18,15000.00,1
T3,2,1000000003,Chi,NULL,1000000001,Ada,22000000011,1,2023-11-19,12000.00,3
T4,2,1000000001,Ada,22000000011,,Till,,3,2023-11-19,30000.00,2
T8,2,1000000001,Ada,22000000011,1000000003,Chi,22000000003,2,2023-11-19,25000.00,2
T8,3,1000000002,Bolt Ltd,,1000000003,Chi,22000000003,2,2023-11-19,25000.00,1
"""


def expected_detail() -> set[tuple]:
    out = set()
    for r in _rows(EXPECTED_DETAIL):
        out.add(
            (
                r["tran_id"],
                r["part_tran_srl_num"],
                r["receiving_bank_account_number"],
                r["receiving_bank_account_name"],
                r["receiving_bvn"],
                r["sender_account_number"],
                r["sender_account_name"],
                r["sender_bvn"],
                int(r["payment_type"]),
                dt.date.fromisoformat(r["date_of_transaction"]),
                Decimal(r["amount"]),
                int(r["account_type"]),
            )
        )
    return out
