"""Completed register entries, and alerts for late charges, against plain searches over their inputs."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import tables
from levyrecon.functions.dates import RunDates
from levyrecon.operators import audits
from levyrecon.plans import queries as q
from levyrecon.plans.levy import LevyPlan
from levyrecon.schemas import LEVY_REGISTER
from levyrecon.sources.tables import LevyInputs
from levyrecon.streaming import charge_alerts
from levyrecon.streaming.ledger_stream import ledger_file_stream, run_to_end


def repairs_of(charges, register, credits):
    """Charges one after the other, each looking for its entries and then for a free credit."""
    named = defaultdict(set)
    for r in register:
        named[r.foracid, r.chrg_tran_id].add((r.tran_id, r.tran_date.date(), r.part_tran_srl_num))
    free = sorted((c.tran_date, c.tran_id, c.part_tran_srl_num, c.account_no) for c in credits if c.reason == "NOT_REGISTERED")
    found = set()
    for c in sorted(charges, key=lambda c: (c.dr_tran_date, c.dr_pstd_date, c.dr_tran_id, c.dr_part_tran_srl_num)):
        own, repair = named[c.dr_account, c.dr_tran_id], "CORRECTED"
        if not own:
            near = (c.dr_tran_date - dt.timedelta(days=1), c.dr_tran_date)
            first = next((f for f in free if f[3] == c.dr_account and f[0] in near), None)
            if first is None:
                continue
            free.remove(first)
            own, repair = {(first[1], first[0], first[2])}, "INFERRED"
        found |= {(c.dr_account, t, dt.datetime.combine(day, dt.time()), leg, c.dr_tran_id, c.dr_pstd_date, "Y", repair) for t, day, leg in own}
    return found


@pytest.mark.parametrize("sample,kept", [("sf0.01", "1 = 1"), ("odd", "pmod(hash(chrg_tran_id), 2) = 0")])
def test_repairs_and_completed_register(spark, scratch, sample, kept):
    """Also with half of the register missing, so that many charges share an account's credits."""
    i = LevyInputs.from_dir(spark, tables(sample))
    for name, df in i.__dict__.items():
        (df.where(kept) if name == "levy_register" else df).write.parquet(f"{scratch}/in/{name}.parquet")
    days = [dt.date(2023, 10, 1) + dt.timedelta(days=k) for k in range(92)]

    def unmatched(path):
        plan = LevyPlan(LevyInputs.from_dir(spark, path), RunDates(days[0], days[-1]))
        return audits.unmatched_levy_charges(plan.charge_debits, plan.inputs.levy_register).collect()

    charges = unmatched(f"{scratch}/in")
    register = spark.read.parquet(f"{scratch}/in/levy_register.parquet")
    want = repairs_of(charges, register.collect(), q.unlevied_credits(spark, f"{scratch}/in").collect())
    repairs = q.levy_register_repair(spark, f"{scratch}/in", out_dir=f"{scratch}/out")
    assert {tuple(r) for r in repairs.collect()} == want and {r[-1] for r in want} == {"CORRECTED", "INFERRED"} and repairs.count() == len(want)

    completed = spark.read.parquet(f"{scratch}/out/levy_register")
    assert completed.count() == register.count() + len(want)
    for name in ("ledger", "account_master", "account_dim", "customer_bvn", "branch_state", "customer_master"):
        os.symlink(f"{scratch}/in/{name}.parquet", f"{scratch}/out/{name}.parquet")
    left = {(c.dr_account, c.dr_tran_id) for c in unmatched(f"{scratch}/out")}
    assert not left & {(r[0], r[4]) for r in want}


def late(register, ledger, hours=24):
    posted, near = defaultdict(list), dt.timedelta(hours=hours)
    for r in ledger:
        if r.pstd_flg == "Y":
            posted[r.tran_id].append(r.pstd_date)
    latest = max(r.pstd_date for r in ledger)
    entries = {tuple(r) for r in register if r.coll_flg == "Y"}
    return {(*e, e[5] + near) for e in entries if e[5] + near < latest and not any(abs(p - e[5]) <= near for p in posted[e[4]])}


@pytest.mark.parametrize("order,backwards", [("pstd_date", False), ("pstd_date", True), ("hash(tran_id)", False)])
def test_late_charges_in_any_order(spark, scratch, order, backwards):
    """Files arrive in three turns, with a restart in between; alerts that prove false go again."""
    i = LevyInputs.from_dir(spark, tables("sf0.001"))
    ledger = i.ledger.orderBy(F.expr(order)).collect()[:: -1 if backwards else 1]
    register = i.levy_register.collect()
    for turn in range(3):
        own = [rows[turn * len(rows) // 3 : (turn + 1) * len(rows) // 3] for rows in (ledger, register)]
        for rows, df, name in zip(own, (i.ledger, i.levy_register), ("ledger", "register"), strict=True):
            spark.createDataFrame(rows, df.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        streams = [ledger_file_stream(spark, f"{scratch}/register", schema=LEVY_REGISTER), ledger_file_stream(spark, f"{scratch}/ledger")]
        run_to_end(charge_alerts.start_late_charge_alerts(*streams, f"{scratch}/store"))
        seen = spark.read.parquet(f"{scratch}/ledger").collect(), spark.read.parquet(f"{scratch}/register").collect()
        got = charge_alerts.read_late_charge_alerts(spark, f"{scratch}/store").collect()
        assert len(got) == len(set(got)) and {tuple(r) for r in got} == late(seen[1], seen[0])
    assert got


def test_only_days_with_alerts_are_written(spark, scratch):
    i = LevyInputs.from_dir(spark, tables("sf0.001"))
    i.ledger.write.parquet(f"{scratch}/ledger")
    i.levy_register.write.parquet(f"{scratch}/register")
    streams = [ledger_file_stream(spark, f"{scratch}/register", schema=LEVY_REGISTER), ledger_file_stream(spark, f"{scratch}/ledger")]
    run_to_end(charge_alerts.start_late_charge_alerts(*streams, f"{scratch}/store"))
    days = {r.coll_date.date() for r in charge_alerts.read_late_charge_alerts(spark, f"{scratch}/store").collect()}
    assert days and {name for name in os.listdir(f"{scratch}/store/alerts") if name.startswith("day=")} == {f"day={day}" for day in days}
