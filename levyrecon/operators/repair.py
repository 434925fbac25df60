"""Register entries for levy charges that the levy register cannot trace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.operators.audits import unmatched_levy_charges
from levyrecon.operators.collection import unlevied_credits
from levyrecon.operators.reconcile import charge_debits

EVERY_DAY = RunDates(dt.date(1000, 1, 1), dt.date.max)
CHARGE_ORDER = ["dr_pstd_date", "dr_tran_id", "dr_part_tran_srl_num", "dr_acid"]


def register_repairs(
    ledger: DataFrame,
    levy_register: DataFrame,
    account_master: DataFrame,
    account_dim: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Entries that let each charge without a collected register entry find its levied credit.

    CORRECTED: the register names the account and the charge, but on another day or uncollected; the
    credits it names are kept. INFERRED: other charges take, in the order of their posting, the
    account's first credit of their day or the day before that the register does not name and no
    earlier charge took. Charges without such a credit have no entry.
    """
    debits = charge_debits(ledger, account_master, EVERY_DAY, cfg)
    charges = unmatched_levy_charges(debits, levy_register)
    named = levy_register.select(
        F.col("foracid").alias("dr_account"),
        F.col("chrg_tran_id").alias("dr_tran_id"),
        "tran_id",
        F.to_date("tran_date").alias("tran_date"),
        "part_tran_srl_num",
    ).distinct()
    known = ["dr_account", "dr_tran_id"]
    corrected = charges.join(named, known).withColumn("repair", F.lit("CORRECTED"))
    credits = unlevied_credits(ledger, account_dim, levy_register, cfg=cfg).where("reason = 'NOT_REGISTERED'")
    inferred = _shared_out(charges.join(named, known, "left_anti"), credits).withColumn("repair", F.lit("INFERRED"))
    return corrected.select(*inferred.columns).unionByName(inferred).select(
        F.col("dr_account").alias("foracid"),
        "tran_id",
        F.col("tran_date").cast("timestamp_ntz").alias("tran_date"),
        "part_tran_srl_num",
        F.col("dr_tran_id").alias("chrg_tran_id"),
        F.col("dr_pstd_date").alias("coll_date"),
        F.lit("Y").alias("coll_flg"),
        "repair",
    ).distinct()


def _shared_out(charges: DataFrame, credits: DataFrame) -> DataFrame:
    """The credit that each charge takes.

    A day's charges first take what the day before has left, then the day's own credits. So counts
    for each account and day tell which credit a charge gets, by its number within its day.
    """
    day = F.col("dr_tran_date").alias("day")
    number = lambda by, order: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    charges = charges.withColumn("number", number(["dr_account", "dr_tran_date"], CHARGE_ORDER))
    credits = credits.select(F.col("account_no").alias("dr_account"), "tran_date", "tran_id", "part_tran_srl_num")
    credits = credits.withColumn("credit", number(["dr_account", "tran_date"], ["tran_id", "part_tran_srl_num"]))
    counts = (
        charges.select("dr_account", day, F.lit(1).alias("charges"), F.lit(0).alias("credits"))
        .unionByName(credits.select("dr_account", F.col("tran_date").alias("day"), F.lit(0).alias("charges"), F.lit(1).alias("credits")))
        .groupBy("dr_account", "day")
        .agg(F.sum("charges").alias("charges"), F.sum("credits").alias("credits"))
        .groupBy("dr_account")
        .agg(F.array_sort(F.collect_list(F.struct("day", "charges", "credits"))).alias("days"))
    )
    # For each day: how many charges take credits of the day before, which of these are gone, and how many take the day's own.
    shares = F.expr("""
        aggregate(
            days,
            struct(CAST(NULL AS DATE) AS day, 0L AS own, 0L AS left, CAST(array() AS array<struct<day: date, before: bigint, gone: bigint, own: bigint>>) AS shares),
            (done, x) -> transform(
                array(CASE WHEN done.day = date_sub(x.day, 1) THEN least(x.charges, done.left) ELSE 0L END),
                before -> struct(
                    x.day AS day,
                    least(x.charges - before, x.credits) AS own,
                    x.credits - least(x.charges - before, x.credits) AS left,
                    concat(done.shares, array(struct(x.day AS day, before, done.own AS gone, least(x.charges - before, x.credits) AS own))) AS shares
                )
            )[0],
            done -> done.shares
        )
    """)
    shares = counts.select("dr_account", F.explode(shares).alias("share")).select("dr_account", "share.*")
    before = F.col("number") <= F.col("before")
    taken = charges.join(shares.withColumnRenamed("day", "dr_tran_date"), ["dr_account", "dr_tran_date"]).where("number <= before + own")
    taken = taken.withColumns({
        "tran_date": F.when(before, F.date_sub("dr_tran_date", 1)).otherwise(F.col("dr_tran_date")),
        "credit": F.when(before, F.col("gone") + F.col("number")).otherwise(F.col("number") - F.col("before")),
    })
    columns = ["dr_account", "dr_tran_id", "dr_pstd_date", "tran_id", "tran_date", "part_tran_srl_num"]
    return taken.join(credits, ["dr_account", "tran_date", "credit"]).select(*columns)
