"""Levy that the bank failed to collect or collected in the wrong amount, and credits that avoid it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.operators.reconcile import charge_credits, collected_register, in_scope_accounts

CREDIT = ["tran_date", "tran_id", "part_tran_srl_num", "account_no"]
DAY_MICROS = 86_400_000_000


def levy_charge_differences(
    ledger: DataFrame,
    account_master: DataFrame,
    levy_register: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Charges whose debits of an account differ from the levy due on its collected credits.

    A charge is a transaction that credits a levy pool account. All its debits count, whatever
    their amount; a debit delivered twice counts once. The levy is due once per levied credit
    that the register names for the account and the charge, collected on a day on which one of
    the debits was posted. A positive difference is to be refunded, a negative one recovered.
    """
    charge, account = ["tran_date", "tran_id"], ["tran_date", "tran_id", "foracid"]
    charges = charge_credits(ledger, account_master, None, cfg).select(*charge).distinct()
    debits = (
        ledger.where((F.col("part_tran_type") == "D") & (F.col("pstd_flg") == "Y"))
        .join(charges, charge, "left_semi")
        .join(account_master.select("acid", "foracid"), "acid")
        .groupBy(*account, "bank_id", "part_tran_srl_num")
        .agg(F.max(F.struct("tran_amt", F.to_date("pstd_date").alias("day"))).alias("leg"))
    )
    # One row per account and posting day of a charge, so that batch charges shrink before the join.
    by_day = debits.groupBy(*account, F.col("leg.day").alias("day")).agg(
        F.sum(F.coalesce("leg.tran_amt", F.lit(0))).alias("charged")
    )
    levied = (
        collected_register(levy_register)
        .select(
            F.col("reg_account").alias("foracid"),
            F.col("reg_charge_id").alias("charge_id"),
            F.col("reg_coll_day").alias("day"),
            F.struct("tran_id", "tran_date", "part_tran_srl_num").alias("credit"),
        )
        .distinct()
    )
    credits = (
        by_day.withColumn("charge_id", F.col("tran_id"))
        .join(levied, ["foracid", "charge_id", "day"])
        .select(*account, "credit")
        .distinct()
        .groupBy(*account)
        .agg(F.count(F.lit(1)).alias("levied_credits"))
    )
    due = (F.col("levied_credits") * cfg.levy_amount).cast("decimal(28,2)")
    return (
        by_day.groupBy(*account)
        .agg(F.sum("charged").cast("decimal(28,2)").alias("charged"))
        .join(credits, account, "left")
        .withColumn("levied_credits", F.coalesce("levied_credits", F.lit(0).cast("long")))
        .withColumn("levy_due", due)
        .withColumn("difference", (F.col("charged") - F.col("levy_due")).cast("decimal(28,2)"))
        .where("difference != 0")
        .select(*account, "charged", "levied_credits", "levy_due", "difference")
    )


def leviable_credits(ledger: DataFrame, account_dim: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Posted, undeleted credits to accounts whose type can be levied, with their account number."""
    accounts = (
        in_scope_accounts(account_dim, cfg)
        .where(F.col("account_type").isin(*cfg.eligible_account_types))
        .select(F.col("internal_acid").alias("acid"), "account_no")
    )
    return ledger.where(
        (F.col("bank_id") == cfg.country)
        & (F.col("part_tran_type") == "C")
        & (F.col("pstd_flg") == "Y")
        & (F.col("del_flg") != "Y")
    ).join(accounts, "acid")


def levy_size_credits(
    ledger: DataFrame,
    account_dim: DataFrame,
    levy_register: DataFrame,
    min_amount: str = "10000.00",
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Each leviable credit of at least ``min_amount``, once, with what the register says of it.

    ``collected`` is NULL when the register does not name the credit, else whether any of its
    entries was collected.
    """
    credits = (
        leviable_credits(
            ledger.where(F.col("tran_amt") >= F.lit(min_amount).cast("decimal(18,2)")), account_dim, cfg
        )
        .select(*CREDIT, "tran_amt")
        .distinct()
    )
    entries = levy_register.groupBy(
        F.to_date("tran_date").alias("tran_date"),
        "tran_id",
        "part_tran_srl_num",
        F.col("foracid").alias("account_no"),
    ).agg(F.max(F.coalesce(F.col("coll_flg") == "Y", F.lit(False))).alias("collected"))
    return credits.join(entries, CREDIT, "left")


def unlevied_credits(
    ledger: DataFrame,
    account_dim: DataFrame,
    levy_register: DataFrame,
    min_amount: str = "10000.00",
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Credits of at least ``min_amount`` to leviable accounts without a collected levy.

    ``reason`` is NOT_COLLECTED when the register names the credit but no entry was collected,
    else NOT_REGISTERED. Credits exempt from the levy appear too, as nothing marks them.
    """
    reason = F.when(F.col("collected").isNull(), "NOT_REGISTERED").otherwise("NOT_COLLECTED")
    return (
        levy_size_credits(ledger, account_dim, levy_register, min_amount, cfg)
        .where("collected IS NULL OR NOT collected")
        .select(*CREDIT, "tran_amt", reason.alias("reason"))
    )


def levy_free_spells(
    ledger: DataFrame,
    account_dim: DataFrame,
    levy_register: DataFrame,
    min_amount: str = "10000.00",
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The longest runs of an account's credit days on which no credit was levied.

    A credit day has credits of at least ``min_amount``; days without any neither end nor lengthen
    a spell. Credits are first counted by day, so that an account has at most a row for each day.
    """
    days = (
        levy_size_credits(ledger, account_dim, levy_register, min_amount, cfg)
        .groupBy("account_no", "tran_date")
        .agg(
            F.count(F.lit(1)).alias("credits"),
            F.max(F.coalesce("collected", F.lit(False))).cast("int").alias("levied"),
        )
    )
    before = Window.partitionBy("account_no").orderBy("tran_date").rowsBetween(Window.unboundedPreceding, 0)
    credits = F.sum("credits")
    return (
        days.withColumn("levied_days", F.sum("levied").over(before))  # tells the spells apart
        .where("levied = 0")
        .groupBy("account_no", "levied_days")
        .agg(
            F.min("tran_date").alias("first_date"),
            F.max("tran_date").alias("last_date"),
            F.count(F.lit(1)).alias("credit_days"),
            credits.alias("credits"),
            (credits * cfg.levy_amount).alias("levy_missed"),
        )
        .drop("levied_days")
    )


def split_credits(
    ledger: DataFrame, account_dim: DataFrame, min_amount: str = "10000.00", cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cases of several credits below ``min_amount`` that reach it together within 24 hours.

    Each credit's window holds the account's credits of the 24 hours up to it. Windows that reach
    the amount and share a credit, also through further windows, are one case. Windows are
    evaluated for each account and day, with the day before beside it, so that no task holds an
    account's whole history.
    """
    limit = F.lit(min_amount).cast("decimal(18,2)")
    small = ledger.where((F.col("tran_amt") > 0) & (F.col("tran_amt") < limit))
    credits = (
        leviable_credits(small, account_dim, cfg)
        .dropDuplicates(CREDIT)
        .select(
            "account_no",
            "tran_amt",
            F.to_date("pstd_date").alias("day"),
            F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', pstd_date)").alias("at"),
        )
        .withColumn("own", F.explode(F.array(F.lit(True), F.lit(False))))
        .withColumn("day", F.when(F.col("own"), F.col("day")).otherwise(F.date_add("day", 1)))
    )
    by_day = Window.partitionBy("account_no", "day").orderBy("at")
    last_24_hours = by_day.rangeBetween(1 - DAY_MICROS, 0)
    so_far = by_day.rangeBetween(Window.unboundedPreceding, 0)
    own_amount, own_count = F.when(F.col("own"), F.col("tran_amt")), F.when(F.col("own"), 1)
    windows = credits.select(
        "account_no",
        "day",
        "own",
        F.min("at").over(last_24_hours).alias("first_at"),
        F.col("at").alias("last_at"),
        F.sum("tran_amt").over(last_24_hours).alias("amount"),
        F.count(F.lit(1)).over(last_24_hours).alias("credits"),
        F.coalesce(F.sum(own_amount).over(so_far), F.lit(0)).alias("amount_so_far"),
        F.coalesce(F.sum(own_count).over(so_far), F.lit(0)).alias("credits_so_far"),
    ).where("own")
    totals = credits.where("own").groupBy("account_no", "day").agg(F.sum("tran_amt").alias("_amount"), F.count(F.lit(1)).alias("_credits"))
    earlier = Window.partitionBy("account_no").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        "account_no",
        "day",
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("amount_before"),
        F.coalesce(F.sum("_credits").over(earlier), F.lit(0)).alias("credits_before"),
    )
    spans = windows.where(F.col("amount") >= limit).join(totals, ["account_no", "day"])
    upto = {name: F.col(f"{name}_so_far") + F.col(f"{name}_before") for name in ("amount", "credits")}
    spans = spans.select(
        "account_no", "day", "first_at", "last_at",
        *(total.alias(f"{name}_upto") for name, total in upto.items()),
        *((total - F.col(name)).alias(f"{name}_skipped") for name, total in upto.items()),
    )
    cases = _joined_spans(_joined_spans(spans, ["account_no", "day"]), ["account_no"])
    posted = lambda at: F.expr(f"timestampadd(MICROSECOND, {at}, TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    return cases.select(
        "account_no",
        posted("first_at").alias("first_posted"),
        posted("last_at").alias("last_posted"),
        (F.col("credits_upto") - F.col("credits_skipped")).cast("bigint").alias("credits"),
        (F.col("amount_upto") - F.col("amount_skipped")).cast("decimal(28,2)").alias("total_amount"),
    )


def _joined_spans(spans: DataFrame, by: list[str]) -> DataFrame:
    """Spans that overlap, also through others, as one. Their running totals tell what lies inside."""
    order = Window.partitionBy(*by).orderBy("last_at", "first_at")
    apart = F.coalesce(F.col("first_at") > F.lag("last_at").over(order), F.lit(True)).cast("int")
    numbered = spans.withColumn("_apart", apart).withColumn("_case", F.sum("_apart").over(order))
    return numbered.groupBy(*by, "_case").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *(F.max(f"{name}_upto").alias(f"{name}_upto") for name in ("amount", "credits")),
        *(F.min(f"{name}_skipped").alias(f"{name}_skipped") for name in ("amount", "credits")),
    ).drop("_case")
