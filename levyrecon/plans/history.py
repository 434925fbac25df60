"""Reports over a range of run dates, computed as one job grouped by run date.

Each daily output is defined per run date; these reports evaluate the reconciliation for every
day of the range in one plan (the run date is a column), so a quarter costs one pass over the
ledger partitions of the quarter rather than ninety daily jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions import rules
from levyrecon.functions.dates import RunDates
from levyrecon.operators import merchants
from levyrecon.operators.reconcile import charge_credits
from levyrecon.plans.levy import LevyPlan
from levyrecon.sources.tables import LevyInputs


def state_report_history(inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG):
    """The state report of every run date in the range (days without detail rows are absent)."""
    return LevyPlan(inputs, days, cfg).state_report()


def receiver_levy_totals(inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG):
    """Levy charged to each receiving account over the range, with amounts and first/last day."""
    detail = LevyPlan(inputs, days, cfg).levy_detail
    n = F.count(F.lit(1))
    return detail.groupBy("receiving_bank_account_number").agg(
        n.alias("levied_credits"),
        rules.levy_times(n, cfg).alias("levy_charged"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_received"),
        F.min("date_of_transaction").alias("first_date"),
        F.max("date_of_transaction").alias("last_date"),
    )


def category_monthly_summary(
    inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Daily category summaries of the range rolled up to calendar months, merchant rows included.

    days = number of run dates whose count for the category is non-NULL.
    """
    daily = LevyPlan(inputs, days, cfg).category_summary()
    return daily.groupBy(F.trunc("week_date", "month").alias("month"), "category").agg(
        F.sum("count_txn").cast("decimal(28,4)").alias("count_txn"),
        F.sum("volume_txn").cast("decimal(28,2)").alias("volume_txn"),
        F.count("count_txn").alias("days"),
    )


def levy_pool_credits_by_day(
    ledger: DataFrame, account_master: DataFrame, days: RunDates | None, cfg: LevyConfig
) -> DataFrame:
    """Posted credits to levy pool accounts per day (all days if ``days`` is None)."""
    credits = charge_credits(ledger, account_master, days, cfg)
    return credits.groupBy("tran_date").agg(
        F.count(F.lit(1)).alias("credited_legs"),
        F.sum("tran_amt").cast("decimal(28,2)").alias("credited_amount"),
    )


def levy_collection_reconciliation(
    inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per day: levy credited to the pools against levy reported in the detail for that run date.

    A positive difference is levy credited but not reported (unregistered, uncollected or
    ineligible credits); repeated ledger legs count on the credited side.
    """
    spark = inputs.ledger.sparkSession
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(days.start), F.lit(days.end), F.expr("INTERVAL 1 DAY"))).alias(
            "week_date"
        )
    )
    credited = levy_pool_credits_by_day(
        inputs.ledger, inputs.account_master, days, cfg
    ).withColumnRenamed("tran_date", "week_date")
    reported = (
        LevyPlan(inputs, days, cfg)
        .levy_detail.groupBy("week_date")
        .agg(F.count(F.lit(1)).alias("reported_rows"))
    )
    rows = grid.join(credited, "week_date", "left").join(reported, "week_date", "left")
    money = "decimal(28,2)"
    # 0.00 for a day without pool credits; NULL stays NULL when credits exist without amounts.
    credited_amount = (
        F.when(F.col("credited_legs").isNull(), F.lit(0))
        .otherwise(F.col("credited_amount"))
        .cast(money)
    )
    reported_rows = F.coalesce(F.col("reported_rows"), F.lit(0)).cast("bigint")
    reported_amount = (reported_rows * F.lit(cfg.levy_amount)).cast(money)
    return rows.select(
        "week_date",
        F.coalesce(F.col("credited_legs"), F.lit(0)).cast("bigint").alias("credited_legs"),
        credited_amount.alias("credited_amount"),
        reported_rows.alias("reported_rows"),
        reported_amount.alias("reported_amount"),
        (credited_amount - reported_amount).cast(money).alias("difference"),
    )


def merchant_totals_history(
    inputs: LevyInputs, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merchant levy per ledger day and category over the whole history."""
    legs = merchants.merchant_legs(inputs.ledger, inputs.account_master, cfg)
    return merchants.merchant_totals_by_day(legs, cfg)


def merchant_totals_by_settlement_date(
    inputs: LevyInputs, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merchant levy by the settlement day written in the narrations (NULL day is one group)."""
    legs = merchants.merchant_legs(inputs.ledger, inputs.account_master, cfg)
    dated = merchants.merchant_settlement_dates(legs)
    totals = dated.groupBy("category", "settlement_date").agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum("tran_amt").cast("decimal(24,2)").alias("_vol"),
        F.min("tran_date").alias("first_tran_date"),
        F.max("tran_date").alias("last_tran_date"),
    )
    return totals.select(
        "category",
        "settlement_date",
        "legs",
        (F.col("_vol") / F.lit(cfg.levy_amount)).cast("decimal(24,4)").alias("count_txn"),
        F.col("_vol").alias("volume_txn"),
        "first_tran_date",
        "last_tran_date",
    )


def levy_charge_lag(inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG):
    """Per run date, matched register entries by days between the transfer and its charge.

    A levy is normally charged the day of the transfer or the day after; a growing tail of
    later charges points at delayed collection. Entries are the distinct matched register rows
    of each run date. Columns: week_date, lag_days, entries.
    """
    matches = LevyPlan(inputs, days, cfg).register_match.where(F.col("tran_id").isNotNull())
    entries = matches.select(
        "week_date", "foracid", "tran_id", "tran_date", "part_tran_srl_num"
    ).distinct()
    return entries.groupBy(
        "week_date", F.datediff("week_date", "tran_date").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("entries"))
