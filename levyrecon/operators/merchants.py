"""Merchant levy credits: card (POS) and web levies settled to the merchant pool account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.functions.joins import broadcast_if_small
from levyrecon.functions.text import settlement_date
from levyrecon.operators.reconcile import LEDGER_COLUMNS

MONEY_SUM = "decimal(24,2)"
COUNT_DEC = "decimal(24,4)"


def _merchant_category(narration: Column, cfg: LevyConfig) -> Column:
    expr = None
    for prefix, category in cfg.merchant_prefixes:
        cond = narration.startswith(prefix)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def merchant_legs(
    ledger: DataFrame,
    account_master: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
    days: RunDates | None = None,
) -> DataFrame:
    """Posted merchant levy credits to the merchant pool, tagged by narration prefix.

    Case-sensitive prefixes; del_flg is ignored and repeated rows stay repeated. The pool account
    is a hot key, so its acid set is broadcast (after a size check) and the ledger is filtered in
    its scan stage without a shuffle. ``days`` optionally restricts the ledger dates.
    Columns: category and the 16 ledger columns.
    """
    pool = account_master.where(F.col("foracid") == cfg.merchant_account).select("acid")
    pool = broadcast_if_small(pool, cfg.broadcast_row_limit)
    legs = ledger.where(
        (F.col("tran_sub_type") == cfg.merchant_sub_type)
        & (F.col("pstd_flg") == "Y")
        & (F.col("part_tran_type") == "C")
        & (F.col("tran_date") >= F.lit(cfg.merchant_start_date))
    )
    if days is not None:
        legs = legs.where(days.contains("tran_date"))
    legs = legs.join(pool, "acid", "left_semi")
    tagged = legs.withColumn("category", _merchant_category(F.col("tran_particular"), cfg))
    return tagged.where(F.col("category").isNotNull()).select("category", *LEDGER_COLUMNS)


def merchant_settlement_dates(legs: DataFrame) -> DataFrame:
    """Each merchant leg with the settlement day written in its narration (NULL if none)."""
    return legs.select(
        "tran_date",
        "tran_id",
        "part_tran_srl_num",
        "category",
        "tran_amt",
        "tran_particular",
        settlement_date(F.col("tran_particular")).alias("settlement_date"),
    )


def _volume_and_count(amount_sum: Column, cfg: LevyConfig) -> list[Column]:
    volume = amount_sum.cast(MONEY_SUM)
    return [
        (volume / F.lit(cfg.levy_amount)).cast(COUNT_DEC).alias("count_txn"),
        volume.alias("volume_txn"),
    ]


def merchant_totals_by_day(legs: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per ledger day and category: legs, levied payments implied (volume / levy) and volume."""
    totals = legs.groupBy("tran_date", "category").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("tran_amt").alias("_vol")
    )
    return totals.select(
        "tran_date", "category", "legs", *_volume_and_count(F.col("_vol"), cfg)
    )


def merchant_totals(
    legs: DataFrame, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Exactly two rows per run date, POS_MERCHANT then WEB_MERCHANT, NULL when nothing matched.

    The (run date, category) grid is generated from the date range (two rows per day) and
    outer-joined to the per-day totals, so a day without merchant credits still reports both.
    Columns: category, count_txn, volume_txn, week_date.
    """
    spark = legs.sparkSession
    categories = F.array(*[F.lit(c) for _, c in cfg.merchant_prefixes])
    days_seq = F.sequence(F.lit(days.start), F.lit(days.end), F.expr("INTERVAL 1 DAY"))
    grid = (
        spark.range(1)
        .select(F.explode(days_seq).alias("week_date"))
        .select("week_date", F.explode(categories).alias("category"))
    )
    sums = (
        legs.where(days.contains("tran_date"))
        .groupBy(F.col("tran_date").alias("week_date"), "category")
        .agg(F.sum("tran_amt").alias("_vol"))
    )
    rows = grid.join(sums, ["week_date", "category"], "left")
    return rows.select("category", *_volume_and_count(F.col("_vol"), cfg), "week_date")
