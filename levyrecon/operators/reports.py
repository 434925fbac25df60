"""The levy detail table and the reports built on it.

``categorized_detail`` is the one shared join: every levied credit leg with its receiver, sender,
codes and channel category. The levy detail table is that frame without the category, and the
state, category and code summaries aggregate it, so the detail join runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions import rules
from levyrecon.functions.joins import broadcast_if_small
from levyrecon.operators.reconcile import in_scope_accounts
from levyrecon.schemas import CATEGORY_SUMMARY

DETAIL_BODY = [
    "receiving_bank_account_number",
    "receiving_bank_account_name",
    "receiving_bvn",
    "sender_account_number",
    "sender_account_name",
    "sender_bvn",
    "payment_type",
    "date_of_transaction",
    "amount",
    "account_type",
    "account_class",
    "country",
    "le_book",
    "tran_id",
    "part_tran_srl_num",
]

LEVY_DETAIL_COLUMNS = ["week_date", *DETAIL_BODY]
CATEGORIZED_COLUMNS = [*DETAIL_BODY, "category"]


def categorized_detail(
    legs: DataFrame,
    matches: DataFrame,
    profiles: DataFrame,
    account_dim: DataFrame,
    best_bvn: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Levied credit legs with receiver, sender, codes and channel category.

    A credit leg qualifies when its (account, day, transaction, leg) is a register match, its
    receiving account is in scope with an eligible type, and its transfer has a sender profile
    (which here carries the transfer's funding source, ``source1``).
    Distinct rows of week_date, the 15 detail columns and category. The category depends only
    on the leg and its transfer, so dropping it leaves distinct detail rows.
    """
    credits = legs.where(F.col("part_tran_type") == "C")
    matched = matches.where(F.col("tran_id").isNotNull()).select(
        "week_date", "foracid", "tran_date", "tran_id", "part_tran_srl_num"
    )
    credits = credits.join(
        matched, ["week_date", "foracid", "tran_date", "tran_id", "part_tran_srl_num"], "left_semi"
    )
    receivers = in_scope_accounts(account_dim, cfg).where(
        F.col("account_type").isin(*cfg.eligible_account_types)
    )
    receivers = receivers.select(
        F.col("account_no").alias("foracid"),
        F.col("country").alias("bank_id"),
        F.col("account_name").alias("receiving_bank_account_name"),
        F.col("customer_id").alias("receiver_customer_id"),
        F.col("currency").alias("receiver_currency"),
        F.col("account_type").alias("receiver_account_type"),
    )
    receiver_bvn = best_bvn.select(
        F.col("customer_id").alias("receiver_customer_id"), "receiver_bvn"
    )
    senders = profiles.select(
        "week_date",
        "bank_id",
        "tran_date",
        "tran_id",
        "sender_account_number",
        F.col("account_name").alias("sender_account_name"),
        "sender_bvn",
        "source1",
    )
    key = ["week_date", "bank_id", "tran_date", "tran_id"]
    # Joined by transfer last, equal rows already lie together and are not dealt out again.
    rows = (
        credits.join(receivers, ["foracid", "bank_id"])
        .join(receiver_bvn, "receiver_customer_id", "left")
        .join(senders, key)
    )
    return rows.select(
        "week_date",
        F.col("foracid").alias("receiving_bank_account_number"),
        "receiving_bank_account_name",
        F.col("receiver_bvn").alias("receiving_bvn"),
        "sender_account_number",
        "sender_account_name",
        "sender_bvn",
        rules.payment_type("pstd_user_id", "tran_particular", cfg).alias("payment_type"),
        F.col("tran_date").alias("date_of_transaction"),
        F.col("tran_amt").alias("amount"),
        rules.account_type_code("receiver_currency", "receiver_account_type", cfg).alias(
            "account_type"
        ),
        F.lit(cfg.account_class).cast("int").alias("account_class"),
        F.col("bank_id").alias("country"),
        F.lit(cfg.le_book).alias("le_book"),
        "tran_id",
        "part_tran_srl_num",
        rules.channel_category(
            "tran_type", "pstd_user_id", "tran_particular", "source1", cfg
        ).alias("category"),
    ).distinct()


def levy_detail(categorized: DataFrame) -> DataFrame:
    """The levy detail table: one row per levied credit leg and run date (16 columns)."""
    return categorized.select(*LEVY_DETAIL_COLUMNS)


def _with_receiver_state(
    rows: DataFrame,
    account_dim: DataFrame,
    customer_master: DataFrame,
    branch_state: DataFrame,
    cfg: LevyConfig,
) -> DataFrame:
    """Detail rows, counted, with their receiving account, its customer and its branch's state.

    Equal rows are counted first, so that a receiver with very many of them is one row in the
    joins. These are the small side, joined first, and each large dimension is only probed for
    the day's receivers (Spark keeps the written join order). Rows without an
    in-scope account or a customer record drop out; an unknown branch or state gives 'NA'.
    Adds columns n, state and is_corporate (corp_id neither NULL nor empty).
    """
    rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    states = broadcast_if_small(
        branch_state.select(F.col("sol_id").alias("branch_code"), "state"), cfg.broadcast_row_limit
    )
    accounts = in_scope_accounts(account_dim, cfg).select(
        F.col("account_no").alias("receiving_bank_account_number"),
        F.col("customer_id").alias("orgkey"),
        F.col("country").alias("bank_id"),
        rules.branch_code("vision_ouc", cfg).alias("branch_code"),
    )
    customers = customer_master.select("orgkey", "bank_id", "corp_id")
    joined = (
        rows.join(accounts, "receiving_bank_account_number")
        .join(customers, ["orgkey", "bank_id"])
        .join(states, "branch_code", "left")
    )
    return joined.withColumn("state", F.coalesce(F.col("state"), F.lit("NA"))).withColumn(
        "is_corporate", F.col("corp_id").isNotNull() & (F.col("corp_id") != "")
    )


def _state_counts(df: DataFrame, keys: list[str], cfg: LevyConfig) -> DataFrame:
    corporate = F.sum(F.when(F.col("is_corporate"), F.col("n")).otherwise(0))
    individual = F.sum(F.when(F.col("is_corporate"), 0).otherwise(F.col("n")))
    total = F.sum("n")
    return df.groupBy(*keys).agg(
        corporate.alias("corporate"),
        individual.alias("individual"),
        total.alias("transaction_count"),
        rules.levy_times(total, cfg).alias("cumulative_amount_charged"),
    )


def state_report(
    detail: DataFrame,
    account_dim: DataFrame,
    branch_state: DataFrame,
    customer_master: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Levy detail rows per receiver's branch state, split corporate / individual.

    Detail rows whose receiving account or customer record is missing are left out; an unknown
    branch or state reports as 'NA'. Columns: datee, state, corporate, individual,
    transaction_count, cumulative_amount_charged (one row per run date and state).
    """
    rows = _with_receiver_state(
        detail.select("week_date", "receiving_bank_account_number"),
        account_dim,
        customer_master,
        branch_state,
        cfg,
    )
    counts = _state_counts(rows, ["week_date", "state"], cfg)
    return counts.select(
        F.col("week_date").alias("datee"),
        "state",
        "corporate",
        "individual",
        "transaction_count",
        "cumulative_amount_charged",
    )


def state_category_report(
    categorized: DataFrame,
    account_dim: DataFrame,
    branch_state: DataFrame,
    customer_master: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The state report split by channel category; sums over categories give the state report."""
    rows = _with_receiver_state(
        categorized.select("week_date", "receiving_bank_account_number", "category"),
        account_dim,
        customer_master,
        branch_state,
        cfg,
    )
    counts = _state_counts(rows, ["week_date", "state", "category"], cfg)
    return counts.select(
        F.col("week_date").alias("datee"),
        "state",
        "category",
        "corporate",
        "individual",
        "transaction_count",
        "cumulative_amount_charged",
    )


def state_report_gaps(
    detail: DataFrame,
    account_dim: DataFrame,
    customer_master: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Detail rows the state report leaves out: NO_ACCOUNT, else NO_CUSTOMER."""
    accounts = in_scope_accounts(account_dim, cfg).select(
        F.col("account_no").alias("receiving_bank_account_number"),
        F.col("customer_id").alias("orgkey"),
        F.col("country").alias("bank_id"),
        F.lit(True).alias("has_account"),
    )
    customers = customer_master.select("orgkey", "bank_id").withColumn("has_customer", F.lit(True))
    rows = detail.join(accounts, "receiving_bank_account_number", "left").join(
        customers, ["orgkey", "bank_id"], "left"
    )
    rows = rows.where(F.col("has_customer").isNull())
    return rows.select(
        "week_date",
        "date_of_transaction",
        "tran_id",
        "part_tran_srl_num",
        "receiving_bank_account_number",
        F.when(F.col("has_account").isNull(), F.lit("NO_ACCOUNT"))
        .otherwise(F.lit("NO_CUSTOMER"))
        .alias("reason"),
    )


def category_by_date(categorized: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows and levy per channel category and transfer date, for each run date."""
    total = F.count(F.lit(1))
    counts = categorized.groupBy("week_date", "category", "date_of_transaction").agg(
        total.alias("count_txn"), rules.levy_times(total, cfg).alias("volume_txn")
    )
    return counts.select("category", "count_txn", "volume_txn", "date_of_transaction", "week_date")


def _summary_cast(df: DataFrame) -> DataFrame:
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in CATEGORY_SUMMARY.fields]
    )


def channel_summary(by_date: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per run date and channel category: rows and levy (sums of the by-date counts).

    The transfer date is part of each distinct detail row, so a category's count is the sum of
    its by-date counts; this saves a second aggregation of the detail rows.
    """
    totals = by_date.groupBy("week_date", "category").agg(F.sum("count_txn").alias("n"))
    return _summary_cast(
        totals.select(
            "category",
            F.col("n").alias("count_txn"),
            (F.col("n") * F.lit(cfg.levy_amount)).alias("volume_txn"),
            "week_date",
        )
    )


def category_summary(
    by_date: DataFrame, merchant_rows: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Channel categories of each run date followed by the two merchant levy rows."""
    return channel_summary(by_date, cfg).unionByName(_summary_cast(merchant_rows))


def detail_code_summary(detail: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Detail rows per payment type and account type code, with levy and amount."""
    total = F.count(F.lit(1))
    counts = detail.groupBy("week_date", "payment_type", "account_type").agg(
        total.alias("transaction_count"),
        rules.levy_times(total, cfg).alias("levy_amount"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
    )
    return counts.select(
        "payment_type", "account_type", "transaction_count", "levy_amount", "amount", "week_date"
    )

