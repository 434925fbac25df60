"""Data-quality and exception reports around the levy reconciliation.

They explain what the detail table leaves out (and why) and check the assumptions the reports
rest on: unique dimension keys, one register row per levy, accounts present in both account
systems. All are joins and aggregations over whole tables; none collects anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions import rules
from levyrecon.functions.joins import broadcast_if_small
from levyrecon.operators.reconcile import (
    collected_register,
    in_scope_accounts,
    ledger_of_transfers,
    levied_transfers,
)

REGISTER_COLUMNS = [
    "foracid",
    "tran_id",
    "tran_date",
    "part_tran_srl_num",
    "chrg_tran_id",
    "coll_date",
    "coll_flg",
]

LEGS_PER_TASK = 250_000  # in the balance check; they take about 225 MB


def leg_payment_types(ledger: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Payment type code of every credit leg; repeated legs give one row."""
    return (
        ledger.where(F.col("part_tran_type") == "C")
        .select(
            "bank_id",
            "tran_date",
            "tran_id",
            "part_tran_srl_num",
            rules.payment_type("pstd_user_id", "tran_particular", cfg).alias("payment_type"),
        )
        .distinct()
    )


def account_type_codes(account_dim: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """The levy return's account type code of every warehouse account row."""
    return account_dim.select(
        "country",
        "le_book",
        "account_no",
        rules.account_type_code("currency", "account_type", cfg).alias("account_type_code"),
    )


def gl_account_roles(account_master: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Office accounts the reports depend on: LEVY_POOL, INTERBANK or MERCHANT_POOL."""
    role = (
        F.when(rules.is_levy_pool("foracid", cfg), F.lit("LEVY_POOL"))
        .when(rules.is_interbank("foracid", cfg), F.lit("INTERBANK"))
        .when(F.col("foracid") == cfg.merchant_account, F.lit("MERCHANT_POOL"))
    )
    return (
        account_master.select("acid", "foracid", "acct_name", role.alias("role"))
        .where(F.col("role").isNotNull())
    )


def account_branch_states(
    account_dim: DataFrame, branch_state: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every in-scope account with its branch code and the branch's state ('NA' if unknown)."""
    states = broadcast_if_small(
        branch_state.select(F.col("sol_id").alias("branch_code"), "state"), cfg.broadcast_row_limit
    )
    accounts = in_scope_accounts(account_dim, cfg).select(
        "account_no", "customer_id", rules.branch_code("vision_ouc", cfg).alias("branch_code")
    )
    return accounts.join(states, "branch_code", "left").select(
        "account_no",
        "customer_id",
        "branch_code",
        F.coalesce(F.col("state"), F.lit("NA")).alias("state"),
    )


def customer_bvn_conflicts(customer_bvn: DataFrame) -> DataFrame:
    """Customers with two or more distinct usable identity numbers.

    Usable means non-NULL and not the text NULL in any case. The pairs are deduplicated first,
    so a customer with very many repeated rows is reduced map-side before its group forms.
    """
    bvn = F.col("bvn")
    usable = customer_bvn.where(bvn.isNotNull() & (F.upper(bvn) != "NULL"))
    pairs = usable.select("customer_id", "bvn").distinct()
    return (
        pairs.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("bvn_count"),
            F.max("bvn").alias("chosen_bvn"),
            F.min("bvn").alias("other_bvn"),
        )
        .where(F.col("bvn_count") >= 2)
    )


def account_snapshot_gaps(account_master: DataFrame, account_dim: DataFrame) -> DataFrame:
    """Accounts missing from the warehouse snapshot, and snapshot rows missing from core banking."""
    dim_ids = account_dim.select(F.col("internal_acid").alias("acid"))
    core_ids = account_master.select("acid")
    missing_in_snapshot = account_master.join(dim_ids, "acid", "left_anti").select(
        F.lit("MISSING_IN_SNAPSHOT").alias("gap"),
        "acid",
        "foracid",
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("le_book"),
    )
    missing_in_core = (
        account_dim.withColumnRenamed("internal_acid", "acid")
        .join(core_ids, "acid", "left_anti")
        .select(
            F.lit("MISSING_IN_CORE").alias("gap"),
            "acid",
            F.col("account_no").alias("foracid"),
            "country",
            "le_book",
        )
    )
    return missing_in_snapshot.unionByName(missing_in_core)


def _repeated_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows of one table, with row and distinct-row counts.

    Equal rows are counted first, then the different rows of each key. NULL key parts group
    together.
    """
    key_value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(*keys)
        .agg(F.sum("_copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
        .select(
            F.lit(table).alias("table_name"),
            key_value.alias("key_value"),
            "row_count",
            "distinct_rows",
        )
    )


def dimension_key_audit(
    account_master: DataFrame,
    account_dim: DataFrame,
    branch_state: DataFrame,
    customer_master: DataFrame,
) -> DataFrame:
    """Every key value of the dimension tables held by more than one row (NULLs equal)."""
    return (
        _repeated_keys(account_master, "account_master", ["acid"])
        .unionByName(
            _repeated_keys(account_dim, "account_dim", ["country", "le_book", "account_no"])
        )
        .unionByName(_repeated_keys(branch_state, "branch_state", ["sol_id"]))
        .unionByName(_repeated_keys(customer_master, "customer_master", ["bank_id", "orgkey"]))
    )


def levy_register_duplicates(levy_register: DataFrame) -> DataFrame:
    """Register rows delivered more than once, with their number of copies."""
    return (
        levy_register.groupBy(*REGISTER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def levy_register_orphans(
    levy_register: DataFrame,
    ledger: DataFrame,
    run_date_filter: Column,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Collected register entries of the run dates whose charge never reached the ledger.

    ``run_date_filter`` selects collection days (a Column over ``coll_day``). Any ledger row
    with the charge's transaction id, on any day, counts as reaching it. The day's candidate
    charge ids are broadcast when their size check passes, so the ledger, the largest table,
    is only probed inside its scan stage and never shuffled; beyond the bound a shuffled join
    does the same work.
    """
    collected = levy_register.where(F.col("coll_flg") == "Y")
    if "coll_day" not in collected.columns:
        collected = collected.withColumn("coll_day", F.to_date("coll_date"))
    collected = collected.where(run_date_filter)
    candidates = broadcast_if_small(
        collected.select("chrg_tran_id").distinct(), cfg.broadcast_row_limit
    )
    reached = (
        ledger.select(F.col("tran_id").alias("chrg_tran_id"))
        .join(candidates, "chrg_tran_id", "left_semi")
        .distinct()
    )
    return (
        collected.join(reached, "chrg_tran_id", "left_anti")
        .select(F.col("coll_day").alias("week_date"), *REGISTER_COLUMNS)
        .distinct()
    )


def unmatched_levy_charges(debits: DataFrame, levy_register: DataFrame) -> DataFrame:
    """Charge debits of the run dates that found no collected register entry, each once."""
    reg = collected_register(levy_register).select(
        "reg_account", "reg_charge_id", "reg_coll_day"
    )
    lookups = debits.withColumn("dr_pstd_day", F.to_date("pstd_date"))
    unmatched = lookups.join(
        reg,
        (lookups.dr_account == reg.reg_account)
        & (lookups.tran_id == reg.reg_charge_id)
        & (lookups.dr_pstd_day == reg.reg_coll_day),
        "left_anti",
    )
    return unmatched.select(
        "week_date",
        F.col("tran_date").alias("dr_tran_date"),
        F.col("tran_id").alias("dr_tran_id"),
        F.col("part_tran_srl_num").alias("dr_part_tran_srl_num"),
        F.col("acid").alias("dr_acid"),
        "dr_account",
        F.col("tran_amt").alias("dr_tran_amt"),
        F.col("pstd_date").alias("dr_pstd_date"),
    ).distinct()


def transfer_leg_exclusions(
    ledger: DataFrame,
    account_dim: DataFrame,
    matches: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Legs of levied transfers that the detail ignores, with the first reason that holds.

    UNPOSTED, DELETED, DELETE_FLAG_NULL, else OUT_OF_SCOPE_ACCOUNT. Repeated legs give one row.
    """
    legs = ledger_of_transfers(ledger, levied_transfers(matches))
    scope = (
        in_scope_accounts(account_dim, cfg)
        .select(F.col("country").alias("bank_id"), F.col("internal_acid").alias("acid"))
        .distinct()
        .withColumn("in_scope", F.lit(True))
    )
    legs = legs.join(scope, ["bank_id", "acid"], "left")
    pstd, dele = F.col("pstd_flg"), F.col("del_flg")
    reason = (
        F.when(pstd.isNull() | (pstd != "Y"), F.lit("UNPOSTED"))
        .when(dele == "Y", F.lit("DELETED"))
        .when(dele.isNull(), F.lit("DELETE_FLAG_NULL"))
        .when(F.col("in_scope").isNull(), F.lit("OUT_OF_SCOPE_ACCOUNT"))
    )
    return (
        legs.select(
            "week_date",
            "bank_id",
            "tran_date",
            "tran_id",
            "part_tran_srl_num",
            "acid",
            "part_tran_type",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def levy_detail_exclusions(
    matches: DataFrame,
    detail: DataFrame,
    legs: DataFrame,
    profiles: DataFrame,
    account_dim: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Why each matched register entry produced no detail row.

    NO_CREDIT_LEG (no posted, undeleted, in-scope credit leg), else INELIGIBLE_ACCOUNT (the
    receiving account's type cannot be levied), else NO_SENDER (no sender profile).
    """
    entries = (
        matches.where(F.col("tran_id").isNotNull())
        .select("week_date", "foracid", "tran_id", "tran_date", "part_tran_srl_num")
        .distinct()
    )
    reported = detail.select(
        "week_date",
        F.col("receiving_bank_account_number").alias("foracid"),
        "tran_id",
        F.col("date_of_transaction").alias("tran_date"),
        "part_tran_srl_num",
    )
    leg_key = ["week_date", "foracid", "tran_date", "tran_id", "part_tran_srl_num"]
    missing = entries.join(reported, leg_key, "left_anti")
    eligible = in_scope_accounts(account_dim, cfg).select(
        F.col("account_no").alias("foracid"),
        F.col("country").alias("bank_id"),
        F.col("account_type").isin(*cfg.eligible_account_types).alias("eligible"),
    )
    senders = profiles.select("week_date", "bank_id", "tran_date", "tran_id").withColumn(
        "has_sender", F.lit(True)
    )
    credits = (
        legs.where(F.col("part_tran_type") == "C")
        .select(*leg_key, "bank_id")
        .join(eligible, ["foracid", "bank_id"], "left")
        .join(senders, ["week_date", "bank_id", "tran_date", "tran_id"], "left")
        .groupBy(*leg_key)
        .agg(
            F.max(F.coalesce(F.col("eligible"), F.lit(False))).alias("eligible"),
            F.max(F.coalesce(F.col("has_sender"), F.lit(False))).alias("has_sender"),
            F.max(F.lit(True)).alias("has_credit"),
        )
    )
    rows = missing.join(credits, leg_key, "left")
    reason = (
        F.when(F.col("has_credit").isNull(), F.lit("NO_CREDIT_LEG"))
        .when(~F.col("eligible"), F.lit("INELIGIBLE_ACCOUNT"))
        .when(~F.col("has_sender"), F.lit("NO_SENDER"))
    )
    return rows.select(
        "week_date", "foracid", "tran_id", "tran_date", "part_tran_srl_num", reason.alias("reason")
    )


def unbalanced_transactions(ledger: DataFrame) -> DataFrame:
    """Ledger transactions whose posted, undeleted debits and credits differ.

    Copies of a leg count once, and a NULL amount as 0. Legs of a lower-case type count as neither
    debit nor credit. A positive difference is a surplus of debits.
    """
    transaction = ["bank_id", "tran_date", "tran_id"]
    kept = ledger.where((F.col("pstd_flg") == "Y") & F.coalesce(F.col("del_flg") != "Y", F.lit(True)))
    kind, amount = F.col("part_tran_type"), F.col("tran_amt")
    # Of copies that differ, the greatest type counts, and its greatest amount. As numbers, types are
    # compared without sorting the legs.
    rank = F.when(kind > "D", 4).when(kind == "D", 3).when(kind > "C", 2).when(kind == "C", 1).otherwise(0)
    # Almost every leg is a group of its own, so gathering them before they are dealt out saves nothing.
    # A task gets so many legs, however large the ledger is, and its memory stays the same.
    leg_key = [*transaction, "part_tran_srl_num"]
    dealt = kept.select(*leg_key, kind, amount).repartition(1 + ledger.count() // LEGS_PER_TASK, *leg_key)
    legs = dealt.groupBy(*leg_key).agg(
        F.max(rank).alias("rank"),
        F.max(F.when(kind == "D", amount)).alias("debit"),
        F.max(F.when(kind == "C", amount)).alias("credit"),
    )

    def total(rank: int, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("rank") == rank, F.col(name))), F.lit(0)).cast("decimal(28,2)")

    return (
        legs.groupBy(*transaction)
        .agg(F.count(F.lit(1)).alias("legs"), total(3, "debit").alias("debits"), total(1, "credit").alias("credits"))
        .withColumn("difference", (F.col("debits") - F.col("credits")).cast("decimal(28,2)"))
        .where("difference != 0")
    )
