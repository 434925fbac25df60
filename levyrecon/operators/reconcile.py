"""Tracing levy charges back to the transfers they were collected for.

A levy charge is a ledger transaction that debits the levied receiver and credits a levy pool
account with the same amount. The steps below pair those legs, look the debit up in the levy
register, collect the legs of the levied transfer and describe its sender. Every frame carries
``week_date``: the run date whose charges the row descends from, so one plan serves a single day
or a whole range of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions import rules
from levyrecon.functions.dates import RunDates
from levyrecon.functions.joins import broadcast_if_small

LEDGER_COLUMNS = [
    "bank_id",
    "tran_date",
    "tran_id",
    "part_tran_srl_num",
    "part_tran_type",
    "acid",
    "tran_amt",
    "tran_type",
    "tran_sub_type",
    "tran_particular",
    "pstd_user_id",
    "pstd_flg",
    "del_flg",
    "value_date",
    "pstd_date",
    "rcre_time",
]

TRANSFER_KEY = ["week_date", "bank_id", "tran_date", "tran_id"]


def levy_pool_accounts(account_master: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Levy pool accounts (acid, foracid, acct_name), broadcast when provably small."""
    pools = account_master.where(rules.is_levy_pool("foracid", cfg)).select(
        "acid", "foracid", "acct_name"
    )
    return broadcast_if_small(pools, cfg.broadcast_row_limit)


def charge_credits(
    ledger: DataFrame,
    account_master: DataFrame,
    days: RunDates | None,
    cfg: LevyConfig = DEFAULT_CONFIG,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Posted credits of the run dates (all dates if None) to a levy pool account, with the
    pool's number and name.

    The pool accounts hold a large share of all credits, so they are joined by broadcast (when
    small) and the credits are never shuffled by account.
    """
    credits = ledger.where((F.col("part_tran_type") == "C") & (F.col("pstd_flg") == "Y"))
    if days is not None:
        credits = credits.where(days.contains("tran_date"))
    if pools is None:
        pools = levy_pool_accounts(account_master, cfg)
    return credits.join(pools, "acid")


def _posted_debits(ledger: DataFrame, days: RunDates) -> DataFrame:
    return ledger.where(
        days.contains("tran_date") & (F.col("part_tran_type") == "D") & (F.col("pstd_flg") == "Y")
    )


def charge_pairs(
    ledger: DataFrame,
    account_master: DataFrame,
    days: RunDates,
    cfg: LevyConfig = DEFAULT_CONFIG,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Every (levy credit, debit) pair of one charge: same day, transaction and amount.

    One row per combination of a credit row and a debit row with a different leg number, so a
    charge with m credits and n debits of equal amount gives m x n rows, and a leg delivered
    twice pairs twice. This is the reconciliation's audit stage; the later steps use
    ``charge_debits``, which finds the same debits without building the pairs.
    """
    cr = charge_credits(ledger, account_master, days, cfg, pools).select(
        F.col("tran_id").alias("cr_tran_id"),
        F.col("part_tran_srl_num").alias("cr_part_tran_srl_num"),
        F.col("tran_date").alias("cr_tran_date"),
        F.col("value_date").alias("cr_value_date"),
        F.col("pstd_date").alias("cr_pstd_date"),
        F.col("rcre_time").alias("cr_rcre_time"),
        F.col("tran_amt").alias("cr_tran_amt"),
        F.col("acid").alias("cr_acid"),
        F.col("foracid").alias("cr_account"),
        F.col("acct_name").alias("cr_account_name"),
        F.col("tran_particular").alias("cr_tran_particular"),
    )
    am = account_master.select(
        F.col("acid").alias("dr_acid"),
        F.col("schm_type").alias("account_type"),
        F.col("cif_id").alias("dr_customer_id"),
        F.col("foracid").alias("dr_account"),
        F.col("acct_name").alias("dr_account_name"),
    )
    dr = _posted_debits(ledger, days).select(
        F.col("tran_id").alias("dr_tran_id"),
        F.col("part_tran_srl_num").alias("dr_part_tran_srl_num"),
        F.col("tran_date").alias("dr_tran_date"),
        F.col("value_date").alias("dr_value_date"),
        F.col("pstd_date").alias("dr_pstd_date"),
        F.col("rcre_time").alias("dr_rcre_time"),
        F.col("tran_amt").alias("dr_tran_amt"),
        F.col("acid").alias("dr_acid"),
        F.col("tran_particular").alias("dr_tran_particular"),
    )
    pairs = cr.join(
        dr,
        (cr.cr_tran_date == dr.dr_tran_date)
        & (cr.cr_tran_id == dr.dr_tran_id)
        & (cr.cr_tran_amt == dr.dr_tran_amt)
        & (cr.cr_part_tran_srl_num != dr.dr_part_tran_srl_num),
    ).join(am, "dr_acid")
    return pairs.select(
        "cr_tran_id",
        "cr_part_tran_srl_num",
        "cr_tran_date",
        "cr_value_date",
        "cr_pstd_date",
        "cr_rcre_time",
        "cr_tran_amt",
        "cr_acid",
        "cr_account",
        "cr_account_name",
        "cr_tran_particular",
        "dr_tran_id",
        "dr_part_tran_srl_num",
        "dr_tran_date",
        "dr_value_date",
        "dr_pstd_date",
        "dr_rcre_time",
        "dr_tran_amt",
        "dr_acid",
        "account_type",
        "dr_customer_id",
        "dr_account",
        "dr_account_name",
        "dr_tran_particular",
    )


def charge_debits(
    ledger: DataFrame,
    account_master: DataFrame,
    days: RunDates,
    cfg: LevyConfig = DEFAULT_CONFIG,
    pools: DataFrame | None = None,
) -> DataFrame:
    """Debit rows that take part in at least one charge pair, each row once.

    Credits are first reduced to one row per (day, transaction, amount) holding their least and
    greatest leg number. A debit pairs with some credit exactly when one of those differs from
    its own leg number, so this is a linear equi-join: no pair is materialised, however many
    legs a batch charge has. Columns: week_date and the debit's ledger columns plus dr_account.
    """
    credit_keys = (
        charge_credits(ledger, account_master, days, cfg, pools)
        .where(F.col("part_tran_srl_num").isNotNull() & F.col("tran_amt").isNotNull())
        .groupBy("tran_date", "tran_id", "tran_amt")
        .agg(
            F.min("part_tran_srl_num").alias("min_cr_leg"),
            F.max("part_tran_srl_num").alias("max_cr_leg"),
        )
    )
    debits = _posted_debits(ledger, days).join(
        credit_keys.hint("shuffle_hash"), ["tran_date", "tran_id", "tran_amt"]
    )
    debits = debits.where(
        (F.col("min_cr_leg") != F.col("part_tran_srl_num"))
        | (F.col("max_cr_leg") != F.col("part_tran_srl_num"))
    )
    accounts = account_master.select("acid", F.col("foracid").alias("dr_account"))
    return debits.join(accounts, "acid").select(
        F.col("tran_date").alias("week_date"), *LEDGER_COLUMNS, "dr_account"
    )


def collected_register(levy_register: DataFrame) -> DataFrame:
    """Collected register entries keyed for lookup by (account, charge id, collection day).

    A register stored by collection day (see ``sources.register_store``) carries the day as its
    partition column ``coll_day``, which is used directly so that filters on it prune folders.
    """
    if "coll_day" in levy_register.columns:
        coll_day = F.col("coll_day")
    else:
        coll_day = F.to_date("coll_date")
    return levy_register.where(F.col("coll_flg") == "Y").select(
        F.col("foracid").alias("reg_account"),
        F.col("chrg_tran_id").alias("reg_charge_id"),
        coll_day.alias("reg_coll_day"),
        "foracid",
        "tran_id",
        F.to_date("tran_date").alias("tran_date"),
        "part_tran_srl_num",
    )


def posting_day_span(ledger: DataFrame, days: RunDates) -> Column:
    """(lo, hi) of the posting days of the run dates' posted debits, as one scalar subquery.

    Every charge debit is among these debits, so register entries collected outside the span
    cannot match one. The subquery is a single aggregate over the run dates' ledger slice.
    """
    pstd_day = F.to_date("pstd_date")
    return (
        _posted_debits(ledger, days)
        .agg(F.struct(F.min(pstd_day).alias("lo"), F.max(pstd_day).alias("hi")))
        .scalar()
    )


def posting_days(ledger: DataFrame, days: RunDates) -> DataFrame:
    """Distinct (tran_date, pstd_day) of the run dates' posted debits."""
    return _posted_debits(ledger, days).select("tran_date", F.to_date("pstd_date").alias("pstd_day")).distinct()


def debit_lookups(debits: DataFrame) -> DataFrame:
    """Distinct (week_date, account, charge id, posting day, acid) of charge debit rows."""
    return debits.select(
        "week_date",
        "dr_account",
        F.col("tran_id").alias("dr_tran_id"),
        F.to_date("pstd_date").alias("dr_pstd_day"),
        F.col("acid").alias("dr_acid"),
    ).distinct()


def pair_lookups(pairs: DataFrame) -> DataFrame:
    """The same lookups read from stored charge pairs (with their week_date column)."""
    return pairs.select(
        "week_date",
        "dr_account",
        "dr_tran_id",
        F.to_date("dr_pstd_date").alias("dr_pstd_day"),
        "dr_acid",
    ).distinct()


def match_lookups(
    lookups: DataFrame, levy_register: DataFrame, coll_day_span: Column | None = None
) -> DataFrame:
    """Looks each charge debit up in the levy register.

    Matches on account number, charge id and collection day = posting day of the debit, with
    coll_flg 'Y' (filtered before the outer join so it cannot turn it into an inner join). A
    debit without a match keeps only its acid. Distinct rows, so repeated register rows,
    repeated legs and batch charges leave no repeats.
    Columns: week_date, foracid, tran_id, tran_date, part_tran_srl_num, acid.
    """
    reg = collected_register(levy_register)
    if coll_day_span is not None:
        # Only entries collected on a posting day of the debits can match. On a register stored
        # by collection day this is a partition filter evaluated at run time.
        lo, hi = coll_day_span.getField("lo"), coll_day_span.getField("hi")
        reg = reg.where(F.col("reg_coll_day").between(lo, hi))
    matched = lookups.join(
        reg,
        (lookups.dr_account == reg.reg_account)
        & (lookups.dr_tran_id == reg.reg_charge_id)
        & (lookups.dr_pstd_day == reg.reg_coll_day),
        "left",
    )
    return matched.select(
        "week_date",
        "foracid",
        "tran_id",
        "tran_date",
        "part_tran_srl_num",
        F.col("dr_acid").alias("acid"),
    ).distinct()


def register_match(
    debits: DataFrame, levy_register: DataFrame, coll_day_span: Column | None = None
) -> DataFrame:
    """Register matches of the charge debits (see ``match_lookups``)."""
    return match_lookups(debit_lookups(debits), levy_register, coll_day_span)


def in_scope_accounts(account_dim: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Warehouse account rows of the reporting entity (country and ledger book)."""
    return account_dim.where((F.col("country") == cfg.country) & (F.col("le_book") == cfg.le_book))


def levied_transfers(matches: DataFrame) -> DataFrame:
    """Distinct (week_date, tran_date, tran_id) of the transfers named by register matches."""
    return (
        matches.where(F.col("tran_id").isNotNull())
        .select("week_date", "tran_date", "tran_id")
        .distinct()
    )


def ledger_of_transfers(ledger: DataFrame, transfers: DataFrame) -> DataFrame:
    """Ledger rows of the given transfers, one copy per run date that names the transfer.

    The ledger is first bounded to the days of the transfers, by one scalar subquery that holds a
    value for each calendar day at most. On a ledger stored by day this becomes a partition filter
    evaluated at run time, so only the days the transfers fall on are read, also where one of them
    is years older than the others; the equi-join then picks the exact transfers. ``transfers``
    is read twice, so it should be a stored stage.
    """
    day = F.col("tran_date")
    span = F.struct(
        F.min(day).alias("lo"), F.max(day).alias("hi"), F.collect_set(day).alias("days")
    )
    span = transfers.agg(span).scalar()
    within = day.between(span.getField("lo"), span.getField("hi"))
    bounded = ledger.where(within & F.array_contains(span.getField("days"), day))
    # The transfers are few beside the ledger, whose rows then need no sorting.
    return bounded.join(transfers.hint("shuffle_hash"), ["tran_date", "tran_id"])


def transfer_legs(
    ledger: DataFrame,
    account_dim: DataFrame,
    matches: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """All posted, undeleted legs of the levied transfers, with in-scope account and customer.

    The transfers are the (tran_date, tran_id) named by matched register entries; their dates
    may precede the run date. A NULL del_flg drops the leg. Legs whose account has no in-scope
    warehouse row are dropped. Each leg appears once per run date however many register rows
    name its transfer; a leg delivered twice appears twice.
    Columns: week_date, the 16 ledger columns, foracid, cif_id.
    """
    posted = ledger.where((F.col("pstd_flg") == "Y") & (F.col("del_flg") != "Y"))
    legs = ledger_of_transfers(posted, levied_transfers(matches))
    scope = in_scope_accounts(account_dim, cfg).select(
        F.col("country").alias("bank_id"),
        F.col("internal_acid").alias("acid"),
        F.col("account_no").alias("foracid"),
        F.col("customer_id").alias("cif_id"),
    )
    return legs.join(scope, ["bank_id", "acid"]).select(
        "week_date", *LEDGER_COLUMNS, "foracid", "cif_id"
    )


def transfer_debit_summary(legs: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Sender and funding source of each levied transfer from its in-scope debit legs.

    foracid = the greatest debit account number in binary order (an office account such as
    NGN00012509558 beats any all-digit customer number); source1 = INTERBANK when any debit
    account is an interbank settlement account, else OTHERS. Both are combinable aggregates,
    so a transfer with very many legs is reduced map-side before the shuffle.
    Columns: week_date, bank_id, tran_date, tran_id, foracid, source1.
    """
    return (
        legs.where(F.col("part_tran_type") == "D")
        .groupBy(*TRANSFER_KEY)
        .agg(
            F.max("foracid").alias("foracid"),
            F.max(rules.is_interbank("foracid", cfg).cast("int")).alias("_interbank"),
        )
        .select(
            *TRANSFER_KEY,
            "foracid",
            F.when(F.col("_interbank") == 1, F.lit("INTERBANK"))
            .otherwise(F.lit("OTHERS"))
            .alias("source1"),
        )
    )


def customer_best_bvn(customer_bvn: DataFrame) -> DataFrame:
    """One identity number per customer for use as sender and one for use as receiver.

    receiver_bvn = greatest non-NULL value (the texts NULL/null/Null count and beat digits);
    sender_bvn = greatest value whose upper-cased form is not 'NULL'. Values are not trimmed.
    Columns: customer_id, sender_bvn, receiver_bvn.
    """
    bvn = F.col("bvn")
    return (
        customer_bvn.where(bvn.isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max(F.when(F.upper(bvn) != "NULL", bvn)).alias("sender_bvn"),
            F.max(bvn).alias("receiver_bvn"),
        )
    )


def sender_profile(
    senders: DataFrame,
    account_dim: DataFrame,
    best_bvn: DataFrame,
    cfg: LevyConfig = DEFAULT_CONFIG,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Adds the sender's customer, name and identity number; masks office-account senders.

    Senders without an in-scope warehouse account are dropped. The name is never masked. Columns
    of ``senders`` named in ``keep`` come last.
    Columns: week_date, foracid, bank_id, tran_date, tran_id, customer_id, account_name, bvn,
    sender_account_number, sender_bvn.
    """
    accounts = in_scope_accounts(account_dim, cfg).select(
        F.col("account_no").alias("foracid"), "customer_id", "account_name"
    )
    bvn = best_bvn.select("customer_id", F.col("sender_bvn").alias("bvn"))
    prof = senders.join(accounts, "foracid").join(bvn, "customer_id", "left")
    return prof.select(
        "week_date",
        "foracid",
        "bank_id",
        "tran_date",
        "tran_id",
        "customer_id",
        "account_name",
        "bvn",
        rules.mask_sender("customer_id", "foracid", cfg).alias("sender_account_number"),
        rules.mask_sender("customer_id", "bvn", cfg).alias("sender_bvn"),
        *keep,
    )
