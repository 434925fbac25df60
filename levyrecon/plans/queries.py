"""Named queries: each reads the seven input tables from a folder and returns one report.

Every function takes ``(spark, tables_dir)`` plus optional parameters and returns a lazy
DataFrame with the report's columns in order. Those with an ``out_dir`` store their result there
(by default under the shared checkpoint folder) and return it as stored. Daily reports default to ``DEFAULT_RUN_DATE``
and range reports to ``DEFAULT_START``..``DEFAULT_END`` (the sample quarter); pass other dates
for other days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.operators import audits, collection, merchants, persons, repair, reports
from levyrecon.plans import daily, history, monitoring, restatement
from levyrecon.plans.levy import LevyPlan
from levyrecon.schemas import LEVY_REGISTER
from levyrecon.session import job_dir
from levyrecon.sources.tables import LevyInputs, day_stores

DEFAULT_RUN_DATE = dt.date(2023, 11, 19)
DEFAULT_START = dt.date(2023, 10, 1)
DEFAULT_END = dt.date(2023, 12, 31)

DateLike = dt.date | str


def _inputs(spark: SparkSession, tables_dir: str) -> LevyInputs:
    return LevyInputs.from_dir(spark, tables_dir)


def _plan(spark: SparkSession, tables_dir: str, run_date, cfg) -> LevyPlan:
    return LevyPlan(_inputs(spark, tables_dir), RunDates.of(run_date), cfg)


def _range(start, end) -> RunDates:
    return RunDates.of(start, end)


def _job_dir(spark: SparkSession, job: str, tables_dir: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, job, tables_dir)


# Dimension tables --------------------------------------------------------------------------


def leg_payment_type(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Channel payment type code of every credit leg in the ledger."""
    return audits.leg_payment_types(_inputs(spark, tables_dir).ledger, cfg)


def account_type_code(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Levy-return account type code of each warehouse account."""
    return audits.account_type_codes(_inputs(spark, tables_dir).account_dim, cfg)


def gl_account_roles(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Office accounts the levy reports depend on, with their role."""
    return audits.gl_account_roles(_inputs(spark, tables_dir).account_master, cfg)


def account_branch_state(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Every in-scope account placed in its branch's state."""
    i = _inputs(spark, tables_dir)
    return audits.account_branch_states(i.account_dim, i.branch_state, cfg)


def customer_best_bvn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sender and one receiver identity number per customer."""
    from levyrecon.operators.reconcile import customer_best_bvn as best

    return best(_inputs(spark, tables_dir).customer_bvn)


def customer_bvn_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding more than one distinct usable identity number."""
    return audits.customer_bvn_conflicts(_inputs(spark, tables_dir).customer_bvn)


def account_snapshot_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts missing from one of the two account systems."""
    i = _inputs(spark, tables_dir)
    return audits.account_snapshot_gaps(i.account_master, i.account_dim)


def dimension_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values of the dimension tables held by more than one row."""
    i = _inputs(spark, tables_dir)
    return audits.dimension_key_audit(
        i.account_master, i.account_dim, i.branch_state, i.customer_master
    )


def levy_register_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Levy register rows delivered more than once."""
    return audits.levy_register_duplicates(_inputs(spark, tables_dir).levy_register)


# Daily reconciliation stages ------------------------------------------------------------------


def charge_pairs(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Stores each levy pool credit of the run date paired with every debit of its charge."""
    out = _job_dir(spark, "charge_pairs", tables_dir, out_dir)
    return daily.store_charge_pairs(_plan(spark, tables_dir, run_date, cfg), out)


def register_match(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Stores each charge debit looked up in the levy register, sorted by levied transfer."""
    out = _job_dir(spark, "register_match", tables_dir, out_dir)
    return daily.store_register_match(_plan(spark, tables_dir, run_date, cfg), out).drop("week_date")


def unmatched_levy_charges(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """Charge debits of the run date without a collected register entry."""
    p = _plan(spark, tables_dir, run_date, cfg)
    return audits.unmatched_levy_charges(p.charge_debits, p.inputs.levy_register).drop("week_date")


def levy_register_orphans(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """Collected register entries of the run date whose charge never reached the ledger."""
    i = _inputs(spark, tables_dir)
    days = RunDates.of(run_date)
    orphans = audits.levy_register_orphans(
        i.levy_register, i.ledger, days.contains("coll_day"), cfg
    )
    return orphans.drop("week_date")


def transfer_legs(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    cfg=DEFAULT_CONFIG,
):
    """Posted, undeleted, in-scope legs of the levied transfers."""
    return _plan(spark, tables_dir, run_date, cfg).levied_legs.drop("week_date")


def transfer_leg_exclusions(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """Legs of levied transfers that the detail ignores, with the reason."""
    p = _plan(spark, tables_dir, run_date, cfg)
    return audits.transfer_leg_exclusions(
        p.inputs.ledger, p.inputs.account_dim, p.register_match, cfg
    ).drop("week_date")


def transfer_sender(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    cfg=DEFAULT_CONFIG,
):
    """One sender account per levied transfer."""
    return _plan(spark, tables_dir, run_date, cfg).transfer_sender.drop("week_date")


def funding_source(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    cfg=DEFAULT_CONFIG,
):
    """INTERBANK or OTHERS per levied transfer."""
    return _plan(spark, tables_dir, run_date, cfg).funding_source.drop("week_date")


def sender_profile(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    cfg=DEFAULT_CONFIG,
):
    """Sender's customer, name and identity number per levied transfer."""
    return _plan(spark, tables_dir, run_date, cfg).sender_profile.drop("week_date")


def levy_detail(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Writes the run date's levy detail rows into the detail table."""
    out = _job_dir(spark, "levy_detail", tables_dir, out_dir)
    return daily.store_levy_detail(_plan(spark, tables_dir, run_date, cfg), out)


def levy_detail_exclusions(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """Why each matched register entry of the run date produced no detail row."""
    p = _plan(spark, tables_dir, run_date, cfg)
    exclusions = audits.levy_detail_exclusions(
        p.register_match,
        p.levy_detail,
        p.transfer_legs,
        p.sender_profile,
        p.inputs.account_dim,
        cfg,
    )
    return exclusions.drop("week_date")


def categorized_detail(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """The run date's detail rows with their channel category."""
    return _plan(spark, tables_dir, run_date, cfg).categorized.select(
        *reports.CATEGORIZED_COLUMNS
    )


def state_report(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Exports the run date's detail rows per receiver's state, corporate and individual."""
    out = _job_dir(spark, "state_report", tables_dir, out_dir)
    return daily.export_state_report(_plan(spark, tables_dir, run_date, cfg), out)


def state_report_gaps(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """Detail rows of the run date that the state report leaves out."""
    p = _plan(spark, tables_dir, run_date, cfg)
    return reports.state_report_gaps(
        p.levy_detail, p.inputs.account_dim, p.inputs.customer_master, cfg
    ).drop("week_date")


def state_category_report(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """The state report of the run date split by channel category."""
    p = _plan(spark, tables_dir, run_date, cfg)
    i = p.inputs
    return reports.state_category_report(
        p.categorized, i.account_dim, i.branch_state, i.customer_master, cfg
    )


def detail_code_summary(
    spark: SparkSession, tables_dir: str, run_date: DateLike = DEFAULT_RUN_DATE, cfg=DEFAULT_CONFIG
):
    """Detail rows of the run date per payment type and account type code."""
    return reports.detail_code_summary(_plan(spark, tables_dir, run_date, cfg).levy_detail, cfg)


def category_by_date(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Writes the run date's detail rows per category and transfer date into their table."""
    out = _job_dir(spark, "category_by_date", tables_dir, out_dir)
    return daily.store_category_by_date(_plan(spark, tables_dir, run_date, cfg), out)


def category_summary(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Writes the run date's channel categories and two merchant rows into their table."""
    out = _job_dir(spark, "category_summary", tables_dir, out_dir)
    return daily.store_category_summary(_plan(spark, tables_dir, run_date, cfg), out)


# Levy that was not charged, or not as due --------------------------------------------------------


def levy_charge_differences(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Levy charges that took more or less from an account than its collected credits owe."""
    i = _inputs(spark, tables_dir)
    return collection.levy_charge_differences(i.ledger, i.account_master, i.levy_register, cfg)


def unlevied_credits(
    spark: SparkSession,
    tables_dir: str,
    min_amount: str = "10000.00",
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Customer credits of at least ``min_amount`` for which no levy was collected."""
    i = _inputs(spark, tables_dir)
    return collection.unlevied_credits(i.ledger, i.account_dim, i.levy_register, min_amount, cfg)


def levy_free_spells(
    spark: SparkSession,
    tables_dir: str,
    min_amount: str = "10000.00",
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Runs of days on which none of an account's levy-size credits was levied."""
    i = _inputs(spark, tables_dir)
    return collection.levy_free_spells(i.ledger, i.account_dim, i.levy_register, min_amount, cfg)


def split_credits(
    spark: SparkSession,
    tables_dir: str,
    min_amount: str = "10000.00",
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Accounts that receive several credits below ``min_amount`` which reach it within 24 hours."""
    i = _inputs(spark, tables_dir)
    return collection.split_credits(i.ledger, i.account_dim, min_amount, cfg)


def levy_register_repair(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Stores entries for charges that the register cannot trace, and a register completed by them."""
    i, out = _inputs(spark, tables_dir), _job_dir(spark, "levy_register_repair", tables_dir, out_dir)
    repairs = repair.register_repairs(i.ledger, i.levy_register, i.account_master, i.account_dim, cfg)
    repairs.write.mode("overwrite").parquet(f"{out}/repairs")
    repairs = spark.read.schema(repairs.schema).parquet(f"{out}/repairs")
    columns = LEVY_REGISTER.names
    completed = i.levy_register.select(*columns).unionByName(repairs.select(*columns))
    completed.write.mode("overwrite").parquet(f"{out}/levy_register")
    return repairs


def unbalanced_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger transactions whose debits and credits differ."""
    return audits.unbalanced_transactions(_inputs(spark, tables_dir).ledger)


# Persons --------------------------------------------------------------------------------------


def same_person_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer records grouped by person, through the identity numbers they share."""
    return persons.same_person_customers(_inputs(spark, tables_dir).customer_bvn)


def own_account_levies(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Levied transfers of the range between two accounts of one person."""
    i = _inputs(spark, tables_dir)
    detail = LevyPlan(i, _range(start_date, end_date), cfg).levy_detail
    return persons.own_account_levies(
        detail, i.account_dim, persons.same_person_customers(i.customer_bvn), cfg
    )


# Merchant levy --------------------------------------------------------------------------------


def merchant_legs(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Posted merchant levy credits of the whole history, tagged by category."""
    i = _inputs(spark, tables_dir)
    return merchants.merchant_legs(i.ledger, i.account_master, cfg)


def merchant_settlement_date(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Settlement day written in each merchant levy narration."""
    return merchants.merchant_settlement_dates(merchant_legs(spark, tables_dir, cfg))


def merchant_totals(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike = DEFAULT_RUN_DATE,
    cfg=DEFAULT_CONFIG,
):
    """POS and web merchant levy of the run date (always two rows)."""
    return _plan(spark, tables_dir, run_date, cfg).merchant_totals


def merchant_totals_history(
    spark: SparkSession,
    tables_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Merchant levy per ledger day and category over the whole history."""
    return history.merchant_totals_history(_inputs(spark, tables_dir), cfg)


def merchant_totals_by_settlement_date(
    spark: SparkSession, tables_dir: str, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merchant levy per narration settlement day and category."""
    return history.merchant_totals_by_settlement_date(_inputs(spark, tables_dir), cfg)


# Date ranges ----------------------------------------------------------------------------------


def state_report_history(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """State reports of every run date in the range, in one job."""
    return history.state_report_history(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def levy_detail_by_account_history(
    spark: SparkSession, tables_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
    account: str | None = None, cfg=DEFAULT_CONFIG,
):
    """The levy detail rows of a receiving account (or of all) over a range of run dates."""
    detail = LevyPlan(_inputs(spark, tables_dir), _range(start_date, end_date), cfg).levy_detail
    if account is None:
        return detail
    return detail.where(detail["receiving_bank_account_number"] == account)


def levy_detail_restatement(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Detail rows that postings made after their run date added or removed."""
    return restatement.levy_detail_restatement(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def receiver_levy_totals(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Levy charged to each receiving account over the range."""
    return history.receiver_levy_totals(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def category_monthly_summary(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Daily category summaries of the range rolled up to months."""
    return history.category_monthly_summary(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def levy_collection_reconciliation(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Per day, levy credited to the pools against levy reported in the detail."""
    return history.levy_collection_reconciliation(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def levy_charge_lag(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Matched register entries per run date by days between transfer and charge."""
    return history.levy_charge_lag(_inputs(spark, tables_dir), _range(start_date, end_date), cfg)


def branch_levy_outliers(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Days on which a branch has far fewer or more levied credits than usual on that weekday."""
    return monitoring.branch_levy_outliers(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def levy_difference_causes(
    spark: SparkSession,
    tables_dir: str,
    start_date=DEFAULT_START,
    end_date=DEFAULT_END,
    cfg=DEFAULT_CONFIG,
):
    """Per day and cause, why the levy credited to the pools differs from the levy reported."""
    return monitoring.levy_difference_causes(
        _inputs(spark, tables_dir), _range(start_date, end_date), cfg
    )


def payers_by_period(
    spark: SparkSession, tables_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
    out_dir: str | None = None, cfg=DEFAULT_CONFIG,
):
    """Stores a small summary of each day's paying accounts, and counts them over longer periods."""
    days = _range(start_date, end_date)
    path = f"{_job_dir(spark, 'payers_by_period', tables_dir, out_dir)}/payers"
    monitoring.store_payer_summaries(_inputs(spark, tables_dir), days, path, cfg)
    return monitoring.payers_by_period(spark, path, days)


# Jobs that write tables -----------------------------------------------------------------------


def daily_levy_run(
    spark: SparkSession,
    tables_dir: str,
    run_date: DateLike | None = None,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Writes the four outputs of the run date (yesterday by default) and counts their rows.

    Without ``out_dir`` the tables go to a folder for these inputs under the shared checkpoint
    folder.
    """
    out = _job_dir(spark, "daily_levy_run", tables_dir, out_dir)
    return daily.daily_levy_run(_inputs(spark, tables_dir), out, run_date, cfg)


def levy_backfill(
    spark: SparkSession, tables_dir: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
    out_dir: str | None = None, cfg=DEFAULT_CONFIG,
):
    """Runs the daily job for every day of the range (resumable); returns the category summaries."""
    out = _job_dir(spark, "levy_backfill", tables_dir, out_dir)
    days, stores = _range(start_date, end_date), day_stores(spark, tables_dir)
    return daily.levy_backfill(_inputs(spark, tables_dir), days, out, cfg, stores=stores)


def late_charge_alerts(
    spark: SparkSession, tables_dir: str, max_hours: int = 24, out_dir: str | None = None
) -> DataFrame:
    """Streams register and ledger, and returns the entries whose charge was not posted in time."""
    from levyrecon.sources.tables import table_path
    from levyrecon.streaming import charge_alerts
    from levyrecon.streaming import ledger_stream as ls

    out = _job_dir(spark, f"late_charge_alerts-{max_hours}", tables_dir, out_dir)
    register = ls.ledger_table_stream(
        spark, table_path(tables_dir, "levy_register", spark), schema=LEVY_REGISTER
    )
    ledger = ls.ledger_table_stream(spark, table_path(tables_dir, "ledger", spark))
    ls.run_to_end(charge_alerts.start_late_charge_alerts(register, ledger, out, max_hours))
    return charge_alerts.read_late_charge_alerts(spark, out)


def levy_pool_daily_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cfg=DEFAULT_CONFIG,
):
    """Streams the ledger files of ``tables_dir`` into running per-day levy pool totals."""
    from levyrecon.sources.tables import read_table, table_path
    from levyrecon.streaming import ledger_stream as ls

    out = _job_dir(spark, "levy_pool_daily_stream", tables_dir, out_dir)
    accounts = read_table(spark, table_path(tables_dir, "account_master", spark), "account_master")
    stream = ls.ledger_table_stream(spark, table_path(tables_dir, "ledger", spark))
    totals = ls.levy_pool_daily_totals(stream, accounts, cfg)
    ls.run_to_end(ls.start_levy_pool_totals(totals, f"{out}/levy_pool_daily", f"{out}/_checkpoint"))
    return spark.read.schema(
        "tran_date date, credited_legs bigint, credited_amount decimal(28,2)"
    ).parquet(f"{out}/levy_pool_daily")
