"""The levy reconciliation as one lazy DataFrame graph over a range of run dates.

``LevyPlan`` names every stage of the reconciliation. Stages are built on first use and shared,
so a job that needs several outputs (the daily run) plans the detail join once. The register
matches and the transfer legs, which later stages use several times, are stored on first use: the
ledger is read three times, for credits, debits and transfer legs. Nothing else is executed until an
output is written or collected.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.operators import merchants, reconcile, reports
from levyrecon.session import stored
from levyrecon.sources.tables import LevyInputs

LEG_COLUMNS = [
    "week_date",
    "bank_id",
    "tran_date",
    "tran_id",
    "part_tran_srl_num",
    "part_tran_type",
    "tran_amt",
    "tran_type",
    "tran_particular",
    "pstd_user_id",
    "pstd_date",
    "foracid",
]


class LevyPlan:
    """All stages of the levy reconciliation for the run dates ``days``."""

    def __init__(
        self, inputs: LevyInputs, days: RunDates | dt.date | str, cfg: LevyConfig = DEFAULT_CONFIG
    ):
        self.inputs = inputs
        self.days = days if isinstance(days, RunDates) else RunDates.of(days)
        self.cfg = cfg

    # Charges and register -------------------------------------------------------------
    @cached_property
    def levy_pools(self) -> DataFrame:
        """Levy pool accounts, size-checked once and shared by every stage."""
        return reconcile.levy_pool_accounts(self.inputs.account_master, self.cfg)

    @cached_property
    def charge_pairs(self) -> DataFrame:
        i = self.inputs
        return reconcile.charge_pairs(
            i.ledger, i.account_master, self.days, self.cfg, self.levy_pools
        )

    @cached_property
    def charge_debits(self) -> DataFrame:
        i = self.inputs
        return reconcile.charge_debits(
            i.ledger, i.account_master, self.days, self.cfg, self.levy_pools
        )

    @cached_property
    def posting_days(self):
        """Scalar (lo, hi) of the posting days of the run dates' posted debits."""
        return reconcile.posting_day_span(self.inputs.ledger, self.days)

    @cached_property
    def register_lookup(self) -> DataFrame:
        """The register matches as computed from ledger and register."""
        register = self.inputs.levy_register
        # A register stored by collection day is pruned to the debits' posting days.
        span = self.posting_days if "coll_day" in register.columns else None
        return reconcile.register_match(self.charge_debits, register, span)

    @cached_property
    def register_match(self) -> DataFrame:
        return stored(self.register_lookup)

    # Transfers -------------------------------------------------------------------------
    @cached_property
    def levied_legs(self) -> DataFrame:
        """The transfer legs as computed from the ledger."""
        i = self.inputs
        return reconcile.transfer_legs(i.ledger, i.account_dim, self.register_match, self.cfg)

    @cached_property
    def transfer_legs(self) -> DataFrame:
        """The transfer legs with what later stages read of them.

        Those look at the narrations of channel credits alone, and at the day of posting.
        """
        i = self.inputs
        told = (F.col("part_tran_type") == "C") & (F.col("pstd_user_id") == self.cfg.channel_user)
        ledger = i.ledger.withColumns(
            {
                "tran_particular": F.when(told, F.col("tran_particular")),
                "pstd_date": F.to_date("pstd_date"),
            }
        )
        legs = reconcile.transfer_legs(ledger, i.account_dim, self.register_match, self.cfg)
        return stored(legs.select(*LEG_COLUMNS))

    @cached_property
    def debit_summary(self) -> DataFrame:
        return reconcile.transfer_debit_summary(self.transfer_legs, self.cfg)

    @cached_property
    def transfer_sender(self) -> DataFrame:
        return self.debit_summary.select("week_date", "foracid", "bank_id", "tran_date", "tran_id")

    @cached_property
    def funding_source(self) -> DataFrame:
        return self.debit_summary.select("week_date", "tran_date", "tran_id", "bank_id", "source1")

    @cached_property
    def best_bvn(self) -> DataFrame:
        return reconcile.customer_best_bvn(self.inputs.customer_bvn)

    @cached_property
    def sender_profile(self) -> DataFrame:
        return reconcile.sender_profile(
            self.transfer_sender, self.inputs.account_dim, self.best_bvn, self.cfg
        )

    @cached_property
    def funded_senders(self) -> DataFrame:
        """The sender profiles with the funding source of their transfers, from one aggregation."""
        return reconcile.sender_profile(
            self.debit_summary, self.inputs.account_dim, self.best_bvn, self.cfg, ("source1",)
        )

    # Detail and reports ----------------------------------------------------------------
    @cached_property
    def categorized(self) -> DataFrame:
        """week_date, the 15 detail columns and category."""
        return reports.categorized_detail(
            self.transfer_legs,
            self.register_match,
            self.funded_senders,
            self.inputs.account_dim,
            self.best_bvn,
            self.cfg,
        )

    @cached_property
    def levy_detail(self) -> DataFrame:
        return reports.levy_detail(self.categorized)

    def state_report(self, detail: DataFrame | None = None) -> DataFrame:
        i = self.inputs
        return reports.state_report(
            self.levy_detail if detail is None else detail,
            i.account_dim,
            i.branch_state,
            i.customer_master,
            self.cfg,
        )

    @cached_property
    def category_by_date(self) -> DataFrame:
        return reports.category_by_date(self.categorized, self.cfg)

    @cached_property
    def merchant_legs(self) -> DataFrame:
        i = self.inputs
        return merchants.merchant_legs(i.ledger, i.account_master, self.cfg, self.days)

    @cached_property
    def merchant_totals(self) -> DataFrame:
        return merchants.merchant_totals(self.merchant_legs, self.days, self.cfg)

    def category_summary(self, by_date: DataFrame | None = None) -> DataFrame:
        return reports.category_summary(
            self.category_by_date if by_date is None else by_date, self.merchant_totals, self.cfg
        )

    def use_stage(self, name: str, df: DataFrame) -> None:
        """Replaces a stage by a stored copy (read back from a table), before later stages use it.

        Reading a stored stage cuts the lineage: later stages recompute from the table.
        """
        if name not in type(self).__dict__:
            raise ValueError(f"unknown stage {name}")
        self.__dict__[name] = df

    def day(self, df: DataFrame, column: str = "week_date") -> DataFrame:
        """Rows of ``df`` that belong to the plan's run dates (a no-op filter for one plan)."""
        return df.where(self.days.contains(column))

