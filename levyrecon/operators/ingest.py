"""Validating delivered ledger legs before they reach the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levyrecon.operators.reconcile import LEDGER_COLUMNS

LEG_KEY = ["bank_id", "tran_date", "tran_id", "part_tran_srl_num"]

# Columns a leg cannot do without, in the order their absence is reported.
REQUIRED_COLUMNS = ("bank_id", "tran_date", "tran_id", "part_tran_srl_num", "acid", "tran_amt")


def malformed_reason() -> Column:
    """The first defect of a leg, or NULL for a well-formed leg.

    A leg is malformed when a required column is NULL or part_tran_type is not exactly C or D
    (a lower-case c or d is malformed too). Nothing is trimmed or re-cased.
    """
    expr = None
    for name in REQUIRED_COLUMNS:
        cond = F.col(name).isNull()
        reason = F.lit(f"NULL_{name.upper()}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    ptype = F.col("part_tran_type")
    return expr.when(ptype.isNull() | ~ptype.isin("C", "D"), F.lit("BAD_PART_TRAN_TYPE"))


def split_legs(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid legs with the 16 ledger columns, quarantined legs with a ``reason`` column).

    Valid plus quarantined rows equal the input rows; repeated legs are kept.
    """
    tagged = ledger.withColumn("reason", malformed_reason())
    valid = tagged.where(F.col("reason").isNull()).select(*LEDGER_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull()).select(*LEDGER_COLUMNS, "reason")
    return valid, quarantined


def first_per_leg(legs: DataFrame) -> DataFrame:
    """One row per leg key; copies of a leg are identical, so any one of them stands for all."""
    return legs.dropDuplicates(LEG_KEY)
