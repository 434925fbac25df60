"""What late postings changed in levy detail that was already reported."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.plans.levy import LevyPlan
from levyrecon.session import stored
from levyrecon.sources.tables import LevyInputs


TRANSFER = ["week_date", "tran_date", "tran_id"]


def restated_plans(
    inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG
) -> tuple[LevyPlan, LevyPlan]:
    """The plans of the final levy detail and of the first reported one, for transfers that can differ.

    The first one comes from what was posted by the end of each run date. Charges fall on the run
    date itself, so theirs is a test of single ledger rows; the legs of the levied transfers are
    tested once they carry the run date. The register needs no test: an entry matches only a debit
    posted on the day the entry was collected.

    A transfer's detail rows depend on its own legs and register matches alone. So both versions
    are equal where no leg was late and the first charges match all that the final ones do.
    """
    on_time = F.to_date("pstd_date") <= F.col("tran_date")
    whole = LevyPlan(inputs, days, cfg)
    charges = LevyPlan(replace(inputs, ledger=inputs.ledger.where(on_time)), days, cfg)
    entry = [*TRANSFER, "foracid", "part_tran_srl_num"]
    late_matches = whole.register_match.join(charges.register_match, entry, "left_anti")
    posted_late = F.col("pstd_date") > F.col("week_date")
    late_legs = whole.transfer_legs.where(posted_late)
    differ = stored(late_matches.select(*TRANSFER).union(late_legs.select(*TRANSFER)).distinct())

    legs = stored(whole.transfer_legs.join(differ, TRANSFER, "left_semi"))
    final, first = LevyPlan(inputs, days, cfg), LevyPlan(inputs, days, cfg)
    final.use_stage("register_match", whole.register_match.join(differ, TRANSFER, "left_semi"))
    first.use_stage("register_match", charges.register_match.join(differ, TRANSFER, "left_semi"))
    final.use_stage("transfer_legs", legs)
    first.use_stage("transfer_legs", legs.where(~posted_late))
    return final, first


def levy_detail_restatement(
    inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rows that only the final detail has (ADDED) or only the first reported one (REMOVED).

    Both versions hold each row once, so a row of a single version is a group of one.
    """
    final, first = (plan.levy_detail for plan in restated_plans(inputs, days, cfg))
    return (
        final.withColumn("change", F.lit("ADDED"))
        .unionByName(first.withColumn("change", F.lit("REMOVED")))
        .groupBy(*final.columns)
        .agg(F.count(F.lit(1)).alias("versions"), F.min("change").alias("change"))
        .where("versions = 1")
        .select("change", *final.columns)
    )
