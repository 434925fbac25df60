"""Loading the levy reports of a date range into the warehouse's own report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.operators import reports
from levyrecon.plans.daily import CATEGORIZED_STAGE, JobPaths, present_days
from levyrecon.plans.levy import LevyPlan
from levyrecon.sources import sinks
from levyrecon.sources.report_tables import day_totals, load_days
from levyrecon.sources.tables import LevyInputs


def load_report_tables(
    inputs: LevyInputs,
    days: RunDates,
    database: str,
    stage_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Loads levy_detail, category_by_date and category_summary of every day; returns totals.

    The categorized detail is stored once under ``stage_dir`` and feeds all three tables. The
    totals (table_name, week_date, row_count, levy_amount) are read back from the loaded tables,
    so that they can be held against the warehouse's own.
    """
    plan = LevyPlan(inputs, days, cfg)
    path = JobPaths(stage_dir).stage("categorized", days)
    sinks.write_stage(plan.categorized, path)
    spark = inputs.ledger.sparkSession
    plan.use_stage("categorized", sinks.read_day_table(spark, path, CATEGORIZED_STAGE))
    with_detail = present_days(plan.categorized)
    volume = F.col("volume_txn")
    tables = {
        "levy_detail": (reports.levy_detail(plan.categorized), with_detail, F.lit(cfg.levy_amount)),
        "category_by_date": (plan.category_by_date, with_detail, volume),
        "category_summary": (plan.category_summary(), days.days(), volume),
    }
    totals = []
    for name, (rows, present, amount) in tables.items():
        load_days(rows, f"{database}.{name}", days, present)
        loaded = day_totals(spark.table(f"{database}.{name}"), days, amount)
        totals.append(loaded.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, totals)
