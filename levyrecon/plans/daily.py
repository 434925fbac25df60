"""The daily levy job and its resumable backfill.

One run writes, for each of its run dates, the levy detail table, the state report CSV and the
two category summaries, replacing that day's earlier rows. The stages the outputs share are
stored as tables first (charge pairs, register matches, transfer legs, categorized detail),
which cuts the lineage: a lost executor recomputes from the last stored stage, not from the raw
ledger.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates, yesterday
from levyrecon.operators import reports
from levyrecon.plans import progress
from levyrecon.plans.levy import LevyPlan
from levyrecon.schemas import (
    CATEGORY_BY_DATE,
    CATEGORY_SUMMARY,
    LEDGER,
    LEVY_DETAIL,
    STATE_REPORT,
)
from levyrecon.sources import sinks
from levyrecon.sources.tables import LevyInputs

OUTPUTS = ("levy_detail", "state_report", "category_by_date", "category_summary")

REGISTER_MATCH_STAGE = T.StructType(
    [
        T.StructField("foracid", T.StringType()),
        T.StructField("tran_id", T.StringType()),
        T.StructField("tran_date", T.DateType()),
        T.StructField("part_tran_srl_num", T.StringType()),
        T.StructField("acid", T.StringType()),
        T.StructField("week_date", T.DateType()),
    ]
)

TRANSFER_LEGS_STAGE = T.StructType(
    list(LEDGER.fields)
    + [
        T.StructField("foracid", T.StringType()),
        T.StructField("cif_id", T.StringType()),
        T.StructField("week_date", T.DateType()),
    ]
)

CATEGORIZED_STAGE = T.StructType(
    list(LEVY_DETAIL.fields) + [T.StructField("category", T.StringType())]
)


@dataclass(frozen=True)
class JobPaths:
    """Where one deployment of the levy job keeps its tables."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def stage(self, name: str, days: RunDates) -> str:
        """A stage table of the run over ``days``; a rerun of the same days replaces it whole."""
        span = f"{days.start.isoformat()}_{days.end.isoformat()}"
        return f"{self.root.rstrip('/')}/_stages/{name}/days={span}"

    @property
    def progress(self) -> str:
        return f"{self.root.rstrip('/')}/_completed_days"


def present_days(df: DataFrame, column: str = "week_date") -> list[dt.date]:
    """Run dates that have rows in ``df`` (at most one value per day of the run, so bounded)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def run_levy_days(
    inputs: LevyInputs, days: RunDates, out_dir: str, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Writes the four daily outputs for every run date in ``days``; returns their row counts.

    Errors are not caught: the first failing step stops the run and raises.
    Columns of the result: output, week_date, row_count.
    """
    spark = inputs.ledger.sparkSession
    paths = JobPaths(out_dir)
    all_days = days.days()
    plan = LevyPlan(inputs, days, cfg)

    plan.use_stage("register_match", plan.day(store_register_match(plan, out_dir)))
    # Transfer legs feed both the credit side and the sender/funding side of the detail; stored
    # once, the ledger days are scanned and joined to the accounts only once.
    sinks.write_stage(plan.levied_legs, paths.stage("transfer_legs", days))
    stored_legs = sinks.read_day_table(
        spark, paths.stage("transfer_legs", days), TRANSFER_LEGS_STAGE
    )
    plan.use_stage("transfer_legs", plan.day(stored_legs))
    # The shared detail join, stored once and read by every output.
    sinks.write_stage(plan.categorized, paths.stage("categorized", days))
    categorized = plan.day(
        sinks.read_day_table(spark, paths.stage("categorized", days), CATEGORIZED_STAGE)
    )
    single_day = days.start == days.end
    detail_days = None if single_day else present_days(categorized)

    detail = reports.levy_detail(categorized)
    sinks.replace_days(detail, paths.table("levy_detail"), all_days, detail_days)
    by_date = reports.category_by_date(categorized, cfg)
    sinks.replace_days(by_date, paths.table("category_by_date"), all_days, detail_days)
    summary = plan.category_summary(by_date)
    sinks.replace_days(summary, paths.table("category_summary"), all_days, all_days)

    written_detail = plan.day(
        sinks.read_day_table(spark, paths.table("levy_detail"), LEVY_DETAIL)
    )
    state = plan.state_report(written_detail).withColumn("week_date", F.col("datee"))
    sinks.write_csv_per_day(
        state, paths.table("state_report"), all_days, None if single_day else present_days(state)
    )
    return output_counts(spark, out_dir, days)


# One stage or output at a time ----------------------------------------------------------------


def store_charge_pairs(plan: LevyPlan, out_dir: str) -> DataFrame:
    """Stores all charge pairs of the plan's run dates as their stage table; returns the rows."""
    pairs = plan.charge_pairs
    path = JobPaths(out_dir).stage("charge_pairs", plan.days)
    sinks.write_stage(pairs.withColumn("week_date", F.col("cr_tran_date")), path)
    return sinks.read_day_table(pairs.sparkSession, path, pairs.schema)


def store_register_match(plan: LevyPlan, out_dir: str) -> DataFrame:
    """Stores the register matches laid out for lookup by transfer; returns the rows."""
    path = JobPaths(out_dir).stage("register_match", plan.days)
    sinks.write_keyed_layout(
        plan.register_lookup, path, "week_date", ["tran_date", "tran_id", "part_tran_srl_num"]
    )
    return sinks.read_day_table(plan.inputs.ledger.sparkSession, path, REGISTER_MATCH_STAGE)


def _store_days(plan: LevyPlan, rows: DataFrame, out_dir: str, name: str, schema) -> DataFrame:
    """Replaces the rows of the plan's run dates in one output table; returns them as stored.

    A single day goes straight into its folder; for a range, the days without rows are told
    apart from what was computed, so their earlier rows go too.
    """
    path, days = JobPaths(out_dir).table(name), plan.days
    present = None if days.start == days.end else present_days(rows)
    sinks.replace_days(rows, path, days.days(), present)
    return plan.day(sinks.read_day_table(rows.sparkSession, path, schema))


def store_levy_detail(plan: LevyPlan, out_dir: str) -> DataFrame:
    return _store_days(plan, plan.levy_detail, out_dir, "levy_detail", LEVY_DETAIL)


def store_category_by_date(plan: LevyPlan, out_dir: str) -> DataFrame:
    return _store_days(plan, plan.category_by_date, out_dir, "category_by_date", CATEGORY_BY_DATE)


def store_category_summary(plan: LevyPlan, out_dir: str) -> DataFrame:
    return _store_days(plan, plan.category_summary(), out_dir, "category_summary", CATEGORY_SUMMARY)


def export_state_report(plan: LevyPlan, out_dir: str) -> DataFrame:
    """Exports the state report as one CSV file per run date; returns the rows read back."""
    state = plan.state_report().withColumn("week_date", F.col("datee"))
    path, days = JobPaths(out_dir).table("state_report"), plan.days
    present = None if days.start == days.end else present_days(state)
    sinks.write_csv_per_day(state, path, days.days(), present)
    exported = sinks.read_csv_report(state.sparkSession, path, STATE_REPORT)
    return plan.day(exported).drop("week_date")


def read_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The four output tables of a job folder (state report read back from its CSV files)."""
    paths = JobPaths(out_dir)
    return {
        "levy_detail": sinks.read_day_table(spark, paths.table("levy_detail"), LEVY_DETAIL),
        "state_report": sinks.read_csv_report(spark, paths.table("state_report"), STATE_REPORT),
        "category_by_date": sinks.read_day_table(
            spark, paths.table("category_by_date"), CATEGORY_BY_DATE
        ),
        "category_summary": sinks.read_day_table(
            spark, paths.table("category_summary"), CATEGORY_SUMMARY
        ),
    }


def output_counts(spark: SparkSession, out_dir: str, days: RunDates) -> DataFrame:
    """Rows each output holds for each run date (0 when it holds none)."""
    tables = read_outputs(spark, out_dir)
    counts = reduce(
        DataFrame.unionByName,
        [
            days_filter(df, days)
            .groupBy("week_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("output", F.lit(name))
            for name, df in tables.items()
        ],
    )
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(days.start), F.lit(days.end), F.expr("INTERVAL 1 DAY"))).alias(
            "week_date"
        ),
    ).select("week_date", F.explode(F.array(*[F.lit(o) for o in OUTPUTS])).alias("output"))
    return grid.join(counts, ["week_date", "output"], "left").select(
        "output", "week_date", F.coalesce(F.col("row_count"), F.lit(0)).alias("row_count")
    )


def days_filter(df: DataFrame, days: RunDates) -> DataFrame:
    return df.where(days.contains("week_date"))


def daily_levy_run(
    inputs: LevyInputs,
    out_dir: str,
    run_date: dt.date | str | None = None,
    cfg: LevyConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """The daily job for one run date (yesterday by default)."""
    day = RunDates.of(run_date if run_date is not None else yesterday())
    return run_levy_days(inputs, day, out_dir, cfg)


# Backfill -----------------------------------------------------------------------------------

def _contiguous_runs(days: list[dt.date], max_len: int) -> list[list[dt.date]]:
    runs: list[list[dt.date]] = []
    for d in sorted(days):
        if runs and (d - runs[-1][-1]).days == 1 and len(runs[-1]) < max_len:
            runs[-1].append(d)
        else:
            runs.append([d])
    return runs


def levy_backfill(
    inputs: LevyInputs,
    days: RunDates,
    out_dir: str,
    cfg: LevyConfig = DEFAULT_CONFIG,
    chunk_days: int = 31,
    stores: dict[str, tuple[str, str]] | None = None,
    keep_reference: bool = False,
) -> DataFrame:
    """Runs the daily job for every day of the range; resumable after a stop.

    Days recorded as complete are skipped, unless something that they read has changed since: the
    configuration, the ledger of the day or of a transfer levied on it, the register entries that
    its charges can match, or an account, branch or customer table. With ``keep_reference``, a
    change of these last tables redoes nothing: a finished day keeps what they said at the time.
    The ledger and the register are checked without reading them where ``stores`` names the
    folders that hold them by day (see ``day_stores``).

    The other days are processed in chunks of
    consecutive days, each chunk as one range job (the run date is a column, so a chunk costs
    about one daily run); a chunk is recorded as complete only after all four outputs of its
    days are written. A stop mid-chunk leaves its days unrecorded, and the rerun replaces their
    partial rows, so the end state equals that of one uninterrupted run.
    Returns the category_summary rows of the whole range.
    """
    spark, paths = inputs.ledger.sparkSession, JobPaths(out_dir)
    marks = progress.input_marks(inputs, cfg, stores)
    done = progress.completed_days(spark, paths.progress, marks, keep_reference)
    pending = [d for d in days.days() if d not in done]
    for run in _contiguous_runs(pending, chunk_days):
        chunk = RunDates.of(run[0], run[-1])
        run_levy_days(inputs, chunk, out_dir, cfg)
        matches = sinks.read_day_table(spark, paths.stage("register_match", chunk), REGISTER_MATCH_STAGE)
        progress.mark_complete(paths.progress, progress.parts_read(inputs, chunk, matches), marks)
    summary = sinks.read_day_table(spark, paths.table("category_summary"), CATEGORY_SUMMARY)
    return days_filter(summary, days)
