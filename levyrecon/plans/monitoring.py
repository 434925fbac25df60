"""Reports that watch the levy over a range of run dates: outliers, payers and unexplained differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.operators import audits
from levyrecon.operators.ingest import LEG_KEY
from levyrecon.operators.reconcile import charge_credits
from levyrecon.plans.levy import LevyPlan
from levyrecon.session import stored
from levyrecon.sources.sinks import read_day_table, replace_days
from levyrecon.sources.tables import LevyInputs

MONEY = "decimal(28,2)"
PAYERS = T.StructType([T.StructField("week_date", T.DateType()), T.StructField("payers", T.BinaryType())])
SKETCH_BITS = 14  # a day's summary takes up to 16 KB, and counts are off by about 1%


def each_day(spark: SparkSession, days: RunDates) -> DataFrame:
    """One row for each run date of the range, as ``week_date``."""
    every = F.sequence(F.lit(days.start), F.lit(days.end), F.expr("INTERVAL 1 DAY"))
    return spark.range(1).select(F.explode(every).alias("week_date"))


def branch_levy_outliers(inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Days on which a branch has far fewer or more levied credits than on the same weekday of the range.

    Far means more than one and a half times the quartiles' distance (1 at least) beyond them. Every
    branch with a levied credit in the range has a value for each day, 0 included.
    """
    accounts = audits.account_branch_states(inputs.account_dim, inputs.branch_state, cfg)
    accounts = accounts.where("branch_code IS NOT NULL").select("account_no", "branch_code", "state")
    by_account = LevyPlan(inputs, days, cfg).levy_detail.groupBy(
        "week_date", F.col("receiving_bank_account_number").alias("account_no")
    ).agg(F.count(F.lit(1)).alias("levied"))
    branch = ["branch_code", "state"]
    counted = by_account.join(accounts, "account_no").groupBy(*branch, "week_date").agg(F.sum("levied").alias("levied"))
    # From here on there is at most a row for each branch and day.
    every = F.sequence(F.lit(days.start), F.lit(days.end), F.expr("INTERVAL 1 DAY"))
    values = F.map_from_entries(F.collect_list(F.struct("week_date", "levied")))
    filled = (
        counted.groupBy(*branch)
        .agg(values.alias("values"))
        .select(*branch, "values", F.explode(every).alias("week_date"))
        .select(*branch, "week_date", F.coalesce(F.try_element_at("values", "week_date"), F.lit(0)).alias("levied"))
    )
    weekday = Window.partitionBy("branch_code", F.dayofweek("week_date"))
    quartiles = F.percentile("levied", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(weekday)
    low, usual, high = (F.col("quartiles")[k] for k in range(3))
    spread = F.greatest(high - low, F.lit(1.0)) * 1.5
    direction = F.when(F.col("levied") < low - spread, "LOW").when(F.col("levied") > high + spread, "HIGH")
    return (
        filled.withColumn("quartiles", quartiles)
        .select(*branch, "week_date", F.col("levied").cast("bigint"), usual.alias("usual"), direction.alias("direction"))
        .where("direction IS NOT NULL")
    )


def store_payer_summaries(inputs: LevyInputs, days: RunDates, path: str, cfg: LevyConfig = DEFAULT_CONFIG) -> None:
    """Stores one sketch of the paying accounts for each run date, in place of the day's earlier one."""
    debits = LevyPlan(inputs, days, cfg).charge_debits
    sketches = stored(debits.groupBy("week_date").agg(F.hll_sketch_agg("dr_account", SKETCH_BITS).alias("payers")))
    present = [row.week_date for row in sketches.select("week_date").collect()]
    replace_days(sketches, path, days.days(), present)


def payers_by_period(spark: SparkSession, path: str, days: RunDates) -> DataFrame:
    """How many accounts paid the levy in each day, week, month and in the whole range.

    Only the stored summaries of the days are read. Periods begin on their first day, even where
    that lies before the range.
    """
    summaries = read_day_table(spark, path, PAYERS).where(days.contains("week_date"))
    starts = {
        "DAY": F.col("week_date"),
        "WEEK": F.date_trunc("week", "week_date").cast("date"),
        "MONTH": F.trunc("week_date", "month"),
        "RANGE": F.lit(days.start),
    }
    periods = F.array(*(F.struct(F.lit(name).alias("period"), start.alias("period_start")) for name, start in starts.items()))
    return (
        summaries.select("payers", F.explode(periods).alias("of"))
        .groupBy("of.period", "of.period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("payers")).cast("double").alias("payers"))
    )


def levy_difference_causes(inputs: LevyInputs, days: RunDates, cfg: LevyConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each day's difference between credited and reported levy is made of.

    REPEATED_CREDIT: copies of credited legs beyond the first; UNPAIRED_CREDIT: credited legs
    without a debit of their charge; UNMATCHED_CHARGE: charge debits without a register entry;
    NO_CREDIT_LEG, INELIGIBLE_ACCOUNT and NO_SENDER: register entries that gave no detail row. OTHER
    is what is left, so that a day's seven amounts add up to its difference.
    """
    plan = LevyPlan(inputs, days, cfg)
    amount = F.coalesce(F.col("tran_amt"), F.lit(0))
    legs = charge_credits(inputs.ledger, inputs.account_master, days, cfg, plan.levy_pools).groupBy(*LEG_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.max("tran_amt").alias("tran_amt")
    )
    repeated = legs.where("copies > 1").groupBy(F.col("tran_date").alias("week_date")).agg(
        F.sum(F.col("copies") - 1).alias("items"), F.sum((F.col("copies") - 1) * amount).alias("amount")
    )
    debits = inputs.ledger.where(days.contains("tran_date") & (F.col("part_tran_type") == "D") & (F.col("pstd_flg") == "Y"))
    charge = ["tran_date", "tran_id", "tran_amt"]
    debits = debits.join(inputs.account_master.select("acid"), "acid").groupBy(*charge).agg(
        F.min("part_tran_srl_num").alias("least"), F.max("part_tran_srl_num").alias("greatest")
    )
    leg = F.col("part_tran_srl_num")
    paired = F.coalesce((F.col("least") != leg) | (F.col("greatest") != leg), F.lit(False))
    unpaired = legs.join(debits, charge, "left").where(~paired).groupBy(F.col("tran_date").alias("week_date")).agg(
        F.count(F.lit(1)).alias("items"), F.sum(amount).alias("amount")
    )
    unmatched = audits.unmatched_levy_charges(plan.charge_debits, inputs.levy_register).groupBy("week_date").agg(
        F.count(F.lit(1)).alias("items"), F.sum("dr_tran_amt").alias("amount")
    )
    excluded = audits.levy_detail_exclusions(
        plan.register_match, plan.levy_detail, plan.transfer_legs, plan.sender_profile, inputs.account_dim, cfg
    ).groupBy("week_date", F.col("reason").alias("cause")).agg(F.count(F.lit(1)).alias("items"))
    excluded = excluded.withColumn("amount", F.col("items") * cfg.levy_amount)

    found = [df.withColumn("cause", F.lit(cause)) for df, cause in ((repeated, "REPEATED_CREDIT"), (unpaired, "UNPAIRED_CREDIT"), (unmatched, "UNMATCHED_CHARGE"))]
    parts = [df.select("week_date", "cause", "items", F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")) for df in (*found, excluded)]
    known = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    causes = F.array(*map(F.lit, ["REPEATED_CREDIT", "UNPAIRED_CREDIT", "UNMATCHED_CHARGE", "NO_CREDIT_LEG", "INELIGIBLE_ACCOUNT", "NO_SENDER"]))
    grid = each_day(inputs.ledger.sparkSession, days).withColumn("cause", F.explode(causes))
    rows = grid.join(known, ["week_date", "cause"], "left").select(
        "week_date", "cause", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"), F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount")
    )
    credited = legs.groupBy(F.col("tran_date").alias("week_date")).agg(F.sum(F.col("copies") * amount).alias("credited"))
    reported = plan.levy_detail.groupBy("week_date").agg((F.count(F.lit(1)) * cfg.levy_amount).alias("reported"))
    of_day = lambda column: F.coalesce(column, F.lit(0))
    difference = each_day(inputs.ledger.sparkSession, days).join(credited, "week_date", "left").join(reported, "week_date", "left")
    difference = difference.select("week_date", (of_day("credited") - of_day("reported")).alias("difference"))
    other = difference.join(rows.groupBy("week_date").agg(F.sum("amount").alias("explained")), "week_date").select(
        "week_date",
        F.lit("OTHER").alias("cause"),
        F.lit(None).cast("bigint").alias("items"),
        (F.col("difference") - F.col("explained")).cast(MONEY).alias("amount"),
    )
    return rows.unionByName(other)
