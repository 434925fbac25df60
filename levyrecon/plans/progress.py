"""What the backfill has finished, and which days a change of the inputs can alter.

Every input is seen in parts: the ledger by transaction day, the levy register by collection day,
and each account, branch and customer table as a whole, as is the configuration. A part's mark
changes with its contents. A finished day is recorded with the marks of the parts that it read, so
that it is redone once one of these marks has changed, and only then.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levyrecon.config import LevyConfig
from levyrecon.functions.dates import RunDates
from levyrecon.operators.reconcile import posting_days
from levyrecon.session import stored
from levyrecon.sources.tables import LevyInputs

BY_DAY = {"ledger": "tran_date", "levy_register": "coll_date"}
REFERENCE = ("account_master", "account_dim", "customer_bvn", "branch_state", "customer_master")
PROGRESS = "day date, parts array<struct<part: string, mark: string>>"
ABSENT = "absent"  # the mark of a day without rows


def _part(table: str, day: Column) -> Column:
    return F.concat_ws("/", F.lit(table), F.to_date(day).cast("string")).alias("part")


def _sum(hashed: Column) -> Column:
    """The same for the same rows in any order."""
    return F.concat_ws("/", F.count(F.lit(1)), F.sum(hashed.cast("decimal(38,0)"))).alias("mark")


def _file_marks(spark: SparkSession, table: str, path: str, day_column: str) -> DataFrame:
    """Marks from the names, sizes and times of the files of each day; none of them is opened."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path)
    files = files.select(day_column, "path", "length", "modificationTime")
    files = files.coalesce(spark.sparkContext.defaultParallelism)
    return files.groupBy(_part(table, F.col(day_column))).agg(_sum(F.xxhash64("path", "length", "modificationTime")))


def input_marks(inputs: LevyInputs, cfg: LevyConfig, stores: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """The mark of every part of the inputs and of the configuration, as (part, mark).

    ``stores`` names the folder and the partition column of tables that are stored by day (see
    ``sources.tables.day_stores``); all others are read once, and their rows hashed.
    """
    spark = inputs.ledger.sparkSession
    marks = [spark.range(1).select(F.lit("configuration").alias("part"), F.lit(hashlib.sha256(repr(cfg).encode()).hexdigest()).alias("mark"))]
    for table, rows in vars(inputs).items():
        if table in (stores or {}):
            marks.append(_file_marks(spark, table, *stores[table]))
            continue
        hashed = _sum(F.xxhash64(*[F.struct(F.lit(c), F.col(c)) for c in rows.columns]))
        part = _part(table, F.col(BY_DAY[table])) if table in BY_DAY else F.lit(table).alias("part")
        marks.append(rows.groupBy(part).agg(hashed))
    return stored(reduce(DataFrame.union, marks))


def parts_read(inputs: LevyInputs, days: RunDates, matches: DataFrame) -> DataFrame:
    """The parts that the outputs of each run date depend on, as (day, part).

    These are the ledger of the day itself and of the days of its levied transfers (``matches``), the
    register entries collected on the posting days of its debits, and everything that has no days.
    """
    spark = inputs.ledger.sparkSession
    run_dates = spark.range(1).select(F.explode(F.sequence(F.lit(days.start), F.lit(days.end))).alias("day"))
    whole = F.explode(F.array(*[F.lit(t) for t in ("configuration", *REFERENCE)])).alias("part")
    transfers = matches.where("tran_date IS NOT NULL").select(F.col("week_date").alias("day"), _part("ledger", F.col("tran_date")))
    posted = posting_days(inputs.ledger, days)
    register = posted.select(F.col("tran_date").alias("day"), _part("levy_register", F.col("pstd_day")))
    own = run_dates.select("day", _part("ledger", F.col("day")))
    return run_dates.select("day", whole).union(own).union(transfers).union(register).distinct()


def mark_complete(out: str, read: DataFrame, marks: DataFrame) -> None:
    """Records the run dates of ``read`` as finished from inputs with these marks."""
    seen = read.join(marks, "part", "left").select("day", "part", F.coalesce("mark", F.lit(ABSENT)).alias("mark"))
    seen = seen.groupBy("day").agg(F.collect_list(F.struct("part", "mark")).alias("parts"))
    seen.coalesce(1).write.mode("append").parquet(out)


def completed_days(spark: SparkSession, out: str, marks: DataFrame | None = None, keep_reference: bool = False) -> set[dt.date]:
    """Run dates whose last record agrees with these marks (all recorded ones, if None).

    With ``keep_reference``, the account, branch and customer tables may have changed since. The
    record has one row for each day and run, so it is bounded.
    """
    try:
        done = spark.read.schema(PROGRESS).parquet(out)
    except AnalysisException:
        return set()
    last = done.groupBy("day").agg(F.max_by("parts", "_metadata.file_modification_time").alias("parts"))
    if marks is not None:
        now = last.select("day", F.inline("parts")).join(marks.withColumnRenamed("mark", "now"), "part", "left")
        same = F.coalesce("now", F.lit(ABSENT)) == F.col("mark")
        if keep_reference:
            same = same | F.col("part").isin(*REFERENCE)
        last = now.groupBy("day").agg(F.bool_and(same).alias("same")).where("same")
    return {r.day for r in last.select("day").collect()}
