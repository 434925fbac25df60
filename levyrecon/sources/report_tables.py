"""Loading report rows into tables that a catalog already has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.functions.dates import RunDates

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def load_days(
    df: DataFrame,
    table: str,
    days: RunDates,
    present_days: list[dt.date],
    column: str = "week_date",
) -> None:
    """Replaces the rows of ``days`` in an existing catalog table with those of ``df``.

    Values go into the columns of their names, whatever the table's order; a missing or an
    unknown column is an error. The table must be partitioned by ``column`` alone, so that one
    insert replaces the days that have rows (``present_days``); the partitions of the other days
    of the range are dropped. A load that stops in between is completed by running it again.
    """
    spark = df.sparkSession
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if partitions != [column]:
        raise ValueError(f"{table} is partitioned by {partitions}, not by {column}")
    target = spark.table(table)
    if set(target.columns) != set(df.columns):
        raise ValueError(f"{table} has columns {target.columns}, not {df.columns}")
    rows = df.where(days.contains(column)).hint("rebalance", column).select(*target.columns)
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(OVERWRITE_MODE, before)
    for day in sorted(set(days.days()) - set(present_days)):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = DATE '{day}')")


def day_totals(table: DataFrame, days: RunDates, amount, column: str = "week_date") -> DataFrame:
    """Row count and summed ``amount`` of every day of the range, zero for days without rows."""
    calendar = table.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(days.start), F.lit(days.end))).alias(column)
    )
    totals = table.where(days.contains(column)).groupBy(column).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(amount).alias("levy_amount")
    )
    return calendar.join(totals, column, "left").select(
        column,
        F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"),
        F.coalesce("levy_amount", F.lit(0)).cast("decimal(28,2)").alias("levy_amount"),
    )
