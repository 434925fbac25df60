"""Alerts for register entries whose levy charge is not posted in time, kept up to date while both tables stream in.

Entries and charges are stored by day as they arrive. A batch can only change the alerts of the days
near its rows, and of the days whose entries fall due as the ledger's clock moves on; only these are
worked out anew. So the alerts do not depend on the order in which rows arrive: one that proves
false, because an earlier charge arrives late, goes again. A batch that is run again writes the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from levyrecon.schemas import LEVY_REGISTER
from levyrecon.sources.sinks import read_day_table, replace_days
from levyrecon.sources.tables import path_exists

ENTRY = LEVY_REGISTER.names
ENTRIES = T.StructType([*LEVY_REGISTER.fields, T.StructField("day", T.DateType())])
CHARGES = T.StructType([T.StructField("charge_id", T.StringType()), T.StructField("posted", T.TimestampNTZType()), T.StructField("day", T.DateType())])
CLOCK = T.StructType([T.StructField("latest", T.TimestampNTZType()), T.StructField("batch_id", T.LongType())])
ALERTS = T.StructType([*LEVY_REGISTER.fields, T.StructField("deadline", T.TimestampNTZType())])
ALERT_DAYS = T.StructType([T.StructField("day", T.DateType())])


def late_charges(entries: DataFrame, charges: DataFrame, latest: dt.datetime | None, max_hours: int) -> DataFrame:
    """Entries whose deadline is before ``latest`` and that no charge was posted for within ``max_hours``."""
    hours = F.make_interval(hours=F.lit(max_hours))
    due = entries.select(*ENTRY, (F.col("coll_date") + hours).alias("deadline")).distinct()
    due = due.where(F.col("deadline") < F.lit(latest).cast("timestamp_ntz"))
    in_time = F.col("posted").between(F.col("coll_date") - hours, F.col("deadline"))
    return due.join(charges, (F.col("chrg_tran_id") == F.col("charge_id")) & in_time, "left_anti")


def start_late_charge_alerts(
    register: DataFrame, ledger: DataFrame, store_path: str, max_hours: int = 24
) -> StreamingQuery:
    """Reads both streams and keeps ``store_path``/alerts up to date; a restart goes on where it stopped."""
    empty = lambda schema, names: [F.lit(None).cast(schema[n].dataType).alias(n) for n in names]
    entries = register.select(*ENTRY, *empty(CHARGES, ["charge_id", "posted"]), F.lit(None).cast("string").alias("pstd_flg"))
    charges = ledger.select(*empty(LEVY_REGISTER, ENTRY), F.col("tran_id").alias("charge_id"), F.col("pstd_date").alias("posted"), "pstd_flg")
    return (
        entries.unionByName(charges)
        .writeStream.foreachBatch(_alerting(store_path, max_hours))
        .option("checkpointLocation", f"{store_path}/progress")
        .trigger(availableNow=True)
        .start()
    )


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return read_day_table(spark, path, schema) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _alerting(store_path: str, max_hours: int):
    near = dt.timedelta(days=-(-max_hours // 24))

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        entries = batch.where("coll_flg = 'Y'").select(*ENTRY, F.to_date("coll_date").alias("day"))
        charges = batch.where("charge_id IS NOT NULL AND pstd_flg = 'Y'").select("charge_id", "posted", F.to_date("posted").alias("day"))
        for rows, name in ((entries, "entries"), (charges, "charges")):
            rows = rows.distinct().withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "day")
            rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch_id").parquet(f"{store_path}/{name}")
        batch.agg(F.max("posted").alias("latest")).write.mode("overwrite").parquet(f"{store_path}/clock/batch_id={batch_id}")
        clock = _table(spark, f"{store_path}/clock", CLOCK)
        before, latest = clock.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("latest"))), F.max(F.when(F.col("batch_id") <= batch_id, F.col("latest")))).first()

        # Days, not rows: at most one value for each calendar day comes to the driver.
        touched = {r.day for r in entries.select("day").distinct().collect()}
        for row in charges.select("day").distinct().collect():
            touched |= {row.day + dt.timedelta(days=k) for k in range(-near.days, near.days + 1)}
        stored = _table(spark, f"{store_path}/entries", ENTRIES)
        if latest is not None:
            fell_due = F.col("day") <= latest.date()
            if before is not None:
                fell_due &= F.col("day") >= before.date() - near
            touched |= {r.day for r in stored.where(fell_due).select("day").distinct().collect()}
        if not touched:
            return
        around = {day + dt.timedelta(days=k) for day in touched for k in range(-near.days, near.days + 1)}
        known = _table(spark, f"{store_path}/charges", CHARGES).where(F.col("day").isin(*around)).drop("day")
        alerts = late_charges(stored.where(F.col("day").isin(*touched)), known, latest, max_hours)
        alerts = alerts.withColumn("day", F.to_date("coll_date")).checkpoint()
        present = [r.day for r in alerts.select("day").distinct().collect()]
        # Most days have no alerts, before or after; only those that lose their last one are emptied.
        held = _table(spark, f"{store_path}/alerts", ALERT_DAYS).distinct().collect()
        changed = touched & {*present, *(r.day for r in held)}
        replace_days(alerts, f"{store_path}/alerts", sorted(changed), present, "day")

    return update


def read_late_charge_alerts(spark: SparkSession, store_path: str) -> DataFrame:
    """The alerts as they stand: the seven register columns and the deadline."""
    return _table(spark, f"{store_path}/alerts", ALERTS)
