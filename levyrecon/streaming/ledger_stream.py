"""Streaming ingestion of ledger files and a running levy pool total per day.

Both queries read ledger Parquet files from a landing folder as they arrive and keep their
progress in a checkpoint folder, so a stopped query restarted with the same folders resumes
where it stopped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from levyrecon.config import DEFAULT_CONFIG, LevyConfig
from levyrecon.functions import rules
from levyrecon.functions.joins import broadcast_if_small
from levyrecon.operators.ingest import LEG_KEY, first_per_leg, split_legs
from levyrecon.schemas import LEDGER
from levyrecon.sources.ledger_store import read_ledger_store
from levyrecon.sources.tables import is_folder


def ledger_file_stream(
    spark: SparkSession,
    landing_dir: str,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    recursive: bool = False,
    schema: T.StructType = LEDGER,
) -> DataFrame:
    """Ledger files (or those of another table, by its schema) arriving in ``landing_dir`` (names matching ``file_pattern``), as a stream.

    With ``recursive`` the files of delivery sub-folders are read too.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(landing_dir)


def ledger_table_stream(
    spark: SparkSession, path: str, files_per_batch: int = 64, schema: T.StructType = LEDGER
) -> DataFrame:
    """The ledger at ``path`` as a stream: all files of a folder, with or without day folders, or one file."""
    if is_folder(spark, path):
        return ledger_file_stream(spark, path, files_per_batch=files_per_batch, schema=schema)
    folder, _, name = path.rpartition("/")
    return ledger_file_stream(spark, folder, name, files_per_batch, schema=schema)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_ledger_store(spark, path)
    except AnalysisException:
        return None


def _ingest_batch(store_path: str, quarantine_path: str):
    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid, quarantined = split_legs(batch)
        # Quarantine per batch id: a replayed batch rewrites its own folder, never duplicates.
        quarantined.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        fresh = first_per_leg(valid)
        stored = _stored(spark, store_path)
        if stored is not None:
            # Only the days this batch touches are read back (partition pruning by tran_date);
            # a batch spans few days, so the list stays small.
            days = [r[0] for r in valid.select("tran_date").distinct().collect()]
            known = stored.where(F.col("tran_date").isin(days)).select(*LEG_KEY)
            fresh = fresh.join(known, LEG_KEY, "left_anti")
        (
            fresh.withColumn("delivery", F.lit("stream"))
            .repartitionByRange("tran_date", "tran_id", "part_tran_srl_num")
            .sortWithinPartitions("tran_date", "tran_id", "part_tran_srl_num")
            .write.mode("append")
            .partitionBy("tran_date", "delivery")
            .parquet(store_path)
        )

    return ingest


def start_ledger_ingest(
    stream: DataFrame, store_path: str, quarantine_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Keeps each valid leg key once in the day-partitioned store, however late a copy comes.

    Each micro-batch drops legs whose key is already stored (or repeated within the batch)
    before appending, so a replayed batch after a restart adds nothing twice. The store itself
    is the memory of seen keys, so no state grows in the streaming engine.
    """
    return (
        stream.writeStream.foreachBatch(_ingest_batch(store_path, quarantine_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def levy_pool_daily_totals(
    stream: DataFrame, account_master: DataFrame, cfg: LevyConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Running per-day count and sum of posted credits to levy pool accounts.

    The pool accounts are joined by broadcast (stream-static join); the aggregation state is one
    row per day, so it stays small without a watermark and legs arriving days late still update
    their day.
    """
    pools = broadcast_if_small(
        account_master.where(rules.is_levy_pool("foracid", cfg)).select("acid"),
        cfg.broadcast_row_limit,
    )
    credits = stream.where(
        (F.col("part_tran_type") == "C") & (F.col("pstd_flg") == "Y")
    ).join(pools, "acid", "left_semi")
    return credits.groupBy("tran_date").agg(
        F.count(F.lit(1)).alias("credited_legs"),
        F.sum("tran_amt").cast("decimal(28,2)").alias("credited_amount"),
    )


def start_levy_pool_totals(
    totals: DataFrame, table_path: str, checkpoint_path: str
) -> StreamingQuery:
    """Maintains the per-day totals as a table, rewritten whole after each micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Waits for an available-now query to process everything and raises on failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

