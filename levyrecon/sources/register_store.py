"""The levy register stored by collection day.

A charge debit can only match register entries collected on its own posting day, so a register
partitioned by collection day lets each daily run read one or two day folders instead of the
whole register. The partition column ``coll_day`` is the calendar day of ``coll_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levyrecon.schemas import LEVY_REGISTER, column_names
from levyrecon.sources.sinks import empty_unwritten, partition_marks

COLL_DAY = "coll_day"


def store_levy_register(register: DataFrame, path: str, whole: bool = True) -> None:
    """Writes the register partitioned by collection day, sorted by charge id within a day.

    A whole register replaces all of the earlier one. Without ``whole`` it brings some days only, and
    the others stay as they are. A per-row id ends the range key, so repeated deliveries of one
    entry can still be split.
    """
    spark, pattern = register.sparkSession, f"{path}/{COLL_DAY}=*"
    before = partition_marks(spark, pattern) if whole else {}
    (
        register.withColumn(COLL_DAY, F.to_date("coll_date"))
        .repartitionByRange(
            COLL_DAY,
            "chrg_tran_id",
            "tran_id",
            "part_tran_srl_num",
            F.monotonically_increasing_id(),
        )
        .sortWithinPartitions(COLL_DAY, "chrg_tran_id", "tran_id", "part_tran_srl_num")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(COLL_DAY)
        .parquet(path)
    )
    empty_unwritten(spark, pattern, before, LEVY_REGISTER)


def read_register_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored register: its seven declared columns plus the ``coll_day`` partition column."""
    df = spark.read.schema(LEVY_REGISTER).option("basePath", path).parquet(path)
    return df.select(*column_names(LEVY_REGISTER), F.col(COLL_DAY).cast("date").alias(COLL_DAY))
