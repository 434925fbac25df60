"""Reading the seven input tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from levyrecon.schemas import INPUT_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Reads one Parquet table (a file or a partitioned folder) with its declared schema.

    The declared schema is enforced on read, so a drifted file fails loudly instead of
    silently changing types; Parquet column pruning and filter pushdown still apply.
    """
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(path)


def _filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` (local, HDFS, object stores) and the path object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def table_path(tables_dir: str, name: str, spark: SparkSession | None = None) -> str:
    """``<dir>/<name>.parquet`` when it exists, else ``<dir>/<name>`` (a partitioned folder)."""
    file_path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    exists = path_exists(spark, file_path) if spark is not None else os.path.exists(file_path)
    return file_path if exists else f"{tables_dir.rstrip('/')}/{name}"


def is_partitioned_by(spark: SparkSession, path: str, column: str) -> bool:
    """Whether a table folder holds ``column=value`` sub-folders."""
    fs, hpath = _filesystem(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(st.getPath().getName().startswith(f"{column}=") for st in fs.listStatus(hpath))


def day_stores(spark: SparkSession, tables_dir: str) -> dict[str, tuple[str, str]]:
    """The folder and the partition column of each input that ``tables_dir`` holds by day."""
    columns = {"ledger": "tran_date", "levy_register": "coll_day"}
    stores = {name: (table_path(tables_dir, name, spark), column) for name, column in columns.items()}
    return {name: at for name, at in stores.items() if is_partitioned_by(spark, *at)}


@dataclass(frozen=True)
class LevyInputs:
    """The seven inputs of the levy reconciliation, as lazy DataFrames."""

    ledger: DataFrame
    levy_register: DataFrame
    account_master: DataFrame
    account_dim: DataFrame
    customer_bvn: DataFrame
    branch_state: DataFrame
    customer_master: DataFrame

    @classmethod
    def from_dir(cls, spark: SparkSession, tables_dir: str) -> "LevyInputs":
        """Loads every input from ``tables_dir`` (one Parquet file or folder per table).

        A ledger folder partitioned by ``tran_date`` and a register folder partitioned by
        ``coll_day`` (as the ingest jobs store them) are read with their partitions, so daily
        jobs prune to the days they need.
        """
        frames = {}
        for name in INPUT_SCHEMAS:
            path = table_path(tables_dir, name, spark)
            if name == "levy_register" and is_partitioned_by(spark, path, "coll_day"):
                from levyrecon.sources.register_store import read_register_store

                frames[name] = read_register_store(spark, path)
            else:
                frames[name] = read_table(spark, path, name)
        return cls(**frames)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "LevyInputs":
        """Uses catalog tables ``<database>.<name>``, cast to the declared schemas."""
        frames = {}
        for name, schema in INPUT_SCHEMAS.items():
            df = spark.table(f"{database}.{name}")
            frames[name] = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema])
        return cls(**frames)
