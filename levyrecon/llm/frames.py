"""Small frame helpers that the corpus operations share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.session import checkpoint_dir


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of the value, which is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def stored(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read from there by every later use."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, as `id` and `text`, whatever other columns there are; no text is ''."""
    return df.select(
        df[id_col].cast("long").alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text")
    )


def in_blocks(df: DataFrame, by: str, rows_per_block: int = 20_000, most_blocks: int = 10_000) -> DataFrame:
    """Adds `_block`, which numbers even ranges of `by` in ascending order.

    The bounds are approximate quantiles of the whole column, at most `most_blocks` numbers. Equal
    values share a block; nulls share the first.
    """
    value = F.coalesce(F.col(by).cast("double"), F.lit(float("-inf")))
    blocks = max(1, min(most_blocks, -(-df.count() // rows_per_block)))
    at = [k / blocks for k in range(1, blocks)]
    found = df.agg(F.percentile_approx(value, at, 20 * blocks)).first()[0] if at else None
    cuts = sorted({cut for cut in found or [] if cut > float("-inf")})
    if not cuts:
        return df.withColumn("_block", F.lit(0))
    bounds = [float("-inf"), *cuts, float("inf")]
    df = Bucketizer(splits=bounds, inputCol="_value", outputCol="_at").transform(df.withColumn("_value", value))
    return df.withColumn("_block", F.col("_at").cast("int")).drop("_value", "_at")


def sums_before(df: DataFrame, by: list[str], value: str, name: str, within: list[str] | None = None) -> DataFrame:
    """Adds `name`: the sum of `value` over all rows that come before in the order of `by`.

    Even ranges of by[0] are summed on their own and then moved by what the ranges before them hold,
    so no task sees all rows. With `within`, each of its values starts from 0.
    """
    within = within or []
    df = in_blocks(stored(df), by[0])
    total = F.coalesce(F.sum(value), F.lit(0))
    held = df.groupBy(*within, "_block").agg(total.alias("_held"))
    earlier = Window.partitionBy(*within).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(*within, "_block", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_base"))
    own = Window.partitionBy(*within, "_block").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    df = df.join(F.broadcast(held), [*within, "_block"])  # in_blocks bounds its rows
    return df.withColumn(name, F.col("_base") + F.coalesce(F.sum(value).over(own), F.lit(0))).drop("_block", "_base")
