"""Join helpers that keep small sides from being shuffled, only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Marks ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a filtered dimension.
    Beyond the bound the frame is returned unchanged and Spark (with AQE) picks a shuffled
    join, splitting skewed partitions at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
