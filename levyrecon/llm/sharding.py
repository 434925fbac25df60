"""Shards of near equal size, by a k-d tree over the metadata of documents.

The tree splits all rows along the dimension in which they are spread widest, at the weighted median,
and goes on with each side until a leaf holds the target bytes. Medians come from histograms that
Spark sums up: each round looks closer at the bin that holds the median. The driver sees one row for
each cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.llm.frames import stored, sums_before

BINS, ROUNDS, CLOSE = 1024, 4, 0.0005


WHOLE = ("tinyint", "smallint", "int", "bigint")


def position(value: Column, kind: str, jitter: Column, least: int | None) -> Column:
    """The value on an axis. The jitter parts rows with equal values and keeps the order of others.

    Whole numbers count from the column's least, as doubles tell large ones apart only from afar.
    """
    if kind == "string":
        value = F.pmod(F.xxhash64(value), F.lit(2**31))  # a name's place has no meaning, only its company
    if kind in WHOLE:
        value = value.cast("decimal(20,0)") - F.lit(least or 0).cast("decimal(20,0)")
    return F.coalesce(value.cast("double"), F.lit(-1.0)) + jitter


def kd_shards(df: DataFrame, size_col: str, by: list[str], spread_by: str, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """Adds `shard`, from 0 up.

    `by` names the metadata columns; `spread_by` is a column whose hash parts rows that agree in them.
    Rows that agree in that too stay together. Nulls lie below all values. Give the number of shards,
    or the bytes that one may hold.
    """
    kinds = dict(df.dtypes)
    jitter = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(2**20)) / 2**20
    whole = [c for c in by if kinds[c] in WHOLE]
    least = df.agg(F.count("*"), *(F.min(c).alias(c) for c in whole)).first()
    df = stored(df.withColumn("_at", F.array(*(position(F.col(c), kinds[c], jitter, least[c] if c in whole else None) for c in by))))
    if shards is None:
        total = df.agg(F.sum(size_col)).first()[0] or 0
        shards = max(1, -(-total // target_bytes))
    df = df.withColumn("shard", F.lit(0))
    leaves, widths = {0: shards}, None  # by the first shard of each cell: how many shards it becomes
    while any(n > 1 for n in leaves.values()):
        ends = [f(F.col("_at")[k]).alias(f"{name}{k}") for k in range(len(by)) for name, f in (("low", F.min), ("high", F.max))]
        cells = {r["shard"]: r for r in df.groupBy("shard").agg(F.sum(size_col).alias("bytes"), *ends).collect()}
        spans = {s: [r[f"high{k}"] - r[f"low{k}"] for k in range(len(by))] for s, r in cells.items()}
        widths = widths or [w or 1 for w in spans.get(0, [1] * len(by))]
        open_ = {}
        for shard, row in cells.items():
            if leaves.get(shard, 1) > 1:
                axis = max(range(len(by)), key=lambda k: spans[shard][k] / widths[k])
                left = row["bytes"] * (leaves[shard] // 2) / leaves[shard]
                if spans[shard][axis] > 0:  # else its rows can't be told apart, and it stays whole
                    open_[shard] = [axis, row[f"low{axis}"], row[f"high{axis}"], left, row["bytes"] * CLOSE]
        if not open_:
            break
        cuts = medians(df, size_col, open_)
        cut = df.sparkSession.createDataFrame([(s, open_[s][0], c, s + leaves[s] // 2) for s, c in cuts.items()], "shard int, _axis int, _cut double, _right int")
        df = df.join(F.broadcast(cut), "shard", "left")  # a row for each cell
        beyond = F.element_at("_at", F.col("_axis") + 1) >= F.col("_cut")
        df = df.withColumn("shard", F.when(beyond, F.col("_right")).otherwise(F.col("shard"))).drop("_axis", "_cut", "_right")
        halves = lambda s, n: [(s, n // 2), (s + n // 2, n - n // 2)] if s in cuts else [(s, 1)]
        leaves = dict(half for s, n in leaves.items() for half in halves(s, n))
    return df.drop("_at")


def medians(df: DataFrame, size_col: str, cells: dict[int, list]) -> dict[int, float]:
    """For each cell [axis, low, high, bytes wanted below, tolerance], where to cut it."""
    cuts = {s: c[2] for s, c in cells.items()}
    for _ in range(ROUNDS):
        if not cells:
            break
        seen = df.sparkSession.createDataFrame([(s, *map(float, c)) for s, c in cells.items()], "shard int, _axis double, _low double, _high double, _wanted double, _near double")
        value = F.element_at("_at", F.col("_axis").cast("int") + 1)
        inside = df.join(F.broadcast(seen), "shard").where(value.between(F.col("_low"), F.col("_high")))  # a row for each cell
        bin_ = F.least(F.floor((value - F.col("_low")) / (F.col("_high") - F.col("_low")) * BINS), F.lit(BINS - 1))
        bins = inside.groupBy("shard", "_wanted", bin_.alias("bin")).agg(F.sum(size_col).alias("held"))
        below = F.sum("held").over(Window.partitionBy("shard").orderBy("bin")) - F.col("held")
        # The last bin below which there is less than wanted.
        found = bins.withColumn("below", below).where((F.col("below") < F.col("_wanted")) | (F.col("below") == 0))
        found = found.groupBy("shard").agg(F.max(F.struct("bin", "held", "below")).alias("at"))
        narrower = {}
        for shard, (k, held, under) in found.select("shard", "at").collect():
            axis, low, high, wanted, near = cells[shard]
            step, wanted = (high - low) / BINS, wanted - under
            cuts[shard] = low + step * (k + (wanted > held / 2))
            if held > near and step > 0:
                narrower[shard] = [axis, low + step * k, low + step * (k + 1), wanted, near]
        cells = {s: c for s, c in narrower.items() if c[2] > c[1]}
    return cuts


def sharded_documents(documents: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text", metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """The id, size (bytes of the text and 1), text_crc32, shard and slot of each row.

    Slots number the rows of a shard in the order of their ids. A null text has no bytes.
    """
    data = F.encode(F.coalesce(documents[text_col].cast("string"), F.lit("")), "UTF-8")
    names = {f"meta{k}": documents[c].cast("string") for k, c in enumerate(metadata)}
    rows = documents.select(documents[id_col].cast("long").alias("id"), (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), *(c.alias(n) for n, c in names.items()))
    rows = rows.withColumn("spread", F.struct("id", "text_crc32"))
    rows = kd_shards(rows, "size", ["id", "size", *names], "spread", shards).select("id", "size", "text_crc32", "shard", F.lit(1).alias("one"))
    return sums_before(rows, ["id"], "one", "slot", ["shard"]).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long"))
