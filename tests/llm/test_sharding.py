import os
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from levyrecon.llm.sharding import kd_shards, sharded_documents


@pytest.mark.parametrize("shards", [8, 5])
def test_even_shards_and_gapless_slots(spark, shards):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    texts = {r.doc_id: (r.text or "").encode() for r in df.collect()}
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in sharded_documents(df.withColumn("shard", F.lit("x")), shards).collect():
        text = texts.pop(r.doc_id)
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert not texts and sorted(sizes) == list(range(shards))
    assert max(sizes.values()) < 1.03 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_one_value_fills_most_rows(spark):
    df = spark.range(50_000).select("id", F.lit(3).alias("size"), F.when(F.col("id") % 3 > 0, "hot").alias("host"))
    found = kd_shards(df, "size", ["host"], "id", target_bytes=15_000).groupBy("shard").agg(F.sum("size").alias("n")).collect()
    assert len(found) == 10 and max(r.n for r in found) < 1.05 * min(r.n for r in found)


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "x", None, "en"), (1, "x", None, "en"), (2, "", "a", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    found = sharded_documents(df).collect()
    assert sorted(r.size for r in found) == [1, 1, 2, 2] and all(0 <= r.shard < 8 for r in found)
    assert sharded_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize("rows", [1, 3, 500])
@pytest.mark.parametrize("first", [0, 2**40, 2**62, -(2**62)])
def test_any_ids_and_few_rows(spark, rows, first):
    df = spark.range(rows).select((F.col("id") + first).alias("doc_id"), F.lit("same text").alias("text"), F.lit("a").alias("source"), F.lit("b").alias("lang"))
    found = sharded_documents(df).collect()
    shards = [r.shard for r in found]
    assert sorted(r.doc_id for r in found) == [first + k for k in range(rows)] and set(shards) <= set(range(8))
    assert rows < 500 or max(map(shards.count, range(8))) <= 1.05 * min(map(shards.count, range(8)))
