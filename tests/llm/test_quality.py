import os

import numpy as np
from pyspark.sql import functions as F

from levyrecon.llm import quality


def test_accuracy_on_rows_not_learnt_from(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "labels"))
    network = quality.learn_quality(documents, labels.where(~quality.held_out()))
    judged = quality.with_quality(documents, network).join(labels, "doc_id").where(quality.held_out()).select("score", "quality").toPandas()
    right = (judged["score"] >= 0.5) == (judged["quality"] == 1)
    assert len(judged) > 1000 and right[judged["quality"] == 1].mean() > 0.97 and right[judged["quality"] == 0].mean() > 0.95


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "word " * 100_000), (None, "é🙂"), (2, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("label", F.lit("x"))
    for labels in ([], [(1, 1), (1, 1), (3, None)], [(1, 1), (2, 0), (3, 1), (None, 0)]):
        known = spark.createDataFrame(labels, "doc_id long, quality int")
        scores = [r.score for r in quality.with_quality(df, quality.learn_quality(df, known)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert quality.trained([], np.array([])).probability(np.zeros((1, 2 * quality.WIDTH + 1)))[0] == 0.5


def test_word_vectors_tell_contexts_apart():
    """Words used beside the same words come near each other; no direction is common to all."""
    texts = [f"{w} {x} {w}" for w, x in (("cup", "tea"), ("cup", "milk"), ("road", "car"), ("road", "bus"))] * 50
    contexts = quality.word_vectors(texts) - quality.INDEX
    tea, milk, car, bus = (contexts[quality.slots(w)[0][0]] for w in ("tea", "milk", "car", "bus"))
    assert np.allclose(tea, milk, atol=0.05) and np.allclose(car, bus, atol=0.05) and tea @ car < 0
