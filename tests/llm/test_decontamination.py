import os
import random

import pytest
from pyspark.sql import functions as F

from levyrecon.llm.decontamination import benchmark_leaks, common_words
from levyrecon.llm.shingles import word_hashes


def test_all_passages_of_the_sample(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, benchmark = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda text: " " + " ".join((text or "").lower().split()) + " "
    items = {r.item_id: plain(r.text) for r in benchmark.collect()}
    whole = {(r.doc_id, k) for r in documents.collect() for k, item in items.items() if item in plain(r.text)}
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()}
    assert len(whole) > 50 and whole <= found
    assert len(found) < 1.1 * len(whole) + 15


@pytest.mark.parametrize("count", [40, 1_000])
def test_reworded_items(spark, count):
    random.seed(4)
    word = lambda: "".join(random.choices("abcdefghij", k=4))
    filler = lambda n: [word() for _ in range(n)]
    items = [filler(30) for _ in range(count)]
    rows = []
    for k, item in enumerate(items):
        changed = list(item)
        for place in random.sample(range(25), 9):  # the answer stays
            changed[place] = word()
        rows.append((k, " ".join([*filler(200), *changed, *filler(50)])))
        scattered = [w for w in item for w in (w, *filler(4))][:100]
        rows.append((10_000 + k, " ".join(scattered)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()}
    assert found == {(k, k) for k in range(count)}


def copies(items, per_document):
    """Documents that hold so many of the items each, with other words between them, and the pairs of both."""
    rows, pairs = [], set()
    for k in range(0, len(items), per_document):
        held = range(k, min(k + per_document, len(items)))
        rows.append((k, " ".join(w for i in held for w in [*random.choices(sum(items[:50], []), k=30), *items[i]])))
        pairs |= {(k, i) for i in held}
    return rows, pairs


def test_copies_from_a_large_benchmark(spark):
    random.seed(5)
    vocabulary = ["".join(random.choices("abcdefghij", k=5)) for _ in range(6_000)]
    items = [random.choices(vocabulary, k=random.randint(12, 45)) for _ in range(1_200)]
    rows, pairs = copies(items, 4)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == pairs


def test_copies_of_long_items(spark):
    random.seed(6)
    vocabulary = ["".join(random.choices("abcdefghij", k=5)) for _ in range(3_000)]
    items = [random.choices(vocabulary, k=n) for n in (20, 49, 100, 200, 400, 1_000, 6_000)]
    rows, pairs = copies(items, 2)
    changed = [w if k % 5 else "new" for k, w in enumerate(items[4])]
    rows.append((100, " ".join([*random.choices(vocabulary, k=9_000), *changed, *random.choices(vocabulary, k=500)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_leaks(documents, benchmark).collect()} == pairs | {(100, 4)}


def test_common_words():
    words = lambda text: word_hashes(text)
    assert common_words(words("a b c d e"), words("x a c b d y e")) == 4
    assert common_words(words("a a b"), words("a b a")) == 2 and common_words(words("a"), words("")) == 0


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "one two three"), (3, "One two  three"), (3, "One two  three")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    benchmark = spark.createDataFrame([(7, "one two three"), (8, None), (9, " "), (None, "one two three")], "item_id long, text string")
    found = benchmark_leaks(documents, benchmark).collect()
    assert sorted(((r.doc_id, r.item_id) for r in found), key=repr) == [(3, 7), (3, 7), (3, None), (3, None), (None, 7), (None, None)]
    assert benchmark_leaks(documents, benchmark.limit(0)).count() == 0 == benchmark_leaks(documents.limit(0), benchmark).count()


def test_short_items_count_only_in_short_documents(spark):
    rows = [(k, f"word{k} says yes to all of them") for k in range(300)] + [(900, "Yes"), (901, "so yes")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = benchmark_leaks(documents, spark.createDataFrame([(1, "yes")], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == [900, 901]
