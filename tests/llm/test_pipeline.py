"""The whole pipeline, from documents to token ids."""

import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


@pytest.fixture(scope="module")
def sample(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return [[tuple(r) for r in spark.read.parquet(f"{folder}/{t}.parquet").collect()] for t in ("documents", "labels", "benchmark")]


def test_copies_leaks_and_addresses_go(spark, scratch, sample):
    documents, labels, benchmark = sample
    kept = {r.doc_id for r in run(spark, f"{scratch}/a", documents, labels, benchmark).collect()}
    good = next(d for d in documents if d[0] in kept and 600 < len(d[1]) < 3_000)
    # Made up for the test: a copy, a copy with a benchmark item in it, and odd rows.
    changed = good[1].split(" ")
    leak = " ".join([*changed[: len(changed) // 2], benchmark[0][1], *changed[len(changed) // 2 :]])
    added = [(10**6, good[1], "en", "s", 1), (10**6 + 1, leak, "en", "s", 1), (None, None, None, None, None), (10**6 + 2, "", None, None, 0)]
    rows = run(spark, f"{scratch}/b", documents + added, labels, benchmark).collect()
    found = {r.doc_id for r in rows}
    assert good[0] in found and not found & {10**6, 10**6 + 1}
    assert all(len(r.pieces) == len(r.piece_starts) for r in rows)


def test_empty_tables(spark, scratch):
    assert run(spark, scratch, [], [], []).count() == 0
