import hashlib
import os
import statistics

import pytest
from pyspark.sql import functions as F

from levyrecon.llm import fingerprints as fp


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_edited_texts_and_likeness(spark):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = sorted((r.doc_id, r.text or "") for r in df.collect())
    found = {r.doc_id: r for r in fp.edited_fingerprints(df.repartition(7)).collect()}
    errors, prints = [], {}
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        moved = len(text) // 4
        edited = text[: len(text) - moved] + after[:moved]
        row = found.pop(key)
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        errors += [abs(row.near_edited - jaccard(text, edited)), abs(row.near_next - jaccard(text, after))]
        assert prints.setdefault(text, row.fingerprint) == row.fingerprint
    assert not found and statistics.mean(errors) < 0.03 and max(errors) < 0.3


def test_merging_and_containment(spark):
    long, short = " ".join(f"w{i}" for i in range(40_000)), " ".join(f"w{i}" for i in range(500, 1300))
    df = spark.createDataFrame([(long, short, f"{short} x y z")], "a string, b string, c string")
    row = df.select(
        fp.containment(fp.fingerprint(F.col("b")), fp.fingerprint(F.col("a"))).alias("within"),
        fp.likeness(fp.fingerprint(F.col("b")), fp.fingerprint(F.col("a"))).alias("like"),
        (fp.merged(fp.fingerprint(F.col("b")), fp.fingerprint(F.col("c"))) == fp.kept(F.concat(fp.shingle_hashes(F.col("b")), fp.shingle_hashes(F.col("c"))))).alias("merged"),
    ).first()
    assert row.within == 1 and row.like == pytest.approx(0.02, abs=0.01) and row.merged


def test_odd_rows(spark):
    rows = [(2, None), (1, ""), (None, "a b c"), (2, "x"), (2, "x"), (7, " \n"), (8, "é🙂é🙂")]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, own int")
    found = {(r.doc_id, r.n_chars): r for r in fp.edited_fingerprints(df).collect()}
    assert len(found) == 6 and found[8, 4].edited_sha256 == hashlib.sha256("é🙂éa".encode()).hexdigest()
    assert found[1, 0].near_edited == 1.0 and 0 <= found[8, 4].near_next <= 1
    assert fp.edited_fingerprints(df.limit(0)).count() == 0
    one = fp.edited_fingerprints(df.where("doc_id = 8")).first()
    assert one.near_next == 1.0
