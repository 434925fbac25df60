import hashlib
import os
import re
import time

import pytest
from pyspark.sql import functions as F

from levyrecon.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def expected(text):
    order = list(PATTERNS)
    spans = [(m.start(), order.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if right(k, m[0])]
    return [f"{order[k]}:{a}:{b}" for a, k, b in sorted(spans)]


# Names and numbers made up for the test.
ODD = [
    (1, None), (2, ""), (3, "é🙂 a.b@c.de, x@y"), (4, "1.2.3.4.5 999.1.1.1 0255.0.0.001"), (5, "4111 1111-1111 1111 and 4111111111111112"),
    (6, "+1 (555) 010-9999 +12 +1234567890123456"), (7, "a@b.c.d_e@f.gh@i.jk"), (8, "5@1.2.3.4"), (8, "5@1.2.3.4"), (None, "1.1.1.1"), (9, "10.0.0.1 " * 2000),
]


@pytest.mark.parametrize("source", ["sample", "odd"])
def test_strict_spans_equal_a_plain_search(spark, source):
    if source == "odd":
        df = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("span", F.lit(1))
    else:
        df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)
    found = sorted(pd.find_personal_data(df).collect(), key=lambda r: repr(r.doc_id))
    assert len(found) == len(texts)
    for (key, text), row in zip(sorted(texts, key=lambda r: repr(r[0])), found, strict=True):
        spans = expected(text)
        assert row.doc_id == key and row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), (key, row.spans, spans)
        assert set(spans) <= set(row.spans.split(",")) | {""}
        assert row.n_ip == sum(s.startswith("ip") for s in spans)


def test_long_runs_end_in_time(spark):
    # Made up for the test: what fills a text, how many e-mail and IP addresses are in it, and one address at its end.
    runs = [("1 " * 20_000, 0, 0), ("7" * 80_000, 0, 0), ("a" * 80_000 + " @ ", 0, 0), ("x@" + "b." * 20_000, 1, 0), ("1." * 20_000, 0, 5_000), ("+1" + " (" * 20_000, 0, 0), ("a-" * 40_000, 0, 0)]
    df = spark.createDataFrame([(k, f"{run} jo@example.org") for k, (run, _, _) in enumerate(runs)], "doc_id long, text string")
    started = time.monotonic()
    found = {r.doc_id: r for r in pd.find_personal_data(df).collect()}
    assert time.monotonic() - started < 100
    for k, (run, emails, ips) in enumerate(runs):
        assert (found[k].n_email, found[k].n_ip, found[k].n_card, found[k].n_phone) == (emails + 1, ips, 0, 0)
        assert f"email:{len(run) + 1}:{len(run) + 15}" in found[k].spans


def test_other_spellings_and_redaction(spark):
    # Names and numbers made up for the test.
    rows = [(1, "Write to jo (at) example (dot) org or a@b.co."), (2, "card 4111.1111.1111.1111"), (3, "part 4111.1111.1111.1112"), (4, "nothing 12 here")]
    df = spark.createDataFrame(rows * 20, "doc_id long, text string")
    trees = pd.learn(df)
    spans = pd.personal_spans(F.col("text"), trees)
    found = dict(df.distinct().select("doc_id", pd.redacted(F.col("text"), spans)).collect())
    assert found == {1: "Write to [EMAIL] or [EMAIL].", 2: "card [CARD]", 3: "part 4111.1111.1111.1112", 4: "nothing 12 here"}


def test_rows_of_numbers_are_no_phone_numbers(spark):
    # Numbers made up for the test.
    phones = [(k, f"write or ring +1 ({200 + k}) 555-{1000 + 7 * k} now") for k in range(300)]
    rows = [(1000, "sums of 100 200 3000 in all"), (1001, "sums of 250 310 4075 in all"), (1002, "ask at (509) 555-6973 today")]
    df = spark.createDataFrame(phones + rows, "doc_id long, text string")
    text = pd.redacted(F.col("text"), pd.personal_spans(F.col("text"), pd.learn(df)))
    found = dict(df.select("doc_id", text).where("doc_id >= 1000").collect())
    assert found == {1000: rows[0][1], 1001: rows[1][1], 1002: "ask at [PHONE] today"}


def test_no_rows(spark):
    assert pd.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
