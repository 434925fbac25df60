import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from levyrecon.llm import ranked_search
from levyrecon.llm.ranked_search import build_index, ranked

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(documents, queries, k=10):
    """Scores every document for every query, straight from the definition."""
    held = [(key, Counter(terms(text))) for key, text in documents if key is not None and terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in set(queries):
        if item is None:
            continue
        scores = []
        for key, counts in held:
            factor = 25 + 75 * sum(counts.values()) * n // total
            score = 0
            for t in terms(text):
                if counts[t]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
                    score += weight * (10**9 * counts[t] // (1000 * counts[t] + 8 * factor))
            if score > 0:
                scores.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def found(spark, documents, queries, scratch, **options):
    build_index(documents, **options).write.parquet(f"{scratch}/index")
    return sorted(map(tuple, ranked(spark.read.parquet(f"{scratch}/index"), queries).collect()))


@pytest.mark.parametrize("postings", [ranked_search.POSTINGS, 3_000])
def test_same_ranks_as_scoring_all(spark, scratch, postings):
    """Also with many small shards, each searched with what the ones before it found."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet").coalesce(2)
    queries = spark.read.parquet(f"{folder}/benchmark.parquet")
    want = brute_force(documents.select("doc_id", "text").collect(), [tuple(r) for r in queries.select("item_id", "text").collect()])
    assert found(spark, documents, queries, scratch, postings=postings) == want


def test_odd_rows(spark, scratch):
    rows = [(k, f"common word{k % 7} {'rare ' * (k % 3)}") for k in range(400)]
    rows += [(900, None), (901, ""), (902, "!? -"), (None, "rare"), (903, "Rare, RARE étÉ common"), (904, "x1 " * 300_000 + "rare"), (7, "rare common"), (7, "rare common")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    queries = [(1, "rare rare Common"), (2, None), (3, "nowhere"), (4, "étÉ!x1"), (5, "word3 word3 word4"), (5, "word3 word3 word4"), (5, "rare"), (None, "rare"), (6, "")]
    items = spark.createDataFrame([(*q, 2) for q in queries], "item_id long, text string, rank int")
    assert found(spark, documents, items, scratch) == brute_force(rows, queries)


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    for number, (documents, queries) in enumerate([(none, some), (some, none), (none, none)]):
        assert found(spark, documents, queries, f"{scratch}/{number}") == []


def test_blocks_that_cannot_matter_stay_encoded(monkeypatch):
    """A common term is looked up only near the documents that hold the rare one."""
    texts = [f"common filler{k}" + " rare" * (k in (700, 1500)) for k in range(3_000)]
    counted = [np.unique(ranked_search.terms_of(t), return_counts=True) for t in texts]
    row = ranked_search.shard_of(list(range(3_000)), [len(terms(t)) for t in texts], *map(list, zip(*counted, strict=True)))
    shard = ranked_search.Shard({name: values.tobytes() for name, values in row.items()}, ranked_search.Corpus(3_000, 6_002))
    decoded, decode = [], shard.decoded
    monkeypatch.setattr(shard, "decoded", lambda blocks: (decoded.append(len(blocks)), decode(blocks))[1])
    query = ranked_search.terms_of("rare common")
    ids, _ = shard.search(query, np.array([7_000, 1]), 2, 1)
    assert sorted(ids.tolist()) == [700, 1500] and decoded == [1, 2]
