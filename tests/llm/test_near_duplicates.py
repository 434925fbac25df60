import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from levyrecon.llm import near_duplicates
from levyrecon.llm.near_duplicates import near_duplicate_groups, ties_within
from levyrecon.operators.components import connected_components


def brute_force(rows):
    """Smallest linked id of every (id, text), from sets of word tuples and all pairs."""
    sets = {}
    for key, text in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for blank in "\t\n\v\f\r":
            words = words.replace(blank, " ")
        words = [w for w in words.split(" ") if w]
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in sets}
    holders = {}
    for key, own in sets.items():
        for shingle in own:
            holders.setdefault(shingle, []).append(key)
    pairs = {p for keys in holders.values() for p in itertools.combinations(sorted(keys), 2)}
    for a, b in pairs:
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return {key: (len(own), group[key], group[key] == key) for key, own in sets.items()}


def grouped(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(df).collect()}


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_same_groups_as_all_pairs(spark, sample):
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], sample, "documents.parquet"))
    assert grouped(df) == brute_force([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()])


def test_one_group_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CLUSTER", 20)
    random.seed(3)
    base = [f"word{i}" for i in range(80)]
    rows = []
    for key in range(150):
        words = list(base)
        for _ in range(random.randint(0, 4)):
            words[random.randrange(80)] = f"new{random.random()}"
        rows.append((key, " ".join(words)))
    assert grouped(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


def test_chain_of_loosely_similar_texts(spark, monkeypatch):
    """Neighbours in the chain share about two thirds of their shingles, and a few of them three quarters."""
    monkeypatch.setattr(near_duplicates, "CLUSTER", 50)
    random.seed(4)
    words, rows, start = [f"word{i}" for i in range(9_000)], [], 0
    for key in random.sample(range(1_000), 400):
        rows.append((key, " ".join(words[start : start + 104])))
        start += random.choice([14, 20, 20, 22])
    assert grouped(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


@pytest.mark.parametrize("cluster", [3, 15])
def test_same_groups_with_small_tasks(spark, monkeypatch, cluster):
    monkeypatch.setattr(near_duplicates, "CLUSTER", cluster)
    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    random.seed(5)
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    for key, text in random.sample(rows, 20):  # made up: each text again, with ever more of its words gone
        words = (text or "").split(" ")
        rows += [(10_000 + 100 * key + k, " ".join(words[: len(words) * (30 - k) // 30])) for k in range(25)]
    assert grouped(spark.createDataFrame(rows, "doc_id long, text string")) == brute_force(rows)


def test_odd_rows(spark):
    rows = [(5, "a b", "x"), (4, "A\tB", None), (3, None, "x"), (2, "", "x"), (1, " \n", "x"), (6, "a b c", "x"), (7, "a b", "x"), (None, "a b", "x"), (9, "w " * 300_000, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string").withColumn("digest", F.lit(1))
    found = grouped(df)
    assert found.pop(None) == (1, None, True)
    assert found == brute_force([r[:2] for r in rows if r[0] is not None])
    assert near_duplicate_groups(df.limit(0)).count() == 0


def test_rows_that_repeat_an_id_share_a_group(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "u v w x y z"), (3, "u v w x y z"), (3, "u v w x y z")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 5 and {r.component_id for r in found} == {1}


def test_an_id_of_two_copies_links_their_groups(spark):
    rows = [(1, "a b c d e f"), (2, "u v w x y z"), (5, "a b c d e f"), (5, "u v w x y z")]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 4 and {r.component_id for r in found} == {1}


def test_a_chain_in_one_cluster_hangs_on_its_first_text():
    """Only neighbours in the chain are linked; the component search is spared the path."""
    words = [f"word{k}" for k in range(100)]
    members = [(key, 0, " ".join(words[start : start + 60])) for key, start in [(1, 0), (2, 12), (3, 6), (4, 18)]]
    assert ties_within([*members, (5, 0, "another text of a few words")], across=False) == [(2, 1), (3, 1), (4, 1)]


def test_components_of_paths_and_stars(spark):
    path = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_components_of_a_random_graph(spark):
    random.seed(6)
    edges = [(random.randrange(600), random.randrange(600)) for _ in range(330)] + [(None, 3), (5, 5), (1, 2), (2, 1)]
    group = {k: k for k in range(600)}
    for a, b in edges:
        if a is not None:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    linked = {node for a, b in edges if a is not None and a != b for node in (a, b)}
    assert sorted(map(tuple, found)) == sorted((node, group[node]) for node in linked)


def test_components_take_few_jobs(spark):
    """Each job and exchange costs the driver threads and memory, however small the graph."""
    edges = spark.createDataFrame([(0, k) for k in range(1, 41)], "a long, b long")
    spark.sparkContext.setJobGroup("few-jobs", "components of a star")
    try:
        assert connected_components(edges).count() == 41
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")) <= 10
