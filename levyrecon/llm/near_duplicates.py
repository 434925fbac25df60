"""Near-duplicate documents: HyperMinHash bands find candidates, full shingle sets confirm them.

1. Every text gets its shingle set's digest and the keys of its sketch's bands. Texts with equal
   sets are one class from here on; the smallest id stands for it.
2. Classes that share a band key hang together by the smallest of them, which costs one row for
   each class and band, not one for each pair. Components of these ties are the candidate clusters.
3. Within a cluster, sketches are compared first; where the corrected estimate comes near the
   threshold and the two aren't connected yet, the full sets decide. Clusters of over CLUSTER
   classes or LOAD characters are dealt out as pairs of blocks, so that no task holds more than two.
4. Confirmed links tie each text to the first of its cluster that it hangs together with. Components
   of these ties are the groups.

A pair at the threshold shares no band with a probability of (1 - 0.75^6)^80, about 2 in 10 million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.llm import hyperminhash
from levyrecon.llm.frames import stored, texts
from levyrecon.llm.shingles import shingle_set, word_hashes
from levyrecon.operators.components import connected_components

PERCENT = 75  # linked: 100 * intersection >= PERCENT * union
MARGIN = 0.1  # five standard errors of the estimate
CLUSTER, LOAD = 1_000, 8_000_000


def _sketched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        sizes, digests, bands = [], [], []
        for text in frame["text"]:
            shingles = shingle_set(word_hashes(text))
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            bands.append(hyperminhash.band_keys(hyperminhash.registers(shingles)) if len(shingles) else None)
        yield pd.DataFrame({"id": frame["id"], "n_shingles": sizes, "digest": digests, "bands": bands})


def ties_within(members: list[tuple[int, int, str]], across: bool) -> list[tuple[int, int]]:
    """Ties each member (id, block, text) to the first one that confirmed links connect it with.

    With `across`, only pairs from different blocks are looked at. Ties to one member, not links from
    text to text, leave the component search no paths to shorten, except between blocks.
    """
    ids, blocks = [m[0] for m in members], np.array([m[1] for m in members])
    sets = [shingle_set(word_hashes(m[2])) for m in members]
    sizes = np.array([len(s) for s in sets])
    sketches = np.array([hyperminhash.registers(s) for s in sets])
    group = np.arange(len(ids))
    for k in range(len(ids) - 1):
        rest = slice(k + 1, None)
        open_ = (group[rest] != group[k]) & (100 * np.minimum(sizes[rest], sizes[k]) >= PERCENT * np.maximum(sizes[rest], sizes[k]))
        if across:
            open_ &= blocks[rest] != blocks[k]
        others = np.flatnonzero(open_) + k + 1
        if not len(others):
            continue
        near = hyperminhash.estimate(sketches[k], sketches[others], sizes[k], sizes[others])
        for other in others[near >= PERCENT / 100 - MARGIN]:
            if group[other] == group[k]:
                continue
            both = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 100 * both >= PERCENT * (sizes[k] + sizes[other] - both):
                group[group == group[other]] = group[k]
    _, firsts, places = np.unique(group, return_index=True, return_inverse=True)
    return [(ids[k], ids[first]) for k, first in enumerate(firsts[places].tolist()) if k != first]


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by cluster and pair of blocks; one such pair is held at a time."""
    columns = ["cluster", "low", "high", "id", "block", "text"]
    rows = (row for frame in frames for row in zip(*(frame[c] for c in columns), strict=True))
    for (_, low, high), members in groupby(rows, itemgetter(0, 1, 2)):
        found = ties_within([m[3:] for m in members], low != high)
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each row: the id, n_shingles, component_id (smallest id of its group) and kept.

    A null, empty or blank text has no shingles and is linked with nothing. Rows that repeat an id
    are one document with several texts: they share a group. A row without an id is alone and kept.
    """
    rows = texts(documents, id_col, text_col)
    sketched = stored(rows.mapInPandas(_sketched, "id long, n_shingles long, digest binary, bands array<long>"))
    known = sketched.where("id IS NOT NULL AND digest IS NOT NULL")
    copies = known.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    same = stored(known.select("id", "digest").join(copies.drop("n"), "digest").where("id <> first").distinct())
    classes = known.join(same, ["id", "digest"], "left_anti")

    banded = classes.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ties = banded.join(shared, "band").where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    clusters = connected_components(ties)

    load = known.select("id", "n_shingles").groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    clusters = stored(clusters.join(load, clusters["node"] == load["id"]).select("id", F.col("component").alias("cluster"), "n_shingles"))
    parts = F.ceil(F.greatest(F.count("*") / CLUSTER, F.sum("n_shingles") * 6 / LOAD))
    dealt = clusters.join(clusters.groupBy("cluster").agg(parts.alias("parts")), "cluster")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("parts")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = dealt.select("id", "cluster", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    dealt = dealt.join(rows, "id").repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "id")
    several = same.groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    repeated = same.join(classes.select("id").union(several.select("id")), "id", "left_semi").select("id", "first")
    links = connected_components(dealt.mapInPandas(_linked, "a long, b long").union(repeated))

    same = same.groupBy("id").agg(F.min("first").alias("first"))
    out = sketched.select("id", "n_shingles").join(same, "id", "left").withColumn("node", F.coalesce("first", "id"))
    out = out.join(links, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    kept = F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))
    return out.select(F.col("id").alias(id_col), "n_shingles", "component_id", kept.alias("kept"))
