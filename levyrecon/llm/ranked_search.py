"""Ranked lexical search: an index in shards, searched by MaxScore with block maxima.

The index holds one row for each shard of documents: the shard's terms, and for each a list of the
documents that hold it, in blocks. Beside every block stand the pairs of frequency and document length
that could score best, from which the block's greatest score follows, whatever the corpus' statistics.

A search takes a query's lists by falling bounds. Once the bounds of the lists that are left cannot lift
an unseen document into the best K, these lists are no longer essential: only documents seen so far are
looked up in them, and only in blocks whose greatest score could still matter; others aren't decoded.
What a task has found carries over to its next shard. The tasks' best are merged at the end.

Terms are runs of letters, digits and non-ASCII characters, of which only A-Z change to lower case. They
are known by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.llm.shingles import word_hashes

BLOCK = 128  # documents of a list that are encoded together
POSTINGS, DOCUMENTS = 1 << 21, 1 << 16  # of a shard, at most
QUERY_CHARACTERS = 1 << 24  # searched for at once
_SPACED = bytes(k if k >= 128 or chr(k).isalnum() else 32 for k in range(256))
_WIDTHS = ("<u1", "<u2", "<u4")
INDEX = "n_documents long, n_terms long, ids binary, lengths binary, terms binary, counts binary, firsts binary, lasts binary, widths binary, bests binary, best_ends binary, narrow binary, medium binary, wide binary"


def terms_of(text: str | None) -> np.ndarray:
    """The hash of each term, in order."""
    return word_hashes((text or "").encode("utf-8", "replace").translate(_SPACED).decode())


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - _starts(sizes), sizes)


def shard_of(ids: list[int], lengths: list[int], terms: list[np.ndarray], counts: list[np.ndarray]) -> dict[str, bytes]:
    """The index of some documents, given each one's distinct terms and their counts."""
    documents = np.repeat(np.arange(len(ids)), [len(t) for t in terms])
    every, counts_ = np.concatenate(terms), np.concatenate(counts)
    order = np.argsort(every, kind="stable")  # leaves the documents of a term in ascending order
    every, documents, counts_ = every[order], documents[order], counts_[order].astype(np.int64)
    heads = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])
    held = np.diff(np.r_[heads, len(every)])
    blocks = -(-held // BLOCK)
    starts = np.repeat(heads, blocks) + BLOCK * _ranges(np.zeros_like(blocks), blocks)
    sizes = np.diff(np.r_[starts, len(every)])
    block = np.repeat(np.arange(len(starts)), sizes)

    gaps = np.diff(documents, prepend=0)
    gaps[starts] = 0
    widest = np.maximum.reduceat(np.maximum(gaps, counts_), starts)
    widths = np.searchsorted([255, 65535], widest).astype(np.int8)
    pools = [np.stack([gaps, counts_], 1)[widths[block] == k].astype(kind) for k, kind in enumerate(_WIDTHS)]

    # Of equal counts in a block only the shortest document can score best, and of longer ones only with a greater count.
    length = np.array(lengths, np.int64)[documents]
    by = np.lexsort((length, -counts_, block))
    least = length[by] + (len(starts) - block[by]) * (length.max() + 1)  # falls from block to block
    best = by[np.r_[True, least[1:] < np.minimum.accumulate(least)[:-1]]]
    bests = np.stack([counts_[best], length[best]], 1)
    return {
        "ids": np.array(ids, "<i8"),
        "lengths": np.array(lengths, "<i8"),
        "terms": every[heads],
        "counts": held.astype("<i4"),
        "firsts": documents[starts].astype("<i4"),
        "lasts": documents[starts + sizes - 1].astype("<i4"),
        "widths": widths,
        "bests": bests.astype("<i4"),
        "best_ends": np.cumsum(np.bincount(block[best], minlength=len(starts))).astype("<i4"),
        **dict(zip(("narrow", "medium", "wide"), pools, strict=True)),
    }


def _indexed(frames: Iterator[pd.DataFrame], postings: int) -> Iterator[pd.DataFrame]:
    held: tuple[list, list, list, list] = ([], [], [], [])
    size = 0
    for frame in frames:
        for key, text in zip(frame["id"], frame["text"], strict=True):
            words = terms_of(text)
            terms, counts = np.unique(words, return_counts=True)
            if held[0] and (size + len(terms) > postings or len(held[0]) == DOCUMENTS):
                yield _row(held)
                held, size = ([], [], [], []), 0
            if len(terms):
                for column, value in zip(held, (key, len(words), terms, counts), strict=True):
                    column.append(value)
                size += len(terms)
    if held[0]:
        yield _row(held)


def _row(held: tuple[list, list, list, list]) -> pd.DataFrame:
    arrays = {name: [values.tobytes()] for name, values in shard_of(*held).items()}
    return pd.DataFrame({"n_documents": [len(held[0])], "n_terms": [sum(held[1])], **arrays})


def build_index(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", postings: int = POSTINGS) -> DataFrame:
    """An index of all documents that have an id and a term, one row for each shard.

    A shard holds `postings` pairs of a document and a term at most, but for a single longer document.
    Write the index to a folder to search it again later. Rows that repeat an id are documents of their own.
    """
    rows = documents.select(documents[id_col].cast("long").alias("id"), documents[text_col].cast("string").alias("text"))
    return rows.where("id IS NOT NULL").mapInPandas(lambda frames: _indexed(frames, postings), INDEX)


@dataclass(frozen=True)
class Corpus:
    """How many documents there are, how many terms they hold with repeats, and how long documents count."""

    documents: int
    terms: int
    flatten: int = 75  # per cent of a document's share of the average length that counts against it

    def length_factor(self, lengths: np.ndarray) -> np.ndarray:
        return 100 - self.flatten + self.flatten * lengths * self.documents // max(self.terms, 1)

    def share(self, counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
        """What a term of weight 1 adds to a document's score."""
        return 1_000_000_000 * counts // (1000 * counts + 8 * factors)


class Shard:
    """One row of the index, opened for searching."""

    def __init__(self, row: pd.Series, corpus: Corpus):
        read = lambda name, kind: np.frombuffer(row[name], kind)
        self.ids, self.terms, self.corpus = read("ids", "<i8"), read("terms", np.uint64), corpus
        self.factors = corpus.length_factor(read("lengths", "<i8"))
        self.firsts, self.lasts, self.widths = read("firsts", "<i4"), read("lasts", "<i4"), read("widths", np.int8)
        held = read("counts", "<i4").astype(np.int64)
        blocks = -(-held // BLOCK)
        self.block_ends = np.cumsum(blocks)
        self.sizes = np.full(len(self.firsts), BLOCK)
        self.sizes[self.block_ends - 1] = held - BLOCK * (blocks - 1)
        self.pools = [np.frombuffer(row[name], kind).reshape(-1, 2) for name, kind in zip(("narrow", "medium", "wide"), _WIDTHS, strict=True)]
        self.offsets = np.zeros(len(self.firsts), np.int64)
        for k in range(len(_WIDTHS)):
            own = self.widths == k
            self.offsets[own] = _starts(self.sizes[own])
        bests = read("bests", "<i4").reshape(-1, 2).astype(np.int64)
        shares = corpus.share(bests[:, 0], corpus.length_factor(bests[:, 1]))
        self.best = np.maximum.reduceat(shares, np.r_[0, read("best_ends", "<i4")[:-1]])  # of each block

    def blocks_of(self, terms: np.ndarray) -> list[tuple[int, int] | None]:
        """The range of each term's blocks."""
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        ends = self.block_ends
        return [(int(ends[k - 1]) if k else 0, int(ends[k])) if hit else None for k, hit in zip(at.tolist(), (self.terms[at] == terms).tolist(), strict=True)]

    def decoded(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in these blocks, and what a term of weight 1 adds to their scores."""
        found, counts = [], []
        for width, pool in enumerate(self.pools):
            own = blocks[self.widths[blocks] == width]
            if len(own):
                sizes = self.sizes[own]
                values = pool[_ranges(self.offsets[own], sizes)].astype(np.int64)
                steps = np.cumsum(values[:, 0])
                found.append(steps + np.repeat(self.firsts[own] - steps[_starts(sizes)], sizes))
                counts.append(values[:, 1])
        documents = np.concatenate(found)
        return documents, self.corpus.share(np.concatenate(counts), self.factors[documents])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of documents that may be among the best k, whose last is known to have `least` or more."""
        lists = [(int(w) * int(self.best[slice(*b)].max()), int(w), b) for w, b in zip(weights, self.blocks_of(terms), strict=True) if b and w > 0]
        lists.sort(reverse=True)
        left = sum(bound for bound, _, _ in lists)
        scores = np.zeros(len(self.ids), np.int64)
        seen = None  # the documents that may still count, once the lists left are not essential
        for bound, weight, (low, high) in lists:
            blocks = np.arange(low, high)
            if seen is None and left < least:
                seen = np.flatnonzero(scores)
            if seen is not None:
                seen = seen[scores[seen] + left >= least]
                if not len(seen):
                    break
                at = low + np.minimum(np.searchsorted(self.lasts[low:high], seen), high - low - 1)
                hopeful = scores[seen] + weight * self.best[at] + (left - bound) >= least
                hopeful &= self.firsts[at] <= seen
                blocks = np.unique(at[hopeful])
            left -= bound
            if len(blocks):
                documents, shares = self.decoded(blocks)
                scores[documents] += weight * shares
            if seen is None and np.count_nonzero(scores) >= k:
                least = max(least, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero(scores >= max(least, 1)) if seen is None else seen[scores[seen] >= max(least, 1)]
        return self.ids[found], scores[found]


def _frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the terms, which are sorted."""
    sent = index.sparkSession.sparkContext.broadcast(terms)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, total = sent.value, np.zeros(len(sent.value), np.int64)
        for frame in frames:
            for own, counts in zip(frame["terms"], frame["counts"], strict=True):
                own = np.frombuffer(own, np.uint64)
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                total += np.where(own[at] == wanted, np.frombuffer(counts, "<i4")[at], 0)
        rows = np.flatnonzero(total)
        yield pd.DataFrame({"term": rows, "n": total[rows]})

    held = index.select("terms", "counts").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(len(terms), np.int64)
    found[held["term"].to_numpy(np.int64)] = held["n"].to_numpy(np.int64)
    return found


def _best(index: DataFrame, corpus: Corpus, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """(query, item_id, doc_id, score) of the best k of each task for each query (id, terms with repeats)."""
    terms = np.unique(np.concatenate([words for _, words in queries]))
    weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * n + 1))) for n in _frequencies(index, terms).tolist()])
    wanted = []
    for key, words in queries:
        own, repeats = np.unique(words, return_counts=True)
        wanted.append((key, own, weights[np.searchsorted(terms, own)] * repeats))
    sent = index.sparkSession.sparkContext.broadcast(wanted)

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(sent.value)
        for frame in frames:
            for _, row in frame.iterrows():
                shard = Shard(row, corpus)
                for number, (_, own, weight) in enumerate(sent.value):
                    ids, scores = best[number]
                    found = shard.search(own, weight, k, int(scores[-1]) if len(scores) == k else 1)
                    if len(found[0]):
                        ids, scores = np.r_[ids, found[0]], np.r_[scores, found[1]]
                        order = np.lexsort((ids, -scores))[:k]
                        best[number] = ids[order], scores[order]
        for number, (ids, scores) in enumerate(best):
            if len(ids):
                yield pd.DataFrame({"query": number, "item_id": sent.value[number][0], "doc_id": ids, "score": scores})

    return index.mapInPandas(searched, "query long, item_id long, doc_id long, score long")


def ranked(index: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that score best for each query, those above 0 only.

    A term's weight is floor(1000 * ln((2 * documents + 2) / (2 * holders + 1))); its repeats in the query
    count. Equal scores go by ascending doc_id. A query without an id, or without terms, has no rows.
    Queries that repeat an id with another text are ranked on their own. The index should be stored:
    it is read three times for every QUERY_CHARACTERS of queries.
    """
    spark = index.sparkSession
    held = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    queries = queries.select(queries[id_col].cast("long").alias("id"), queries[text_col].cast("string").alias("text"))
    queries = queries.where("id IS NOT NULL AND text IS NOT NULL").distinct()
    parts = -(-(queries.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARACTERS)
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    for part in range(parts):
        rows = queries.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        found = [(r.id, words) for r in rows if len(words := terms_of(r.text))]
        if found:
            best = _best(index, Corpus(*held), found, k).withColumn("rank", F.row_number().over(order))
            out = out.union(best.where(F.col("rank") <= k).select(out.columns))
    return out
