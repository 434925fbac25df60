"""Benchmark passages in documents, word for word or reworded, by latent semantic retrieval.

1. Terms are the words of the benchmark; all documents are counted for their inverse frequencies.
   Terms in over COMMON of the documents, and over FEW of them, don't count, except the KEPT rarest ones of an item.
2. A randomised singular value decomposition of the items' TF-IDF vectors gives the latent space. Its
   products are summed over the rows of the benchmark, wherever they lie.
3. Every document is cut into overlapping passages, whose latent vectors are compared with the items'.
4. All items are looked for by their rarest words too. A large benchmark has more directions than the
   latent space keeps, and a passage holds too little of a long item; no copy that step 5 accepts lacks
   these words.
5. Where the cosine reaches NEAR and the passage holds HELD of the item's weight, or enough of the rarest
   words lie together, the words decide: the longest common subsequence of the item and the
   passage must hold SAME of the item's words, or REWORDED of them and the item's whole answer, which
   is its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.llm.shingles import word_hashes

COMMON, FEW, KEPT = 0.01, 100, 8
RANK, SPARE, POWERS = 256, 16, 2
STRIDE, PASSAGES = 8, (16, 48)
NEAR, HELD, SAME, REWORDED, ANSWER = 0.35, 0.3, 0.75, 0.6, 5
SHORT = 8
SLICE = 4_096  # words of a document, looked through at once for rare words
ITEMS = 20_000  # of a benchmark, searched for at once
_TABLE = 20


@dataclass(frozen=True)
class Terms:
    """Numbers for the word hashes that occur in a benchmark."""

    hashes: np.ndarray

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """The term of each word, or -1. A bitmap of the hashes' last bits passes over most other words."""
        bitmap = self.__dict__.get("bitmap")
        if bitmap is None:
            bitmap = np.zeros(1 << _TABLE, bool)
            bitmap[self._short(self.hashes)] = True
            object.__setattr__(self, "bitmap", bitmap)
        found = np.full(len(words), -1, np.int32)
        maybe = np.flatnonzero(bitmap[self._short(words)])
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words[maybe]), len(self.hashes) - 1)
            found[maybe] = np.where(self.hashes[at] == words[maybe], at, -1)
        return found

    @staticmethod
    def _short(words: np.ndarray) -> np.ndarray:
        return (words >> np.uint64(64 - _TABLE)).astype(np.int64)


def document_frequencies(texts: DataFrame, terms: Terms) -> tuple[np.ndarray, int]:
    """In how many texts each term occurs, and how many texts there are."""
    size = len(terms.hashes)

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size + 1, np.int64)
        for frame in frames:
            for text in frame["text"]:
                total[np.unique(terms.numbers(word_hashes(text)))] += 1  # -1 is the last place
        rows = np.flatnonzero(total[:size])
        yield pd.DataFrame({"term": rows, "n": total[rows]})

    counts = texts.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    found = np.zeros(size, np.int64)
    found[counts["term"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return found, texts.count()


def item_weights(items: list[np.ndarray], idf: np.ndarray, usual: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The terms' final weights, and each item's terms with their TF-IDF weights."""
    counts = np.zeros(len(idf), bool)
    for item in items:
        distinct = np.unique(item)
        counts[distinct[np.argsort(-idf[distinct], kind="stable")[:KEPT]]] = True
    weights = np.where(usual | counts, idf, 0).astype(np.float32)
    rows = []
    for item in items:
        distinct, n = np.unique(item, return_counts=True)
        rows.append((distinct, weights[distinct] * n))
    return weights, rows


def latent_space(spark, rows: list[tuple[np.ndarray, np.ndarray]], terms: int) -> np.ndarray:
    """The leading right singular vectors of the rows (terms x rank), by randomised subspace iteration.

    Spark sums the products of the sparse rows with the current basis; the driver only orthogonalises.
    """
    rank = min(RANK, len(rows))
    basis = np.linalg.qr(np.random.default_rng(9).normal(size=(terms, min(rank + SPARE, terms))))[0]
    frame = spark.createDataFrame([(t.tolist(), v.tolist()) for t, v in rows], "terms array<int>, weights array<double>")
    frame = frame.repartition(max(1, len(rows) // 2_000))
    for step in range(POWERS + 1):
        sent = spark.sparkContext.broadcast(basis)

        def product(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            total = np.zeros_like(sent.value)
            for part in frames:
                for t, v in zip(part["terms"], part["weights"], strict=True):
                    v = v / max(np.linalg.norm(v), 1e-9)
                    total[t] += np.outer(v, v @ sent.value[t])
            yield pd.DataFrame({"part": [total.tobytes()]})

        parts = frame.mapInPandas(product, "part binary").toLocalIterator()
        basis, singular, _ = np.linalg.svd(sum(np.frombuffer(p.part).reshape(basis.shape) for p in parts), full_matrices=False)
    return basis[:, :rank].astype(np.float32)


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence; a bit for each word of the item, a step for each of the passage."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    row = full = (1 << len(item)) - 1
    for word in passage.tolist():
        if hit := row & places.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def contains(passage: np.ndarray, part: np.ndarray) -> bool:
    starts = np.flatnonzero(passage == part[0])
    return any(np.array_equal(passage[s : s + len(part)], part) for s in starts)


def width(item: np.ndarray) -> tuple[int, int]:
    """How many words are compared with an item, and the steps in which their start moves."""
    step = max(STRIDE, len(item) // 8)
    return 2 * len(item) + step, step


@dataclass(frozen=True)
class RareWords:
    """For each term the items that have it among their rarest, and how many of these a copy holds at least."""

    starts: np.ndarray  # of each term's items, and the end of the last
    items: np.ndarray
    least: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, items: list[np.ndarray], idf: np.ndarray) -> RareWords:
        """Given the items' terms in their order.

        A copy may lack all but REWORDED of the words. A sixth more of the rarest are taken than that, so some are left.
        """
        least, held = np.zeros(len(items), np.int64), [np.zeros((0, 2), np.int64)]
        for k in range(len(items)):
            distinct, n = np.unique(items[k], return_counts=True)
            lacking = len(items[k]) - int(np.ceil(REWORDED * len(items[k]) - 1e-9))
            rarest = np.argsort(-idf[distinct], kind="stable")[: lacking + max(1, len(items[k]) // 6)]
            least[k] = len(rarest) - np.searchsorted(np.cumsum(np.sort(n[rarest])), lacking, "right")
            held.append(np.column_stack([distinct[rarest], np.full(len(rarest), k)]))
        pairs = np.concatenate(held)
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        return cls(np.searchsorted(pairs[:, 0], np.arange(len(idf) + 1)), pairs[:, 1], least, np.array([width(i)[0] for i in items]))

    def _holders(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The items of each term in turn, and how many each has."""
        n = self.starts[terms + 1] - self.starts[terms]
        return self.items[np.arange(n.sum()) + np.repeat(self.starts[terms] - np.cumsum(n) + n, n)], n

    def found(self, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, centre) wherever enough of an item's rarest words lie within its span."""
        if not len(self.items):
            return
        known = np.flatnonzero(numbers >= 0)
        step = max(SLICE, int(self.spans.max()))
        for low in range(0, max(1, len(numbers) - step), step):  # slices overlap by a step, so each span lies in one
            places = known[slice(*np.searchsorted(known, [low, low + 2 * step]))]
            terms = numbers[places]
            rich = np.bincount(self._holders(np.unique(terms))[0], minlength=len(self.least)) >= np.maximum(self.least, 1)
            if not rich.any():
                continue
            items, n = self._holders(terms)
            places = np.repeat(places, n)[rich[items]]
            items = items[rich[items]]
            order = np.argsort(items, kind="stable")
            items, places = items[order], places[order]
            last = np.arange(len(items)) + self.least[items] - 1
            first = np.flatnonzero(last < len(items))
            last = last[first]
            close = (items[last] == items[first]) & (places[last] - places[first] < self.spans[items[first]])
            yield from zip(items[first[close]].tolist(), ((places[first[close]] + places[last[close]]) // 2).tolist(), strict=True)


@dataclass(frozen=True)
class Search:
    """All that a task needs to look for a set of items."""

    ids: list
    words: list[np.ndarray]
    terms: Terms
    weights: np.ndarray
    latent: np.ndarray  # terms x rank, times the terms' weights
    targets: np.ndarray  # items x rank, normed
    norms: np.ndarray  # of the items in the latent space, before that
    rare: RareWords

    def found(self, text: str | None) -> list[tuple]:
        """(item id, cosine, share of its words) for each item in the text, by its best passage."""
        words = word_hashes(text)
        numbers = self.terms.numbers(words)
        tried, best = set(), {}
        for item, centre, length, cosine in chain(self._near(numbers), self._rare(numbers)):
            own = self.words[item]
            if len(own) < SHORT and len(words) > 2 * len(own):
                continue
            size, step = width(own)
            low = max(0, (centre - len(own)) // step * step)
            if (item, low, length) in tried:
                continue
            tried.add((item, low, length))
            around = words[low : low + size]
            share = common_words(own, around) / len(own)
            if share >= SAME or share >= REWORDED and contains(around, own[-ANSWER:]):
                cosine = self._cosine(numbers, item, centre) if cosine is None else cosine
                best[item] = max(best.get(item, (0.0, 0.0)), (share, cosine))
        return [(self.ids[k], cosine, share) for k, (share, cosine) in sorted(best.items())]

    def _rare(self, numbers: np.ndarray) -> Iterator[tuple]:
        return ((item, centre, 0, None) for item, centre in self.rare.found(numbers))

    def _cosine(self, numbers: np.ndarray, item: int, centre: int) -> float:
        """Of an item and as many words around a place."""
        low = max(0, centre - len(self.words[item]) // 2)
        own = numbers[low : low + len(self.words[item])]
        vector = self.latent[own[own >= 0]].sum(axis=0)
        return float(vector @ self.targets[item] / max(np.linalg.norm(vector), 1e-9))

    def _near(self, numbers: np.ndarray) -> Iterator[tuple]:
        """(item, centre, length, cosine) of the passages that come near an item in the latent space."""
        places = np.flatnonzero(numbers >= 0)
        places = places[self.weights[numbers[places]] > 0]
        if not len(places):
            return
        targets, norms = self.targets, self.norms
        weights = self.weights[numbers[places]]
        held = np.concatenate([[0], np.cumsum(weights.astype(np.float64) ** 2)])
        running = None
        for length in PASSAGES:
            starts = np.unique(np.maximum(places // STRIDE * STRIDE - np.arange(0, length, STRIDE)[:, None], 0))
            firsts, ends = np.searchsorted(places, starts), np.searchsorted(places, starts + length)
            rich = held[ends] - held[firsts] >= HELD * norms.min() ** 2  # others hold too little of any item
            if not rich.any():
                continue
            if running is None:
                running = np.zeros((len(places) + 1, self.latent.shape[1]))
                np.cumsum(self.latent[numbers[places]], axis=0, out=running[1:])
            starts, vectors = starts[rich], (running[ends[rich]] - running[firsts[rich]]).astype(np.float32)
            products = vectors @ targets.T
            cosines = products / np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
            for passage, item in np.argwhere((cosines >= NEAR) & (products >= HELD * norms)).tolist():
                yield item, int(starts[passage]) + length // 2, length, float(cosines[passage, item])


def benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(doc_id, item_id, cosine, common) for each benchmark item that a document holds.

    Items without words are in no document. A benchmark of over ITEMS items is looked for in parts.
    """
    spark = documents.sparkSession
    texts = documents.select(documents[id_col].cast("long").alias("doc_id"), documents[text_col].cast("string").alias("text"))
    wanted = benchmark.select(benchmark[item_col].cast("long").alias("id"), benchmark[item_text_col].cast("string").alias("text"))
    parts = max(1, -(-wanted.count() // ITEMS))
    schema = "doc_id long, item_id long, cosine double, common double"
    out = spark.createDataFrame([], schema)
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        items = [(r.id, words) for r in rows if len(words := word_hashes(r.text))]
        if items:
            out = out.union(_leaks(texts, items, schema))
    return out


def _leaks(texts: DataFrame, items: list[tuple], schema: str) -> DataFrame:
    spark = texts.sparkSession
    terms = Terms(np.unique(np.concatenate([words for _, words in items])))
    counts, total = document_frequencies(texts, terms)
    idf = np.log((1 + total) / (1 + counts)) + 0.01
    weights, rows = item_weights([terms.numbers(words) for _, words in items], idf, counts <= max(COMMON * total, FEW))
    basis = latent_space(spark, rows, len(terms.hashes))
    targets = np.array([v @ basis[t] for t, v in rows], np.float32)
    norms = np.maximum(np.linalg.norm(targets, axis=1), 1e-9)
    words = [w for _, w in items]
    rare = RareWords.of([terms.numbers(w) for w in words], idf)
    targets /= norms[:, None]
    search = Search([k for k, _ in items], words, terms, weights, basis * weights[:, None], targets, norms, rare)
    sent = spark.sparkContext.broadcast(search)

    def searched(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = sent.value
        for frame in frames:
            found = [(doc, *leak) for doc, text in zip(frame["doc_id"], frame["text"], strict=True) for leak in search.found(text)]
            yield pd.DataFrame(found, columns=["doc_id", "item_id", "cosine", "common"]).astype({"doc_id": "Int64", "item_id": "Int64"})

    return texts.mapInPandas(searched, schema)
