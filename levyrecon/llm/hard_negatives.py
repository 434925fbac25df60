"""Hard negatives for contrastive training, by score bounds along a spanning tree of anchors.

For each anchor the best rows of its own label are positives. Hard negatives are rows of other labels
that score nearly, but not quite, as high. Components are scaled and rounded down first, so that scores
are integers and ties are exact.

Near anchors come into one block, in which a tree hangs each of them on its nearest earlier one. A row's
score at an anchor differs from that at the anchor's parent by at most the length of the edge times the
norm of the row. So only roots are scored with all rows; elsewhere the bounds pass over every row that
cannot lie in the window of scores that is looked for, which narrows as rows are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.llm.frames import in_blocks, stored

SCALE = 256
ANCHORS, BLOCKS = 2_048, 32  # anchors in a block, and blocks that are searched for at once
REACH = 0.35  # longest edge of the tree, as a share of the anchor's norm
DENSE = 1 / 32  # of a block's rows: from here on, scoring all is cheaper than picking them
CHUNKS = (256, 1_024, 4_096)  # rows scored at once; small ones first, which narrows the windows early
_PLANES = 16


def quantised(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The vectors' scaled components, rounded down; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.floor(SCALE * vectors.values.to_numpy(zero_copy_only=False)[vectors.offsets[0].as_py() :].astype(np.float64))
    if (sizes == width).all():
        return values[: len(sizes) * width].reshape(len(sizes), width)
    found = np.zeros((len(sizes), width))
    ends = np.cumsum(sizes)
    for k, (start, end) in enumerate(zip((ends - sizes).tolist(), ends.tolist(), strict=True)):
        own = values[start:end][:width]
        found[k, : len(own)] = own
    return found


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's parent, which comes before it, and the distance to it; roots have -1.

    Parents lie in the first half of what comes up to twice as far, so paths are short.
    """
    parents, edges = np.full(len(vectors), -1), np.zeros(len(vectors))
    squares = np.einsum("ij,ij->i", vectors, vectors)
    level = 1
    while level < len(vectors):
        own = slice(level, min(2 * level, len(vectors)))
        apart = squares[own, None] + squares[:level] - 2 * (vectors[own] @ vectors[:level].T)
        nearest = apart.argmin(axis=1)
        edge = np.sqrt(np.maximum(apart[np.arange(len(nearest)), nearest], 0)) * (1 + 1e-9)
        short = edge <= REACH * np.sqrt(squares[own])
        parents[own], edges[own] = np.where(short, nearest, -1), np.where(short, edge, 0)
        level *= 2
    return parents, edges


@dataclass
class Anchors:
    """A block of anchors with their tree."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parents: np.ndarray
    edges: np.ndarray

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Scores of anchors by rows; -inf where the bounds show that one lies outside the anchor's low and high."""
        norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
        largest = float(np.sqrt(np.einsum("ij,ij->i", self.vectors, self.vectors)).max()) * float(norms.max(initial=0))
        kind = np.float32 if largest < 2**24 else np.float64  # in which all sums are exact
        anchors, rows, norms = self.vectors.astype(kind), rows.astype(kind), norms.astype(kind)
        near, slack = np.empty((2, len(anchors), len(rows)), kind)
        roots = self.parents < 0
        near[roots], slack[roots] = anchors[roots] @ rows.T, 0
        level = 1
        while level < len(anchors):
            own = np.arange(level, min(2 * level, len(anchors)))
            own = own[~roots[own]]
            level *= 2
            if not len(own):
                continue
            middle = near[self.parents[own]]
            around = slack[self.parents[own]] + (self.edges[own, None] * norms * (1 + 1e-5)).astype(kind)
            wanted = (middle + around >= low[own, None]) & (middle - around <= high[own, None]) & (around > 0)
            near[own], slack[own] = middle, around
            many = wanted.mean(axis=1) > DENSE
            near[own[many]], slack[own[many]] = anchors[own[many]] @ rows.T, 0
            at, row = np.nonzero(wanted & ~many[:, None])
            near[own[at], row], slack[own[at], row] = np.einsum("ij,ij->i", anchors[own[at]], rows[row]), 0
        near[slack > 0] = -np.inf
        return near


@dataclass
class Windows:
    """For each anchor some windows of scores, and the best k rows found in each."""

    low: np.ndarray  # anchors x windows
    high: np.ndarray
    k: int
    same: bool  # whether rows of the anchor's label are looked for, or others

    def __post_init__(self) -> None:
        self.best = np.full((*self.low.shape, self.k), -np.inf)
        self.ids = np.zeros((*self.low.shape, self.k), np.int64)

    def add(self, anchors: Anchors, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        low = np.maximum(self.low, self.best[:, :, -1])
        scores = anchors.scores(rows, low.min(axis=1), self.high.max(axis=1))
        found = (scores >= low.min(axis=1)[:, None]) & (scores <= self.high.max(axis=1)[:, None]) & (scores > -np.inf)
        at, row = np.nonzero(found)
        right = (anchors.labels[at] == labels[row]) == self.same
        right &= anchors.ids[at] != ids[row]
        at, row = at[right], row[right]
        values = scores[at, row].astype(np.float64)
        for window in range(self.low.shape[1]):
            inside = (values >= low[at, window]) & (values <= self.high[at, window])
            if inside.any():
                self._merge(window, at[inside], values[inside], ids[row[inside]])

    def _merge(self, window: int, at: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(at)
        at = np.r_[at, np.repeat(touched, self.k)]
        values = np.r_[values, self.best[touched, window].ravel()]
        ids = np.r_[ids, self.ids[touched, window].ravel()]
        order = np.lexsort((ids, -values, at))
        at = at[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        first = place < self.k
        self.best[at[first], window, place[first]] = values[order][first]
        self.ids[at[first], window, place[first]] = ids[order][first]

    def found(self, anchors: Anchors) -> pd.DataFrame:
        at, window, place = np.nonzero(self.best > -np.inf)
        best, ids = self.best[at, window, place], self.ids[at, window, place]
        return pd.DataFrame({"anchor_id": anchors.ids[at], "position": window, "id": ids, "score": np.clip(best, -(2.0**62), 2.0**62).astype(np.int64)})


FOUND = "anchor_id long, position int, id long, score long"


def _packed(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("id")
    vectors = quantised(pa.array(frame["vector"].tolist(), pa.list_(pa.float64())))
    values = (frame["id"].to_numpy(np.int64), frame["label"].to_numpy(np.int64), vectors, *spanning_tree(vectors))
    return pd.DataFrame([[int(frame["_block"].iloc[0]), len(frame), *(np.ascontiguousarray(v).tobytes() for v in values)]])


def _unpacked(row) -> Anchors:
    read = lambda name, kind=np.float64: np.frombuffer(row[name], kind)
    return Anchors(read("ids", np.int64), read("labels", np.int64), read("vectors").reshape(row["n"], -1), read("parents", np.int64), read("edges"))


def _coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds a number that near vectors mostly share: on which sides of some planes they lie."""
    for frame in frames:
        vectors = quantised(pa.array(frame["vector"].tolist(), pa.list_(pa.float64())))
        planes = np.random.default_rng(3).normal(size=(_PLANES, 1 << max(0, vectors.shape[1] - 1).bit_length()))[:, : vectors.shape[1]]
        yield frame.assign(code=(vectors @ planes.T > 0) @ (2.0 ** np.arange(_PLANES)))


def _search(rows: DataFrame, blocks: list[tuple[Anchors, Windows]]) -> DataFrame:
    """The best of each partition for each anchor and window."""
    sent = rows.sparkSession.sparkContext.broadcast(blocks)

    def searched(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(anchors, Windows(w.low, w.high, w.k, w.same)) for anchors, w in sent.value]
        sizes = iter(CHUNKS)
        size = next(sizes)
        for frame in frames:
            start = 0
            while start < frame.num_rows:
                part = frame.slice(start, size)
                start, size = start + size, next(sizes, size)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                for anchors, windows in own:
                    windows.add(anchors, ids, labels, quantised(part.column("vector"), anchors.vectors.shape[1]))
        for anchors, windows in own:
            yield pa.RecordBatch.from_pandas(windows.found(anchors).astype({"position": np.int32}), preserve_index=False)

    return rows.mapInArrow(searched, FOUND)


def _first(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "position").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    between: tuple[int, int] = (50, 95),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Each anchor's positives are its best rows of the same label. For each of them come the best rows of
    other labels that score between so many hundredths of the positive's score; a positive of a negative
    score has none. Equal scores go by ascending id. Rows without an id, label or vector, or with a
    component that is null or not finite, take no part. Vectors of different lengths are compared as if
    the shorter one ended in zeros. Of anchors that repeat an id, the least by label and vector counts;
    no row of an anchor's id is its positive or negative. Scores are exact below 2^53.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    columns = [F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector")]
    anchors = rows.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    anchors = anchors.select("id", "row.*").mapInPandas(_coded, "id long, label long, vector array<double>, code double")
    anchors = anchors.withColumn("code", F.col("code") + F.pmod(F.xxhash64("id"), F.lit(2**20)) / 2**20)  # parts equal vectors
    packed = "block int, n int, ids binary, labels binary, vectors binary, parents binary, edges binary"
    blocks = stored(in_blocks(stored(anchors), "code", ANCHORS).groupBy("_block").applyInPandas(_packed, packed))
    rows = rows.select(*columns)
    out = vectors.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    last = blocks.agg(F.max("block")).first()[0]
    for start in range(0, -1 if last is None else last + 1, BLOCKS):
        own = [_unpacked(r) for r in blocks.where(F.col("block").between(start, start + BLOCKS - 1)).collect()]
        everything = [(a, Windows(np.full((len(a.ids), 1), -np.inf), np.full((len(a.ids), 1), np.inf), positives, True)) for a in own]
        best = stored(_first(_search(rows, everything), positives))
        scores = best.select("anchor_id", "rank", "score").toPandas()  # `positives` for each anchor of the blocks
        windows = [(a, _below(a, scores, positives, negatives, between)) for a in own]
        best = best.select("anchor_id", F.col("id").alias("positive_id"), (F.col("rank") - 1).alias("position"), F.col("score").alias("positive_score"))
        found = _first(_search(rows, windows), negatives).join(best, ["anchor_id", "position"])
        out = out.union(found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out


def _below(anchors: Anchors, scores: pd.DataFrame, positives: int, negatives: int, between: tuple[int, int]) -> Windows:
    """The windows below each anchor's positives; empty ones where there is no positive."""
    low, high = np.full((len(anchors.ids), positives), np.inf), np.full((len(anchors.ids), positives), -np.inf)
    at = np.searchsorted(anchors.ids, scores["anchor_id"])  # ids are sorted
    known = at < len(anchors.ids)
    known[known] = anchors.ids[at[known]] == scores["anchor_id"][known]
    own = scores[known]
    place = at[known], own["rank"].to_numpy() - 1
    value = own["score"].to_numpy(np.float64)
    low[place], high[place] = np.ceil(between[0] * value / 100), np.floor(between[1] * value / 100)
    return Windows(low, high, negatives, False)
