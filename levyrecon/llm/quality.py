"""A quality classifier on pooled random-indexing vectors.

Every word, and every word's form (letters and signs without their number, or a repetition of the word
before), has a fixed random index vector. A word's vector is its own index vector and the mean index
vector of its neighbours in the labelled texts, less what all words' neighbours have in common. A document is the mean of its words' vectors; a network of two
layers turns that into a probability, whose temperature is set on labelled rows kept back for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from levyrecon.llm.shingles import word_hashes

SAMPLE = 12_000  # labelled rows that the classifier learns from, at most
SLOTS, WIDTH, HIDDEN = 1 << 14, 24, 16
STEPS, BATCH, RATE, DECAY = 1_500, 128, 0.01, 1e-3

_random = np.random.default_rng(77)
INDEX = _random.choice([-1, 0, 0, 0, 1], (SLOTS, WIDTH)).astype(np.float32)

LOWER, UPPER, DIGIT = 1, 2, 3
_CLASS = np.arange(256, dtype=np.uint8)
_CLASS[ord("a") : ord("z") + 1] = LOWER
_CLASS[128:] = LOWER
_CLASS[ord("A") : ord("Z") + 1] = UPPER
_CLASS[ord("0") : ord("9") + 1] = DIGIT
_CLASS[list(b"\t\n\v\f\r")] = ord(" ")
REPEATED = 7


def slots(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slot of each word, and that of its form."""
    words = word_hashes(text)
    kinds = _CLASS[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    changes = kinds[np.diff(kinds, prepend=np.uint8(0)) != 0]
    forms = word_hashes(changes.tobytes().decode("latin-1")) >> np.uint64(50)
    forms = np.where(np.r_[False, words[1:] == words[:-1]], REPEATED, forms) if len(words) else forms
    return (words >> np.uint64(50)).astype(np.int64), forms.astype(np.int64)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Means over all words: of the words' vectors, of their forms', and of how much both differ."""
    words, forms = slots(text)
    if not len(words):
        return np.zeros(2 * WIDTH + 1, np.float32)
    size = np.float32(np.log1p(len(words)) / 10)
    return np.concatenate([vectors[words].mean(axis=0), INDEX[forms].mean(axis=0), [size]]).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """Word vectors, scaling, two layers and a temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float = 1.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.layers
        return np.maximum((x - self.centre) / self.scale @ first + first_bias, 0) @ second + second_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.odds(x) / self.temperature, -30, 30)))


def word_vectors(texts: list[str | None]) -> np.ndarray:
    """Each slot's index vector, and by how much its neighbours' mean index vector departs from the usual."""
    beside, seen = np.zeros((SLOTS, WIDTH), np.float32), np.ones(SLOTS, np.float32)
    for text in texts:
        words, _ = slots(text)
        if len(words) > 1:
            around = np.zeros((len(words), WIDTH), np.float32)
            around[1:] += INDEX[words[:-1]]
            around[:-1] += INDEX[words[1:]]
            np.add.at(beside, words, around)
            np.add.at(seen, words, 2)
    usual = beside.sum(axis=0) / max(seen.sum() - SLOTS, 1)
    return INDEX + (beside - (seen - 1)[:, None] * usual) / seen[:, None]


def trained(texts: list[str | None], labels: np.ndarray) -> Network:
    """A network for labels 0 and 1; without both, it gives every text the label that there is, or a half."""
    vectors = word_vectors(texts)
    x = np.array([pooled(t, vectors) for t in texts], np.float32).reshape(len(texts), 2 * WIDTH + 1)
    y = labels.astype(np.float32)
    width = x.shape[1]
    if len(set(labels.tolist())) < 2:
        only = 0.0 if not len(y) else 8.0 * (2 * float(y[0]) - 1)
        return Network(vectors, np.zeros(width), np.ones(width), (np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.array(only)))
    rng = np.random.default_rng(5)
    order = rng.permutation(len(y))
    back, learn = order[: len(y) // 5], order[len(y) // 5 :]
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-2
    z = (x - centre) / scale
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(())]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    by_label = [learn[y[learn] == k] for k in (0, 1)]
    by_label = [rows if len(rows) else order[y[order] == k] for k, rows in enumerate(by_label)]
    for step in range(1, STEPS + 1):
        rows = np.concatenate([rng.choice(own, BATCH // 2) for own in by_label])
        inner = np.maximum(z[rows] @ layers[0] + layers[1], 0)
        error = (1 / (1 + np.exp(-np.clip(inner @ layers[2] + layers[3], -30, 30))) - y[rows]) / BATCH
        back_ = np.outer(error, layers[2]) * (inner > 0)
        gradients = [z[rows].T @ back_ + DECAY * layers[0], back_.sum(axis=0), inner.T @ error + DECAY * layers[2], error.sum()]
        for k, g in enumerate(gradients):
            m, v = moments[k] = (0.9 * moments[k][0] + 0.1 * g, 0.999 * moments[k][1] + 0.001 * g * g)
            layers[k] = layers[k] - RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    network = Network(vectors, centre, scale, tuple(layers))
    odds = network.odds(x[back])
    loss = lambda t: np.logaddexp(0, np.where(y[back] == 1, -odds, odds) / t).sum()
    return Network(vectors, centre, scale, tuple(layers), float(min(np.geomspace(0.5, 10, 60), key=loss)) if len(back) > 20 else 1.0)


def learn_quality(documents: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text") -> Network:
    """Learns from the labelled documents, or from SAMPLE of them that the ids' hash picks.

    Of several labels of an id the most frequent counts; of equally frequent ones, the smaller.
    """
    known = labels.where(labels[label_col].isin(0, 1)).select(labels[id_col].alias("id"), labels[label_col].alias("label"))
    known = known.where("id IS NOT NULL").groupBy("id").agg((F.avg("label") > 0.5).cast("int").alias("label")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE)
    rows = documents.select(documents[id_col].alias("id"), documents[text_col].cast("string").alias("text"))
    # 12,000 ids and labels take less than a megabyte.
    found = rows.join(F.broadcast(known), "id").select("text", "label", F.xxhash64("id").alias("h")).toPandas().sort_values(["h", "label"])
    return trained(found["text"].tolist(), found["label"].to_numpy(np.int64))


def with_quality(df: DataFrame, network: Network, text_col: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability that a text is good; null and empty texts have one too."""
    sent = df.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = sent.value
        for texts in batches:
            x = np.array([pooled(t, known.vectors) for t in texts], np.float32).reshape(len(texts), 2 * WIDTH + 1)
            yield pd.Series(known.probability(x).astype(np.float64).reshape(len(texts)))

    return df.withColumn(into, score(df[text_col].cast("string")))


def held_out(id_col: str = "doc_id"):
    """Whether a row is kept for judging the classifier: a third of all, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))
