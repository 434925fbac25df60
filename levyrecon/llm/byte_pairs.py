"""Byte-pair encoding over an index of where each pair of symbols occurs.

All new words of a block of rows are laid out in one list of symbols. The index maps each pair that the
vocabulary merges to all its places in that list. Ranks are taken in ascending order: every place of the
pair is merged, and the places of the pairs that this makes join the index. Words seen lately keep their
ids, so that the work follows the number of different words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

BORDER, GONE = -1, -2
TAILS = ".,;:!?*#$%&()"
HELD = 12 << 20  # bytes of words and their ids that a worker remembers
ROWS, WORDS, SYMBOLS = 500, 1 << 18, 1 << 21  # texts, new words and symbols handled at once


class PairMerges:
    """The merges of a vocabulary, in the order in which they were learnt."""

    def __init__(self, ids: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.ids = ids
        self.ends = {symbol: ids[symbol + end] for symbol in ids if len(symbol) == 1 and symbol + end in ids}
        self.merges = np.array([(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64).reshape(-1, 3)
        keys = self._key(self.merges[:, 0], self.merges[:, 1])
        by_key = np.argsort(keys)
        self.keys, self.by_key = np.append(keys[by_key], np.iinfo(np.int64).max), np.append(by_key, -1)
        # Merges that can make a pair of a lower rank than their own.
        first = np.full(max(ids.values()) + 1, len(merges))
        for side in (0, 1):
            np.minimum.at(first, self.merges[:, side], np.arange(len(merges)))
        self.hasty = first[self.merges[:, 2]] < np.arange(len(merges))

    @staticmethod
    def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a << 32) | b

    def _ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank at which each pair merges, or -1."""
        keys = self._key(a, b)
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.by_key[at], -1)

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, which isn't empty, as little-endian unsigned 32-bit numbers."""
        symbols = [BORDER]
        for word in words:
            symbols += map(self.ids.__getitem__, word[:-1])
            symbols += self.ends[word[-1]], BORDER
        left = np.array(symbols, np.int64)
        self._merge(left)
        left = left[left != GONE]
        borders = np.flatnonzero(left == BORDER).tolist()
        data = left.astype("<u4").tobytes()
        return [data[4 * a + 4 : 4 * b] for a, b in zip(borders, borders[1:], strict=False)]

    def _merge(self, symbols: np.ndarray) -> None:
        """Merges all pairs in place; what a symbol took in is GONE."""
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(ranks: np.ndarray, at: np.ndarray) -> None:
            known = ranks >= 0
            at, ranks = at[known], ranks[known]
            if not len(at):
                return
            order = ranks.argsort(kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist(), len(ranks)]
            for low, high, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist(), strict=False):
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(at[low:high])

        add(self._ranks(symbols[:-1], symbols[1:]), np.arange(len(symbols) - 1))
        word = np.cumsum(symbols == BORDER)
        before, after = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        while active:
            rank = heappop(active)
            first, second, merged = self.merges[rank].tolist()
            own = places.pop(rank)
            own = own[0] if len(own) == 1 else np.unique(np.concatenate(own))
            own = own[symbols[own] == first]
            own = own[symbols[after[own]] == second]  # elsewhere another merge came first
            if first == second and len(own) > 1:  # of a row of equal symbols, each second place
                place = np.arange(len(own))
                starts = np.r_[True, after[own[:-1]] != own[1:]]
                own = own[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
            if self.hasty[rank] and len(own) > 1:  # what a word's first merge makes may go before its next
                now = np.r_[True, word[own[1:]] != word[own[:-1]]]
                if not now.all():
                    add(np.full(len(own) - int(now.sum()), rank), own[~now])
                    own = own[now]
            taken = after[own]
            symbols[own], symbols[taken] = merged, GONE
            behind = after[own] = after[taken]
            before[behind] = own
            ahead = before[own]
            left, right = np.concatenate([ahead, own]), np.concatenate([own, behind])
            add(self._ranks(symbols[left], symbols[right]), left)


class BytePairs:
    """Texts to ids and back, for tokenizers that drop blanks and never join what they part."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        model = json.loads(definition)["model"]
        added = self.library.get_added_tokens_decoder()
        plain = {k: model.get(k) for k in ("continuing_subword_prefix", "dropout", "ignore_merges") if model.get(k)}
        blanks = self.library.pre_tokenizer.pre_tokenize_str("ab cd")
        if model["type"] != "BPE" or plain or [(p[0], p[1]) for p in blanks] != [("ab", (0, 2)), ("cd", (3, 5))]:
            raise ValueError("only plain byte-pair models whose tokenizer drops blanks are supported")
        if any(t.normalized or t.lstrip or t.rstrip or t.single_word or t.content.split() != [t.content] for t in added.values()):
            raise ValueError("added tokens must stand for exactly their own text, without blanks")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = PairMerges(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.special = {t.content: k for k, t in added.items()}
        self.parted = re.compile("|".join(["(?!)", *map(re.escape, sorted(self.special, key=len, reverse=True))]))
        self.tokens = {k: t for t, k in self.library.get_vocab(with_added_tokens=True).items()}
        parts = lambda text: [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self._normal(text))]
        # Whether ASCII letters are put in lower case and parted from the signs behind them, and nothing else is done to both.
        self.simple = all(parts("AbZ" + t) == ["abz", t] for t in (TAILS, TAILS[::-1], *TAILS))
        self._forget()

    def _forget(self) -> None:
        """Keeps only the added tokens. Words (bytes), their pieces (str) and added tokens (int) have their ids here."""
        self.known: dict[bytes | str | int, bytes] = {k: np.array([k], "<u4").tobytes() for k in self.special.values()}
        self.held = 0

    def learn(self, texts: Iterable[str | None]) -> None:
        """Takes in the texts' new words, many at a time, which costs less than text by text."""
        if self.held > HELD:
            self._forget()
        new: set[bytes] = set()
        for text in texts:
            new.update(filterfalse(self.known.__contains__, (text or "").encode().split()))
            if len(new) >= WORDS:
                self._learn(list(new))
                new.clear()
        self._learn(list(new))

    def encode(self, text: str | None) -> bytes:
        """The ids of a learnt text as little-endian unsigned 32-bit numbers; no text has none."""
        return b"".join(map(self.known.__getitem__, (text or "").encode().split()))

    def decode(self, ids: bytes | None) -> str:
        """The text that the library's decode() makes of the ids, added tokens included."""
        numbers = np.frombuffer(ids or b"", "<u4").tolist()
        if self.library.decoder is not None:
            return self.library.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.tokens.__getitem__, numbers))

    def _learn(self, words: list[bytes]) -> None:
        pieces = self._pieces(words)
        block, size = [], 0
        for piece in {piece for own in pieces for piece in own if piece not in self.known}:
            block.append(piece)
            size += len(piece) + 1
            if size >= SYMBOLS:
                self._keep(block, self.merges.encode(block))
                block, size = [], 0
        self._keep(block, self.merges.encode(block))
        self._keep(words, [b"".join(map(self.known.__getitem__, own)) for own in pieces])

    def _keep(self, keys: list, ids: list[bytes]) -> None:
        self.known.update(zip(keys, ids, strict=True))
        self.held += sum(map(len, keys)) + sum(map(len, ids))

    def _pieces(self, words: list[bytes]) -> list[list[str | int]]:
        """What the tokenizer parts each word into before it merges: pieces, and ids of added tokens."""
        found: list = [None] * len(words)
        others = range(len(words))
        if self.simple:
            tails = TAILS.encode()
            for k, word in enumerate(words):
                letters = word.rstrip(tails)
                if letters.isalpha():
                    own = letters.lower().decode()
                    found[k] = [own] if len(own) == len(word) else [own, word[len(own) :].decode()]
            others = [k for k in others if found[k] is None]
        texts = {k: words[k].decode() for k in others}
        plain = [k for k, word in texts.items() if word.split() == [word] and not self.parted.search(word)]
        together = self._normal("\n".join(texts[k] for k in plain))
        ends = np.cumsum([len(word) + 1 for word in re.split(r"\s", together)]) if plain else []
        if len(ends) != len(plain):
            plain = []
        for k in plain:
            found[k] = []
        if plain:
            split = self.library.pre_tokenizer.pre_tokenize_str(together)
            owners = np.searchsorted(ends, [start for _, (start, _) in split], "right").tolist()
            for (piece, _), owner in zip(split, owners, strict=True):
                found[plain[owner]].append(piece)
        return [self._parts(texts[k]) if own is None else own for k, own in enumerate(found)]

    def _parts(self, word: str) -> list[str | int]:
        """The pieces of one word, which may hold added tokens or unusual blanks."""
        found, done = [], 0
        for hit in self.parted.finditer(word):
            found += [*self._split(word[done : hit.start()]), self.special[hit[0]]]
            done = hit.end()
        return found + self._split(word[done:])

    def _split(self, text: str) -> list[str]:
        return [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(self._normal(text))]

    def _normal(self, text: str) -> str:
        normal = self.library.normalizer
        return text if normal is None else normal.normalize_str(text)


@lru_cache(maxsize=1)
def byte_pairs(definition: str) -> BytePairs:
    return BytePairs(definition)


def _added(df: DataFrame, columns: dict[str, str], values_of: Callable[[pa.RecordBatch], Iterator[list[pa.Array]]]) -> DataFrame:
    """The rows with more columns (name: type), made for each record batch, in parts that follow each other."""
    kept = [f for f in df.schema if f.name not in columns]

    def added(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            start = 0
            for values in values_of(frame):
                part = frame.slice(start, len(values[0]))
                start += len(values[0])
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *values], [*(f.name for f in kept), *columns])

    names = ", ".join(f"`{name}` {kind}" for name, kind in [*((f.name, f.dataType.simpleString()) for f in kept), *columns.items()])
    return df.mapInArrow(added, names)


def encode_texts(df: DataFrame, definition: str, text_col: str = "text", into: str = "tokens", decoded_into: str | None = None) -> DataFrame:
    """Adds the ids of each text as little-endian unsigned 32-bit numbers, in a binary column.

    `definition` is the tokenizer's JSON. The ids are those of the library's encode() without special
    tokens, truncation and padding. A null, empty or blank text has none. With `decoded_into`, the text
    that these ids decode to is added too.
    """

    def encoded(frame: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        own, texts = byte_pairs(definition), frame.column(text_col)
        own.learn(text.as_py() for text in texts)
        for start in range(0, frame.num_rows, ROWS):
            ids = [own.encode(text) for text in texts.slice(start, ROWS).to_pylist()]
            yield [pa.array(ids, pa.binary()), *([pa.array(map(own.decode, ids), pa.string())] if decoded_into else [])]

    return _added(df, {into: "binary"} | ({decoded_into: "string"} if decoded_into else {}), encoded)


def decode_tokens(df: DataFrame, definition: str, tokens_col: str = "tokens", into: str = "decoded") -> DataFrame:
    """Adds the text that the library's decode() makes of the ids, special tokens included; '' without ids."""

    def decoded(frame: pa.RecordBatch) -> Iterator[list[pa.Array]]:
        own, tokens = byte_pairs(definition), frame.column(tokens_col)
        for start in range(0, frame.num_rows, ROWS):
            yield [pa.array(map(own.decode, tokens.slice(start, ROWS).to_pylist()), pa.string())]

    return _added(df, {into: "string"}, decoded)
