"""SentencePiece encoding that knows which bytes of the original text each piece stands for.

Texts are normalised here, by the rules in the model file: at each place the longest prefix that the
model's compiled character map holds is replaced, and the source position of every resulting byte is
recorded. The library then splits the normalised text into pieces, and their ends are looked up in
that record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
WORDS_HELD, LONGEST_HELD = 500_000, 64
ROWS = 500  # handled and returned at once


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """What a compiled character map replaces by what.

    The map is the size of a double-array trie, the trie's 32-bit units, and zero-ended replacements,
    at whose offsets the trie's leaves point.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
    replacements = compiled[4 + size :]

    def children_of(node: int) -> int:
        unit = units[node]
        return node ^ (unit >> 10 << ((unit >> 6) & 8))

    found, open_ = {}, [(b"", children_of(0))]
    while open_:
        prefix, base = open_.pop()
        for byte in range(1, 256):
            child = base ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                below = children_of(child)
                if units[child] & 256:  # a replacement for the prefix itself
                    start = units[below] & 0x7FFFFFFF
                    found[prefix + bytes([byte])] = replacements[start : replacements.index(0, start)]
                open_.append((prefix + bytes([byte]), below))
    return found


class Encoder(dict):
    """Piece ids of texts; keeps those of words seen lately, as bytes."""

    def __init__(self, model: bytes):
        super().__init__()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = sentencepiece_model_pb2.NormalizerSpec()
        self.rules.CopyFrom(proto.normalizer_spec)
        if not proto.trainer_spec.byte_fallback or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models with byte fallback and blanks before words are supported")
        if any(p.type == p.USER_DEFINED for p in proto.pieces):
            raise ValueError("models with user-defined pieces are not supported")
        self.map = {k.decode(): v for k, v in character_map(self.rules.precompiled_charsmap).items()}
        self.longest = max(map(len, self.map), default=0)
        self.mapped = re.compile(f"[{re.escape(''.join({k[0] for k in self.map}))}]") if self.map else None
        self.sizes = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.name = "identity"
        proto.normalizer_spec.add_dummy_prefix = False
        proto.normalizer_spec.remove_extra_whitespaces = False
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        # No piece crosses these borders, so that what lies between them can be encoded on its own.
        alone = not any(SPACE in p.piece.lstrip(SPACE) or "\n" in p.piece for p in proto.pieces)
        self.words = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n+" if alone else r"(?s).+")

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.pieces.encode(word), np.int32).tobytes()
        if len(word) <= LONGEST_HELD:
            if len(self) >= WORDS_HELD:
                self.clear()
            self[word] = ids
        return ids

    def replaced(self, text: str) -> tuple[bytes, np.ndarray]:
        """The text with its longest mapped prefixes replaced, and the source byte where each byte begins."""
        parts, starts, done, at = [], [], 0, 0
        while self.mapped and (hit := self.mapped.search(text, at)):
            at = hit.start()
            prefix = next((p for n in range(self.longest, 0, -1) if (p := text[at : at + n]) in self.map), "")
            if not prefix:
                at += 1
                continue
            parts += [(text[done:at].encode(), None), (self.map[prefix], len(prefix.encode()))]
            done = at = at + len(prefix)
        parts.append((text[done:].encode(), None))
        source = 0
        for part, taken in parts:
            starts.append(np.arange(source, source + len(part)) if taken is None else np.full(len(part), source))
            source += len(part) if taken is None else taken
        return b"".join(p for p, _ in parts), np.concatenate([*starts, [source]])

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """The text as the library would split it, and the source byte where each of its bytes begins."""
        data, starts = self.replaced(text)
        if self.rules.remove_extra_whitespaces:
            raw = np.frombuffer(data, np.uint8)
            blank = raw == 32
            keep = ~(blank & np.r_[True, blank[:-1]])
            last = np.flatnonzero(keep)[-1:]
            keep[last] &= ~blank[last]
            data, starts = raw[keep].tobytes(), np.append(starts[:-1][keep], starts[-1])
        if not data:
            return "", starts[-1:]
        widths = np.ones(len(data) + 1, np.int64)
        if self.rules.escape_whitespaces:
            widths[:-1][np.frombuffer(data, np.uint8) == 32] = len(SPACE.encode())
        out, starts = data.decode(), np.repeat(starts, widths)
        if self.rules.add_dummy_prefix:
            out, starts = " " + out, np.concatenate([np.zeros(len(SPACE.encode()), np.int64), starts])
        return out.replace(" ", SPACE), starts

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids, and the source byte at which each piece begins; it ends where the next begins."""
        text, starts = self.normalised(text)
        ids = np.frombuffer(b"".join(map(self.__getitem__, self.words.findall(text))), np.int32)
        return ids, starts[np.cumsum(self.sizes[ids]) - self.sizes[ids]].astype(np.int32)


@lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    return Encoder(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def slices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ROWS."""
    for frame in frames:
        for start in range(0, len(frame), ROWS):
            yield frame.iloc[start : start + ROWS]


def encode_texts(df: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """Adds `pieces` (ids) and `piece_starts` (byte offsets in the text's UTF-8) to the rows.

    The ids are those of the library's encode() without begin and end ids. A null or empty text has
    none. The last piece ends with the text; bytes that normalising drops belong to the piece before.
    """

    def encoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(model).encode
        for frame in slices(frames):
            found = [encode(text or "") for text in frame[text_col]]
            yield frame.assign(pieces=[f[0] for f in found], piece_starts=[f[1] for f in found])

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name not in ("pieces", "piece_starts"))
    return df.drop("pieces", "piece_starts").mapInPandas(encoded, f"{names}, pieces array<int>, piece_starts array<int>")


def decode_pieces(df: DataFrame, model: bytes, pieces_col: str = "pieces", into: str = "decoded") -> DataFrame:
    """Adds the text that the library's decode() makes of the ids."""

    def decoded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for frame in slices(frames):
            yield frame.assign(**{into: ["" if p is None or not len(p) else library.decode(p.tolist()) for p in frame[pieces_col]]})

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name != into)
    return df.drop(into).mapInPandas(decoded, f"{names}, {into} string")
