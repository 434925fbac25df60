"""Threshold-scaled fingerprints: all shingle hashes below a fixed fraction of the hash range.

The size of such a sketch follows the size of the text, so a short document can be looked for in a
very long one, and the sketch of several texts together is made from their sketches alone. Texts with
few shingles keep their LEAST smallest hashes besides, which leaves both properties as they are.
Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from levyrecon.llm.frames import in_blocks, once, texts

WIDTH = 5
FRACTION = 1 / 8
LEAST = 64
BELOW = int(-(2**63) + FRACTION * 2**64)
BLANKS = r"[\x20\x09-\x0D]+"


def shingle_hashes(text: Column) -> Column:
    """A hash for each WIDTH consecutive words, or one for a shorter text; none without words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BLANKS), lambda w: w != "")
    starts = lambda w: F.slice(w, 1, F.greatest(F.size(w) - (WIDTH - 1), F.least(F.size(w), F.lit(1))))
    return once(words, lambda w: F.transform(starts(w), lambda _, k: F.xxhash64(F.slice(w, k + 1, WIDTH))))


def kept(hashes: Column) -> Column:
    """The sketch of these hashes: sorted, distinct, and all below the threshold or among the LEAST smallest."""
    low = lambda h: F.slice(h, 1, F.greatest(F.size(F.filter(h, lambda x: x < BELOW)), F.lit(LEAST)))
    return once(F.sort_array(F.array_distinct(hashes)), low)


def fingerprint(text: Column) -> Column:
    return kept(shingle_hashes(text))


def merged(one: Column, other: Column) -> Column:
    """The sketch of both texts' shingles together."""
    return kept(F.concat(one, other))


def _complete_to(sketch: Column) -> Column:
    """Up to this hash, the sketch holds all that its text has."""
    every = F.lit(2**63 - 1)
    return F.when(F.size(sketch) < LEAST, every).otherwise(F.greatest(F.lit(BELOW - 1), F.element_at(sketch, -1)))


def _compared(one: Column, other: Column, measure: Callable[[Column, Column], Column]) -> Column:
    """The measure of both sketches, as far as both are complete."""

    def cut(pair: Column) -> Column:
        limit = F.least(_complete_to(pair["one"]), _complete_to(pair["other"]))
        low = lambda sketch: lambda most: F.filter(sketch, lambda x: x <= most)
        return F.struct(once(limit, low(pair["one"])).alias("one"), once(limit, low(pair["other"])).alias("other"))

    pair = once(F.struct(one.alias("one"), other.alias("other")), cut)
    return once(pair, lambda pair: measure(pair["one"], pair["other"]))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity; 1 for two texts without words."""

    def jaccard(a: Column, b: Column) -> Column:
        share = lambda both: F.coalesce(F.try_divide(both, F.size(a) + F.size(b) - both), F.lit(1.0))
        return once(F.size(F.array_intersect(a, b)), share)

    return _compared(one, other, jaccard)


def containment(one: Column, other: Column) -> Column:
    """Estimated share of the first text's shingles that the other has; 1 for a text without words."""
    share = lambda a, b: F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(a)), F.lit(1.0))
    return _compared(one, other, share)


def as_text(sketch: Column) -> Column:
    """16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(df: DataFrame, columns: list[str]) -> DataFrame:
    """Adds `next_...` for each column: its value in the row with the next larger id; after the last, the first.

    Rows without an id come first; rows with equal ids follow each other by the hash of their text.
    Even ranges of ids are sorted on their own, each with a copy of the row that follows it.
    """
    df = in_blocks(df, "id", rows_per_block=5_000)
    firsts = df.groupBy("_block").agg(F.min(F.struct("id")).alias("first"))
    turn = Window.orderBy("_block")  # one row for each range
    around = F.max("_block").over(Window.partitionBy())
    firsts = firsts.select(F.col("first.id").alias("first_id"), F.coalesce(F.lag("_block").over(turn), around).alias("_before"))
    copies = df.join(F.broadcast(firsts), F.col("id").eqNullSafe(F.col("first_id")))
    copies = copies.withColumn("_block", F.col("_before")).drop("first_id", "_before").withColumn("_copy", F.lit(True))
    order = Window.partitionBy("_block").orderBy("_copy", "id", F.xxhash64("text"))
    rows = df.withColumn("_copy", F.lit(False)).unionByName(copies)
    rows = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return rows.where(~F.col("_copy")).drop("_copy", "_block")


def edited_fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of the text with its last quarter taken from the next document's start.

    Null texts are empty. Returns the id, n_chars, edited_sha256, both fingerprints, and the likeness
    of the text to its edited form and to the next document.
    """
    rows = with_next(texts(documents, id_col, text_col).withColumn("own", fingerprint(F.col("text"))), ["text", "own"])
    size = F.char_length("text")
    moved = F.floor(size / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - moved), F.substring("next_text", F.lit(1), moved)))
    rows = rows.select("id", "own", "next_own", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("changed"))
    return rows.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
