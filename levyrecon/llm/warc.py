"""WARC archives, compressed record by record with a dictionary made from the records.

An archive file starts with a skippable Zstandard frame that holds the dictionary; one frame for each
record follows. Between frames stands an empty skippable frame, which decoders pass over. As it never
occurs within a frame, Spark's text files can be told to end their lines by it: their writer then
writes archives, with its usual commits and retries, and their reader finds the records of a large
archive from several tasks.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BETWEEN = b"P*M\x18\0\0\0\0"  # a skippable frame without content
DICTIONARY = b"]*M\x18"  # how the skippable frame with the dictionary begins
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SAMPLED, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 16_384, 65_536
RECORD = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, sha1: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the headers alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        uri = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
        head.append(f"WARC-Target-URI: {uri}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}", "Content-Type: application/http; msgtype=response"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple:
    """The fields of RECORD. A response whose payload doesn't match its digest is an error."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    named = lambda field: int(n) if (n := fields.get(field, "").removeprefix("<urn:page:").removesuffix(">")) else None
    sha1 = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (len(payload) != size or digest(payload) != sha1):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return named("WARC-Record-ID"), fields["WARC-Type"], named("WARC-Refers-To"), fields.get("WARC-Target-URI"), size, sha1, payload


def trained_dictionary(payloads: list[bytes]) -> bytes:
    """A dictionary for records like these; none where they are too few or too small to learn from."""
    try:
        found = zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, payloads)) // 8), payloads).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""
    return b"" if BETWEEN in found else found


def compressed(compressors: list[zstandard.ZstdCompressor], raw: bytes) -> bytes:
    frames = (c.compress(raw) for c in compressors)
    return next(frame for frame in frames if BETWEEN not in frame)


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Writes a record for each page to a new folder of archives.

    The payload is the text in UTF-8, or nothing for a null. Of pages with equal payloads of at least
    `least_bytes`, the one with the largest id is a response; the others revisit it. Pages without an
    id revisit too, and are responses where no page with that payload has one. The dictionary learns
    from the first SAMPLE_BYTES of about SAMPLED pages; it changes the size of the archives only.
    """
    text = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].cast("string").alias("url"), F.encode(text, "UTF-8").alias("payload"))
    share = min(1.0, SAMPLED / max(pages.count(), 1))
    sample = rows.select(F.substring("payload", 1, SAMPLE_BYTES).alias("start")).sample(share, seed=0).limit(2 * SAMPLED)
    shared = trained_dictionary([bytes(r.start) for r in sample.collect()])
    written = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    last = rows.where(F.length("payload") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    rows = rows.join(last.where("n > 1").drop("n"), "sha1", "left")
    refers_to = F.when((F.length("payload") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("last")), F.col("last"))

    def archived(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(shared) if shared else None
        compressors = [zstandard.ZstdCompressor(level, dict_data=known) for level in (3, 1, 5, 7, 9)]
        if shared:
            yield pa.RecordBatch.from_arrays([pa.array([DICTIONARY + len(shared).to_bytes(4, "little") + shared])], ["frame"])
        for frame in frames:
            fields = [frame.column(c).to_pylist() for c in ("page_id", "url", "payload", "sha1", "refers_to")]
            out = [compressed(compressors, record(*fields_of, written)) for fields_of in zip(*fields, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])

    frames = rows.select("page_id", "url", "payload", "sha1", refers_to.alias("refers_to")).mapInArrow(archived, "frame binary")
    frames.select(F.col("frame").cast("string")).write.text(path, lineSep=BETWEEN.decode())


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder, as RECORD; without `payloads`, that column is null."""
    frames = spark.read.text(path, lineSep=BETWEEN.decode()).select(F.col("value").cast("binary").alias("frame"))
    is_dictionary = F.substring("frame", 1, 4) == F.lit(DICTIONARY)
    # One for each run that wrote into the folder, however many archives it made.
    shared = [bytes(r.frame)[8:] for r in frames.where(is_dictionary).distinct().collect()]

    def restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [zstandard.ZstdCompressionDict(d) for d in shared]
        readers = {d.dict_id(): zstandard.ZstdDecompressor(dict_data=d) for d in known} | {0: zstandard.ZstdDecompressor()}
        names = [field.split(" ")[0] for field in RECORD.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            found = []
            for frame in batch.column("frame").to_pylist():
                reader = readers[zstandard.get_frame_parameters(frame).dict_id]
                found.append(parsed(reader.decompress(frame)))
            columns = list(zip(*found, strict=True)) or [()] * len(names)
            if not payloads:
                columns[-1] = [None] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return frames.where(~is_dictionary & (F.length("frame") > 0)).mapInArrow(restored, RECORD)
