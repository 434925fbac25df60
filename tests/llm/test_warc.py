import hashlib
import os

import pytest
import zstandard

from levyrecon.llm import warc

PAGES = [(k, f"http://example.com/{k}", f"<html><body><p>Page {k % 40} of the site</p>{'text ' * (k % 40)}</body></html>") for k in range(400)]
ODD = [(1, None, None), (2, "http://a b\r\n", ""), (None, "u", "only"), (None, "u", "héllo"), (5, "u", "héllo"), (6, "u", "x\r\n\r\ny"), (6, "u", "x\r\n\r\ny"), (7, "u", "P*M\x18\0\0\0\0" * 3), (8, "u", "é" * 3_000_00)]


def expected(rows):
    largest = {}
    for key, _, text in rows:
        largest[text or ""] = max([k for k in (largest.get(text or ""), key) if k is not None], default=None)
    out = []
    for key, _, text in rows:
        payload = (text or "").encode()
        first = largest[text or ""]
        response = key == first
        out.append((key, "response" if response else "revisit", None if response else first, len(payload), warc.digest(payload), payload if response else b""))
    return sorted(out, key=repr)


@pytest.mark.parametrize("rows", [PAGES, ODD, []])
def test_pages_read_back(spark, scratch, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, payload int").repartition(3)
    warc.write_archives(df, f"{scratch}/a")
    found = warc.read_archives(spark, f"{scratch}/a").collect()
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload)) for r in found]
    assert sorted(got, key=repr) == expected(rows)


def test_files_are_plain_zstandard(spark, scratch):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(df, f"{scratch}/a")
    (name,) = [f for f in os.listdir(f"{scratch}/a") if f.startswith("part")]
    with open(f"{scratch}/a/{name}", "rb") as file:
        data = file.read()
    assert data[:4] == warc.DICTIONARY
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    whole = reader.stream_reader(data[8 + size :], read_across_frames=True).read()
    assert whole.count(b"WARC/1.1\r\n") == len(PAGES)


def test_damage_is_noticed():
    raw = warc.record(1, "u", b"payload", hashlib.sha1(b"payload").digest(), None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError, match="damaged"):
        warc.parsed(raw.replace(b"payload\r\n", b"paxload\r\n"))
