"""Pages written to WARC archives and read back. All pages are made up for the tests."""

from __future__ import annotations

import glob
import gzip
import hashlib
from base64 import b32encode
from collections import defaultdict

import pytest

from flatvault.llm import warc

SCHEMA = "page_id long, url string, html string, key string, size int"


def _pages(spark, rows):
    return spark.createDataFrame([(i, f"http://example.com/{i} ä", h, "x", 0) for i, h in rows], SCHEMA).repartition(4)


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_round_trip(spark, scratch, chunk):
    texts = ["", None, "é" * 40, "WARC/1.1\r\n\r\n\r\n", "x" * 7, "ü", "line\n" * 3000]
    rows = [(i, texts[i % 7] if i % 3 else f"{i} \r\n") for i in range(60)]
    warc.write_archives(spark, _pages(spark, rows), scratch + "/a", chunk_bytes=chunk, archive_bytes=2000)
    found = defaultdict(list)
    for r in warc.read_archives(spark, scratch + "/a", chunk_bytes=chunk).collect():
        found[int(r["page_id"])].append(r)
    whole = {int(r["page_id"]): r for r in warc.read_archives(spark, scratch + "/a", data=False).collect()}
    assert set(found) == set(whole) == set(range(60))
    owner = {}
    for i, h in rows:
        owner[h or ""] = i
    for i, h in rows:
        payload, parts = (h or "").encode(), sorted(found[i], key=lambda r: r["chunk"])
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        for r in (parts[-1], whole[i]):
            assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), digest)
            assert r["url"] == f"http://example.com/{i}%20%C3%A4"
            kept = owner[h or ""] == i
            assert (r["record_type"], r["refers_to"]) == (("response", None) if kept else ("revisit", str(owner[h or ""])))
        if kept:
            assert b"".join(r["data"] for r in parts) == payload and [r["chunk"] for r in parts] == list(range(len(parts)))
            assert all(len(r["data"]) <= chunk for r in parts)
        else:
            assert len(parts) == 1 and parts[0]["data"] is None
    assert len(glob.glob(scratch + "/a/archives/*.warc.gz")) > 1


def test_short_payloads_are_all_kept(spark, scratch):
    warc.write_archives(spark, _pages(spark, [(1, "ab"), (2, "ab"), (3, "abc"), (4, "abc")]), scratch + "/a", least=3)
    found = {r["page_id"]: r["refers_to"] for r in warc.read_archives(spark, scratch + "/a", data=False).collect()}
    assert found == {"1": None, "2": None, "3": "4", "4": None}


def test_repeated_and_missing_ids(spark, scratch):
    rows = [(1, "a" * 30), (1, "a" * 30), (2, "b"), (2, "c"), (None, "d")]
    warc.write_archives(spark, _pages(spark, rows), scratch + "/a", chunk_bytes=8)
    found = warc.read_archives(spark, scratch + "/a", data=False).collect()
    assert sorted((r["page_id"], r["payload_bytes"]) for r in found) == [("1", 30), ("2", 1)]


def test_no_pages(spark, scratch):
    warc.write_archives(spark, _pages(spark, []), scratch + "/a")
    assert warc.read_archives(spark, scratch + "/a").collect() == []


def test_other_records_and_damage(tmp_path):
    def record(kind, block, digest=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:1>\r\n{digest}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    def read(*parts):
        (tmp_path / "x.warc.gz").write_bytes(b"".join(parts))
        with gzip.open(tmp_path / "x.warc.gz") as stream:
            return [(r["page_id"], r["data"]) for r in warc.records(stream)]

    assert read(record("warcinfo", b"by: x\r\n"), record("response", b"plain")) == [("urn:uuid:1", b"plain")]
    with pytest.raises(ValueError, match="digest"):
        read(record("response", b"plain", "WARC-Payload-Digest: sha1:AAAA\r\n"))
