"""Web archives written and read back."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from marketlens.llm import warc
from marketlens.llm.warc import read_chunks, read_records, write_archives


@pytest.fixture(scope="module")
def rows():
    """Made-up pages: copies, NULL and empty ones, one over several chunks, and one that holds a record of its own."""
    r = random.Random(3)
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = ["<p>a</p>", "<p>ä\r\n\r\nb</p>", trap, "\r\n\r\n", "\n", "".join(r.choices("abcö\r\n", k=3_000_000))]
    pages = [(i * 3, f"http://h.example/{i}", texts[i % 6] if i < 40 else f"own {i}", 1) for i in range(60)]
    return pages + [(1000, None, None, 2), (1001, "http://h.example/a\r\nb", "", 2), (None, "u", "<p>a</p>", 2), (-5, "u", "own 41", 2), pages[1]]


def test_round_trip(spark, rows, tmp_path):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int").repartition(4)
    archives = write_archives(pages, f"file://{tmp_path}/new")
    assert archives.agg({"records": "sum"}).first()[0] >= len(rows) - 1
    first = {}
    for page_id, _, html, _ in sorted(rows, key=lambda x: (x[0] is None, x[0])):
        first.setdefault(html or "", page_id)
    want = set()
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        origin = first[html or ""]
        revisit = origin != page_id
        want.add((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", origin if revisit else None))
    got = [tuple(r) for r in read_records(archives).collect()]
    assert len(got) == len(want) and set(got) == want


def test_chunks_hold_the_payload(spark, rows, tmp_path):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int")
    chunks = read_chunks(write_archives(pages, str(tmp_path), revisit_from=10**9)).collect()
    assert {r.record_type for r in chunks} == {"response"} and max(len(r.data) for r in chunks) == warc.CHUNK
    for page_id, _, html, _ in rows:
        own = {r.chunk: r for r in chunks if r.page_id == page_id}
        data = b"".join(bytes(own[i].data) for i in range(len(own)))
        assert data == (html or "").encode() and [own[i].last for i in range(len(own))] == [False] * (len(own) - 1) + [True]
        at = len(own[0].data)
        assert own[0].payload_digest == base64.b32encode(hashlib.sha1(data[:at]).digest()).decode()


def test_plain_archives(spark, rows, tmp_path):
    pages = spark.createDataFrame(rows[:9], "page_id long, url string, html string, size int").coalesce(1)
    (name,) = (r.archive for r in write_archives(pages, f"{tmp_path}/packed").collect())
    os.mkdir(f"{tmp_path}/plain")
    with gzip.open(name) as packed, open(f"{tmp_path}/plain/x.warc", "wb") as out:
        out.write(packed.read())
    plain = spark.createDataFrame([(f"{tmp_path}/plain/x.warc",)], "archive string")
    packed = spark.createDataFrame([(name,)], "archive string")
    assert sorted(read_records(plain).collect()) == sorted(read_records(packed).collect())


def test_without_pages(spark, tmp_path):
    archives = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path))
    assert archives.isEmpty() and read_records(archives).isEmpty()
