"""Archives of pages: exact round trips, chunks, repeated payloads and damaged files."""

from __future__ import annotations

import glob
import gzip
import hashlib

import pytest

from skiffle.llm import warc

SCHEMA = "page_id long, url string, html string, chunk int, last string"


@pytest.fixture
def small(monkeypatch):
    monkeypatch.setattr(warc, "CHUNK_BYTES", 64)
    monkeypatch.setattr(warc, "COMMON_SHARE", 4)


def pages():
    # Made-up pages for the test, with an id that stands twice and one that is missing.
    common, rare, short = "<p>é" * 40, "<b>\r\n\r\nWARC/1.1\r\n" * 9, "<p>short</p>"
    rows = [(k, f"http://x.org/{k}", common) for k in range(20, 40)] + [(7, "http://y.org/ü b\r\nX: 1", rare), (5, None, rare)]
    rows += [(41, "u", short), (42, "u", short), (43, "u", None), (44, "u", ""), (45, "u", "x" * 64), (46, "u", "x" * 65), (47, "u", "x" * 10_000)]
    return rows + [(None, "u", "y" * 100), (50, "u", "y" * 100), (5, None, rare), (60, "u", "z" * 99), (61, "u", "z" * 99)]


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html] = min(page, first.get(html, page))
    out = []
    for page, _, html in rows:
        payload = (html or "").encode()
        again = len(payload) >= 100 and page is not None and page > first[html]
        out.append((page, len(payload), hashlib.sha256(payload).hexdigest(), *(("revisit", first[html]) if again else ("response", None))))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path, small):
    rows, path = pages(), str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    got = warc.read_archive(spark, path, payloads=False).select(*columns)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    payloads, digests = {}, {}
    for r in warc.read_archive(spark, path, 64).where("record_type = 'response' and page_id <> 5").orderBy("page_id", "chunk").collect():
        assert len(r.payload) <= 64
        payloads[r.page_id] = payloads.get(r.page_id, b"") + r.payload
        assert r.payload_bytes == len(payloads[r.page_id]) and r.payload_digest == hashlib.sha256(payloads[r.page_id]).hexdigest()
        digests[r.page_id] = r.last
    assert all(digests.values())
    assert payloads[47] == b"x" * 10_000 and payloads[43] == b"" and payloads[20].decode() == "<p>é" * 40


def test_files_are_warc_and_only_listed_ones_are_read(spark, tmp_path, small):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([(1, "http://x.org/a b", "<p>hello</p>", 1, "x")], SCHEMA), path)
    (name,) = glob.glob(f"{path}/archives/*.warc.gz")
    header, http, body = gzip.open(name).read().split(b"\r\n\r\n", 2)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Target-URI: http://x.org/a%20b" in header
    assert f"Content-Length: {len(http) + 4 + 12}".encode() in header and body == b"<p>hello</p>\r\n\r\n"
    with open(f"{path}/archives/left-by-a-lost-task.warc.gz", "wb") as file:
        file.write(b"cut off")
    assert warc.read_archive(spark, path).count() == 1
    with gzip.open(name, "wb") as file:
        file.write(b"\r\n\r\n".join([header, http, body.replace(b"hello", b"jello")]))
    with pytest.raises(Exception, match="digest"):
        warc.read_archive(spark, path).collect()


def test_no_pages(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "archive"))
    assert warc.read_archive(spark, str(tmp_path / "archive")).count() == 0
