"""Archives are read back whole, by seek table and by identifier, and plain tools can read them too."""

from __future__ import annotations

import base64
import hashlib
import io
from pathlib import Path

import pytest
import zstandard

from claimlens.llm.support import prepare
from claimlens.llm.warc import read_archives, read_records, write_archives

#: Made up for the test.
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/x y\r\nWARC-Type: fake", "<p>one</p>"), (3, None, "<p>three\r\n\r\n</p>"),
         (4, "http://d.example/", None), (5, "http://e.example/", ""), (6, "http://f.example/", "é" * 5000), (7, "http://a.example/", "<p>one</p>"),
         (8, "http://h.example/", "twice"), (8, "http://h.example/", "twice"), (None, "http://i.example/", "no id"), (None, None, "no id")]


def expected(pages):
    """Type and reference of every page, by looking at all others."""
    rows, used = [], set()
    for id_, url, html in pages:
        best = max(((i is not None, i or 0, u is not None, u or "") for i, u, h in pages if (h or "") == (html or "")))
        first = best == (id_ is not None, id_ or 0, url is not None, url or "") and (html or "") not in used
        used |= {html or ""} if first else set()
        data = (html or "").encode()
        rows.append((id_, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first else "revisit",
                     None if first or not best[0] else best[1]))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    prepare(spark)
    folder = f"file://{tmp_path_factory.mktemp('warc')}/pages"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    return folder, write_archives(pages, folder, "page_id", "url", "html", frame_bytes=600)


def test_archives_come_back_whole(spark, archive):
    rows = read_archives(spark, archive[0]).collect()
    number = lambda text: None if text is None else int(text)
    assert sorted(((number(r.record_id), r.payload_bytes, r.payload_digest, r.record_type, number(r.refers_to)) for r in rows), key=str) == expected(PAGES)
    payloads = {r.payload_digest: r.payload.decode() for r in rows if r.record_type == "response"}
    assert sorted(payloads.values()) == sorted({html or "" for _, _, html in PAGES})
    assert {r.url for r in rows if r.record_id == "2"} == {"http://b.example/x%20y%0D%0AWARC-Type:%20fake"}


def test_records_are_found_by_identifier(spark, archive):
    ids = spark.createDataFrame([(6,), (8,), (99,), (None,)], "wanted long")
    got = read_records(spark, archive[0], ids, "wanted").collect()
    assert sorted(r.record_id for r in got) == ["6", "8", "8"]
    assert [r.payload for r in got if r.record_id == "6"] == ["é".encode() * 5000]


def test_bundles_are_plain_zstandard(archive):
    text = b""
    for path in Path(archive[0].removeprefix("file://"), "bundles").iterdir():
        with zstandard.ZstdDecompressor().stream_reader(io.BytesIO(path.read_bytes()), read_across_frames=True) as reader:
            text += reader.read()
    assert text.count(b"WARC/1.1\r\n") == len(PAGES)
    assert archive[1].count() == len(PAGES) and archive[1].select("file", "frame_start").distinct().count() > 3


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "none"), "page_id", "url", "html")
    assert read_archives(spark, str(tmp_path / "none")).count() == 0
