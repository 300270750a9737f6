import hashlib
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

import zstandard

from orderscope.llm import warc

CAPTURED = datetime(2024, 5, 1, 1, 30, tzinfo=timezone(timedelta(hours=2)))
SCHEMA = "page_id long, url string, html string"
LONG = "<p>the same long page</p>" * 10
# Made-up pages.
PAGES = [(1, "http://a.example/1", LONG), (2, None, LONG), (3, "http://b.example/\n\\x", "short"), (4, "u", "short"),
         (5, "é", None), (6, "u", ""), (7, "u", "é\r\n\r\nWARC/1.1\r\n" * 40), (8, "u", "x" * 3_000_000), (None, "u", LONG)]


def archive(spark, rows):
    return warc.write_bundles(spark.createDataFrame(rows, SCHEMA), CAPTURED)


def test_every_page_comes_back(spark):
    records = warc.read_bundles(archive(spark, PAGES)).collect()
    assert len(records) == len(PAGES)
    found = {r.page_id: r for r in records}
    for page_id, url, html in PAGES:
        payload, record = (html or "").encode(), found[page_id]
        assert record.payload_bytes == len(payload) and (record.url and unquote(record.url)) == url
        assert url is None or record.url.isascii() and record.url.isprintable() and " " not in record.url
        assert record.payload_digest == hashlib.sha256(payload).hexdigest()
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {2: 1}


def test_index_finds_a_record_in_its_frame(spark):
    pages = {page_id: html for page_id, _, html in PAGES}
    for row in archive(spark, PAGES).collect():
        plain = zstandard.ZstdDecompressor().stream_reader(row.bundle, read_across_frames=True).read()
        assert plain.startswith(b"WARC/1.1")
        for entry in row.record_index:
            record = warc.read_frame(row.bundle, entry.frame)[entry.offset:entry.offset + entry.size]
            (headers, body), = warc.parse_records(record)
            assert headers["WARC-Date"] == "2024-04-30T23:30:00Z"
            if headers["WARC-Type"] == "response":
                assert body.partition(b"\r\n\r\n")[2] == (pages[entry.page_id] or "").encode()


def test_no_pages(spark):
    assert warc.read_bundles(archive(spark, [])).collect() == []


def test_frames_and_bundles_split(spark, monkeypatch):
    writer = warc.BundleWriter()
    monkeypatch.setattr(warc, "FRAME_BYTES", 50)
    for i in range(10):
        writer.add(i, warc.record_bytes(i, None, b"x" * i, "0", None, ""))
    bundle = writer.finish()["bundle"]
    assert len(warc.frame_places(bundle)) == 10
    assert [headers["WARC-Record-ID"] for headers, _ in warc.parse_records(warc.read_frame(bundle, 4))] == ["<urn:page:4:0>"]


def test_contents_that_share_a_page_id_are_all_archived(spark):
    other = LONG.replace("same", "changed")
    # Made-up pages, crawled more than once.
    rows = [(1, "u", LONG), (1, "u", other), (2, "u", LONG), (2, "u", other), (3, "u", LONG), (3, "u", "x" * 200)]
    records = warc.read_bundles(archive(spark, rows)).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted((r.page_id, r.payload_digest, r.refers_to or 0) for r in records) == sorted(
        (page_id, digest(html), 1 if page_id > 1 and html in (LONG, other) else 0) for page_id, _, html in rows)


def test_records_have_names_of_their_own_and_refer_by_them():
    first = warc.record_bytes(1, "http://a.example/a%20b c", b"x", "aa", None, "d")
    again = warc.record_bytes(2, None, b"x", "aa", 1, "d")
    changed = warc.record_bytes(1, None, b"y", "bb", None, "d")
    (one, _), (two, _), (three, _) = (next(warc.parse_records(record)) for record in (first, again, changed))
    assert two["WARC-Refers-To"] == one["WARC-Record-ID"] != three["WARC-Record-ID"]
    assert one["WARC-Target-URI"] == "http://a.example/a%20b%20c"
