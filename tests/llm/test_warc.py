import hashlib

import pytest

from marketlens.llm import warc

PAGES = [(3, "http://a/x y\r\nz", "<p>" + "é" * 200), (1, None, "<p>" + "é" * 200), (2, "u", "short"), (4, "u", "short"), (5, "u", None),
         (6, "u", ""), (7, "u", "x" * 300_000), (8, "u", "a\r\n\r\nWARC/1.1\r\n" * 20), (None, "u", "<p>" + "é" * 200)]


def test_pages_survive_the_archive(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    warc.write_archives(pages, str(tmp_path / "a"))
    found = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(PAGES)
    for page_id, _, html in PAGES:
        data, row = (html or "").encode(), found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = page_id in (3, None)
        assert (row.record_type, row.refers_to) == (("revisit", 1) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_dictionary_frame_leads_and_damage_is_noticed():
    texts = [f"<html><body>page {i} of the same site, with the same words and number {i * 7919}</body></html>".encode() * 3 for i in range(500)]
    records = [warc.record_bytes(i, "u", t, hashlib.sha256(t).hexdigest(), None) for i, t in enumerate(texts)]
    data = warc.archive(records)
    assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
    assert list(warc.frames(data)) == records
    assert warc.parse(records[3])["payload"] == texts[3]
    with pytest.raises(ValueError):
        warc.parse(records[3][:-1])
    with pytest.raises(ValueError):
        warc.parse(records[3].replace(b"page 3", b"page 4"))
