"""Archives: what is written comes back, through the index and for single URLs."""

import base64
import gzip
import hashlib

from ledgerline.llm import warc

SCHEMA = "page_id bigint, url string, html string, id int, file string"


def made_up_pages():
    """Invented pages for the test, with equal payloads, odd URLs and NULLs."""
    rows = [(i, f"https://www.site{i % 7}.example.org/p/{i % 40}?q={i}", f"<p>page {i % 50}</p>\r\n\r\nWARC/1.1", i, "x")
            for i in range(300)]
    return rows + [(300, "HTTP://A.example:8080", None, 0, ""), (301, None, "", 0, ""), (302, "http://[bad", " é", 0, ""),
                   (303, "two\nlines \r\n: é", "x" * 200_000, 0, ""), (None, "http://a.b/", "<p>page 1</p>\r\n\r\nWARC/1.1", 0, ""),
                   (None, "http://a.b/", "nameless", 0, "")]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 16)
    rows, path = made_up_pages(), str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(5), path)
    got = {(r.id, r.url, r.payload_digest): r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == len(rows)
    best = {}
    for r in rows:
        if r[0] is not None:
            best[r[2] or ""] = max(best.get(r[2] or "", r[0]), r[0])
    for page_id, url, html, *_ in rows:
        data = (html or "").encode()
        r = got[page_id, url, base64.b32encode(hashlib.sha1(data).digest()).decode()]
        response = best.get(html or "", page_id)
        assert r.payload_bytes == len(data)
        if page_id == response:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", response, None)
    index = warc.CaptureIndex(spark, path)
    for row in rows[::37] + rows[300:301]:
        assert row[0] in [x[0] for x in index.find(row[1])]
    assert index.find("https://www.site1.example.org/none") == []
    files = list((tmp_path / "archive" / "records").glob("*.gz"))
    assert sum(gzip.open(f).read().count(b"WARC/1.1\r\nWARC-Type") for f in files) == len(rows)


def test_small_payloads_are_all_stored(spark, tmp_path):
    df = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id int, url string, html string")
    warc.write_archives(df, str(tmp_path / "a"), least_revisit_bytes=3)
    got = {r.id: (r.record_type, r.refers_to) for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert got == {1: ("response", None), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None)}
    warc.write_archives(df.limit(0), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_url_keys_put_domains_together():
    assert warc.url_key("http://WWW.Example.org/a b") == "org,example,www)/a%20b"
    assert warc.url_key("https://example.org:81") == "org,example:81)/"
    assert warc.url_key(None) == "" and warc.url_key("no url") == "no url"
