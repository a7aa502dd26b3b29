"""Archives of web pages, read back and ordered. All pages are made up."""

import gzip
import hashlib
import random

from carepulse.llm import warc

SCHEMA = "page_id long, url string, html string, captured_at timestamp, payload string, offset string"


def test_merge_of_sorted_runs():
    draw = random.Random(1)
    for runs in (1, 2, 3, 7, 16):
        parts = [sorted(draw.randrange(30) for _ in range(draw.randrange(1, 40))) for _ in range(runs)]
        keys = [k for part in parts for k in part]
        starts = [sum(map(len, parts[:i])) for i in range(runs)]
        assert list(warc.merged_order(keys, starts)) == sorted(range(len(keys)), key=lambda i: (keys[i], i))


def test_url_keys():
    assert warc.url_key("HTTPS://www.Shop.Example.com:443/A?b=1") == "com,example,shop)/a?b=1"
    assert warc.url_key("http://example.com") == "com,example)/"
    assert warc.url_key(None) == ")/" and warc.url_key("http://[broken") == "http://[broken"


def test_pages_come_back(spark):
    long = "WARC/1.1\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + "é" * 600
    pages = [
        (1, "http://a.example/x", long), (7, "http://b.example/", long), (5, "http://a.example/x", long), (7, "http://b.example/", long),
        (2, "http://a.example/x", "short"), (3, "http://a.example/\r\ny", "short"), (4, None, None), (6, "http://c.example/", ""),
        (None, "http://c.example/", long), (8, "http://c.example/", "z" * 1_000_000),
    ]
    table = spark.createDataFrame([(*p, None, "x", "y") for p in pages], SCHEMA).repartition(3)
    found = warc.archived_pages(table).collect()
    wanted = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        again = html == long and page_id in (1, 5)
        wanted.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 7 if again else None))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[c] for c in columns) for r in found), key=str) == sorted(wanted, key=str)
    assert all(r.intact for r in found)
    order = [(r.url_key, r.captured_at, r.page_id or 0) for r in found]
    assert order == sorted(order)
    assert warc.archived_pages(table.filter("false")).count() == 0


def test_archives_of_other_writers():
    # Made-up records: compressed one by one, with a digest in base 32, one of them cut short.
    def record(kind, url, date, body, extra=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: {url}\r\nWARC-Date: {date}\r\n{extra}Content-Length: {len(body)}\r\n\r\n"
        return head.encode() + body + b"\r\n\r\n"

    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\nhello"
    digest = "WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    records = [
        record("warcinfo", "", "2020-01-01T00:00:00Z", b"made up"),
        record("response", "http://b.example/", "2020-01-02T00:00:00Z", page, digest),
        record("response", "http://a.example/", "2021-01-01T00:00:00Z", page),
        record("response", "http://a.example/", "2020-01-01T00:00:00.5Z", page)[:-8],
    ]
    contents = [b"".join(map(gzip.compress, records)), b"".join(records[:3])]
    captures = [c for i, content in enumerate(contents) for c in warc.archive_captures(str(i), content)]
    assert [(c[0], c[5], c[8]) for c in captures] == [
        ("example,a)/", 1, False), ("example,a)/", 5, True), ("example,b)/", 5, True), ("example,a)/", 5, True), ("example,b)/", 5, True)
    ]
    assert captures[2][6] == hashlib.sha1(b"hello").hexdigest()
    packed, plain = captures[2][-1], captures[4][-1]
    assert b"b.example" in gzip.decompress(contents[0][packed:])[:120] and b"b.example" in contents[1][plain : plain + 120]
