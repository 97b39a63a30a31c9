"""URL rules against a plain reading of each url, and WARC archives read back."""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import functions as F

from wattlens.llm import url_rules, warc
from wattlens.llm.url_rules import judge_urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net/en/1",
    "http://EXAMPLE.net/EN/1",
    "https://a.b.example.net/en/x?q=/de/",
    "https://badexample.net/en/x",
    "http://example.com/de/",
    "http://example.com/de",
    "http://www.example.com/de/x#/en/",
    "http://x.org/fr/1",
    "http://x.org/",
    "http://x.net",
    "http://x.net?a=b",
    "http://x.net:80/",
    "://net/",
    "http:///net/",
    "a://b://c.net/",
    "http://" + "a." * 5000 + "net/" + "p" * 20_000,
]


def expected(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    cut = min([i for c in "/?#" if (i := rest.find(c)) >= 0], default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:]
    path = path[: min([i for c in "?#" if (i := path.find(c)) >= 0], default=len(path))]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_reading_each_url(spark):
    urls = URLS + [f"http://h{i}.{end}/{lang}/{i}" for i in range(300) for end, lang in (("net", "en"), ("example.net", "en"), ("org", "fr"), ("com", "de"))]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [expected(u) for u in urls]
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_the_second_hash_is_not_made_from_the_first(spark):
    keys = spark.range(1000).selectExpr("CAST(id AS string) AS key")
    rows = keys.select(*url_rules._two_hashes("key"), F.xxhash64("key", F.lit(1)).alias("continued")).toPandas()
    assert rows.h1.nunique() == rows.h2.nunique() == 1000
    # Continuing from the first hash would give keys that collide there the same second one.
    assert not set(rows.h2) & set(rows.continued)


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_archives_give_back_every_page(spark, tmp_path):
    # Made-up pages, some with whole records or parts of them inside the payload.
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    bodies = [None, "", "<p>é</p>", "<p>é</p>", "a\r\n\r\nb", fake, f"x{fake}y", f"{fake}{fake}", "WARC/1.0\r\n", "WARC/1.0\r\nWARC/1.0\r\n", "\r\n\r\n", "z" * 200_000]
    bodies += [f"page {i} {fake if i % 3 == 0 else ''}" for i in range(200)]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\n", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(pages.repartition(3), path, "2024-01-01T00:00:00Z")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in (limit, "3000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = {r.record_id: r for r in warc.read_archive(spark, path).collect()}
            assert len(rows) == len(bodies)
            first = {}
            for i, body in enumerate(bodies):
                row, text = rows[f"<urn:page:{i}>"], body or ""
                origin = first.setdefault(text, i)
                assert row.payload_bytes == len(text.encode())
                assert row.digest == f"sha1:{digest(text)}"
                assert row.record_type == ("response" if origin == i else "revisit")
                assert row.refers_to == (None if origin == i else f"<urn:page:{origin}>")
                assert row.payload == (text.encode() if origin == i else None)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)


def test_an_empty_archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path, "2024-01-01T00:00:00Z")
    assert warc.read_archive(spark, path).count() == 0


def test_archives_of_other_writers(spark, tmp_path):
    # A made-up archive in version 1.1, with a record about itself, a page, and a revisit of it.
    page = "HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\n<p>WARC/1.1\r\n</p>"
    about = "software: made up\r\n\r\nformat: WARC File Format 1.1\r\n"
    records = [("warcinfo", "application/warc-fields", about), ("response", "application/http; msgtype=response", page), ("revisit", "application/http", "HTTP/1.1 200 OK\r\n\r\n")]
    text = "".join(
        f"WARC/1.1\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Length: {len(block)}\r\nWARC-Type: {kind}\r\nContent-Type: {form}\r\n\r\n{block}\r\n\r\n"
        for kind, form, block in records
    )
    (tmp_path / "other.warc").write_bytes(text.encode())
    rows = {r.record_type: r.payload for r in warc.read_archive(spark, str(tmp_path)).collect()}
    assert rows == {"warcinfo": about.encode(), "response": b"<p>WARC/1.1\r\n</p>", "revisit": None}


def test_revisits_name_their_profile(spark, tmp_path):
    path = str(tmp_path / "archive")
    pages = spark.createDataFrame([(1, "a", "same"), (2, "b", "same")], "page_id long, url string, html string")
    warc.write_archive(pages, path, "2024-01-01T00:00:00Z")
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    assert text.count("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest\r\n") == 1
