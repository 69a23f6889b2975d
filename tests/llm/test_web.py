"""Url rules and WARC archives on made-up pages."""

from __future__ import annotations

import hashlib
import random

from duelens.llm.token_scan import count_tokens
from duelens.llm.url_rules import build_trie, judge_urls, longest_rule
from duelens.llm.warc import assemble_captures, read_records, write_archives

RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def test_longest_rule_decides():
    trie = build_trie([*RULES, ("allow", "example.org/en/12/a")])
    found = {
        ("example.org", "/es/x"): "example.org/es/",
        ("m.example.org", "/en/17"): "example.org/en/1",
        ("m.example.org", "/en/12/ab"): "example.org/en/12/a",
        ("other.org", "/es/x"): "org/",
        ("anexample.org", "/en/1"): "org/",
        ("x.com", "/frx"): None,
        ("", ""): None,
    }
    for (host, path), rule in found.items():
        match = longest_rule(trie, host, path)
        assert (match and match.text) == rule


def test_odd_urls(spark):
    urls = [None, "no scheme", "http://A.Example.ORG?q=://b/", "https://x.com/de/1#a?b", "https://x.com/de/1#a?b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [tuple(r)[1:] for r in judge_urls(pages, RULES).orderBy("page_id").collect()]
    assert rows == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "", None, "allow"),
        ("x.com", "/de/1", "com/de/", "block"), ("x.com", "/de/1", "com/de/", "block"),
    ]


def test_archives_return_what_was_written(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20  # a payload that looks like record ends
    pages = spark.createDataFrame(
        [(3, "http://a/", page), (1, "http://b/ c", page), (2, None, None), (4, "", ""), (5, "http://d/", "short"), (6, "http://e/", "short")],
        "page_id long, url string, html string",
    )
    write_archives(pages, f"{scratch}/warc")
    rows = {r.page_id: r for r in assemble_captures(read_records(spark, f"{scratch}/warc")).collect()}
    assert {i: (r.record_type, r.refers_to_page) for i, r in rows.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None), 6: ("response", None),
    }
    digest = hashlib.sha256(page.encode()).hexdigest()
    assert {(r.payload_bytes, r.payload_digest) for i, r in rows.items() if i in (1, 3)} == {(len(page.encode()), digest)}
    assert all(r.request and r.metadata for r in rows.values())


def test_captures_of_pages_with_missing_and_repeated_ids(spark, scratch):
    """Every different page comes back once, and refers to the smallest page with its payload."""
    draw = random.Random(4)
    payloads = [None, "", "é" * 49, "é" * 50, "x" * 100, "y" * 99, "z\r\n\r\n" * 30]
    rows = [(draw.choice([None, *range(12)]), draw.choice([None, "http://a/", "http://b/"]), draw.choice(payloads)) for _ in range(150)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3), f"{scratch}/warc")
    expected = []
    for page, url, html in {(page, url or "", (html or "").encode()) for page, url, html in rows}:
        smallest = min(p for p, _, h in rows if p is not None and (h or "").encode() == html)
        refers_to = smallest if page is not None and len(html) >= 100 and page > smallest else None
        expected.append((page, url, len(html), hashlib.sha256(html).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
    captures = assemble_captures(read_records(spark, f"{scratch}/warc", with_block=False))
    found = captures.select("page_id", "target_uri", "payload_bytes", "payload_digest", "record_type", "refers_to_page").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    links = captures.select("record_id", "record_type", "refers_to").collect()
    answered = {r.refers_to for r in links} - {None}
    assert answered and answered <= {r.record_id for r in links if r.record_type == "response"}


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/warc")
    assert assemble_captures(read_records(spark, f"{scratch}/warc")).count() == judge_urls(pages, RULES).count() == 0


def test_documents_cross_blocks(spark, scratch):
    lengths = [0, 3, 11, 1, 0, 25, 2]
    body = b"".join(b"\x07\0\0\0" * n + b"\0\0\x01\0" for n in lengths) + b"\x07\0\0\0" * 2
    with open(f"{scratch}/flat.bin", "wb") as file:
        file.write(body)
    for block in (1, 4, 1000):
        rows = count_tokens(spark, scratch, 1 << 16, block).orderBy("place").collect()
        assert [r.n_tokens for r in rows] == [*lengths, 2]


def test_documents_of_short_ids(spark, scratch):
    with open(f"{scratch}/flat.bin", "wb") as file:
        file.write(b"\xff\x7e\x7f\xff\xff\x7f\xff\x7f\0\x02\xff\x7f")  # the end id's bytes also stand across two ids
    rows = count_tokens(spark, scratch, 0xFF7F, 2, ">u2").orderBy("place").collect()
    assert [(r.start, r.n_tokens) for r in rows] == [(0, 2), (3, 0), (4, 1)]
