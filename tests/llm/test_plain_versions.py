"""Corpus operators against plain Python versions, on empty tables, and chained as
the pipeline.  All texts and addresses here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import corpus_pipeline
from feeledger.llm import decontaminate, license_scan, packing, quality_rules, token_counts, tokens, url_filter, warc
from tests.llm.test_corpus import changed, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_rule_counts_match_a_plain_version(spark):
    rng = random.Random(4)
    scraps = ["one", "two", "three", "|", "#é", "漢字", "$5", " ", "\n", "\n", "\t", "\r\n", "one two one two one two", " ", " x"]
    texts = [None, "", "\n \n", "a " * 40, *(" ".join(rng.choices(scraps, k=rng.randrange(1, 80))) for _ in range(150))]

    def plain(text):
        text = text or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + i for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, quality int")
    judged = quality_rules.judge(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()
    assert {row[0]: tuple(row[1:7]) for row in judged} == dict(enumerate(map(plain, texts)))
    assert not any(row.kept and row.base_failed for row in judged)


def test_url_rules_match_a_plain_version(spark):
    rng = random.Random(8)
    hosts = ["org", "example.org", "www.Example.ORG", "notexample.org", "com", "a.b.com", "telecom", "com.net", "example.org:80", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12/x", "/en/2", "/fr/a", "/de/", "/de/x?y=/fr/", "?/es/", "#/es/", "/ES/"]
    urls = [None, "", "example.org/es/", *(f"{rng.choice(['http', 'https', ''])}{rng.choice(['://', '://', '://', ':/'])}{host}{path}" for host in hosts for path in paths)]
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]

    def plain(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = re.split("[?#]", url.split("://", 1)[1])[0]
        host, slash, path = rest.partition("/")
        host, path = re.sub("[A-Z]", lambda letter: letter[0].lower(), host), slash + path
        fits = [(len(h + p), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.filter_urls(pages, spark.createDataFrame([], "url string")).select("page_id", "host", "path", "rule", "verdict").collect()
    assert {row[0]: tuple(row[1:]) for row in found} == dict(enumerate(map(plain, urls)))


def test_archives_match_a_plain_version(spark, tmp_path):
    payloads = [None, "", "x" * 999, "x" * 1000, "é" * 500, "é" * 499, "\r\n\r\nWARC/1.1\r\n" * 90]
    rng = random.Random(6)
    pages = {k: rng.choice(payloads) for k in range(60)}
    last = {(html or "").encode(): k for k, html in pages.items()}

    def plain(page, html):
        data = (html or "").encode()
        revisit = len(data) >= 1000 and last[data] != page
        return len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", last[data] if revisit else None

    spark.createDataFrame([(k, f"http://a/{k}", html) for k, html in pages.items()], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = warc.archived_pages(spark, str(tmp_path)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert {row[0]: tuple(row[1:]) for row in found} == {k: plain(k, html) for k, html in pages.items()}


def test_payload_sizes_do_not_rest_on_what_servers_declare(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 7\r\n\r\n" + b"y" * 50
    (tmp_path / "one.warc").write_bytes(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:a>\r\nContent-Type: application/http\r\n"
                                        b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http))
    for payloads in (True, False):
        assert [row.payload_bytes for row in warc.read_archives(spark, str(tmp_path), payloads).collect()] == [50]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    ranks = tokens.read_file(tokens.RANK_FILE)
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    edits = spark.createDataFrame([], "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    assert license_scan.scan_licenses(docs).isEmpty()
    assert token_counts.apply_edits(token_counts.build_trees(edits, ranks), ranks).isEmpty()
    assert decontaminate.find_leaks(docs, items).isEmpty()
    assert decontaminate.find_leaks(spark.createDataFrame([(1, "text")], docs.schema), items.limit(0)).isEmpty()
    assert warc.page_records(spark.createDataFrame([], "page_id long, url string, html string"), "2025-01-01T00:00:00Z").isEmpty()
    urls = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.filter_urls(urls, urls.select("url")).isEmpty()


def test_only_finished_files_look_like_training_rows(spark, tmp_path):
    docs = spark.createDataFrame([(k, prose(k, 50)) for k in range(20)], "doc_id long, text string")
    (tmp_path / ".lost.ids.npy").write_bytes(b"left by a lost task")
    files = packing.write_matrices(packing.pack_documents(docs, tokens.read_file(tokens.RANK_FILE)), str(tmp_path)).collect()
    visible = {name for name in os.listdir(tmp_path) if name[0] != "."}
    assert visible == {f"{file.name}.{kind}.npy" for file in files for kind in packing.KINDS}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    question = prose(500, 40)
    texts = {k: prose(k, 120) for k in range(30)}
    texts |= {100: changed(texts[0], 60), 101: f"{prose(101, 60)} {question} {prose(102, 60)}", 102: "buy now " * 50, 103: None, 104: texts[3]}
    tables = {"documents": ([(k, text, "en", "web", len(text or "")) for k, text in texts.items()], "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(k, 1, 0) for k in range(30)] + [(102, 0, 0)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, question)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert sorted(row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(30))
