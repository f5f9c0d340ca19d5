"""The corpus operators against plain Python on small rows: nulls, empty and
long texts, repeated rows and clashing column names are among them.  All texts
here are made up for the tests."""

from __future__ import annotations

import collections
import gzip
import hashlib
import math
import os
import random
import time
import zlib

import numpy as np
import pytest

from feeledger.llm import (components, decontaminate, license_scan, near_duplicates, packing, pieces, ppm, quality_rules, token_counts, tokens,
                           url_filter, warc)

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ri", "so", "ta") for b in ("", "n", "rst", "l", "dek", "vo")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", "", ",", ".\n"]) for _ in range(n))


def changed(text: str, *places: int) -> str:
    words = text.split(" ")
    for place in places:
        words[place] = "other"
    return " ".join(words)


ODD = [(1, prose(1, 80)), (2, None), (3, ""), (4, "   \n\t"), (5, "one two"), (6, prose(6, 9000)), (None, prose(7, 60)), (8, "é漢字 ▁ \U0001f600" * 30),
       (9, prose(9, 120)), (9, prose(9, 120)), (10, "x" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "clash", 5.0) for i, t in ODD], "doc_id long, text string, score string, n_words double")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def test_near_duplicates_match_all_pairs(spark):
    texts = {}
    for base in range(12):
        text = prose(100 + base, 60 + 20 * base)
        for copy in range(5):
            texts[10 * base + copy] = changed(text, *range(3, 3 + 9 * copy, 9)) if copy else text
    texts[200], texts[201] = texts[0], "too short"
    texts[202] = "too short"
    rows = [*texts.items(), (300, None), (301, "")]
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, w in ((i, t.split()) for i, t in texts.items())}
    near = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    links = {i: sum(near(s, t) for j, t in sets.items() if j != i) for i, s in sets.items()} | {300: 0, 301: 0}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates.find_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == links
    assert found[200].class_id == found[0].class_id == 0 and found[202].class_id == 201 and found[300].class_id == 300
    kept = near_duplicates.keep_one(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in found.values()}


def test_large_buckets_are_split_and_blocks_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    text = prose(55, 150)
    rows = [(k, changed(text, k)) for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.class_id, r.n_links) for r in near_duplicates.find_duplicates(docs).collect()} == {(0, 39)}
    sketches = near_duplicates.sketch_texts(docs.selectExpr("doc_id", "text"))
    split = near_duplicates.candidate_links(sketches, bucket_texts=32)
    assert len(components.components(split).select("root").distinct().collect()) == 1


def test_pairs_at_the_threshold_meet_in_buckets_that_are_split_again(spark):
    """Texts of one template share half of their shingles: their buckets are large,
    but only the planted pairs, at a similarity just over the threshold, hang together."""
    template, rows = prose(77, 204), []
    for k in range(600):
        own = prose(1000 + k, 100)
        text = f"{template} {own}"
        rows += [(2 * k, text), (2 * k + 1, changed(text, *range(220, 220 + 6 * 6, 6)) if k < 300 else prose(9000 + k, 50))]
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (text.split() for _, text in rows)]
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert 0.8 <= min(alike(2 * k, 2 * k + 1) for k in range(300)) < 0.85 and 0.45 < alike(0, 2) < 0.55
    sketches = near_duplicates.sketch_texts(spark.createDataFrame(rows, "doc_id long, text string")).cache()
    keys = {r.text_key: r.doc_id for r in sketches.collect()}
    for size in (10_000, 150):
        links = near_duplicates.candidate_links(sketches, bucket_texts=size)
        groups = collections.defaultdict(set)
        for r in components.components(links).collect():
            groups[r.root] |= {keys[r.root], keys[r.node]}
        found = {tuple(sorted(group)) for group in groups.values()}
        assert {(2 * k, 2 * k + 1) for k in range(300)} == found


def test_sketches_that_agree_are_connected(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BRUTE_TEXTS", 8)
    rng = np.random.default_rng(2)
    sketches = rng.integers(0, 256, (90, near_duplicates.HASHES), dtype=np.uint8)
    for k in range(1, 90):  # chains: each is near the one before, not the one before that
        if k % 9:
            sketches[k] = np.where(rng.random(near_duplicates.HASHES) < 0.8, sketches[k - 1], sketches[k])
    sketches = sketches[order := rng.permutation(90)]
    near = (sketches[:, None] == sketches[None]).sum(2) >= near_duplicates.AGREE
    graph = np.eye(90, dtype=bool)
    graph[near_duplicates.link_similar(sketches)] = True
    assert (near_duplicates.groups_of(graph | graph.T) == near_duplicates.groups_of(near)).all()


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(50, 51), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {(k, 0) for k in range(1, 21)} | {(51, 50)}


def test_odd_rows_stay_whole(odd, none, spark):
    assert near_duplicates.keep_one(odd).count() == len(ODD) - 1
    assert near_duplicates.find_duplicates(none).count() == 0
    labels = spark.createDataFrame([(1, 1), (9, 1)], "doc_id long, quality int")
    judged = quality_rules.judge(odd, labels).collect()
    assert len(judged) == len(ODD) and {r.kept for r in judged if r.doc_id in (2, 3, 4, 5)} == {False}
    assert quality_rules.keep_good(odd, labels).columns == odd.columns
    assert quality_rules.judge(none, labels).count() == 0
    assert license_scan.scan_licenses(odd).count() == 0


def test_rule_counts():
    text = "a b c d e x a b c d e\n\na b\na b\n#tag | <x>"
    counts = dict(zip(quality_rules.COUNTS, quality_rules.count_rules(text)))
    assert (counts["n_words"], counts["n_repeat_words"], counts["n_dup_lines"], counts["n_symbols"]) == (18, 10, 1, 4)
    assert quality_rules.repeated_words([b"a"] * 7) == 7
    rows = np.random.default_rng(1).normal(size=(2000, 6))
    forest = quality_rules.grow(rows)
    assert quality_rules.anomaly(forest, np.full((1, 6), 9.0))[0] > quality_rules.anomaly(forest, rows).mean() + 0.2


def test_menus_are_rejected(spark):
    def menu(seed):
        return " | ".join(prose(seed, 60).split())

    good = {k: prose(k, 60 + k % 90) for k in range(600)}
    bad = {1000 + k: menu(1000 + k) for k in range(60)}
    docs = spark.createDataFrame([*good.items(), *bad.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 1000)) for k in [*range(0, 600, 2), *range(1000, 1060, 2)]], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_rules.judge(docs, labels).where("kept").collect()}
    assert not kept & set(bad) and len(kept) >= 0.98 * len(good)
    caught, lost = quality_rules.held_out_shares(docs, labels)
    assert caught >= 0.9 and lost <= 0.05


def test_changed_questions_are_found(spark):
    question = "If Tom buys 12 apples for 3 dollars and then Tom gives 5 apples to a friend, how many apples are left over at the end?"
    other = question.replace("Tom", "Ann").replace("12", "40").replace("3", "7").replace("5 ", "9 ")
    mixed = other.replace("then Ann", "then Bob")
    around = lambda text: prose(3, 40) + ". " + text + " " + prose(4, 40)
    docs = spark.createDataFrame([(1, around(question)), (2, around(other)), (3, around(mixed)), (4, prose(5, 90)), (5, None), (6, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, question), (8, None), (9, "short one")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.values_changed) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(1, 7, False), (2, 7, True)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {3, 4, 5, 6}


def leaked(spark, item: str, *texts: str) -> set[int]:
    """Which of the texts hold the item, by their place."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in decontaminate.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()}


def test_two_values_may_become_one(spark):
    item = "we put 3 apples and 5 pears into the basket and then carried it all the way home"
    assert leaked(spark, item, item.replace("3", "4").replace("5", "4"), prose(1, 40)) == {0}


def test_added_words_and_longer_names_do_not_hide_a_question(spark):
    item = "the train to Paris leaves the old station early and every passenger must show a ticket before the doors close for the night"
    longer = item.replace("Paris", "New York")
    added = item.replace("passenger must", "passenger today must")
    assert leaked(spark, item, longer, added, prose(1, 40)) == {0, 1}


def test_names_that_open_sentences_can_change(spark):
    item = ("Tom picks ripe apples from the tree behind the house. Tom sells half of them at the market in town. "
            "Tom gives some of the rest to an old friend. Tom wants to know how many apples are still left.")
    assert leaked(spark, item, item.replace("Tom", "Ann"), prose(1, 40)) == {0}


def test_short_and_numeric_items_are_found(spark):
    around = lambda text: prose(3, 40) + ". " + text + " " + prose(4, 40)
    short, sums = "What is the capital of France?", "12 30 42 and 7 19 5 then 42 11 8"
    assert leaked(spark, short, around(short), around("What is the capital?")) == {0}
    assert leaked(spark, sums, around(sums), around(sums.replace("and 7", "and 9"))) == {0}


def test_pieces_round_trip_and_best_scores(odd, none):
    model = tokens.read_file(pieces.MODEL_FILE)
    rows = pieces.encode_texts(odd, model).collect()
    assert len(rows) == len(ODD) and all(r.exact or r.text is None and r.ids is None for r in rows)
    assert pieces.encode_texts(none, model).count() == 0


def test_n_best_matches_every_segmentation():
    parts = ["", "▁", "a", "b", "ab", "▁a", "ba", "aba", "▁ab"]
    vocab = pieces.Vocabulary(parts, [0, -2.0, -3.1, -2.9, -4.2, -3.3, -4.05, -6.2, -4.4], None, 0)

    def every(text):
        if not text:
            yield 0.0, ()
        for k, part in enumerate(parts):
            if part and text.startswith(part):
                yield from ((vocab.scores[k] + s, (k, *ids)) for s, ids in every(text[len(part):]))

    text = "abab ba"
    best = sorted(every("▁" + text.replace(" ", "▁")), reverse=True)[:4]
    ids, _, scores, others = pieces.Encoder(vocab, 4).encode([text])
    found = [(scores[0], ids.tolist())]
    for other in others[0]:
        changed_ids = ids.tolist()
        for change in reversed(other["changes"]):
            changed_ids[change["start"]:change["start"] + change["removed"]] = change["ids"]
        found.append((other["score"], changed_ids))
    assert [round(s, 6) for s, _ in found] == [round(s, 6) for s, _ in best]
    assert all(math.isclose(s, sum(vocab.scores[k] for k in i)) for s, i in found) and len({tuple(i) for _, i in found}) == 4


def test_packed_rows_hold_every_token(odd, none, tmp_path):
    ranks = tokens.read_file(tokens.RANK_FILE)
    encoder, packed = tokens.encoding(ranks), packing.pack_documents(odd, ranks, row_tokens=256)
    found = collections.defaultdict(list)
    rows = packed.collect()
    for row in rows:
        ids = np.frombuffer(row.ids, np.uint16)
        assert len(ids) == 256 and row.resets == row.cu_seqlens[:-1] and row.n_tokens == row.cu_seqlens[-1]
        for k, (doc, offset) in enumerate(zip(row.doc_ids, row.doc_offsets)):
            found[doc].append((offset, ids[row.cu_seqlens[k]:row.cu_seqlens[k + 1]].tolist()))
    for doc, text in ODD:
        if doc != 9:
            assert sum((part for _, part in sorted(found[doc])), []) == [*encoder.encode_ordinary(text or ""), encoder.n_vocab]
    assert packing.pack_documents(none, ranks).count() == 0
    files = packing.write_matrices(packed, str(tmp_path), row_tokens=256).collect()
    assert sum(len(np.load(f"{tmp_path}/{f.name}.ids.npy")) for f in files) == len(rows)


def test_edits_update_counts():
    count, rng = token_counts.count_with(tokens.read_file(tokens.RANK_FILE)), random.Random(4)
    text = prose(8, 3000)
    tree = token_counts.CountTree.of(text, count)
    for _ in range(60):
        start, removed = rng.randrange(len(text)), rng.choice([0, 1, 2, 30, 700])
        new = rng.choice(["", " ", "word", " two words ", "\n\n", prose(rng.random(), 5)])
        text, tree, encoded = token_counts.edit(text, tree, start, removed, new, count)
        assert tree.tokens[1] == count(text) and tree.chars[1] == len(text) and encoded <= len(text)
    assert token_counts.CountTree.of("", count).tokens[1] == 0


def slow_cost(grams: dict[bytes, int], context: bytes, symbol: int) -> float:
    total, out = 0.0, set()
    for order in range(4, -1, -1):
        seen = collections.Counter()
        for gram, n in grams.items():
            if gram[4 - order:4] == context[4 - order:]:
                seen[gram[4]] += n
        seen = {s: n for s, n in seen.items() if n and s not in out}
        space = sum(seen.values()) + len(seen)
        if symbol in seen:
            return total + math.log10(seen[symbol] / space)
        if seen:
            total += math.log10(len(seen) / space)
            out |= set(seen)
    return total - math.log10(256 - len(out))


def test_byte_model_matches_a_plain_one(spark, odd, none):
    texts = [(k, prose(k, 12)) for k in range(20)] + [(21, None), (22, "")]
    learned = [t for i, t in texts if zlib.crc32(str(i).encode()) % 7 != 2]
    padded = lambda text: b"\xff" * 4 + (text or "").encode().lower() + b"\xff"
    grams = collections.Counter(x[k:k + 5] for x in map(padded, learned) for k in range(len(x) - 4))
    rows = {r.doc_id: r for r in ppm.score_documents(spark.createDataFrame(texts, "doc_id long, text string"), block_bytes=400).collect()}
    for i, text in texts:
        x = padded(text)
        assert math.isclose(rows[i].score, sum(slow_cost(grams, x[k:k + 4], x[k + 4]) for k in range(len(x) - 4)), rel_tol=1e-9)
    assert ppm.score_documents(odd).count() == len(ODD)
    assert ppm.score_documents(none).count() == 0


def test_url_rules_and_list(spark):
    urls = ["https://a.org/x", "http://www.Example.org/es/1#a", "http://example.org/en/12?q", "http://bad.net/p/?utm_source=x&b=2&a=1", "http://good.net/p", None, "no scheme",
            "http://notorg/x", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("https://www.bad.net/p?a=1&b=2",), (None,)], "url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_filter.filter_urls(pages, listed).collect()}
    assert found == {0: ("org/", "allow"), 1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow"),
                     6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}
    assert url_filter.filter_urls(pages, listed.limit(0)).where("verdict = 'block'").count() == 2


def test_archives_keep_pages(spark, tmp_path):
    big = "<p>é" + "x" * 2000
    rows = [(1, "http://a/1", big), (2, None, big), (3, "http://a/3\r\nX: y", None), (4, "http://b/", "small"), (5, "http://b/5", "small"), (6, "http://c", big)]
    warc.write_archives(warc.page_records(spark.createDataFrame(rows, "page_id long, url string, html string"), "2025-01-01T00:00:00Z"), str(tmp_path))
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert {k: r.record_type for k, r in found.items()} == {f"urn:page:{i}": "revisit" if i in (1, 2) else "response" for i in range(1, 7)}
    assert found["urn:page:1"].refers_to == "urn:page:6" and found["urn:page:1"].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert bytes(found["urn:page:6"].payload) == big.encode() and found["urn:page:1"].payload_bytes == len(big.encode())
    few = warc.read_archives(spark, str(tmp_path), payloads=False).where("record_type = 'response' and target_uri like 'http://b%'")
    assert {(r.record_id, r.payload) for r in few.collect()} == {("urn:page:4", None), ("urn:page:5", None)}
    plain = tmp_path / "plain"
    plain.mkdir()
    (plain / "all.warc").write_bytes(b"".join(gzip.decompress((tmp_path / f).read_bytes()) for f in os.listdir(tmp_path) if f.endswith(".gz") and f[0] != "."))
    assert warc.read_archives(spark, str(plain)).count() == 6


def test_licence_notices(spark):
    mit = dict(license_scan.NOTICES[1:2])["MIT"]
    wrapped = "\n".join(mit[k:k + 70] for k in range(0, len(mit), 70)).replace("\n ", "\n")
    docs = spark.createDataFrame([(1, prose(1, 50) + "\nLicensed under the Apache License, Version 2.0.\n"), (2, "Text here.\n\n" + mit), (3, "the license of the work"), (4, None),
                                  (5, "Licensed under CC BY-SA 4.0")], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()} == {(1, "Apache-2.0"), (2, "MIT"), (5, "CC-BY-SA-4.0")}
    assert len(wrapped) >= len(mit) - 20


def test_licence_notices_within_longer_passages(spark):
    mit, apache = license_scan.NOTICES[1][1], license_scan.NOTICES[2][1]
    header = "# Copyright 2020 Some Author\n#\n# " + apache.replace(". You", ".\n#\n# You") + "\n#\n# " + " ".join(prose(5, 60).split())
    line = lambda text: " ".join(prose(3, 12).split()) + " " + text + " " + " ".join(prose(4, 40).split())
    docs = spark.createDataFrame([(1, line("Released under the MIT License.")), (2, line(mit)), (3, header), (4, line("the license of the work")),
                                  (5, line("Released under the MIT License.") + line("Licensed under CC BY 4.0."))], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()} == {(1, "MIT"), (2, "MIT"), (3, "Apache-2.0"), (5, "MIT"), (5, "CC-BY-4.0")}


def test_packed_documents_are_read_from_their_files(spark, odd, tmp_path, monkeypatch):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    written, write = [], packing.write_matrices
    monkeypatch.setattr(packing, "write_matrices", lambda packed, path: written.append(path) or write(packed, path))
    found = packing.packed_documents(spark, str(tmp_path)).collect()
    packed = packing.pack_documents(packing.read_documents(spark, str(tmp_path)), tokens.read_file(tokens.RANK_FILE)).collect()
    assert len(written) == 1 and sorted(map(repr, found)) == sorted(map(repr, packed))


def test_licences_of_one_family_are_told_apart(spark):
    notices = license_scan.known_notices()
    docs = spark.createDataFrame([(k, "Some words before. " + text + "\nAnd 7 words after it.") for k, (_, text) in enumerate(notices)], "doc_id long, text string")
    found = collections.defaultdict(set)
    for row in license_scan.scan_licenses(docs).collect():
        found[row.doc_id].add(row.license)
    assert {k: {name} for k, (name, _) in enumerate(notices)} == found


def test_licence_coefficients_match_all_windows(spark):
    """The greatest Dice coefficient over all windows as long as a template."""
    name, template = "Apache-2.0", "Licensed under the Apache License, Version 2.0."
    texts = [template, template.replace("the ", "the well known "), "x y " + template.replace("License,", "Licence"), template.replace("2.0", "1.1"), "under the apache tree"]
    own = license_scan.template_pairs(template)

    def best(text):
        pairs = license_scan.template_pairs(text)
        cuts = [pairs, *(pairs[k:k + len(own)] for k in range(len(pairs)))]
        alike = [set(cut) for cut in cuts if license_scan.telling(cut) == license_scan.telling(own)]
        return max((2 * len(cut & set(own)) / (len(cut) + len(set(own))) for cut in alike), default=0)

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row.doc_id: round(row.dice, 6) for row in license_scan.scan_licenses(docs, [(name, template)], 0.5).collect()}
    assert found == {k: round(best(text), 6) for k, text in enumerate(texts) if best(text) >= 0.5}


def test_long_texts_without_spaces_are_encoded(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=60_000)) for letters in ("abcdefghijklmnop0123456789+/", "ab", "漢字的一是不了人我在", "=")]
    started = time.monotonic()
    encoder = pieces.Encoder(pieces.vocabulary(tokens.read_file(pieces.MODEL_FILE)))
    ids, counts, scores, others = encoder.encode(texts)
    assert time.monotonic() - started < 120
    edges = np.concatenate(([0], np.cumsum(counts)))
    assert [encoder.vocab.decode(ids[a:b].tolist()) for a, b in zip(edges, edges[1:])] == texts
    assert all(score >= other["score"] for score, more in zip(scores, others) for other in more)


def test_very_short_items_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "We went to Paris. Yes, it rained."), (2, prose(2, 50) + " What is the capital of France? " + prose(3, 9))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Paris"), (2, "Yes"), (3, "What is the capital of France?"), (4, None)], "item_id long, text string")
    assert [(row.doc_id, row.item_id) for row in decontaminate.find_leaks(docs, benchmark).collect()] == [(2, 3)]
    assert sorted(row.item_id for row in decontaminate.too_short(benchmark).collect()) == [1, 2]


def test_windows_of_a_common_instruction_do_not_count(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "COMMON_ITEMS", 5)
    order = "Read the following passage carefully and choose the one answer that fits it best of all."
    items = [(k, order + " " + " ".join(prose(50 + k, 20).lower().split())) for k in range(9)]
    docs = spark.createDataFrame([(1, order), (2, prose(4, 30) + " " + items[3][1]), (3, items[4][1][len(order):])], "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(row.doc_id, row.item_id) for row in found.collect()} == {(2, 3), (3, 4)}


def test_filters_keep_columns_whatever_their_names(spark):
    text = " ".join(prose(1, 60).split())
    docs = spark.createDataFrame([(1, text, 1, 2), (2, text, 3, 4), (3, prose(2, 60), 5, 6)], "doc_id long, text string, kept_row int, leaked int")
    assert sorted(tuple(row)[::2] for row in near_duplicates.keep_one(docs).collect()) == [(1, 1), (3, 5)]
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [tuple(row)[::3] for row in decontaminate.drop_leaks(docs, benchmark).collect()] == [(3, 6)]


def test_long_insertions_encode_only_what_they_touch():
    count = token_counts.count_with(tokens.read_file(tokens.RANK_FILE))
    text = " ".join(prose(1, 20_000).split())
    tree = token_counts.CountTree.of(text, count)
    for seed, place in enumerate((50_000, 0, len(text))):
        more = " ".join(prose(seed, 3000).split())
        text, tree, encoded = token_counts.edit(text, tree, place, 10, more, count)
        assert (tree.chars[1], tree.tokens[1]) == (len(text), count(text))
        assert encoded < len(more) + 4 * token_counts.LEAF_CHARS
