"""The corpus operators on small made-up tables, odd rows included, against direct computations."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from retentio.llm import archives, decontamination, fingerprints, licenses, near_duplicates, packing, personal_data, repeated_passages, sharding, toxicity
from retentio.llm.graph import connected_components
from retentio.llm.words import texts_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"
WORDS = [f"w{i}" for i in range(4000)]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def table(spark, texts: list):
    """A documents table with two columns whose names the operators use themselves."""
    rows = [(i, t, None, "a" if (i or 0) % 3 else None, len(t or ""), "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and very long texts, a null id, and a repeated row."""
    base = prose(1, 200).split()
    edited = " ".join(base[:100] + ["changed"] + base[101:])
    rows = [(1, " ".join(base)), (2, edited), (3, None), (4, ""), (5, " \n\t"), (6, prose(2, 60_000)), (None, " ".join(base)), (7, prose(3, 90)), (7, prose(3, 90)), (8, "two words")]
    return table(spark, rows).persist()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_a_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_near_duplicates(odd, empty):
    rows = near_duplicates.near_duplicate_groups(odd).collect()
    groups = {(r.doc_id, r.component_id, r.kept) for r in rows}
    assert len(rows) == odd.count()
    assert {(1, 1, True), (2, 1, False), (None, 1, False), (7, 7, True), (3, 3, True), (4, 4, True), (8, 8, True)} <= groups
    left = near_duplicates.without_near_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 5, 6, 7, 8]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_a_crowd_of_copies_joins_its_original(spark):
    """Each copy is 0.8 like the original and less like the other copies; few orders stand for a larger crowd."""
    base = prose(8, 400).split()
    texts = [" ".join(base)]
    for i in range(1, 1500):
        changed = set(random.Random(i).sample(range(0, 400, 5), 8))
        texts.append(" ".join(f"x{i}" if at in changed else word for at, word in enumerate(base)))
    forest = near_duplicates.Forest(trees=4, reach=1)
    rows = near_duplicates.near_duplicate_groups(table(spark, list(enumerate(texts))), forest=forest).collect()
    assert {r.component_id for r in rows} == {0}


def test_unlike_candidates_do_not_return_in_later_rounds(spark):
    """Texts 2, 1, 3 and 4 overlap in a chain, whose middle is linked last; 5 and 6 are candidates but no link."""
    words, rounds = prose(4, 260).split(), []
    texts = {node: " ".join(words[20 * i : 20 * i + 200]) for i, node in enumerate((2, 1, 3, 4))} | {5: prose(5, 200), 6: prose(6, 200)}
    texts = near_duplicates.saved(spark.createDataFrame(list(texts.items()), "node long, text string"), "texts")

    class Noted(near_duplicates.Comparisons):
        def compare(self, pairs):
            rounds.append({(r.a, r.b) for r in pairs.collect()})
            return super().compare(pairs)

    pairs = [(1, 2, 1.0), (3, 4, 1.0), (1, 3, 0.9), (5, 6, 0.9)]
    candidates = spark.createDataFrame(pairs + [(b, a, agreement) for a, b, agreement in pairs], "a long, b long, agreement double")
    candidates = near_duplicates.saved(candidates, "candidates")
    comparisons = Noted(texts.select("node", F.lit(bytes(128)).alias("signature")), texts, 5, 80, 0.16)
    groups = near_duplicates.linked_groups(candidates, comparisons)
    assert {(r.node, r.component) for r in groups.collect()} == {(node, 1) for node in (1, 2, 3, 4)}
    assert (1, 3) in rounds[-2] and not rounds[-1]


def test_license_notices(spark, odd, empty):
    notice = "Released under the MIT License"
    docs = table(spark, [(1, f"{prose(5, 50)}. {notice}. {prose(6, 50)}"), (2, prose(7, 300)), (3, licenses.TEMPLATES[4][1].upper())])
    rows = sorted(map(tuple, licenses.license_notices(docs).select("doc_id", "license", "start", "end").collect()))
    start = len(prose(5, 50)) + 2
    assert rows[0] == (1, "MIT", start, start + len(notice))
    assert [r[:2] for r in rows] == [(1, "MIT"), (3, "MIT")]
    assert licenses.license_notices(odd).count() == licenses.license_notices(empty).count() == 0


def licenses_of(text: str) -> list[str]:
    part = next(texts_of(pa.array([text])))
    return [name for _, name, *_ in licenses.find_licenses(part, licenses.templates(licenses.TEMPLATES))]


def test_many_notices_in_one_text_are_each_found_once():
    notice = "licensed under the GNU General Public License, version 3"
    assert licenses_of(" ".join(f"{prose(i, 30)} {notice}." for i in range(60))) == ["GPL-3.0"] * 60


def test_each_license_text_has_its_own_name():
    for name, text in licenses.TEMPLATES:
        assert set(licenses_of(f"{prose(31, 40)} {text} {prose(32, 40)}")) == {name}, text[:60]


def test_versions_and_variants_of_licenses():
    header = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    kinds = {"GPL-2.0": ("General Public License", 2), "GPL-3.0": ("General Public License", 3), "LGPL-3.0": ("Lesser General Public License", 3), "AGPL-3.0": ("Affero General Public License", 3)}
    assert {k: licenses_of(header.format(*v)) for k, v in kinds.items()} == {k: [k] for k in kinds}


@pytest.mark.parametrize(
    "notice, name",
    [
        ("Distributed under the terms of the MIT license.", "MIT"),
        ("This work is under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("Licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
        ("Licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("# SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"),
    ],
)
def test_short_notices(notice, name):
    assert licenses_of(f"{prose(33, 40)} {notice} {prose(34, 40)}") == [name]


def test_repeated_passages(spark, odd, empty):
    shared = prose(20, 60)
    docs = table(spark, [(1, f"{prose(21, 80)} {shared} {prose(22, 30)}"), (2, f"{shared} {prose(23, 90)}"), (3, prose(24, 200)), (4, prose(25, 40))])
    assert sorted(map(tuple, repeated_passages.repeated_passages(docs).collect())) == [(1, 80, 60), (2, 0, 60)]
    assert {r.doc_id for r in repeated_passages.repeated_passages(odd).collect()} == {1, 2, None, 7}
    assert repeated_passages.repeated_passages(empty).count() == 0


def test_a_short_quotation_does_not_hide_a_passage(spark):
    shared = prose(26, 55)
    quotation = " ".join(shared.split()[5:50])
    docs = table(spark, [(1, f"{prose(27, 80)} {shared} {prose(28, 30)}"), (2, f"{shared} {prose(29, 90)}"), (3, quotation), (4, f"{quotation} {prose(30, 9)}")])
    found = sorted(map(tuple, repeated_passages.repeated_passages(docs).collect()))
    assert found == [(1, 80, 55), (2, 0, 55)]


def test_archives_round_trip(spark, scratch):
    html = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(1, "http://a/", html), (2, None, html), (3, "http://b/\r\nX: y", None), (4, "u", "short"), (5, "u", "short"), (None, "u", html)]
    folder = os.path.join(scratch, "archives")
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r.record_id.split(":")[2]: r for r in archives.read_archives(spark, folder).collect()}
    assert {k: r.kind for k, r in rows.items()} == {"1": "response", "2": "revisit", "": "revisit", "3": "response", "4": "response", "5": "response"}
    assert bytes(rows["1"].payload).decode() == html and rows["2"].payload_bytes == len(html.encode())
    assert rows["2"].refers_to == rows["1"].record_id and rows["2"].digest == rows["1"].digest


def test_damaged_archives_are_read_on():
    """The records and the damage are made up for the test."""
    records = [b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(p), p) for p in (b"one", b"two!", b"three")]
    broken = records[1].replace(b"Length: 4", b"Length: 9")
    found = list(archives.read_records(records[0] + broken + records[2]))
    assert [(h is not None, p) for _, _, h, p in found] == [(True, b"one"), (False, b""), (True, b"three")]
    assert found[1][:2] == (len(records[0]), len(broken))
    members = [gzip.compress(r) for r in records]
    half = members[1][: len(members[1]) // 2]
    found = list(archives.read_records(members[0] + half + members[2]))
    assert [(h is not None, p) for _, _, h, p in found] == [(True, b"one"), (False, b""), (True, b"three")]


def test_a_plain_archive_without_its_head_may_hold_compressed_payloads():
    """The records and the damage are made up for the test."""
    payloads = [b"x" * 100, b"one", gzip.compress(b"two"), b"three"]
    data = b"".join(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(p), p) for p in payloads)
    found = list(archives.read_records(data[80:]))
    assert [p for _, _, h, p in found if h] == payloads[1:]


def http_record(body: bytes, digest: str, headers: bytes = b"") -> bytes:
    """An archived HTTP response, made up for the test."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n" + body
    return b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (digest.encode(), len(block), block)


@pytest.mark.parametrize("kind", ["md5", "sha1", "sha256"])
@pytest.mark.parametrize("spelling", [bytes.hex, lambda d: base64.b32encode(d).decode().rstrip("=")])
def test_digests_of_http_payloads(kind, spelling):
    body = b"<p>some page</p>"
    digest = f"{kind}:{spelling(hashlib.new(kind, body).digest())}"
    intact, chunked = http_record(body, digest), http_record(b"6\r\n<p>som\r\na\r\ne page</p>\r\n0\r\n\r\n", digest, b"Transfer-Encoding: chunked\r\n")
    altered = intact.replace(b"some page", b"sOme page")  # made-up damage
    assert [h is not None for _, _, h, _ in archives.read_records(intact + altered + chunked)] == [True, False, True]


def test_unknown_digests_are_not_held_against_a_record():
    records = [http_record(b"page", digest) for digest in ("blake3:00ff", "sha1:not a digest", "sha1:", "")]
    assert [h is not None for _, _, h, _ in archives.read_records(b"".join(records))] == [True] * 4


def test_each_gzip_member_is_read_once():
    """However many members follow, the unpacker is given one piece of the archive at a time."""
    member = gzip.compress(http_record(random.Random(1).randbytes(9000), ""))
    seconds = []
    for count in (2000, 8000):
        begin = time.process_time()
        assert sum(h is not None for _, _, h, _ in archives.read_records(member * count)) == count
        seconds.append(time.process_time() - begin)
    assert seconds[1] < 8 * seconds[0]


def test_plans_do_not_grow_with_the_comparisons_made(spark):
    """Each scan in a plan costs memory of the driver, and large groups take many comparisons."""
    texts = spark.createDataFrame([(i, prose(1, 50)) for i in range(8)], "node long, text string")
    nodes = texts.select("node", F.lit(bytes(128)).alias("signature"))
    comparisons, scans = near_duplicates.Comparisons(nodes, texts, 5, 80, 0.16), []
    for i in range(1, 5):
        pairs = spark.createDataFrame([(0, i, 1.0)], "a long, b long, agreement double")
        links = comparisons.compare(pairs)
        plan = comparisons.toward_centres(pairs, links, every=True)
        scans.append(plan._jdf.queryExecution().optimizedPlan().toString().count("parquet"))
    assert scans[0] == scans[-1] > 0
    again = spark.createDataFrame([(i, 7, 1.0) for i in range(5)], "a long, b long, agreement double")
    assert {(r.a, r.b) for r in comparisons.toward_centres(again, links, every=True).collect()} == {(0, 7)}


def test_packing_loses_no_token(odd, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(odd).collect()
    documents: dict = {}
    for p in sorted(pieces, key=lambda p: p.start):
        documents.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
    for doc_id in (1, 2, 3, 4, 5, 6, 8):
        text = odd.where(F.col("doc_id") == doc_id).first().text or ""
        assert documents[doc_id] == tokenizer.encode(text, add_special_tokens=False).ids + [1]
    places = sorted((p.sequence_id * 2048 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert all(p.offset + p.length <= 2048 for p in pieces)
    assert packing.pack(empty).count() == 0


def test_special_tokens_keep_their_ids(spark):
    texts = ["one <|endoftext|>two", "<|startoftext|>", "plain words", "<|endoftext| >"]
    rows = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in packing.pack(table(spark, list(enumerate(texts)))).collect()}
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert rows == {i: tokenizer.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    assert len(rows[1]) == 2


def test_new_word_pieces_are_encoded_many_at_a_time():
    """Also those with letters that are composed, decomposed or lower-cased to several characters."""
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encode, calls = words.encode, []
    words.encode = lambda texts, **options: calls.extend(texts) or encode(texts, **options)
    texts = [" ".join(f"{prose(i, 1)}{odd}{i}" for odd in ("e\u0301", "\u0130", "\u0958", "\u1100\u1161", "'s", "...", "\U0001f600", "\u0301")) for i in range(500)]
    found = [ids.tolist() for ids in words.tokenize(pa.array(texts))]
    assert len(calls) < 100
    assert found == [encode([text], add_special_tokens=False)[0].ids for text in texts]


def test_later_tasks_know_the_word_pieces_of_earlier_ones():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    first = packing.word_tokenizer(path, "one job")
    assert packing.word_tokenizer(path, "one job") is first
    assert packing.word_tokenizer(path, "another job") is not first


def laid_out(totals: list[int], shares: list[float], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Queue and place of every piece, from blocks of a few documents that are laid out one by one."""
    plan, queues, pieces = packing.schedule(np.array(totals, float), np.array(shares), window), [], []
    for queue, total in enumerate(totals):
        sizes = np.diff(np.unique(np.append(np.random.default_rng(queue).integers(0, total, 40), [0, total])))
        for block in np.array_split(np.arange(len(sizes)), 5):
            document, start, length, place = packing.mixed_layout(plan, queue, int(sizes[: block[0]].sum()), sizes[block], 2048)
            assert np.bincount(document, weights=length).tolist() == sizes[block].tolist()
            queues += [queue] * len(place)
            pieces += zip(place.tolist(), length.tolist())
    order = sorted(range(len(pieces)), key=pieces.__getitem__)
    assert [pieces[i][0] for i in order] == np.cumsum([0] + [pieces[i][1] for i in order])[:-1].tolist()
    tokens = np.repeat([queues[i] for i in order], [pieces[i][1] for i in order])
    return tokens, np.arange(len(tokens)) // window


def test_every_window_has_the_shares_of_the_corpus():
    """Also where a source consists of a few long documents."""
    tokens, window = laid_out([300_000, 99_000, 1_000], [0.75, 0.2475, 0.0025], 20_000)
    for w in range(20):
        assert np.abs(np.bincount(tokens[window == w], minlength=3) - [15_000, 4_950, 50]).max() <= 2


def test_target_shares_hold_until_a_source_is_used_up():
    tokens, window = laid_out([300_000, 50_000, 50_000], [0.5, 0.25, 0.25], 20_000)
    shares = [np.bincount(tokens[window == w], minlength=3).tolist() for w in range(20)]
    assert np.abs(np.array(shares[:10]) - [10_000, 5_000, 5_000]).max() <= 2
    assert shares[10:] == [[20_000, 0, 0]] * 10


def test_given_targets(spark):
    docs = table(spark, [(i, prose(i, 200)) for i in range(60)])  # two thirds are of source "a"
    pieces = packing.pack(docs, window=1000, targets={"a": 0.5}).withColumn("place", F.expr("sequence_id * 2048 + offset"))
    early = pieces.where("place < 10000").groupBy((F.col("doc_id") % 3 != 0).alias("a")).agg(F.sum("length").alias("tokens"))
    tokens = {r.a: r.tokens for r in early.collect()}
    assert abs(tokens[True] - tokens[False]) < 2100
    assert pieces.select("doc_id").distinct().count() == 60


def test_toxicity_on_held_out_texts(spark, odd, empty):
    """The insults are made up for the test."""
    docs = table(spark, [(i, prose(i, 60) + (" zorgvile muckwit" if i % 4 == 0 else "")) for i in range(400)])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    classifier = toxicity.train_classifier(docs, labels)
    rows = toxicity.toxicity_scores(docs, classifier).where(toxicity.held_out()).collect()
    assert len(rows) > 40 and all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows)
    assert toxicity.toxicity_scores(odd, classifier).where("score between 0 and 1").count() == odd.count()
    assert toxicity.toxicity_scores(empty, toxicity.train_classifier(empty, labels)).count() == 0


def test_training_texts_are_searched_for_in_parallel(odd):
    """A shuffle above the join lets every partition of the documents have its own task."""
    labels = odd.select("doc_id", F.lit(1).alias("toxic"))
    plan = toxicity.training_rows(odd, labels)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan.split("Join")[0]


def test_fingerprints(odd, empty):
    rows = {r.doc_id: r for r in fingerprints.compared_with_edits(odd).collect()}
    assert rows[2].near_next > 0.7 and rows[6].near_next < 0.1 and rows[6].near_edited > 0.3
    assert rows[1].fingerprint == rows[None].fingerprint != rows[2].fingerprint
    assert rows[3].fingerprint == rows[4].fingerprint == ""
    assert fingerprints.compared_with_edits(empty).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd, empty):
    docs = table(spark, [(i, prose(i % 700, 20 + i % 50)) for i in range(1000)])
    rows = sharding.shard_documents(docs, shards=8).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert len(rows) == 1000 and max(sizes) < 1.1 * min(sizes)
    assert len({(r.text_crc32, r.shard) for r in rows}) == len({r.text_crc32 for r in rows})
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(odd, shards=4).count() == odd.count()
    assert sharding.shard_documents(empty, shards=4).count() == 0


def test_benchmark_overlap(spark, odd, empty):
    item = prose(40, 20)
    benchmark = spark.createDataFrame([(1, item), (2, "Two, words"), (3, None), (None, "w1")], "item_id long, text string")
    docs = table(spark, [(1, f"{prose(41, 50)} {item.upper()} {prose(42, 50)}"), (2, prose(43, 100)), (3, " ".join(item.split()[:12]))])
    rows = {r.doc_id: r.overlap for r in decontamination.benchmark_overlap(docs, benchmark).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1]["items"], rows[1].contaminated) == (120, 20, ["1"], True)
    assert [r.n_hit for r in (rows[2], rows[3])] == [0, 0]
    start = len(prose(41, 50)) + 1
    assert [(s.start, s.end) for s in rows[1].spans] == [(start, start + len(item))]
    assert {r.doc_id for r in decontamination.benchmark_overlap(odd, benchmark).where("overlap.contaminated").collect()} == {8}
    assert decontamination.benchmark_overlap(empty, benchmark).count() == 0


def test_personal_data(spark, odd, empty):
    """Names, numbers and keys are made up for the test."""
    text = "é a.b@c.example.org, 10.0.0.256 or 10.0.0.1; 4111 1111 1111 1111 and +1 (555) 010-9999."
    docs = table(spark, [(1, text), (2, "nothing here"), (3, None)])
    rows = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.personal] for r in personal_data.personal_data(docs).collect()}
    checked = [("email", "a.b@c.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert rows[1][:4] == checked and rows[2] == rows[3] == []
    clean = {r.doc_id: r for r in personal_data.redacted(docs).collect()}
    assert "[EMAIL], 10.0.0.256 or [IP]; [CARD] and [PHONE]." in clean[1].text and clean[1].n_chars == len(clean[1].text)
    assert clean[3].text is None and personal_data.redacted(odd).columns == odd.columns
    assert personal_data.personal_data(empty).count() == 0


def test_rare_keys_are_found_in_a_large_corpus(spark, monkeypatch):
    """Numbers and keys are made up for the test; a small sample stands for a large corpus."""
    monkeypatch.setattr(personal_data, "MAX_TRAINING_SPANS", 60)
    texts = [f"call +1 555 010-{i:04} or see item {i}0000{i:04} there" for i in range(1000)]
    texts += [f'token="{random.Random(i).getrandbits(128):032x}"' for i in range(3)]
    found = personal_data.personal_data(table(spark, list(enumerate(texts)))).where("doc_id >= 1000").collect()
    assert [[s.kind for s in r.personal if s.kind == "secret"] for r in found] == [["secret"]] * 3
