"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up texts."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cardsentry.llm import (
    byte_repeats, contamination, fingerprints, languages, lines, near_duplicates, packing, passages, sharding, tokens,
    warc,
)
from cardsentry.llm.components import components

SCHEMA = "doc_id long, text string, lang string, tag string, doc string, size string, band string"


def _sentence(rng, n, syllables="ka lo mi ren tu sha vor el"):
    return " ".join("".join(rng.choices(syllables.split(), k=rng.randint(2, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict:
    """Made-up documents: copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(5)
    base = [_sentence(rng, rng.randint(5, 120)).replace(" ", "\n", 3) for _ in range(40)]
    shared = _sentence(rng, 45)
    rows = {i: t for i, t in enumerate(base)}
    rows |= {50: base[3], 51: base[3], 52: base[4] + " extra words", 53: f"{base[5]} {shared} {base[6]}", 54: f"{shared} {base[7]}"}
    rows |= {60: None, 61: "", 62: " \n\t ", 63: "é" * 300, 64: "ab " * 200, 65: "ñ ü 12", 66: "1234 !!", 67: base[8] * 30}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", "a", "b", "c", None) for i, t in texts.items()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_equal_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for s in range(len(words) - 19):
            key = tuple(words[s : s + 20])
            gone |= set(range(s, s + 20)) if key in seen else set()
            seen.add(key)
        want[i] = (" ".join(w for k, w in enumerate(words) if k not in gone), len(words), len(gone))
    got = {r[0]: tuple(r[1:]) for r in passages.without_repeated_passages(docs).collect()}
    assert got == want and any(n for _, _, n in want.values())


def test_repeated_bytes_equal_brute_force(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    count = Counter(b[p : p + 200] for b in data.values() for p in range(len(b) - 199))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, dtype=bool)
        for p in range(len(b) - 199):
            if count[b[p : p + 200]] > 1:
                gone[p : p + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        want[i] = (kept, len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()))
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in byte_repeats.without_repeated_bytes(docs).collect()}
    assert got == want and any(n for _, _, n, _ in want.values())


def test_repeated_lines_go_after_their_first_place(spark):
    rows = [(1, "a\nb\nc\nd", 1), (2, "x\na\n\nb\nc\ny", 2), (3, None, 3), (4, "a\nb", 4), (2, "x\na\n\nb\nc\ny", 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lines_removed long")
    got = sorted(map(tuple, lines.without_repeated_lines(df).collect()), key=str)
    assert got == sorted([(1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (2, "x\n\ny", 3), (3, None, 0), (4, "a\nb", 0)], key=str)


def test_repeated_lines_are_found_whatever_their_white_space(spark):
    rows = [(1, "a\nb\nc"), (2, "a\r\nb\t\r\n \r\n\tc\r\nd")]
    got = lines.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["lines_removed"] for r in got} == {1: 0, 2: 3}


def test_near_duplicate_groups_equal_brute_force(docs, texts):
    bags = {}
    for i, text in texts.items():
        words = (text or "").split()
        bags[i] = Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else None
    group = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and bags[a] and bags[b]:
                common = sum((bags[a] & bags[b]).values())
                if common / (bags[a].total() + bags[b].total() - common) >= 0.8:
                    old, new = group[b], group[a]
                    group = {k: new if g == old else g for k, g in group.items()}
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.duplicate_groups(docs).collect()}
    assert got == group
    kept = sorted(r["doc_id"] for r in near_duplicates.one_of_each_group(docs).collect())
    assert kept == sorted(set(group.values()))


def test_every_two_texts_of_a_band_are_joined_or_compared(spark):
    rng = random.Random(12)
    original = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(60):  # a family whose members are alike in pairs only
        words = list(original)
        for place in rng.sample(range(2, 148), 5):
            words[place] = f"x{rng.randrange(10**9)}"
        texts += [words, words[: rng.randint(140, 150)]]
    texts += [[f"{k}x{i % 7}" for i in range(100)] for k in range(3)] + [["0x0"] * 100, ["0x0"] * 90, ["0x0"] * 60]
    bags = [Counter(tuple(t[k : k + 5]) for k in range(len(t) - 4)) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            common = (bags[a] & bags[b]).total()
            if common >= 0.8 * (bags[a].total() + bags[b].total() - common):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    members = [(1, i, i + 1, bags[i].total()) for i in range(len(texts))]
    links = near_duplicates._links(
        spark.createDataFrame(members, "band long, id long, place int, total long"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id long, text string"),
    )
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == group and len(set(group)) > 50


def test_components_join_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(40, 30), (30, 35)], "a long, b long")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(21)} | {30: 30, 35: 30, 40: 30}


def test_benchmark_passages_are_found(spark):
    rng = random.Random(3)
    items = [(i, _sentence(rng, rng.randint(15, 60))) for i in range(12)] + [(90, None), (91, "")]
    rows = [(i, _sentence(rng, 150)) for i in range(100)]
    for i in range(12):
        rows[i] = (i, f"{_sentence(rng, 60)} {items[i][1].upper().replace(' ', ', ')} {_sentence(rng, 70)}")
    rows += [(200, None), (201, "")]
    found = contamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(12)}


def test_contaminated_documents_leave_the_corpus_with_or_without_an_id(spark, tmp_path):
    rng = random.Random(7)
    item = _sentence(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [_sentence(rng, 90) for _ in range(4)]
    rows = [(None, f"{clean[0]} {item}"), (None, clean[1]), (5, f"{item} {clean[2]}"), (6, clean[3]), (7, None), (8, "")]
    left = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


@pytest.mark.parametrize("kept", [0.55, 0.8])
def test_paraphrased_benchmark_passages_are_found_with_their_answer(spark, kept):
    rng = random.Random(4)
    items, rows = [], []
    for i in range(100):
        words = _sentence(rng, rng.randint(18, 40)).split()
        items.append((i, " ".join(words), answer := _sentence(rng, 2)))
        same = set(rng.sample(range(len(words)), -int(-kept * len(words) // 1)))
        changed = " ".join(w if k in same else _sentence(rng, 1) for k, w in enumerate(words))
        rows.append((i, f"{_sentence(rng, 60)} {changed} {answer} {_sentence(rng, 70)}"))
    found = contamination.contaminated(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string, answer string")
    ).collect()
    assert len({r["doc_id"] for r in found if r["doc_id"] == r["item_id"]}) >= 95


def test_shards_are_even_and_slots_gapless(docs, texts, empty):
    rows = sharding.balanced_shards(docs, shards=4).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    longest = max(r["size"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 2 * longest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.balanced_shards(empty, shards=4).count() == 0


def test_packing_places_every_token_once(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    found, ends = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(bytes(r["ids"]), "<u4").tolist())
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in texts.items()}
    assert max(ends.values()) <= 64 and sum(ends.values()) > 0.9 * 64 * len(ends)
    assert packing.pack_documents(empty, path).count() == 0


def test_words_get_the_ids_of_the_whole_text(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    tokenizer, rng = Tokenizer.from_str(definition), random.Random(3)
    monkeypatch.setattr(tokens, "CACHED_WORDS", 300)  # so that words are forgotten and learned again
    encode = tokens.WordTokenizer(definition)
    odd = "abcXYZéÉİıßΣσςǅ\u030c\u0307\u0301한中１9½'’.,;#<|>-_ \n\u00a0🙂"
    known = ["TARİHİ, TARİHİ.", "it's IT'S o'clock's.", "a<|endoftext|>b", "J\u030c, e\u0301.", "x...!? (y) [Z]", None, ""]
    for _ in range(20):
        texts = known + ["".join(rng.choices(odd, k=rng.randint(1, 60))) for _ in range(100)]
        for text, ids in zip(texts, encode(texts)):
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


@pytest.mark.parametrize("length", [100, 300, 1000])
def test_packing_pads_little_when_a_third_has_one_length(length):
    rng = random.Random(length)
    histogram = Counter(min(2048, int(rng.lognormvariate(5.5, 1)) + 1) for _ in range(20_000))
    histogram[length] += 10_000
    patterns = packing.pack_patterns(histogram, 2048)
    placed = Counter()
    for packs, lengths in patterns:
        assert sum(lengths) <= 2048
        placed.update({n: packs * k for n, k in Counter(lengths).items()})
    assert placed == histogram
    assert sum(n * k for n, k in histogram.items()) > 0.98 * 2048 * sum(packs for packs, _ in patterns)


def test_languages_are_told_apart_on_held_out_texts(spark, empty):
    rng = random.Random(9)
    kinds = {"aa": "ka lo mi ren tu sha vor el", "bb": "que ción ado ñe los rr mente", "cc": "sch ung keit der ei pf ü"}
    rows = [(i, _sentence(rng, 40, kinds[k]), k) for i, k in enumerate(sorted(kinds) * 40)]
    train, rest = (spark.createDataFrame(r, "doc_id long, text string, lang string") for r in (rows[:90], rows[90:]))
    model = languages.train(train)
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in languages.predict(rest, model).collect())
    odd = spark.createDataFrame([(1, None, "aa"), (2, "", None), (3, "12 !", "bb")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in languages.predict(odd, model).collect()} == {"und"}
    assert languages.train(empty) is None and languages.predict(odd, None).count() == 3


def test_fingerprints_compare_each_text_with_its_edit_and_the_next(docs, texts, empty):
    rows = {r["doc_id"]: r for r in fingerprints.compared_fingerprints(docs, parts=3).collect()}
    order = sorted(texts)
    assert set(rows) == set(order)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, other = texts[i] or "", texts[following] or ""
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + other[:quarter]
        assert rows[i]["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest() and rows[i]["n_chars"] == len(text)
    assert rows[50]["fingerprint"] == rows[51]["fingerprint"] == rows[3]["fingerprint"] and rows[50]["near_next"] == 1
    apart = [r for i, r in rows.items() if i < 39 and r["n_chars"] > 200]
    assert all(r["near_edited"] > r["near_next"] + 0.2 for r in apart)
    assert fingerprints.compared_fingerprints(empty, parts=3).count() == 0


@pytest.mark.parametrize("sizes", [(505, 520), (600, 480), (1000, 1040)])
def test_near_copies_across_a_length_limit_are_alike(spark, sizes):
    text = _sentence(random.Random(6), 300)
    pair = spark.createDataFrame([(i, text[:n]) for i, n in enumerate(sizes)], "doc_id long, text string")
    first = fingerprints.compared_fingerprints(pair, parts=1).where("doc_id = 0").first()
    assert first["near_next"] > 0.5


def test_warc_records_refer_to_their_source(spark):
    page = "<html><head><title>T &amp; U</title><script>x<y</script></head><body><p>One<br>two <a href='/z'>z</a></p></body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nServer: s\r\n\r\n" + page.encode()  # a made-up response
    rows = [("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", block, "sha1:B", "sha1:P"), (None, None, None, None, None, None)]
    schema = "record_id string, target_uri string, warc_date string, block binary, block_digest string, payload_digest string"
    got = warc.derivative_records(spark.createDataFrame(rows, schema)).collect()
    text = next(r for r in got if r["warc_type"] == "conversion" and r["refers_to"])
    about = next(r for r in got if r["warc_type"] == "metadata" and r["refers_to"])
    assert len(got) == 4 and text["text"] == "T & U\nOne\ntwo z"
    assert text["refers_to"] == about["refers_to"] == "<urn:uuid:1>" and text["source_payload_digest"] == "sha1:P"
    head, _, body = bytes(about["record"]).partition(b"\r\n\r\n")
    length = int(re.search(rb"Content-Length: (\d+)", head)[1])
    assert b"http-header-server: s" in body[:length] and b"outlink: /z" in body[:length] and body[length:] == b"\r\n\r\n"
    assert warc.digest(body[:length]).encode() in head


def test_archived_bodies_are_decoded():
    page = "<p>Grüße</p>".encode() * 50
    packed = gzip.compress(page)
    bare = zlib.compress(page)[2:-4]
    chunked = b"".join(b"%x;note=1\r\n%b\r\n" % (len(packed[i : i + 20]), packed[i : i + 20]) for i in range(0, len(packed), 20))
    for body, headers in [
        (packed, {"Content-Encoding": "gzip"}), (packed, {"content-encoding": "X-GZIP"}), (bare, {"Content-Encoding": "deflate"}),
        (zlib.compress(page), {"Content-Encoding": "deflate"}), (page, {"Content-Encoding": "gzip", "Transfer-Encoding": "chunked"}),
        (chunked + b"0\r\n\r\n", {"Content-Encoding": "gzip", "Transfer-Encoding": "chunked"}), (page, {"Content-Encoding": "br"}), (page, {}),
    ]:
        assert warc.payload(list(headers.items()), body) == page
    assert warc.payload([("Content-Encoding", "br")], b"\xff\x00\x81") == b"" == warc.payload([("Content-Encoding", "gzip")], b"")


def test_pages_with_open_tags_take_one_pass():
    # Made-up broken pages of a megabyte; a search from each tag to the end would take hours.
    for piece in ("<!--", "<script>", "<a ", "<a href='", "<p", "<style></b>"):
        started = time.process_time()
        warc.page_text(piece * (1_000_000 // len(piece)))
        warc.page_links(piece * (1_000_000 // len(piece)))
        assert time.process_time() - started < 20
    assert warc.page_text("a<!-- <script> -->b<SCRIPT>c<!--</script >d<style>e") == "abde"
    assert warc.page_links("<a href='/x&amp;y'>1</a><A class=c HREF=/z>2</a><a name=n>") == ["/x&y", "/z"]


def test_quality_report_counts_what_stages_remove(spark, tmp_path, monkeypatch):
    rows = spark.createDataFrame([(i, f"text {i}", "en" if i % 2 else None, "a" if i < 6 else "b") for i in range(10)],
                                 "doc_id long, text string, lang string, source string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("first", lambda spark, docs, folder: docs.where("doc_id < 8").withColumn("lang", F.lit("xx"))),
        ("second", lambda spark, docs, folder: docs.where("doc_id <> 1 AND source = 'a'")), ("packing", None)])
    got = {(r.source, r.lang, r.stage): (r.documents, r.removed, r.removed_pct) for r in corpus_pipeline.quality_report(spark, str(tmp_path)).collect()}
    assert got == {("a", "en", "first"): (3, 0, 0.0), ("a", "en", "second"): (3, 1, 100 / 3), ("a", None, "first"): (3, 0, 0.0),
                   ("a", None, "second"): (3, 0, 0.0), ("b", "en", "first"): (2, 1, 50.0), ("b", "en", "second"): (1, 1, 100.0),
                   ("b", None, "first"): (2, 1, 50.0), ("b", None, "second"): (1, 1, 100.0)}


@pytest.mark.parametrize("operator", [
    passages.without_repeated_passages, byte_repeats.without_repeated_bytes, lines.without_repeated_lines,
    near_duplicates.duplicate_groups, near_duplicates.one_of_each_group,
    lambda docs: contamination.contaminated(docs, docs.select("text", docs.doc_id.alias("item_id"))),
])
def test_empty_tables_stay_empty(empty, operator):
    assert operator(empty).count() == 0


def test_rows_without_an_id_keep_their_results(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = spark.createDataFrame([(None, text), (None, text), (7, text), (8, None)], "doc_id long, text string")
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in passages.without_repeated_passages(rows).collect())
    assert removed == [(0, 0), (0, 0), (7, 60), (8, 0)]
    assert byte_repeats.without_repeated_bytes(rows).where("doc_id is null").count() == 2
    groups = near_duplicates.duplicate_groups(rows).collect()
    assert len(groups) == 4 and {r["group_id"] for r in groups if r["doc_id"] != 8} == {None}
