"""Corpus operators against brute-force versions on small rows.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import (bpe, mixing, neighbours, pages, recompression, repetition, sharding,
                          simhash, suffixes, toxicity)
from tillroll.llm.spans import row_key

SCHEMA = "doc_id long, text string, source string, n_words int, `_spans` string"


def words(rng, n, pool=400):
    return " ".join(f"w{rng.randrange(pool)}é" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, runs, and odd rows: null, empty, repeated."""
    rng = random.Random(5)
    shared, base = words(rng, 60), words(rng, 300)
    texts = [words(rng, 120) for _ in range(12)] + [base] * 4
    texts += [f"{words(rng, 30)}\n{shared} {words(rng, 40)}" for _ in range(6)]
    texts += [base.replace("w7é", "x", 1), base + " tail", "a " * 300, "ab" * 400, "é" * 300, shared]
    texts += ["", " \n\t ", None, "one two", "ONE  Two", "x" * 199, "x" * 200]
    out = [(i, t, f"s{i % 4}" if i % 7 else None, i, None) for i, t in enumerate(texts)]
    return out + [out[0], (None, words(rng, 80), None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def as_set(df):
    return Counter(map(tuple, df.collect()))


def test_repeated_strings_match_brute_force(docs, empty, rows):
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for key, t in texts:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(t)))
        want[(key, len(t), len(t) - len(kept), spans, hashlib.sha256(kept).hexdigest())] += 1
    assert as_set(suffixes.repeat_report(docs)) == want
    assert suffixes.repeat_report(empty).count() == 0
    cut = suffixes.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)


def test_the_first_copy_of_a_string_stays(docs, empty):
    rows = docs.select(row_key(docs), "doc_id", "text").collect()
    first = {}
    for key, _, text in sorted(rows, key=lambda r: r[0]):
        t = (text or "").encode()
        for i in range(len(t) - 199):
            first.setdefault(t[i:i + 200], (key, i))
    want, removed = Counter(), 0
    for key, doc_id, text in rows:
        t = (text or "").encode()
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if first[t[i:i + 200]] != (key, i):
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g).decode("utf-8", "ignore")
        want[(doc_id, None if text is None else kept)] += 1
        removed += sum(gone)
    assert removed
    assert as_set(suffixes.without_repeats(docs, keep_first=True).select("doc_id", "text")) == want
    assert suffixes.without_repeats(empty, keep_first=True).count() == 0


def test_first_windows_are_found_across_blocks_of_the_queue(tmp_path):
    rng = np.random.default_rng(2)
    n, length, reach = 300, 6, 3
    right = rng.integers(97, 99, (n, length)).astype(np.uint8)
    left = rng.integers(97, 99, (n, reach)).astype(np.uint8)
    places = rng.permutation(n)
    marks = np.zeros((n, reach + 1), bool)
    suffixes.repeated_windows(right, np.full(n, length), left, np.full(n, reach), marks,
                              str(tmp_path), limit=7, places=places)
    for distance in range(reach + 1):
        windows = [bytes(left[i, :distance][::-1]) + bytes(right[i, :length - distance]) for i in range(n)]
        first = {}
        for i in np.argsort(places):
            first.setdefault(windows[i], i)
        assert marks[:, distance].tolist() == [first[w] != i for i, w in enumerate(windows)]


def test_tuples_leave_in_order_from_disk(tmp_path):
    rng = np.random.default_rng(1)
    byte = rng.integers(0, 9, 1000).astype(np.int16)
    queue = suffixes.TupleQueue(str(tmp_path), limit=64)
    for at in range(0, 1000, 50):
        queue.push(byte[at:at + 50], np.arange(at, at + 50), np.zeros(50, np.int64))
    got = np.concatenate([rank for _, rank, _ in queue.drain()])
    assert got.tolist() == np.argsort(byte, kind="stable").tolist()
    assert not os.listdir(tmp_path)


def test_repeated_passages_match_brute_force(docs, empty, rows):
    order = sorted({(r[0] is not None, r[0] or 0, r[1] or "") for r in rows})
    first = {}
    for row in order:
        t = row[2].split()
        for i in range(len(t) - 19):
            first.setdefault(tuple(t[i:i + 20]), (row, i))
    want = Counter()
    for r in rows:
        t, row = (r[1] or "").split(), (r[0] is not None, r[0] or 0, r[1] or "")
        gone = [False] * len(t)
        for i in range(len(t) - 19):
            if first[tuple(t[i:i + 20])] != (row, i):
                gone[i:i + 20] = [True] * 20
        kept = " ".join(w for w, g in zip(t, gone) if not g).encode()
        want[(r[0], len(t), sum(gone), hashlib.sha256(kept).hexdigest())] += 1
    assert as_set(recompression.passage_report(docs)) == want
    assert recompression.passage_report(empty).count() == 0


def test_fingerprints_and_groups_match_brute_force(docs, empty, rows):
    def slow(text):
        t = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").split()
        shingles = [" ".join(t[i:i + 3]) for i in range(max(1, len(t) - 2))] if t else []
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum((2 * sum(x >> b & 1 for x in h) > len(h)) << b for b in range(64))

    prints = [(r[0], slow(r[1])) for r in rows]
    group = list(range(len(prints)))
    for _ in prints:
        for i, (_, a) in enumerate(prints):
            for j, (_, b) in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    low = {}
    for g, (key, _) in zip(group, prints):
        if key is not None:
            low[g] = min(low.get(g, key), key)
    want = Counter((k, f"{p:016x}", low.get(g)) for g, (k, p) in zip(group, prints))
    assert as_set(simhash.near_duplicate_groups(docs)) == want
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert simhash.one_per_group(docs).count() == len(set(group))


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values) for _ in range(6)}
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    got = {frozenset(map(int, r)) for r in
           simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long")).collect()}
    want = {frozenset((a, b)) for a in signed for b in signed
            if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2}
    assert got == want


def test_repetition_measures_match_brute_force(docs, rows):
    for r, got in zip(sorted(rows, key=repr), sorted(
            docs.select("doc_id", "text", "source", "n_words", "_spans").collect(), key=lambda x: repr(tuple(x)))):
        assert tuple(got) == r
    found = {r.doc_id: r for r in repetition.repetition_report(docs).collect() if r.doc_id is not None}
    for key, text, *_ in rows:
        if key is None:
            continue
        t = (text or "").split()
        grams = Counter(tuple(t[i:i + 3]) for i in range(len(t) - 2))
        inside = {i + j for i in range(len(t) - 2) if grams[tuple(t[i:i + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        got = found[key]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines) == (
            len(t), sum(map(len, t)), len(inside), len(lines) - len(set(lines)))
        assert got.base_failed == (len(t) < 50 or 100 * len(inside) > 50 * len(t))
        assert not (got.base_failed and got.kept)
    assert repetition.clean_documents(docs).columns == docs.columns


def test_doubled_passages_and_lines_are_rejected_by_coverage_alone(spark):
    word = [f"word{i}" for i in range(1000)]
    passage, rest = " ".join(word[:45]), " ".join(word[100:210])
    short_lines = "\n".join(f"{'z' * 20} {'y' * 20}\n{a} {b}" for a, b in zip(word[:60:2], word[1:60:2]))
    table = spark.createDataFrame([
        (1, f"{passage}\n{rest}\n{passage}"), (2, short_lines), (3, " ".join(word)),
        (4, f"{' '.join(word[:10])}\n{rest}\n{' '.join(word[:10])}")], "doc_id long, text string")
    found = {r.doc_id: (r.base_failed, r.kept) for r in repetition.repetition_report(table).collect()}
    assert found == {1: (False, False), 2: (False, False), 3: (False, True), 4: (False, True)}
    assert {r.doc_id for r in repetition.clean_documents(table).collect()} == {3, 4}


def test_tokens_decode_to_the_text(docs, rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = {r.doc_id: r for r in bpe.token_digests(docs, ranks).collect() if r.doc_id is not None}
    for key, text, *_ in rows:
        if key is not None:
            assert found[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    codec = bpe.Codec(bpe.read_ranks(ranks))
    long = "It's  a\n\n text  with 123 odd   gaps \t\n" * 9000
    whole = codec._own.encode_ordinary(long)
    assert len(list(bpe.pieces(long))) > 1 and codec.encode(long).tolist() == whole
    assert bpe.tokenized(docs, ranks).count() == len(rows)
    for gap in (" " * 5000, "\n" * 1000, " \t\u3000" * 900, "\x1f" * 2000):
        for text in (gap, f"a{gap}", f"{gap}b", f"a {gap}b{gap}, 'll{gap}1", f"{gap}-{gap}"):
            assert codec.encode(text).tolist() == codec._own.encode_ordinary(text)
    for text in (" " * 5_000_000, "x" + "\n" * 5_000_000 + "y", "é" * 5_000_000):
        assert codec.decode(codec.encode(text)).decode() == text


def test_shards_are_gapless_and_grow_in_place(docs, spark, rows):
    ids = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    found = sharding.shard_documents(ids, sharding.cluster(8), sharding.cluster(8, added=1)).collect()
    sizes = Counter(r["shard"] for r in found)
    assert len(sizes) == 8 and max(sizes.values()) < 1.15 * min(sizes.values())
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())
    moved = [r for r in found if r["shard"] != r["grown_shard"]]
    assert {r["grown_shard"] for r in moved} == {8} and abs(len(moved) / 20_000 - 1 / 9) < 0.02
    odd = sharding.shard_documents(docs, sharding.cluster(8))
    assert odd.count() == len(rows) and odd.where("size < 1 OR text_crc32 IS NULL").count() == 0


def test_mix_comes_near_its_targets(spark, docs, empty, rows):
    rng = random.Random(8)
    table = spark.createDataFrame([(i, words(rng, rng.randrange(5, 300)), "abcdef"[min(5, rng.randrange(12))])
                                   for i in range(1500)], "doc_id long, text string, source string")
    found = mixing.mix_sources(table).collect()
    total = sum(r["size"] for r in found)
    taken, target = Counter(), {}
    for r in found:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert abs(sum(target.values()) - 1.5 * total) < 1e-3 * total
    for source, want in target.items():
        assert want <= 2 * source + 1e-6 and abs(taken[source] - want) < 0.02 * want
    assert mixing.mix_sources(docs).count() == len(rows)
    assert mixing.mix_sources(empty).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_differing_priors_need_the_dual_search(spark):
    mass = spark.createDataFrame([("a", -1.0, 900), ("a", 0.0, 50), ("a", 1.0, 300), ("b", 0.5, 100)],
                                 "source string, tilt double, words long")
    targets = spark.createDataFrame([("a", 1250, 700.0), ("b", 100, 200.0)],
                                    "source string, source_size long, target double")
    found = {r["source"]: r["multiplier"] for r in mixing.balance(mass, targets).collect()}
    words = lambda m: sum(n * 2 / (1 + np.exp(-(tilt + m))) for tilt, n in ((-1, 900), (0, 50), (1, 300)))
    asked = 700 / 2500
    assert abs(words(found["a"]) - 700) < 1e-5 and found["b"] == float("inf")
    assert abs(words(np.log(asked / (1 - asked))) - 700) > 50  # the start of the search is not the answer


def test_an_id_with_very_many_rows_stays_within_the_sample(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr("1L AS doc_id", "concat('text ', id % 5000) AS text")
    sizes = []
    monkeypatch.setattr(toxicity, "SAMPLE_DOCS", 300)
    monkeypatch.setattr(toxicity, "sample_bags", lambda texts: sizes.append(len(texts)) or toxicity.bags(texts))
    monkeypatch.setattr(toxicity, "fit", lambda bag, labels: None)
    toxicity.train(docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"), F.lit(True))
    assert sizes == [300]


@pytest.mark.parametrize("shard_vectors", [(400, 400), (10, 1000)])
def test_neighbours_reach_the_recall(spark, shard_vectors):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[200:700] = vectors[200]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd,
                                  "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table["vec_id"] % 50 == 0, shard_vectors=shard_vectors).collect()
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    hits = 0
    for q in range(0, 1500, 50):
        score = units @ units[q]
        score = np.round(score, 12)
        score[q] = -2
        best = np.lexsort((np.arange(1500), -score))[:5]
        got = [r for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == q]
        assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]
        hits += len({r["vec_id"] for r in got} & set(best.tolist()))
    assert hits >= 0.9 * 150 and len(found) == 150
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_toxic_sentence_is_found(spark):
    rng = random.Random(2)
    texts = [". ".join(words(rng, 8, 60) for _ in range(5)) for _ in range(400)]
    texts = [t.replace(". ", ". you scoundrel ", 1) if i % 4 == 0 else t for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(7, None)],
                                   "doc_id long, toxic int")
    found = toxicity.toxicity(docs, toxicity.train(docs, labels, F.col("id") < 300)).collect()
    held_out = [r for r in found if 300 <= r["doc_id"] < 400]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held_out) >= 95
    assert all("scoundrel" in " ".join(r["offending"]) for r in held_out if r["predicted"] and r["doc_id"] % 4 == 0)
    assert {r["score"] for r in found if r["doc_id"] >= 900} == {0.0}


def test_a_huge_labelled_text_leaves_the_sample_whole(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, words(rng, 20, 40) + (" scoundrel" if i % 4 == 0 else ""))
                                  for i in range(200)], "doc_id long, text string")
    first = spark.range(200, 20_000).orderBy(F.xxhash64("id")).first()["id"]
    assert spark.range(200).where(F.xxhash64("id") < F.xxhash64(F.lit(first).cast("long"))).count() == 0
    huge = spark.range(first, first + 1).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("plain words. "), 2_000_000).alias("text"))
    labels = docs.union(huge).select("doc_id", (F.col("text").contains("scoundrel")).cast("int").alias("toxic"))
    weights = toxicity.train(docs.union(huge), labels, F.lit(True))
    assert weights.any() and (weights == toxicity.train(docs, labels, F.lit(True))).all()


def test_page_text_is_the_article_only(spark):
    page = """<html><head><title>x</title><script>var a="<p>no</p>";</script></head><body>
      <header class=top><h1>Site</h1></header><nav><ul><li><a href=1>One</a></ul></nav>
      <div class="cookie-notice">We use cookies, yes</div><aside><p>Side, text</p></aside>
      <div class="post has-sidebar"><h2>Title &amp; more</h2><p>First,   <b>bold</b> part<p>Second&nbsp;<a href=2>link</a> part
      <form>Mail <input></form><ul><li>one<li>two</ul></div>
      <div id=comments><p>Nice, very nice, indeed</p></div><div class=ad>Buy</div><footer>end</footer></body></html>"""
    camel = """<div class="mainContent"><p>Short, plain</p></div><div class="relatedPosts"><p>More, longer, more</p></div>
      <div class="commentSection"><p>Nice, very nice, indeed, thanks</p></div>"""
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<p>only"),
                                   (5, "x", camel)], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in pages.extract_text(table).collect()}
    want = "Title & more\nFirst, bold part\nSecond link part\none\ntwo"
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("only", 4), 5: ("Short, plain", 12)}


def test_drawings_and_headers_leave_the_article_whole():
    body = "<p>A first paragraph, plain and long enough.</p><p>A second one, after it.</p>"
    want = "A first paragraph, plain and long enough.\nA second one, after it."
    for drawing in ("<svg/>", '<svg class="i" viewBox="0 0 1 1" />', "<svg><text>no</text></svg>", "<svg>"):
        for page in (f"{drawing}<article>{body}</article>", f"<article>{drawing}{body}</article><svg><path/></svg>"):
            assert pages.main_text(page) == want, page
    for head in ('<header class="entry-header">', "<header>", '<div class="post-header">'):
        close = "</header>" if "<header" in head else "</div>"
        page = f"<header><h1>Site</h1></header><article>{head}<h1>Title</h1>{close}{body}</article>"
        assert pages.main_text(page) == f"Title\n{want}", page


def test_deeply_nested_elements_take_linear_time():
    for tag in ("div", "b", "ul><li", "section"):
        page = f"<{tag}>word, word " * 20_000 + "</p></section></b>" * 5_000
        start = time.process_time()
        assert "word, word" in pages.main_text(page)
        assert time.process_time() - start < 4, tag


def test_furniture_marks_on_wrappers_keep_the_article():
    body = "<p>A first paragraph, plain and long enough.</p><p>A second one, after it.</p>"
    want = "A first paragraph, plain and long enough.\nA second one, after it."
    side = "<div class=sidebar><p>Side, text</p></div><div id=comments><p>Nice, very nice, indeed</p></div>"
    for start, end in (("<form>", "</form>"), ('<div class="page-with-sidebar">', "</div>"),
                       ('<div class="elementor-widget">', "</div>"), ('<div class="banner-layout">', "</div>")):
        for inner in (f"<article>{body}</article>", f"<main>{body}</main>", f"<div>{body}</div>"):
            assert pages.main_text(f"<body>{start}{inner}{end}{side}</body>") == want, (start, inner)
            assert pages.main_text(f"<body>{start}{inner}{side}{end}</body>") == want, (start, inner)
    thread = "".join(f"<article class=comment-body><p>Comment {i}, long, longer</p></article>" for i in range(50))
    assert pages.main_text(f"<div>{body}</div><div id=comments>{thread}</div>") == want
    assert pages.main_text(f"<div hidden>{body}</div>") == pages.main_text("<footer>end</footer>") == ""


def test_paragraphs_beside_the_best_container_are_kept():
    lead = "A long lead that tells what the whole page is about before its parts follow one by one"
    parts = [f"Part {i}, with commas, clauses, and enough words to outscore what stands around it." for i in range(6)]
    page = f"""<body><div><a href=1>Home</a> <a href=2>News</a></div><div><h1>Title</h1><p>{lead}</p>
      <ul><li>first point<li>second point.</ul><div class=text>{"".join(f"<p>{x}</p>" for x in parts)}</div>
      <div>That is all.</div><h3>See also</h3><p><a href=3>Another page.</a></p></div></body>"""
    assert pages.main_text(page).split("\n") == [
        "Title", lead, "first point", "second point.", *parts, "That is all."]


def test_lists_of_links_inside_the_article_are_kept():
    links = "".join(f"<li><a href={i}>Source {i}</a>" for i in range(4))
    want = ["Title", "A paragraph, plain and long enough.", *(f"Source {i}" for i in range(4))]
    body = f"<h1>Title</h1><p>{want[1]}</p><ul>{links}</ul>"
    menu = "<ul><li><a href=5>Home</a><li><a href=6>News</a><li><a href=7>Shop</a></ul>"
    for page in (f"{menu}<article>{body}</article>{menu}", f"<body>{menu}{body}</body>",
                 f"<article>{body}<nav>{menu}</nav></article>"):
        assert pages.main_text(page).split("\n") == want, page
