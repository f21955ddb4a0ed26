"""Filter audit, benchmark leaks and periodic runs against brute-force versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from tillroll.llm import decontamination, filter_audit, groups, periodic_runs

SCHEMA = "doc_id long, text string, source string, part int, row string, n_words string"


def make(rng, n, pool=2000):
    return " ".join(f"w{rng.randrange(pool)}é" for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts that fail every set of rules, copies, null and empty texts, a missing source."""
    rng = random.Random(1)
    texts = []
    for _ in range(6):
        for short in (0, 1):
            for dull in (0, 1):
                for loud in (0, 1):
                    text = make(rng, 20 if short else 90, 8 if dull else 5000)
                    text = text.upper() if loud else text
                    texts += [text, text + " a|b"]
    texts += [texts[0]] * 5 + [texts[3]] * 3 + [None, "", " ", "\n", "a", "A", "é" * 60]
    return [(i, t, (None, "", "web", "books")[i % 4], 1, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_failing_ids_match_brute_force(docs, rows):
    want = {rule: set() for rule in filter_audit.RULES}
    seen = set()
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        for rule, fails in zip(filter_audit.RULES, (
                len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                100 * len(re.findall("[A-Z]", text)) > 5 * len(text), re.search(r"[#$%&*|]", text), text in seen)):
            if fails:
                want[rule].add(key)
        seen.add(text)
    found = filter_audit.failing_ids(docs)
    assert {rule: {r[0] for r in ids.collect()} for rule, ids in found.items()} == want
    assert all(want.values())


def test_audit_matches_every_order_run_step_by_step(spark, docs, rows):
    rng = random.Random(2)
    fails = {name: {r[0] for r in rows if rng.random() < share} for name, share in
             (("x", .5), ("y", .3), ("z", .1), ("none", 0))}
    marks = {"good": set(range(0, len(rows), 2)), "toxic": {1, 2, 3, 10**6}}
    table = lambda ids: spark.createDataFrame([(i,) for i in ids] * 2, "some_id long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(
        docs, {k: table(v) for k, v in fails.items()}, {k: table(v) for k, v in marks.items()}).collect()}

    want, shapley = {}, Counter()
    for part in ("", "web", "books"):
        ids = {r[0] for r in rows if (r[2] or "") == part}
        for order in permutations(fails):
            alive = set(ids)
            for step, name in enumerate(order, 1):
                gone = alive & fails[name]
                only = (ids & fails[name]).difference(*[f for other, f in fails.items() if other != name])
                want[part, "".join(order), step] = (
                    len(alive - gone), len(gone), len((ids - alive) & fails[name]), len(only),
                    len(gone & marks["good"]), len(gone & marks["toxic"]), name)
                shapley[part, name] += len(gone)
                alive -= gone
    assert found == {key: (*row[:-1], shapley[key[0], row[-1]]) for key, row in want.items()}
    empty = docs.limit(0)
    assert filter_audit.audit(empty, filter_audit.failing_ids(empty), {}).count() == 0


def test_hot_groups_are_joined_like_the_others(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), "id")
    sizes = rows.groupBy("k").agg(F.count("id").alias("n"))
    joined = groups.join_groups(rows, sizes, ["k"])
    assert joined.groupBy("n").count().orderBy("n").collect() == [(1, 6000), (3000, 3000)]


def words_of(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def test_leaks_match_brute_force(spark):
    rng = random.Random(4)
    items = [(i, make(rng, rng.randrange(8, 60), 300)) for i in range(30)]
    items += [(30, "Short one, really"), (31, "zebra"), (32, ""), (33, None), (34, items[0][1]), (2, items[3][1]),
              (35, "a a a a a a a a a a a a")]
    texts = [make(rng, 150, 300) for _ in range(20)]
    for i in range(40):
        source = words_of(items[rng.randrange(37) - 1][1])
        a = rng.randrange(max(1, len(source) - 9))
        piece = source[a:a + rng.randrange(8, 30)]
        texts.append(" ".join([make(rng, rng.randrange(20), 300), ", ".join(piece).upper().replace("É", "é"), make(rng, 5, 300)]))
    texts += ["zebra", "ZEBRA-short: one?REALLY!", None, "", "...", "a " * 40, items[5][1], items[5][1]]
    docs = spark.createDataFrame([(i, t, "s", 1, "x", None) for i, t in enumerate(texts)] + [(0, texts[0], "s", 1, "x", None)],
                                 SCHEMA).repartition(4)
    table = spark.createDataFrame(items, "item_id long, text string")

    want = Counter()
    for i, text in [*enumerate(texts), (0, texts[0])]:
        words, hit, held = words_of(text), set(), set()
        for item, other in items:
            sought = words_of(other)
            size = min(10, len(sought))
            for a in range(len(sought) - size + 1) if size else ():
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == sought[a:a + size]:
                        hit.update(range(b, b + size))
                        held.add(item)
        ids = ",".join(sorted(map(str, held)))
        want[i, len(words), len(hit), len(held), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)] += 1
    assert Counter(map(tuple, decontamination.contamination_report(docs, table).collect())) == want
    assert sum(n for row, n in want.items() if row[-1]) > 30
    clean = decontamination.contamination_report(docs, table.limit(0)).collect()
    assert len(clean) == len(texts) + 1 and not any(r["contaminated"] for r in clean)
    assert decontamination.contamination_report(docs.limit(0), table).count() == 0


def slow_runs(words):
    """All runs by trying every period, and keeping the smallest of each stretch."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def cyclic_texts():
    rng = random.Random(6)
    texts = [[], [b"a"] * 23, [b"a"] * 24, [b"a"] * 500, [b"a", b"b"] * 200]
    for period in [*range(1, 40), 50, 64, 81, 100, 127, 150, 200]:
        for pool in (2, 3, 1000):
            cycle = [b"%d" % rng.randrange(pool) for _ in range(period)]
            length = 3 * period + rng.randrange(-1, 2 * period + 2)
            before, after = ([b"%d" % rng.randrange(pool) for _ in range(rng.randrange(60))] for _ in range(2))
            texts.append(before + (cycle * 9)[:max(length, 22)] + after)
    a, b = [b"a"], [b"a", b"b"]
    while len(b) < 900:
        a, b = b, b + a
    texts += [b, [b"ab"[i.bit_count() & 1:][:1] for i in range(1024)] * 3, texts[40] + texts[60] + texts[80]]
    return texts + [[b"%d" % rng.randrange(2) for _ in range(1500)]]


def test_runs_match_brute_force():
    texts = cyclic_texts()
    found = periodic_runs.find_runs(texts)
    for words, runs in zip(texts, found):
        if len(words) < 3000:
            assert runs == slow_runs(words), words[:50]
    assert (0, 3072, 1024) in found[-3]
    assert periodic_runs.find_runs([]) == [] and periodic_runs.find_runs([[]]) == [[]]


def test_run_report_keeps_one_period(spark):
    texts = [" ".join(w.decode() for w in words) for words in cyclic_texts()[:60]] + [None, "", "é\n" * 30]
    docs = spark.createDataFrame([(i, t, "s", 1, "x", None) for i, t in enumerate(texts)], SCHEMA)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = slow_runs(words)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        gone = {i for a, n, q in runs for i in range(a + q, a + n)}
        want.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                     sha("".join(f"{a},{n},{q}\n" for a, n, q in runs)),
                     sha(" ".join(w for k, w in enumerate(words) if k not in gone))))
    assert sorted(map(tuple, periodic_runs.run_report(docs).collect())) == want
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
