"""The stages of the corpus pipeline on small documents that the tests make up."""

from __future__ import annotations

import random

import corpus_pipeline
from tillroll.llm.stored import stored

SCHEMA = "doc_id long, text string, source string, n_chars int"
FILTERS = corpus_pipeline.STAGES[:3]


def words(rng, n):
    return " ".join(f"w{rng.randrange(100_000)}" for _ in range(n))


def through_filters(spark, rows):
    docs = spark.createDataFrame([(i, t, "web", len(t or "")) for i, t in rows], SCHEMA)
    columns = docs.columns
    for _, stage in FILTERS:
        docs = stored(stage(spark, docs, ""))
        assert docs.columns == columns
    return {r.doc_id: r for r in docs.collect()}


def test_a_shared_passage_is_left_exactly_once(spark):
    rng = random.Random(3)
    passage = words(rng, 60)
    own = [(words(rng, 80), words(rng, 80)) for _ in range(6)]
    rows = [(i, f"{a}\n{passage}\n{b}") for i, (a, b) in enumerate(own)]
    rows += [(10, words(rng, 90)), (11, rows[2][1]), (12, "too short"), (13, None), (14, "")]
    left = through_filters(spark, rows)
    assert sorted(left) == [0, 1, 2, 3, 4, 5, 10]
    assert sum(passage in r.text for r in left.values()) == 1
    # Neighbouring characters that happen to be equal, too, belong to the repeated string.
    assert all(a[:-9] in left[i].text and b[9:] in left[i].text for i, (a, b) in enumerate(own))
    assert left[10].text == rows[6][1]
    assert all(r.n_chars == len(r.text) for r in left.values())


def test_no_documents_pass_as_none(spark):
    assert through_filters(spark, []) == {}
