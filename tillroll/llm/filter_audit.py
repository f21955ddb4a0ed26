"""How the filters of a corpus interact, in every order they could run in.

Each filter is known by the ids of the documents that fail it, one stored table
per filter.  A left-semi join with such a table gives what the filter removes,
a left-anti join what survives it.  One filter after the other splits the
documents this way, so every piece holds the documents that fail the same
filters.  A prefix of an order keeps the pieces that none of its filters
touches, whatever the sequence within the prefix; therefore all orders share
the two joins of each filter, and only counts are added up per order.

Documents are counted by part (their source, say) and by marks, such as a good
or a toxic label.  What a mark loses at a step is what that step removes of it.
"""

from __future__ import annotations

import re
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import join_groups
from .stored import stored
from .texts import text_slices

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOL = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(65, 91))
CONTINUATION = bytes(range(0x80, 0xC0))
RULES = ["short", "repetitive", "capitals", "symbols", "copy"]


def failed_rules(text: bytes) -> list[str]:
    """The rules that a text fails by itself."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    chars = len(text.translate(None, CONTINUATION))
    failed = [len(words) < MIN_WORDS,
              100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * chars,
              SYMBOL.search(text) is not None]
    return [rule for rule, fails in zip(RULES, failed) if fails]


def failing_ids(docs: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> dict[str, DataFrame]:
    """The ids that fail each of RULES, as one stored table (id) per rule.

    ``short``: under 50 words.  ``repetitive``: distinct words are under 65% of
    all.  ``capitals``: A to Z are over 5% of the characters.  ``symbols``: any
    of ``#$%&*|``.  ``copy``: a smaller id has the same text.  A null text is
    an empty one.  A row without an id is nobody's copy.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), rows.column(3),
                 pa.array([failed_rules(t) for t in texts], pa.list_(pa.string()))],
                names=["id", "hash_a", "hash_b", "failed"])

    text = F.coalesce(docs[text_col], F.lit(""))
    # Two hashes with different seeds: 128 bits tell the texts of any corpus apart.
    judged = stored(docs.select(docs[id_col].alias("id"), text.alias("text"),
                                F.xxhash64(text).alias("hash_a"),
                                F.xxhash64(F.lit(1), text).alias("hash_b"))
                    .mapInArrow(run, f"id {kind}, hash_a long, hash_b long, failed array<string>"))
    same = ["hash_a", "hash_b"]
    first = stored(judged.groupBy(same).agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
                   .where("n > 1"))
    copies = join_groups(judged.select("id", *same), first, same).where("id > first")
    failed = stored(judged.select(F.explode("failed").alias("rule"), "id")
                    .union(copies.select(F.lit("copy"), "id")), by="rule")
    return {rule: failed.where(F.col("rule") == rule).select("id") for rule in RULES}


def split(docs: DataFrame, tables: list[DataFrame], column: str) -> DataFrame:
    """``docs`` with a number whose bit i tells whether the id is in table i."""
    docs = docs.withColumn(column, F.lit(0))
    for i, ids in enumerate(tables):
        ids = ids.toDF("listed").distinct()
        match = docs["id"].eqNullSafe(ids["listed"])
        inside = docs.join(ids, match, "left_semi").withColumn(column, F.col(column) + (1 << i))
        docs = stored(inside.union(docs.join(ids, match, "left_anti")))
    return docs


def audit(docs: DataFrame, fails: dict[str, DataFrame], marks: dict[str, DataFrame],
          id_col: str = "doc_id", part_col: str = "source") -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``fails`` maps a filter's name to a one-column table of the ids that fail
    it, ``marks`` a mark to the ids that carry it.  With k filters there are k!
    orders, so this is meant for a handful of them.  One row per ``part``,
    ``filter_order`` (the names in sequence) and ``step`` (from 1):

    - ``kept`` and ``removed``: documents that pass or fail here, of those that
      all earlier steps keep;
    - ``redundant``: fail this filter but were removed earlier;
    - ``unique_fails``: fail this filter and no other;
    - ``<mark>_lost``: removed here with that mark;
    - ``shapley``: what the filter removes, summed over all orders.

    A null part is the empty string.  Rows that share an id, a missing one
    included, are in the same tables and count one by one.  An empty table has
    no parts and gives no rows.
    """
    names = list(fails)
    everyone = docs.select(docs[id_col].alias("id"),
                           F.coalesce(docs[part_col].cast("string"), F.lit("")).alias("part"))
    pieces = (split(split(everyone, list(marks.values()), "marked"), list(fails.values()), "failed")
              .groupBy("part", "failed", "marked").agg(F.count(F.lit(1)).alias("n")))

    every = (1 << len(names)) - 1
    cases = [(before, i) for before in range(every + 1) for i in range(len(names)) if not before >> i & 1]
    case = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(i).alias("tried"))
                               for b, i in cases]))
    fails_here = F.expr("(shiftright(failed, tried) & 1) = 1")
    reached = F.expr("(failed & before) = 0")
    removed = fails_here & reached

    def total(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    results = (pieces.select("*", case.alias("case")).select("part", "failed", "marked", "n", "case.*")
               .groupBy("part", "before", "tried")
               .agg(total(reached & ~fails_here).alias("kept"), total(removed).alias("removed"),
                    total(fails_here & ~reached).alias("redundant"),
                    *[total(removed & F.expr(f"(shiftright(marked, {i}) & 1) = 1")).alias(f"{mark}_lost")
                      for i, mark in enumerate(marks)]))
    # A set of earlier filters comes first in as many orders as it and the rest can be arranged.
    weight = F.element_at(F.array(*[F.lit(factorial(k) * factorial(len(names) - 1 - k))
                                    for k in range(len(names))]), F.bit_count("before") + 1)
    last = F.bit_count("before") == len(names) - 1
    per_filter = results.groupBy("part", "tried").agg(
        F.sum(F.when(last, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * weight).alias("shapley"))
    steps = docs.sparkSession.createDataFrame(
        [("".join(names[i] for i in order), step + 1, sum(1 << i for i in order[:step]), order[step])
         for order in permutations(range(len(names))) for step in range(len(names))],
        "filter_order string, step int, before int, tried int")
    return (results.join(per_filter, ["part", "tried"]).join(F.broadcast(steps), ["before", "tried"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                    *[f"{mark}_lost" for mark in marks], "shapley"))
