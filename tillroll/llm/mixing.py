"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Among all document rates between
0 and ``most`` that meet the targets, entropy balancing picks those closest to
the documents' prior rates.  They have the form

    rate = most * sigmoid(prior tilt + multiplier of the source),

so a document's odds are tilted exponentially by one multiplier per source.
The multipliers solve a convex dual problem; Newton steps find them, each step
being one aggregation over the corpus, summed beforehand by source and prior.
Rates are then rounded into whole copies: random strata of bounded size carry
the rounding error from longer documents to shorter ones, so each source's
words come near its target however few documents it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import broadcast_small, cut_lineage
from .stored import unused

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
STRATUM_ROWS = 8_192
TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_prior(text: Column, most: float = MOST_COPIES) -> Column:
    """The rate of a document before balancing, by its length in bytes.

    Fragments count half as much as ordinary documents, long ones, whose words
    stand in a wider context, half as much again.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0))
    return F.when(size < 500, most / 4).when(size < 10_000, most / 2).otherwise(most * 3 / 4)


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = TOTAL_SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """source, source_size, target from one row of (source, source_size) per source.

    Sources in code point order, null last, take the weights in turn and share
    ``share`` times all words by weight.  A target stops at ``most`` times its
    source's size; what is above goes to the others by weight until none is
    above.  That is a common level: target = min(most * size, weight * level).
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("ceiling", F.col("source_size") * F.lit(float(most))))
    by_fill = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("ceiling").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    return (ranked
            .withColumn("level", (F.sum("source_size").over(every) * share - full) / open_weight)
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size",
                    F.least("ceiling", F.col("weight") * F.col("level")).alias("target")))


def balance(mass: DataFrame, targets: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """source, multiplier: the dual solution that meets every source's target.

    ``mass`` has the words per (source, tilt).  Where the target is all that a
    source can give, or nothing, the multiplier is infinite.  The search starts
    from the multiplier that would do if all documents had the same prior.
    """
    mass = mass.withColumnRenamed("source", "of")
    asked = F.try_divide(F.col("target"), F.col("source_size") * F.lit(float(most)))
    guess = F.when((asked > 0) & (asked < 1), F.log(asked / (1 - asked))).otherwise(F.lit(0.0))
    state = cut_lineage(targets.select(
        "source", "target", F.greatest(F.lit(-49.0), F.least(F.lit(49.0), guess)).alias("m"),
        F.lit(-50.0).alias("low"), F.lit(50.0).alias("high"),
        F.when(F.col("target") >= most * F.col("source_size") * (1 - TOLERANCE), 1)
        .when(F.col("target") <= 0, -1).otherwise(0).alias("end")))
    while True:
        rate = F.lit(float(most)) / (1 + F.exp(-(F.col("tilt") + F.col("m"))))
        sums = (mass.join(state, F.col("of").eqNullSafe(F.col("source"))).groupBy("of").agg(
            F.sum(F.col("words") * rate).alias("got"),
            F.sum(F.col("words") * rate * (1 - rate / most)).alias("slope")))
        gap = F.col("got") - F.col("target")
        step = F.col("m") - F.try_divide(gap, F.col("slope"))
        state = cut_lineage(
            state.join(sums, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("low", F.when(gap < 0, F.col("m")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap >= 0, F.col("m")).otherwise(F.col("high")))
            .withColumn("met", (F.col("end") != 0) | (F.abs(gap) <= TOLERANCE * F.col("target"))
                        | (F.col("high") - F.col("low") < 1e-12))
            .withColumn("m", F.when(F.col("met"), F.col("m"))
                        .when((step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "m", "low", "high", "end", "met"))
        if not state.where("NOT met").limit(1).count():
            break
        state = state.drop("met")
    return state.select("source", F.when(F.col("end") > 0, float("inf"))
                        .when(F.col("end") < 0, float("-inf")).otherwise(F.col("m"))
                        .alias("multiplier"))


def round_copies(sizes: np.ndarray, rates: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """Whole copies next to the rates whose words stay close to the expected ones."""
    copies = np.zeros(len(sizes), np.int64)
    owed = 0.0
    for i in np.lexsort((ties, -sizes)):
        size, rate = int(sizes[i]), float(rates[i])
        if not size:
            continue
        owed += rate * size
        copies[i] = min(max(round(owed / size), int(np.floor(rate + 1e-9))),
                        int(np.ceil(rate - 1e-9)))
        owed -= copies[i] * size
    return copies


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", prior: Column | None = None,
                weights=SOURCE_WEIGHTS, share: float = TOTAL_SHARE,
                most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes every document.

    Returns the id, ``text_hash``, ``size`` (words), ``source_size``,
    ``target`` (words of its source), ``copies`` and ``taken`` (words, repeats
    counted).  ``prior`` is the rate a document has before balancing, between
    0 and ``most``; by default :func:`length_prior`.  A null source is a source of
    its own.  Documents without words are never taken.  Reruns agree.
    """
    before = length_prior(docs[text_col], most) if prior is None else prior
    rows = cut_lineage(docs.select(
        docs[id_col].alias("id"), docs[source_col].alias("source"),
        word_count(docs[text_col]).alias("size"), F.xxhash64(docs[text_col]).alias("text_hash"),
        F.log(before / (F.lit(float(most)) - before)).alias("tilt")))
    mass = cut_lineage(rows.groupBy("source", "tilt").agg(
        F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")))
    targets = cut_lineage(source_targets(
        mass.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most))
    counts = mass.groupBy("source").agg(F.sum("n").alias("n")).withColumnRenamed("source", "s")
    solved = balance(mass, targets, most).withColumnRenamed("source", "m")
    plan = broadcast_small(cut_lineage(
        targets.join(solved, F.col("source").eqNullSafe(F.col("m")))
        .join(counts, F.col("source").eqNullSafe(F.col("s")))
        .select(F.col("source").alias("plan_source"), "source_size", "target", "multiplier",
                F.ceil(F.col("n") / STRATUM_ROWS).alias("strata"))))
    rated = (rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
             .withColumn("rate", most / (1 + F.exp(-(F.col("tilt") + F.col("multiplier")))))
             .withColumn("tie", F.xxhash64("id", "text_hash"))
             .withColumn("stratum", F.pmod(F.col("tie"), F.col("strata")))
             .select("id", "source", "stratum", "text_hash", "size", "source_size", "target",
                     "rate", "tie"))

    def run(table: pa.Table) -> pa.Table:
        values = lambda c: table.column(c).to_numpy()
        copies = round_copies(values("size"), values("rate"), values("tie"))
        kept = table.select(["id", "text_hash", "size", "source_size", "target"])
        return (kept.append_column("copies", pa.array(copies))
                .append_column("taken", pa.array(copies * values("size"))))

    kind = docs.schema[id_col].dataType.simpleString()
    return (rated.groupBy("source", "stratum")
            .applyInArrow(run, f"id {kind}, text_hash long, size long, source_size long, "
                               "target double, copies long, taken long")
            .withColumnRenamed("id", id_col))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **settings) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, all columns kept.

    Rows that repeat both an id and a text all take the fewest copies found
    for one of them.
    """
    key, digest, copies, copy = (unused(docs, c) for c in ("mix_id", "mix_hash", "copies", "copy"))
    plan = cut_lineage(
        mix_sources(docs, id_col, text_col, source_col, **settings)
        .groupBy(F.col(id_col).alias(key), F.col("text_hash").alias(digest))
        .agg(F.min("copies").cast("int").alias(copies)).where(F.col(copies) > 0))
    return (docs.join(plan, docs[id_col].eqNullSafe(F.col(key))
                      & (F.xxhash64(docs[text_col]) == F.col(digest)))
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies))))
            .select(*docs.columns))
