"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not where.  A document is taken as a
bag of sentences: each sentence gets a probability from its words, and the
document is toxic if at least one sentence is (noisy-or).  The word weights are
fitted so that this probability explains the document labels; the same weights
then point at the offending sentences.

The model is fitted on a bounded, repeatable sample of labelled documents
(``SAMPLE_DOCS`` documents and ``SAMPLE_BYTES`` of text).  Texts above
``LONG_BYTES`` enter it only if the shorter ones leave room, so that a few huge
texts don't crowd out the others.  Scoring reads every whole text in slices;
only the text is an input of a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .texts import BYTE_VALUES, SLICE_BYTES, Joined, Rolling, text_slices

SAMPLE_DOCS = 8_000
SAMPLE_BYTES = 24_000_000
LONG_BYTES = 100_000
FEATURE_BITS = 18
LEAST_DOCS = 3
STEPS = 300
SPARSITY = 2e-4
THRESHOLD = 0.3

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
ENDS_SENTENCE = np.zeros(256, bool)
ENDS_SENTENCE[list(b".!?\n")] = True


@dataclass
class Bags:
    """Words of some texts: feature numbers, their sentences, the texts of those."""

    features: np.ndarray
    sentence: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def bags(texts: list[bytes]) -> Bags:
    """Split texts into sentences that hold a word, and words into features."""
    joined = Joined(texts)
    inside = np.diff(IN_WORD[joined.data].astype(np.int8), prepend=0, append=0)
    turns = np.flatnonzero(inside)
    starts, ends = turns[::2], turns[1::2]
    hashes = Rolling(BYTE_VALUES[LOWER[joined.data]]).hashes(starts, ends)
    stops = np.flatnonzero(ENDS_SENTENCE[joined.data])
    number = np.searchsorted(stops, starts)
    used, sentence = np.unique(number, return_inverse=True)
    begin = np.where(used > 0, stops[used - 1] + 1, 0)
    text = np.searchsorted(joined.ends, begin)
    return Bags((hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), sentence, text,
                begin - joined.starts[text], stops[used] - joined.starts[text])


def sample_bags(texts: list[bytes]) -> Bags:
    """The words of many texts, split a slice at a time and kept as small numbers."""
    ends = np.cumsum([len(t) for t in texts])
    cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1], SLICE_BYTES)))
    parts, sentences = [], 0
    for a, b in zip(cuts, [*cuts[1:], len(texts)]):
        bag = bags(texts[a:b])
        parts.append((bag.features.astype(np.int32), (bag.sentence + sentences).astype(np.int32),
                      (bag.text + a).astype(np.int32), bag.begin, bag.end))
        sentences += len(bag.text)
    return Bags(*map(np.concatenate, zip(*parts)))


def sentence_odds(bag: Bags, weights: np.ndarray) -> np.ndarray:
    """Log-odds of each sentence; the last weight is the intercept."""
    return np.bincount(bag.sentence, weights[bag.features], len(bag.text)) + weights[-1]


def noisy_or(odds: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Probability that at least one sentence of each text is toxic; 0 without any."""
    return -np.expm1(-np.bincount(text, np.logaddexp(0, odds), count))


def fit(bag: Bags, labels: np.ndarray) -> np.ndarray:
    """Word weights and an intercept that explain the labels of the texts.

    Maximises the likelihood of the noisy-or with a penalty on the absolute
    weights, so that words without evidence weigh nothing.
    """
    size = 2**FEATURE_BITS
    pairs = np.unique(bag.text[bag.sentence].astype(np.int64) * size + bag.features)
    known = np.bincount(pairs % size, minlength=size) >= LEAST_DOCS
    use = known[bag.features]
    names, features = np.unique(bag.features[use], return_inverse=True)
    sentence, count = bag.sentence[use], len(labels)
    share = np.clip(labels.mean() if count else 0.5, 1e-3, 1 - 1e-3)
    per_text = max(1.0, len(bag.text) / max(count, 1))
    w = np.zeros(len(names) + 1)
    w[-1] = np.log(share / per_text)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, w[features], len(bag.text)) + w[-1]
        p = 1 / (1 + np.exp(-odds))
        any_ = np.clip(noisy_or(odds, bag.text, count), 1e-9, 1)
        pull = np.where(labels == 1, (1 - any_) / any_, -1.0)
        slope = p * pull[bag.text]
        grad = np.append(np.bincount(features, slope[sentence], len(names)), slope.sum()) / max(count, 1)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        rate = 0.1 / (np.sqrt(v / (1 - 0.99**step)) + 1e-5)
        w += rate * m / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - rate[:-1] * SPARSITY, 0)
    out = np.zeros(size + 1)
    out[names], out[-1] = w[:-1], w[-1]
    return out


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> np.ndarray:
    """Weights from the labelled documents for which ``may_learn`` (on the id) holds.

    The sample takes ids in the order of a hash, and long texts after all others,
    the shorter first.  Without any label of either
    kind the weights are zero and every score is alike.
    """
    known = (labels.select(labels[id_col].alias("id"), labels[label_col].alias("label"))
             .where("id IS NOT NULL AND label IN (0, 1)").groupBy("id").agg(F.max("label").alias("label")))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where(may_learn)
    by_hash = [F.xxhash64("id"), F.col("id"), F.col("digest")]
    in_turn = [F.greatest("size", F.lit(LONG_BYTES)), *by_hash]
    so_far = Window.orderBy(*in_turn).rowsBetween(Window.unboundedPreceding, 0)
    # A row is an id with its text: an id with very many rows takes one place for each text.
    rows = rows.withColumn("digest", F.xxhash64("text"))
    sample = (rows.select("id", "digest", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).distinct()
              .join(known, "id").orderBy(*in_turn).limit(SAMPLE_DOCS)
              .withColumn("bytes", F.sum("size").over(so_far)).where(F.col("bytes") <= SAMPLE_BYTES)
              .select("id", "digest", "label"))
    found = (rows.join(F.broadcast(sample), ["id", "digest"]).dropDuplicates(["id", "digest"])
             .orderBy(*by_hash).select("label", "text").toArrow())
    texts = [(t or "").encode() for t in found.column("text").to_pylist()]
    return fit(sample_bags(texts), found.column("label").to_numpy()) if texts else \
        np.zeros(2**FEATURE_BITS + 1)


def toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
             threshold: float = THRESHOLD) -> DataFrame:
    """The id, score, predicted (0 or 1) and offending sentences of every document.

    ``offending`` lists the sentences that reach the threshold by themselves.
    A text without words, or null, has score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for rows, texts in text_slices(batches):
            bag = bags(texts)
            odds = sentence_odds(bag, model.value)
            score = noisy_or(odds, bag.text, len(texts))
            bad = [[] for _ in texts]
            for i in np.flatnonzero(odds >= np.log(threshold / (1 - threshold))).tolist():
                text = bag.text[i]
                bad[text].append(texts[text][bag.begin[i]:bag.end[i]].decode("utf-8", "replace").strip())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(score), pa.array((score >= threshold).astype(np.int32)),
                 pa.array(bad, pa.list_(pa.string()))], names=["id", "score", "predicted", "offending"])

    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(run, f"id {kind}, score double, predicted int, offending array<string>")
            .withColumnRenamed("id", id_col))
