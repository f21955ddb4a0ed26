"""Removing repeated passages of words by recompression.

A passage of ``window`` words goes if the same words start earlier in the
corpus: in a document with a smaller id, or further up in the same one.

Recompression shortens a text in rounds.  A round names the runs of equal
symbols, then the pairs whose left symbol has an even and whose right symbol
an odd hash.  Names are hashes of what they stand for, so all tasks give the
same name to the same words without exchanging a dictionary.  A choice depends
on the next symbols only; equal passages therefore have the same symbols in
their interior, whatever surrounds them.  The rounds go as far as a window
still holds whole symbols that its own words decide.

1. Each window is represented by one interior symbol with its surroundings.
   Successive windows with one representative form a segment.
2. A symbol that the corpus has once lies in no repeated window.  Of equal
   segments, all but the first are repeats.
3. Where different segments share a symbol, a repeated passage begins or ends.
   The windows of one copy of each such segment are compared one by one.

Segments and windows are compared by two independent hashes of 64 bits, as one
would take different passages for equal in a very large corpus.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import join_groups
from .spans import broadcast_lists, row_key, spans_of, with_spans
from .stored import stored
from .texts import BASE, Joined, Rolling, mix, sliding_minimum, text_slices

WINDOW = 20
POSITION = np.uint64(0xFFFFFFF)
NONE = np.uint64(2**64 - 1)


def margin(rounds: int) -> int:
    """Words at either end of a window whose symbols outside words may change."""
    return 2 * (2**rounds - 1)


def rounds_for(window: int) -> int:
    """The most rounds that leave half of a window's places to choose a symbol from."""
    rounds = 1
    while window - 2 * margin(rounds + 1) - 2**(rounds + 1) + 1 >= window // 2:
        rounds += 1
    return rounds


def recompress(words: np.ndarray, owner: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of the symbols that are left after some rounds.

    ``words`` are hashes, ``owner`` their texts.  Runs are named but take no
    further part and are left out, because their length may lie outside a
    window.
    """
    at, names, fixed = np.arange(len(words)), words, np.zeros(len(words), bool)
    for number in range(rounds):
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (names[1:] != names[:-1]) | (owner[at[1:]] != owner[at[:-1]])
        first = np.flatnonzero(new)
        times = np.diff(first)
        at, names, fixed = at[first[:-1]], names[first[:-1]], fixed[first[:-1]] | (times > 1)
        names = np.where(times > 1, mix(names * BASE + times.astype(np.uint64)), names)
        odd = (mix(names + np.uint64(number + 1)) & np.uint64(1)).astype(bool)
        pair = (~odd[:-1] & odd[1:] & ~fixed[:-1] & ~fixed[1:]
                & (owner[at[1:]] == owner[at[:-1]]))
        left = np.flatnonzero(pair)
        names[left] = mix(names[left] * BASE + names[left + 1])
        stay = np.ones(len(at), bool)
        stay[left + 1] = False
        at, names, fixed = at[stay], names[stay], fixed[stay]
    return at[~fixed], names[~fixed]


def segments(texts: list[bytes], window: int):
    """text number, first word, number of windows, hash of symbol and of segment."""
    joined = Joined(texts)
    begins, ends, owner = joined.words()
    if len(begins) < window:
        return [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    words = joined.hashes(begins, ends)
    rolling = Rolling(words)
    rounds = rounds_for(window)
    edge, longest = margin(rounds), 2**rounds
    at, names = recompress(words, owner, rounds)
    values = np.full(len(words), NONE)
    values[at] = (names & ~POSITION) | at.astype(np.uint64)
    starts = np.flatnonzero(owner[:len(words) - window + 1] == owner[window - 1:])
    smallest = sliding_minimum(values, window - 2 * edge - longest + 1)[starts + edge]
    plain = smallest == NONE
    symbol = np.where(plain, -starts - 1, (smallest & POSITION).astype(np.int64))
    new = np.ones(len(starts), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(starts))
    begin, symbol, plain = starts[first], symbol[first], plain[first]
    # Without a symbol of its own, a window stands for itself.
    key = rolling.hashes(np.where(plain, begin, symbol - edge),
                         np.where(plain, begin + window, symbol + longest + edge))
    whole = mix(rolling.hashes(begin, begin + count - 1 + window) ^ count.astype(np.uint64))
    text = owner[begin]
    return text, begin - np.searchsorted(owner, text), count, key, whole


def earlier_spans(docs: DataFrame, id_col: str, text_col: str, window: int = WINDOW) -> DataFrame:
    """row, start, stop: ranges of words in windows that also start earlier.

    Rows are ordered by id (null first), then by their key; rows that are
    equal in every column count as one document.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches):
        for rows, texts in text_slices(batches):
            text, start, count, key, whole = segments(texts, window)
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(text), rows.column(1).take(text),
                 pa.array((start << 16) | (count - 1)), pa.array(key.view(np.int64)),
                 pa.array(whole.view(np.int64))], names=["id", "row", "place", "symbol", "whole"])

    texts = docs.select(docs[id_col].alias("id"), row_key(docs).alias("row"), docs[text_col].alias("text"))
    found = stored(texts.mapInArrow(cut, f"id {kind}, row long, place long, symbol long, whole long"))
    often = stored(found.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("symbol"))
    shared = stored(found.join(often, "symbol"))
    place = F.struct("id", "row", "place")
    distinct = stored(shared.groupBy("symbol", "whole")
                      .agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first")))
    copies = (join_groups(shared, distinct.where("n > 1"), ["symbol", "whole"])
              .where(place > F.col("first"))
              .select("row", F.shiftright("place", 16).alias("start"),
                      (F.shiftright("place", 16) + F.col("place").bitwiseAND(F.lit(65535)) + window)
                      .alias("stop")))

    mixed = distinct.groupBy("symbol").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("symbol")
    asked = stored(distinct.join(mixed, "symbol").groupBy(F.col("first.row").alias("asked_row"))
                   .agg(F.collect_set("first.place").alias("asked")))

    def windows(batches):
        for rows, slice_texts in text_slices(batches):
            joined = Joined(slice_texts)
            begins, ends, owner = joined.words()
            hashes = joined.hashes(begins, ends)
            both = Rolling(hashes), Rolling(mix(hashes + BASE))
            lists = rows.column(3)
            places = lists.flatten().to_numpy()
            text = np.repeat(np.arange(rows.num_rows), np.diff(lists.offsets.to_numpy()))
            count = (places & 65535) + 1
            inner = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text, start = np.repeat(text, count), np.repeat(places >> 16, count) + inner
            at = start + np.searchsorted(owner, text)
            text = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(r.hashes(at, at + window).view(np.int64)) for r in both), rows.column(0).take(text),
                 rows.column(1).take(text), pa.array(start)], names=["words", "check", "id", "row", "start"])

    alike, where = ["words", "check"], F.struct("id", "row", "start")
    single = stored(texts.join(broadcast_lists(asked, "asked"), F.col("row") == F.col("asked_row"))
                    .select("id", "row", "text", "asked")
                    .mapInArrow(windows, f"words long, check long, id {kind}, row long, start long"))
    earliest = stored(single.groupBy(alike).agg(F.count(F.lit(1)).alias("n"), F.min(where).alias("first"))
                      .where("n > 1"))
    borders = (join_groups(single, earliest, alike).where(where > F.col("first"))
               .select("row", "start", (F.col("start") + window).alias("stop")))
    return copies.union(borders)


def keep_words(text: bytes, spans) -> tuple[int, list[bytes]]:
    """The number of words of a text and those outside the merged ranges."""
    words = text.split()
    if not spans:
        return len(words), words
    return len(words), [w for a, b in zip([0, *spans[1]], [*spans[0], len(words)]) for w in words[a:b]]


def passage_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """What the removal of repeated passages leaves of every document.

    Returns the id, ``n_words``, ``n_removed`` and ``kept_sha256``, the digest
    of the kept words joined by single spaces.  A null text has no words.  The
    first of several copies of a passage stays whole.
    """
    def run(batches):
        for rows, texts in text_slices(batches):
            found = [keep_words(t, s) for t, s in zip(texts, spans_of(rows.column(2)))]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([n - len(kept) for n, kept in found], pa.int64()),
                 pa.array([hashlib.sha256(b" ".join(kept)).hexdigest() for _, kept in found])],
                names=["id", "n_words", "n_removed", "kept_sha256"])

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (with_spans(chosen, earlier_spans(chosen, "id", "text", window))
            .mapInArrow(run, f"id {kind}, n_words long, n_removed long, kept_sha256 string")
            .withColumnRenamed("id", id_col))
