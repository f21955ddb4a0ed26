"""Finding and collapsing passages that repeat with a fixed period.

A run is a stretch of words with a smallest period q, at least ``MIN_LENGTH``
words and three periods long, that no neighbouring word continues.

Periods of up to ``SHORT`` words are found by comparing the text with itself at
that lag.  Longer ones are found by minimizers at several scales.  A scale
looks at all blocks of w words and picks the smallest hash in every window of
w/3 successive blocks.  Inside a run with a period of two thirds of w to w
words, the picks repeat at period distance, and a block recurs nowhere nearer.
Equal neighbouring picks at such a distance therefore seed a run, which is then
extended word by word to both sides.  Hashes only choose what to compare.

Each text is searched within its task; nothing is shuffled.  The work grows
with the length of a text times the number of scales it is long enough for.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import BASE, mix, sliding_minimum, text_slices

MIN_LENGTH = 24
SHORT = MIN_LENGTH // 3
PLACE = np.uint64(0xFFFFFFF)


def lag_runs(symbols: np.ndarray, lag: int):
    """(start, stop) of the stretches that repeat at a short lag for long enough."""
    same = np.zeros(len(symbols) - lag + 2, np.int8)
    same[1:-1] = symbols[lag:] == symbols[:-lag]
    turns = np.flatnonzero(np.diff(same))
    start, stop = turns[::2], turns[1::2] + lag
    long = stop - start >= max(MIN_LENGTH, 3 * lag)
    return start[long], stop[long]


def seeds(blocks: np.ndarray, shorter: int, width: int):
    """Places and distances of equal neighbouring minimizers of blocks of ``width`` words."""
    places = np.arange(len(blocks), dtype=np.uint64)
    picked = sliding_minimum((blocks & ~PLACE) | places, width // 3) & PLACE
    picked = picked[np.concatenate([[True], picked[1:] != picked[:-1]])].astype(np.int64)
    order = np.argsort(blocks[picked], kind="stable")
    picked, values = picked[order], blocks[picked[order]]
    gap = np.diff(picked)
    good = (values[1:] == values[:-1]) & (gap > shorter) & (gap <= width)
    return picked[:-1][good], gap[good]


def equal_until(symbols: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from a and from b on are equal, forwards or backwards."""
    done, size = 0, 64
    while True:
        if step > 0:
            left, right = symbols[a + done:a + done + size], symbols[b + done:b + done + size]
        else:
            left = symbols[max(0, a - done - size + 1):max(0, a - done + 1)][::-1]
            right = symbols[max(0, b - done - size + 1):b - done + 1][::-1]
        n = min(len(left), len(right))
        other = np.flatnonzero(left[:n] != right[:n])
        if len(other):
            return done + int(other[0])
        if n < size:
            return done + n
        done, size = done + n, 2 * size


def extended(symbols: np.ndarray, at: np.ndarray, lag: np.ndarray):
    """The runs around the seeds; seeds inside a run already found are passed over."""
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    found, i = [], 0
    while i < len(at):
        a, q = int(at[i]), int(lag[i])
        stop = a + equal_until(symbols, a, a + q, 1)
        start = a + 1 - equal_until(symbols, a, a + q, -1)
        if stop + q - start >= 3 * q:
            found.append((start, stop + q, q))
        same_lag = i + int(np.searchsorted(lag[i:], q, "right"))
        i += max(1, int(np.searchsorted(at[i:same_lag], stop)))
    return found


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of all runs of each list of words, by start, then period."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # Longest first: the texts that are long enough for a scale come before the others.
    order = np.argsort(-sizes, kind="stable")
    ends = np.cumsum(sizes[order] + 1) - 1
    codes = {word: code for code, word in enumerate(set(chain.from_iterable(texts)))}
    symbols = np.empty(len(texts) + sizes.sum(), np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends] = False
    symbols[inside] = np.fromiter(map(codes.__getitem__, chain.from_iterable(texts[i] for i in order)),
                                  np.int64, sizes.sum())
    # Every text ends in a symbol of its own, which no run can cross.
    symbols[ends] = -1 - np.arange(len(texts))

    def long_enough(words: int) -> int:
        n = int(np.searchsorted(-sizes[order], -words, "right"))
        return int(ends[n - 1]) + 1 if n else 0

    found = []
    part = symbols[:long_enough(MIN_LENGTH)]
    for lag in range(1, SHORT + 1) if len(part) else ():
        found += [(int(a), int(b), lag) for a, b in zip(*lag_runs(part, lag))]

    # ``power`` holds the hashes of all blocks of ``size`` words, a power of two.
    power, size, shorter = mix(symbols.view(np.uint64) * BASE + np.uint64(1)), 1, SHORT
    while reach := long_enough(3 * (shorter + 1)):
        width = shorter * 3 // 2
        power = power[:reach]
        while 2 * size <= width:
            power = mix(power[:-size] * BASE + power[size:])
            size *= 2
        rest = width - size
        blocks = mix(power[:len(power) - rest] * BASE + power[rest:])
        found += extended(symbols, *seeds(blocks, shorter, width))
        shorter = width

    runs = [[] for _ in texts]
    last = None
    for start, stop, period in sorted(found):
        # A multiple of the smallest period gives the same stretch again.
        if (start, stop) != last:
            text = int(np.searchsorted(ends, start))
            first = int(ends[text] - sizes[order[text]])
            runs[order[text]].append((start - first, stop - start, period))
        last = start, stop
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run covers after its first period."""
    if not runs:
        return words
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period:start + length] = b"\1" * (length - period)
    return [word for word, drop in zip(words, gone) if not drop]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_words``, ``runs`` and ``collapsed`` text of every document.

    ``runs`` is an array of (start, length, period) in words, by start, then
    period.  ``collapsed`` keeps the first period of every run and joins the
    kept words by single spaces.  Words are separated by ASCII white space.  A
    null text has no words.  One row per input row: repeated rows and null ids
    stay.
    """
    schema = (f"id {docs.schema[id_col].dataType.simpleString()}, n_words long, "
              "runs array<struct<start:long,length:long,period:long>>, collapsed string")
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def run(batches):
        for rows, texts in text_slices(batches):
            words = [t.split() for t in texts]
            found = find_runs(words)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(map(len, words), pa.int64()),
                 pa.array([[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found],
                          run_type),
                 pa.array([b" ".join(collapsed(w, r)) for w, r in zip(words, found)],
                          pa.binary()).cast(pa.string())],
                names=["id", "n_words", "runs", "collapsed"])

    return (docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
            .mapInArrow(run, schema).withColumnRenamed("id", id_col))


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its number of runs, the strongest one, and digests of runs and collapsed text.

    The strongest run has the most periods; ties go to the smaller start, then
    period.  Without a run its columns are null.  ``runs_sha256`` covers one
    line ``start,length,period`` per run.
    """
    more = F.expr("""aggregate(runs, cast(null as struct<start:long, length:long, period:long>), (best, run) ->
        if(best is null or run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("""array_join(transform(runs, run ->
        concat(run.start, ',', run.length, ',', run.period, '\\n')), '')""")
    return (periodic_runs(docs, id_col, text_col).withColumn("best", more)
            .select(id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length",
                    "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(lines, 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
