"""Quality rules from repetition coverage.

Every text is measured on its own: rolling hashes of several n-gram lengths
find the word sequences that return within the text, and the rules compare
the share of its characters that lie inside them, and inside repeated lines,
with a limit for each length.  Two base rules come first: very short texts and
texts of which most words lie in repeated three-word windows are rejected.

Texts are measured in slices of bounded size inside Spark tasks; nothing is
shuffled.  A null or empty text has no words and is rejected as too short.
Input columns other than the text pass through ``clean_documents`` unchanged,
whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import BASE, Joined, mix, text_slices

IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Limits:
    """Base rules, and the largest share of word characters in repeats.

    ``ngrams`` maps an n-gram length to its limit.  Characters count when a
    word lies in an n-gram that the text already had further up.  A passage
    that occurs twice counts once, so a text at the edge of the base rule has
    about a quarter of its characters in later copies; the limits lie well
    below that, at the values common for web texts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    lines: float = 0.2
    ngrams: dict[int, float] = field(default_factory=lambda: {
        5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10})


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that occur more than once, and which are not the first."""
    ordered = np.sort(keys)
    found = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(found):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    hint = np.zeros(65_536, bool)
    hint[found & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(hint[keys & np.uint64(0xFFFF)])
    at = at[found[np.minimum(np.searchsorted(found, keys[at]), len(found) - 1)] == keys[at]]
    order = np.argsort(keys[at], kind="stable")
    later = np.zeros(len(at), bool)
    later[order[1:]] = keys[at][order][1:] == keys[at][order][:-1]
    return at, later


def _covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """Positions of the words inside the windows of n words that start at ``at``."""
    cover = np.zeros(size + 1, np.int32)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + n, -1)
    return np.flatnonzero(np.cumsum(cover[:-1]))


def measure(texts: list[bytes], limits: Limits) -> dict[str, np.ndarray]:
    """The measures and verdicts of each text."""
    joined = Joined(texts)
    data, count = joined.data, len(texts)
    is_char = (data & 0xC0) != 0x80
    starts, ends, owner = joined.words()
    chars = np.concatenate([[0], np.cumsum(is_char, dtype=np.int64)])
    lengths = chars[ends] - chars[starts]
    add = lambda values, to=owner: np.bincount(to, values, count).astype(np.int64)
    out = {"n_words": np.bincount(owner, minlength=count), "word_chars": add(lengths),
           "n_symbols": joined.per_text(IS_SYMBOL[data])}

    cuts = np.flatnonzero(data == 10)
    line_starts = np.concatenate([[0], cuts[:-1] + 1])
    line_words = np.searchsorted(starts, cuts) - np.searchsorted(starts, line_starts)
    full = line_words > 0
    line_starts, cuts = line_starts[full], cuts[full]
    line_owner = np.searchsorted(joined.ends, line_starts)
    seeds = mix(np.arange(count, dtype=np.uint64) + np.uint64(1))
    at, again = _repeats(mix(joined.hashes(line_starts, cuts) ^ seeds[line_owner]))
    later = at[again]
    out["n_dup_lines"] = np.bincount(line_owner[later], minlength=count)
    sums = np.concatenate([[0], np.cumsum(lengths)])
    in_line = sums[np.searchsorted(starts, cuts)] - sums[np.searchsorted(starts, line_starts)]
    line_chars = add(in_line[later], line_owner[later])

    words = joined.hashes(starts, ends)
    fails = line_chars > limits.lines * out["word_chars"]
    rolled = words.copy()
    for n in range(2, max([3, *limits.ngrams]) + 1):
        if len(words) < n:
            break
        rolled = rolled[:-1] * BASE + words[n - 1:]
        if n != 3 and n not in limits.ngrams:
            continue
        inside = np.flatnonzero(owner[:len(rolled)] == owner[n - 1:])
        at, later = _repeats(mix(rolled[inside] ^ seeds[owner[inside]]))
        if not len(at):
            continue
        if n == 3:
            cover = _covered(inside[at], n, len(words))
            out["n_repeat_words"] = np.bincount(owner[cover], minlength=count)
        if n in limits.ngrams:
            cover = _covered(inside[at[later]], n, len(words))
            fails |= add(lengths[cover], owner[cover]) > limits.ngrams[n] * out["word_chars"]
    out.setdefault("n_repeat_words", np.zeros(count, np.int64))
    out["base_failed"] = ((out["n_words"] < limits.min_words)
                          | (100 * out["n_repeat_words"]
                             > limits.max_repeat_percent * out["n_words"]))
    out["kept"] = ~out["base_failed"] & ~fails
    return out


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      limits: Limits = Limits()) -> DataFrame:
    """The id, the measures, ``base_failed`` and ``kept`` of every document.

    One row per input row: repeated rows are measured again, null ids stay.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for rows, texts in text_slices(batches):
            found = measure(texts, limits)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), *(pa.array(found[c].astype(np.int64)) for c in MEASURES),
                 pa.array(found["base_failed"]), pa.array(found["kept"])],
                names=["id", *MEASURES, "base_failed", "kept"])

    schema = ", ".join([f"id {id_type}", *(f"{c} long" for c in MEASURES),
                        "base_failed boolean", "kept boolean"])
    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def clean_documents(docs: DataFrame, text_col: str = "text",
                    limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns."""
    def run(batches):
        for rows, texts in text_slices(batches, text_col):
            yield rows.filter(pa.array(measure(texts, limits)["kept"]))

    return docs.mapInArrow(run, docs.schema)
