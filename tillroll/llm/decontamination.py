"""Finding benchmark items inside documents by a prefix-filtered set join.

An item is seen as its windows of ten successive words, a window as the set of
its shingles.  A document holds the window only if it holds all of them, so one
necessary shingle, the rarest, is enough to find every candidate:

1. Documents are searched for all shingles of the benchmark.  A bit map of
   fixed size, sent to every task, keeps nearly all other shingles out of the
   shuffle.
2. Counting what was found orders the shingles by rarity.  A window with a
   shingle that no document has is out.
3. Each window's rarest shingle, its prefix, is joined with the places where
   documents have it.  The place tells where the window would start; it must
   lie inside the document with its whole length.
4. The words at the candidate places are compared with the window's words.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A to Z in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .groups import join_groups
from .spans import broadcast_lists, row_key
from .stored import stored
from .texts import BASE, Joined, mix, text_slices

WINDOW = 10
SHINGLE = 4
MAP_BITS = 26
TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(TO_WORDS).split()


def shingles(texts: list[bytes], sizes: list[int]):
    """For each size: size, text number, place in the text and hash of all its shingles."""
    joined = Joined([t.translate(TO_WORDS) for t in texts])
    begins, ends, owner = joined.words()
    words = joined.hashes(begins, ends)
    first = np.searchsorted(owner, np.arange(len(texts)))
    rolled = words
    for size in range(1, max(sizes, default=0) + 1):
        if len(words) < size:
            break
        if size > 1:
            rolled = rolled[:-1] * BASE + words[size - 1:]
        if size in sizes:
            at = np.flatnonzero(owner[:len(rolled)] == owner[size - 1:])
            yield size, owner[at], at - first[owner[at]], mix(rolled[at] + np.uint64(size))


def item_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """words, items: every distinct window, its words joined by spaces, and the ids that have it."""
    kind = items.schema[id_col].dataType.simpleString()

    def cut(batches):
        for rows, texts in text_slices(batches):
            for i, text in enumerate(texts):
                words = words_of(text)
                found = [b" ".join(words[a:a + window]) for a in range(max(1, len(words) - window + 1))]
                if words:
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array([i] * len(found))),
                         pa.array(found, pa.binary()).cast(pa.string())], names=["item", "words"])

    return (items.select(items[id_col].alias("item"), items[text_col].alias("text"))
            .mapInArrow(cut, f"item {kind}, words string")
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def window_shingles(windows: DataFrame) -> DataFrame:
    """words, size, start, shingle: the shingles of each window, of four words or all it has."""
    def run(batches):
        for rows, texts in text_slices(batches, "words"):
            lengths = np.fromiter((len(t.split()) for t in texts), np.int64, len(texts))
            for size, text, start, shingle in shingles(texts, list(range(1, SHINGLE + 1))):
                fits = np.minimum(lengths[text], SHINGLE) == size
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(text[fits])), pa.array(np.full(fits.sum(), size)),
                     pa.array(start[fits]), pa.array(shingle[fits].view(np.int64))],
                    names=["words", "size", "start", "shingle"])

    return windows.select("words").mapInArrow(run, "words string, size long, start long, shingle long")


def bit_map(hashes: DataFrame) -> np.ndarray:
    """A map of 2**26 bits with those set that the leading bits of the hashes name.

    It has 8 MB, whatever the number of hashes.
    """
    bit = F.shiftrightunsigned("shingle", 64 - MAP_BITS)
    cells = (hashes.select(F.shiftright(bit, 6).alias("cell"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).toPandas())
    found = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    found[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64).view(np.uint64)
    return found


def known_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """id, row, n_words and ``found``, the (shingle, place) of all that may be in ``wanted``."""
    kind = docs.schema["id"].dataType.simpleString()
    sizes = [r[0] for r in wanted.select("size").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast(bit_map(wanted))
    pair = pa.struct([("shingle", pa.int64()), ("place", pa.int64())])

    def run(batches):
        bits = shared.value
        for rows, texts in text_slices(batches):
            parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
            for _, text, place, shingle in shingles(texts, sizes):
                at = shingle >> np.uint64(64 - MAP_BITS)
                hit = np.flatnonzero(bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1))
                parts.append((text[hit], place[hit], shingle[hit]))
            text, place, shingle = map(np.concatenate, zip(*parts))
            order = np.argsort(text, kind="stable")
            offsets = np.searchsorted(text[order], np.arange(len(texts) + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays(
                [pa.array(shingle[order].view(np.int64)), pa.array(place[order])], fields=list(pair))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array([len(words_of(t)) for t in texts], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(offsets), found)],
                names=["id", "row", "n_words", "found"])

    return docs.mapInArrow(run, f"id {kind}, row long, n_words long, "
                                "found array<struct<shingle:long,place:long>>")


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    window: int = WINDOW) -> DataFrame:
    """The id, ``n_words``, ``n_hit`` and ``items`` of every document.

    ``n_hit`` counts the words inside occurrences of any window, ``items`` holds
    the ids of the items with such a window, without order.  An item with fewer
    words than a window is a single, shorter window; one without words occurs
    nowhere.  A null text has no words.  Items that share an id count once, and
    those without an id are hits that no list names.  One row per document row.
    """
    texts = docs.select(docs[id_col].alias("id"), row_key(docs).alias("row"), docs[text_col].alias("text"))
    windows = stored(item_windows(items, item_id_col, item_text_col, window))
    wanted = stored(window_shingles(windows))
    measured = stored(known_shingles(texts, wanted))
    found = stored(measured.select("row", "n_words", F.explode("found").alias("at"))
                   .select("row", "n_words", "at.*").distinct())
    often = found.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))

    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "start", "shingle")).alias("rarest")
    prefixes = (wanted.join(often, "shingle", "left").groupBy("words").agg(rarest).where("rarest.n > 0")
                .join(windows, "words").select("rarest.*", "words", "items"))
    per_shingle = stored(prefixes.groupBy("shingle").agg(
        F.first("n").alias("n"), F.collect_list(F.struct("start", "words", "items")).alias("windows")))
    begin = F.col("place") - F.col("window.start")
    candidates = (join_groups(found, per_shingle, ["shingle"])
                  .select("row", "n_words", "place", F.explode("windows").alias("window"))
                  .select("row", "n_words", begin.alias("begin"), "window.words", "window.items")
                  .where(F.col("begin") >= 0)
                  .where(F.col("begin") + F.size(F.split("words", " ")) <= F.col("n_words"))
                  .groupBy("row", "words").agg(F.first("items").alias("items"),
                                               F.collect_set("begin").alias("begins"))
                  .groupBy(F.col("row").alias("asked"))
                  .agg(F.collect_list(F.struct("words", "items", "begins")).alias("windows")))
    candidates = stored(candidates)

    def verify(batches):
        for rows, slice_texts in text_slices(batches):
            n_words, n_hit, held = [], [], []
            for text, asked in zip(slice_texts, rows.column(2).to_pylist()):
                words = words_of(text)
                hit, ids = bytearray(len(words)), set()
                for one in asked:
                    sought = one["words"].encode().split()
                    for a in one["begins"]:
                        if words[a:a + len(sought)] == sought:
                            hit[a:a + len(sought)] = b"\1" * len(sought)
                            ids.update(one["items"])
                n_words.append(len(words))
                n_hit.append(sum(hit))
                held.append(list(ids))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array(held, pa.list_(rows.column(2).type.value_type.field("items").type.value_type))],
                names=["id", "n_words", "n_hit", "items"])

    kind, item_kind = texts.schema["id"].dataType, items.schema[item_id_col].dataType
    schema = f"id {kind.simpleString()}, n_words long, n_hit long, items array<{item_kind.simpleString()}>"
    asked = broadcast_lists(candidates, "windows")
    checked = (texts.join(asked, F.col("row") == F.col("asked")).select("id", "text", "windows")
               .mapInArrow(verify, schema))
    clean = (measured.join(candidates.select("asked"), F.col("row") == F.col("asked"), "left_anti")
             .select("id", "n_words", F.lit(0).cast("long").alias("n_hit"),
                     F.array().cast(f"array<{item_kind.simpleString()}>").alias("items")))
    return clean.union(checked).withColumnRenamed("id", id_col)


def contamination_report(docs: DataFrame, items: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: its words, those hit, the number and digest of its items, and the verdict.

    ``items_sha256`` covers the ids, sorted as strings and joined by commas.
    """
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return contained_items(docs, items, id_col).select(
        id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
