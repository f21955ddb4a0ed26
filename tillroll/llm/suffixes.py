"""Removing long repeated byte strings by external induced suffix sorting.

Every string of ``length`` bytes that also starts anywhere else, in any
document, is to go.  Sorting all suffixes of a corpus would write many times
its size, so the suffixes that cannot matter are set aside first, exactly:

1. Each window of ``length`` bytes has an anchor, the smallest hashed k-gram in
   it.  Equal windows have equal anchors at the same distance.  Successive
   windows with one anchor form a segment.
2. An anchor that the corpus has once lies in no repeated window.  If all
   segments of an anchor are equal, all their windows repeat.
3. Only anchors with different segments are left: places where a repeated
   passage begins or ends.  One copy of each such segment is sorted.

The sort works through shards of anchors.  Suffixes at anchors are sorted with
the common prefixes of neighbours; the order of the suffixes one byte further
left is then induced from the order just found, by passing tuples through a
queue that is ordered by the preceding byte and lives on disk beyond a limit.
The common-prefix values travel along and tell which windows repeat.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .groups import join_groups
from .spans import broadcast_lists, row_key, spans_of, with_spans
from .stored import stored
from .texts import Joined, mix, sliding_minimum, text_slices

LENGTH = 200
ANCHOR_BYTES = 40
PIECE_BYTES = 2_000_000
QUEUE_TUPLES = 4_000_000
POSITION = np.uint64(0xFFFFFFF)


def segments(texts: list[bytes], length: int, k: int):
    """The segments of some texts, as arrays.

    text number, start, place of the anchor from the start, number of windows,
    hash of the anchor and hash of the whole segment.  Texts longer than a
    piece are cut; a cut only gives a segment of its own to some windows.
    """
    pieces = [(i, at, text[at:at + PIECE_BYTES + length - 1]) for i, text in enumerate(texts)
              for at in range(0, max(len(text) - length + 1, 0), PIECE_BYTES)]
    if not pieces:
        return [np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2
    joined = Joined([p[2] for p in pieces])
    at = np.arange(len(joined.data) - k + 1)
    hashes = joined.hashes(at, at + k)
    smallest = sliding_minimum((hashes & ~POSITION) | at.astype(np.uint64), length - k + 1)
    edges = np.zeros(len(joined.data) + 1, np.int8)
    edges[joined.starts] += 1
    edges[joined.ends - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(edges, dtype=np.int8))
    anchors = (smallest[starts] & POSITION).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(starts))
    begin, anchor = starts[first], anchors[first]
    owner = np.searchsorted(joined.ends, begin)
    text_of, offset = (np.array([p[j] for p in pieces], np.int64) for j in (0, 1))
    whole = mix(joined.hashes(begin, begin + count - 1 + length) ^ count.astype(np.uint64))
    return (text_of[owner], begin - joined.starts[owner] + offset[owner], anchor - begin, count,
            hashes[anchor], whole)


class TupleQueue:
    """Tuples (byte, rank, common) that leave ordered by byte, then as they came.

    Beyond ``limit`` tuples they wait in one file per byte in ``folder``.
    """

    def __init__(self, folder: str, limit: int = QUEUE_TUPLES):
        self.folder, self.limit, self.held, self.blocks = folder, limit, 0, []
        self.files: dict[int, str] = {}

    def push(self, byte: np.ndarray, rank: np.ndarray, common: np.ndarray) -> None:
        self.blocks.append((byte, rank, common))
        self.held += len(byte)
        if self.held > self.limit:
            self._spill()

    def _sorted(self):
        byte, rank, common = (np.concatenate(x) for x in zip(*self.blocks))
        order = np.argsort(byte, kind="stable")
        self.blocks, self.held = [], 0
        return byte[order], rank[order], common[order]

    def _spill(self) -> None:
        byte, rank, common = self._sorted()
        cuts = np.flatnonzero(np.diff(byte, prepend=-1))
        for a, b in zip(cuts, np.append(cuts[1:], len(byte))):
            name = self.files.setdefault(int(byte[a]),
                                         os.path.join(self.folder, f"{id(self)}-{byte[a]}"))
            with open(name, "ab") as out:
                np.stack([rank[a:b], common[a:b]], axis=1).tofile(out)

    def drain(self):
        if not self.files:
            if self.blocks:
                yield self._sorted()
            return
        if self.blocks:
            self._spill()
        for byte, name in sorted(self.files.items()):
            with open(name, "rb") as source:
                while len(block := np.fromfile(source, np.int64, 2 * self.limit)):
                    pairs = block.reshape(-1, 2)
                    yield np.full(len(pairs), byte, np.int16), pairs[:, 0], pairs[:, 1]
            os.unlink(name)


def _common_prefixes(rows: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each row in ``order`` has in common with the one before; 0 for the first."""
    common = np.zeros(len(order), np.int64)
    for at in range(1, len(order), 50_000):
        now, before = order[at:at + 50_000], order[at - 1:at - 1 + len(order[at:at + 50_000])]
        differ = rows[now] != rows[before]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
        common[at:at + 50_000] = np.minimum(same, np.minimum(sizes[now], sizes[before]))
    return common


def repeated_windows(right: np.ndarray, right_sizes: np.ndarray, left: np.ndarray,
                     left_sizes: np.ndarray, marks: np.ndarray, folder: str,
                     limit: int = QUEUE_TUPLES, places: np.ndarray | None = None) -> None:
    """Set marks[i, o] where the window o bytes left of anchor i repeats.

    ``right`` holds the bytes from each anchor on, as many as a window has;
    ``left`` the bytes before it, nearest first.  Both are padded.  With
    ``places``, a permutation that says which anchor comes first, the first of
    equal windows stays unmarked.
    """
    if places is not None:
        item_at = np.argsort(places)
    length = right.shape[1]
    order = np.argsort(right.view(f"S{length}").ravel(), kind="stable")
    common = _common_prefixes(right, right_sizes, order)
    queue = TupleQueue(folder, limit)
    queue.push(np.zeros(len(order), np.int16), np.arange(len(order)), np.zeros(len(order), np.int64))
    for distance in range(marks.shape[1]):
        # Ranks of one class have enough in common to the right of the anchor.
        classes = np.cumsum(common < length - distance)
        following = TupleQueue(folder, limit)
        last, lasts, number, lead = None, None, 0, -1
        for byte, rank, before in queue.drain():
            new = np.ones(len(rank), bool)
            new[1:] = (byte[1:] != byte[:-1]) | (before[1:] != before[:-1])
            new[0] = (byte[0], before[0]) != last
            ids = number + np.cumsum(new)
            kind = classes[rank]
            item = order[rank]
            twin = np.zeros(len(rank), bool)
            twin[1:] = ~new[1:] & (kind[1:] == kind[:-1])
            twin[0] = lasts is not None and not new[0] and kind[0] == lasts[0]
            if places is None:
                if twin[0]:
                    marks[lasts[1], distance] = True
                marks[item[twin], distance] = True
                marks[item[:-1][twin[1:]], distance] = True
            else:
                group = np.cumsum(~twin) - (not twin[0])
                leads = np.minimum.reduceat(places[item], np.flatnonzero(np.diff(group, prepend=-1)))
                if twin[0]:
                    # The group began in the block before: one of the two leads is a later copy.
                    marks[item_at[max(lead, leads[0])], distance] = True
                    leads[0] = min(lead, leads[0])
                marks[item[places[item] != leads[group]], distance] = True
                lead = leads[-1]
            last, lasts, number = (byte[-1], before[-1]), (kind[-1], item[-1]), int(ids[-1])
            on = left_sizes[item] > distance
            if on.any():
                following.push(left[item[on], distance].astype(np.int16), rank[on], ids[on])
        queue = following


def _pack(start: np.ndarray, anchor: np.ndarray, count: np.ndarray) -> np.ndarray:
    return (start << 16) | (anchor << 8) | (count - 1)


def repeated_spans(docs: DataFrame, row: Column, text_col: str = "text", length: int = LENGTH,
                   k: int = ANCHOR_BYTES, keep_first: bool = False) -> DataFrame:
    """row, start, stop: byte ranges of repeated strings; ranges may overlap.

    ``row`` is a 64-bit key of the row; equal keys mean equal rows.  With
    ``keep_first``, the first of equal strings is left out, in the order of
    row keys and then of places in the text.
    """
    if not 0 < k <= length <= k + 255:
        raise ValueError("a window must hold an anchor at no more than 256 places")

    def cut(batches):
        for rows, texts in text_slices(batches):
            text, start, anchor, count, key, whole = segments(texts, length, k)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text)), pa.array(_pack(start, anchor, count)),
                 pa.array(key.view(np.int64)), pa.array(whole.view(np.int64))],
                names=["row", "place", "anchor", "whole"])

    texts = docs.select(row.alias("row"), docs[text_col].alias("text"))
    found = stored(texts.mapInArrow(cut, "row long, place long, anchor long, whole long"))
    groups = stored(found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .where("n > 1").select("anchor", "n", (F.col("low") != F.col("high")).alias("mixed")))
    shared = stored(join_groups(found, groups, ["anchor"]).drop("n"))
    # Without a first copy to keep, anchors whose segments are all equal need no further look.
    compared = shared if keep_first else shared.where("mixed")
    distinct = stored(compared.groupBy("anchor", "whole", "mixed").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "place")).alias("one")))
    equal = join_groups(compared, distinct.where("n > 1").select("anchor", "whole", "n", "one"),
                        ["anchor", "whole"])
    span = [F.col("row"), F.shiftright("place", 16).alias("start"),
            (F.shiftright("place", 16) + F.col("place").bitwiseAND(F.lit(255)) + length).alias("stop")]
    if keep_first:
        whole = equal.where(F.struct("row", "place") != F.col("one")).select(*span)
    else:
        whole = shared.where("NOT mixed").select(*span).union(equal.select(*span))

    # The sort decides for the copy it gets, unless all copies are to go anyway.
    single = F.lit(True) if keep_first else F.col("n") == 1
    asked = (distinct.where("mixed").groupBy(F.col("one.row").alias("asked_row"))
             .agg(F.collect_list(F.struct("anchor", "one.place", single.alias("single")))
                  .alias("asked")))

    def extract(batches):
        for rows, texts in text_slices(batches):
            lists = rows.column(2)
            items = lists.flatten()
            sizes = np.diff(lists.offsets.to_numpy())
            places = items.field("place").to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            starts = places >> 16
            stops = starts + (places & 255) + length
            cut_out = [texts[i][a:b] for i, a, b in
                       zip(owner.tolist(), starts.tolist(), stops.tolist())]
            yield pa.RecordBatch.from_arrays(
                [items.field("anchor"), rows.column(0).take(pa.array(owner)), items.field("place"),
                 items.field("single"), pa.array(cut_out, pa.binary())],
                names=["anchor", "row", "place", "single", "bytes"])

    pieces = (texts.join(broadcast_lists(stored(asked), "asked"), F.col("row") == F.col("asked_row"))
              .select("row", "text", "asked")
              .mapInArrow(extract, "anchor long, row long, place long, single boolean, bytes binary"))
    borders = pieces.repartition("anchor").mapInArrow(
        lambda batches: _sort_shard(batches, length, k, keep_first), "row long, start long, stop long")
    return whole.union(borders)


def _sort_shard(batches, length: int, k: int, keep_first: bool):
    """Spans of the repeated windows of one shard of segments; texts wait on disk."""
    reach = length - k
    with tempfile.TemporaryDirectory() as folder:
        names = [os.path.join(folder, x) for x in ("right", "left", "marks")]
        rows, places, singles, rights = [], [], [], []
        with open(names[0], "wb") as right_file, open(names[1], "wb") as left_file:
            for batch in batches:
                if not batch.num_rows:
                    continue
                place = batch.column(2).to_numpy()
                anchors = (place >> 8) & 255
                right, left = bytearray(), bytearray()
                for text, at in zip(batch.column(4).to_pylist(), anchors.tolist()):
                    right += text[at:at + length].ljust(length, b"\0")
                    left += text[:at][::-1].ljust(reach, b"\0")
                right_file.write(right)
                left_file.write(left)
                rows.append(batch.column(1).to_numpy())
                places.append(place)
                singles.append(batch.column(3).to_numpy(zero_copy_only=False))
                rights.append(np.minimum(length, (place & 255) + length - anchors))
        if not rows:
            return
        row, place, single, right_sizes = map(np.concatenate, (rows, places, singles, rights))
        n, anchors = len(row), (place >> 8) & 255
        marks = np.memmap(names[2], bool, "w+", shape=(n, reach + 1))
        left = np.memmap(names[1], np.uint8, "r", shape=(n, reach)) if reach else \
            np.zeros((n, 0), np.uint8)
        places = np.argsort(np.lexsort((place, row))) if keep_first else None
        repeated_windows(np.memmap(names[0], np.uint8, "r", shape=(n, length)), right_sizes, left,
                         anchors, marks, folder, places=places)
        for at in range(0, n, 50_000):
            item, distance = np.nonzero(marks[at:at + 50_000] & single[at:at + 50_000, None])
            item += at
            new = np.ones(len(item) + 1, bool)
            new[1:-1] = (item[1:] != item[:-1]) | (distance[1:] != distance[:-1] + 1)
            first, last = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
            origin = (place[item[first]] >> 16) + anchors[item[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[item[first]]), pa.array(origin - distance[last]),
                 pa.array(origin - distance[first] + length)], names=["row", "start", "stop"])


def keep_outside(text: bytes, spans) -> bytes:
    """The bytes outside the merged ranges."""
    if not spans:
        return text
    return b"".join(text[a:b] for a, b in zip([0, *spans[1]], [*spans[0], len(text)]))


def repeat_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  length: int = LENGTH, k: int = ANCHOR_BYTES) -> DataFrame:
    """What the removal of repeated strings leaves of every document.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    ranges) and ``kept_sha256``.  Texts are UTF-8 bytes, null is empty.  A
    repeated row repeats its strings, so all copies of a long row are emptied.
    """
    def run(batches):
        for rows, texts in text_slices(batches):
            spans = list(spans_of(rows.column(2)))
            kept = [keep_outside(t, s) for t, s in zip(texts, spans)]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([len(t) - len(x) for t, x in zip(texts, kept)], pa.int64()),
                 pa.array([len(s[0]) if s else 0 for s in spans], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in kept])],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    chosen = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return (with_spans(chosen, repeated_spans(chosen, row_key(chosen), "text", length, k))
            .mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, "
                             "kept_sha256 string")
            .withColumnRenamed("id", id_col))


def without_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH,
                    k: int = ANCHOR_BYTES, keep_first: bool = False) -> DataFrame:
    """``docs`` with repeated strings cut from the text; all rows and columns stay.

    With ``keep_first``, a string is cut only where it also starts in a row with
    a smaller key (a hash of all columns) or earlier in the same text, so one
    copy of a passage stays.  Equal rows have one key and keep the same parts.
    Where a cut splits a character, its remaining bytes go too.
    """
    def run(batches):
        for rows, texts in text_slices(batches, text_col):
            at = rows.schema.get_field_index(text_col)
            spans = spans_of(rows.column(rows.num_columns - 1))
            kept = [keep_outside(t, s).decode("utf-8", "ignore") for t, s in zip(texts, spans)]
            text = pa.array(kept, rows.schema.field(at).type, mask=np.array(
                rows.column(at).is_null().to_pylist(), bool))
            columns = [text if i == at else rows.column(i) for i in range(rows.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(columns, names=rows.schema.names[:-1])

    spans = repeated_spans(docs, row_key(docs), text_col, length, k, keep_first)
    return with_spans(docs, spans).mapInArrow(run, docs.schema)
