"""Ranges to remove from texts: merging them and attaching them to their rows.

Ranges are [start, stop) in whatever unit the caller counts.  A row is named by
a 64-bit hash of all its columns, so equal rows share their ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored, unused

BROADCAST_ITEMS = 2_000_000
APART = np.int64(1) << 40


def row_key(docs: DataFrame):
    """The 64-bit key of a row of ``docs``."""
    return F.xxhash64(*[docs[c] for c in docs.columns])


def broadcast_lists(df: DataFrame, lists: str) -> DataFrame:
    """``df`` with a broadcast hint if its rows and list items are few enough."""
    rows, items = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(lists)), F.lit(0))).first()
    return F.broadcast(df) if rows + items <= BROADCAST_ITEMS else df


def merge(owner: np.ndarray, start: np.ndarray, stop: np.ndarray):
    """The ranges with touching and overlapping ones joined, ordered by owner and start."""
    order = np.lexsort((start, owner))
    owner = owner[order]
    start, reach = start[order] + owner * APART, np.maximum.accumulate(stop[order] + owner * APART)
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = start[1:] > reach[:-1]
    owner, start, reach = owner[new[:-1]], start[new[:-1]], reach[new[1:]]
    return owner, start - owner * APART, reach - owner * APART


def merged_spans(spans: DataFrame) -> DataFrame:
    """row, starts, stops: the merged ranges of every row from (row, start, stop)."""
    def run(batches):
        for batch in batches:
            lists = batch.column(1)
            items = lists.flatten()
            owner = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            owner, start, stop = merge(owner, items.field("start").to_numpy(),
                                       items.field("stop").to_numpy())
            offsets = pa.array(np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(offsets, pa.array(start)),
                 pa.ListArray.from_arrays(offsets, pa.array(stop))], names=["row", "starts", "stops"])

    return (spans.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
            .mapInArrow(run, "row long, starts array<long>, stops array<long>"))


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` and a further last column: the merged ranges of the row, or null."""
    row = unused(docs, "span_row")
    name = unused(docs, "spans")
    found = stored(merged_spans(spans).select(F.col("row").alias(row),
                                              F.struct("starts", "stops").alias(name)))
    return (docs.join(broadcast_lists(found, f"{name}.starts"), row_key(docs) == F.col(row), "left")
            .select(*[docs[c] for c in docs.columns], F.col(name)))


def spans_of(column: pa.StructArray):
    """(starts, stops) of each row, or None where there are none."""
    lists = [column.field(i) for i in (0, 1)]
    offsets, values = [x.offsets.to_numpy() for x in lists], [x.values.to_numpy() for x in lists]
    for i, valid in enumerate(column.is_valid().to_pylist()):
        yield tuple(v[o[i]:o[i + 1]].tolist() for o, v in zip(offsets, values)) if valid else None
