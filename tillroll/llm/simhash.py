"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

1. Every text becomes a 64-bit fingerprint: the majority vote of the hashes
   of its word shingles.  Documents with equal fingerprints collapse to one
   row before anything else, so large groups of copies cost nothing further.
2. Fingerprints within two bits differ in at most two of their eight bytes.
   Each fingerprint therefore joins 28 buckets, one for every choice of six
   equal bytes, and no close pair is missed.  A bucket holds at most 65,536
   fingerprints, whatever the size of the corpus, because only 16 bits are
   free in it.
3. Within a bucket, a table of Hamming distances to fixed reference
   fingerprints (pivots) sorts out the pairs: by the triangle inequality,
   close fingerprints have close distances to every pivot.  Pairs whose
   largest coordinate difference is above the limit are discarded and the
   survivors verified bit by bit.
4. Connected components over the links give each document its group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import cut_lineage
from .stored import unused
from .texts import text_slices

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
VOTE_ROWS = 65_536
PIVOTS = np.random.Generator(np.random.PCG64(11)).integers(0, 2**64, 16, dtype=np.uint64)
MAX_BITS = 2


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of one text; 0 without words.

    A bit is 1 if it is set in more than half of the shingle hashes.  A text
    with fewer words than a shingle has one shingle, all of its words.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in
                          zip(starts[:len(words) - k + 1].tolist(), ends[k - 1:].tolist())),
                         np.uint64, len(words) - k + 1)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTE_ROWS):
        part = hashes[at:at + VOTE_ROWS].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """id, text_hash, fingerprint (signed 64-bit) of every row of ``docs``."""
    def run(batches):
        for rows, texts in text_slices(batches):
            bits = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(bits.view(np.int64))],
                names=["id", "text_hash", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = docs[text_col]
    return (docs.select(docs[id_col].alias("id"), text.alias("text"),
                        F.xxhash64(text).alias("text_hash"))
            .mapInArrow(run, f"id {kind}, text_hash long, fingerprint long"))


def _byte_choices() -> list[tuple[int, int, int]]:
    """(first free byte, second free byte, mask of the six bytes that must agree)."""
    return [(p, q, ~((0xFF << 8 * p) | (0xFF << 8 * q)) & 0xFFFFFFFFFFFFFFFF)
            for p, q in combinations(range(8), 2)]


def _close_pairs(values: np.ndarray, bucket: np.ndarray, max_bits: int):
    """Pairs of one bucket within ``max_bits``, found through the pivot table."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    values, bucket, table = values[order], bucket[order], table[order]
    near = np.arange(len(values))
    step = 1
    while len(near):
        near = near[near + step < len(values)]
        other = near + step
        # Sorted by the first pivot: once out of reach, later rows are too.
        reach = (bucket[near] == bucket[other]) & (table[other, 0] - table[near, 0] <= max_bits)
        near, other = near[reach], other[reach]
        alike = np.abs(table[near] - table[other]).max(axis=1, initial=0) <= max_bits
        a, b = values[near[alike]], values[other[alike]]
        close = np.bitwise_count(a ^ b) <= max_bits
        if close.any():
            yield a[close], b[close]
        step += 1


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """a, b: all pairs of distinct fingerprints at most ``max_bits`` (up to 2) apart.

    ``prints`` has one column of distinct signed 64-bit fingerprints.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("buckets of six equal bytes find pairs up to two bits apart")
    value = F.col(prints.columns[0])
    signed = lambda mask: mask - 2**64 if mask >= 2**63 else mask
    keys = [F.struct(F.lit(i).alias("choice"), value.bitwiseAND(F.lit(signed(m))).alias("agree"))
            for i, (_, _, m) in enumerate(_byte_choices())]
    # Spread first: every fingerprint becomes 28 rows.  By a hash of the value: Spark would leave out
    # a shuffle by the value itself, which already deals the distinct values to a few merged tasks.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (prints.repartition(tasks, F.xxhash64(value)).select(value.alias("value"), F.explode(F.array(*keys)).alias("key"))
               .groupBy("key.choice", "key.agree").agg(F.collect_list("value").alias("members"))
               .where(F.size("members") > 1).select("members"))

    def run(batches):
        for batch in batches:
            lists = batch.column(0)
            sizes = np.diff(lists.offsets.to_numpy())
            values = lists.flatten().to_numpy().view(np.uint64)
            for a, b in _close_pairs(values, np.repeat(np.arange(len(sizes)), sizes), max_bits):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return buckets.mapInArrow(run, "a long, b long").distinct()


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """fingerprint, group: a group number for each fingerprint that has links."""
    distinct = prints.select("fingerprint").distinct()
    return (connected_components(fingerprint_links(distinct, max_bits))
            .select(F.col("node").alias("fingerprint"), F.col("component").alias("group")))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The id, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id among the documents reachable over
    links of at most ``max_bits`` differing bits.  Texts without words share
    fingerprint zero and are linked like any other.  Null ids never become a
    component id; a group without any other id has a null one.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("low"))
    grouped = cut_lineage(least.join(_groups(prints, max_bits), "fingerprint", "left")
                          .withColumn("group", F.coalesce("group", "fingerprint")))
    lows = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    named = grouped.join(lows, "group").select("fingerprint", "component_id")
    return (prints.join(named, "fingerprint")
            .select(F.col("id").alias(id_col),
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The row with the smallest id of each near-duplicate group, all columns kept.

    Equal rows that repeat an id count as copies, so one of them stays.  A row
    without an id is kept only if no member of its group has one.
    """
    prints = cut_lineage(fingerprints(docs, id_col, text_col, shingle_words))
    row = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    least = prints.groupBy("fingerprint").agg(F.min(row).alias("row"), F.count("*").alias("n"))
    keepers = (least.join(_groups(prints, max_bits), "fingerprint", "left")
               .groupBy(F.coalesce("group", "fingerprint")).agg(F.min("row").alias("row"))
               .select("row.id", "row.text_hash"))
    times = prints.groupBy(F.col("id").alias("of"), F.col("text_hash").alias("hash")).agg(
        F.count("*").alias("times"))
    keep_id, keep_hash, copies = (unused(docs, c) for c in ("keep_id", "keep_hash", "copies"))
    keepers = cut_lineage(
        keepers.join(times, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("hash")))
        .select(F.col("id").alias(keep_id), F.col("text_hash").alias(keep_hash),
                F.col("times").alias(copies)))
    kept = docs.join(keepers, docs[id_col].eqNullSafe(F.col(keep_id))
                     & (F.xxhash64(docs[text_col]) == F.col(keep_hash)))
    single = kept.where(F.col(copies) == 1).select(*[docs[c] for c in docs.columns])
    if keepers.where(F.col(copies) > 1).limit(1).count():
        repeated = (kept.where(F.col(copies) > 1).dropDuplicates([keep_id, keep_hash])
                    .select(*docs.columns))
        return single.unionByName(repeated)
    return single
