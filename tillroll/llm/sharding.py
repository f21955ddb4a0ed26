"""Sharding by a hierarchical weighted hash tree, in DataFrame functions only.

A cluster is a tree of regions, racks and shards with weights.  A row descends
it: at each level every child draws a number from a hash of the row's key and
the child's name, scaled by the child's weight, and the highest draw wins.
Children receive rows in proportion to their weights, the key alone decides,
and a changed weight moves rows only into or out of the subtree it belongs to.
A shard added as a region of its own takes rows only into itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

SLOT_ROWS = 5_000


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  A shard has a number, others have children."""

    name: str
    weight: float = 1.0
    shard: int | None = None
    children: tuple["Node", ...] = ()

    @property
    def total(self) -> float:
        """The weight of the shards below, each scaled by the weights above it."""
        return self.weight * (sum(c.total for c in self.children) if self.children else 1.0)


def cluster(shards: int, regions: int = 2, racks: int = 2, added: int = 0) -> Node:
    """``shards`` equal shards over regions and racks, and ``added`` later ones.

    Each added shard becomes a region of its own, so it takes rows only into
    itself.
    """
    if shards < 1 or regions < 1 or racks < 1:
        raise ValueError("a cluster needs at least one region, rack and shard")
    places: dict[int, dict[int, list[Node]]] = {}
    for n in range(shards):
        region = n * regions // shards
        rack = (n * regions * racks // shards) % racks
        places.setdefault(region, {}).setdefault(rack, []).append(Node(f"shard {n}", shard=n))
    tree = [Node(f"region {r}", children=tuple(
        Node(f"region {r} rack {k}", children=tuple(found)) for k, found in sorted(inner.items())))
        for r, inner in sorted(places.items())]
    tree += [Node(f"added region {n}", children=(Node(f"added rack {n}", children=(
        Node(f"shard {n}", shard=n),)),)) for n in range(shards, shards + added)]
    return Node("cluster", children=tuple(tree))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard number that ``key`` descends to; null keys share one shard."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.children) == 1:
        return shard_of(key, tree.children[0])

    def draw(child: Node) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(child.name)), 11)
        return F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(child.total)

    draws = [(child, draw(child)) for child in tree.children if child.total > 0]
    best = F.greatest(*[d for _, d in draws]) if len(draws) > 1 else draws[0][1]
    choice = None
    for child, value in draws[:-1]:
        met = value == best
        choice = F.when(met, shard_of(key, child)) if choice is None else \
            choice.when(met, shard_of(key, child))
    last = shard_of(key, draws[-1][0])
    return last if choice is None else choice.otherwise(last)


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document goes: shard, slot and the shard in a grown cluster.

    Returns the id, ``size`` (bytes of the text plus 1; 1 for a null text),
    ``text_crc32`` (of the empty text for null), ``law`` ('key': the id and
    the cluster decide), ``shard``, ``slot`` (0, 1, 2, ... within the shard)
    and ``grown_shard`` (null without ``grown``).

    Slots need no sort of a whole shard: rows fall into small hash cells, one
    count per cell gives its first slot, and rows are numbered within cells.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    cells = max(1, docs.count() // SLOT_ROWS)
    placed = cut_lineage(rows.select(
        "*", shard_of(F.col("id"), tree).alias("shard"),
        (shard_of(F.col("id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        F.pmod(F.xxhash64("id", "text_crc32", "size"), F.lit(cells)).alias("cell")))
    sizes = placed.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(within) - 1)
            .join(firsts, ["shard", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", F.lit("key").alias("law"),
                    "shard", (F.col("first") + F.col("place")).cast("long").alias("slot"),
                    "grown_shard"))
