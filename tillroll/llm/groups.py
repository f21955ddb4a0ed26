"""Joining rows with one row per group when a few groups hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 1_000


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], count: str = "n") -> DataFrame:
    """``rows`` joined with ``groups``, which has the size of each group of rows in ``count``.

    A group with more than a thousandth of all counted rows is hot.  There are
    fewer than a thousand of them, whatever the size of the data, so their rows
    meet them in a broadcast join and stay where they are.  The others are
    shuffled, and none of them can fill a task.  Both inputs are read twice and
    should be stored.
    """
    total = groups.agg(F.coalesce(F.sum(count), F.lit(0))).first()[0]
    hot = F.col(count) * PARTS > total
    most = F.broadcast(groups.where(hot))
    rest = rows.join(F.broadcast(groups.where(hot).select(*on)), on, "left_anti")
    return rows.join(most, on).unionByName(rest.join(groups.where(~hot), on))
