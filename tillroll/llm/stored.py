"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import cut_lineage


def stored(df: DataFrame, by: str | None = None) -> DataFrame:
    """``df`` written once in the shared folder and read back, see :func:`cut_lineage`."""
    return cut_lineage(df, by)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
