"""Reading the landed shop tables.

A landed table lives at ``<base>/<name>.parquet`` (a file or a folder of
files) in any store that Spark can read.  Its schema must equal the declared
one; a mismatch raises instead of being coerced, so a missing column is never
silently filled with NULL and a widened type is never silently narrowed.

Every file is checked once, when a table has landed: :func:`require_landed` and
:func:`read_raw_tables` do that.  Reports that open the table later compare only
the schema that Spark has read anyway, and start no job for it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import SIDE_FEEDS, TABLES

DECLARED = TABLES | SIDE_FEEDS
FILES_AT_ONCE = 16


class SchemaMismatch(ValueError):
    """A landed table's columns or types differ from its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def schema_differences(actual, declared) -> list[str]:
    """Human-readable differences between two schemas (names, order, types)."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got == want:
        return []
    diffs = []
    got_names = [n for n, _ in got]
    want_names = [n for n, _ in want]
    for n in want_names:
        if n not in got_names:
            diffs.append(f"missing column {n}")
    for n in got_names:
        if n not in want_names:
            diffs.append(f"extra column {n}")
    gt, wt = dict(got), dict(want)
    for n in want_names:
        if n in gt and gt[n] != wt[n]:
            diffs.append(f"column {n} is {gt[n]}, declared {wt[n]}")
    if not diffs:
        diffs.append(f"column order {got_names}, declared {want_names}")
    return diffs


def landed_differences(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Differences between the declared schema and any file of a landed table.

    Merging the schemas of all files, which Spark does in a distributed job,
    shows other types and further columns.  A column that some files lack stays
    hidden that way, so the second look counts the values of every column per
    file.  Only files with a column without any value are opened one by one.
    """
    path, declared = table_path(base_dir, name), DECLARED[name]
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path)
    except PySparkException as error:
        if error.getCondition() != "CANNOT_MERGE_SCHEMAS":
            raise
        return ["the types of a column differ between files"]
    diffs = schema_differences(merged.schema, declared)
    if diffs:
        return diffs
    per_file = merged.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        *[F.count(c).alias(c) for c in merged.columns])
    empty = " OR ".join(f"`{c}` = 0" for c in merged.columns)
    files = [r.file for r in per_file.where(empty).select("file").collect()]
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        found = pool.map(lambda f: schema_differences(spark.read.parquet(f).schema, declared), files)
        return sorted({difference for each in found for difference in each})


def require_landed(spark: SparkSession, base_dir: str, *names: str) -> None:
    """Raise unless every file of the named tables has the declared schema."""
    found = {name: landed_differences(spark, base_dir, name) for name in names}
    wrong = [f"{name}: {'; '.join(diffs)}" for name, diffs in found.items() if diffs]
    if wrong:
        raise SchemaMismatch(", ".join(wrong))


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """``df`` if the schema that Spark found is the declared one of table ``name``."""
    diffs = schema_differences(df.schema, DECLARED[name])
    if diffs:
        raise SchemaMismatch(f"{name}: " + "; ".join(diffs))
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table whose schema is the declared one."""
    return require_schema(spark.read.parquet(table_path(base_dir, name)), name)


@dataclass
class Shop:
    """The shop's tables as lazy DataFrames, read on first use.

    Tables may also be supplied directly (``Shop.of(spark, products=df, ...)``),
    which is how tests and the ingest jobs hand over new table states.
    """

    spark: SparkSession
    base_dir: str | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Shop":
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.base_dir is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Shop":
        """A new bundle with some tables swapped for new states."""
        merged = dict(self._frames)
        merged.update(frames)
        return Shop(self.spark, self.base_dir, merged)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DECLARED:
            raise AttributeError(name)
        return self.table(name)


def load_shop(spark: SparkSession, base_dir: str) -> Shop:
    """The shop whose landed tables lie in ``base_dir``."""
    return Shop(spark, base_dir)


def read_raw_tables(spark: SparkSession, base_dir: str, names=None) -> DataFrame:
    """table_name, row_count, schema_ok for every landed table, all of its files checked.

    Each table is read with the schema its files carry (nothing inferred
    from data, nothing filled in) and compared with the declared schema; the
    row counts are one aggregate per table, unioned into one result.
    """
    frames = []
    for name in names or TABLES:
        df = spark.read.parquet(table_path(base_dir, name))
        ok = not landed_differences(spark, base_dir, name)
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(ok).alias("schema_ok")))
    return reduce(DataFrame.unionByName, frames)


READ_RAW_TABLES_SQL = "\nUNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count, true AS schema_ok FROM {n}"
    for n in TABLES)
