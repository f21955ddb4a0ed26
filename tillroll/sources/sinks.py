"""Writing tables: declared types, new folders, no partial table under the final name.

A table is written to a staging folder next to its final one and renamed
into place only after Spark's write job has committed, so a reader never
sees a half-written table under the final name.  On HDFS and local disks a
folder rename is atomic; on object stores it is a copy, and a table format
with atomic commits should be used there instead.  Final folders are never
overwritten: each run writes to a new folder.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_SETTING = "tillroll.output.dir"


class TableExists(FileExistsError):
    """The final folder of a table already exists."""


class NoSharedFolder(RuntimeError):
    """A cluster has no folder that all of its machines can read and write."""


def output_root(spark: SparkSession) -> str:
    """Where jobs called without an explicit output folder write.

    The setting ``tillroll.output.dir`` if given, else the shared checkpoint
    folder (``spark.checkpoint.dir``), else the session's warehouse folder.
    On a cluster, a warehouse on the driver's own disk is refused: other
    machines would write to their own disks and read nothing back.
    """
    for key in (OUTPUT_DIR_SETTING, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not runs_on_one_machine(spark.sparkContext.master) and _filesystem(
            spark, warehouse)[0].getUri().getScheme() == "file":
        raise NoSharedFolder(f"set {OUTPUT_DIR_SETTING} or spark.checkpoint.dir to a folder that "
                             f"all executors share; {warehouse} is on one machine")
    return warehouse.rstrip("/")


def runs_on_one_machine(master: str) -> bool:
    """True for Spark's local mode, where driver and executors share every folder."""
    return master == "local" or master.startswith("local[")


def new_run_dir(spark: SparkSession, root: str | None = None, prefix: str = "run") -> str:
    """A fresh folder name under ``root`` for one run's outputs."""
    return f"{(root or output_root(spark)).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def with_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast to the declared column types, in declared order; names must all be present."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the declared schema: {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application has made."""
    fs, hpath = _filesystem(spark, path)
    fs.delete(hpath, True)


def write_table(df: DataFrame, path: str, schema: T.StructType | None = None,
                staging_dir: str | None = None) -> str:
    """Write ``df`` as Parquet to the new folder ``path``; returns the path.

    Raises :class:`TableExists` if ``path`` exists.  The data goes to a
    staging folder first (beside ``path``, or in ``staging_dir``) and is
    renamed into place after the write commits.
    """
    spark = df.sparkSession
    fs, final = _filesystem(spark, path)
    if fs.exists(final):
        raise TableExists(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    token = uuid.uuid4().hex[:12]
    staging_path = (f"{staging_dir.rstrip('/')}/{name}-{token}" if staging_dir
                    else f"{path.rstrip('/')}._staging-{token}")
    out = with_schema(df, schema) if schema is not None else df
    out.write.mode("errorifexists").parquet(staging_path)
    _, staging = _filesystem(spark, staging_path)
    fs.mkdirs(final.getParent())
    if not fs.rename(staging, final):
        raise OSError(f"could not move {staging_path} to {path}")
    return path


def written_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """table_name, row_count of tables already written, read back from their folders."""
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name, p in written.items()]
    return reduce(DataFrame.unionByName, frames)
