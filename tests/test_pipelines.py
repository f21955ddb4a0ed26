"""Reading landed tables, writing tables to new folders, the batch entry points."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillroll.plans import jobs as J
from tillroll.plans import pipelines as PL
from tillroll.sources.sinks import TableExists, new_run_dir, write_table
from tillroll.sources.tables import (READ_RAW_TABLES_SQL, SchemaMismatch, read_raw_tables,
                                     read_table)

from conftest import DATA_ROOT, assert_same_rows, data_dir


def test_read_raw_tables_counts_and_schemas(spark, duck01):
    assert_same_rows(read_raw_tables(spark, data_dir("sf0.01")), duck01, READ_RAW_TABLES_SQL)


def test_schema_mismatch_is_reported_not_coerced(spark, scratch_dir):
    base = os.path.join(scratch_dir, "landed-wrong")
    # A deliberately mistyped copy of a landed table, made up for this test.
    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "features.parquet"))
    src.withColumn("feature_id", F.col("feature_id").cast("int")).write.parquet(
        os.path.join(base, "features.parquet"))
    row = read_raw_tables(spark, base, names=["features"]).first()
    assert row.schema_ok is False and row.row_count == src.count()
    with pytest.raises(SchemaMismatch):
        read_table(spark, base, "features")


def test_write_table_refuses_an_existing_folder(spark, scratch_dir):
    path = os.path.join(scratch_dir, "once")
    df = spark.range(5)
    write_table(df, path)
    with pytest.raises(TableExists):
        write_table(df, path)
    assert spark.read.parquet(path).count() == 5
    assert not [n for n in os.listdir(scratch_dir) if n.startswith("once._staging")]


def test_write_shop_tables_counts(spark, duck01):
    assert_same_rows(J.write_shop_tables_job(spark, data_dir("sf0.01")), duck01,
                     PL.WRITE_SHOP_TABLES_SQL)


def test_written_tables_keep_declared_types(spark):
    out = new_run_dir(spark, prefix="typed")
    PL.write_shop_tables(spark, os.path.join(DATA_ROOT, "odd"), out)
    lines = spark.read.parquet(os.path.join(out, "order_lines"))
    assert dict(lines.dtypes) == {"item_id": "bigint", "order_id": "bigint",
                                  "product_id": "bigint", "quantity": "int",
                                  "ingested_at": "timestamp_ntz"}


def test_nightly_refresh_writes_every_step(spark):
    listed = J.nightly_shop_refresh_job(spark, data_dir("sf0.001")).collect()
    steps = {r.step for r in listed}
    assert steps == {"validation", "orders", "prices", "derived", "reports"}
    by_name = {(r.step, r.table_name): r.row_count for r in listed}
    assert by_name[("reports", "best_sellers")] == 3
    assert by_name[("prices", "products")] == spark.read.parquet(
        os.path.join(data_dir("sf0.001"), "products.parquet")).count()
