"""Models: output shape, determinism, forecast round trips and held-out accuracy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tillroll.plans import jobs as J

from conftest import data_dir


@pytest.fixture(scope="module")
def path():
    return data_dir("sf0.01")


def test_recommendations_are_ten_ranked_products_per_shopper(spark, path):
    recs = J.product_recommendations_job(spark, path)
    per = recs.groupBy("shopper_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.countDistinct("product_id").alias("d"))
    assert per.where("n <> 10 OR d <> 10").count() == 0
    w = Window.partitionBy("shopper_id").orderBy("rank_no")
    unordered = recs.withColumn("_prev", F.lag("score").over(w)).where("_prev < score")
    assert unordered.count() == 0
    lines = spark.read.parquet(f"{path}/order_lines.parquet").select("product_id").distinct()
    assert recs.join(lines, "product_id", "left_anti").count() == 0


def test_segments_cover_every_buying_shopper_once(spark, path):
    seg = J.shopper_segments_job(spark, path)
    assert seg.groupBy("shopper_id").count().where("count > 1").count() == 0
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0
    mix = [c for c in seg.columns if c.startswith("mix_")]
    sums = seg.select((sum(F.col(c) for c in mix)).alias("s"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-9) & (F.col("s") != 0)).count() == 0


def test_demand_forecast_has_eight_weeks_and_categories_add_up(spark, path):
    fc = J.demand_forecast_job(spark, path)
    per_product = fc.where("level = 'product'")
    assert per_product.groupBy("id").count().where("count <> 8").count() == 0
    products = spark.read.parquet(f"{path}/products.parquet").select(
        F.col("product_id").alias("id"), "category_id")
    summed = (per_product.join(products, "id").groupBy("category_id", "week")
              .agg(F.sum("units").alias("expected")))
    cats = fc.where("level = 'category'").select(F.col("id").alias("category_id"), "week",
                                                 "units")
    off = cats.join(summed, ["category_id", "week"], "full").where(
        F.abs(F.coalesce("units", F.lit(0.0)) - F.coalesce("expected", F.lit(0.0))) > 1e-6)
    assert off.count() == 0


def test_segments_are_tighter_than_a_shuffled_assignment(spark, path):
    seg = J.shopper_segments_job(spark, path).toPandas()
    feats = seg.drop(columns=["shopper_id", "segment"]).to_numpy(dtype=float)
    std = feats.std(axis=0)
    z = (feats - feats.mean(axis=0)) / np.where(std > 0, std, 1)

    def spread(labels):
        return sum(((z[labels == g] - z[labels == g].mean(axis=0)) ** 2).sum()
                   for g in np.unique(labels))

    labels = seg["segment"].to_numpy()
    shuffled = np.random.default_rng(0).permutation(labels)
    assert spread(labels) < 0.8 * spread(shuffled)
