"""Order totals and payment alerts, kept up to date as the order feeds arrive.

Both keep one row per order in Spark's state store and write only the orders
that a batch touches.  See :mod:`.feeds` for how outputs survive a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.columns import is_paid, line_value
from ..operators.orders import RECOMPUTE_ORDER_TOTALS_SQL
from ..schema import UNPAID_STATUS
from ..session import broadcast_small
from .feeds import BATCH_COLUMN, StreamSettings, _batch_writer, newest_per_key, read_change_log

PAYMENT_HOURS = 7 * 24
LATE_HOURS = 2 * 24


# ---------------------------------------------------------------- order totals
def start_order_totals(headers: DataFrame, lines: DataFrame, products: DataFrame,
                       settings: StreamSettings) -> StreamingQuery:
    """Add every new line to the total of its order, at catalogue prices.

    An item counts once, in whatever batch it comes first; a resent one adds
    nothing.  The state holds the item ids seen and one running total per
    order, also for lines that come before their order.  An order appears in
    the output once its header is there, and again whenever its total or its
    header is touched.
    """
    prices = broadcast_small(products.select("product_id", "selling_price"))
    amounts = (lines.dropDuplicates(["item_id"]).join(prices, "product_id")
               .select("order_id", line_value(F.col("selling_price"), F.col("quantity")).alias("amount"),
                       F.lit(False).alias("placed")))
    totals = (headers.select("order_id", F.lit(None).cast("decimal(29,0)").alias("amount"),
                             F.lit(True).alias("placed"))
              .unionByName(amounts).groupBy("order_id")
              .agg(F.sum("amount").cast("decimal(38,0)").alias("total_price"), F.max("placed").alias("placed")))
    return settings.start(totals.where("placed").drop("placed").writeStream.outputMode("update")
                          .foreachBatch(_batch_writer(settings.out_dir)))


def read_order_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    return newest_per_key(read_change_log(spark, out_dir), "order_id", ["total_price"])


STREAM_ORDER_TOTALS_SQL = RECOMPUTE_ORDER_TOTALS_SQL


# -------------------------------------------------------------- payment alerts
def _late(late_hours: int) -> F.Column:
    return F.col("ingested_at") > F.col("updated_at") + F.expr(f"INTERVAL {late_hours} HOURS")


def start_late_changes(headers: DataFrame, settings: StreamSettings,
                       late_hours: int = LATE_HOURS) -> StreamingQuery:
    """Write the order changes that arrive too late for the alerts to a side table."""
    return settings.start(headers.where(_late(late_hours)).writeStream.format("parquet")
                          .outputMode("append").option("path", settings.out_dir))


def start_payment_alerts(headers: DataFrame, settings: StreamSettings,
                         payment_hours: int = PAYMENT_HOURS,
                         late_hours: int = LATE_HOURS) -> StreamingQuery:
    """Report each order once when it has waited too long for its payment.

    The clock is the latest arrival so far.  An order is decided when the clock
    passes its due time plus the allowance for late changes: from then on, no
    change that is in time can move the due time or bring a payment before it,
    so an alert is final.  Orders that wait undecided are a table of their own,
    written anew with every batch; they leave it when they are decided, so it
    holds the unpaid orders of nine days, however long the stream runs.
    """
    base = settings.out_dir.rstrip("/")
    spark = headers.sparkSession
    waits = F.when(F.col("status_id") == UNPAID_STATUS, F.struct(
        F.col("updated_at").alias("waiting_since"), F.col("shopper_id")))
    orders = (headers.where(~_late(late_hours)).groupBy("order_id")
              .agg(F.min(waits).alias("first"),
                   F.min(F.when(is_paid(F.col("status_id")), F.col("updated_at"))).alias("paid_at"),
                   F.max("ingested_at").alias("seen_at")))
    due = F.col("waiting_since") + F.expr(f"INTERVAL {payment_hours} HOURS")
    decided_at = F.col("due_at") + F.expr(f"INTERVAL {late_hours} HOURS")

    def apply(batch: DataFrame, batch_id: int) -> None:
        def written(df: DataFrame, name: str) -> DataFrame:
            _batch_writer(f"{base}/{name}")(df, batch_id)
            return stored(df, name, batch_id)

        def stored(like: DataFrame, name: str, number: int) -> DataFrame:
            return spark.read.schema(like.schema).parquet(f"{base}/{name}/{BATCH_COLUMN}={number}")

        touched = written(batch.select("order_id", "first.*", "paid_at", "seen_at"), "touched")
        clock = touched.agg(F.max("seen_at").alias("clock"))
        before = None
        if batch_id:
            earlier = stored(clock, "clocks", batch_id - 1)
            before = earlier.first()["clock"]
            clock = clock.union(earlier).agg(F.max("clock").alias("clock"))
        now = written(clock, "clocks").first()["clock"]

        waiting = touched.withColumn("due_at", due).where(
            "waiting_since IS NOT NULL AND (paid_at IS NULL OR paid_at > due_at)")
        if before is not None:
            # What the clock had passed before was decided then.
            waiting = waiting.where(decided_at >= F.lit(before))
        waiting = waiting.select("order_id", "shopper_id", "waiting_since", "due_at")
        if batch_id:
            waiting = waiting.union(stored(waiting, "waiting", batch_id - 1)
                                    .join(touched, "order_id", "left_anti"))
        passed = F.coalesce(decided_at < F.lit(now), F.lit(False))
        written(waiting.where(passed), "alerts")
        written(waiting.where(~passed), "waiting")

    return settings.start(orders.writeStream.outputMode("update").foreachBatch(apply))


def read_payment_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_change_log(spark, f"{out_dir.rstrip('/')}/alerts").drop(BATCH_COLUMN)


STREAM_PAYMENT_ALERTS_SQL = """
WITH timely AS (SELECT * FROM shop_orders WHERE ingested_at <= updated_at + INTERVAL 48 HOUR),
waits AS (SELECT order_id, arg_min(struct_pack(s := shopper_id), updated_at).s AS shopper_id,
                 min(updated_at) AS waiting_since, min(updated_at) + INTERVAL 168 HOUR AS due_at
          FROM timely WHERE status_id = 2 GROUP BY order_id)
SELECT * FROM waits w
WHERE due_at + INTERVAL 48 HOUR < (SELECT max(ingested_at) FROM timely)
  AND NOT EXISTS (SELECT 1 FROM timely t WHERE t.order_id = w.order_id AND t.status_id IN (1, 3, 4, 5)
                  AND t.updated_at <= w.due_at)
"""
