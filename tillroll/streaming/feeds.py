"""Continuous ingest of the shop feeds with Structured Streaming.

Every job reads a landed feed as a file stream (new files in the table's
folder are new data), keeps its progress and operator state in a checkpoint
folder, and can be stopped and restarted at any batch boundary.

Outputs are written so that a re-run micro-batch cannot duplicate rows:

* the clean lines table uses Spark's file sink, which commits each batch
  exactly once through its metadata log;
* the price log is written batch by batch, next to the prices that the
  following batch starts from;
* keyed tables that change over time (current order status, first orders,
  running counts) are change logs: each micro-batch writes the rows it
  changed to its own ``batch_id=N`` folder, written once (a replayed batch
  finds its folder in place and writes nothing), and the current table is
  the newest row per key.
  Writing only the changed keys keeps every batch's write proportional to
  the batch, not to the table.

Other per-key state lives in Spark's state store (checkpointed with the
query), so no batch has to re-read the whole history to update a key.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.feeds import SQL_PRELUDE, current_headers
from ..operators.ingest import PLACE_ORDERS_SQL, admit_orders, decide_orders
from ..operators.prices import PRICE_LOG_SQL, capture_price_changes
from ..schema import TABLES
from ..session import SCALE_SETTINGS
from ..sources.sinks import new_run_dir, table_exists, write_table
from ..sources.tables import require_schema

BATCH_COLUMN = "batch_id"
STATE_SETTINGS = {k: v for k, v in SCALE_SETTINGS.items() if k.startswith("spark.sql.streaming.stateStore.")}


def stream_table(spark: SparkSession, source: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A landed table read as a stream of its files, with the declared schema.

    ``source`` is the folder of the landed table itself or the folder that
    holds ``<name>.parquet``.  ``files_per_batch`` caps a micro-batch.  Files
    in place at the start must carry the declared schema.
    """
    path = source if os.path.basename(source.rstrip("/")).startswith(name) else (
        f"{source.rstrip('/')}/{name}.parque[t]")
    require_schema(spark.read.parquet(path), name)
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass
class StreamSettings:
    """Where a streaming job keeps its output and progress, and how it triggers."""

    out_dir: str
    checkpoint_dir: str
    available_now: bool = True       # process what is there, then stop
    processing_time: str | None = None  # else: run continuously at this interval

    def start(self, writer) -> StreamingQuery:
        # A new stream keeps its state on disk in any session; a restarted one goes on as its checkpoint says.
        for key, value in STATE_SETTINGS.items():
            SparkSession.active().conf.set(key, value)
        writer = writer.option("checkpointLocation", self.checkpoint_dir)
        if self.processing_time:
            writer = writer.trigger(processingTime=self.processing_time)
        elif self.available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def _batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: write the batch once to ``path/batch_id=N``.

    The rows are staged under ``path/_staging`` (a folder readers skip) and
    renamed into place when complete.  A batch replayed after a restart
    carries the same rows as before, so a batch already in place is kept
    and the replay writes nothing.
    """
    base = path.rstrip("/")

    def write(df: DataFrame, batch_id: int) -> None:
        final = f"{base}/{BATCH_COLUMN}={batch_id}"
        if not table_exists(df.sparkSession, final):
            write_table(df, final, staging_dir=f"{base}/_staging")
    return write


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by :func:`_batch_writer`, with their ``batch_id``."""
    return spark.read.parquet(path)


def newest_per_key(changes: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The row of the highest batch per key: the current state of a change log."""
    return (changes.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(BATCH_COLUMN)).alias("_s"))
            .select(key, *[F.col(f"_s.{c}").alias(c) for c in cols]))


# ----------------------------------------------------------------- order lines
def start_order_lines(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Append each distinct line to the clean lines table exactly once.

    Copies of a line are identical rows, so the first delivery is kept and
    its ingestion time is the line's first one.  The set of seen item ids is
    operator state; the file sink commits each batch once.
    """
    out = (lines.dropDuplicates(["item_id"])
           .select("item_id", "order_id", "product_id", "quantity",
                   F.col("ingested_at").alias("first_ingested_at")))
    return settings.start(out.writeStream.format("parquet").outputMode("append")
                          .option("path", settings.out_dir))


def read_stream_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


# ---------------------------------------------------------------- order status
STATUS_COLUMNS = ["order_uuid", "shopper_id", "ordered_at", "status_id", "updated_at"]


def start_order_status(headers: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Keep every order's newest change; late rows with an older time change nothing."""
    current = headers.groupBy("order_id").agg(
        F.max_by(F.struct(*STATUS_COLUMNS), F.col("updated_at")).alias("_s"))
    changed = current.select("order_id", *[F.col(f"_s.{c}").alias(c) for c in STATUS_COLUMNS])
    return settings.start(changed.writeStream.outputMode("update")
                          .foreachBatch(_batch_writer(settings.out_dir)))


def read_order_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return newest_per_key(read_change_log(spark, out_dir), "order_id", STATUS_COLUMNS)


# ---------------------------------------------------------------- first orders
def start_first_orders(headers: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Each shopper's earliest order (ties to the lower id), revised by late rows."""
    first = (headers.where(F.col("shopper_id").isNotNull() & F.col("ordered_at").isNotNull())
             .groupBy("shopper_id")
             .agg(F.min(F.struct("ordered_at", "order_id")).alias("_f"))
             .select("shopper_id", F.col("_f.order_id").alias("first_order_id"),
                     F.col("_f.ordered_at").alias("first_ordered_at")))
    return settings.start(first.writeStream.outputMode("update")
                          .foreachBatch(_batch_writer(settings.out_dir)))


def read_first_orders(spark: SparkSession, out_dir: str) -> DataFrame:
    return newest_per_key(read_change_log(spark, out_dir), "shopper_id",
                          ["first_order_id", "first_ordered_at"])


# ------------------------------------------------------- running best sellers
def start_running_best_sellers(lines: DataFrame, settings: StreamSettings) -> StreamingQuery:
    """Distinct lines and latest ingestion per product, updated every batch."""
    counts = (lines.dropDuplicates(["item_id"]).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("line_count"),
                   F.max("ingested_at").alias("last_ingested_at")))
    return settings.start(counts.writeStream.outputMode("update")
                          .foreachBatch(_batch_writer(settings.out_dir)))


def read_running_best_sellers(spark: SparkSession, out_dir: str) -> DataFrame:
    return newest_per_key(read_change_log(spark, out_dir), "product_id",
                          ["line_count", "last_ingested_at"])


# --------------------------------------------------------------- price history
def start_price_history(updates: DataFrame, products: DataFrame,
                        settings: StreamSettings) -> StreamingQuery:
    """Log every price assignment as updates stream in, in seq order.

    Each batch applies its updates to the prices the batch before has left,
    by the rules of the batch job, which also spreads the updates of a busy
    product over tasks.  It writes its part of the log and the new prices, one
    row per product, under its batch id, so a replay logs nothing twice and a
    restart goes on from the last prices.  Updates of unknown products are
    left out; a product listed since the start comes in with its own prices.
    """
    base = settings.out_dir.rstrip("/")
    listed = (products.where(F.col("product_id").isNotNull())
              .select("product_id", "delivery_price", "selling_price"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = listed
        if batch_id:
            before = batch.sparkSession.read.schema(listed.schema).parquet(
                f"{base}/prices/{BATCH_COLUMN}={batch_id - 1}")
            current = before.union(listed.join(before, "product_id", "left_anti"))
        batch = batch.persist()
        changes = capture_price_changes(current, batch)
        _batch_writer(f"{base}/log")(changes.log, batch_id)
        _batch_writer(f"{base}/prices")(changes.products, batch_id)
        batch.unpersist()

    return settings.start(updates.writeStream.foreachBatch(apply))


def read_price_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_change_log(spark, f"{out_dir.rstrip('/')}/log").drop(BATCH_COLUMN)


def read_current_prices(spark: SparkSession, out_dir: str, products: DataFrame) -> DataFrame:
    """The catalogue with the newest logged prices applied."""
    last = (read_price_history(spark, out_dir).groupBy("product_id")
            .agg(F.max_by(F.struct("delivery_price", "selling_price"), "seq").alias("_p")))
    return (products.join(last, "product_id", "left")
            .withColumn("delivery_price", F.when(F.col("_p").isNotNull(),
                                                 F.col("_p.delivery_price"))
                        .otherwise(F.col("delivery_price")))
            .withColumn("selling_price", F.when(F.col("_p").isNotNull(),
                                                F.col("_p.selling_price"))
                        .otherwise(F.col("selling_price")))
            .select(*products.columns))


# -------------------------------------------------------------- hourly revenue
LATE_ALLOWANCE_HOURS = 6


def start_hourly_revenue(lines: DataFrame, headers: DataFrame, products: DataFrame,
                         settings: StreamSettings,
                         allowance_hours: int = LATE_ALLOWANCE_HOURS) -> StreamingQuery:
    """Hourly line counts and revenue by order time, late lines set aside.

    The hour of a line is that of its order's ``ordered_at`` (current
    header, a static table joined to the stream).  A line counts if it
    arrived by the end of its hour plus the allowance; later lines go to the
    ``dropped_late`` side table.  Copies of a line share their arrival time,
    so they are removed within a watermark on arrival time, which keeps
    that state bounded.  Each batch writes its per-hour partial sums and its
    latest arrival.  An hour is emitted to ``final_hours`` once, by the batch
    in which that clock moves past the hour's deadline; a line that arrives
    exactly at the deadline still counts.
    """
    base = settings.out_dir.rstrip("/")
    hdr = (current_headers(headers, ["ordered_at"]).where(F.col("ordered_at").isNotNull())
           .select("order_id", F.date_trunc("hour", "ordered_at").alias("hour")))
    spark = lines.sparkSession
    # Reduced once per start, not again by every micro-batch.
    hdr = spark.read.parquet(write_table(hdr, new_run_dir(spark, base, "order_hours")))
    prices = products.select("product_id", "selling_price")
    deadline = F.col("hour") + F.expr(f"INTERVAL {allowance_hours + 1} HOURS")
    classified = (lines.withColumn("_arrival", F.col("ingested_at").cast("timestamp"))
                  .withWatermark("_arrival", "1 hour")
                  .dropDuplicatesWithinWatermark(["item_id"])
                  .where(F.col("quantity").isNotNull())
                  .join(hdr, "order_id").join(prices, "product_id")
                  .withColumn("late", F.col("ingested_at") > deadline))

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        partial = (batch.where(~F.col("late")).groupBy("hour")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum(F.col("selling_price") * F.col("quantity")).cast("decimal(38,0)")
                        .alias("revenue")))
        _batch_writer(f"{base}/partials")(partial, batch_id)
        _batch_writer(f"{base}/dropped_late")(
            batch.where(F.col("late")).select("item_id", "order_id", "product_id", "quantity",
                                              "ingested_at", "hour"), batch_id)
        _batch_writer(f"{base}/clocks")(batch.agg(F.max("ingested_at").alias("clock")), batch_id)
        batch.unpersist()
        clock, before = read_change_log(spark, f"{base}/clocks").agg(
            F.max(F.when(F.col(BATCH_COLUMN) <= batch_id, F.col("clock"))),
            F.max(F.when(F.col(BATCH_COLUMN) < batch_id, F.col("clock")))).first()
        if clock is None:
            return
        partials = read_change_log(spark, f"{base}/partials")
        # Hours whose deadline the clock passes in this batch close now; only
        # their partial sums are read (a filter on the hour, checked against
        # Parquet statistics, and on the batch folder).
        closing = (deadline < F.lit(clock)) & (
            F.lit(before).isNull() | (deadline >= F.lit(before)))
        final = (partials.where((F.col(BATCH_COLUMN) <= batch_id) & closing)
                 .groupBy("hour").agg(F.sum("lines").alias("lines"),
                                      F.sum("revenue").cast("decimal(38,0)").alias("revenue")))
        _batch_writer(f"{base}/final_hours")(final, batch_id)

    return settings.start(classified.writeStream.foreachBatch(apply))


def read_hourly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """hour, lines, revenue, dropped_late over everything processed so far."""
    base = out_dir.rstrip("/")
    counted = (read_change_log(spark, f"{base}/partials").groupBy("hour")
               .agg(F.sum("lines").alias("lines"),
                    F.sum("revenue").cast("decimal(38,0)").alias("revenue")))
    dropped = (read_change_log(spark, f"{base}/dropped_late").groupBy("hour")
               .agg(F.count(F.lit(1)).alias("dropped_late")))
    return (counted.join(dropped, "hour", "full")
            .select("hour", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    "revenue",
                    F.coalesce("dropped_late", F.lit(0)).cast("bigint").alias("dropped_late")))


# ------------------------------------------------------------------- helpers
def run_to_end(query: StreamingQuery, timeout_seconds: int | None = None) -> None:
    """Wait for an available-now query to finish and surface its error, if any."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------------
# Each stream's final result over the whole feed, in plain SQL (DuckDB).

STREAM_ORDER_LINES_SQL = """
SELECT item_id, any_value(order_id) AS order_id, any_value(product_id) AS product_id,
       any_value(quantity) AS quantity, min(ingested_at) AS first_ingested_at
FROM order_lines GROUP BY item_id
"""

STREAM_ORDER_STATUS_SQL = SQL_PRELUDE + """
SELECT order_id, order_uuid, shopper_id, ordered_at, status_id, updated_at FROM hdr
"""

STREAM_FIRST_ORDERS_SQL = """
SELECT shopper_id, arg_min(order_id, (ordered_at, order_id)) AS first_order_id,
       min(ordered_at) AS first_ordered_at
FROM shop_orders WHERE shopper_id IS NOT NULL AND ordered_at IS NOT NULL GROUP BY shopper_id
"""

STREAM_RUNNING_BEST_SELLERS_SQL = """
SELECT product_id, count(DISTINCT item_id) AS line_count, max(ingested_at) AS last_ingested_at
FROM order_lines GROUP BY product_id
"""

STREAM_PRICE_HISTORY_SQL = PRICE_LOG_SQL

STREAM_HOURLY_REVENUE_SQL = SQL_PRELUDE + """
SELECT hour, count(*) FILTER (WHERE NOT late) AS lines,
       CAST(sum(price * quantity) FILTER (WHERE NOT late) AS DECIMAL(38,0)) AS revenue,
       count(*) FILTER (WHERE late) AS dropped_late
FROM (SELECT date_trunc('hour', h.ordered_at) AS hour, l.quantity, p.selling_price AS price,
             l.ingested_at > date_trunc('hour', h.ordered_at) + INTERVAL 7 HOUR AS late
      FROM lines l JOIN hdr h USING (order_id) JOIN products p USING (product_id)
      WHERE h.ordered_at IS NOT NULL AND l.quantity IS NOT NULL)
GROUP BY hour
"""


# ------------------------------------------------------------- order admission
def start_place_orders(headers: DataFrame, lines: DataFrame, values: DataFrame,
                       shoppers: DataFrame, products: DataFrame, order_statuses: DataFrame,
                       category_features: DataFrame,
                       settings: StreamSettings) -> StreamingQuery:
    """Admit orders as headers, lines and values stream in, by the batch admission rules.

    The state store keeps each order whole: its current header, distinct
    lines and values.  A row of any of the three feeds brings its order back
    out of the state, and the order is decided again, so a late line can
    complete an order and a later change can reject it.  A batch therefore
    costs as much as the orders it touches.  Decisions and the rows of
    accepted orders are written under the batch id; :func:`read_order_decisions`
    and :func:`read_placed_orders` give the newest state.  Rows without an
    order id belong to no order and are left out.
    """
    base = settings.out_dir.rstrip("/")
    spark = headers.sparkSession

    def packed(feed: DataFrame, name: str) -> DataFrame:
        return (feed.where(F.col("order_id").isNotNull())
                .select("order_id", F.struct(*feed.columns).alias(name)))

    orders = (packed(headers, "header")
              .unionByName(packed(lines, "line"), allowMissingColumns=True)
              .unionByName(packed(values, "value"), allowMissingColumns=True)
              .groupBy("order_id")
              .agg(F.max_by("header", "header.updated_at").alias("header"),
                   F.collect_set("line").alias("lines"), F.collect_list("value").alias("values")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        def written(df: DataFrame, name: str) -> DataFrame:
            _batch_writer(f"{base}/{name}")(df, batch_id)
            return spark.read.schema(df.schema).parquet(f"{base}/{name}/{BATCH_COLUMN}={batch_id}")

        touched = written(batch, "touched")
        now = (touched.where("header IS NOT NULL").select("header.*"),
               touched.select(F.inline("lines")), touched.select(F.inline("values")))
        decisions = written(decide_orders(*now, shoppers, products, order_statuses,
                                          category_features), "decisions")
        admitted = admit_orders(decisions, *now, products)
        written(admitted.headers, "headers")
        written(admitted.lines, "lines")
        written(admitted.values, "values")

    return settings.start(orders.writeStream.outputMode("update").foreachBatch(apply))


def read_order_decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """order_id, accepted, reason, line_count: the newest decision per order."""
    return newest_per_key(read_change_log(spark, f"{out_dir.rstrip('/')}/decisions"),
                          "order_id", ["accepted", "reason", "line_count"])


def read_placed_orders(spark: SparkSession, out_dir: str, part: str) -> DataFrame:
    """The ``headers``, ``lines`` or ``values`` of the orders accepted now.

    An order's rows count only if its newest decision wrote them, so an order
    decided twice appears once and an order rejected later not at all.
    """
    base = out_dir.rstrip("/")
    accepted = (read_change_log(spark, f"{base}/decisions").groupBy("order_id")
                .agg(F.max(F.struct(BATCH_COLUMN, "accepted")).alias("_d"))
                .where("_d.accepted").select("order_id", f"_d.{BATCH_COLUMN}"))
    return (read_change_log(spark, f"{base}/{part}")
            .join(accepted, ["order_id", BATCH_COLUMN], "left_semi").drop(BATCH_COLUMN))


STREAM_PLACE_ORDERS_SQL = PLACE_ORDERS_SQL
