"""Abandoned carts, watched while the clickstream arrives.

A cart is abandoned when its visitor neither orders nor returns to the cart
for a day. Two cart hits on one calendar day are less than a day apart, so
only a visitor's last cart hit of a day can be abandoned, and whether it was
follows from five times: the day's last cart, checkout and order hits, and
the next day's first cart and order hits. These are all that the checkpointed
state holds per visitor and day, however many hits there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import SECONDS_PER_DAY, ascii_lower
from tidemark.operators.traffic import known_visitor
from tidemark.session import run_folder
from tidemark.sources.layers import read_table
from tidemark.streaming.sources import run_to_end, table_stream

KEY = ("visid_high", "visid_low", "day")
LASTS = ("last_cart", "last_checkout", "last_order", "latest_hit")
FIRSTS = ("next_cart", "next_order")
UPDATES = T.StructType([T.StructField(c, T.LongType()) for c in (*KEY, *LASTS, *FIRSTS, "batch_id")])


def cart_times(hits: DataFrame) -> DataFrame:
    """What each hit says about its visitor's day and the day before, and about how far the feed has come.

    The feed's progress is kept under a NULL visitor and day; it counts every hit.
    """
    page = ascii_lower(F.trim(F.col("pagename")))
    time = F.col("hit_time_gmt")
    day = F.floor(time / SECONDS_PER_DAY)
    cart, checkout = F.when(page.isin("cart", "checkout"), time), F.when(page == "checkout", time)
    order = F.when(page == "order confirmation", time)

    def row(**values):
        return F.struct(*[values.get(c, F.lit(None)).cast("bigint").alias(c) for c in (*KEY, *LASTS, *FIRSTS)])

    visitor = {"visid_high": F.col("visid_high"), "visid_low": F.col("visid_low")}
    progress = row(latest_hit=time)
    own_day = row(**visitor, day=day, last_cart=cart, last_checkout=checkout, last_order=order)
    day_before = row(**visitor, day=day - 1, next_cart=cart, next_order=order)
    matters = known_visitor() & F.coalesce(cart, order).isNotNull()
    return hits.select(F.inline(F.when(matters, F.array(progress, own_day, day_before)).otherwise(F.array(progress))))


def watch_carts(hits: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Follow a stream of hits and append the changed times of each micro-batch to ``sink_path``.

    Late hits of any age still count, so no state is dropped. A micro-batch
    that is repeated after a stop appends the same times under the same number.
    """
    times = cart_times(hits).groupBy(*KEY).agg(
        *[F.max(c).alias(c) for c in LASTS], *[F.min(c).alias(c) for c in FIRSTS]
    )

    def append_times(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(sink_path)

    run_to_end(
        times.writeStream.outputMode("update").foreachBatch(append_times).option("checkpointLocation", checkpoint)
    )


def abandoned_carts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The carts abandoned so far, one row each; may be read at any time while the stream runs.

    A cart appears once the feed has passed its day of grace, and disappears
    again if a late hit shows that its visitor came back or ordered.
    """
    updates = read_table(spark, sink_path, UPDATES)
    now = updates.agg(F.max("latest_hit")).first()[0]
    times = updates.where(F.col("day").isNotNull()).groupBy(*KEY).agg(
        F.max_by(F.struct(*LASTS, *FIRSTS), "batch_id").alias("t")
    ).select(*KEY, "t.*")
    cart, grace_end = F.col("last_cart"), F.col("last_cart") + SECONDS_PER_DAY
    came_back = [F.col("last_order") >= cart, F.col("next_order") <= grace_end, F.col("next_cart") <= grace_end]
    kept_away = ~F.greatest(*[F.coalesce(c, F.lit(False)) for c in came_back])
    return times.where(cart.isNotNull() & kept_away & (grace_end < F.lit(now).cast("bigint"))).select(
        "visid_high",
        "visid_low",
        cart.alias("abandoned_at"),
        F.when(F.col("last_checkout") == cart, "checkout").otherwise("cart").alias("last_page"),
    )


def streaming_abandoned_carts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Watch the clickstream for carts left without an order, and return those abandoned by its end."""
    run = root or run_folder(spark, "stream-carts")
    sink = f"{run}/gold/cart_times"
    watch_carts(table_stream(spark, source_dir, "hit_feed"), sink, f"{run}/checkpoints/carts")
    return abandoned_carts(spark, sink)


# Reference SQL (DuckDB, over views named after the source tables).
STREAMING_ABANDONED_CARTS_SQL = """
WITH h AS (
    SELECT DISTINCT visid_high, visid_low, hit_time_gmt AS t,
           translate(trim(pagename, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS page
    FROM hit_feed WHERE visid_high IS NOT NULL AND visid_low IS NOT NULL),
c AS (SELECT visid_high, visid_low, t, max(page) AS page FROM h WHERE page IN ('cart', 'checkout') GROUP BY ALL)
SELECT visid_high, visid_low, t AS abandoned_at, page AS last_page FROM c
WHERE t + 86400 < (SELECT max(hit_time_gmt) FROM hit_feed)
  AND NOT EXISTS (SELECT 1 FROM h o WHERE o.visid_high = c.visid_high AND o.visid_low = c.visid_low
                  AND o.page = 'order confirmation' AND o.t BETWEEN c.t AND c.t + 86400)
  AND NOT EXISTS (SELECT 1 FROM c n WHERE n.visid_high = c.visid_high AND n.visid_low = c.visid_low
                  AND n.t > c.t AND n.t <= c.t + 86400)
"""
