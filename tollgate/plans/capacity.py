"""How long requests would wait if the server queued them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators.ranking import rank_rows, ts_key
from tollgate.operators.scans import running
from tollgate.sources import Tables
from tollgate.sources.files import stored


def delivery_backlog(requests: DataFrame, per_minute: int = 100) -> DataFrame:
    """When a server that handles ``per_minute`` requests would start each of them.

    ``requests``: feed, seq and received_at.  They are handled one at a time, in
    order of received_at, feed and seq, and each takes the same time d.  The n-th
    request starts when it arrives, or when the last busy stretch lets it:
    at the highest of ``received_at + (n - m) * d`` over all requests m up to n.
    So n * d plus a running maximum gives every start, and no task works through
    the whole queue.
    """
    each = 60_000_000 // per_minute
    queue = requests.withColumn("at", ts_key(F.col("received_at")))
    queue = rank_rows(queue, [F.col("at"), F.col("feed"), F.col("seq")], F.col("at"), "place")
    queue = stored(queue.withColumn("free", F.col("at") - F.col("place") * each), "queue")
    x = running(queue, [], ["place"], highest={"latest_free": "free"})
    wait = F.col("latest_free") + F.col("place") * each - F.col("at")
    return x.withColumn("wait_us", wait).select(
        "feed", "seq", "received_at", F.timestamp_add("MICROSECOND", F.col("wait_us"), F.col("received_at")).alias("started_at"),
        "wait_us", F.ceil(F.col("wait_us") / each).cast("long").alias("ahead"))


def delivery_backlog_job(spark: SparkSession, root: str, per_minute: int = 100) -> DataFrame:
    t = Tables(spark, root)
    feeds = {"webhook": t.webhook_events, "checkout": t.checkout_confirmations, "access": t.access_requests}
    every = [df.select(F.lit(name).alias("feed"), "seq", "received_at") for name, df in feeds.items()]
    return delivery_backlog(every[0].union(every[1]).union(every[2]), per_minute)
