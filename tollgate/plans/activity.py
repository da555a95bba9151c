"""Devices in use, from daily summaries that add up over any range of days.

Distinct counts of single days cannot be added, as most devices return the next
day.  So each client and day keeps a sketch of its devices.  Sketches merge
without the requests behind them, and a day that is written once is never
counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.plans.entitlement import device_key_index, governing_subscriptions, request_key
from tollgate.session import new_run_dir
from tollgate.sources import Tables
from tollgate.sources.sinks import write_table

#: A sketch has 2**14 registers: a standard error of 0.8 %, and 16 KB at most.
SKETCH_BITS = 14
WEEK, MONTH = 7, 30


def daily_summaries(requests: DataFrame, devices: DataFrame, clients: DataFrame) -> DataFrame:
    """Per client and day a sketch of the ``devices`` that sent requests, and the number of ``requests``.

    ``requests`` has one row per seq, ``clients`` the client of each device_id
    (null is a client of its own).  Requests without a date or a known device
    count nowhere.  They are counted by key and day before anything is joined,
    so a device that asks all day long is one row.
    """
    asked = requests.select(request_key(requests).alias("device_key"), F.to_date("received_at").alias("day"))
    asked = asked.where("device_key IS NOT NULL AND day IS NOT NULL").groupBy("device_key", "day").agg(F.count(F.lit(1)).alias("n"))
    known = asked.join(device_key_index(devices), "device_key").join(clients.select("device_id", "client_id"), "device_id")
    return known.groupBy("client_id", "day").agg(
        F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices"), F.sum("n").alias("requests"))


def devices_between(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per client how many different devices were in use from ``first_day`` to ``last_day``."""
    chosen = summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return chosen.groupBy("client_id").agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices"))


def active_devices(summaries: DataFrame, days: DataFrame) -> DataFrame:
    """Per client and each of ``days`` the devices in use that day and in the 7 and 30 days up to it.

    Clients have rows while they had a device in use in the last 30 days.  A
    client's rows are one a day at most, whatever its number of devices.
    """
    after = F.explode(F.sequence("day", F.date_add("day", MONTH - 1))).alias("day")
    reported = summaries.select("client_id", after).distinct().join(days.select("day").distinct(), "day")
    s = summaries.select(F.col("client_id").alias("__client"), F.col("day").alias("__day"), "devices", "requests")
    # Days with a summary stay in reach of later windows even if they are not reported.
    rows = reported.withColumn("reported", F.lit(True)).join(
        s, F.col("client_id").eqNullSafe(F.col("__client")) & (F.col("day") == F.col("__day")), "full")
    rows = rows.select(F.coalesce("client_id", "__client").alias("client_id"), F.coalesce("day", "__day").alias("day"),
                       "reported", "devices", "requests").withColumn("at", F.unix_date("day"))
    line = Window.partitionBy("client_id").orderBy("at")

    def within(length: int):
        return F.hll_sketch_estimate(F.hll_union_agg("devices").over(line.rangeBetween(1 - length, 0)))

    counts = rows.select("client_id", "day", "reported", F.hll_sketch_estimate("devices").alias("daily"),
                         within(WEEK).alias("weekly"), within(MONTH).alias("monthly"), "requests")
    return counts.where("reported").drop("reported").na.fill(0, ["daily", "weekly", "monthly", "requests"])


def active_devices_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the summaries to ``<out_dir>/summaries`` (default: a new folder); report every day that has requests."""
    t = Tables(spark, root)
    clients = governing_subscriptions(t.devices_table, t.device_assignment, t.device_plan_devices, t.subscriptions)
    path = f"{out_dir or new_run_dir(spark, 'active-devices')}/summaries"
    write_table(daily_summaries(t.access_requests, t.devices_table, clients), path)
    return active_devices(spark.read.parquet(path), t.access_requests.select(F.to_date("received_at").alias("day")).where("day IS NOT NULL"))
