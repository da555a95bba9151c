"""Terms in the chains that paid renewals make of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.sources import Tables
from tollgate.sources.files import stored


def previous_terms(subs: DataFrame, payments: DataFrame, txns: DataFrame) -> DataFrame:
    """``id`` and ``previous_id`` of every term that a payment for an earlier term renewed.

    The transaction names the new term and the link, the payment attempt with
    that link names the old one.  On each link the terms stand in one row by id,
    and a new term takes the old one nearest before it, so no pairs are built.
    """
    old = payments.select(F.col("razorpay_payment_link_id").alias("link"), F.col("subscription_id").alias("id"))
    new = txns.select(F.col("order_id").alias("link"), F.col("subscription_id").alias("id"))
    known = subs.select("id")
    shared = old.select("link").distinct()
    new = new.where("link IS NOT NULL").join(known, "id", "left_semi").join(shared, "link", "left_semi").distinct()
    old = old.join(new.select("link").distinct(), "link", "left_semi").join(known, "id", "left_semi").distinct()
    line = old.withColumn("old", F.col("id")).unionByName(new.withColumn("old", F.lit(None).cast("long")))
    before = Window.partitionBy("link").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = line.withColumn("new", F.col("old").isNull()).withColumn("previous_id", F.max("old").over(before))
    return near.where("new AND previous_id IS NOT NULL").groupBy("id").agg(F.max("previous_id").alias("previous_id"))


def renewal_chains(subs: DataFrame, previous: DataFrame) -> DataFrame:
    """Each term's first term, its number of renewals and the days without cover on the way.

    Every term points at the one before it.  In each round all terms that still
    point somewhere add up what that term has gathered and take over its
    pointer, which doubles their reach: a chain of n terms takes log2(n) rounds.
    """
    dates = subs.select("id", "start_date", "end_date")
    x = dates.join(previous, "id", "left").join(
        dates.select(F.col("id").alias("previous_id"), F.col("end_date").alias("ended")), "previous_id", "left")
    gap = F.datediff("start_date", "ended")
    terms = stored(x.select("id", "previous_id", gap.alias("gap_days")), "terms")
    # Only terms with a previous one take part; the first of a chain is found as the end of the last pointer.
    walk = terms.where("previous_id IS NOT NULL").select(
        "id", F.col("previous_id").alias("first_id"), F.lit(1).alias("renewals"),
        F.greatest("gap_days", F.lit(0)).cast("long").alias("uncovered_days"))
    done, walk = walk.limit(0), stored(walk, "chains")
    while not walk.isEmpty():
        ahead = walk.union(done).select(
            F.col("id").alias("at"), F.col("first_id").alias("next"), F.col("renewals").alias("more"), F.col("uncovered_days").alias("days"))
        moved = stored(walk.join(ahead, F.col("first_id") == F.col("at"), "left").select(
            "id", F.coalesce("next", "first_id").alias("first_id"), (F.col("renewals") + F.coalesce("more", F.lit(0))).alias("renewals"),
            (F.col("uncovered_days") + F.coalesce("days", F.lit(0))).alias("uncovered_days"), F.col("at").isNull().alias("ended")), "chains")
        done, walk = done.union(moved.where("ended").drop("ended")), moved.where("NOT ended").drop("ended")
    out = terms.join(done, "id", "left")
    return out.select(
        F.col("id").alias("subscription_id"), "previous_id", F.coalesce("first_id", "id").alias("first_id"),
        F.coalesce("renewals", F.lit(0)).cast("int").alias("renewals"), F.col("gap_days").cast("int").alias("gap_days"),
        F.coalesce("uncovered_days", F.lit(0)).cast("long").alias("uncovered_days"))


def renewal_chains_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return renewal_chains(t.subscriptions, previous_terms(t.subscriptions, t.payments, t.payment_transactions))
