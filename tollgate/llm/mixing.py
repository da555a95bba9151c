"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash and queue up behind one another.
A document's virtual finish time is the number of words queued up to its end,
divided by its source's weight.  Taking documents in the order of their finish
times serves every source in proportion to its weight.  A source may be read
several times over; its repeats queue behind its first reading.  The mix ends
when it has as many words as all sources together.

Running sums over a source, or over the mix, never pass through one task: the
rows are summed in buckets first, whose number and size both grow with the
square root of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.llm.work import share, stored

MOST_READINGS = 3
_BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, most: int = MOST_READINGS) -> DataFrame:
    """Share the words of all sources out by weight, from rows of ``source`` and ``size``.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on.
    No target exceeds ``most`` times its source's size; what is cut off goes to
    the others by weight.  Returns ``source``, ``number``, ``n``, ``source_size``,
    ``weight``, ``target`` and ``level``, the words a weight of 1 gets.
    """
    sources = sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("number", number).withColumn("weight", (F.col("number") - 1) % 3 + 1)
    # Sources reach their limits in this order.  Once those before it have, a source sees the level
    # "what is left / weight left"; the level rises until no further source reaches its limit.
    full = Window.orderBy(F.col("source_size") / F.col("weight"), "number").rowsBetween(*_BEFORE)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("source_size").over(full), F.lit(0)) * most
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0))
    levels = weighed.withColumn("seen", left / weight_left).withColumn("level", F.max("seen").over(everything))
    target = F.least(F.col("source_size") * most, F.col("level") * F.col("weight")).cast("double")
    return levels.withColumn("target", target).drop("seen")


def plan_mix(docs: DataFrame, most: int = MOST_READINGS) -> DataFrame:
    """How often the mix reads each document, and when.

    A document's size is its number of white-space separated words; null and
    empty texts have size 0, and no turn.  Rows with the same doc_id and source
    are one document.  Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (of its source, in words), ``turns`` (an array
    with the finish time of each reading, at most ``most``) and ``taken``, the
    words read.  Equal input gives an equal plan.
    """
    size = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes").groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    targets = stored(source_targets(sized, most), "targets")
    total = targets.agg(F.sum("n").alias("n"), F.sum("source_size").alias("words"), F.max("level").alias("level")).first()
    rows, budget, level = total["n"] or 0, total["words"] or 0, total["level"] or 1.0
    per_bucket = max(1000, int(rows**0.5))

    queue = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    queue = queue.withColumn("place", share(F.col("doc_id"), 7)).withColumn(
        "bucket", F.floor(F.col("place") * F.ceil(F.col("n") / per_bucket)).cast("int")
    )
    ahead = (
        queue.groupBy("number", "bucket").agg(F.sum("size").alias("words"))
        .withColumn("ahead", F.coalesce(F.sum("words").over(Window.partitionBy("number").orderBy("bucket").rowsBetween(*_BEFORE)), F.lit(0)))
        .drop("words")
    )
    within = Window.partitionBy("number", "bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    queue = queue.withColumn("queued", F.sum("size").over(within)).join(ahead, ["number", "bucket"])
    turn = F.explode(F.sequence(F.lit(0), F.lit(most - 1))).alias("reading")
    finish = (F.col("reading") * F.col("source_size") + F.col("ahead") + F.col("queued")) / F.col("weight")
    turns = queue.select("doc_id", "source", "size", "source_size", "target", "number", turn, "ahead", "queued", "weight")
    turns = turns.withColumn("finish", finish).where("size > 0")

    # Slices of virtual time hold about equally many words; the budget ends in one of them.
    slices = max(64, int(rows**0.5))
    turns = stored(turns.withColumn("slice", F.floor(F.least(F.col("finish") / (level or 1.0), F.lit(2.0)) * slices)), "turns")
    order = ["finish", "number", "doc_id", "reading"]
    ended = turns.groupBy("slice").agg(F.sum("size").alias("words")).withColumn(
        "upto", F.sum("words").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0))
    )
    last = ended.where(F.col("upto") >= budget).orderBy("slice").first()
    cut, before = (last["slice"], last["upto"] - last["words"]) if last else (-1, 0)
    edge = turns.where(F.col("slice") == cut).withColumn(
        "upto", before + F.sum("size").over(Window.partitionBy("slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    )
    taken = turns.where(F.col("slice") < cut).unionByName(edge.where(F.col("upto") <= budget).drop("upto"))
    read = taken.groupBy("doc_id", "source").agg(F.array_sort(F.collect_list("finish")).alias("turns"))
    every = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).drop(targets["source"]).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")) & F.col("d.source").eqNullSafe(F.col("t.source"))
    return every.join(read.alias("t"), same, "left").select(
        "d.doc_id", "d.source", "size", "source_size", "target",
        F.coalesce("turns", F.array().cast("array<double>")).alias("turns"),
        (F.coalesce(F.size("turns"), F.lit(0)) * F.col("size")).alias("taken"),
    )


def mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as ``plan`` reads them, in the order of their turns."""
    turns = plan.select(F.col("doc_id").alias("_doc"), F.col("source").alias("_source"), F.explode("turns").alias("_turn"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & F.col("source").eqNullSafe(F.col("_source"))
    return docs.join(turns, same).orderBy("_turn", "_source", "_doc").drop("_doc", "_source", "_turn")
