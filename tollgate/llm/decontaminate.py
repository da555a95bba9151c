"""Benchmark decontamination by a prefix-filtered set join.

Benchmark items are cut into windows of neighbouring words.  A document that
holds a window holds all its words, so it is enough to join on one necessary
word per window.  That is the window's rarest word in the documents, which keeps
the join small.  Each match fixes where the window would stand; the words there
are then compared in order.

Everything is DataFrame expressions.  The documents are split into words three
times rather than shuffled: to count words, to find candidates, to verify them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.work import BROADCAST_BYTES, small, stored

WINDOW = 10
#: What a candidate place takes when it is broadcast.
PLACE_BYTES = 20

#: Everything in ASCII but digits and letters separates words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; null for null."""
    plain = F.translate(text.cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(plain, _BETWEEN), "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of ``items`` (item_id, text): ``window`` and the ``items`` that hold it, as strings.

    An item with fewer than ``size`` words is one window; one without words has none.
    """
    cut = items.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    each = cut.select("item", "w", F.explode(starts).alias("at")).select("item", F.expr(f"slice(w, at, {size})").alias("window"))
    return each.groupBy("window").agg(F.collect_set("item").alias("items"))


def find_contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """What each row of ``docs`` (doc_id, text) shares with ``items`` (item_id, text).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of an
    item's window), ``items`` (sorted ids of items with an occurring window, as
    strings) and ``contaminated``.  Null and empty texts have no words and no
    hits.  Repeated rows stay repeated.  Other columns are ignored.
    """
    docs = docs.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
        F.xxhash64("doc_id", "text").alias("print"),
    )
    windows = stored(item_windows(items, size), "item-windows")
    wanted = small(stored(windows.select(F.explode("window").alias("word")).distinct(), "item-words"))
    spoken = docs.select(F.explode(words(F.col("text"))).alias("word"))
    counts = stored(spoken.join(wanted, "word").groupBy("word").count(), "word-counts")

    # The rarest word of each window, where it stands in it, and the window.
    placed = windows.select("window", "items", F.posexplode("window").alias("at", "word"))
    rarest = placed.join(counts, "word").groupBy("window").agg(
        F.min(F.struct("count", "word", "at")).alias("key"), F.count("*").alias("known"), F.first("items").alias("items")
    )
    keys = stored(
        rarest.where("known = size(window)")  # a window with a word that no document has occurs nowhere
        .groupBy(F.col("key.word").alias("word"))
        .agg(F.collect_list(F.struct("window", F.col("key.at").alias("at"), "items")).alias("windows")),
        "rarest-words",
    )
    places = docs.select("doc", "print", F.posexplode(words(F.col("text"))).alias("place", "word"))
    found = stored(places.join(small(keys.select("word")), "word"), "candidates")
    by_doc = found.groupBy("doc", "print").agg(F.collect_set(F.struct("place", "word")).alias("places"))
    if found.count() * PLACE_BYTES <= BROADCAST_BYTES:
        by_doc = F.broadcast(by_doc)

    # The words around each candidate: enough for any window through it.
    around = F.expr(
        f"transform(places, p -> struct(p.word, p.place, least(p.place, {size - 1}) AS before,"
        f" slice(w, greatest(p.place - {size - 2}, 1), {2 * size - 1}) AS near))"
    )
    split = docs.join(by_doc, ["doc", "print"], "left").withColumn("w", words(F.col("text")))
    split = stored(
        split.select("doc_id", "doc", "print", F.coalesce(F.size("w"), F.lit(0)).cast("long").alias("n_words"), around.alias("near")),
        "contexts",
    )
    near = split.select("doc", "print", F.explode("near").alias("n")).select("doc", "print", "n.*")
    verified = near.join(keys, "word").select("doc", "print", F.expr(
        "transform(filter(windows, x -> before >= x.at AND slice(near, before - x.at + 1, size(x.window)) = x.window),"
        " x -> struct(place - x.at AS start, place - x.at + size(x.window) AS end, x.items))"
    ).alias("hits")).where("size(hits) > 0")
    hits = verified.groupBy("doc", "print").agg(F.flatten(F.collect_set("hits")).alias("hits")).select(
        "doc", "print",
        F.expr(
            "aggregate(array_sort(transform(hits, h -> struct(h.start, h.end))), struct(0L AS n, 0 AS upto),"
            " (a, h) -> struct(a.n + greatest(h.end - greatest(h.start, a.upto), 0) AS n, greatest(a.upto, h.end) AS upto), a -> a.n)"
        ).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("hits.items"))).alias("items"),
    )
    return split.join(hits, ["doc", "print"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
