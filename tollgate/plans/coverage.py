"""In which periods devices were covered by their client's terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollgate.session import new_run_dir
from tollgate.sources import Tables
from tollgate.sources.sinks import write_table

#: The last day of a spell that has no end.
OPEN_END = "9999-12-31"


def merge_periods(periods: DataFrame, key: str) -> DataFrame:
    """The unbroken runs of days in ``periods`` (``key``, from_date, to_date), both days included.

    Periods that overlap or follow each other become one.  Only the longest
    period that begins on a day counts, so a key takes part with a row a day at
    most, however many periods it has.
    """
    days = periods.groupBy(key, "from_date").agg(F.max("to_date").alias("to_date"))
    order = Window.partitionBy(key).orderBy("from_date")
    reached = F.max("to_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("from_date") > F.date_add(reached, 1), F.lit(True))
    runs = days.withColumn("apart", apart.cast("long")).withColumn("run", F.sum("apart").over(order))
    return runs.groupBy(key, "run").agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date")).drop("run")


def entitlement_periods(assignments: DataFrame, subs: DataFrame) -> DataFrame:
    """Per device the unbroken periods in which its client had a term in date.

    A client's periods are merged first and travel to its spells as one list.
    So a client with very many terms and devices costs no more rows than it has
    devices.  Spells and terms without their dates cover nothing.
    """
    active = F.coalesce("is_active", F.lit(False))
    spells = assignments.where("device_id IS NOT NULL AND client_id IS NOT NULL AND assigned_at IS NOT NULL").select(
        "device_id", "client_id", F.to_date("assigned_at").alias("first"),
        F.when(active, F.lit(OPEN_END).cast("date")).otherwise(F.to_date("unassigned_at")).alias("last")).where("first <= last")
    terms = subs.where("client_id IS NOT NULL AND start_date <= end_date").select(
        "client_id", F.col("start_date").alias("from_date"), F.col("end_date").alias("to_date"))
    lists = merge_periods(terms, "client_id").groupBy("client_id").agg(F.collect_list(F.struct("from_date", "to_date")).alias("periods"))
    shared = F.transform("periods", lambda p: F.struct(
        F.greatest(p["from_date"], F.col("first")).alias("from_date"), F.least(p["to_date"], F.col("last")).alias("to_date")))
    covered = spells.join(lists, "client_id").select("device_id", F.inline(F.filter(shared, lambda p: p["from_date"] <= p["to_date"])))
    days = (F.datediff("to_date", "from_date") + 1).alias("days")
    return merge_periods(covered, "device_id").select("device_id", "from_date", "to_date", days)


def left_out(assignments: DataFrame, subs: DataFrame) -> DataFrame:
    """The spells and terms that cover nothing for want of a date, with the ``reason``."""
    open_spell = ~F.coalesce("is_active", F.lit(False)) & F.col("unassigned_at").isNull()
    spell = F.when(F.col("assigned_at").isNull(), "no_assigned_at").when(open_spell, "no_unassigned_at")
    term = F.when(F.col("start_date").isNull(), "no_start_date").when(F.col("end_date").isNull(), "no_end_date")
    rows = [df.select(F.lit(name).alias("table_name"), "id", reason.alias("reason"))
            for name, df, reason in (("device_assignment", assignments, spell), ("subscriptions", subs, term))]
    return rows[0].union(rows[1]).where("reason IS NOT NULL")


def entitlement_periods_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rows left out to ``<out_dir>/left_out`` (default: a new folder); return the periods."""
    t = Tables(spark, root)
    write_table(left_out(t.device_assignment, t.subscriptions), f"{out_dir or new_run_dir(spark, 'entitlement-periods')}/left_out")
    return entitlement_periods(t.device_assignment, t.subscriptions)
