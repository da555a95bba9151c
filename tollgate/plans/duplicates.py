"""Client records that are probably one company."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.operators.components import connected

PHONE_DIGITS = 10


def duplicate_clients(clients: DataFrame, subs: DataFrame, txns: DataFrame) -> DataFrame:
    """Groups of clients linked by a shared e-mail, phone or GST number, over
    any number of steps, with what each record owns.

    E-mails and GST numbers count without case and surrounding white space,
    phones by their last ten digits.  Each client is linked with its values
    rather than with other clients, so a value that very many share gives one
    link a client and no pairs.
    """
    def text(c: str):
        return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))

    digits = F.regexp_replace("phone", "[^0-9]", "")
    phone = F.when(F.length(digits) >= PHONE_DIGITS, F.right(digits, F.lit(PHONE_DIGITS)))
    values = {"email": text("email"), "phone": phone, "gst": text("gst_number")}
    marked = [F.when(v != "", F.concat(F.lit(f"{kind}:"), v)) for kind, v in values.items()]
    links = clients.select(F.concat(F.lit("client:"), F.col("id").cast("string")).alias("a"), F.explode(F.array(*marked)).alias("b"))
    members = connected(links.where("b IS NOT NULL")).where(F.col("node").startswith("client:"))
    members = members.select(F.substring_index("node", ":", -1).cast("long").alias("client_id"), "root")
    groups = members.groupBy("root").agg(F.min("client_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    members = members.join(groups.where("group_size > 1"), "root").drop("root")
    terms = subs.groupBy("client_id").agg(F.count(F.lit(1)).alias("terms"))
    paid = txns.groupBy("client_id").agg(F.sum("amount").alias("paid"))
    return members.join(terms, "client_id", "left").join(paid, "client_id", "left").select(
        "client_id", "group_id", "group_size", F.coalesce("terms", F.lit(0)).alias("subscription_count"),
        F.coalesce("paid", F.lit(0)).cast("decimal(18,2)").alias("paid_total"))


DUPLICATE_CLIENTS_SQL = r"""
WITH RECURSIVE v AS (
  SELECT id, 'e' || lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS v FROM client_info
  UNION ALL SELECT id, 'g' || lower(regexp_replace(gst_number, '^\s+|\s+$', '', 'g')) FROM client_info
  UNION ALL SELECT id, 'p' || right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM client_info
  WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
), e AS (
  SELECT DISTINCT x.id AS a, y.id AS b FROM v x JOIN v y ON x.v = y.v WHERE length(x.v) > 1
), r AS (
  SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b
), g AS (SELECT a AS client_id, min(b) AS group_id, count(*) AS group_size FROM r GROUP BY a HAVING count(*) > 1)
SELECT *, (SELECT count(*) FROM subscriptions s WHERE s.client_id = g.client_id) AS subscription_count,
       CAST(coalesce((SELECT sum(amount) FROM payment_transactions t WHERE t.client_id = g.client_id), 0) AS DECIMAL(18,2)) AS paid_total
FROM g
"""


def duplicate_clients_job(spark, root):
    from tollgate.sources import Tables

    t = Tables(spark, root)
    return duplicate_clients(t.client_info, t.subscriptions, t.payment_transactions)
