"""Jobs over the sent and bounce feeds together: delivery figures and subscriber drill-downs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reconcile.functions.columns import col
from reconcile.operators.comparison import Comparison
from reconcile.plans.feeds import SEND_KEY, bounce_tables, sent_tables

#: Monitoring-list subscribers, present in many jobs.
SUBSCRIBERS = ["63CBE1E459320DD7F85507DA4C69F9D2", "9E5651B0EF9536369D589011DCD0F76F", "AEAF52FEBE706064FB43E48309CA2DB7"]
LEVELS = {"account": "AccountID", "job": "JobID", "domain": "Domain"}


def subscriber_lookup(spark: SparkSession, folder: str, subscribers: Sequence[str] = SUBSCRIBERS) -> DataFrame:
    """Everything that differs or is missing for the listed subscribers in either feed.

    One row per pair and column with different values (issue ``value``), and
    one per row without a partner (``left_only``: origin, ``right_only``:
    staging).  The list filters the scans of all four tables.
    """
    wanted = F.col("SubscriberKey").isin(*subscribers) if subscribers else F.lit(False)
    parts = []
    for feed, tables in (("sent", sent_tables(spark, folder)), ("bounces", bounce_tables(spark, folder))):
        pairs = Comparison(*[t.where(wanted) for t in tables], SEND_KEY)
        alone = pairs.unmatched().select(*SEND_KEY, F.concat("side", F.lit("_only")).alias("issue"))
        found = pairs.column_diffs().withColumn("issue", F.lit("value")).unionByName(alone, allowMissingColumns=True)
        parts.append(found.select(F.lit(feed).alias("feed"), *SEND_KEY, "issue", "column_name", "left_value", "right_value"))
    return reduce(DataFrame.unionByName, parts)


def figures_tieout(spark: SparkSession, folder: str) -> DataFrame:
    """Sends, recipients, bounces, bounced recipients and bounce rate from origin (left) and staging (right).

    One row for all data and one per account, job and domain.  Rows first
    add up per group and subscriber, so that recipients are counted exactly
    and a large account or domain is shared by many tasks.
    """
    counts = [f"{side}_{feed}" for feed in ("sends", "bounces") for side in ("left", "right")]
    tables = [*sent_tables(spark, folder), *bounce_tables(spark, folder)]
    rows = reduce(
        DataFrame.unionByName,
        [t.select("SubscriberID", *LEVELS.values(), *[F.lit(int(c == n)).cast("bigint").alias(c) for c in counts]) for n, t in zip(counts, tables)],
    )
    groups = [F.struct(F.lit(level).alias("level"), value.alias("group_value")) for level, value in [("total", F.lit(None).cast("string")), *[(n, col(c)) for n, c in LEVELS.items()]]]
    # A row without counts keeps the total when all tables are empty.
    none = spark.range(1).select(F.lit(None).cast("string").alias("SubscriberID"), F.lit("total").alias("level"), F.lit(None).cast("string").alias("group_value"), *[F.lit(0).cast("bigint").alias(c) for c in counts])
    single = rows.select("SubscriberID", *counts, F.inline(F.array(*groups))).unionByName(none)
    people = single.groupBy("level", "group_value", "SubscriberID").agg(*[F.sum(c).alias(c) for c in counts])

    def reached(count: str):
        return F.count(F.when(F.col(count) > 0, F.col("SubscriberID")))

    figures = people.groupBy("level", "group_value").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[reached(f"{side}_sends").alias(f"{side}_recipients") for side in ("left", "right")],
        *[reached(f"{side}_bounces").alias(f"{side}_bounced") for side in ("left", "right")],
    )
    rates = {f"{side}_bounce_rate": F.try_divide(F.col(f"{side}_bounced").cast("double"), F.col(f"{side}_recipients")) for side in ("left", "right")}
    names = [f"{side}_{figure}" for figure in ("sends", "recipients", "bounces", "bounced", "bounce_rate") for side in ("left", "right")]
    return figures.withColumns(rates).select("level", "group_value", *names)


# Reference SQL --------------------------------------------------------------

def _figures(side: str, sent: str, bounces: str, account: str) -> str:
    """One side's figures per level and group, as plain grouped counts."""
    levels = [("total", "NULL", "NULL"), ("account", "AccountID", account), ("job", "JobID", "JobID"), ("domain", "Domain", "Domain")]
    return "\nUNION ALL ".join(
        f"SELECT '{side}' AS side, '{n}' AS level, CAST({g} AS VARCHAR) AS group_value, '{kind}' AS kind, SubscriberID FROM {table}"
        for n, s, b in levels
        for kind, table, g in (("sent", sent, s), ("bounce", bounces, b))
    )


FIGURES_TIEOUT = f"""
WITH r AS ({_figures("left", "sent_origin", "bounce_origin", "ClientId")} UNION ALL {_figures("right", "sent_staging", "bounce_staging", "AccountID")}),
f AS (SELECT level, group_value, {", ".join(
    f"count(*) FILTER (side = '{s}' AND kind = '{k}') AS {s}_{n}, count(DISTINCT SubscriberID) FILTER (side = '{s}' AND kind = '{k}') AS {s}_{d}"
    for s in ("left", "right") for k, n, d in (("sent", "sends", "recipients"), ("bounce", "bounces", "bounced"))
)} FROM r GROUP BY level, group_value)
SELECT level, group_value, left_sends, right_sends, left_recipients, right_recipients, left_bounces, right_bounces, left_bounced, right_bounced,
left_bounced / nullif(left_recipients, 0) AS left_bounce_rate, right_bounced / nullif(right_recipients, 0) AS right_bounce_rate FROM f
"""
