"""Approximate statistics with stated error bounds.

Sketches are used where they beat exact counting at scale: few groups over
many rows (HyperLogLog per day, quantiles over per-account counts).  Where
the groups are many and small (devices per account), exact two-level
distinct counting shuffles less than one sketch buffer per group, so it is
used instead; its error is zero, inside any stated bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.functions.records import real_id


def approx_daily_distinct(events: DataFrame, column: str = "person_id", precision: int = 15) -> DataFrame:
    """Per UTC day of event time: events (exact) and an estimate of distinct
    ``column`` values.

    One HyperLogLog sketch for each day with two to the ``precision`` buckets: at
    15 the standard error is 0.6%, and small days come out exact."""
    dated = events.where(F.col("created_at").isNotNull()).select(F.to_date("created_at").alias("day"), column)
    return dated.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg(column, precision)).alias(f"{column.split('_')[0]}s_estimate"))


def per_account_counts(events: DataFrame) -> DataFrame:
    """Event rows per real account id (account_id, events)."""
    return (events.select(real_id("account_id").alias("account_id")).where(F.col("account_id").isNotNull())
            .groupBy("account_id").agg(F.count(F.lit(1)).alias("events")))


def approx_count_quantiles(counts: DataFrame, column: str = "events",
                           quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Exact number of groups and maximum, and approximate quantiles of
    ``column`` (rank error at most N / ``accuracy``)."""
    q = F.percentile_approx(column, list(quantiles), accuracy)
    agg = counts.agg(F.count(F.lit(1)).alias("accounts"), q.alias("_q"), F.max(column).alias("max"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return agg.select("accounts", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)],
                      F.col("max").cast("bigint").alias("max"))


def heavy_hitters(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Real accounts holding at least ``share`` of all event rows, with
    their count and share.  Counts are combined map-side per account; the
    total is a scalar subquery in the same plan."""
    total = events.agg(F.count(F.lit(1)).alias("e")).scalar()
    c = per_account_counts(events)
    return c.where(F.col("events") >= F.lit(share) * total).select(
        "account_id", "events", (F.col("events") / total).cast("double").alias("share"))


def distinct_devices_per_account(events: DataFrame) -> DataFrame:
    """Per real account: events and distinct real devices."""
    e = events.select(real_id("account_id").alias("account_id"), real_id("device_id").alias("device_id")).where(
        F.col("account_id").isNotNull())
    return e.groupBy("account_id").agg(F.count(F.lit(1)).alias("events"),
                                       F.count_distinct("device_id").alias("devices_estimate"))
