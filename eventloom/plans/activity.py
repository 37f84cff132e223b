"""Activity over time: sessions of an account, and who was last seen on a device.

Both follow the events of an account or a device in time order.  The order runs
across range partitions, so a busy account or device is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.operators.sequence import latest_within_groups, previous_within_groups
from eventloom.plans.analytics import with_real_ids
from eventloom.plans.models import EVENTS_SQL


def account_retention(events: DataFrame) -> DataFrame:
    """How many accounts come back: cohort_week (Monday of the week of an account's first
    event), weeks_later, accounts (all of the cohort), active (those with an event in that
    week).  Real accounts and events with a time only."""
    weeks = (with_real_ids(events).where(F.col("real_account").isNotNull() & F.col("created_at").isNotNull())
             .select("real_account", F.to_date(F.date_trunc("week", "created_at")).alias("week")).distinct())
    first = weeks.groupBy("real_account").agg(F.min("week").alias("cohort_week"))
    active = (weeks.join(first, "real_account")
              .withColumn("weeks_later", F.call_function("div", F.date_diff("week", "cohort_week"), F.lit(7)).cast("int"))
              .groupBy("cohort_week", "weeks_later").agg(F.count("*").alias("active")))
    accounts = first.groupBy("cohort_week").agg(F.count("*").alias("accounts"))
    return active.join(accounts, "cohort_week").select("cohort_week", "weeks_later", "accounts", "active")


def account_sessions(events: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Sessions of each real account: account_id, started_at, ended_at, events,
    devices (distinct real ones).

    A session ends when the account is idle for more than ``idle_seconds``.
    Events without a time belong to none."""
    e = with_real_ids(events).where(F.col("real_account").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("real_account").alias("account_id"), F.col("real_device").alias("device_id"), "created_at")
    e = previous_within_groups(e, "account_id", ["created_at"], "created_at", "_before")
    begins = F.col("_before").isNull() | (F.col("created_at") > F.timestamp_add("SECOND", F.lit(idle_seconds), "_before"))
    # Of events at the same time, the one that begins a session comes first.
    e = e.withColumn("_begin", F.when(begins, F.col("created_at"))).withColumn("_goes_on", F.col("_begin").isNull())
    e = latest_within_groups(e, "account_id", ["created_at", "_goes_on"], "_begin", "started_at")
    return e.groupBy("account_id", "started_at").agg(
        F.max("created_at").alias("ended_at"), F.count(F.lit(1)).alias("events"),
        F.count_distinct("device_id").alias("devices"))


def attribute_anonymous_events(events: DataFrame) -> DataFrame:
    """Each event that has a real device but no real account, with the account
    last seen on that device at or before its time: event_id, device_id,
    created_at, account_id, seen_at.

    Of accounts seen at the same time, the greatest id wins.  Both are null
    when no account had been seen yet or the event has no time."""
    e = with_real_ids(events).where(F.col("real_device").isNotNull())
    known = F.col("real_account").isNotNull()
    e = e.where(~known | F.col("created_at").isNotNull()).select(
        "event_id", F.col("real_device").alias("device_id"), "created_at", F.col("real_account").alias("_account"),
        (~known).alias("_anonymous"),
        F.when(known, F.struct(F.col("real_account").alias("account_id"), F.col("created_at").alias("seen_at"))).alias("_sighting"))
    e = latest_within_groups(e, "device_id", ["created_at", "_anonymous", "_account"], "_sighting", "_last")
    return e.where("_anonymous").select("event_id", "device_id", "created_at", "_last.account_id", "_last.seen_at")


ACCOUNT_SESSIONS_SQL = EVENTS_SQL + """
, e AS (SELECT account_id, nullif(device_id, '') AS device_id, created_at FROM ev
        WHERE account_id <> '' AND created_at IS NOT NULL)
, gaps AS (SELECT *, lag(created_at) OVER (PARTITION BY account_id ORDER BY created_at) AS before FROM e)
, numbered AS (SELECT *, sum(CASE WHEN before IS NULL OR created_at > before + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                 OVER (PARTITION BY account_id ORDER BY created_at) AS session FROM gaps)
SELECT account_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
       count(DISTINCT device_id) AS devices
FROM numbered GROUP BY account_id, session
"""

ATTRIBUTE_ANONYMOUS_EVENTS_SQL = EVENTS_SQL + """
, seen AS (SELECT device_id, created_at, max(account_id) AS account_id FROM ev
           WHERE device_id <> '' AND account_id <> '' AND created_at IS NOT NULL GROUP BY ALL)
, anonymous AS (SELECT event_id, device_id, created_at FROM ev WHERE device_id <> '' AND coalesce(account_id, '') = '')
SELECT a.event_id, a.device_id, a.created_at, s.account_id, s.created_at AS seen_at
FROM anonymous a ASOF LEFT JOIN seen s ON a.device_id = s.device_id AND a.created_at >= s.created_at
"""

ACCOUNT_RETENTION_SQL = EVENTS_SQL + """, weeks AS (
  SELECT DISTINCT account_id, date_trunc('week', created_at)::DATE AS week FROM ev
  WHERE account_id <> '' AND created_at IS NOT NULL
), cohorts AS (
  SELECT account_id, week, min(week) OVER (PARTITION BY account_id) AS cohort_week FROM weeks
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later,
       (SELECT count(DISTINCT account_id) FROM cohorts c WHERE c.cohort_week = o.cohort_week) AS accounts, count(*) AS active
FROM cohorts o GROUP BY cohort_week, week
"""
