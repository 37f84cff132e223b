"""The event fact and the three identity tables.

``core_events`` cleans raw JSON records into the fact; the identity tables
are built from a fact: the last-seen time of each person, and the person
last seen on each account and on each device.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from eventloom.functions.records import record_columns, with_records
from eventloom.operators.latest import latest_per_key

EVENT_COLUMNS = ["event_id", "cov_account_id", "con_device_id", "person_id", "created_at"]

EVENTS_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("cov_account_id", StringType()),
    StructField("con_device_id", StringType()),
    StructField("person_id", StringType()),
    StructField("created_at", TimestampNTZType()),
])
PERSONS_SCHEMA = StructType([StructField("person_id", StringType()), StructField("created_at", TimestampNTZType())])
ACCOUNTS_SCHEMA = StructType([
    StructField("account_id", StringType()), StructField("person_id", StringType()),
    StructField("created_at", TimestampNTZType()),
])
DEVICES_SCHEMA = StructType([
    StructField("device_id", StringType()), StructField("person_id", StringType()),
    StructField("created_at", TimestampNTZType()),
])

# Table name -> (key column, schema) of the four model tables.
MODEL_TABLES = {
    "events": ("event_id", EVENTS_SCHEMA),
    "persons": ("person_id", PERSONS_SCHEMA),
    "accounts": ("account_id", ACCOUNTS_SCHEMA),
    "devices": ("device_id", DEVICES_SCHEMA),
}

LONG_COLUMNS = ["table", "id", "person_id", "created_at", "cov_account_id", "con_device_id"]


def parse_events(raw: DataFrame, keep: Sequence[str] = (), text_col: str = "raw_events") -> DataFrame:
    """One row per raw row holding a JSON object, with the record's fields as
    read (``account_id``, ``device_id``, ``created_at_ns``) next to the fact
    columns, plus the raw columns named in ``keep``.  Other rows are skipped;
    ``eventloom.sources.raw.quarantine`` lists them."""
    r = with_records(raw.select(text_col, *keep), text_col)
    cols = record_columns(F.col("_record"), F.col(text_col))
    return r.select(*keep, *[c.alias(n) for n, c in cols.items()])


def core_events(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The event fact: one row per raw record, repeats kept."""
    return parse_events(raw, keep).select(*EVENT_COLUMNS, *keep)


def unique_events(events: DataFrame) -> DataFrame:
    """One event for each event id: of the last load that holds it, the latest
    one, then the greatest account and device.  ``events``: the fact columns with
    ``loaded_at`` and ``batch_id``; those without id or time are left out."""
    order = F.struct("loaded_at", "batch_id", "created_at", "cov_account_id", "con_device_id")
    return (events.where(F.col("event_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("event_id").agg(F.max_by(F.struct(*EVENT_COLUMNS[1:]), order).alias("_last"))
            .select("event_id", "_last.*"))


def persons_dim(events: DataFrame) -> DataFrame:
    """Each person key with its latest event time (null only if all are)."""
    return events.groupBy("person_id").agg(F.max("created_at").alias("created_at"))


def account_to_person_dim(events: DataFrame) -> DataFrame:
    """The person on each account's latest event, and that event's time."""
    src = events.select(F.col("cov_account_id").alias("account_id"), "person_id", "created_at")
    return latest_per_key(src, "account_id")


def device_to_person_dim(events: DataFrame) -> DataFrame:
    """The person on each device's latest event, and that event's time."""
    src = events.select(F.col("con_device_id").alias("device_id"), "person_id", "created_at")
    return latest_per_key(src, "device_id")


def long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """The four model tables stacked as (table, id, person_id, created_at,
    cov_account_id, con_device_id); the last two are null outside events."""
    parts = []
    for name, (key, _) in MODEL_TABLES.items():
        df = tables[name]
        is_events = name == "events"
        parts.append(df.select(
            F.lit(name).alias("table"),
            F.col(key).alias("id"),
            (F.col("person_id") if name != "persons" else F.col("person_id")).alias("person_id"),
            F.col("created_at"),
            (F.col("cov_account_id") if is_events else F.lit(None).cast("string")).alias("cov_account_id"),
            (F.col("con_device_id") if is_events else F.lit(None).cast("string")).alias("con_device_id"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the models, used by the tests to check the
# DataFrame plans over the same tables.  EVENTS_SQL is a CTE chain ending in
# ``ev``: one row per raw object record with the fields as read and the fact
# columns.
EVENTS_SQL = """
WITH parsed AS (
  SELECT raw_events, batch_id, source, loaded_at,
         CASE WHEN json_valid(raw_events) THEN raw_events::JSON END AS j0
  FROM raw_events
), recs AS (
  SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS j FROM parsed
), fields AS (
  SELECT raw_events, batch_id, source, loaded_at,
         j->>'$.event_id' AS event_id,
         j->>'$.account_id' AS account_id,
         j->>'$.device_id' AS device_id,
         CASE WHEN json_type(j, '$.created_at') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.created_at' AS BIGINT)
              WHEN json_type(j, '$.created_at') = 'VARCHAR' AND regexp_full_match(j->>'$.created_at', '[0-9]+')
                THEN TRY_CAST(j->>'$.created_at' AS BIGINT) END AS created_at_ns
  FROM recs WHERE j IS NOT NULL
), ev AS (
  SELECT *,
         coalesce(account_id, 'DEAFULT-' || coalesce(event_id, sha256(raw_events))) AS cov_account_id,
         coalesce(device_id, 'DEAFULT-' || coalesce(event_id, sha256(raw_events))) AS con_device_id,
         coalesce(account_id, 'DEAFULT-' || coalesce(event_id, sha256(raw_events))) || '-' ||
           coalesce(device_id, 'DEAFULT-' || coalesce(event_id, sha256(raw_events))) AS person_id,
         make_timestamp((created_at_ns - ((created_at_ns % 1000) + 1000) % 1000) // 1000) AS created_at
  FROM fields
)
"""

CORE_EVENTS_SQL = EVENTS_SQL + "SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM ev"

UNIQUE_EVENTS_SQL = EVENTS_SQL + """
SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM ev
WHERE event_id IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY loaded_at DESC, batch_id DESC, created_at DESC,
                           encode(cov_account_id) DESC, encode(con_device_id) DESC) = 1
"""

PERSONS_DIM_SQL = EVENTS_SQL + "SELECT person_id, max(created_at) AS created_at FROM ev GROUP BY person_id"


def _latest_sql(key_col: str, out_col: str) -> str:
    return EVENTS_SQL + f"""
SELECT {out_col}, person_id, created_at FROM (
  SELECT {key_col} AS {out_col}, person_id, created_at,
         row_number() OVER (PARTITION BY {key_col}
                            ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) AS rnk
  FROM ev) WHERE rnk = 1
"""


ACCOUNT_MAP_SQL = _latest_sql("cov_account_id", "account_id")
DEVICE_MAP_SQL = _latest_sql("con_device_id", "device_id")

LONG_FORM_SQL = EVENTS_SQL + """
, persons AS (SELECT person_id, max(created_at) AS created_at FROM ev GROUP BY person_id)
, accounts AS (SELECT * FROM (SELECT cov_account_id AS account_id, person_id, created_at,
     row_number() OVER (PARTITION BY cov_account_id ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) r
     FROM ev) WHERE r = 1)
, devices AS (SELECT * FROM (SELECT con_device_id AS device_id, person_id, created_at,
     row_number() OVER (PARTITION BY con_device_id ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) r
     FROM ev) WHERE r = 1)
SELECT 'events' AS "table", event_id AS id, person_id, created_at, cov_account_id, con_device_id FROM ev
UNION ALL SELECT 'persons', person_id, person_id, created_at, NULL, NULL FROM persons
UNION ALL SELECT 'accounts', account_id, person_id, created_at, NULL, NULL FROM accounts
UNION ALL SELECT 'devices', device_id, person_id, created_at, NULL, NULL FROM devices
"""
