"""Changing the event fact and the identity tables as one: recovering late events, and
filling missing ids with numbers that go on where the last run stopped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.functions.records import PLACEHOLDER_PREFIX, fill_missing_id, person_key
from eventloom.operators.marks import high_water_mark, ntz_literal, passes_mark
from eventloom.operators.sequence import dense_sequences
from eventloom.plans.models import EVENT_COLUMNS, EVENTS_SQL, MODEL_TABLES, core_events, parse_events
from eventloom.plans.refresh import DIMENSION_BUILDERS
from eventloom.storage import checkpoint
from eventloom.table_group import PartedTable, TableGroup, by_date, by_key

#: The column of the fact that an identity table's key comes from.
FACT_KEYS = {"persons": "person_id", "accounts": "cov_account_id", "devices": "con_device_id"}


def model_group(spark: SparkSession, root: str, bases: dict[str, str] | None = None,
                more: dict[str, PartedTable] | None = None) -> TableGroup:
    """The fact by date and the identity tables by key.  ``bases``: datasets to start from;
    ``more``: further tables that change with them."""
    return TableGroup(spark, root, {
        name: PartedTable(schema, by_date() if name == "events" else by_key(key), (bases or {}).get(name))
        for name, (key, schema) in MODEL_TABLES.items()} | (more or {}))


def repaired(group: TableGroup, events: DataFrame, touched: dict[str, DataFrame]) -> dict[str, dict[str, list[str]]]:
    """New parts of the identity tables in which each key of ``touched`` (one column) has its
    latest row over all ``events``, or none if they lack it."""
    parts = {}
    for name, keys in touched.items():
        key, column = MODEL_TABLES[name][0], FACT_KEYS[name]
        keys = keys.toDF(column)
        rows = checkpoint(DIMENSION_BUILDERS[name](events.join(keys, column, "left_semi").select(*EVENT_COLUMNS)))
        parts[name] = group.replaced(name, key, keys.toDF(key), rows)
    return parts


def recover_late_events(raw: DataFrame, group: TableGroup) -> bool:
    """Add the events of ``raw`` that the fact's mark has shut out, and correct the identity
    rows of their persons, accounts and devices.  False if there were none.

    Events at or before the mark whose id the fact lacks are added; those without id or time
    are not.  The fact is only added to.  A touched key gets its latest row over the whole
    fact, so a late event never displaces a later one.  All four tables change in one commit."""
    fact = group.read("events")
    mark = high_water_mark(fact)
    if mark is None:
        return False
    late = core_events(raw).where(F.col("event_id").isNotNull() & (F.col("created_at") <= ntz_literal(mark)))
    late = checkpoint(late.join(fact.select("event_id"), "event_id", "left_anti").select(*EVENT_COLUMNS))
    if late.isEmpty():
        return False
    touched = {name: late.select(column).distinct() for name, column in FACT_KEYS.items()}
    group.commit({"events": group.added("events", late)} | repaired(group, fact.union(late), touched))
    return True


def _next_number(column: str) -> Column:
    """One above the greatest number of the placeholders in ``column``; 1 without any."""
    number = F.regexp_extract(column, rf"\A{PLACEHOLDER_PREFIX}-([0-9]{{1,18}})\z", 1).try_cast("bigint")
    return (F.coalesce(F.max(number), F.lit(0)) + 1).cast("bigint")


def refresh_numbered_fact(raw: DataFrame, group: TableGroup) -> bool:
    """Upsert the events of ``raw`` past the fact's mark, with missing accounts and devices
    numbered from two counters.  False if there were none.

    Numbers follow event time, then event, account and device id, without gaps.  The next
    numbers are saved in the fact's own commit, so a run that fails uses up none; before the
    first commit they follow from the placeholders in the fact."""
    fact = group.read("events")
    new = parse_events(raw).where(passes_mark(high_water_mark(fact)))
    new = checkpoint(new.select("event_id", "account_id", "device_id", "created_at"))
    if new.isEmpty():
        return False
    start = group.values().get("next_numbers")
    if not start:
        start = list(fact.agg(_next_number("cov_account_id"), _next_number("con_device_id")).first())
    order = [F.col(c).asc_nulls_last() for c in ("created_at", "event_id", "account_id", "device_id")]
    missing = {c: F.col(c).isNull() for c in ("account_id", "device_id")}
    numbered = dense_sequences(new, order, {f"{c}_number": (flag, at) for (c, flag), at in zip(missing.items(), start)})
    account, device = (fill_missing_id(F.col(c), F.col(f"{c}_number").cast("string")) for c in missing)
    rows = checkpoint(numbered.select("event_id", account.alias("cov_account_id"), device.alias("con_device_id"),
                                      person_key(account, device).alias("person_id"), "created_at"))
    used = new.agg(*[F.count_if(flag) for flag in missing.values()]).first()
    group.commit({"events": group.replaced("events", "event_id", rows, rows)},
                 {"next_numbers": [at + n for at, n in zip(start, used)]})
    return True


# DuckDB SQL over the same tables: what the tables hold after either change.
_IDENTITY_SQL = """
  SELECT '{name}' AS "table", {key} AS id, person_id, created_at, NULL AS cov_account_id, NULL AS con_device_id
  FROM {target} WHERE {key} NOT IN (SELECT {column} FROM touched)
  UNION ALL SELECT '{name}', {column}, person_id, created_at, NULL, NULL FROM (
    SELECT * FROM fact WHERE {column} IN (SELECT {column} FROM touched)
    QUALIFY row_number() OVER (PARTITION BY {column} ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) = 1)
"""
#: The four tables from CTEs ``fact`` and ``touched`` (keys whose identity rows follow from the fact).
REPAIRED_SQL = """
SELECT 'events' AS "table", event_id AS id, person_id, created_at, cov_account_id, con_device_id FROM fact
UNION ALL """ + " UNION ALL ".join(
    _IDENTITY_SQL.format(name=name, key=key, target=target, column=FACT_KEYS[name]) for name, key, target in (
        ("persons", "person_id", "persons_target"), ("accounts", "account_id", "account_map_target"),
        ("devices", "device_id", "device_map_target")))

LATE_RECOVERY_SQL = EVENTS_SQL + """, late AS (
  SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM ev
  WHERE created_at <= (SELECT max(created_at) FROM events_target)
    AND event_id NOT IN (SELECT event_id FROM events_target WHERE event_id IS NOT NULL)
), fact AS (
  SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM events_target UNION ALL SELECT * FROM late
), touched AS (FROM late)
""" + REPAIRED_SQL

NUMBERED_FACT_SQL = EVENTS_SQL + """, fresh AS (
  SELECT event_id, account_id, device_id, created_at,
         count(*) FILTER (account_id IS NULL) OVER o AS a, count(*) FILTER (device_id IS NULL) OVER o AS d
  FROM ev WHERE (SELECT max(created_at) FROM events_target) IS NULL OR created_at > (SELECT max(created_at) FROM events_target)
  WINDOW o AS (ORDER BY created_at NULLS LAST, encode(event_id) NULLS LAST, encode(account_id) NULLS LAST,
               encode(device_id) NULLS LAST ROWS UNBOUNDED PRECEDING)
), start AS (
  SELECT coalesce(max(TRY_CAST(regexp_extract(cov_account_id, '^DEAFULT-([0-9]{1,18})$', 1) AS BIGINT)), 0) AS a,
         coalesce(max(TRY_CAST(regexp_extract(con_device_id, '^DEAFULT-([0-9]{1,18})$', 1) AS BIGINT)), 0) AS d
  FROM events_target
), filled AS (
  SELECT event_id, coalesce(account_id, 'DEAFULT-' || (start.a + fresh.a)) AS cov_account_id,
         coalesce(device_id, 'DEAFULT-' || (start.d + fresh.d)) AS con_device_id, created_at FROM fresh, start
)
SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM events_target
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM filled WHERE event_id IS NOT NULL)
UNION ALL SELECT event_id, cov_account_id, con_device_id, cov_account_id || '-' || con_device_id, created_at FROM filled
"""
