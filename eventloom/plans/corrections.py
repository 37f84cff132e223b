"""Changing what is loaded already: corrections of old events, and accounts to erase."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from eventloom.functions.records import PLACEHOLDER_PREFIX, accept_duplicate_keys, exact_text, person_key, records_of
from eventloom.plans.models import EVENT_COLUMNS, EVENTS_SCHEMA, EVENTS_SQL, UNIQUE_EVENTS_SQL, core_events, unique_events
from eventloom.plans.recovery import FACT_KEYS, REPAIRED_SQL, repaired
from eventloom.sources.raw import RAW_SCHEMA
from eventloom.storage import checkpoint
from eventloom.table_group import PartedTable, TableGroup, by_date

_VALUES = ["cov_account_id", "con_device_id", "created_at"]

#: Corrected events with their old values.
CORRECTIONS_SCHEMA = StructType([
    *EVENTS_SCHEMA, *[StructField(f"old_{c}", TimestampNTZType() if c == "created_at" else StringType())
                      for c in EVENT_COLUMNS[1:]]])


def corrections_part() -> PartedTable:
    """The list of corrected events as part of a table group."""
    return PartedTable(CORRECTIONS_SCHEMA, by_date())


def raw_part(base: str) -> PartedTable:
    """The raw table as part of a table group, by the date of its loads."""
    return PartedTable(RAW_SCHEMA, by_date("loaded_at"), base)


def apply_corrections(raw: DataFrame, group: TableGroup) -> bool:
    """Give events of the fact the values last delivered for their id, although these lie
    before the fact's mark, and repair the identity rows of their old and new persons,
    accounts and devices.  False if nothing differed.

    No event is added or removed, and repeated ones stay.  A placeholder id isn't replaced by
    another.  ``group`` holds the model tables and ``corrections``, which gets the
    corrected events with their old values; all change in one commit."""
    fact = group.read("events")
    last = unique_events(core_events(raw, keep=["loaded_at", "batch_id"]))
    last = last.select("event_id", *[F.col(c).alias(f"new_{c}") for c in _VALUES])

    def value(column: str) -> Column:
        old, new = F.col(column), F.col(f"new_{column}")
        if column == "created_at":
            return new
        both = old.startswith(f"{PLACEHOLDER_PREFIX}-") & new.startswith(f"{PLACEHOLDER_PREFIX}-")
        return F.when(both, old).otherwise(new)

    changed = F.lit(False)
    for c in _VALUES:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    versions = (fact.join(last, "event_id").select(
        "event_id", *[value(c).alias(c) for c in _VALUES], *[F.col(c).alias(f"old_{c}") for c in EVENT_COLUMNS[1:]])
        .withColumn("changed", changed)
        .withColumn("person_id", F.when(F.col("changed"), person_key(F.col("cov_account_id"), F.col("con_device_id")))
                    .otherwise(F.col("old_person_id"))))
    corrected = checkpoint(versions.where("changed").select(*CORRECTIONS_SCHEMA.fieldNames()))
    if corrected.isEmpty():
        return False
    ids = checkpoint(corrected.select("event_id").distinct())
    # Copies of a corrected event may be right already; they are written again with it.
    same = versions.where("NOT changed").join(ids, "event_id", "left_semi")
    rows = checkpoint(corrected.select(*EVENT_COLUMNS).union(same.select(*EVENT_COLUMNS)))
    events = fact.join(ids, "event_id", "left_anti").select(*EVENT_COLUMNS).union(rows)
    touched = {name: corrected.select(column).union(corrected.select(f"old_{column}")).distinct()
               for name, column in FACT_KEYS.items()}
    group.commit({"events": group.replaced("events", "event_id", ids, rows),
                  "corrections": group.added("corrections", corrected)} | repaired(group, events, touched))
    return True


def matched_account(account: Column) -> Column:
    """An account id as erasure compares it: without spaces, tabs and line ends around it,
    and with A-Z as a-z; null if nothing is left."""
    return F.nullif(F.translate(F.btrim(account, F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase), F.lit(""))


def erase_accounts(group: TableGroup, accounts: DataFrame) -> None:
    """Erase ``accounts`` (``account_id``) from the raw table, the fact and the account map.

    Persons and devices that pointed to them get their latest row over the remaining fact,
    or none.  Raw rows that hold no record stay.  ``group`` holds the model tables and
    ``raw``; all five change in one commit, so no table keeps what another has erased."""
    accept_duplicate_keys(group.spark)
    erased = checkpoint(accounts.select(matched_account(F.col("account_id")).alias("erased"))
                        .where("erased IS NOT NULL").distinct())
    in_raw = F.get(F.transform(records_of("raw_events"), lambda v: exact_text(v, "account_id", F.col("raw_events"))), F.lit(0))
    keys = {"raw": matched_account(in_raw), "events": matched_account(F.col("cov_account_id")),
            "accounts": matched_account(F.col("account_id"))}

    def those(name: str, how: str) -> DataFrame:
        return group.read(name).withColumn("erased", keys[name]).join(erased, "erased", how)

    gone = checkpoint(those("events", "left_semi").select("person_id", "con_device_id"))
    persons = checkpoint(gone.select("person_id").union(those("accounts", "left_semi").select("person_id")).distinct())
    mapped = group.read("devices").join(persons, "person_id", "left_semi").select("device_id")
    devices = checkpoint(gone.select("con_device_id").union(mapped).distinct())
    parts = {name: group.replaced(name, key, erased) for name, key in keys.items()}
    group.commit(parts | repaired(group, those("events", "left_anti"), {"persons": persons, "devices": devices}))


# DuckDB SQL over the same tables: what the four model tables hold afterwards.
CORRECTIONS_SQL = EVENTS_SQL + ", last AS (" + UNIQUE_EVENTS_SQL.removeprefix(EVENTS_SQL) + """), joined AS (
  SELECT t.*, CASE WHEN l.event_id IS NULL OR (t.cov_account_id LIKE 'DEAFULT-%' AND l.cov_account_id LIKE 'DEAFULT-%')
                   THEN t.cov_account_id ELSE l.cov_account_id END AS a,
         CASE WHEN l.event_id IS NULL OR (t.con_device_id LIKE 'DEAFULT-%' AND l.con_device_id LIKE 'DEAFULT-%')
              THEN t.con_device_id ELSE l.con_device_id END AS d,
         CASE WHEN l.event_id IS NULL THEN t.created_at ELSE l.created_at END AS c
  FROM events_target t LEFT JOIN last l USING (event_id)
), marked AS (
  SELECT *, (a, d) <> (cov_account_id, con_device_id) OR c IS DISTINCT FROM created_at AS changed FROM joined
), fact AS (
  SELECT event_id, a AS cov_account_id, d AS con_device_id, CASE WHEN changed THEN a || '-' || d ELSE person_id END AS person_id,
         c AS created_at FROM marked
), touched AS (
  SELECT person_id, cov_account_id, con_device_id FROM marked WHERE changed
  UNION ALL SELECT a || '-' || d, a, d FROM marked WHERE changed
)
""" + REPAIRED_SQL

ERASURE_SQL = """
WITH map AS (
  SELECT version, nullif(translate(trim(account_id, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS k
  FROM map_versions
), erased AS (
  SELECT k FROM map WHERE version = 'parent' AND k IS NOT NULL EXCEPT SELECT k FROM map WHERE version = 'local'
), marked AS (
  SELECT *, translate(trim(cov_account_id, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            IN (FROM erased) AS gone FROM events_target
), accounts AS (
  SELECT *, translate(trim(account_id, E' \\t\\r\\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            IN (FROM erased) AS gone FROM account_map_target
), fact AS (
  SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM marked WHERE NOT gone
), persons AS (
  SELECT person_id FROM marked WHERE gone UNION SELECT person_id FROM accounts WHERE gone
), touched AS (
  SELECT person_id, NULL AS con_device_id FROM persons
  UNION ALL SELECT NULL, con_device_id FROM marked WHERE gone
  UNION ALL SELECT NULL, device_id FROM device_map_target WHERE person_id IN (FROM persons)
)
SELECT 'events' AS "table", event_id AS id, person_id, created_at, cov_account_id, con_device_id FROM fact
UNION ALL SELECT 'accounts', account_id, person_id, created_at, NULL, NULL FROM accounts WHERE NOT gone
UNION ALL SELECT 'persons', person_id, person_id, created_at, NULL, NULL FROM persons_target ANTI JOIN touched USING (person_id)
UNION ALL SELECT 'persons', person_id, person_id, max(created_at), NULL, NULL FROM fact SEMI JOIN touched USING (person_id) GROUP BY person_id
UNION ALL SELECT 'devices', device_id, person_id, created_at, NULL, NULL FROM device_map_target
  WHERE device_id NOT IN (SELECT con_device_id FROM touched WHERE con_device_id IS NOT NULL)
UNION ALL SELECT 'devices', con_device_id, person_id, created_at, NULL, NULL FROM (
  SELECT * FROM fact SEMI JOIN touched USING (con_device_id)
  QUALIFY row_number() OVER (PARTITION BY con_device_id ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) = 1)
"""
