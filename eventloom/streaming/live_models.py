"""The model tables kept current by whatever records arrive, late ones included."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventloom.plans.models import EVENT_COLUMNS, MODEL_TABLES, core_events
from eventloom.plans.recovery import FACT_KEYS
from eventloom.plans.refresh import DIMENSION_BUILDERS
from eventloom.storage import checkpoint
from eventloom.table_group import TableGroup


def add_events(group: TableGroup, raw: DataFrame, version: int) -> bool:
    """Add the events of ``raw`` to the fact and bring the identity rows of their persons,
    accounts and devices up to date.  False if ``version`` was added before.

    There is no high-water mark.  An identity row is the latest of all events with its key,
    and the latest of the stored row and the new events is just that, so the fact is only
    added to, never read."""
    if group.values().get("added", -1) >= version:
        return False
    events = checkpoint(core_events(raw).select(*EVENT_COLUMNS))
    parts = {"events": group.added("events", events)}
    for name, build in DIMENSION_BUILDERS.items():
        key, column = MODEL_TABLES[name][0], FACT_KEYS[name]
        columns = list(dict.fromkeys([column, "person_id", "created_at"]))
        stored = group.read(name).withColumnRenamed(key, column).select(*columns)
        touched = stored.join(events.select(column).distinct(), column, "left_semi")
        rows = checkpoint(build(touched.select(*columns).union(events.select(*columns))))
        parts[name] = group.replaced(name, key, rows, rows)
    group.commit(parts, {"added": version})
    return True
