"""Full and incremental refresh of the fact and the identity tables.

Both write the fact first and build the identity tables from the *stored*
fact, so a job that dies between writes can simply be run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from eventloom.operators.marks import high_water_mark, passes_mark
from eventloom.operators.quality import check_violations, quality_report
from eventloom.operators.upsert import upsert_delete_insert
from eventloom.plans.models import (
    MODEL_TABLES,
    account_to_person_dim,
    core_events,
    device_to_person_dim,
    persons_dim,
)
from eventloom.sources.raw import RawTable
from eventloom.storage import DatePartitionedTable, TableStore

DIMENSION_BUILDERS = {
    "persons": persons_dim,
    "accounts": account_to_person_dim,
    "devices": device_to_person_dim,
}


def fact_table(store: TableStore) -> DatePartitionedTable:
    """The event fact: kept by event date, so upserts rewrite only the dates
    they touch and refreshes past a mark read only recent dates."""
    return DatePartitionedTable(store, "events", MODEL_TABLES["events"][1])


def read_models(store: TableStore) -> dict[str, DataFrame]:
    """The current version of each model table."""
    out = {"events": fact_table(store).read()}
    for name, (_, schema) in MODEL_TABLES.items():
        if name != "events":
            out[name] = store.read(name, schema)
    return out


def fact_since(store: TableStore, mark, before: int | None = None) -> DataFrame:
    """Fact rows past ``mark`` (all rows when it is None), reading only the
    dates that can hold them."""
    since = None if mark is None else mark.date().isoformat()
    return fact_table(store).read(before=before, since=since).where(passes_mark(mark))


@dataclass
class RefreshResult:
    tables: dict[str, DataFrame]
    report: DataFrame | None = None


def full_refresh(raw: DataFrame, store: TableStore, run_checks: bool = True) -> RefreshResult:
    """Rebuild the fact from ``raw``, then each identity table from the
    stored fact, each replacing the table in full; then run the declared
    checks, write the report and the violating rows of failing checks."""
    fact = fact_table(store)
    fact.write_full(core_events(raw), fact.next_version())
    events = fact.read()
    for name, build in DIMENSION_BUILDERS.items():
        store.write(name, build(events))
    tables = read_models(store)
    report = None
    if run_checks:
        store.write("quality_report", quality_report(tables))
        report = store.read("quality_report", quality_report(tables).schema)
        for model, column, check in report.where("failures > 0").select("model", "column", "check").collect():
            store.write(f"violations/{model}.{column}.{check}", check_violations(tables, model, column, check))
    return RefreshResult(tables, report)


def refresh_fact(raw: DataFrame | RawTable, store: TableStore) -> bool:
    """Upsert raw events past the fact's mark into the fact; False when
    nothing passed the mark and the fact was left as it was.  Of a raw table,
    only loads with events past the mark are opened."""
    fact = fact_table(store)
    mark = fact.max_time("created_at")
    if isinstance(raw, RawTable):
        raw = raw.read_past(mark)
    # The load's accepted rows are used three times (emptiness, touched
    # dates, the rewrite); caching them parses the load once.
    new = core_events(raw).where(passes_mark(mark)).persist()
    try:
        if new.isEmpty():
            return False
        fact.upsert(new, "event_id", fact.next_version())
        return True
    finally:
        new.unpersist()


def refresh_dimension(name: str, store: TableStore) -> bool:
    """Upsert into identity table ``name`` the latest row of each key among
    stored fact rows past the table's own mark.

    Filtering before ranking gives the same rows as ranking all history and
    filtering after: a key's latest row passes the mark exactly when some
    row of the key does.  It keeps the shuffle to the new rows."""
    key, schema = MODEL_TABLES[name]
    target = store.read(name, schema)
    mark = high_water_mark(target)
    latest = DIMENSION_BUILDERS[name](fact_since(store, mark))
    if latest.isEmpty():
        return False
    store.write(name, upsert_delete_insert(target, latest, key).select(*schema.fieldNames()))
    return True


def incremental_refresh(raw: DataFrame | RawTable, store: TableStore) -> RefreshResult:
    """Bring the fact and the three identity tables up to date from ``raw``,
    each past its own high-water mark.  Rerunning with no new raw rows
    changes nothing."""
    refresh_fact(raw, store)
    for name in DIMENSION_BUILDERS:
        refresh_dimension(name, store)
    return RefreshResult(read_models(store))
