"""Named jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input tables (one
Parquet dataset per table, ``<folder>/<table>.parquet``) and returns its
result as a DataFrame.  Jobs that write tables (models, loads, exports,
streams) write under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.operators import patches as pt
from eventloom.operators import quality as q
from eventloom.operators import reconcile as rc
from eventloom.operators import sketches as sk
from eventloom.operators.components import connected_components
from eventloom.operators.marks import high_water_mark, split_late
from eventloom.operators.sequence import dense_sequences
from eventloom.operators.upsert import upsert_delete_insert
from eventloom.plans import activity
from eventloom.plans import analytics as an
from eventloom.plans import corrections as cn
from eventloom.plans import profiles as pr
from eventloom.plans.models import (
    ACCOUNTS_SCHEMA,
    MODEL_TABLES,
    core_events,
    long_form,
    parse_events,
    unique_events,
)
from eventloom.plans.recovery import model_group, recover_late_events, refresh_numbered_fact
from eventloom.plans.refresh import fact_table, full_refresh, incremental_refresh
from eventloom.sources import pages as pg
from eventloom.sources.files import read_parquet
from eventloom.sources.history_files import load_report, read_history_files
from eventloom.sources.live_scan import most_attempts, scan_logged
from eventloom.sources.raw import (
    RAW_SCHEMA,
    RawTable,
    history_records,
    quarantine,
    read_history,
    unreadable_files,
    with_event_date,
)
from eventloom.storage import TableStore, checkpoint, new_workspace

TARGETS = {
    "events": "events_target",
    "persons": "persons_target",
    "accounts": "account_map_target",
    "devices": "device_map_target",
}
MAP_VALUES = ["person_id", "created_at", "device_count", "confidence", "note"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of input table ``name``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Input table ``name``."""
    return spark.read.parquet(table_path(tables_dir, name))


def raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table."""
    return read_parquet(spark, table_path(tables_dir, "raw_events"), RAW_SCHEMA)


def events_of(spark: SparkSession, tables_dir: str, keep=("batch_id", "source", "loaded_at")) -> DataFrame:
    """Events as core_events_build makes them, with the fields as read."""
    return parse_events(raw_events(spark, tables_dir), keep)


def targets(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four model targets left by an earlier run."""
    return {name: spark.read.schema(MODEL_TABLES[name][1]).parquet(table_path(tables_dir, t))
            for name, t in TARGETS.items()}


def map_version(spark: SparkSession, tables_dir: str, version: str) -> DataFrame:
    """One snapshot of the account map (parent, local or remote)."""
    return read(spark, tables_dir, "map_versions").where(F.col("version") == version).drop("version")


# ---------------------------------------------------------------- models

def core_events_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw record into the event fact (written as a full refresh)."""
    store = TableStore(spark, new_workspace(spark, "core_events"))
    fact = fact_table(store)
    fact.write_full(core_events(raw_events(spark, tables_dir)), fact.next_version())
    return fact.read()


def unique_events_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event fact with one row per event id, the last delivered correction
    winning; writes the declared checks' report and the events set aside, which
    lack an id or a time."""
    store = TableStore(spark, new_workspace(spark, "unique_events"))
    events = core_events(raw_events(spark, tables_dir), keep=["loaded_at", "batch_id"])
    store.write("set_aside", events.where(F.col("event_id").isNull() | F.col("created_at").isNull()))
    fact = fact_table(store)
    fact.write_full(unique_events(events), fact.next_version())
    checks = [check for check in q.DECLARED_CHECKS if check[0] == "events"]
    store.write("quality_report", q.quality_report({"events": fact.read()}, checks))
    return fact.read()


def _dimension_build(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from eventloom.plans.refresh import DIMENSION_BUILDERS

    store = TableStore(spark, new_workspace(spark, name))
    events = core_events(raw_events(spark, tables_dir))
    store.write(name, DIMENSION_BUILDERS[name](events))
    return store.read(name, MODEL_TABLES[name][1])


def persons_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person key with the time it was last seen."""
    return _dimension_build(spark, tables_dir, "persons")


def account_to_person_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each account id, the person on its latest event and its time."""
    return _dimension_build(spark, tables_dir, "accounts")


def device_to_person_dim_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each device id, the person on its latest event and its time."""
    return _dimension_build(spark, tables_dir, "devices")


def full_refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the fact and identity tables, run the declared checks; long form."""
    store = TableStore(spark, new_workspace(spark, "full_refresh"))
    result = full_refresh(raw_events(spark, tables_dir), store)
    return long_form(result.tables)


def incremental_refresh_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the four targets up to date from the raw table; long form."""
    store = TableStore(spark, new_workspace(spark, "incremental"),
                       bases={n: table_path(tables_dir, t) for n, t in TARGETS.items()})
    result = incremental_refresh(raw_events(spark, tables_dir), store)
    return long_form(result.tables)


def _target_group(spark: SparkSession, tables_dir: str, name: str, more=None):
    return model_group(spark, new_workspace(spark, name), {n: table_path(tables_dir, t) for n, t in TARGETS.items()}, more)


def late_event_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the events that the fact's mark has shut out to the targets, and correct
    the identity rows they touch; long form."""
    group = _target_group(spark, tables_dir, "late_recovery")
    recover_late_events(raw_events(spark, tables_dir), group)
    return long_form({name: group.read(name) for name in MODEL_TABLES})


def numbered_fact_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the fact target up to date, with missing ids numbered from two counters."""
    group = _target_group(spark, tables_dir, "numbered_fact")
    refresh_numbered_fact(raw_events(spark, tables_dir), group)
    return group.read("events")


def event_corrections_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carry corrections of loaded events into the targets, with the identity rows they
    leave wrong; long form."""
    group = _target_group(spark, tables_dir, "event_corrections", {"corrections": cn.corrections_part()})
    cn.apply_corrections(raw_events(spark, tables_dir), group)
    return long_form({name: group.read(name) for name in MODEL_TABLES})


def erase_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase the accounts that the newer account map has dropped from the raw table and
    the targets; long form of the targets."""
    group = _target_group(spark, tables_dir, "erasure", {"raw": cn.raw_part(table_path(tables_dir, "raw_events"))})
    kept, account = map_version(spark, tables_dir, "local"), cn.matched_account(F.col("account_id")).alias("account_id")
    dropped = map_version(spark, tables_dir, "parent").select(account).join(kept.select(account), "account_id", "left_anti")
    cn.erase_accounts(group, dropped)
    return long_form({name: group.read(name) for name in MODEL_TABLES})


def backfill_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the older history file and the pending poll records to the raw
    table, then rebuild the four tables from it; long form."""
    ws = new_workspace(spark, "backfill")
    raw = RawTable(spark, table_path(tables_dir, "raw_events"), f"{ws}/raw")
    first = raw.next_batch_id()
    history = read_history(spark, table_path(tables_dir, "event_history"))
    raw.append(history_records(history), "history", batch_id=first)
    polls = pg.paged_scan(decoded_pages(spark, tables_dir, "poll-"))
    raw.append(polls.select(F.col("record").alias("raw_events")), "feed", batch_id=first + 1)
    store = TableStore(spark, f"{ws}/models")
    result = full_refresh(raw.read(), store)
    return long_form(result.tables)


def quality_report_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty declared checks on the four targets, with failure counts;
    violating rows of failing checks are written beside the report."""
    tables = targets(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "quality"))
    store.write("report", q.quality_report(tables))
    report = store.read("report", q.quality_report(tables).schema)
    for model, column, check in report.where("failures > 0").select("model", "column", "check").collect():
        store.write(f"violations/{model}.{column}.{check}", q.check_violations(tables, model, column, check))
    return report


# ---------------------------------------------------------------- checks

def check_not_null_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the history file with a null required column."""
    h = read_history(spark, table_path(tables_dir, "event_history"))
    return q.check_not_null(h, ["event_id", "account_id", "device_id", "created_at"])


def check_unique_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids occurring more than once in the fact built from raw."""
    return q.check_unique(core_events(raw_events(spark, tables_dir)), "event_id")


def check_accepted_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API responses whose status is not 200, counted per value."""
    return q.check_accepted_values(read(spark, tables_dir, "feed_pages"), "status", [200])


def dimension_referential_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity and fact rows pointing to a person missing from persons."""
    t = targets(spark, tables_dir)
    persons = t["persons"].select("person_id").where(F.col("person_id").isNotNull()).distinct()
    acc = t["accounts"].join(persons, "person_id", "left_anti").select(
        F.lit("accounts").alias("check"), F.col("account_id").alias("id"), "person_id")
    dev = t["devices"].join(persons, "person_id", "left_anti").select(
        F.lit("devices").alias("check"), F.col("device_id").alias("id"), "person_id")
    ev = t["events"].select("person_id").distinct().join(persons, "person_id", "left_anti").select(
        F.lit("events").alias("check"), F.col("person_id").alias("id"), "person_id")
    return acc.unionByName(dev).unionByName(ev)


def stale_dimension_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity rows that no event of the fact target supports any more."""
    t = targets(spark, tables_dir)
    ev = t["events"]
    persons = t["persons"].join(ev.select("person_id").distinct(), "person_id", "left_anti").select(
        F.lit("persons").alias("table"), F.col("person_id").alias("id"), "person_id", "created_at")
    acc_pairs = ev.select(F.col("cov_account_id").alias("account_id"), "person_id").distinct()
    accounts = t["accounts"].join(acc_pairs, ["account_id", "person_id"], "left_anti").select(
        F.lit("accounts").alias("table"), F.col("account_id").alias("id"), "person_id", "created_at")
    dev_pairs = ev.select(F.col("con_device_id").alias("device_id"), "person_id").distinct()
    devices = t["devices"].join(dev_pairs, ["device_id", "person_id"], "left_anti").select(
        F.lit("devices").alias("table"), F.col("device_id").alias("id"), "person_id", "created_at")
    return persons.unionByName(accounts).unionByName(devices)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each target's newest created_at and row count."""
    parts = [df.agg(F.max("created_at").alias("mark"), F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table"), "mark", "rows") for name, df in targets(spark, tables_dir).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_event_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each raw event accepted or late against the fact target's mark."""
    mark = high_water_mark(targets(spark, tables_dir)["events"])
    ev = core_events(raw_events(spark, tables_dir), keep=["batch_id"])
    return split_late(ev, mark).select("event_id", "batch_id", "created_at", "status")


def upsert_account_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the remote account-map rows into the account map target."""
    store = TableStore(spark, new_workspace(spark, "upsert"),
                       bases={"accounts": table_path(tables_dir, "account_map_target")})
    target = store.read("accounts", ACCOUNTS_SCHEMA)
    batch = map_version(spark, tables_dir, "remote").select("account_id", "person_id", "created_at")
    store.write("accounts", upsert_delete_insert(target, batch, "account_id"))
    return store.read("accounts", ACCOUNTS_SCHEMA)


# ---------------------------------------------------------------- raw table

def load_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that are not a JSON object, with the reason (written to a
    quarantine table)."""
    store = TableStore(spark, new_workspace(spark, "quarantine"))
    store.write("quarantine", quarantine(raw_events(spark, tables_dir)))
    return store.read("quarantine", quarantine(raw_events(spark, tables_dir)).schema)


def history_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the older history file into the raw table as one new load."""
    ws = new_workspace(spark, "history_load")
    raw = RawTable(spark, table_path(tables_dir, "raw_events"), f"{ws}/raw")
    path = table_path(tables_dir, "event_history")
    TableStore(spark, f"{ws}/reports").write("unreadable_files", unreadable_files(spark, path))
    return raw.append(history_records(read_history(spark, path)), "history")


def history_files_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load many history files, some damaged, into the raw table as one load, and
    report for each what was loaded and what was lost."""
    ws = new_workspace(spark, "history_files")
    store, files = TableStore(spark, f"{ws}/reports"), read(spark, tables_dir, "history_files")
    found = read_history_files(files)
    store.write("rows", found)
    rows = store.read("rows", found.schema)
    RawTable(spark, table_path(tables_dir, "raw_events"), f"{ws}/raw").append(
        history_records(rows.where("not is_file")), "history")
    report = load_report(files, rows)
    store.write("load_report", report)
    return store.read("load_report", report.schema)


def raw_load_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table's loads into few files partitioned by event date,
    keeping every row and its load.  The new version shows once it is complete."""
    store = TableStore(spark, new_workspace(spark, "compaction"), bases={"raw": table_path(tables_dir, "raw_events")})
    dated = with_event_date(store.read("raw", RAW_SCHEMA))
    store.write("raw", dated.hint("rebalance", "event_date"), partition_by=["event_date"])
    return store.read("raw", dated.schema)


def load_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: rows, unreadable rows, event time range, null times, lag and late rows."""
    return pr.load_batch_profile(raw_events(spark, tables_dir))


def created_at_parse_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per load source and form of created_at."""
    return pr.created_at_parse_outcomes(raw_events(spark, tables_dir))


def raw_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every top-level record key with each JSON type it carries."""
    return pr.raw_key_profile(raw_events(spark, tables_dir))


def raw_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw texts landed more than once, with copies and loads."""
    return pr.raw_exact_duplicates(raw_events(spark, tables_dir))


def event_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids delivered with more than one content."""
    return an.event_id_conflicts(events_of(spark, tables_dir))


def sequence_ids(spark: SparkSession, tables_dir: str, start_account: int = 1, start_device: int = 1) -> DataFrame:
    """Number records lacking an account or a device from two counters in
    event-time order; saves the counters' next values beside the output."""
    ev = events_of(spark, tables_dir, keep=())
    missing = ev.where(F.col("account_id").isNull() | F.col("device_id").isNull()).select(
        "event_id", "created_at", "account_id", "device_id")
    order = [F.col("created_at").asc_nulls_last(), F.col("event_id").asc_nulls_last()]
    out = dense_sequences(missing, order, {
        "account_seq": (F.col("account_id").isNull(), start_account),
        "device_seq": (F.col("device_id").isNull(), start_device),
    }).select("event_id", "created_at", "account_seq", "device_seq")
    store = TableStore(spark, new_workspace(spark, "sequences"))
    store.write("numbered", out)
    numbered = store.read("numbered", out.schema)
    store.write("counters", numbered.agg(
        (F.coalesce(F.max("account_seq"), F.lit(start_account - 1)) + 1).alias("next_account_seq"),
        (F.coalesce(F.max("device_seq"), F.lit(start_device - 1)) + 1).alias("next_device_seq")))
    return numbered


# ---------------------------------------------------------------- analytics

def shared_devices(spark, tables_dir):
    """Devices used by two or more real accounts."""
    return an.shared_devices(events_of(spark, tables_dir))


def devices_per_account_histogram(spark, tables_dir):
    """How many accounts use 0, 1, 2, ... distinct devices."""
    return an.devices_per_account_histogram(events_of(spark, tables_dir))


def daily_active_persons(spark, tables_dir):
    """Per day: distinct persons, distinct real accounts, events."""
    return an.daily_active_persons(events_of(spark, tables_dir))


def daily_event_counts(spark, tables_dir):
    """Per day and load source: events, distinct ids, missing accounts and devices."""
    return an.daily_event_counts(events_of(spark, tables_dir))


def feed_history_overlap(spark, tables_dir):
    """Events delivered by both the history load and the feed, and whether copies agree."""
    return an.feed_history_overlap(events_of(spark, tables_dir))


def top_accounts(spark, tables_dir):
    """The twenty accounts with the most events, with devices and persons."""
    return an.top_accounts(events_of(spark, tables_dir))


def event_lateness_profile(spark, tables_dir):
    """Events per load source and how long after their event time they loaded."""
    return an.event_lateness_profile(events_of(spark, tables_dir))


def person_id_collisions(spark, tables_dir):
    """Person keys produced by more than one (account, device) pair."""
    return an.person_id_collisions(events_of(spark, tables_dir))


def account_person_changes(spark, tables_dir):
    """Every change of the person seen on each account."""
    return an.account_person_changes(events_of(spark, tables_dir))


def account_recency_rank(spark, tables_dir):
    """Each account's events numbered newest first."""
    return an.account_recency_rank(events_of(spark, tables_dir))


def account_retention(spark, tables_dir):
    """Accounts of each first week that have an event in later weeks."""
    return activity.account_retention(events_of(spark, tables_dir, keep=()))


def account_sessions(spark, tables_dir):
    """Each account's activity split where it was idle for over 30 minutes."""
    return activity.account_sessions(events_of(spark, tables_dir, keep=()))


def attribute_anonymous_events(spark, tables_dir):
    """Events without an account, with the account last seen on their device."""
    return activity.attribute_anonymous_events(events_of(spark, tables_dir, keep=()))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and devices grouped into connected identities through
    shared events."""
    ev = an.with_real_ids(events_of(spark, tables_dir, keep=()))
    pairs = ev.select(F.concat(F.lit("a:"), F.col("real_account")).alias("a"),
                      F.concat(F.lit("d:"), F.col("real_device")).alias("d")).distinct()
    pairs = checkpoint(pairs)
    nodes = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("d").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    edges = pairs.where(F.col("a").isNotNull() & F.col("d").isNotNull()).select(
        F.col("a").alias("u"), F.col("d").alias("v"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.when(F.col("node").startswith("a:"), F.lit("account")).otherwise(F.lit("device")).alias("node_type"),
        F.col("node").substr(F.lit(3), F.length("node")).alias("node_id"),
        F.col("component").alias("component_id"), "component_size")


def approx_daily_distinct_persons(spark, tables_dir):
    """Per day: events and an estimate of distinct persons (one HyperLogLog sketch each)."""
    return sk.approx_daily_distinct(events_of(spark, tables_dir, keep=()), "person_id")


def approx_account_event_quantiles(spark, tables_dir):
    """Accounts, max and approximate quantiles of events per account."""
    return sk.approx_count_quantiles(sk.per_account_counts(events_of(spark, tables_dir, keep=())))


def heavy_hitter_accounts(spark, tables_dir):
    """Accounts holding at least one percent of all events."""
    return sk.heavy_hitters(events_of(spark, tables_dir, keep=()))


def approx_distinct_devices_per_account(spark, tables_dir):
    """Per account: events and distinct devices."""
    return sk.distinct_devices_per_account(events_of(spark, tables_dir, keep=()))


# ---------------------------------------------------------------- API pages

def decoded_pages(spark: SparkSession, tables_dir: str, label_prefix: str | None = None) -> DataFrame:
    """The page log decoded once and checkpointed, for jobs that scan it
    several ways."""
    pages = read_parquet(spark, table_path(tables_dir, "feed_pages"))
    if label_prefix:
        pages = pages.where(F.col("label").startswith(label_prefix))
    return checkpoint(pg.decode_page_log(pages))


def decode_page_envelope(spark, tables_dir):
    """Every record of every successful page, retries included."""
    return pg.decode_envelopes(pg.decode_page_log(read(spark, tables_dir, "feed_pages")))


def page_rejects(spark, tables_dir):
    """Responses that yield no records, with the reason (end page included)."""
    return pg.page_rejects(pg.decode_page_log(read(spark, tables_dir, "feed_pages")))


def api_page_read(spark, tables_dir):
    """Per requested page: attempts, latest status, usable, records."""
    return pg.page_reads(pg.decode_page_log(read(spark, tables_dir, "feed_pages")))


def api_paged_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each session read page by page up to the first empty page;
    failed sessions are written to a report with the page that failed."""
    decoded = decoded_pages(spark, tables_dir)
    store = TableStore(spark, new_workspace(spark, "paged_scan"))
    store.write("failed_sessions", pg.scan_sessions(decoded).where(~F.col("complete")).select("label", "failed_page"))
    return pg.paged_scan(decoded)


def api_live_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan whole sessions through the client of a live scan, with the page log in the
    API's place; failed sessions are written to a report with the page that failed."""
    log = read(spark, tables_dir, "feed_pages")
    store = TableStore(spark, new_workspace(spark, "live_scan"))
    attempts = scan_logged(log, retries=most_attempts(log))
    store.write("attempts", attempts)
    decoded = checkpoint(pg.decode_page_log(store.read("attempts", attempts.schema)))
    store.write("failed_sessions", pg.scan_sessions(decoded).where(~F.col("complete")).select("label", "failed_page"))
    return pg.paged_scan(decoded).select("label", "page_number", "pos", "record")


def api_time_range_scan(spark, tables_dir):
    """Records of bounded sessions inside the bounds they requested."""
    return pg.time_range_scan(decoded_pages(spark, tables_dir))


def feed_scan_completeness(spark, tables_dir):
    """Per session: attempts, pages, failures, whether the scan reached its end."""
    return pg.scan_completeness(decoded_pages(spark, tables_dir))


def feed_poll_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scan every poll session and append its records to the raw table as
    one new load; failed sessions are reported."""
    decoded = decoded_pages(spark, tables_dir, "poll-")
    ws = new_workspace(spark, "poll_append")
    store = TableStore(spark, f"{ws}/reports")
    store.write("failed_sessions", pg.scan_sessions(decoded).where(~F.col("complete")).select("label", "failed_page"))
    scanned = pg.paged_scan(decoded)
    store.write("scanned", scanned)
    scanned = store.read("scanned", scanned.schema)
    raw = RawTable(spark, table_path(tables_dir, "raw_events"), f"{ws}/raw")
    raw.append(scanned.select(F.col("record").alias("raw_events")), "feed")
    return scanned.select(F.col("record").alias("raw_events"), "label", "page_number", "pos")


# ---------------------------------------------------------------- reconciliation

def diff_rows(spark, tables_dir):
    """Keys inserted, deleted, updated or duplicated between parent and local."""
    return rc.diff_rows(map_version(spark, tables_dir, "parent"), map_version(spark, tables_dir, "local"),
                        "account_id", MAP_VALUES)


def diff_cells(spark, tables_dir):
    """Old and new value of every changed cell between parent and local."""
    return rc.diff_cells(map_version(spark, tables_dir, "parent"), map_version(spark, tables_dir, "local"),
                         "account_id", MAP_VALUES)


def diff_tolerant(spark, tables_dir):
    """Diff ignoring case, surrounding white space and tiny numeric changes."""
    return rc.diff_tolerant(map_version(spark, tables_dir, "parent"), map_version(spark, tables_dir, "local"),
                            "account_id", MAP_VALUES)


def diff_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diff local against a snapshot written with a newer column set; the
    column changes are written beside the result."""
    a = map_version(spark, tables_dir, "local")
    b = read(spark, tables_dir, "map_drift")
    store = TableStore(spark, new_workspace(spark, "schema_drift"))
    store.write("column_changes", spark.createDataFrame(rc.schema_changes(a, b), "column string, change string"))
    return rc.diff_schema_drift(a, b, "account_id")


def diff_summary(spark, tables_dir):
    """Row and column counts of the parent-to-local diff in one row."""
    return rc.diff_summary(map_version(spark, tables_dir, "parent"), map_version(spark, tables_dir, "local"),
                           "account_id", MAP_VALUES)


def apply_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patch parent with diff(parent, local); writes the patched table."""
    parent = map_version(spark, tables_dir, "parent")
    diff = rc.diff_rows(parent, map_version(spark, tables_dir, "local"), "account_id", MAP_VALUES)
    store = TableStore(spark, new_workspace(spark, "patch"))
    patched = rc.apply_patch(parent, diff, "account_id")
    store.write("patched", patched)
    return store.read("patched", patched.schema)


def apply_schema_patch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Make a patch from local to a snapshot with other columns, store it, and apply
    the stored patch to local; writes the patched table."""
    local = map_version(spark, tables_dir, "local")
    store = TableStore(spark, new_workspace(spark, "schema_patch"))
    patch = {}
    for name, part in zip(("columns", "rows"), pt.schema_patch(local, read(spark, tables_dir, "map_drift"), "account_id")):
        store.write(f"patch_{name}", part)
        patch[name] = store.read(f"patch_{name}", part.schema)
    patched = pt.apply_schema_patch(local, patch["columns"], patch["rows"], "account_id")
    store.write("patched", patched)
    return store.read("patched", patched.schema)


def apply_patch_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patch remote, which was edited since, with diff(parent, local); writes the patched
    table, the conflicts, and the updates whose key remote lacks."""
    parent, local, remote = (map_version(spark, tables_dir, v) for v in ("parent", "local", "remote"))
    store = TableStore(spark, new_workspace(spark, "checked_patch"))
    diff = rc.diff_rows(parent, local, "account_id", MAP_VALUES)
    store.write("patch", diff)
    diff = store.read("patch", diff.schema)
    for name, made in (("patched", pt.apply_patch_checked), ("conflicts", pt.patch_conflicts), ("missing", pt.missing_updates)):
        store.write(name, made(remote, diff, "account_id"))
    return store.read("patched", pt.apply_patch_checked(remote, diff, "account_id").schema)


def merge_three_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge local and remote against parent; writes the merged table and
    the conflicting cells."""
    p, l, r = (map_version(spark, tables_dir, v) for v in ("parent", "local", "remote"))
    store = TableStore(spark, new_workspace(spark, "merge"))
    merged = rc.merge_three_way(p, l, r, "account_id", MAP_VALUES)
    store.write("merged", merged)
    store.write("conflicts", rc.merge_conflicts(p, l, r, "account_id", MAP_VALUES))
    return store.read("merged", merged.schema)


def merge_conflicts(spark, tables_dir):
    """Cells local and remote changed to different values."""
    p, l, r = (map_version(spark, tables_dir, v) for v in ("parent", "local", "remote"))
    return rc.merge_conflicts(p, l, r, "account_id", MAP_VALUES)


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the same tables (registered as views under their names),
# stating what the jobs above return; the tests compare the two.

CHECK_NOT_NULL_HISTORY_SQL = """
SELECT c.column_name, h.event_id, h.account_id, h.device_id, h.created_at
FROM event_history h, (VALUES ('event_id'), ('account_id'), ('device_id'), ('created_at')) c(column_name)
WHERE (c.column_name = 'event_id' AND h.event_id IS NULL) OR (c.column_name = 'account_id' AND h.account_id IS NULL)
   OR (c.column_name = 'device_id' AND h.device_id IS NULL) OR (c.column_name = 'created_at' AND h.created_at IS NULL)
"""

CHECK_UNIQUE_EVENTS_SQL = None  # set below from the models' SQL

CHECK_ACCEPTED_STATUS_SQL = """
SELECT CAST(status AS VARCHAR) AS value, count(*) AS occurrences FROM feed_pages
WHERE status IS NOT NULL AND CAST(status AS VARCHAR) NOT IN ('200') GROUP BY 1
"""

DIMENSION_REFERENTIAL_SQL = """
SELECT 'accounts' AS "check", account_id AS id, person_id FROM account_map_target a
WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM persons_target WHERE person_id IS NOT NULL)
UNION ALL
SELECT 'devices', device_id, person_id FROM device_map_target
WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM persons_target WHERE person_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'events', person_id, person_id FROM events_target
WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM persons_target WHERE person_id IS NOT NULL)
"""

STALE_DIMENSION_ROWS_SQL = """
SELECT 'persons' AS "table", person_id AS id, person_id, created_at FROM persons_target p
WHERE NOT EXISTS (SELECT 1 FROM events_target e WHERE e.person_id = p.person_id)
UNION ALL
SELECT 'accounts', account_id, person_id, created_at FROM account_map_target a
WHERE NOT EXISTS (SELECT 1 FROM events_target e WHERE e.cov_account_id = a.account_id AND e.person_id = a.person_id)
UNION ALL
SELECT 'devices', device_id, person_id, created_at FROM device_map_target d
WHERE NOT EXISTS (SELECT 1 FROM events_target e WHERE e.con_device_id = d.device_id AND e.person_id = d.person_id)
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'events' AS "table", max(created_at) AS mark, count(*) AS rows FROM events_target
UNION ALL SELECT 'persons', max(created_at), count(*) FROM persons_target
UNION ALL SELECT 'accounts', max(created_at), count(*) FROM account_map_target
UNION ALL SELECT 'devices', max(created_at), count(*) FROM device_map_target
"""

UPSERT_ACCOUNT_MAP_SQL = """
SELECT account_id, person_id, created_at FROM account_map_target t
WHERE account_id IS NULL OR account_id NOT IN (
  SELECT account_id FROM map_versions WHERE version = 'remote' AND account_id IS NOT NULL)
UNION ALL
SELECT account_id, person_id, created_at FROM map_versions WHERE version = 'remote'
"""

QUALITY_REPORT_TARGETS_SQL = """
SELECT 'events' AS model, 'event_id' AS "column", 'unique' AS "check",
  (SELECT count(*) FROM (SELECT event_id FROM events_target WHERE event_id IS NOT NULL
                         GROUP BY 1 HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'events', 'event_id', 'not_null', count(*) FILTER (WHERE event_id IS NULL) FROM events_target
UNION ALL SELECT 'events', 'cov_account_id', 'not_null', count(*) FILTER (WHERE cov_account_id IS NULL) FROM events_target
UNION ALL SELECT 'events', 'con_device_id', 'not_null', count(*) FILTER (WHERE con_device_id IS NULL) FROM events_target
UNION ALL SELECT 'events', 'person_id', 'not_null', count(*) FILTER (WHERE person_id IS NULL) FROM events_target
UNION ALL SELECT 'events', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM events_target
UNION ALL SELECT 'persons', 'person_id', 'unique', (SELECT count(*) FROM (SELECT person_id FROM persons_target
  WHERE person_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'persons', 'person_id', 'not_null', count(*) FILTER (WHERE person_id IS NULL) FROM persons_target
UNION ALL SELECT 'persons', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM persons_target
UNION ALL SELECT 'persons', 'created_at', 'accepted_values', 0
UNION ALL SELECT 'accounts', 'account_id', 'unique', (SELECT count(*) FROM (SELECT account_id FROM account_map_target
  WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'accounts', 'account_id', 'not_null', count(*) FILTER (WHERE account_id IS NULL) FROM account_map_target
UNION ALL SELECT 'accounts', 'person_id', 'not_null', count(*) FILTER (WHERE person_id IS NULL) FROM account_map_target
UNION ALL SELECT 'accounts', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM account_map_target
UNION ALL SELECT 'accounts', 'created_at', 'accepted_values', 0
UNION ALL SELECT 'devices', 'device_id', 'unique', (SELECT count(*) FROM (SELECT device_id FROM device_map_target
  WHERE device_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'devices', 'device_id', 'not_null', count(*) FILTER (WHERE device_id IS NULL) FROM device_map_target
UNION ALL SELECT 'devices', 'person_id', 'not_null', count(*) FILTER (WHERE person_id IS NULL) FROM device_map_target
UNION ALL SELECT 'devices', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM device_map_target
UNION ALL SELECT 'devices', 'created_at', 'accepted_values', 0
"""


def _with_events(body: str) -> str:
    from eventloom.plans.models import EVENTS_SQL

    return EVENTS_SQL + body


CHECK_UNIQUE_EVENTS_SQL = _with_events("""
SELECT event_id, count(*) AS occurrences FROM ev WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
""")

LATE_EVENT_SPLIT_SQL = _with_events("""
, m AS (SELECT max(created_at) AS mark FROM events_target)
SELECT event_id, batch_id, created_at,
       CASE WHEN m.mark IS NULL OR created_at > m.mark THEN 'accepted' ELSE 'late' END AS status
FROM ev, m
""")

SEQUENCE_IDS_SQL = _with_events("""
, miss AS (SELECT * FROM ev WHERE account_id IS NULL OR device_id IS NULL)
SELECT event_id, created_at,
  CASE WHEN account_id IS NULL THEN row_number() OVER (PARTITION BY account_id IS NULL
       ORDER BY created_at NULLS LAST, encode(event_id) NULLS LAST) END AS account_seq,
  CASE WHEN device_id IS NULL THEN row_number() OVER (PARTITION BY device_id IS NULL
       ORDER BY created_at NULLS LAST, encode(event_id) NULLS LAST) END AS device_seq
FROM miss
""")

INCREMENTAL_REFRESH_SQL = _with_events("""
, fm AS (SELECT max(created_at) AS mark FROM events_target)
, new AS (SELECT event_id, cov_account_id, con_device_id, person_id, created_at FROM ev, fm
          WHERE fm.mark IS NULL OR ev.created_at > fm.mark)
, fact AS (SELECT * FROM events_target t WHERE t.event_id IS NULL
             OR t.event_id NOT IN (SELECT event_id FROM new WHERE event_id IS NOT NULL)
           UNION ALL SELECT * FROM new)
, pm AS (SELECT max(created_at) AS mark FROM persons_target)
, pnew AS (SELECT person_id, max(created_at) AS created_at FROM fact, pm
           WHERE pm.mark IS NULL OR fact.created_at > pm.mark GROUP BY person_id)
, persons AS (SELECT * FROM persons_target WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM pnew)
              UNION ALL SELECT * FROM pnew)
, am AS (SELECT max(created_at) AS mark FROM account_map_target)
, anew AS (SELECT account_id, person_id, created_at FROM (
     SELECT cov_account_id AS account_id, person_id, created_at, row_number() OVER (PARTITION BY cov_account_id
       ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) AS r
     FROM fact, am WHERE am.mark IS NULL OR fact.created_at > am.mark) WHERE r = 1)
, accounts AS (SELECT * FROM account_map_target WHERE account_id IS NULL
                 OR account_id NOT IN (SELECT account_id FROM anew) UNION ALL SELECT * FROM anew)
, dm AS (SELECT max(created_at) AS mark FROM device_map_target)
, dnew AS (SELECT device_id, person_id, created_at FROM (
     SELECT con_device_id AS device_id, person_id, created_at, row_number() OVER (PARTITION BY con_device_id
       ORDER BY created_at DESC NULLS LAST, encode(person_id) DESC) AS r
     FROM fact, dm WHERE dm.mark IS NULL OR fact.created_at > dm.mark) WHERE r = 1)
, devices AS (SELECT * FROM device_map_target WHERE device_id IS NULL
                OR device_id NOT IN (SELECT device_id FROM dnew) UNION ALL SELECT * FROM dnew)
SELECT 'events' AS "table", event_id AS id, person_id, created_at, cov_account_id, con_device_id FROM fact
UNION ALL SELECT 'persons', person_id, person_id, created_at, NULL, NULL FROM persons
UNION ALL SELECT 'accounts', account_id, person_id, created_at, NULL, NULL FROM accounts
UNION ALL SELECT 'devices', device_id, person_id, created_at, NULL, NULL FROM devices
""")


# ---------------------------------------------------------------- streams

def _stream_raw(spark: SparkSession, tables_dir: str):
    from eventloom.streaming.sources import stream_table

    return stream_table(spark, table_path(tables_dir, "raw_events"), RAW_SCHEMA)


def incremental_models_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the fact and identity tables current as raw loads stream in,
    starting from empty tables; long form of the final tables."""
    from eventloom.plans.refresh import read_models
    from eventloom.streaming.loads import stream_models

    ws = new_workspace(spark, "stream_models")
    store = TableStore(spark, f"{ws}/models")
    stream_models(_stream_raw(spark, tables_dir), store, f"{ws}/checkpoint")
    return long_form(read_models(store))


def incremental_vs_full_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the tables of a load-by-load streamed run with a full rebuild."""
    inc = incremental_models_stream(spark, tables_dir)
    full = full_refresh_all(spark, tables_dir)
    return rc.compare_by_group(inc, full, "table", "id", groups=list(MODEL_TABLES))


def late_event_split_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag events accepted or late as raw loads stream in."""
    from eventloom.streaming.monitors import late_split_stream

    ws = new_workspace(spark, "stream_late")
    late_split_stream(_stream_raw(spark, tables_dir), TableStore(spark, f"{ws}/state"), f"{ws}/out",
                      f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/out").select("event_id", "batch_id", "created_at", "status")


def event_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event id: first load, copies and versions, kept as stream state."""
    from eventloom.streaming.monitors import dedup_result, dedup_stream

    ws = new_workspace(spark, "stream_dedup")
    dedup_stream(_stream_raw(spark, tables_dir), f"{ws}/out", f"{ws}/checkpoint")
    return dedup_result(spark, f"{ws}/out")


def daily_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day event counts kept current over the raw stream."""
    from eventloom.streaming.monitors import daily_counts_result
    from eventloom.streaming.monitors import daily_counts_stream as run

    ws = new_workspace(spark, "stream_daily")
    run(_stream_raw(spark, tables_dir), f"{ws}/out", f"{ws}/checkpoint")
    return daily_counts_result(spark, f"{ws}/out")


def api_poll_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poll growing API sessions as a stream into the raw table, each record once."""
    from eventloom.streaming.polls import delivered_records, poll_stream
    from eventloom.streaming.sources import stream_table

    ws = new_workspace(spark, "api_poll")
    path = table_path(tables_dir, "live_pages")
    store, raw = TableStore(spark, f"{ws}/state"), RawTable(spark, table_path(tables_dir, "raw_events"), f"{ws}/raw")
    poll_stream(stream_table(spark, path, spark.read.parquet(path).schema), store, raw, f"{ws}/checkpoint")
    return delivered_records(store)


def live_models_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the fact and identity tables current straight from growing API sessions, from
    empty tables on; long form."""
    from eventloom.streaming.live_models import add_events
    from eventloom.streaming.polls import poll_stream
    from eventloom.streaming.sources import stream_table

    ws = new_workspace(spark, "live_models")
    path, group = table_path(tables_dir, "live_pages"), model_group(spark, f"{ws}/models")
    poll_stream(stream_table(spark, path, spark.read.parquet(path).schema), TableStore(spark, f"{ws}/state"),
                RawTable(spark, None, f"{ws}/raw"), f"{ws}/checkpoint", lambda rows, version: add_events(group, rows, version))
    return long_form({name: group.read(name) for name in MODEL_TABLES})


def feed_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest poll sessions from the page log as a stream into the raw table."""
    from eventloom.streaming.feed import feed_ingest_stream as run
    from eventloom.streaming.feed import ingested_records
    from eventloom.streaming.sources import stream_table

    ws = new_workspace(spark, "stream_feed")
    pages_path = table_path(tables_dir, "feed_pages")
    schema = spark.read.parquet(pages_path).schema
    store = TableStore(spark, f"{ws}/state")
    raw = RawTable(spark, table_path(tables_dir, "raw_events"), f"{ws}/raw")
    run(stream_table(spark, pages_path, schema), store, raw, f"{ws}/checkpoint")
    return ingested_records(store)


STREAM_LATE_SPLIT_SQL = _with_events("""
, per_load AS (SELECT batch_id, any_value(loaded_at) AS loaded_at, max(created_at) AS lmax FROM ev GROUP BY batch_id)
, prev AS (SELECT batch_id, max(lmax) OVER (ORDER BY loaded_at, batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p FROM per_load)
SELECT event_id, batch_id, created_at,
       CASE WHEN p IS NULL OR created_at > p THEN 'accepted' ELSE 'late' END AS status
FROM ev JOIN prev USING (batch_id)
""")

STREAM_EVENT_DEDUP_SQL = _with_events("""
SELECT event_id, arg_min(batch_id, (loaded_at, batch_id)) AS first_batch_id, count(*) AS copies,
       count(DISTINCT (cov_account_id, con_device_id, created_at)) AS versions
FROM ev WHERE event_id IS NOT NULL GROUP BY event_id
""")

STREAM_DAILY_COUNTS_SQL = _with_events("""
SELECT CAST(created_at AS DATE) AS day, count(*) AS events, count(DISTINCT event_id) AS event_ids
FROM ev WHERE created_at IS NOT NULL GROUP BY 1
""")


# ---------------------------------------------------------------- text files and exports

def feed_range_csv_export(spark: SparkSession, tables_dir: str, start: str = "2024-01-01",
                          end: str = "2024-01-03") -> DataFrame:
    """Export each bounded session's records created in [start, end) to one
    CSV per session; records with keys outside the header are listed as
    rejects.  Returns the written lines."""
    from eventloom.sources.csv_export import export_lines, export_records, write_session_csvs

    ws = new_workspace(spark, "csv_export")
    store = TableStore(spark, f"{ws}/tables")
    recs = export_records(decoded_pages(spark, tables_dir), start, end)
    store.write("records", recs)
    lines, rejects = export_lines(store.read("records", recs.schema))
    store.write("lines", lines)
    lines = store.read("lines", lines.schema)
    write_session_csvs(lines, f"{ws}/csv")
    store.write("rejects", rejects)
    return lines


def column_list_csv_export(spark: SparkSession, tables_dir: str,
                           columns=("event_id", "device_id", "account_id", "created_at")) -> DataFrame:
    """Export each bounded session's records to one CSV per session with the
    given columns.  Returns the written lines."""
    from eventloom.sources.csv_export import export_lines, export_records, write_session_csvs

    ws = new_workspace(spark, "column_csv_export")
    store = TableStore(spark, f"{ws}/tables")
    recs = export_records(decoded_pages(spark, tables_dir))
    store.write("records", recs)
    lines, _ = export_lines(store.read("records", recs.schema), columns)
    store.write("lines", lines)
    lines = store.read("lines", lines.schema)
    write_session_csvs(lines, f"{ws}/csv")
    return lines


def convert_table_format(spark: SparkSession, tables_dir: str, target: str = "ndjson") -> DataFrame:
    """Parse every text file into cells and write each in ``target`` format
    (csv, tsv, ssv, json or ndjson).  Returns the cells."""
    from eventloom.sources import text_tables as tt

    ws = new_workspace(spark, "convert")
    store = TableStore(spark, f"{ws}/tables")
    parsed = tt.parse_text_tables(read(spark, tables_dir, "text_tables"))
    store.write("parsed", parsed)
    parsed = store.read("parsed", parsed.schema)
    tt.write_lines(tt.render(parsed, target), f"{ws}/{target}")
    return tt.cells(parsed)


def text_table_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each text file against the account-map columns."""
    from eventloom.sources import text_tables as tt

    return tt.validate(tt.parse_text_tables(read(spark, tables_dir, "text_tables")))


def match_rows_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match parent and local rows of the account map without a key."""
    from eventloom.operators.keyless import match_rows_keyless as match

    return match(map_version(spark, tables_dir, "parent"), map_version(spark, tables_dir, "local"))
