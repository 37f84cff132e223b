"""Polling API sessions that keep growing as a stream into the raw table.

A session is a list of records that only grows.  Page ``p`` of size ``n`` shows the
positions from ``p * n`` on, as far as they exist at the time of the request, so the last
page fills up and an empty page means "nothing yet".  Progress is therefore counted in
records, not pages: for each session the stream keeps the first position that it has not
delivered.  Pages beyond a gap are kept until the gap is filled.

All state is versioned by micro-batch, and a load's number is saved before anything is
appended under it, so a repeated micro-batch replaces its own load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.sources import pages as pg
from eventloom.sources.raw import RawTable, load_time
from eventloom.storage import TableStore, checkpoint
from eventloom.streaming.feed import _load_number
from eventloom.streaming.sources import run_available

DELIVERED_SCHEMA = "label string, position bigint, raw_events string"
OFFSETS_SCHEMA = "label string, next bigint"


def covered_until(pages: DataFrame, offsets: DataFrame) -> DataFrame:
    """How far each session is covered without a gap: ``label``, ``next`` (delivered before),
    ``reach``.  ``pages``: ``label``, ``start``, ``n``, one row for each usable response.

    Only the responses' bounds are sorted by session, never their records."""
    spans = pages.join(offsets, "label", "left").select(
        "label", "start", (F.col("start") + F.col("n")).alias("end"), F.coalesce("next", F.lit(0)).alias("next"))
    before = Window.partitionBy("label").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = spans.withColumn("covered", F.greatest("next", F.max("end").over(before)))
    return covered.groupBy("label").agg(
        F.first("next").alias("next"),
        F.coalesce(F.min(F.when(F.col("start") > F.col("covered"), F.col("covered"))),
                   F.greatest(F.first("next"), F.max("end"))).alias("reach"))


def poll_stream(stream: DataFrame, store: TableStore, raw: RawTable, checkpoint_dir: str,
                then: Callable[[DataFrame, int], None] | None = None):
    """Run the stream over page-log rows that arrive in ``fetched_at`` order.

    Each list position is delivered once, from the earliest response that shows it, as soon
    as all positions before it are there.  ``then`` gets the records that a micro-batch has
    delivered, and its version; a repeated micro-batch passes on the same ones again."""
    def body(df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        load = _load_number(store, raw, version)
        held = store.read("held_pages", df.schema, before=version)
        offsets = store.read("offsets", store.spark.createDataFrame([], OFFSETS_SCHEMA).schema, before=version)
        rows = checkpoint(held.unionByName(df.where((F.col("page_number") >= 0) & (F.col("row_count") > 0))))
        decoded = checkpoint(pg.decode_page_log(rows).where("page.usable and page.n > 0")
                             .withColumn("start", F.col("page_number") * F.col("row_count")))
        reach = checkpoint(covered_until(decoded.select("label", "start", F.col("page.n").alias("n")), offsets))

        records = (decoded.select("label", "fetched_at", "start", F.posexplode("page.items").alias("pos", "_v"))
                   .withColumn("position", F.col("start") + F.col("pos")).join(reach, "label")
                   .where((F.col("position") >= F.col("next")) & (F.col("position") < F.col("reach"))))
        delivered = records.select("label", "position", "fetched_at", F.to_json("_v").alias("record")).groupBy(
            "label", "position").agg(F.min_by("record", "fetched_at").alias("raw_events"))
        store.write("delivered", delivered, version)
        landed = store.spark.read.schema(DELIVERED_SCHEMA).parquet(store.path("delivered", version))
        if not landed.isEmpty():
            raw.append(landed.select("raw_events"), "feed", batch_id=load, loaded_at=load_time())
            if then:
                then(landed, version)
        beyond = (decoded.join(reach, "label").where(F.col("start") + F.col("page.n") > F.col("reach"))
                  .select("label", "fetched_at").distinct())
        store.write("held_pages", rows.join(beyond, ["label", "fetched_at"], "left_semi").select(*df.columns), version)
        store.write("offsets", offsets.join(reach, "label", "left_anti").union(reach.select("label", "reach")), version)

    return run_available(stream.writeStream.foreachBatch(body), checkpoint_dir)


def delivered_records(store: TableStore) -> DataFrame:
    """Every record that the stream has delivered: ``label``, ``position``, ``raw_events``."""
    paths = [store.path("delivered", v) for v in store.versions("delivered")]
    if not paths:
        return store.spark.createDataFrame([], DELIVERED_SCHEMA)
    return store.spark.read.schema(DELIVERED_SCHEMA).parquet(*paths)
