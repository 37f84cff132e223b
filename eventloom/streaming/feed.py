"""Ingesting API page logs as a stream into the raw table.

Page rows arrive in ``fetched_at`` order.  A session is open until its scan
reaches the end page; then its records go to the raw table, and later pages of it
are ignored.  Between micro-batches only the pages of open sessions are kept.
All state is versioned by micro-batch, and a load's number is saved before
anything is appended under it, so a repeated micro-batch replaces its own load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources import pages as pg
from eventloom.sources.raw import RawTable, load_time
from eventloom.storage import SmallState, TableStore, checkpoint
from eventloom.streaming.sources import run_available

INGESTED_SCHEMA = "raw_events string, label string, page_number bigint, pos int, batch_id bigint"


def _load_number(store: TableStore, raw: RawTable, version: int) -> int:
    """The load that micro-batch ``version`` appends: chosen once, then kept."""
    numbers = SmallState(store.spark, f"{store.root}/load_numbers")
    if version not in numbers.versions():
        # Every earlier micro-batch is complete, so only its loads are in the table.
        numbers.write(raw.next_batch_id(), version)
    return numbers.read(before=version + 1)


def feed_ingest_stream(stream: DataFrame, store: TableStore, raw: RawTable, checkpoint_dir: str,
                       label_prefix: str = "poll-"):
    """Run the ingest over a stream of page-log rows."""
    spark: SparkSession = store.spark

    def body(df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        load = _load_number(store, raw, version)
        rows = df.where(F.col("label").startswith(label_prefix))
        before = [store.path("released", v) for v in store.versions("released") if v < version]
        if before:
            rows = rows.join(spark.read.parquet(*before), "label", "left_anti").select(*df.columns)
        held = store.read("open_pages", df.schema, before=version)
        touched = rows.select("label").distinct()
        pages = checkpoint(held.join(touched, "label", "left_semi").select(*df.columns).unionByName(rows))
        decoded = checkpoint(pg.decode_page_log(pages))
        done = checkpoint(pg.scan_sessions(decoded).where("complete").select("label"))
        records = pg.paged_scan(decoded.join(done, "label", "left_semi"))
        store.write("ingested", records.select(F.col("record").alias("raw_events"), "label", "page_number", "pos")
                    .withColumn("batch_id", F.lit(load).cast("bigint")), version)
        ingested = spark.read.schema(INGESTED_SCHEMA).parquet(store.path("ingested", version))
        if not ingested.isEmpty():
            raw.append(ingested.select("raw_events"), "feed", batch_id=load, loaded_at=load_time())
        store.write("open_pages", held.join(touched, "label", "left_anti").select(*df.columns)
                    .unionByName(pages.join(done, "label", "left_anti").select(*df.columns)), version)
        store.write("released", done, version)

    return run_available(stream.writeStream.foreachBatch(body), checkpoint_dir)


def ingested_records(store: TableStore) -> DataFrame:
    """Every record the stream appended: raw_events, label, page_number, pos."""
    spark = store.spark
    paths = [store.path("ingested", v) for v in store.versions("ingested")]
    if not paths:
        return spark.createDataFrame([], INGESTED_SCHEMA).drop("batch_id")
    return spark.read.schema(INGESTED_SCHEMA).parquet(*paths).drop("batch_id")
