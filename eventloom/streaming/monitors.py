"""Stateful monitors over the raw stream: late events, per-id dedup state,
daily counts.

Results land in append-only logs, one folder per micro-batch written in
overwrite mode, so a replayed micro-batch replaces its own output.  Counting
state lives in Spark's checkpointed state store (streaming aggregation), so
it survives restarts; distinct counts are kept exact by aggregating on the
(group, id) pair and folding the pairs when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from eventloom.operators.marks import ntz_literal
from eventloom.plans.models import core_events
from eventloom.storage import TableStore
from eventloom.streaming.sources import run_available, state_on_disk

MARK_SCHEMA = StructType([StructField("mark", TimestampNTZType())])


def _log_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:012d}"


def late_split_stream(stream: DataFrame, store: TableStore, out_root: str, checkpoint: str):
    """Tag each event of each load accepted or late against the mark set by
    the loads before it: the newest non-null event time of all earlier
    loads.  Events of one load do not affect each other; the mark is saved
    per micro-batch beside the stream's progress."""

    def body(df: DataFrame, batch_id: int) -> None:
        row = store.read("mark", MARK_SCHEMA, before=batch_id + 1).first()
        mark0 = row["mark"] if row else None
        ev = core_events(df, keep=["batch_id", "loaded_at"]).persist()
        per_load = ev.groupBy("batch_id", "loaded_at").agg(F.max("created_at").alias("_lmax"))
        w = Window.orderBy("loaded_at", "batch_id").rowsBetween(Window.unboundedPreceding, -1)
        start = ntz_literal(mark0) if mark0 is not None else F.lit(None).cast("timestamp_ntz")
        prev = per_load.select("batch_id", F.greatest(start, F.max("_lmax").over(w)).alias("_prev"))
        tagged = ev.join(F.broadcast(prev), "batch_id").select(
            "event_id", "batch_id", "created_at",
            F.when(F.col("_prev").isNull() | (F.col("created_at") > F.col("_prev")), F.lit("accepted"))
            .otherwise(F.lit("late")).alias("status"))
        tagged.write.mode("overwrite").parquet(_log_path(out_root, batch_id))
        new_mark = ev.agg(F.max("created_at")).first()[0]
        if mark0 is not None and (new_mark is None or new_mark < mark0):
            new_mark = mark0
        store.write("mark", store.spark.createDataFrame([(new_mark,)], MARK_SCHEMA), batch_id + 1)
        ev.unpersist()

    return run_available(stream.writeStream.foreachBatch(body), checkpoint)


def _append_updates(out_root: str):
    def body(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(_log_path(out_root, batch_id))
    return body


def dedup_stream(stream: DataFrame, out_root: str, checkpoint: str):
    """Per (event id, content version): the first load holding it and its
    number of copies, kept in the state store and emitted as it changes."""
    ev = core_events(stream, keep=["batch_id", "loaded_at"]).where(F.col("event_id").isNotNull())
    agg = ev.groupBy("event_id", F.struct("cov_account_id", "con_device_id", "created_at").alias("version")).agg(
        F.min(F.struct("loaded_at", "batch_id")).alias("first"), F.count(F.lit(1)).alias("copies"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_append_updates(out_root))
    with state_on_disk(stream.sparkSession):
        return run_available(writer, checkpoint)


def dedup_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Fold the dedup log: the newest state of each (id, version), then one
    row per event id: first_batch_id, copies, versions."""
    log = spark.read.parquet(out_root)
    newest = log.groupBy("event_id", "version").agg(F.max_by(F.struct("first", "copies"), "batch").alias("s"))
    return newest.groupBy("event_id").agg(
        F.min("s.first").getField("batch_id").alias("first_batch_id"),
        F.sum("s.copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
    )


def daily_counts_stream(stream: DataFrame, out_root: str, checkpoint: str):
    """Per (day, event id) event counts, kept in the state store; no event
    is dropped for lateness, so no watermark."""
    ev = core_events(stream).where(F.col("created_at").isNotNull())
    agg = ev.groupBy(F.to_date("created_at").alias("day"), "event_id").agg(F.count(F.lit(1)).alias("events"))
    writer = agg.writeStream.outputMode("update").foreachBatch(_append_updates(out_root))
    with state_on_disk(stream.sparkSession):
        return run_available(writer, checkpoint)


def daily_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Per day: event rows and distinct non-null event ids."""
    log = spark.read.parquet(out_root)
    newest = log.groupBy("day", "event_id").agg(F.max_by("events", "batch").alias("events"))
    return newest.groupBy("day").agg(F.sum("events").cast("bigint").alias("events"),
                                     F.count("event_id").alias("event_ids"))
