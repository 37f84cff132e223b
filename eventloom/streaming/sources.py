"""Streaming reads of tables that grow by whole files."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventloom.storage import _fs


def stream_table(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream a Parquet table as its files arrive.  ``path`` may be a
    folder of files or a single file (streamed from its folder, filtered by
    name)."""
    fs, p = _fs(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def state_on_disk(spark: SparkSession):
    """Streams started within keep their state in RocksDB, on disk, instead of
    the executors' memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, wait for it to
    finish, and return the finished query.  ``query_builder`` is a
    DataStreamWriter without a trigger or checkpoint."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream failed: {q.exception()}")
    return q
