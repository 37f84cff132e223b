"""The raw table: landed JSON records, one per row, tagged with their load.

Schema: ``raw_events STRING`` (one record as JSON object text), ``batch_id
BIGINT`` (the load), ``source STRING`` (``history`` or ``feed``),
``loaded_at TIMESTAMP_NTZ``.  Loads are ordered by ``loaded_at`` then
``batch_id``.

A ``RawTable`` is a base dataset plus the loads appended to it, each load
in its own folder so that a retried append overwrites itself instead of
landing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from eventloom.functions.records import epoch_ns_to_timestamp, field_epoch_ns, is_object, parse_select, strict_json
from eventloom.operators.marks import ntz_literal
from eventloom.storage import SmallState, _fs

RAW_SCHEMA = StructType([
    StructField("raw_events", StringType()),
    StructField("batch_id", LongType()),
    StructField("source", StringType()),
    StructField("loaded_at", TimestampNTZType()),
])

HISTORY_SCHEMA = StructType([
    StructField("event_id", StringType()),
    StructField("account_id", StringType()),
    StructField("device_id", StringType()),
    StructField("created_at", LongType()),
])


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose text is not exactly one JSON object: raw_events, batch_id,
    loaded_at and reason ('invalid_json' or 'not_object').  The same test
    as the record readers apply, so every row is either a record or here."""
    tagged = parse_select(raw, "raw_events", "batch_id", "loaded_at",
                          F.explode(F.array(strict_json(F.col("raw_events")))).alias("_v"))
    obj = is_object(F.col("_v"))
    reason = (F.when(F.col("_v").isNull(), F.lit("invalid_json"))
              .when(~obj, F.lit("not_object")))
    return tagged.select("raw_events", "batch_id", "loaded_at", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def with_event_date(raw: DataFrame) -> DataFrame:
    """Every raw row with ``event_date``, the UTC date of its record's
    ``created_at``; null without one, or when the text is no record."""
    parsed = parse_select(raw, *RAW_SCHEMA.fieldNames(), F.explode(F.array(strict_json("raw_events"))).alias("_v"))
    time = F.when(is_object(F.col("_v")), epoch_ns_to_timestamp(field_epoch_ns(F.col("_v"))))
    return parsed.select(*RAW_SCHEMA.fieldNames(), F.to_date(time).alias("event_date"))


def history_records(history: DataFrame) -> DataFrame:
    """One JSON object text per history row, keys event_id, account_id,
    device_id, created_at; values unchanged, nulls left out."""
    return history.select(F.to_json(F.struct(*[F.col(c) for c in HISTORY_SCHEMA.fieldNames()]))
                          .alias("raw_events"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read history Parquet with the declared four-column schema, skipping
    unreadable files instead of failing the load."""
    return (spark.read.schema(HISTORY_SCHEMA).option("ignoreCorruptFiles", "true")
            .parquet(path))


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path`` that gave no rows when read as history: corrupt,
    not Parquet, or empty.  ``file`` column."""
    def norm(c):
        # Local paths come back as file:/x from listings and file:///x from scans.
        return F.regexp_replace(c, "^file:/+", "file:/")

    listed = spark.read.format("binaryFile").load(path).select(F.col("path").alias("file"))
    seen = read_history(spark, path).select(norm(F.input_file_name()).alias("_f")).distinct()
    return listed.join(seen, norm(F.col("file")) == F.col("_f"), "left_anti")


def load_time() -> dt.datetime:
    """The current UTC time, truncated to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RawTable:
    """A raw table made of a base dataset and appended loads."""

    def __init__(self, spark: SparkSession, base: str | None, root: str):
        self.spark = spark
        self.base = base
        self.root = root.rstrip("/")

    def _load_dir(self, batch_id: int) -> str:
        return f"{self.root}/loads/{batch_id:012d}"

    def _appended(self) -> list[str]:
        fs, p = _fs(self.spark, f"{self.root}/loads")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(st.getPath().toString())
        return sorted(out)

    def read(self) -> DataFrame:
        paths = ([self.base] if self.base else []) + self._appended()
        if not paths:
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self.spark.read.schema(RAW_SCHEMA).parquet(*paths)

    def read_past(self, mark: dt.datetime | None) -> DataFrame:
        """The table without appended loads whose events are all at or before ``mark``.

        Each load's latest event time is looked up once and saved with the time at which the
        load was written, so one that is replaced is looked up again."""
        if mark is None:
            return self.read()
        fs, p = _fs(self.spark, f"{self.root}/loads")
        written = {st.getPath().getName(): (st.getPath().toString(), fs.getFileStatus(st.getPath().suffix("/_SUCCESS")).getModificationTime())
                   for st in (fs.listStatus(p) if fs.exists(p) else [])
                   if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS"))}
        saved = SmallState(self.spark, f"{self.root}/load_times")
        times = saved.read(default={})
        fresh = {name: at for name, (_, at) in written.items() if times.get(name, [None])[0] != at}
        if fresh:
            rows = self.spark.read.schema(RAW_SCHEMA).parquet(*[written[name][0] for name in fresh])
            parsed = parse_select(rows, "batch_id", F.explode(F.array(strict_json("raw_events"))).alias("_v"))
            time = F.when(is_object(F.col("_v")), epoch_ns_to_timestamp(field_epoch_ns(F.col("_v"))))
            latest = {f"{row[0]:012d}": row[1] for row in parsed.groupBy("batch_id").agg(F.max(time)).collect()}
            times |= {name: [at, latest[name].isoformat() if latest.get(name) else None] for name, at in fresh.items()}
            saved.write(times, (saved.versions() or [-1])[-1] + 1)
        late = [path for name, (path, _) in sorted(written.items())
                if times[name][1] and dt.datetime.fromisoformat(times[name][1]) > mark]
        paths = ([self.base] if self.base else []) + late
        return self.spark.read.schema(RAW_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], RAW_SCHEMA)

    def next_batch_id(self) -> int:
        """One past the largest batch_id in the table (1 for an empty table)."""
        m = self.read().agg(F.max("batch_id").alias("m")).first()["m"]
        return 1 if m is None else int(m) + 1

    def append(self, records: DataFrame, source: str, batch_id: int | None = None,
               loaded_at: dt.datetime | None = None) -> DataFrame:
        """Append ``records`` (a ``raw_events`` column) as one load and
        return the load's rows as stored.  Passing the same ``batch_id``
        again replaces that load, so a retry never lands rows twice."""
        if batch_id is None:
            batch_id = self.next_batch_id()
        if loaded_at is None:
            loaded_at = load_time()
        rows = records.select(
            "raw_events", F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.lit(source).alias("source"), ntz_literal(loaded_at).alias("loaded_at"))
        rows.write.mode("overwrite").parquet(self._load_dir(batch_id))
        return self.spark.read.schema(RAW_SCHEMA).parquet(self._load_dir(batch_id))
