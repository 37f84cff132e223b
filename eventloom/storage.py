"""Versioned Parquet tables on a shared file system.

Plain Parquet cannot delete rows or overwrite a table that a job is reading,
so every write of a table goes to a new version directory.  A version is
visible once Spark's ``_SUCCESS`` marker is in it; readers take the newest
visible one.  Writing version ``v`` again overwrites it, which makes retried
and replayed writes idempotent (streaming ``foreachBatch`` passes its batch
id as the version).

Layout: ``<root>/<table>/v=<version>/part-*.parquet``.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state: ``spark.checkpoint.dir``.

    When the session names none, a local session gets a temporary folder.  On a
    cluster this is an error: executors would each write to their own disk."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="eventloom-")
        spark.sparkContext.setCheckpointDir(base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/eventloom/{name}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class TableStore:
    """Named tables under one root, each a sequence of immutable versions."""

    def __init__(self, spark: SparkSession, root: str, bases: dict[str, str] | None = None):
        """``bases`` maps a table name to an existing Parquet dataset that
        serves as the table until the first version is written."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})

    def path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v={version:010d}"

    def versions(self, name: str) -> list[int]:
        """Committed versions of ``name``, oldest first."""
        fs, p = _fs(self.spark, f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if st.isDirectory() and leaf.startswith("v="):
                if fs.exists(st.getPath().suffix("/_SUCCESS")):
                    out.append(int(leaf[2:]))
        return sorted(out)

    def current_version(self, name: str, before: int | None = None) -> int | None:
        """Newest committed version, or the newest below ``before``."""
        vs = [v for v in self.versions(name) if before is None or v < before]
        return vs[-1] if vs else None

    def read(self, name: str, schema: StructType, before: int | None = None) -> DataFrame:
        """The newest committed version (below ``before`` if given); an empty
        DataFrame of ``schema`` when the table has none."""
        v = self.current_version(name, before)
        if v is None:
            if name in self.bases:
                return self.spark.read.schema(schema).parquet(self.bases[name])
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name, v))

    def write(self, name: str, df: DataFrame, version: int | None = None,
              partition_by: list[str] | None = None) -> int:
        """Write ``df`` as ``version`` (default: one past the newest) and
        return the version written."""
        if version is None:
            cur = self.current_version(name)
            version = 0 if cur is None else cur + 1
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name, version))
        return version


NULL_DATE = "none"


class DatePartitionedTable:
    """A table kept as one folder per date, where a version is a manifest
    naming the folder that holds each date.

    An upsert rewrites only the dates it touches: those of the new rows and
    those holding rows it replaces.  Every other date keeps its folder from
    the previous version, so the cost of a refresh follows the new data,
    not the table.  The manifest is written last; a version without one is
    invisible, and writing a version again replaces it.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType, date_col: str = "created_at"):
        from pyspark.sql import functions as F

        self.store = store
        self.spark = store.spark
        self.name = name
        self.schema = schema
        self.date_expr = F.coalesce(F.to_date(F.col(date_col)).cast("string"), F.lit(NULL_DATE))

    def _data_dir(self, version: int) -> str:
        return f"{self.store.root}/{self.name}/data/v={version:010d}"

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, f"{self.store.root}/{self.name}/_manifests")
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if leaf.startswith("v=") and leaf.endswith(".json"):
                out.append(int(leaf[2:-5]))
        return sorted(out)

    def _manifest_file(self, version: int) -> str:
        return f"{self.store.root}/{self.name}/_manifests/v={version:010d}.json"

    def manifest(self, before: int | None = None) -> dict[str, str]:
        """date -> folder, for the newest version (below ``before``).  The
        manifest is a small JSON file read on the driver, like a table
        log, without a Spark job."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return {}
        fs, p = _fs(self.spark, self._manifest_file(vs[-1]))
        stream = fs.open(p)
        try:
            data = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(data)

    def read(self, before: int | None = None, since: str | None = None) -> DataFrame:
        """The table (below version ``before``); with ``since``, only dates
        on or after it (and no undated rows)."""
        man = self.manifest(before)
        if not man and self.name in self.store.bases:
            return self.spark.read.schema(self.schema).parquet(self.store.bases[self.name])
        paths = [p for d, p in sorted(man.items()) if since is None or (d != NULL_DATE and d >= since)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def max_time(self, col: str = "created_at", before: int | None = None):
        """Largest non-null ``col`` (the table's dates come from it), read
        from the newest date folder only instead of the whole table."""
        from pyspark.sql import functions as F

        man = self.manifest(before)
        if not man:
            return self.read(before).agg(F.max(col).alias("m")).first()["m"]
        dated = sorted(d for d in man if d != NULL_DATE)
        if not dated:
            return None
        newest = self.spark.read.schema(self.schema).parquet(man[dated[-1]])
        return newest.agg(F.max(col).alias("m")).first()["m"]

    def _commit(self, man: dict[str, str], version: int) -> None:
        """Publish a version: write its manifest under a temporary name and
        rename it into place, so readers see all of it or none.  A replayed
        version finds its manifest already published (replays compute the
        same one) and drops only its own temporary file."""
        final = self._manifest_file(version)
        fs, p = _fs(self.spark, final)
        tmp = p.suffix(f".tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(man, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p):
            fs.delete(tmp, False)
        else:
            fs.rename(tmp, p)

    def _write_dates(self, df: DataFrame, version: int) -> dict[str, str]:
        """Write ``df`` as one folder per date under the version's data
        folder; returns date -> folder for the dates written."""
        out = self._data_dir(version)
        cols = self.schema.fieldNames()
        tagged = df.select(*cols, self.date_expr.alias("_date"))
        # REBALANCE groups rows by date without a sampling pass over the
        # input; adaptive execution splits a busy date over several tasks
        # and merges small ones, so files stay few and evenly sized.
        (tagged.hint("rebalance", "_date").write.mode("overwrite")
         .partitionBy("_date").parquet(out))
        fs, p = _fs(self.spark, out)
        found = {}
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if st.isDirectory() and leaf.startswith("_date="):
                found[leaf[len("_date="):]] = st.getPath().toString()
        return found

    def next_version(self) -> int:
        vs = self.versions()
        return vs[-1] + 1 if vs else 0

    def write_full(self, df: DataFrame, version: int) -> None:
        """Replace the whole table."""
        self._commit(self._write_dates(df, version), version)

    def upsert(self, new: DataFrame, key: str, version: int) -> None:
        """Delete rows whose ``key`` equals a key of ``new`` (null never
        matches), then add all of ``new``; only touched dates are rewritten."""
        from pyspark.sql import functions as F

        man = self.manifest(before=version)
        if not man and self.name not in self.store.bases:
            self._commit(self._write_dates(new, version), version)
            return
        current = self.read(before=version)
        keys = new.select(key).where(F.col(key).isNotNull()).distinct()
        if not man:
            rewritten = current.join(keys, key, "left_anti").unionByName(new.select(*self.schema.fieldNames()))
            self._commit(self._write_dates(rewritten, version), version)
            return
        hit = (current.join(keys, key, "left_semi").select(self.date_expr.alias("d")).distinct()
               .unionByName(new.select(self.date_expr.alias("d")).distinct()).distinct())
        touched = sorted({r["d"] for r in hit.collect()})
        if not touched:
            self._commit(man, version)
            return
        old = [man[d] for d in touched if d in man]
        base = (self.spark.read.schema(self.schema).parquet(*old) if old
                else self.spark.createDataFrame([], self.schema))
        rewritten = base.join(keys, key, "left_anti").unionByName(new.select(*self.schema.fieldNames()))
        written = self._write_dates(rewritten, version)
        merged = {d: p for d, p in man.items() if d not in touched}
        merged.update(written)
        self._commit(merged, version)


def checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder: computes ``df`` once,
    stores it and cuts its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


class SmallState:
    """Small versioned values (a few marks, counters) kept as JSON files
    written by the driver, one per version, each published by a rename.
    Reading ``before=v`` gives the newest value written below ``v``, so a
    replayed step sees the state it started from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file(self, version: int) -> str:
        return f"{self.root}/v={version:012d}.json"

    def versions(self) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        return sorted(int(st.getPath().getName()[2:-5]) for st in fs.listStatus(p)
                      if st.getPath().getName().startswith("v=") and st.getPath().getName().endswith(".json"))

    def read(self, before: int | None = None, default=None):
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return default
        fs, p = _fs(self.spark, self._file(vs[-1]))
        stream = fs.open(p)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, value, version: int) -> None:
        fs, p = _fs(self.spark, self._file(version))
        tmp = p.suffix(f".tmp-{uuid.uuid4().hex}")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(value, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p):
            fs.delete(tmp, False)
        else:
            fs.rename(tmp, p)
