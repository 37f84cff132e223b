"""Tables that change together.

A table group keeps each table in parts: an event fact by date, an identity table by
a hash of its key.  A part is one or more folders.  Writers add folders that no one sees
yet; then one small commit file names the folders of every part of every table, together
with values such as counters.  Readers see all of a commit or nothing of it, so a job that
dies between writes leaves the tables as they were and can be run again.  Parts without
changes keep their folders, so the cost of a change follows the parts it touches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventloom.storage import SmallState, _fs

#: Parts that an identity table is kept in.
KEY_BUCKETS = 64


def by_date(time_col: str = "created_at") -> Column:
    """Parts by date; ``none`` for rows without one."""
    return F.coalesce(F.to_date(F.col(time_col)).cast("string"), F.lit("none"))


def by_key(key: str, buckets: int = KEY_BUCKETS) -> Column:
    """Parts by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("string")


@dataclass(frozen=True)
class PartedTable:
    """``part``: the part a row belongs to.  ``base``: a Parquet dataset that is the
    table until its first change."""

    schema: StructType
    part: Column
    base: str | None = None


class TableGroup:
    def __init__(self, spark: SparkSession, root: str, tables: dict[str, PartedTable]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.log = SmallState(spark, f"{self.root}/commits")

    def _state(self) -> dict:
        return self.log.read(default={"parts": {}, "values": {}})

    def values(self) -> dict:
        """The values saved with the last commit."""
        return self._state()["values"]

    def parts(self, name: str) -> dict[str, list[str]] | None:
        """Folders of each part; None while the table is its base."""
        return self._state()["parts"].get(name)

    def read(self, name: str, parts: set[str] | None = None) -> DataFrame:
        """The table, or those of its ``parts``."""
        table, known = self.tables[name], self.parts(name)
        reader = self.spark.read.schema(table.schema)
        if known is None and table.base:
            rows = reader.parquet(table.base)
            return rows if parts is None else rows.where(table.part.isin(sorted(parts)))
        folders = [f for part, held in sorted((known or {}).items()) if parts is None or part in parts for f in held]
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], table.schema)

    def next_version(self) -> int:
        versions = self.log.versions()
        return versions[-1] + 1 if versions else 0

    def _write(self, name: str, rows: DataFrame, kind: str) -> dict[str, str]:
        """Write ``rows`` by part for the next commit.  A failed attempt's folder is replaced."""
        table, out = self.tables[name], f"{self.root}/{name}/{kind}-{self.next_version():010d}"
        (rows.select(*table.schema.fieldNames(), table.part.alias("_part")).hint("rebalance", "_part")
         .write.mode("overwrite").partitionBy("_part").parquet(out))
        fs, path = _fs(self.spark, out)
        folders = [st.getPath() for st in fs.listStatus(path) if st.isDirectory()]
        return {f.getName().removeprefix("_part="): f.toString() for f in folders if f.getName().startswith("_part=")}

    def added(self, name: str, rows: DataFrame) -> dict[str, list[str]]:
        """The table's parts with ``rows`` added; what is there is not read."""
        known = self.parts(name)
        if known is None:
            known = {"base": [self.tables[name].base]} if self.tables[name].base else {}
        made = self._write(name, rows, "added")
        return {part: [*known.get(part, []), *([made[part]] if part in made else [])] for part in {*known, *made}}

    def replaced(self, name: str, key: str | Column, gone: DataFrame, rows: DataFrame | None = None) -> dict[str, list[str]]:
        """The table's parts without the rows whose ``key`` is in ``gone``, and with
        ``rows``.  ``key``: a column of both, or an expression that is compared with the
        first column of ``gone``.  Null keys match none.  Only parts that hold either are
        rewritten."""
        table, known = self.tables[name], self.parts(name)
        value, column = (F.col(key), key) if isinstance(key, str) else (key, gone.columns[0])
        gone = gone.select(F.col(column).alias("_gone")).where("_gone IS NOT NULL").distinct()
        rows = self.spark.createDataFrame([], table.schema) if rows is None else rows.select(*table.schema.fieldNames())
        touched = None
        if known is not None and "base" not in known:
            hit = self.read(name).withColumn("_gone", value).join(gone, "_gone", "left_semi").select(table.part.alias("part"))
            touched = {row["part"] for row in hit.union(rows.select(table.part.alias("part"))).distinct().collect()}
        kept = self.read(name, touched).withColumn("_gone", value).join(gone, "_gone", "left_anti")
        made = self._write(name, kept.select(*table.schema.fieldNames()).union(rows), "replaced")
        rest = {} if touched is None else {part: held for part, held in known.items() if part not in touched}
        return rest | {part: [folder] for part, folder in made.items()}

    def commit(self, parts: dict[str, dict[str, list[str]]], values: dict | None = None) -> None:
        """Publish new parts of some tables, and values, at once."""
        state = self._state()
        self.log.write({"parts": state["parts"] | parts, "values": state["values"] | (values or {})}, self.next_version())
