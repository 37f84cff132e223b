"""Loading history files that may be damaged, row group by row group.

Spark's own reader either fails on a damaged file or skips the rest of it without a word.
Here each file's bytes are read inside tasks, so a broken row group loses only its own rows,
and the row count in the file's metadata tells how many those are.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.sources.raw import HISTORY_SCHEMA

_FIELDS = {"event_id": pa.string(), "account_id": pa.string(), "device_id": pa.string(), "created_at": pa.int64()}


def _row_groups(content: bytes) -> Iterator[tuple[int | None, pa.Table]]:
    """The declared row count with no rows (None if the file can't be read), then each
    row group that can be read whole."""
    none = pa.table({name: pa.array([], kind) for name, kind in _FIELDS.items()})
    try:
        file = pq.ParquetFile(io.BytesIO(content))
        declared, groups = file.metadata.num_rows, file.metadata.num_row_groups
    except (pa.ArrowException, OSError):
        yield None, none
        return
    yield declared, none
    for group in range(groups):
        try:
            rows = file.read_row_group(group, columns=list(_FIELDS)).select(list(_FIELDS)).cast(pa.schema(_FIELDS.items()))
            rows.validate(full=True)
        except (pa.ArrowException, OSError, KeyError):
            continue
        if rows.num_rows == file.metadata.row_group(group).num_rows:
            yield declared, rows


def read_history_files(files: DataFrame) -> DataFrame:
    """All rows of ``files`` (``file_id``, ``content``) that can be read: ``file_id``,
    ``declared`` (rows by the file's metadata) and the history columns.  Each file also has
    one row with ``is_file`` true and no event, so files without rows are seen too."""
    schema = "file_id long, is_file boolean, declared long, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in HISTORY_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column(0), batch.column(1)):
                for place, (declared, rows) in enumerate(_row_groups(content.as_py() or b"")):
                    head = pa.table({name: pa.nulls(1, kind) for name, kind in _FIELDS.items()})
                    for part in (rows if place else head).to_batches(20_000):
                        n = part.num_rows
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(file_id, n), pa.repeat(place == 0, n), pa.repeat(pa.scalar(declared, pa.int64()), n),
                             *part.columns], names=["file_id", "is_file", "declared", *_FIELDS])

    return files.select("file_id", "content").mapInArrow(run, schema)


def load_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    """What was loaded of each file and what was lost.  ``files``: ``file_id``, ``file_name``;
    ``rows``: as read by ``read_history_files``."""
    found = rows.groupBy("file_id").agg(
        F.max("declared").alias("rows_declared"), F.count_if(~F.col("is_file")).alias("rows_loaded"),
        F.min("created_at").alias("min_created_at"), F.max("created_at").alias("max_created_at"))
    lost = F.col("rows_declared") > F.col("rows_loaded")
    status = (F.when(F.col("rows_declared").isNull() | (lost & (F.col("rows_loaded") == 0)), "load_failed")
              .when(lost, "partially_loaded").otherwise("loaded"))
    return files.select("file_id", "file_name").join(found, "file_id").select(
        "file_id", "file_name", status.alias("status"), "rows_declared", "rows_loaded", "min_created_at", "max_created_at")
