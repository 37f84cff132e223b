"""Exporting API session records to one CSV per session.

The header is the session's first record's keys, in their order in the
record's JSON text, so records are read from the page's ``data`` text with
``from_json(..., 'array<string>')`` (which keeps each element's text)
rather than from a VARIANT (which sorts keys).  A record with a key outside
the header is not written and goes to a reject list.  Lines are numbered
per session without a global sort: per-page counts give each page its
offset, and rows are numbered within their page.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.functions.records import NANOS_PER_DAY
from eventloom.sources import pages as pg


def date_to_epoch_ns(day: str | dt.date) -> int:
    """``YYYY-MM-DD`` at 00:00 UTC as epoch nanoseconds."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return (d - dt.date(1970, 1, 1)).days * NANOS_PER_DAY


def csv_field(v: Column) -> Column:
    """Quote a field holding a comma, double quote, CR or LF, doubling
    inner quotes; null becomes empty."""
    v = F.coalesce(v, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.rlike('[,"\\r\\n]'), quoted).otherwise(v)


def export_records(decoded: DataFrame, start: str | dt.date | None = None,
                   end: str | dt.date | None = None) -> DataFrame:
    """Records of each bounded session, or those created in [start, end) (dates
    at 00:00 UTC): label, page_number, pos, text, keys (in text order), values
    (key -> field text).  Worth storing: every export step reads it."""
    kept = pg.time_range_items(decoded, with_text=True)
    if start is not None:
        kept = kept.where(F.col("created_at_ns") >= date_to_epoch_ns(start))
    if end is not None:
        kept = kept.where(F.col("created_at_ns") < date_to_epoch_ns(end))
    return kept.select("label", "page_number", "pos", "text",
                       F.json_object_keys("text").alias("keys"),
                       F.from_json("text", "map<string,string>").alias("values"))


def export_lines(recs: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(lines, rejects) from ``export_records``.  lines: label, line_no,
    line (0 is the header); rejects: label, page_number, pos, record.  With
    ``columns``, these are the header, further keys are left out and no record
    is rejected."""
    if columns:
        header = recs.select("label").distinct().withColumn("header", F.array(*map(F.lit, columns)))
    else:
        header = recs.groupBy("label").agg(F.min_by("keys", F.struct("page_number", "pos")).alias("header"))
    recs = recs.join(header, "label")
    extra = F.lit(False) if columns else F.size(F.array_except("keys", "header")) > 0
    rejects = recs.where(extra).select("label", "page_number", "pos", F.col("text").alias("record"))
    written = recs.where(~extra)
    per_page = written.groupBy("label", "page_number").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_page.select(
        "label", "page_number",
        F.coalesce(F.sum("_n").over(Window.partitionBy("label").orderBy("page_number")
                                    .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w = Window.partitionBy("label", "page_number").orderBy("pos")
    body = written.join(offsets, ["label", "page_number"]).select(
        "label", (F.col("_off") + F.row_number().over(w)).cast("bigint").alias("line_no"),
        F.array_join(F.transform("header", lambda k: csv_field(F.try_element_at("values", k))), ",").alias("line"))
    head = header.select("label", F.lit(0).cast("bigint").alias("line_no"),
                         F.array_join(F.transform("header", csv_field), ",").alias("line"))
    return head.unionByName(body), rejects


def write_session_csvs(lines: DataFrame, path: str) -> None:
    """One UTF-8 CSV per session (``path/label=<label>/part-*.txt``), lines
    joined with CRLF, replacing what was there."""
    (lines.repartition("label").sortWithinPartitions("label", "line_no").select("label", "line")
     .write.mode("overwrite").option("lineSep", "\r\n").partitionBy("label").text(path))
