"""High-water marks: the newest time a table holds, and rows past it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, time_col: str = "created_at") -> dt.datetime | None:
    """Largest non-null ``time_col``; None for an empty table or all nulls.
    One aggregate job; the value is then used as a literal, so filters on it
    reach the Parquet scan."""
    return df.agg(F.max(time_col).alias("m")).first()["m"]


def ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def passes_mark(mark: dt.datetime | None, time_col: str = "created_at") -> Column:
    """True for rows strictly newer than ``mark``.  With no mark (an empty
    target) every row passes, null times included; otherwise a null time
    fails."""
    if mark is None:
        return F.lit(True)
    return F.coalesce(F.col(time_col) > ntz_literal(mark), F.lit(False))


def split_late(df: DataFrame, mark: dt.datetime | None, time_col: str = "created_at",
               status_col: str = "status") -> DataFrame:
    """Tag each row 'accepted' (passes the mark) or 'late'; both stay visible."""
    return df.withColumn(
        status_col, F.when(passes_mark(mark, time_col), F.lit("accepted")).otherwise(F.lit("late"))
    )
