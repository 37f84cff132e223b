"""Latest row per key and recency ranks.

Ordering: later ``created_at`` first, a null time after every real time, and
among equal times the greater ``person_id`` (binary order) first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def recency_order(time_col: str = "created_at", tie_col: str = "person_id") -> list[Column]:
    return [F.col(time_col).desc_nulls_last(), F.col(tie_col).desc_nulls_last()]


def latest_per_key(df: DataFrame, key: str, time_col: str = "created_at",
                   tie_col: str = "person_id") -> DataFrame:
    """The newest row of each key.

    Written as an aggregate of ``max_by`` over a struct ordered like the
    ranking, not as ``row_number() == 1``: the aggregate is combined
    map-side, so a key holding a third of all rows never lands whole in one
    task, and the shuffle carries one row per key and map partition.
    """
    others = [c for c in df.columns if c != key]
    # Sort key: non-null times first, then time, then tie column, all descending
    # under max: (has_time, time, tie).
    order = F.struct(
        F.col(time_col).isNotNull().alias("_has_time"),
        F.col(time_col).alias("_time"),
        F.col(tie_col).alias("_tie"),
    )
    picked = F.max_by(F.struct(*[F.col(c) for c in others]), order)
    return df.groupBy(key).agg(picked.alias("_latest")).select(key, "_latest.*")
