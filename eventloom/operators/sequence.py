"""Gap-free numbering in a global order, without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned by the sort key (Spark samples the
key, so a busy hour is split across tasks), each partition numbers its
rows locally, and a small table of per-partition counts gives each
partition its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.storage import checkpoint


def _ranged(df: DataFrame, keys: Sequence[Column], num_partitions: int | None) -> DataFrame:
    """``df`` dealt out in ranges of ``keys``, with the range's number as
    ``_pid``.  It is stored: ranges come from a sample, so a second pass over
    the input could cut them elsewhere."""
    dealt = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    return checkpoint(dealt.withColumn("_pid", F.spark_partition_id()))


def dense_sequences(df: DataFrame, order: Sequence[Column], flags: dict[str, tuple[Column, int]],
                    num_partitions: int | None = None) -> DataFrame:
    """Add one numbering column per entry of ``flags``: ``name -> (flag,
    start)``.  Rows where ``flag`` is true get start, start+1, ... in
    ``order`` with no gaps; other rows get null.  All counters share one
    sort."""
    names = list(flags)
    tagged = df.select("*", *[flags[n][0].alias(f"_f_{n}") for n in names])
    srt = _ranged(tagged, order, num_partitions)
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = srt.select("*", *[F.sum(F.col(f"_f_{n}").cast("bigint")).over(w).alias(f"_r_{n}") for n in names])
    counts = srt.groupBy("_pid").agg(*[F.count_if(f"_f_{n}").alias(f"_c_{n}") for n in names])
    wo = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *[F.coalesce(F.sum(f"_c_{n}").over(wo), F.lit(0)).alias(f"_o_{n}")
                                      for n in names])
    out = local.join(F.broadcast(offsets), "_pid")
    seqs = [F.when(F.col(f"_f_{n}"), F.lit(flags[n][1]) + F.col(f"_o_{n}") + F.col(f"_r_{n}") - 1)
            .cast("bigint").alias(n) for n in names]
    return out.select(*df.columns, *seqs)


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], rank_col: str = "rnk",
                       num_partitions: int | None = None) -> DataFrame:
    """``row_number()`` over ``group`` ordered by ``order``, without putting
    a group in one task.

    Rows are range-partitioned on (group, order): Spark samples the keys,
    so a group holding a large share of the rows spans several partitions.
    Rows are numbered within each (partition, group); a group that spans
    partitions adds the row counts of its earlier partitions.  Only groups
    on a partition boundary need an offset, at most two per partition, so
    the offset table is tiny and broadcast."""
    keys = [F.col(group).asc_nulls_first(), *order]
    srt = _ranged(df, keys, num_partitions)
    w = Window.partitionBy("_pid", group).orderBy(*order)
    local = srt.withColumn("_local", F.row_number().over(w))
    counts = srt.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_n"))
    spanning = counts.groupBy(group).agg(F.count(F.lit(1)).alias("_parts")).where(F.col("_parts") > 1)
    wo = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.join(spanning.select(group), group, "left_semi")
               .select("_pid", group, F.coalesce(F.sum("_n").over(wo), F.lit(0)).alias("_off")))
    joined = local.join(F.broadcast(offsets), on=[
        local["_pid"] == offsets["_pid"], local[group].eqNullSafe(offsets[group])], how="left")
    return joined.select(*[local[c] for c in df.columns],
                         (F.coalesce(offsets["_off"], F.lit(0)) + local["_local"]).cast("bigint").alias(rank_col))


def previous_within_groups(df: DataFrame, group: str, order_cols: Sequence[str], value: str,
                           out_col: str = "_prev", num_partitions: int | None = None) -> DataFrame:
    """``lag(value)`` over ``group`` ordered by ``order_cols`` (ascending),
    without putting a group in one task.

    Same layout as ``rank_within_groups``: rows are range-partitioned on
    (group, order), a lag runs within each (partition, group), and the first
    row of a group in a partition takes the last value of the same group in
    the nearest earlier partition, from a small broadcast table of
    boundary groups."""
    keys = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_cols]]
    srt = _ranged(df, keys, num_partitions)
    w = Window.partitionBy("_pid", group).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = srt.withColumn("_lag", F.lag(value).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    order = F.struct(*[F.col(c) for c in order_cols])
    last = srt.groupBy("_pid", group).agg(F.max_by(value, order).alias("_last"))
    spanning = last.groupBy(group).agg(F.count(F.lit(1)).alias("_parts")).where(F.col("_parts") > 1)
    wp = Window.partitionBy(group).orderBy("_pid")
    carry = (last.join(spanning.select(group), group, "left_semi")
             .select("_pid", group, F.lag("_last").over(wp).alias("_carry")))
    joined = local.join(F.broadcast(carry), on=[
        local["_pid"] == carry["_pid"], local[group].eqNullSafe(carry[group])], how="left")
    prev = F.when(local["_first"], carry["_carry"]).otherwise(local["_lag"])
    return joined.select(*[local[c] for c in df.columns], prev.alias(out_col))


def latest_within_groups(df: DataFrame, group: str, order_cols: Sequence[str], value: str,
                         out_col: str, num_partitions: int | None = None) -> DataFrame:
    """The last non-null ``value`` up to and including each row, over ``group``
    ordered by ``order_cols`` (ascending), without putting a group in one task.

    Same layout as ``previous_within_groups``: where a partition has no value
    yet, the group's last one from earlier partitions counts."""
    keys = [F.col(group).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order_cols]]
    srt = _ranged(df, keys, num_partitions)
    w = Window.partitionBy("_pid", group).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = srt.withColumn("_seen", F.last(value, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    order = F.when(F.col(value).isNotNull(), F.struct(*[F.col(c) for c in order_cols]))
    last = srt.groupBy("_pid", group).agg(F.max_by(value, order).alias("_last"))
    spanning = last.groupBy(group).agg(F.count(F.lit(1)).alias("_parts")).where(F.col("_parts") > 1)
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (last.join(spanning.select(group), group, "left_semi")
             .select("_pid", group, F.last("_last", ignorenulls=True).over(earlier).alias("_carry")))
    joined = local.join(F.broadcast(carry), on=[
        local["_pid"] == carry["_pid"], local[group].eqNullSafe(carry[group])], how="left")
    return joined.select(*[local[c] for c in df.columns], F.coalesce(local["_seen"], carry["_carry"]).alias(out_col))
