"""Matching rows of two tables that have no declared key.

A value that one row of each table holds, and no other, is evidence that the two
are the same row.  Three kinds of values are looked at, for every shared column:
the row as a whole, the row without that column (so one edited cell does no
harm), and the column alone.  All of them are hashed and counted in one grouping.
Each row then takes the partner with the most evidence, and a pair is a match if
both rows chose each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.storage import checkpoint


def _evidence(df: DataFrame, row: str, columns: list[str]) -> DataFrame:
    """One row for each value that can tell: its name, hash and table row."""
    def key(name, cols, weight):
        filled = F.col(cols[0]).isNotNull() if len(cols) == 1 else F.lit(True)
        text = F.to_json(F.struct(*[F.col(c) for c in cols]))
        return F.struct(F.lit(name).alias("name"), F.lit(weight).alias("weight"),
                        F.when(filled, F.sha2(text, 256)).alias("value"))

    keys = [key("*", columns, len(columns))]
    if len(columns) > 2:
        keys += [key(f"* except {c}", [x for x in columns if x != c], len(columns) - 1) for c in columns]
    if len(columns) > 1:
        keys += [key(c, [c], 1) for c in columns]
    return df.select(F.col("_id").alias(row), F.inline(F.array(*keys))).where("value is not null")


def match_rows_keyless(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of matched rows: ``a_row`` and ``b_row`` (structs of each table's
    columns) and ``matched_on``, the values that link them: ``*`` for whole rows,
    ``* except c``, or a column's name.

    All shared columns count.  Rows that can't be told apart, such as exact
    repeats, and rows with equally good partners stay unmatched."""
    columns = [c for c in a.columns if c in b.columns]
    ids = F.monotonically_increasing_id().alias("_id")
    rows_a = checkpoint(a.select(ids, F.struct(*a.columns).alias("a_row"), *columns))
    rows_b = checkpoint(b.select(ids, F.struct(*b.columns).alias("b_row"), *columns))
    none = F.lit(None).cast("bigint")
    values = (_evidence(rows_a, "a", columns).withColumn("b", none)
              .unionByName(_evidence(rows_b, "b", columns).withColumn("a", none)))
    links = (values.groupBy("name", "weight", "value")
             .agg(F.count("a").alias("in_a"), F.count("b").alias("in_b"), F.min("a").alias("a"), F.min("b").alias("b"))
             .where("in_a = 1 and in_b = 1"))
    pairs = checkpoint(links.groupBy("a", "b").agg(F.sum("weight").alias("weight"),
                                                   F.array_sort(F.collect_set("name")).alias("matched_on")))

    def best(side: str, other: str) -> DataFrame:
        top = pairs.groupBy(side).agg(F.max(F.struct("weight", other)).alias("top"),
                                      F.min(F.struct(-F.col("weight"), other)).alias("low"))
        # The same weight with two partners: the greatest and the smallest differ.
        return top.where(F.col(f"top.{other}") == F.col(f"low.{other}")).select(side, F.col(f"top.{other}").alias(other))

    chosen = best("a", "b").join(best("b", "a"), ["a", "b"])
    return (chosen.join(pairs, ["a", "b"])
            .join(rows_a.select(F.col("_id").alias("a"), "a_row"), "a")
            .join(rows_b.select(F.col("_id").alias("b"), "b_row"), "b").select("a_row", "b_row", "matched_on"))
