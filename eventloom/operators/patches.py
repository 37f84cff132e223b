"""Patches that stand alone: with column changes, or applied to a table that was edited
since they were made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.operators.reconcile import (
    DELETE,
    DUP,
    INSERT,
    UPDATE,
    apply_patch,
    diff_schema_drift,
    schema_changes,
    value_text,
)


def schema_patch(a: DataFrame, b: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """What turns ``a`` into ``b``, as two tables to be stored: the column changes
    (``column``, ``change``, ``type``) and the row changes (the key, ``op``, ``after``: b's
    values).  Keys that repeat on a side are left out."""
    types = {f.name: f.dataType.simpleString() for f in [*a.schema, *b.schema]}
    columns = a.sparkSession.createDataFrame(
        [(c, change, types[c]) for c, change in schema_changes(a, b)], "column string, change string, type string")
    changes = diff_schema_drift(a, b, key).where(F.col("op") != DUP).select(F.struct(F.col(key).alias("k")).alias("_k"), "op")
    after = b.select(F.struct(F.col(key).alias("k")).alias("_k"), F.struct(*[c for c in b.columns if c != key]).alias("after"))
    return columns, changes.join(after, "_k", "left").select(F.col("_k.k").alias(key), "op", "after")


def apply_schema_patch(table: DataFrame, columns: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Drop and add columns, added ones null at first, then change, add and remove rows.
    Keys without a change keep all their rows."""
    for change in columns.collect():  # one row for each column
        if change["change"] == "dropped":
            table = table.drop(change["column"])
        else:
            table = table.withColumn(change["column"], F.lit(None).cast(change["type"]))
    return apply_patch(table, rows, key)


def _checked(table: DataFrame, diff: DataFrame, key: str) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
    """Each table row with its key's entry of ``diff``; for each column whether the row
    conflicts with it, and the value that the row takes."""
    entries = diff.where(F.col("op") != DUP).select(F.struct(F.col(key).alias("k")).alias("_k"), "op", "before", "after")
    rows = table.withColumn("_k", F.struct(F.col(key).alias("k"))).join(entries, "_k", "left")
    conflicts, values = {}, {}
    for c in (c for c in table.columns if c != key):
        old, new, now = F.col(f"before.{c}"), F.col(f"after.{c}"), F.col(c)
        changes = (F.col("op") == UPDATE) & ~old.eqNullSafe(new)
        conflicts[c] = F.coalesce(
            (changes & ~now.eqNullSafe(old) & ~now.eqNullSafe(new)) | ((F.col("op") == DELETE) & ~now.eqNullSafe(old))
            | ((F.col("op") == INSERT) & ~now.eqNullSafe(new)), F.lit(False))
        values[c] = F.when(changes & now.eqNullSafe(old), new).otherwise(now)
    return rows, conflicts, values


def apply_patch_checked(table: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply a row diff (as ``diff_rows`` makes it) to a table that may have been edited since.

    A cell changes only where it holds the value before; a row is removed only if it is as it
    was.  Anything else is kept, with the columns concerned in ``conflicts``.  New keys are
    added, and one that is there already keeps its row.  Copies are treated one by one."""
    rows, conflicts, values = _checked(table, diff, key)
    found = F.filter(F.array(*[F.when(hit, F.lit(c)) for c, hit in conflicts.items()]), lambda c: c.isNotNull())
    kept = (rows.select(key, *[v.alias(c) for c, v in values.items()], found.alias("conflicts"), "op")
            .where(F.col("op").isNull() | (F.col("op") != DELETE) | (F.size("conflicts") > 0)))
    new = _without_row(table, diff, key, INSERT).select(
        key, *[F.col(f"after.{c}").alias(c) for c in values], F.array().cast("array<string>").alias("conflicts"))
    return kept.select(*table.columns, "conflicts").unionByName(new)


def _without_row(table: DataFrame, diff: DataFrame, key: str, op: str) -> DataFrame:
    there = table.select(F.struct(F.col(key).alias("k")).alias("_k")).distinct()
    return diff.where(F.col("op") == op).withColumn("_k", F.struct(F.col(key).alias("k"))).join(there, "_k", "left_anti").drop("_k")


def missing_updates(table: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Updates of ``diff`` whose key the table lacks."""
    return _without_row(table, diff, key, UPDATE)


def patch_conflicts(table: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Each conflict of ``apply_patch_checked``: the key, ``op``, ``column_name``, and as text
    the ``expected`` value, the one ``found`` and the ``new`` one."""
    rows, conflicts, _ = _checked(table, diff, key)
    types = {f.name: f.dataType for f in table.schema}
    cells = F.array(*[F.struct(
        F.lit(c).alias("column_name"), value_text(F.col(f"before.{c}"), types[c]).alias("expected"),
        value_text(F.col(c), types[c]).alias("found"), value_text(F.col(f"after.{c}"), types[c]).alias("new"), hit.alias("hit"))
        for c, hit in conflicts.items()])
    return rows.select(key, "op", F.inline(F.filter(cells, lambda cell: cell["hit"]))).drop("hit")
