"""Snapshot reconciliation: keyed diffs, patches and three-way merges.

Tables are unordered, so rows match by key.  Each side is first grouped by
its key (a ``struct`` of the key, so null keys match each other), giving one
row per key with its count; the sides are then joined on that struct.  The
join reuses the grouping's hash partitioning, so a diff costs one shuffle
per side.  A key that occurs more than once on a side is reported as
``dup`` instead of multiplying matches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

INSERT, DELETE, UPDATE, DUP = "+++", "---", "->", "dup"


def _keyed(df: DataFrame, key: str, values: Sequence[str], tag: str,
           key_expr: Column | None = None) -> DataFrame:
    """One row per key: _k (struct key), _n<tag> (rows), <tag> (values of
    one row; meaningful when the count is 1)."""
    k = key_expr if key_expr is not None else F.col(key)
    return df.groupBy(F.struct(k.alias("k")).alias("_k")).agg(
        F.count(F.lit(1)).alias(f"_n{tag}"),
        F.any_value(F.struct(*[F.col(c) for c in values])).alias(tag),
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _matched(a: DataFrame, b: DataFrame, key: str, values: Sequence[str],
             key_expr: Callable[[DataFrame], Column] | None = None) -> DataFrame:
    ka = _keyed(a, key, values, "_a", key_expr(a) if key_expr else None)
    kb = _keyed(b, key, values, "_b", key_expr(b) if key_expr else None)
    return ka.join(kb, "_k", "full_outer")


def _op(differs: Column) -> Column:
    return (F.when((F.col("_n_a") > 1) | (F.col("_n_b") > 1), F.lit(DUP))
            .when(F.col("_n_a").isNull(), F.lit(INSERT))
            .when(F.col("_n_b").isNull(), F.lit(DELETE))
            .when(differs, F.lit(UPDATE)))


def diff_rows(a: DataFrame, b: DataFrame, key: str, values: Sequence[str] | None = None,
              ignore: Sequence[str] = (), ops: Sequence[str] | None = None) -> DataFrame:
    """Label each key inserted (+++), deleted (---), updated (->) or
    duplicated (dup): key, op, before (a's values), after (b's values).
    Equal keys give no row.  ``ignore`` drops columns from the comparison;
    ``ops`` keeps only some kinds of change."""
    if values is None:
        values = [c for c in a.columns if c != key and c in b.columns]
    values = [c for c in values if c not in ignore]
    j = _matched(a, b, key, values)
    differs = F.lit(False)
    for c in values:
        differs = differs | ~_same(F.col(f"_a.{c}"), F.col(f"_b.{c}"))
    out = j.select(
        F.col("_k.k").alias(key), _op(differs).alias("op"),
        F.when((F.col("_n_a") == 1) & (F.col("_n_b").isNull() | (F.col("_n_b") == 1)), F.col("_a")).alias("before"),
        F.when((F.col("_n_b") == 1) & (F.col("_n_a").isNull() | (F.col("_n_a") == 1)), F.col("_b")).alias("after"),
    ).where(F.col("op").isNotNull())
    if ops is not None:
        out = out.where(F.col("op").isin(list(ops)))
    return out


def value_text(c: Column, dtype) -> Column:
    """A value as text: strings verbatim, numbers in decimal or a form that
    parses back to the same double, timestamps as 'YYYY-MM-DD HH:MM:SS[.f]'."""
    if isinstance(dtype, StringType):
        return c
    return c.cast("string")


def diff_cells(a: DataFrame, b: DataFrame, key: str, values: Sequence[str] | None = None) -> DataFrame:
    """Old and new value of every changed cell of updated keys: key,
    column_name, old_value, new_value (as text)."""
    if values is None:
        values = [c for c in a.columns if c != key and c in b.columns]
    rows = diff_rows(a, b, key, values, ops=[UPDATE])
    types = {f.name: f.dataType for f in a.schema.fields}
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 value_text(F.col(f"before.{c}"), types[c]).alias("old_value"),
                 value_text(F.col(f"after.{c}"), types[c]).alias("new_value"),
                 (~_same(F.col(f"before.{c}"), F.col(f"after.{c}"))).alias("_d"))
        for c in values
    ])
    return rows.select(key, F.inline(F.filter(cells, lambda x: x["_d"]))).drop("_d")


def normalize_text(c: Column) -> Column:
    """Trim Unicode white space at both ends and lower-case (Unicode rules)."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def diff_tolerant(a: DataFrame, b: DataFrame, key: str, values: Sequence[str] | None = None,
                  epsilon: float = 1e-6, key_col: str = "account_key") -> DataFrame:
    """Like ``diff_rows`` after normalizing: the key and text values are
    trimmed and lower-cased, doubles equal when closer than ``epsilon``.
    Returns the normalized key, op and ``changed`` (differing columns, in
    table order; empty unless op is '->')."""
    if values is None:
        values = [c for c in a.columns if c != key and c in b.columns]
    types = {f.name: f.dataType for f in a.schema.fields}

    def norm(df: DataFrame) -> DataFrame:
        cols = [normalize_text(F.col(c)).alias(c) if isinstance(types[c], StringType) else F.col(c)
                for c in values]
        return df.select(normalize_text(F.col(key)).alias(key), *cols)

    j = _matched(norm(a), norm(b), key, values)

    def differs(c: str) -> Column:
        x, y = F.col(f"_a.{c}"), F.col(f"_b.{c}")
        if isinstance(types[c], (DoubleType, FloatType)):
            close = F.abs(x - y) < F.lit(epsilon)
            return ~(_same(x, y) | F.coalesce(close, F.lit(False)))
        return ~_same(x, y)

    changed = F.filter(F.array(*[F.when(differs(c), F.lit(c)) for c in values]), lambda x: x.isNotNull())
    op = _op(F.size(changed) > 0)
    return j.select(F.col("_k.k").alias(key_col), op.alias("op"),
                    F.when(op == UPDATE, changed).otherwise(F.array().cast("array<string>")).alias("changed")
                    ).where(F.col("op").isNotNull())


def schema_changes(a: DataFrame, b: DataFrame) -> list[tuple[str, str]]:
    """Columns dropped from ``a`` and added in ``b``: (column, 'dropped' or
    'added')."""
    return ([(c, "dropped") for c in a.columns if c not in b.columns]
            + [(c, "added") for c in b.columns if c not in a.columns])


def diff_schema_drift(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots whose column sets differ, aligning columns by
    name.  Common columns are compared; a column only in ``b`` counts as a
    change when it holds a value (the row gains it).  ``changed`` lists the
    columns in ``b``'s order."""
    common = [c for c in b.columns if c != key and c in a.columns]
    added = [c for c in b.columns if c not in a.columns]
    j = _matched(a.select(key, *common), b.select(key, *common, *added), key, common)
    jb = _keyed(b, key, common + added, "_b2")
    j = j.join(jb.select("_k", "_b2"), "_k", "left")
    flags = []
    for c in b.columns:
        if c == key:
            continue
        if c in common:
            flags.append(F.when(~_same(F.col(f"_a.{c}"), F.col(f"_b.{c}")), F.lit(c)))
        else:
            flags.append(F.when(F.col(f"_b2.{c}").isNotNull(), F.lit(c)))
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    op = _op(F.size(changed) > 0)
    return j.select(F.col("_k.k").alias(key), op.alias("op"),
                    F.when(op == UPDATE, changed).otherwise(F.array().cast("array<string>")).alias("changed")
                    ).where(F.col("op").isNotNull())


def diff_summary(a: DataFrame, b: DataFrame, key: str, values: Sequence[str] | None = None) -> DataFrame:
    """Row and column counts of a diff in one row, with a ``different`` flag."""
    if values is None:
        values = [c for c in a.columns if c != key and c in b.columns]
    j = _matched(a, b, key, values)
    upd_col = {c: ~_same(F.col(f"_a.{c}"), F.col(f"_b.{c}")) for c in values}
    differs = F.lit(False)
    for d in upd_col.values():
        differs = differs | d
    op = _op(differs)
    single = (F.col("_n_a") == 1) & (F.col("_n_b") == 1)
    agg = j.agg(
        F.coalesce(F.sum("_n_a"), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("_n_b"), F.lit(0)).alias("rows_after"),
        F.count_if(op == DUP).alias("dup_keys"),
        F.count_if(op == INSERT).alias("rows_inserted"),
        F.count_if(op == DELETE).alias("rows_deleted"),
        F.count_if(op == UPDATE).alias("rows_updated"),
        F.count_if(single & op.isNull()).alias("rows_same"),
        *[F.count_if((op == UPDATE) & d).alias(f"_u_{c}") for c, d in upd_col.items()],
    )
    changes = schema_changes(a, b)
    cols_inserted = sum(1 for _, k in changes if k == "added")
    cols_deleted = sum(1 for _, k in changes if k == "dropped")
    cols_updated = sum([(F.col(f"_u_{c}") > 0).cast("bigint") for c in values], F.lit(0).cast("bigint"))
    return agg.select(
        F.col("rows_before").cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint").alias("rows_after"),
        "dup_keys", "rows_inserted", "rows_deleted", "rows_updated", "rows_same",
        F.lit(len(a.columns)).cast("bigint").alias("cols_before"),
        F.lit(len(b.columns)).cast("bigint").alias("cols_after"),
        F.lit(cols_inserted).cast("bigint").alias("cols_inserted"),
        F.lit(cols_deleted).cast("bigint").alias("cols_deleted"),
        cols_updated.alias("cols_updated"),
        ((F.col("rows_inserted") + F.col("rows_deleted") + F.col("rows_updated") + F.col("dup_keys")
          + F.lit(cols_inserted + cols_deleted)) > 0).alias("different"),
    )


def apply_patch(table: DataFrame, diff: DataFrame, key: str) -> DataFrame:
    """Apply a row diff (key, op, after) to ``table``: drop '---' keys, give
    '->' keys their after values, add '+++' rows.  'dup' keys and keys not
    in the diff keep their rows, all copies included."""
    values = [c for c in table.columns if c != key]
    changes = diff.where(F.col("op").isin(DELETE, UPDATE)).select(
        F.struct(F.col(key).alias("k")).alias("_k"), "op", "after")
    t = table.withColumn("_k", F.struct(F.col(key).alias("k")))
    j = t.join(changes, "_k", "left").where(F.col("op").isNull() | (F.col("op") != DELETE))
    kept = j.select(key, *[F.when(F.col("op") == UPDATE, F.col(f"after.{c}")).otherwise(F.col(c)).alias(c)
                           for c in values])
    inserts = diff.where(F.col("op") == INSERT).select(key, *[F.col(f"after.{c}").alias(c) for c in values])
    return kept.unionByName(inserts)


def _three_way(parent: DataFrame, local: DataFrame, remote: DataFrame, key: str,
               values: Sequence[str]) -> DataFrame:
    """Keys occurring at most once in every version and not deleted by
    either side, with the three value structs (parent all-null when the key
    is new)."""
    kp = _keyed(parent, key, values, "_p")
    kl = _keyed(local, key, values, "_l")
    kr = _keyed(remote, key, values, "_r")
    j = kp.join(kl, "_k", "full_outer").join(kr, "_k", "full_outer")
    once = ((F.coalesce("_n_p", F.lit(0)) <= 1) & (F.coalesce("_n_l", F.lit(0)) <= 1)
            & (F.coalesce("_n_r", F.lit(0)) <= 1))
    deleted = F.col("_n_p").isNotNull() & (F.col("_n_l").isNull() | F.col("_n_r").isNull())
    return j.where(once & ~deleted)


def _cell(p: Column, l: Column, r: Column) -> tuple[Column, Column]:
    """(merged value, conflict flag) of one cell."""
    conflict = ~_same(l, p) & ~_same(r, p) & ~_same(l, r)
    merged = F.when(_same(l, r), l).when(_same(l, p), r).otherwise(l)
    return merged, conflict


def merge_three_way(parent: DataFrame, local: DataFrame, remote: DataFrame, key: str,
                    values: Sequence[str] | None = None) -> DataFrame:
    """Merge two edited snapshots against their ancestor, cell by cell.

    A key in the ancestor missing from either side is deleted.  Each cell
    takes the side that changed it; when both changed it differently, local
    wins and the column is listed in ``conflicts``.  Keys repeated in any
    version are left out."""
    if values is None:
        values = [c for c in parent.columns if c != key]
    j = _three_way(parent, local, remote, key, values)
    cells = {c: _cell(F.col(f"_p.{c}"), F.col(f"_l.{c}"), F.col(f"_r.{c}")) for c in values}
    conflicts = F.filter(F.array(*[F.when(cf, F.lit(c)) for c, (_, cf) in cells.items()]), lambda x: x.isNotNull())
    return j.select(F.col("_k.k").alias(key), *[m.alias(c) for c, (m, _) in cells.items()],
                    conflicts.alias("conflicts"))


def merge_conflicts(parent: DataFrame, local: DataFrame, remote: DataFrame, key: str,
                    values: Sequence[str] | None = None) -> DataFrame:
    """Cells both sides changed to different values: key, column_name,
    parent_value, local_value, remote_value (as text)."""
    if values is None:
        values = [c for c in parent.columns if c != key]
    types = {f.name: f.dataType for f in parent.schema.fields}
    j = _three_way(parent, local, remote, key, values)
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 value_text(F.col(f"_p.{c}"), types[c]).alias("parent_value"),
                 value_text(F.col(f"_l.{c}"), types[c]).alias("local_value"),
                 value_text(F.col(f"_r.{c}"), types[c]).alias("remote_value"),
                 _cell(F.col(f"_p.{c}"), F.col(f"_l.{c}"), F.col(f"_r.{c}"))[1].alias("_c"))
        for c in values
    ])
    return j.select(F.col("_k.k").alias(key), F.inline(F.filter(cells, lambda x: x["_c"]))).drop("_c")


def compare_by_group(a: DataFrame, b: DataFrame, group: str, key: str,
                     groups: Sequence[str] | None = None) -> DataFrame:
    """Compare two tables row by row on (group, key) and count, per group:
    only_incremental (only in ``a``), only_full (only in ``b``), changed,
    same, and duplicated (keys occurring more than once on either side,
    left out of the other counts).  Null equals null."""
    def side(df: DataFrame, in_a: int, in_b: int) -> DataFrame:
        return df.select(*a.columns, F.lit(in_a).cast("bigint").alias("_n_a"), F.lit(in_b).cast("bigint").alias("_n_b"))

    # Equal rows are counted first.  Then a key's rows are equal when it has one kind of
    # row.  So both sides go through hash aggregates of counts, with no sort and no join.
    totals = F.sum("_n_a").alias("_n_a"), F.sum("_n_b").alias("_n_b")
    rows = side(a, 1, 0).union(side(b, 0, 1)).groupBy(*a.columns).agg(*totals)
    keys = rows.groupBy(group, key).agg(*totals, F.count(F.lit(1)).alias("_kinds"))
    in_a, in_b = F.col("_n_a"), F.col("_n_b")
    counts = keys.groupBy(group).agg(
        F.count_if((in_a == 1) & (in_b == 0)).alias("only_incremental"),
        F.count_if((in_a == 0) & (in_b == 1)).alias("only_full"),
        F.count_if((in_a == 1) & (in_b == 1) & (F.col("_kinds") == 2)).alias("changed"),
        F.count_if((in_a == 1) & (in_b == 1) & (F.col("_kinds") == 1)).alias("same"),
        F.count_if((in_a > 1) | (in_b > 1)).alias("duplicated"),
    )
    if groups is None:
        return counts
    names = a.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, groups))).alias(group))
    return names.join(F.broadcast(counts), group, "left").select(
        group, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                 for c in ("only_incremental", "only_full", "changed", "same", "duplicated")])
