"""Declared column checks: not_null, unique, accepted_values, and a report.

Each check returns its violations as a DataFrame; the report runs many
checks with one aggregate pass per table for the null counts and one
grouping per unique key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

TIMESTAMP_ACCEPTED = "timestamp"


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (row, column) where a required column is null:
    ``column_name`` followed by the row's values."""
    tagged = df.select(
        F.explode(F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]),
            lambda x: x.isNotNull(),
        )).alias("column_name"),
        *df.columns,
    )
    return tagged


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring in more than one row, with
    their number of rows (``occurrences``).  Counting is combined map-side,
    so a value held by a third of all rows costs one counter per task."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Distinct non-null values whose text is not in ``values`` (compared as
    text, so 200 and '200' are equal): ``value`` and ``occurrences``."""
    accepted = [str(v) for v in values]
    text = F.col(column).cast("string")
    return (df.where(F.col(column).isNotNull() & ~text.isin(accepted))
            .groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("occurrences")))


def not_a_timestamp(df: DataFrame, column: str) -> Column:
    """True for non-null values that are not valid timestamps."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.lit(False)
    if isinstance(dtype, StringType):
        return F.col(column).isNotNull() & F.col(column).try_cast("timestamp_ntz").isNull()
    return F.col(column).isNotNull()


# The declared checks of the four model tables: (model, column, check).
DECLARED_CHECKS: list[tuple[str, str, str]] = [
    ("events", "event_id", "unique"),
    ("events", "event_id", "not_null"),
    ("events", "cov_account_id", "not_null"),
    ("events", "con_device_id", "not_null"),
    ("events", "person_id", "not_null"),
    ("events", "created_at", "not_null"),
    ("persons", "person_id", "unique"),
    ("persons", "person_id", "not_null"),
    ("persons", "created_at", "not_null"),
    ("persons", "created_at", "accepted_values"),
    ("accounts", "account_id", "unique"),
    ("accounts", "account_id", "not_null"),
    ("accounts", "person_id", "not_null"),
    ("accounts", "created_at", "not_null"),
    ("accounts", "created_at", "accepted_values"),
    ("devices", "device_id", "unique"),
    ("devices", "device_id", "not_null"),
    ("devices", "person_id", "not_null"),
    ("devices", "created_at", "not_null"),
    ("devices", "created_at", "accepted_values"),
]


def quality_report(tables: dict[str, DataFrame],
                   checks: Sequence[tuple[str, str, str]] = DECLARED_CHECKS) -> DataFrame:
    """Failure count of every check: (model, column, check, failures).

    not_null and accepted_values of one table are counted together in a
    single aggregate; each unique check is one grouping by its column."""
    parts = []
    for model in dict.fromkeys(m for m, _, _ in checks):
        df = tables[model]
        row_checks = [(c, k) for m, c, k in checks if m == model and k != "unique"]
        if row_checks:
            aggs = []
            for col, kind in row_checks:
                bad = F.col(col).isNull() if kind == "not_null" else not_a_timestamp(df, col)
                aggs.append(F.count_if(bad).alias(f"{kind}:{col}"))
            counts = df.agg(*aggs)
            parts.append(counts.select(F.inline(F.array(*[
                F.struct(F.lit(model).alias("model"), F.lit(col).alias("column"),
                         F.lit(kind).alias("check"), F.col(f"`{kind}:{col}`").alias("failures"))
                for col, kind in row_checks
            ]))))
        for m, col, kind in checks:
            if m == model and kind == "unique":
                n = check_unique(df, col).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(n.select(F.lit(model).alias("model"), F.lit(col).alias("column"),
                                      F.lit("unique").alias("check"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_violations(tables: dict[str, DataFrame], model: str, column: str, check: str) -> DataFrame:
    """The violating rows of one declared check."""
    df = tables[model]
    if check == "not_null":
        return df.where(F.col(column).isNull())
    if check == "unique":
        dup = check_unique(df, column).select(column)
        return df.join(dup, on=column, how="left_semi")
    return df.where(not_a_timestamp(df, column))
