"""Decoding API response bodies.

A good body is a JSON object whose ``data`` member is a *string* holding a
JSON array of record objects.  Bodies may be padded with white space, wrapped
in bare outer quotes, or encoded as a JSON string literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.records import field_text, field_type, is_object, parse_select, strict_json

JSON_SPACE = " \t\r\n"


def unwrap_body(body: Column) -> Column:
    """Trim JSON white space; decode a JSON string literal, or else drop one
    pair of bare outer quotes."""
    t = F.btrim(body, F.lit(JSON_SPACE))
    quoted = t.startswith(F.lit('"'))
    lit_v = F.when(quoted, strict_json(t))
    decoded = F.when(F.schema_of_variant(lit_v) == "STRING", F.try_variant_get(lit_v, "$", "string"))
    return (F.when(decoded.isNotNull(), decoded)
            .when(quoted & t.endswith(F.lit('"')) & (F.length(t) >= 2), t.substr(F.lit(2), F.length(t) - 2))
            .otherwise(t))


def with_decoded_pages(pages: DataFrame, status_col: str = "status", body_col: str = "body",
                       out_col: str = "page") -> DataFrame:
    """Add ``out_col``, a struct describing each API response:

    - ``reason``: null when the body holds a non-empty array of records, else
      the first that applies of http_error, bad_json, no_data, not_objects,
      end (an empty array: the end of the pages);
    - ``usable``: status 200 and an array of objects, possibly empty;
    - ``n``: number of records when usable;
    - ``items``: the records as VARIANTs when usable;
    - ``data``: the text of the ``data`` member.

    Each step is its own projection, so every intermediate value is computed
    once; the final one-element explode is a plan barrier that keeps filters
    on the result from being pushed down and decoding the body again.  The
    body column is dropped.
    """
    cols = [c for c in pages.columns if c != body_col]
    ok = F.col(status_col) == 200
    s1 = parse_select(pages, *cols, F.when(ok, unwrap_body(F.col(body_col))).alias("_u"))
    s2 = parse_select(s1, *cols, strict_json(F.col("_u")).alias("_v"))
    has_data = is_object(F.col("_v")) & (field_type(F.col("_v"), "data") == "STRING")
    s3 = s2.select(*cols, "_v", has_data.alias("_has_data"),
                   F.when(has_data, field_text(F.col("_v"), "data")).alias("_data"))
    s4 = parse_select(s3, *cols, "_v", "_has_data", "_data", strict_json(F.col("_data")).alias("_arr"))
    s5 = s4.select(*cols, "_v", "_has_data", "_data", "_arr",
                   F.try_variant_get(F.col("_arr"), "$", "array<variant>").alias("_items"))
    items = F.col("_items")
    reason = (
        F.when(~ok, F.lit("http_error"))
        .when(F.col("_v").isNull(), F.lit("bad_json"))
        .when(~F.col("_has_data"), F.lit("no_data"))
        .when(F.col("_arr").isNull(), F.lit("bad_json"))
        .when(items.isNull() | F.exists(items, lambda x: ~is_object(x)), F.lit("not_objects"))
        .when(F.size(items) == 0, F.lit("end"))
    )
    s6 = s5.select(*cols, "_data", "_items", reason.alias("_reason"))
    usable = F.col("_reason").isNull() | (F.col("_reason") == "end")
    page = F.struct(
        F.col("_reason").alias("reason"),
        usable.alias("usable"),
        F.when(usable, F.size("_items")).cast("bigint").alias("n"),
        F.when(usable, F.col("_items")).alias("items"),
        F.col("_data").alias("data"),
    )
    return s6.select(*cols, F.explode(F.array(page)).alias(out_col))
