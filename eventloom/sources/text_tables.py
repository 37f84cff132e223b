"""Delimited and JSON text files as tables, and back.

Input is a table of whole files (``file_id, file_name, format, content``),
so many small files parse in parallel, one task per batch of files.
Spark's CSV reader cannot tell an unquoted ``NULL`` (null) from a quoted
``"NULL"`` (the text), so each file is tokenized by a small Python parser
inside ``mapInPandas``; splitting into cells, validation and writing the
converted files are Spark operations.

Formats: ``csv`` (comma), ``tsv`` (tab), ``ssv`` (semicolon), ``json`` (an
array of objects) and ``ndjson`` (one object per non-empty line).
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventloom.functions.envelope import JSON_SPACE

SEPARATORS = {"csv": ",", "tsv": "\t", "ssv": ";"}
EXPECTED_COLUMNS = ["account_id", "person_id", "created_at", "note"]

PARSED_SCHEMA = ("file_id bigint, format string, status string, columns array<string>, "
                 "rows array<map<string,string>>")


class ParseError(ValueError):
    pass


@cache
def _field_pattern(sep: str) -> re.Pattern:
    """A field and what ends it.  Quoted fields may hold anything, with doubled
    quotes; what follows the closing quote belongs to the field."""
    plain = f"[^{re.escape(sep)}\\n]*"
    return re.compile(f'(?:"((?:[^"]+|"")*+)"({plain})|({plain}))({re.escape(sep)}|\\n|\\Z)')


def split_delimited(text: str, sep: str) -> Iterator[list[tuple[str, bool]]]:
    """Records of delimited text as lists of (field, was_quoted).  Records end
    in CRLF or LF; a CR elsewhere is text.  Blank lines are skipped.  An
    unclosed quote raises."""
    fields: list[tuple[str, bool]] = []
    at, more = 0, False
    while at < len(text) or more:
        m = _field_pattern(sep).match(text, at)
        inner, after, plain, end = m.groups()
        tail = after if plain is None else plain
        if end == "\n" and tail.endswith("\r"):
            tail = tail[:-1]
        if plain is not None and plain.startswith('"'):
            raise ParseError("unclosed quote")
        fields.append((tail, False) if plain is not None else (inner.replace('""', '"') + tail, True))
        at, more = m.end(), end == sep
        if not more:
            if fields != [("", False)]:
                yield fields
            fields = []


class _Number(str):
    """A JSON number in its own digits."""


def _no_constant(name: str):
    raise ParseError(f"{name} is not JSON")


def _read_json(text: str):
    return json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_no_constant)


def _json_text(v) -> str:
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_json_text(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json_text, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _json_value(v) -> str | None:
    return v if v is None else str(v) if isinstance(v, str) else _json_text(v)


def parse_file(content: str, fmt: str) -> tuple[str, list[str], list[dict[str, str | None]]]:
    """(status, columns, rows) of one file.  Rows map each present column
    to its value (None for null); a column missing from a JSON row is
    absent from its map."""
    try:
        if fmt in SEPARATORS:
            records = list(split_delimited(content, SEPARATORS[fmt]))
            if not records:
                return "empty", [], []
            header = [f for f, _ in records[0]]
            rows = []
            for rec in records[1:]:
                if len(rec) != len(header):
                    raise ParseError("field count differs from the header")
                rows.append({h: (None if (v == "NULL" and not q) else v) for h, (v, q) in zip(header, rec)})
            return ("ok" if rows else "empty"), header, rows
        if fmt == "json":
            data = _read_json(content) if content.strip(JSON_SPACE) else []
            if not isinstance(data, list):
                raise ParseError("not an array")
        elif fmt == "ndjson":
            data = [_read_json(line) for line in content.split("\n") if line.strip(JSON_SPACE)]
        else:
            raise ParseError(f"unknown format {fmt}")
        if not all(isinstance(o, dict) for o in data):
            raise ParseError("not an object")
        columns: dict[str, None] = {}
        for o in data:
            columns.update(dict.fromkeys(o))
        rows = [{k: _json_value(v) for k, v in o.items()} for o in data]
        return ("ok" if rows else "empty"), list(columns), rows
    except (ParseError, json.JSONDecodeError, RecursionError):
        return "invalid", [], []


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for fid, fmt, content in zip(pdf["file_id"], pdf["format"], pdf["content"]):
            status, cols, rows = parse_file(content or "", fmt)
            out.append({"file_id": fid, "format": fmt, "status": status, "columns": cols,
                        "rows": rows})
        yield pd.DataFrame(out, columns=["file_id", "format", "status", "columns", "rows"])


def parse_text_tables(files: DataFrame) -> DataFrame:
    """One row per file: file_id, format, status ('ok', 'empty' or
    'invalid'), columns (in file order) and rows (maps of present columns)."""
    return files.select("file_id", "format", "content").mapInPandas(_parse_batches, PARSED_SCHEMA)


def cells(parsed: DataFrame) -> DataFrame:
    """One row per (file, data row, column): file_id, row_no (1-based),
    column_name, value; a column missing from a row gives null."""
    rows = parsed.where(F.col("status") == "ok").select(
        "file_id", "columns", F.posexplode("rows").alias("_i", "_row"))
    return rows.select(
        "file_id", (F.col("_i") + 1).cast("bigint").alias("row_no"),
        F.posexplode("columns").alias("_c", "column_name"), "_row",
    ).select("file_id", "row_no", "column_name", F.try_element_at("_row", F.col("column_name")).alias("value"))


def validate(parsed: DataFrame, expected: list[str] = EXPECTED_COLUMNS) -> DataFrame:
    """Per file: rows, rows missing an expected column, rows with a column
    outside the expected ones, null or missing expected cells, status."""
    exp = F.array(*[F.lit(c) for c in expected])
    keys = F.map_keys("_row")
    per_row = parsed.select("file_id", "format", "status", F.explode_outer("rows").alias("_row")).select(
        "file_id", "format", "status",
        F.col("_row").isNotNull().alias("_is_row"),
        (F.size(F.array_except(exp, keys)) > 0).alias("_missing"),
        (F.size(F.array_except(keys, exp)) > 0).alias("_extra"),
        F.aggregate(exp, F.lit(0), lambda acc, c: acc + F.when(F.try_element_at("_row", c).isNull(), 1)
                    .otherwise(0)).alias("_nulls"),
    )
    ok = F.col("status") != "invalid"
    agg = per_row.groupBy("file_id", "format", "status").agg(
        F.count_if("_is_row").alias("rows"),
        F.count_if(F.col("_is_row") & F.col("_missing")).alias("missing_key_rows"),
        F.count_if(F.col("_is_row") & F.col("_extra")).alias("extra_key_rows"),
        F.sum(F.when(F.col("_is_row"), F.col("_nulls")).otherwise(0)).cast("bigint").alias("null_cells"),
    )
    return agg.select(
        "file_id", "format",
        *[F.when(ok, F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
          for c in ("rows", "missing_key_rows", "extra_key_rows", "null_cells")],
        "status")


def _delimited_field(v: Column, sep: str) -> Column:
    """A value for delimited text: null as unquoted NULL; quoted when it
    holds the separator, a quote, a line break, or is the text NULL."""
    needs = v.rlike('[' + ("\\t" if sep == "\t" else sep) + '"\\r\\n]') | (v == "NULL")
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(v.isNull(), F.lit("NULL")).when(needs, quoted).otherwise(v)


def render(parsed: DataFrame, target: str) -> DataFrame:
    """Lines of each parsed file in ``target`` format: file_id, line_no,
    line (line 0 is the header or opening bracket where the format has
    one)."""
    ok = parsed.where(F.size("columns") > 0)  # a header alone is a table too
    rows = ok.select("file_id", "columns", F.posexplode("rows").alias("_i", "_row"),
                     F.size("rows").alias("_n"))
    if target in SEPARATORS:
        sep = SEPARATORS[target]
        header = ok.select("file_id", F.lit(0).cast("bigint").alias("line_no"),
                           F.array_join(F.transform("columns", lambda c: _delimited_field(c, sep)), sep)
                           .alias("line"))
        body = rows.select("file_id", (F.col("_i") + 1).cast("bigint").alias("line_no"), F.array_join(
            F.transform("columns", lambda c: _delimited_field(F.try_element_at("_row", c), sep)), sep
        ).alias("line"))
        return header.unionByName(body)
    obj = F.to_json(F.col("_row"))
    if target == "ndjson":
        return rows.select("file_id", (F.col("_i") + 1).cast("bigint").alias("line_no"), obj.alias("line"))
    if target == "json":
        body = rows.select("file_id", (F.col("_i") + 1).cast("bigint").alias("line_no"),
                           F.concat(F.lit("  "), obj, F.when(F.col("_i") < F.col("_n") - 1, F.lit(","))
                                    .otherwise(F.lit(""))).alias("line"))
        opening = ok.select("file_id", F.lit(0).cast("bigint").alias("line_no"), F.lit("[").alias("line"))
        closing = ok.select("file_id", (F.size("rows") + 1).cast("bigint").alias("line_no"),
                            F.lit("]").alias("line"))
        return opening.unionByName(body).unionByName(closing)
    raise ValueError(f"unknown target format {target}")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text file per ``file_id`` under ``path``, lines in order."""
    (lines.repartition("file_id").sortWithinPartitions("file_id", "line_no")
     .select("file_id", "line").write.mode("overwrite").partitionBy("file_id").text(path))
