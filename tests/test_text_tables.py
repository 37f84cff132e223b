"""Delimited and JSON text files: tokenizer cases and exact round trips."""

import pytest

from eventloom import catalog as c
from eventloom.sources import text_tables as tt


def test_delimited_quotes_nulls_and_line_breaks():
    # Made-up file content for the test.
    text = 'a,b,c\r\n"x, y","say ""hi""",NULL\n"NULL",,"two\r\nlines"\r\n'
    status, cols, rows = tt.parse_file(text, "csv")
    assert status == "ok" and cols == ["a", "b", "c"]
    assert rows == [{"a": "x, y", "b": 'say "hi"', "c": None}, {"a": "NULL", "b": "", "c": "two\r\nlines"}]


@pytest.mark.parametrize("text,fmt,status", [
    ("", "csv", "empty"),
    ("a;b", "ssv", "empty"),
    ('a\tb\n"open\tx', "tsv", "invalid"),
    ("a,b\n1,2,3", "csv", "invalid"),
    ("[]", "json", "empty"),
    ("[{\"a\": 1}, 2]", "json", "invalid"),
    ('{"a": 1}\n\n{"b": "x"}\n', "ndjson", "ok"),
    ('{"a": 1', "ndjson", "invalid"),
])
def test_file_status(text, fmt, status):
    assert tt.parse_file(text, fmt)[0] == status


def test_json_columns_are_the_union_of_keys():
    status, cols, rows = tt.parse_file('[{"a": "x", "b": null}, {"c": [1, 2], "a": 3}]', "json")
    assert cols == ["a", "b", "c"]
    assert rows == [{"a": "x", "b": None}, {"c": "[1,2]", "a": "3"}]


def _files_from_lines(lines):
    files = {}
    for r in sorted(lines, key=lambda r: (r["file_id"], r["line_no"])):
        files.setdefault(r["file_id"], []).append(r["line"])
    return files


@pytest.mark.parametrize("target", ["csv", "tsv", "ssv", "json", "ndjson"])
def test_render_then_parse_is_exact(spark, sf001, target):
    files = c.read(spark, sf001, "text_tables")
    parsed = tt.parse_text_tables(files)
    original = {r["file_id"]: (r["columns"], [dict(x) for x in r["rows"]])
                for r in parsed.where("status = 'ok'").collect()}
    rendered = _files_from_lines(tt.render(parsed, target).collect())
    assert set(rendered) == set(original)
    for fid, lines in rendered.items():
        status, cols, rows = tt.parse_file("\r\n".join(lines), target)
        assert status == "ok"
        want_cols, want_rows = original[fid]
        assert cols == want_cols or target in ("json", "ndjson")
        if target in ("json", "ndjson"):
            want_rows = [{k: v for k, v in r.items()} for r in want_rows]
            rows = [{k: v for k, v in r.items()} for r in rows]
        else:
            want_rows = [{k: r.get(k) for k in want_cols} for r in want_rows]
        assert rows == want_rows


def test_validation_counts(spark, sf001):
    files = {r["file_id"]: (r["format"], r["content"]) for r in c.read(spark, sf001, "text_tables").collect()}
    got = {r["file_id"]: r for r in c.text_table_validate(spark, sf001).collect()}
    expected = ["account_id", "person_id", "created_at", "note"]
    for fid, (fmt, content) in files.items():
        status, cols, rows = tt.parse_file(content, fmt)
        r = got[fid]
        assert r["status"] == status
        if status == "invalid":
            assert (r["rows"], r["missing_key_rows"], r["extra_key_rows"], r["null_cells"]) == (0, 0, 0, 0)
            continue
        assert r["rows"] == len(rows)
        assert r["missing_key_rows"] == sum(1 for x in rows if any(k not in x for k in expected))
        assert r["extra_key_rows"] == sum(1 for x in rows if any(k not in expected for k in x))
        assert r["null_cells"] == sum(1 for x in rows for k in expected if x.get(k) is None)


def test_line_ends_numbers_and_constants():
    """The files are made up for this test."""
    from eventloom.sources.text_tables import parse_file

    assert parse_file('{"a":"x y\u0085z"}\n{"a":1.00000000000000000001}\n', "ndjson") == (
        "ok", ["a"], [{"a": "x y\u0085z"}, {"a": "1.00000000000000000001"}])
    assert parse_file('[{"a":NaN}]', "json")[0] == "invalid"
    assert parse_file('[{"a":[1.10,{"b":null}]}]', "json")[2] == [{"a": '[1.10,{"b":null}]'}]
    assert parse_file("a,b\r\nx\ry,1\r\n\r\n", "csv") == ("ok", ["a", "b"], [{"a": "x\ry", "b": "1"}])
    assert parse_file('a,b\n"x",', "csv")[2] == [{"a": "x", "b": ""}]
    assert parse_file('a,b\n"x,1', "csv")[0] == "invalid"


def test_a_header_alone_is_written(spark):
    from eventloom.sources.text_tables import parse_text_tables, render

    files = spark.createDataFrame([(1, "csv", "a,b\r\n")], "file_id long, format string, content string")
    assert [r["line"] for r in render(parse_text_tables(files), "tsv").collect()] == ["a\tb"]
