"""Source divergence and phrases against reference SQL over the whole table, and
over rows made up for the tests."""

import os
import random

import duckdb
import pytest
from comparing import assert_same_bag, data_dir

from eventloom.llm import phrases, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, rank string, value string"
OPERATORS = {"phrases": phrases.collocations, "source_divergence": source_divergence.source_divergence}


def reference(name, folder):
    with open(os.path.join(os.path.dirname(phrases.__file__), f"{name}.sql"), encoding="utf-8") as sql:
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}'")
        return con.execute(sql.read()).fetchall()


def made_up_texts():
    r = random.Random(5)
    words = [a + b for a in "bdfgk" for b in ("a", "e", "ü", "O")]
    texts = [None, "", " \t\n", "...", "Ünited the THE the", "a\x00b a,b", "e " * 3000, "one  two\tthree. one two"]
    for _ in range(300):
        chosen = r.choices(words, weights=range(1, len(words) + 1), k=r.randrange(60))
        texts.append("".join(w + r.choice("     .\n,") for w in chosen))
    return texts + texts[-40:]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    r, path = random.Random(6), str(tmp_path_factory.mktemp("vocabulary") / "documents")
    rows = [(i, text, r.choice(["en", "en", "de", None, ""]), r.choice(["a", "b", "ß", None]), None, "t", "r", "v")
            for i, text in enumerate(made_up_texts())]
    rows += [(None, "...", "xx", s, None, None, None, None) for s in ("a", "b")]  # a language without terms
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return path


@pytest.mark.parametrize("name", OPERATORS)
def test_made_up_rows(spark, made_up, name, monkeypatch):
    for module in (phrases, source_divergence):
        monkeypatch.setattr(module, "HELD", 20)  # counts are sent on many times
    monkeypatch.setattr(source_divergence, "PIECE", 50)
    got = OPERATORS[name](spark.read.parquet(made_up)).collect()
    assert got
    assert_same_bag(got, reference(name, f"{made_up}/*.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", OPERATORS)
def test_whole_table(spark, name, folder):
    path = os.path.join(data_dir(), folder, "documents.parquet")
    assert_same_bag(OPERATORS[name](spark.read.parquet(path)).collect(), reference(name, path))


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_division_is_exact(spark):
    from pyspark.sql import functions as F

    r = random.Random(7)
    pairs = [(n, total) for total in (1, 7, 10**9, 9 * 10**15 - 1) for n in {1, total, r.randrange(1, total + 1)}]
    rows = spark.createDataFrame(pairs, "n long, total long").select(
        "n", "total", source_divergence.share(F.col("n"), F.col("total")).alias("p")).collect()
    assert all(p == 1 + 10**9 * n // total for n, total, p in rows)
