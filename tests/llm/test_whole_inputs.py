"""Inputs beyond usual sizes, and comparisons with plain searches over random texts."""

import random
import re

import pytest


def test_licenses_equal_a_plain_search_for_any_number_of_templates(spark, monkeypatch):
    from eventloom.llm import license_scan as scan

    r = random.Random(5)
    pool = "cc by general public license all rights reserved the é under mit licensed".split()
    texts = [None, "", "cc", "CC by"] + [" ".join(r.choices(pool, k=r.randrange(60))) + r.choice(["", ".", " CC-BY"]) for _ in range(300)]
    texts += ["cc by " * 30_000, "the license " * 20_000 + "licensed under the mit license"]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    whole = scan.license_digest(scan.find_licenses(docs)).collect()
    expected = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(p, t.label) for t in scan.PHRASES for p in range(len(words)) if words[p : p + len(t.text.split())] == t.text.split()]
        starts = [p for p, _ in places]
        expected.append((i // 2, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert sorted(map(repr, (tuple(row[:6]) for row in whole))) == sorted(map(repr, expected))
    assert [row["labels"] for row in whole if row["n_words"] == 40_005] == ["mit"]
    monkeypatch.setattr(scan, "WORDS_AT_ONCE", 40)
    assert sorted(scan.license_digest(scan.find_licenses(docs)).collect(), key=repr) == sorted(whole, key=repr)


def test_the_end_of_a_text_is_judged_too(spark):
    from eventloom.llm.quality_rules import compression_bands

    r = random.Random(6)
    prose = " ".join("".join(r.choices("etaoinshrdlu", k=r.randrange(2, 9))) for _ in range(400))
    rows = spark.createDataFrame([(1, prose[:2000]), (2, prose[:1030] + "=" * 1010)], "doc_id long, text string")
    out = {row["doc_id"]: row["chunks_out"] for row in compression_bands(rows, chunk_limits=(0.3, 0.9)).collect()}
    assert out == {1: 0, 2: 0.5}


def test_long_strings_and_values_in_many_repositories(spark):
    from eventloom.llm.secret_scan import find_secrets, secret_digest

    own, copied = "Qw9" + "eR5t" * 80, "Ab3" + "xY7z" * 6  # made up for the test
    rows = [(0, own, "a")] + [(i, copied, "ab"[i % 2]) for i in range(1, 61)]
    got = {row["doc_id"]: row["spans"] for row in
           secret_digest(find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string"))).collect()}
    assert got == {0: f"string:0:{len(own)}"} | dict.fromkeys(range(1, 61), "")


def test_token_batches_must_come_in_order(spark, tmp_path):
    from eventloom.llm.token_counts import TokenTotals, default_tokenizers

    totals = TokenTotals(spark, str(tmp_path), default_tokenizers())
    for batch, text in ((0, "a"), (5, "a b c d e")):
        assert totals.commit(batch, spark.createDataFrame([(1, text, "en", "s")], "doc_id long, text string, lang string, source string"))
    with pytest.raises(ValueError, match="comes after"):
        totals.commit(3, spark.createDataFrame([(1, "a b", "en", "s")], "doc_id long, text string, lang string, source string"))
    assert not totals.commit(0) and totals.totals().first()["tokens"] == 5


def test_long_addresses_are_nodes_as_a_whole():
    from eventloom.llm.personal_data import build_graph

    local, domain = "a" * 100, "b" * 400  # made up for the test
    graph = build_graph(f"x {local}@{domain} y " + "z" * 300_000, [])
    assert graph.spans == [(2, 3 + len(local) + len(domain))]
