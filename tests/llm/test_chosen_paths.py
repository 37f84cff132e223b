"""Near duplicates by chosen paths against a comparison of all pairs."""

import random
import re

import pytest

from eventloom.llm import chosen_paths

SCHEMA = "doc_id long, text string, set_id string, kept string, path string"


def words_of(r, n):
    return [r.choice("bdfgkmnprst") + r.choice("aeiou") + r.choice("bdfgkmnprst") + r.choice("aeiou") for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Originals with copies that differ in a few words, chains of them, and texts that share a passage."""
    r, texts = random.Random(3), [None, "", " \n", "one", "ONE", "one two", "a b c d e", "a b c d e f"]
    passage = words_of(r, 60)
    for n in (6, 30, 120, 400):
        for _ in range(6):
            text = words_of(r, n)
            for _ in range(12):
                texts.append(" ".join(text))
                text = text.copy()
                for _ in range(r.choice([0, 1, n // 60])):
                    text[r.randrange(n)] = r.choice("xyz")
    texts += [" ".join(words_of(r, 40) + passage + words_of(r, 40)) for _ in range(80)]
    ids = [*range(1000, 1000 + len(texts) - 3), 1005, None, None]
    return list(zip(ids, texts))


def expected(rows):
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                root = [root[j] if x == root[i] else x for x in root]
    out = []
    for i, (doc, _) in enumerate(rows):
        ids = [d for k, (d, _) in enumerate(rows) if root[k] == root[i] and d is not None]
        first = min(ids, default=None)
        out.append((doc, len(sets[i]), first, doc == first))
    return out


@pytest.mark.parametrize("small,block", [(200, 4096), (3, 4096), (3, 5)])
def test_equals_all_pairs(spark, rows, monkeypatch, small, block):
    """Also with nodes and clusters that count as large."""
    monkeypatch.setattr(chosen_paths, "SMALL", small)
    monkeypatch.setattr(chosen_paths, "BLOCK_SETS", block)
    docs = spark.createDataFrame([(*row, "s", "k", "p") for row in rows], SCHEMA).repartition(3)
    got = chosen_paths.path_components(docs).collect()
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)


def test_no_rows(spark):
    assert chosen_paths.path_components(spark.createDataFrame([], SCHEMA)).collect() == []
