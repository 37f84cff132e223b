"""License scan by diagonal voting.

Every run of a few words in a text is joined with the same runs in license
templates.  A hit at word ``p`` of the text and word ``t`` of the template votes
for the diagonal ``p - t``: the place where the template would begin.  Changed,
missing or added words move later votes to a neighbouring diagonal, so neighbours
count together.  Votes for two different runs nominate a place; there, the words of
the text are aligned with those of the template, and enough of them must match.

Texts stay where they are: a vote carries the few words around its place, as numbers
of template words, which are mostly zeros.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Sequence
from functools import lru_cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.stored import stored
from eventloom.llm.words import WordHasher, map_rows, rolling, text_bytes


class Template(NamedTuple):
    label: str
    text: str
    phrase: bool = False


#: Phrases count wherever their words stand next to each other.
PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)

#: Notices by which works name their license, found with some changes too.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2.0"),
    Template("apache-2.0", "unless required by applicable law or agreed to in writing software distributed under the "
             "license is distributed on an as is basis without warranties or conditions of any kind"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation"),
    Template("lgpl", "licensed under the gnu lesser general public license"),
    Template("agpl-3.0", "licensed under the gnu affero general public license version 3"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4.0"),
    Template("cc-by-sa-4.0", "licensed under cc by sa 4.0"),
    Template("cc-by-4.0", "this work is licensed under a creative commons attribution 4.0 international license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files to deal in the software without restriction"),
    Template("mit", "licensed under the mit license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2.0"),
    Template("public-domain", "this is free and unencumbered software released into the public domain"),
)

#: Words that tell licenses apart.  A notice has those of its template and no others.
NAMING = ("apache mit bsd isc mozilla lesser affero nc sa nd attribution noncommercial sharealike noderivatives "
          "noderivs 1 2 3 4")

#: Words in a run, and in one of a notice of fewer than ``SHORT`` words.
RUN, SHORT_RUN, SHORT = 3, 2, 12
#: Share of words that must match, share of a notice's length by which it may shift.
COVERED, SHIFT = 0.7, 0.15

#: Words are letters, digits and everything beyond ASCII.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words of templates whose runs are sent to every executor at a time.
WORDS_AT_ONCE = 100_000


def align(words: list[int], template: list[int]) -> tuple[int, int, int]:
    """Where in ``words`` the template matches best: start, end, and how many words
    match in order.  Of places with as many, the one with the fewest changes."""
    row = [(0, 0, 0)] * (len(words) + 1)  # score, matches, minus the first match
    for word in template:
        new = [(row[0][0] - 1, 0, 0)]
        for j, other in enumerate(words):
            score, matches, start = row[j]
            missing, added = row[j + 1], new[j]
            best = max((missing[0] - 1, *missing[1:]), (added[0] - (added[1] > 0), *added[1:]))
            if word == other:
                best = max(best, (score + 1000, matches + 1, start if matches else -j))
            elif matches:
                best = max(best, (score - 1, matches, start))
            new.append(best)
        row = new
    end = max(range(len(row)), key=lambda j: row[j][0])
    return -row[end][2], end, row[end][1]


class Matcher:
    """Templates as numbered words, their runs, and the check of a place."""

    def __init__(self, templates: Sequence[Template], covered: float, shift: float):
        hasher = WordHasher(SEPARATORS)
        self.covered, self.phrase = covered, [t.phrase for t in templates]
        self.hashes = [hasher.hashes(t.text.encode()) for t in templates]
        for template, words in zip(templates, self.hashes):
            if len(words) < 2:
                raise ValueError(f"a template needs two words or more: {template.text!r}")
        naming = hasher.hashes(NAMING.encode())
        self.known = np.unique(np.concatenate([naming, *self.hashes]))
        self.naming = set(self.numbers(naming).tolist())
        self.templates = [self.numbers(words).tolist() for words in self.hashes]
        self.slack = [1 if t.phrase else max(2, ceil(len(words) * shift)) for t, words in zip(templates, self.hashes)]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        """Each word's number among those of the templates; 0 for any other."""
        at = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        return np.where(self.known[at] == words, at + 1, 0).astype(np.int32)

    def runs(self, templates: range) -> pa.Table:
        """Runs of ``templates``, each with the cells of diagonals that a hit votes for.  A cell
        is twice as wide as the template may shift, and overlaps the next by half, so diagonals
        that belong together share one."""
        rows = []
        for k in templates:
            words, slack = self.hashes[k], self.slack[k]
            found = rolling(words, SHORT_RUN if len(words) < SHORT else RUN).view(np.int64).tolist()
            if self.phrase[k]:
                rows.append((found[0], k, 0, 1, 0, 0, len(words), True))
            else:
                rows += [(run, k, t, slack, back, slack, len(words) + 4 * slack, len(found) == 1)
                         for t, run in enumerate(found) for back in (0, 1)]
        names = ["run", "template", "t", "slack", "back", "margin", "width", "alone"]
        return pa.table([pa.array(column) for column in zip(*rows)], names=names)

    def find(self, k: int, near: bytes) -> tuple[int, int, float] | None:
        """Where template ``k`` stands in the words ``near`` a place, and the share that matches."""
        template, words = self.templates[k], np.frombuffer(near, dtype=np.int32).tolist()
        if self.phrase[k]:
            return (0, len(template), 1.0) if words == template else None
        start, end, matches = align(words, template)
        share = matches / max(len(template), end - start)
        if share >= self.covered and self.naming.intersection(words[start:end]) == self.naming.intersection(template):
            return start, end, share
        return None


def best_apart(found: list[tuple[int, int, int, float]], phrase: Sequence[bool]) -> list[tuple[int, int, int, float]]:
    """Of finds (start, end, template, share) of one notice that overlap, the best; all of phrases."""
    kept, taken = [], {}
    for one in sorted(set(found), key=lambda x: (-x[3], x[0])):
        start, end, k, _ = one
        if not phrase[k]:
            others = taken.setdefault(k, [])
            i = bisect(others, (start, end))
            if (i and others[i - 1][1] > start) or (i < len(others) and others[i][0] < end):
                continue
            others.insert(i, (start, end))
        kept.append(one)
    return sorted(kept)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Sequence[Template] = PHRASES + NOTICES, covered: float = COVERED,
                  shift: float = SHIFT) -> DataFrame:
    """Find license templates in every document.

    Returns one row for each input row: ``doc_id``, ``n_words`` and ``found``, an
    array of structs: ``start`` and ``end`` (words from 0, end exclusive),
    ``template`` (place in ``templates``) and ``share`` (of the words that match).  Null
    texts count as empty; documents without a find have an empty array.  Repeated rows are
    scanned each for itself.  Any number of templates will do; beyond ``WORDS_AT_ONCE``
    words, texts are joined with a part of them at a time."""
    matcher = Matcher(templates, covered, shift)

    def split():
        hasher = WordHasher(SEPARATORS)

        def one(row):
            words = hasher.hashes(row[1])
            runs = np.concatenate([rolling(words, SHORT_RUN), rolling(words, RUN)]).view(np.int64)
            return row[0], len(words), matcher.numbers(words).tobytes(), runs

        return one

    texts = map_rows(docs.select(docs[id_col].cast("long").alias("doc_id"), text_bytes(text_col)), split,
                     "doc_id long, n_words long, words binary, runs array<long>", rows=200)
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    parts, size = [[0, 0]], 0
    for k, words in enumerate(matcher.hashes):
        if size and size + len(words) > WORDS_AT_ONCE:
            parts.append([k, k])
            size = 0
        parts[-1][1], size = k + 1, size + len(words)
    if len(parts) > 1:
        texts = stored(texts, "license_words")

    pairs, cell = F.greatest(F.col("n_words") - SHORT_RUN + 1, F.lit(0)), F.floor((F.col("p") - F.col("t")) / F.col("slack"))
    low = F.greatest(F.col("from"), F.lit(0))
    votes = None
    for first, end in parts:
        runs = F.broadcast(docs.sparkSession.createDataFrame(matcher.runs(range(first, end))))
        # The null stands for the text itself, so that texts without a hit have a row too.
        every = F.posexplode(F.array_append("runs", F.lit(None).cast("long")))
        hits = (texts.select("row", "doc_id", "n_words", "words", every.alias("at", "run"))
                .join(runs, "run", "left").where("template IS NOT NULL OR run IS NULL")
                .withColumn("p", F.col("at") - F.when(F.col("at") < pairs, 0).otherwise(pairs))
                .withColumn("from", (cell - F.col("back")) * F.col("slack") - F.col("margin"))
                .select("row", "doc_id", "n_words", "template", "alone", "t", low.alias("low"), F.substring(
                    "words", (4 * low + 1).cast("int"), (4 * (F.col("from") + F.col("width") - low)).cast("int")).alias("near")))
        votes = hits if votes is None else votes.union(hits)
    places = (votes.groupBy("row", "doc_id", "n_words", "template", "alone", "low", "near")
              .agg(F.min("t").alias("least"), F.max("t").alias("most"))
              .where("template IS NULL OR alone OR least < most"))

    def verify():
        find = lru_cache(10_000)(matcher.find)

        def one(row):
            *text, k, low, near = row
            place = find(k, near) if k is not None else None
            return *text, place and {"start": low + place[0], "end": low + place[1], "template": k, "share": place[2]}

        return one

    def choose():
        def one(row):
            found = best_apart([tuple(x.values()) for x in row[2]], matcher.phrase)
            return *row[:2], [dict(zip(("start", "end", "template", "share"), x)) for x in found]

        return one

    find = "struct<start: long, end: long, template: int, share: double>"
    checked = map_rows(places.select("row", "doc_id", "n_words", "template", "low", "near"), verify,
                       f"row long, doc_id long, n_words long, find {find}")
    # ``collect_list`` leaves out nulls.
    return map_rows(checked.groupBy("row", "doc_id", "n_words").agg(F.collect_list("find").alias("found")).drop("row"), choose,
                    f"doc_id long, n_words long, found array<{find}>")


def license_digest(found: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES) -> DataFrame:
    """Places of the phrases, and the labels of phrases and notices."""
    phrase = F.array(*[F.lit(t.phrase) for t in templates])
    label = F.array(*[F.lit(t.label) for t in templates])
    base = F.filter("found", lambda x: F.element_at(phrase, x["template"] + 1))
    starts = F.transform(base, lambda x: x["start"])

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(
            F.transform(spans, lambda x: F.element_at(label, x["template"] + 1)))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License finds of the whole ``documents`` table."""
    return license_digest(find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet")))
