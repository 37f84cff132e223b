"""Phrases whose words stand together more often than chance would have it.

Every place in a text gives one window: its word and the two that follow, padded
where a piece of text ends.  Only these longest windows are counted.  The count of
a shorter phrase is the sum over all windows that begin with it, so pairs, words and
totals follow by rolling up the windows' prefixes, and no text is cut into n-grams of
every length.

Most windows occur once, so there are nearly as many as words.  They travel packed: many
windows in a row, with each of their words once and the windows as numbers of words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.stored import stored
from eventloom.llm.words import mix, text_bytes

#: Lower-cases A-Z; every character that ends a piece becomes a line feed, and tabs become spaces.
_PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Words that a task holds before it sends their windows on, and bytes of text for each group of pairs.
HELD, GROUP_BYTES = 1_000_000, 32 << 20
#: Parts of a language that are ranked on their own first.
PARTS = 64


def _summed(windows: np.ndarray, n: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal windows (columns of three word numbers) as one with the sum of their ``n``, in
    order, and the sum over each one's first two words."""
    pairs, pair = np.unique(windows[0] * words + windows[1], return_inverse=True)
    keys, key = np.unique(pair * words + windows[2], return_inverse=True)
    pair, total = keys // words, np.bincount(key, n, len(keys)).astype(np.int64)
    of_pair = np.bincount(pair, total, len(pairs)).astype(np.int64)
    return np.stack([pairs[pair] // words, pairs[pair] % words, keys % words]), total, of_pair[pair]


def _packed(windows: np.ndarray, n: np.ndarray, words: np.ndarray) -> tuple[bytes, bytes]:
    """The words of ``windows``, and the windows and ``n`` as numbers."""
    import zstandard

    used, numbers = np.unique(windows, return_inverse=True)
    numbers = np.concatenate([numbers.reshape(3, -1), n[None]]).astype(np.uint32)
    planes = numbers.view(np.uint8).reshape(4, -1, 4).transpose(0, 2, 1).tobytes()  # like bytes together
    pack = zstandard.ZstdCompressor().compress
    return pack(b" ".join(words[used].tolist())), pack(planes)


def _unpacked(words: bytes, numbers: bytes) -> tuple[list[bytes], np.ndarray]:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    planes = np.frombuffer(unpack(numbers), dtype=np.uint8).reshape(4, 4, -1)
    return unpack(words).split(b" "), np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint32)[..., 0].astype(np.int64)


def word_windows(docs: DataFrame, groups: int) -> DataFrame:
    """Windows of three words, packed by group of their first two: ``lang``, ``part``,
    ``words``, ``numbers``.  Past the end of a piece, words are empty.  ``docs``: ``lang``
    and ``text`` as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)

        def counted():
            for lang, tokens in held.items():
                coded = pa.array([b"", b"\n", *tokens, b"\n", b"\n"], pa.binary()).dictionary_encode()
                words = np.array(coded.dictionary.to_pylist(), dtype=object)
                ids = coded.indices.to_numpy().astype(np.int64)
                ids = ids[ids != 0]  # 0: between two separators; 1: the end of a piece
                first, second, third = ids[:-2], np.where(ids[1:-1] == 1, 0, ids[1:-1]), np.where(ids[2:] == 1, 0, ids[2:])
                windows = np.stack([first, second, np.where(second == 0, 0, third)])[:, first != 1]
                windows, n, _ = _summed(windows, np.ones(windows.shape[1]), len(words))
                hashes = np.array([crc32(word) for word in words], dtype=np.uint64)
                part = (mix(hashes[windows[0]] << np.uint64(32) | hashes[windows[1]]) % np.uint64(groups)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
                for at, end in zip(edges[:-1], edges[1:]):
                    some = order[at:end]
                    row = [lang, part[some[0]], *_packed(windows[:, some], n[some], words)]
                    yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["lang", "part", "words", "numbers"])
            held.clear()

        size = 0
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1)):
                tokens = text.as_py().translate(_PIECES).replace(b"\n", b" \n ").split(b" ")
                held[lang.as_py()] += [*tokens, b"\n"]
                size += len(tokens)
                if size > HELD:
                    yield from counted()
                    size = 0
        yield from counted()

    return docs.mapInArrow(run, "lang string, part long, words binary, numbers binary")


def phrase_counts(windows: DataFrame, least: int) -> DataFrame:
    """Phrases of one to three words that occur at least ``least`` times: ``lang``,
    ``words``, ``n``; and one row without words for all of a language.

    Packed windows are brought together by their first two words once, so pairs are complete
    where they are.  Words that end a rarer phrase are blanked there, and the rollup of all
    prefixes starts from few rows."""

    def often(key: tuple, rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = {b"": 0}, []
        for batch in rows:
            for words, numbers in zip(batch.column("words"), batch.column("numbers")):
                words, numbers = _unpacked(words.as_py(), numbers.as_py())
                ids = np.array([known.setdefault(word, len(known)) for word in words], dtype=np.int64)
                found.append(np.concatenate([ids[numbers[:3]], numbers[3:]]))
        every = np.concatenate(found, axis=1)
        found.clear()
        windows, n, of_pair = _summed(every[:3], every[3], len(known))
        windows[1:, of_pair < least] = 0
        windows[2, n < least] = 0
        windows, n, _ = _summed(windows, n, len(known))
        words = pa.array(known, pa.binary())
        for at in range(0, len(n), 50_000):
            some = [words.take(pa.array(column[at : at + 50_000])) for column in windows]
            yield pa.RecordBatch.from_arrays([pa.repeat(key[0], len(some[0])), *some, pa.array(n[at : at + 50_000])],
                                             names=["lang", "first", "second", "third", "n"])

    kept = windows.groupBy("lang", "part").applyInArrow(often, "lang string, first binary, second binary, third binary, n long")
    kept = kept.select("lang", *[F.col(c).cast("string").alias(c) for c in ("first", "second", "third")], "n")
    sums = kept.rollup("lang", "first", "second", "third").agg(F.sum("n").alias("n")).where(F.col("lang").isNotNull())
    words = F.filter(F.array("first", "second", "third"), lambda w: w.isNotNull())
    return (sums.select("lang", words.alias("words"), "n")
            .where(~F.array_contains("words", "") & ((F.size("words") == 0) | (F.col("n") >= least))))


def cohesion(n: Column, left: Column, right: Column) -> Column:
    """``floor(10^6 * n^2 / (left * right))`` in decimals of 38 digits."""
    n, left, right = (c.cast("decimal(18,0)") for c in (n, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * n * n, left * right)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, within: int = 50,
                 top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by how firmly their
    words stick together.

    Texts are split into pieces at ``. , ; : ! ?`` and line ends, and pieces at spaces
    and tabs; A-Z count as a-z.  A phrase must occur ``least`` times.  It is cut in two
    where that gives the lowest ``score``, a million times ``a^2 / (l * r)`` with ``a``,
    ``l`` and ``r`` the counts of the phrase and its parts.  A phrase is left out if a
    longer one around it is found at least ``within`` percent as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language),
    ``score``.  Ties go by ``a``, then by the phrase's bytes.  Null texts are empty and give
    nothing; a null language is ``und``; repeated rows count each time.  Other columns are
    not read."""
    docs = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("und")).alias("lang"),
                       F.coalesce(text_bytes(text_col), F.lit(b"")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counts = stored(phrase_counts(word_windows(docs, max(1, ceil(size / GROUP_BYTES))), least), "phrase_counts")
    phrases = counts.where(F.size("words") > 1)
    cuts = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    left = counts.select("lang", F.col("words").alias("before"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("words").alias("after"), F.col("n").alias("r"))
    scored = (cuts.withColumn("before", F.slice("words", F.lit(1), F.col("k")))
              .withColumn("after", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")))
              .join(left, ["lang", "before"]).join(right, ["lang", "after"])
              .withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r")))
              .groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    around = (phrases.where(F.size("words") == 3)
              .select("lang", "n", F.explode(F.array(F.slice("words", 1, 2), F.slice("words", 2, 2))).alias("words"))
              .groupBy("lang", "words").agg(F.max("n").alias("longer")))
    kept = (scored.join(around, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a")))
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = (kept.withColumn("part", part)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top))
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    total = counts.where(F.size("words") == 0).select("lang", F.col("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
