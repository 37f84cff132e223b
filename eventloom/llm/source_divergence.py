"""How far the vocabularies of sources are apart, in exact whole numbers.

For every source of a language, each term gets a smoothed share ``p`` of all term
occurrences, in billionths.  A term whose share there is ``p`` and elsewhere ``q``
adds ``(p - q)^2 / q`` to the divergence.

The terms that set a source apart are found over count cells.  A term's value
depends only on how often the source and the whole language have it, so terms with
the same two counts form a cell that is evaluated once.  The best cells of a source
are taken until they hold enough terms, and only those are expanded to terms.
Pairs of sources are summed in the same way over terms with equal counts everywhere.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.stored import stored
from eventloom.llm.words import text_bytes

#: Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
_TERMS = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))
#: Different terms that a task counts before it sends them on, and bytes of a text that it splits at a time.
HELD, PIECE = 400_000, 1 << 22
BILLION, THOUSAND = 1_000_000_000, 1000


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text cut between terms."""
    at = 0
    while len(text) - at > PIECE and (cut := text.find(b" ", at + PIECE)) >= 0:
        yield text[at:cut]
        at = cut
    yield text[at:] if at else text


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each term occurs and in how many documents: ``lang``, ``source``,
    ``term``, ``n``, ``docs``, with sums still to be taken over equal keys.
    ``docs``: ``lang``, ``source`` and ``text`` as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, documents = defaultdict(Counter), defaultdict(Counter)

        def counted():
            for (lang, source), terms in n.items():
                found, within = list(terms), documents[lang, source]
                for i in range(0, len(found), 50_000):
                    part = found[i : i + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(lang, len(part)), pa.repeat(source, len(part)), pa.array(part, pa.binary()),
                         pa.array([terms[t] for t in part], pa.int64()), pa.array([within[t] for t in part], pa.int64())],
                        names=["lang", "source", "term", "n", "docs"])
            n.clear()
            documents.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(k) for k in range(3))):
                group, terms = (lang.as_py(), source.as_py()), set()
                for piece in _pieces(text.as_py().translate(_TERMS)):
                    found = piece.split()
                    n[group].update(found)
                    terms.update(found)
                documents[group].update(terms)
            if sum(map(len, n.values())) > HELD:
                yield from counted()
        yield from counted()

    return (docs.mapInArrow(run, "lang string, source string, term binary, n long, docs long")
            .withColumn("term", F.col("term").cast("string")))


def share(count: Column, total: Column) -> Column:
    """``1 + floor(10^9 * count / total)`` for ``count <= total``, by long division:
    no step leaves 64 bits while totals stay below 9 * 10^15."""
    out, rest = F.lit(0).cast("long"), count
    for _ in range(3):
        rest = rest * THOUSAND
        out = out * THOUSAND + F.call_function("div", rest, total)
        rest = rest % total
    return out + 1


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays."""
    out, rest = np.zeros(np.broadcast_shapes(count.shape, total.shape), dtype=np.int64), count
    for _ in range(3):
        more, rest = np.divmod(rest * THOUSAND, total)
        out = out * THOUSAND + more
    return out + 1


def _pair_sums(profiles: DataFrame, sizes: dict[str, tuple[int, list[int]]]) -> DataFrame:
    """Sums over all terms for each ordered pair of sources: ``lang``, ``a``, ``b``, ``value``.
    ``profiles``: ``lang``, ``at`` and ``n`` (places of the sources that have a term, and how
    often), ``terms`` (how many terms are like that).  ``sizes``: number of terms of a language
    and of their occurrences in each source."""
    sent = profiles.sparkSession.sparkContext.broadcast(sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(langs):
                rows = batch.filter(pa.array(langs == lang))
                terms, totals = sent.value[lang]
                totals = np.array(totals, dtype=np.int64) + terms
                total = sums.setdefault(lang, np.zeros((len(totals), len(totals)), dtype=np.int64))
                step = max(1, 2_000_000 // len(totals))
                for i in range(0, rows.num_rows, step):
                    part = rows.slice(i, step)
                    at, n = part.column(1), part.column(2)
                    counts = np.zeros((part.num_rows, len(totals)), dtype=np.int64)
                    counts[np.repeat(np.arange(part.num_rows), at.value_lengths().to_numpy()),
                           at.flatten().to_numpy()] = n.flatten().to_numpy()
                    p, times = _shares(counts + 1, totals), part.column(3).to_numpy()[:, None]
                    for b in range(len(totals)):
                        q = p[:, b : b + 1]
                        total[:, b] += ((p - q) ** 2 // q * times).sum(axis=0)
        for lang, total in sums.items():
            for a in range(len(total)):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(total)), pa.repeat(pa.scalar(a, pa.int32()), len(total)),
                     pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total[a])], names=["lang", "a", "b", "value"])

    return (profiles.mapInArrow(run, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      least_docs: int = 3, top: int = 200) -> DataFrame:
    """Compare the sources of each language by their terms: runs of letters, with A-Z
    as a-z.  Terms of fewer than ``least_docs`` documents of the language don't count.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  With ``part``
    ``pair``, ``item`` is every other source of the language and ``value`` the divergence
    from it.  With ``term``, it is one of the ``top`` terms that are commoner in the source
    than in the language, by their share of the divergence.  Ties go by the item's bytes.

    Null texts, languages and sources count as empty strings.  A source without terms is
    still compared; in a language without terms all values are 0.  Repeated rows are
    documents of their own.  Other columns are not read.  Sources are few, as every pair
    of them is a row of the result, so their sizes are sent to all tasks."""
    docs = docs.select(F.coalesce(docs[lang_col].cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(docs[source_col].cast("string"), F.lit("")).alias("source"),
                       F.coalesce(text_bytes(text_col), F.lit(b"")).alias("text"))
    # Dealt out by term once; all sums over a term are taken where its rows then are.
    counted = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = stored(counted.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("found"))
        .where(F.col("docs") >= least_docs).drop("docs"), "kept_terms")
    each = kept.select("lang", "term", "total", F.inline("found"))

    sizes = each.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = stored(docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(terms, "lang", "left")
                    .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("size", "terms", "lang_size")],
                            (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place")), "groups")

    known = defaultdict(lambda: (0, []))
    for row in groups.orderBy("lang", "place").collect():
        known[row["lang"]] = (row["terms"], [*known[row["lang"]][1], row["size"]])
    places = groups.select("lang", "source", "place")
    order = groups.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("source", "place"))).alias("order"))
    profiles = (kept.join(F.broadcast(order), "lang")
                .select("lang", F.transform("found.source", lambda s: F.col("order")[s]).alias("at"), F.col("found.n").alias("n"))
                .groupBy("lang", "at", "n").agg(F.count("*").alias("terms")))
    other = places.select("lang", F.col("source").alias("item"), F.col("place").alias("b"))
    pairs = (places.withColumnRenamed("place", "a").join(other, "lang").where("a <> b")
             .join(_pair_sums(profiles, dict(known)), ["lang", "a", "b"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    p = share(F.col("n") + 1, F.col("size") + F.col("terms"))
    q = share(F.col("total") + 1, F.col("lang_size") + F.col("terms"))
    cells = (each.groupBy("lang", "source", "n", "total").agg(F.count("*").alias("held")).join(groups, ["lang", "source"])
             .withColumn("p", p).withColumn("q", q).where("p > q")
             .withColumn("value", F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q")))
             .select("lang", "source", "n", "total", "held", "value"))
    # Each value stands for a term at least, so no more than ``top`` values are needed.
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("held").alias("held"))
              .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= top)
              .withColumn("before", F.sum("held").over(best) - F.col("held")).where(F.col("before") < top))
    telling = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"]).drop("held")
    expanded = (each.join(telling, ["lang", "source", "n", "total"])
                .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(
            Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int"))

    return ranked(pairs).union(ranked(expanded).where(F.col("rank") <= top))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the ``documents`` table."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
