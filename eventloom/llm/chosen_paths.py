"""Near duplicates by chosen paths: trees that branch documents by minwise tokens.

After Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE
2018).  Each shingle set is turned into tokens, the least hash of its shingles under each
of a row of hash functions.  Two sets agree on a token as often as they overlap.  A node
of a tree chooses a token or two, and documents that agree on one go on together.  So
unlike documents part within a few steps, however many share a passage, and like ones
hardly ever do.  Independent trees make up for the rest: with ``TREES`` of them, fewer
than one in 100,000 links is lost.

1. Documents with equal sets form a class, which counts once.
2. Nodes are counted and branch, level by level, until they are small.  A large node that
   hardly shrinks holds documents that are mostly alike, so its classes stay together.
3. Small nodes are compared exhaustively by tokens.  What could be linked forms a cluster.
4. Links are confirmed on full sets within clusters.  Large clusters are cut into blocks
   which all hold a few common sets.  Where these don't join the blocks, every pair of
   blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.jaccard_join import BLOCK_SETS, BLOCK_SHINGLES, _compare, _likely, set_hash
from eventloom.llm.stored import stored
from eventloom.llm.words import WordHasher, map_rows, mix, seeds, shingles, text_bytes
from eventloom.operators.components import connected_components

TOKENS, TREES = 64, 12
#: Classes of a small node; levels of a tree; share of a node that is left when its classes are alike.
SMALL, LEVELS, ALIKE = 200, 10, 0.7
#: Sets of a large cluster that are compared with all others of it.
COMMON_SETS = 16


def minwise(elements: np.ndarray) -> np.ndarray:
    """The tokens of a set."""
    out = np.full(TOKENS, 2**32 - 1, dtype=np.uint64)
    for at in range(0, len(elements), 2048):
        hashed = (elements[at : at + 2048, None] ^ seeds(TOKENS, 31)) * seeds(TOKENS, 37)
        np.minimum(out, (hashed >> np.uint64(32)).min(axis=0), out=out)
    return out.astype(np.uint32)


def least_agreement(percent: int) -> int:
    """Tokens on which linked sets agree but for a chance of one in a hundred million or so."""
    share = percent / 100
    return int(TOKENS * share - 5.5 * np.sqrt(TOKENS * share * (1 - share)))


def branch(members: DataFrame, percent: int) -> DataFrame:
    """The next nodes of all ``members``: ``path``, ``set_id``, ``tokens``, ``size`` (of the node
    they are in).  Returns ``path``, ``set_id`` and ``above``, that size.

    A node chooses ``100 / percent`` tokens on average, so linked sets share one next node
    on average and don't die out."""
    more = np.uint64(int((100 / percent - 1) * 2**32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            path = batch.column(0).to_numpy().view(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)
            drawn = mix(path + np.uint64(0x9E3779B97F4A7C15))
            first = drawn % np.uint64(TOKENS)
            second = (first + np.uint64(1) + mix(drawn) % np.uint64(TOKENS - 1)) % np.uint64(TOKENS)
            for chosen, rows in ((first, np.arange(len(path))), (second, np.flatnonzero(drawn >> np.uint64(32) < more))):
                at = chosen[rows]
                token = tokens[rows, at.astype(np.intp)].astype(np.uint64)
                made = mix(mix(path[rows]) + (token << np.uint64(8)) + at)
                yield pa.RecordBatch.from_arrays([pa.array(made.view(np.int64)), batch.column(1).take(pa.array(rows)),
                                                  batch.column(3).take(pa.array(rows))], names=["path", "set_id", "above"])

    return members.select("path", "set_id", "tokens", "size").mapInArrow(run, "path long, set_id long, above long")


def _compare_tokens(teams: DataFrame, percent: int) -> DataFrame:
    """Enough possible links to join all classes of a team that could be linked.
    ``teams``: ``team``, ``set_id``, ``tokens``, with the rows of a team next to each other."""
    least = least_agreement(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def joined(members: list[int], tokens: list[bytes]) -> list[tuple[int, int]]:
            table, out = np.frombuffer(b"".join(tokens), dtype=np.uint32).reshape(-1, TOKENS), []
            root = np.arange(len(members))
            for i in range(len(members) - 1):
                agree = np.count_nonzero(table[i + 1 :] == table[i], axis=1) >= least
                for j in np.unique(root[i + 1 :][agree]):
                    if j != root[i]:
                        out.append((members[j], members[root[i]]))
                        root[root == j] = root[i]
            return out

        team, members, tokens, links = None, [], [], []

        def rows():
            u, v = zip(*links) if links else ((), ())
            links.clear()
            return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

        for batch in batches:
            for now, member, own in zip(*(column.to_pylist() for column in batch.columns)):
                if now != team:
                    links += joined(members, tokens)
                    team, members, tokens = now, [], []
                members.append(member)
                tokens.append(own)
            yield rows()
        links += joined(members, tokens)
        yield rows()

    return teams.mapInArrow(run, "u long, v long")


def possible_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``u``, ``v`` that join every class with all it may be linked to.
    ``classes``: ``set_id``, ``tokens``."""
    tokens = classes.select("set_id", "tokens")
    members = tokens.select(F.explode(F.sequence(F.lit(1).cast("long"), F.lit(TREES).cast("long"))).alias("path"), "set_id", "tokens",
                            F.lit(2**62).alias("size"))
    small, together = [], []
    for level in range(LEVELS):
        placed = stored(branch(members, percent), "nodes")
        nodes = placed.groupBy("path").agg(F.count("*").alias("size"), F.min("set_id").alias("first"),
                                           F.bit_xor(F.xxhash64("set_id")).alias("all")).where("size > 1")
        shared = stored(placed.join(nodes, "path"), "shared_nodes")
        small.append(shared.where(F.col("size") <= SMALL).select(F.xxhash64("size", "all").alias("team"), "set_id"))
        ends = F.lit(level == LEVELS - 1) | (F.col("size") >= ALIKE * F.col("above"))
        large = shared.where(F.col("size") > SMALL)
        together.append(large.where(ends).select(F.col("set_id").alias("u"), F.col("first").alias("v")))
        large = large.where(~ends)
        if large.isEmpty():
            break
        members = large.join(tokens, "set_id")
    teams = small[0]
    for part in small[1:]:
        teams = teams.union(part)
    links = _compare_tokens(teams.distinct().join(tokens, "set_id").select("team", "set_id", "tokens")
                            .repartition("team").sortWithinPartitions("team"), percent)
    for part in together:
        links = links.union(part)
    return links.where("u <> v").distinct()


def confirmed_links(texts: DataFrame, clusters: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``u``, ``v`` that join all classes of ``clusters`` which are linked, directly or
    over others.  ``clusters``: ``cluster``, ``set_id``, ``first`` (a document), ``n``."""
    sizes = clusters.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"),
        F.slice(F.sort_array(F.collect_set(F.when(F.pmod("set_id", F.lit(1024)) == 0, F.col("set_id")))), 1, COMMON_SETS)
        .alias("common"))
    placed = clusters.join(sizes, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    likely = _likely(texts, clusters)
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    def compare(rows: DataFrame) -> DataFrame:
        found = rows.join(likely, rows["first"].eqNullSafe(likely["doc_id"])).select(
            "cluster", "x", "y", "block", F.col("set_id").alias("member"), "text")
        return stored(_compare(found.repartition("cluster", "x", "y").sortWithinPartitions("cluster", "x", "y"),
                               words, percent).select("u", "v"), "links")

    within = F.when(F.array_contains("common", F.col("set_id")), every).otherwise(F.array("block"))
    links = compare(placed.withColumn("x", F.explode(within)).withColumn("y", F.col("x")))
    cut = placed.where("blocks > 1")
    if cut.isEmpty():
        return links
    joined = connected_components(clusters.select(F.col("set_id").alias("node")), links)
    apart = (cut.join(joined, F.col("set_id") == F.col("node")).groupBy("cluster")
             .agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a <> b"))
    pairs = (cut.join(apart, "cluster", "left_semi").withColumn("other", F.explode(every)).where("block <> other")
             .withColumn("x", F.least("block", "other")).withColumn("y", F.greatest("block", "other")))
    return links.union(compare(pairs))


def path_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 85) -> DataFrame:
    """Group documents whose ``words``-word shingles share at least ``percent`` of their
    union, directly or over other documents, and keep the first of each group.

    Words are what stands between white space, with A-Z as a-z.  A text with fewer words
    is one shingle.  Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links) and ``kept`` (whether it
    is this one).

    Null and wordless texts have no shingles, stand alone and are kept.  Repeated rows, and
    different texts under one ``doc_id``, are documents of their own.  A null id is a
    component's id only where there is no other.  Other columns are not read."""
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))

    def measure():
        hasher = WordHasher()

        def one(row):
            elements = shingles(hasher.hashes(row[1]), words)
            return row[0], len(elements), set_hash(elements), minwise(elements).tobytes()

        return one

    sized = stored(map_rows(texts, measure, "doc_id long, n_shingles long, set_id long, tokens binary"), "shingle_sets")
    full = sized.where("n_shingles > 0")
    classes = stored(full.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"),
                                                F.first("tokens").alias("tokens")), "classes")
    near = stored(possible_links(classes, percent), "possible_links")
    ends = near.select(F.col("u").alias("node")).union(near.select("v")).distinct()
    clusters = stored(connected_components(ends, near).withColumnRenamed("component", "cluster")
                      .join(classes, F.col("node") == F.col("set_id")).select("cluster", "set_id", "first", "n"), "clusters")
    links = confirmed_links(texts, clusters, words, percent)
    linked = connected_components(links.select(F.col("u").alias("node")), links)
    grouped = stored(linked.join(classes, F.col("node") == F.col("set_id")).select("set_id", "component", "first"), "linked")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("linked_id"))
    named = grouped.join(smallest, "component").select("set_id", "linked_id", F.lit(True).alias("linked"))
    alone = classes.select("set_id", "first")
    found = (full.select("doc_id", "n_shingles", "set_id").join(alone.join(named, "set_id", "left"), "set_id")
             .select("doc_id", "n_shingles", F.when(F.col("linked"), F.col("linked_id")).otherwise(F.col("first")).alias("component_id")))
    single = sized.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(single).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates of the whole ``documents`` table."""
    return path_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
