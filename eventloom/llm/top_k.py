"""Exact top-k search by distributed histogram selection.

Every query is scored against every vector, block by block.  The first pass
counts scores in wide bins; summed over all blocks, the counts tell in which bin
a query's k-th best score lies.  The next pass counts only that bin, in finer
ones, until the k-th score itself is known.  The last pass keeps what reaches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.stored import stored

#: Vectors and queries in a block, queries scored at a time, bins of a histogram.
VECTORS, QUERIES, AT_ONCE, BINS = 8192, 1024, 64, 256


def _packed(vectors: DataFrame, rows: int, block: str) -> DataFrame:
    """Blocks of at most ``rows`` vectors: ids, and the matrix as bytes.  Shorter
    vectors are filled up with zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []

        def out():
            width = max(map(len, held))
            matrix = np.zeros((len(held), width), dtype=np.int64)
            for i, v in enumerate(held):
                matrix[i, : len(v)] = v
            return pa.RecordBatch.from_arrays(
                [pa.array([ids], type=pa.list_(pa.int64())), pa.array([matrix.tobytes()])],
                names=["ids", "matrix"])

        for batch in batches:
            for vec_id, v in zip(batch.column(0), batch.column(1)):
                ids.append(vec_id.as_py())
                held.append(v.values.to_numpy(zero_copy_only=False))
                if len(ids) == rows:
                    yield out()
                    ids, held = [], []
        if ids:
            yield out()

    packed = vectors.mapInArrow(run, "ids array<long>, matrix binary")
    return stored(packed.withColumn(block, F.monotonically_increasing_id()), block)


def _scores(row: dict) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Scores of a pair of blocks, some queries at a time, and which of them
    count: not those of a query with itself."""
    ids, query_ids = (np.array(row[k], dtype=np.int64) for k in ("ids", "query_ids"))
    vectors = np.frombuffer(row["matrix"], dtype=np.int64).reshape(len(ids), -1)
    queries = np.frombuffer(row["query_matrix"], dtype=np.int64).reshape(len(query_ids), -1)
    width = min(vectors.shape[1], queries.shape[1])
    vectors, queries = vectors[:, :width], queries[:, :width]
    bound = float(abs(vectors).max(initial=0)) * float(abs(queries).max(initial=0)) * width
    if bound < 2**53:  # whole numbers are exact in floating point up to there
        vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
    for at in range(0, len(query_ids), AT_ONCE):
        part = slice(at, at + AT_ONCE)
        yield part, (queries[part] @ vectors.T).astype(np.int64), ids != query_ids[part, None], ids


def _count(pairs: DataFrame, width: int, k: int) -> DataFrame:
    """Scores of each query in each bin; ``low`` is where a query's first begins.
    Bins below a block's own k-th score can't hold the k-th of all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low = np.array(row["low"], dtype=np.int64)
                query_ids = np.array(row["query_ids"], dtype=np.int64)
                for part, scores, other, _ in _scores(row):
                    bins = np.clip((scores - low[part, None]) // width, -1, BINS) + 1
                    n = len(bins)
                    counts = np.bincount((bins + np.arange(n)[:, None] * (BINS + 2))[other], minlength=n * (BINS + 2))
                    counts = counts.reshape(n, BINS + 2)
                    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
                    query, place = np.nonzero((counts > 0) & (above < k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[part][query]), pa.array(place - 1), pa.array(counts[query, place])],
                        names=["query_id", "bin", "n"])

    return pairs.mapInArrow(run, "query_id long, bin long, n long")


def _select(pairs: DataFrame, k: int) -> DataFrame:
    """Of each pair of blocks, each query's scores from its k-th best on, ties
    by the smaller id; k rows at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                low = np.array(row["low"], dtype=np.int64)
                query_ids = np.array(row["query_ids"], dtype=np.int64)
                for part, scores, other, ids in _scores(row):
                    query, vector = np.nonzero(other & (scores >= low[part, None]))
                    score = scores[query, vector]
                    order = np.lexsort((ids[vector], -score, query))
                    query, vector, score = query[order], vector[order], score[order]
                    place = np.arange(len(query)) - np.searchsorted(query, query)
                    best = place < k
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[part][query[best]]), pa.array(ids[vector[best]]), pa.array(score[best])],
                        names=["query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query.

    ``vectors`` and ``queries``: ``vec_id long``, ``vector array<long>`` without
    nulls.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; equal
    scores rank by ``vec_id``.  A query isn't compared with rows of its own id.
    With fewer than ``k`` others, all are returned; without any, none.  A query
    given twice counts once."""
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    # No score is larger than the product of the lengths.
    bound = int((vectors.agg(F.max(squares)).first()[0] or 0.0) * 1.0001) + 1
    rows = _packed(vectors, VECTORS, "block")
    asked = _packed(queries.dropDuplicates(["vec_id"]), QUERIES, "query_block").withColumnsRenamed(
        {"ids": "query_ids", "matrix": "query_matrix"})
    # A few numbers, one for every thousand queries: each block of vectors meets each of them.
    blocks = [r[0] for r in asked.select("query_block").collect()]
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows = rows.withColumn("query_block", F.explode(F.lit(blocks)))
    found = asked.select("query_block", F.posexplode("query_ids").alias("place", "query_id"),
                         F.lit(-bound).cast("long").alias("low"))

    def paired() -> DataFrame:
        low = found.groupBy("query_block").agg(F.array_sort(F.collect_list(F.struct("place", "low")))["low"].alias("low"))
        return rows.join(asked.join(low, "query_block"), "query_block").drop("query_block", "block")

    width = 2 * bound + 1
    while width > 1:
        width = -(-width // BINS)
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        kth = (_count(paired(), width, k).groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
               .withColumn("reached", F.sum("n").over(down) >= k)
               .groupBy("query_id").agg(F.max(F.when(F.col("reached"), F.col("bin"))).alias("bin")))
        found = stored(found.join(kth, "query_id", "left").select(
            "query_block", "place", "query_id",
            (F.col("low") + F.greatest(F.coalesce("bin", F.lit(0)), F.lit(0)) * width).alias("low")), "kth_scores")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (_select(paired(), k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  scale: int = 64) -> DataFrame:
    """Embeddings in whole numbers: floor(``scale`` times each component).
    Leaves out vectors that are null or hold null, infinite or undefined
    components, and rows without an id."""
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (embeddings.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
            .select(F.col(id_col).cast("long").alias("vec_id"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector")))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every vector of ``embeddings`` whose id is divisible
    by 20, among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0))
