"""Exact Jaccard join of documents on word shingles, with PartEnum signatures.

Two sets are linked when their intersection holds at least a given share of
their union.  That bounds how many elements they may differ in, and PartEnum
(Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins", VLDB 2006)
turns the bound into equality: for every band of set sizes the feature domain
is cut into parts, each part into smaller ones, and every subset that leaves
out a few of the smaller ones gives a signature, the hash of the elements
in it.  Sets that differ in no more than the bound agree on a signature.

The work runs in five steps:

1. Every document gets the size, the hash and a bit sketch of its shingle set.
   Documents with equal sets form a class; from here on a class counts once.
2. Tasks compute signatures and ship them in packed blocks to where equal ones
   meet.  Classes that share a signature form a group.
3. Two sketches give a lower bound of the difference of their sets, which rules
   out nearly all classes that only share a passage.  The others of a group are
   joined, and what is joined, directly or over others, forms a cluster.  A very
   common signature joins its classes without this test, so it is never gathered.
   All partners of a class are in its cluster.
4. Sets are compared within clusters only.  Large clusters are cut into blocks
   and every pair of blocks is compared on its own.
5. The links found define the components.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.stored import stored
from eventloom.llm.words import WordHasher, distinct, map_rows, mix, mix_int, shingles, text_bytes
from eventloom.operators.components import connected_components

#: Signatures a task holds before it ships them.
BUFFER = 1_000_000
#: Sets, and shingles in them, that are compared in one task.
BLOCK_SETS, BLOCK_SHINGLES = 4096, 2_000_000
SKETCH_WORDS = 16
#: Classes with one signature that a task still ships, and that are still compared by sketch.
#: With more, the signature joins all its classes.
COMMON_IN_TASK, COMMON = 500, 20_000


class PartEnum:
    """Signatures for sets that share ``percent`` of their union.

    Each first-level part may hold one difference, so of its ``parts`` smaller
    parts all but one agree.  More of them make signatures more selective and
    more numerous."""

    def __init__(self, percent: int, parts: int):
        self.percent, self.parts = percent, parts
        self.tops: list[int] = []

    def most_apart(self, sizes):
        """Greatest number of elements in which linked sets differ, given the
        sum of their sizes."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def band(self, size: int) -> int:
        """Sizes are banded so that a partner is in the same band or the next."""
        while not self.tops or self.tops[-1] < size:
            low = self.tops[-1] + 1 if self.tops else 1
            self.tops.append(low * 100 // self.percent)
        return int(np.searchsorted(self.tops, size))

    def signatures(self, elements: np.ndarray) -> np.ndarray:
        size = len(elements)
        own, last = self.band(size), self.band(size * 100 // self.percent)
        out = [self._of_band(elements, band) for band in range(own, last + 1)]
        return np.concatenate(out)

    def _of_band(self, elements: np.ndarray, band: int) -> np.ndarray:
        apart = self.most_apart(2 * self.tops[band])
        if not apart:  # only equal sets are linked
            return np.empty(0, dtype=np.uint64)
        first = (apart + 2) // 2
        cells = ((elements >> np.uint64(32)) * np.uint64(first * self.parts)) >> np.uint64(32)
        sums = np.zeros(first * self.parts, dtype=np.uint64)
        np.add.at(sums, cells.astype(np.intp), mix(elements))
        sums = sums.reshape(first, self.parts)
        left = sums.sum(axis=1, keepdims=True, dtype=np.uint64) - sums
        return mix(left.ravel() + _places(band, first * self.parts))


@cache
def _places(band: int, n: int) -> np.ndarray:
    return mix(np.arange(n, dtype=np.uint64) + np.uint64(mix_int(band + 101)))


def set_hash(elements: np.ndarray) -> int:
    """One signed 64-bit number for a set; 0 for the empty one."""
    if not len(elements):
        return 0
    total = int(mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
    return int(np.uint64(mix_int(total + len(elements))).astype(np.int64))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The parity of the number of elements in each of 1,024 cells, or more for
    large sets.  Each element in which two sets differ turns one bit, so no more
    bits differ than elements."""
    words = SKETCH_WORDS << max(0, (len(elements) - 1).bit_length() - 10)
    cell = mix(elements ^ np.uint64(0x2545F4914F6CDD1D)) % np.uint64(64 * words)
    out = np.zeros(words, dtype=np.uint64)
    np.bitwise_xor.at(out, (cell >> np.uint64(6)).astype(np.intp), np.uint64(1) << (cell & np.uint64(63)))
    return out


def evened(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches as rows of one length: longer ones are folded."""
    words, out = min(map(len, sketches)), []
    for bits in sketches:
        while len(bits) > words:
            bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
        out.append(bits)
    return np.stack(out)


def could_link(plan: PartEnum, sizes: np.ndarray, sketches: np.ndarray, i: int) -> np.ndarray:
    """Which of the sets after ``i`` may be linked to it."""
    apart = plan.most_apart(sizes[i + 1 :] + sizes[i])
    least = np.bitwise_count(sketches[i + 1 :] ^ sketches[i]).sum(axis=1, dtype=np.int64)
    return np.maximum(least, abs(sizes[i + 1 :] - sizes[i])) <= apart


def _runs(signature: np.ndarray, member: np.ndarray, collapsed: np.ndarray, common: int):
    """Sort by signature and drop repeats.  A run is collapsed if it is longer than
    ``common`` or one of its rows is ``collapsed``, that is, stands for others too:
    only its first member stays.  Returns signatures, members, the size of each
    one's run, whether that was collapsed, and links from its members to the first."""
    order = np.lexsort((member, signature))
    signature, member = signature[order], member[order]
    new = np.ones(len(signature), dtype=bool)
    new[1:] = signature[1:] != signature[:-1]
    marked = np.bincount(np.cumsum(new) - 1, weights=collapsed[order]) > 0
    kept = new.copy()
    kept[1:] |= member[1:] != member[:-1]
    signature, member, new = signature[kept], member[kept], new[kept]
    run = np.cumsum(new) - 1
    size, first = np.bincount(run)[run], member[new][run]
    over = (size > common) | marked[run]
    links = np.stack([member, first], axis=1)[over & ~new]
    stay = ~over | new
    return signature[stay], member[stay], size[stay], over[stay], np.unique(links, axis=0) if len(links) else links


def _candidate_links(docs: DataFrame, size: int, percent: int, parts: int, buckets: int) -> DataFrame:
    """Classes that share a signature: rows with ``team``, a number for each set
    of classes that do, and ``u``, one of them.  Of very common signatures, links
    ``u``, ``v`` without a team.  ``docs``: the text as bytes."""

    def ship(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, plan = WordHasher(), PartEnum(percent, parts)
        seen: set[int] = set()
        held, count = [], 0

        def packed():
            signature = np.concatenate([s for s, _ in held])
            member = np.repeat(np.array([m for _, m in held], dtype=np.int64), [len(s) for s, _ in held])
            signature, member, _, over, links = _runs(signature, member, np.zeros(len(member), dtype=bool), COMMON_IN_TASK)
            # Each bucket has a block of whole signatures and one of collapsed ones.
            block = 2 * (signature % np.uint64(buckets)).astype(np.int64) + over
            order = np.argsort(block, kind="stable")
            cut = np.searchsorted(block[order], np.arange(2 * buckets + 1))
            signature, member = signature[order], member[order]
            full = [b for b in range(2 * buckets) if cut[b] < cut[b + 1]]
            rows = [(b // 2, b % 2 == 1, signature[cut[b] : cut[b + 1]].tobytes(), member[cut[b] : cut[b + 1]].tobytes())
                    for b in full]
            rows += [(i % buckets, None, None, links[i : i + 10_000].tobytes()) for i in range(0, len(links), 10_000)]
            for i in range(0, len(rows), 500):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, type=t) for x, t in
                     zip(zip(*rows[i : i + 500]), (pa.int32(), pa.bool_(), pa.binary(), pa.binary()))],
                    names=["bucket", "collapsed", "signatures", "members"])

        for batch in batches:
            for text in batch.column(0):
                elements = shingles(hasher.hashes(text.as_py()), size)
                if not len(elements) or (member := set_hash(elements)) in seen:
                    continue
                if len(seen) < BUFFER:  # beyond that, copies are told apart when stars are made
                    seen.add(member)
                made = plan.signatures(elements)
                held.append((made, member))
                count += len(made)
                if count >= BUFFER:
                    yield from packed()
                    held, count = [], 0
        if held:
            yield from packed()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures, members, collapsed, links = [], [], [], []
        for batch in batches:
            for over, signature, member in zip(*batch.columns[1:]):
                member = np.frombuffer(member.as_py(), dtype=np.int64)
                if signature.is_valid:
                    signatures.append(np.frombuffer(signature.as_py(), dtype=np.uint64))
                    members.append(member)
                    collapsed.append(np.full(len(member), over.as_py()))
                else:
                    links.append(member.reshape(-1, 2))
        if signatures:
            # The members that a task has collapsed are no longer known here, and one
            # of them may be linked to a member from elsewhere: all are joined.
            signature, member, size, over, common = _runs(*map(np.concatenate, (signatures, members, collapsed)), COMMON)
            links.append(common)
            shared = (size > 1) & ~over
            signature, member = signature[shared], member[shared]
            new = np.flatnonzero(np.concatenate([[True], signature[1:] != signature[:-1]])) if len(member) else member
            if len(new):  # many signatures have the same classes; these get the same number
                team = np.add.reduceat(mix(member.astype(np.uint64)), new)
                team = np.repeat(mix(team), np.diff(np.append(new, len(member)))).astype(np.int64)
                for i in range(0, len(team), 100_000):
                    part = slice(i, i + 100_000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(team[part]), pa.array(member[part]), pa.nulls(len(team[part]), pa.int64())],
                        names=["team", "u", "v"])
        for part in links:
            for i in range(0, len(part), 100_000):
                u, v = part[i : i + 100_000].T
                yield pa.RecordBatch.from_arrays([pa.nulls(len(u), pa.int64()), pa.array(u), pa.array(v)],
                                                 names=["team", "u", "v"])

    return (docs.mapInArrow(ship, "bucket int, collapsed boolean, signatures binary, members binary")
            .repartition(max(1, buckets // 4), "bucket").mapInArrow(gather, "team long, u long, v long").distinct())


def _possible_links(teams: DataFrame, percent: int) -> DataFrame:
    """Links between classes of a team whose sketches allow one; no more than it
    takes to join them.  ``teams``: ``team``, ``u``, ``n``, ``sketch``, with the rows
    of a team next to each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = PartEnum(percent, 1)

        def joined(members: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> list[tuple[int, int]]:
            root, out = np.arange(len(members)), []
            for i in range(len(members) - 1):
                for j in np.unique(root[i + 1 :][could_link(plan, sizes, sketches, i)]):
                    if j != root[i]:
                        out.append((int(members[j]), int(members[root[i]])))
                        root[root == j] = root[i]
            return out

        held: list[pa.RecordBatch] = []

        def ready(last: bool):
            """All teams of the rows held, but for the last, which may go on."""
            table = pa.Table.from_batches(held)
            team, member, size = (table.column(k).to_numpy() for k in range(3))
            cuts = np.concatenate([[0], np.flatnonzero(team[1:] != team[:-1]) + 1, [len(team)]])
            if not last:
                cuts = cuts[:-1]
            bits = [np.frombuffer(x, dtype=np.uint64) for x in table.column(3).slice(0, cuts[-1]).to_pylist()]
            out = []
            for a, b in zip(cuts[:-1], cuts[1:]):
                out += joined(member[a:b], size[a:b], evened(bits[a:b]))
            held[:] = table.slice(cuts[-1]).to_batches()
            return pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in out], type=pa.int64()) for k in (0, 1)], names=["u", "v"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                yield ready(False)
        if held:
            yield ready(True)

    return teams.mapInArrow(run, "u long, v long")


def _likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``doc_id`` may be in ``wanted`` (``first``).

    One bit for each hash of a wanted id, 16 bits for each id and 16 MB at most,
    goes to every task, so that most texts stay where they are.  The join that
    follows is exact; with more ids than bits, only this saving shrinks."""
    bits = 1 << min(27, max(12, (16 * wanted.count()).bit_length()))
    place = F.pmod(F.xxhash64(F.lit(3), "first"), F.lit(bits))
    found = (wanted.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("set")).toPandas())
    table = np.zeros(bits // 64, dtype=np.int64)
    table[found["word"].to_numpy(dtype=np.int64)] = found["set"].to_numpy(dtype=np.int64)
    sent = texts.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            yield batch.select([0, 1]).filter(pa.array((sent.value[at >> 6] >> (at & 63)) & 1 == 1))

    hashed = texts.withColumn("at", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(bits)))
    return hashed.mapInArrow(run, "doc_id long, text binary")


def linked_pairs(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set in turn, the later sets linked to it.  With ``side``, only
    sets of different sides are compared."""
    plan, sizes = PartEnum(percent, 1), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element = np.unique(np.concatenate(sets), return_inverse=True)
    begin = np.concatenate([[0], np.cumsum(sizes)])
    sketches = evened([sketch(x) for x in sets])
    mark = np.zeros(element.max() + 1, dtype=bool)
    for i in range(len(sets) - 1):
        could = could_link(plan, sizes, sketches, i)
        if side is not None:
            could &= side[i + 1 :] != side[i]
        others = np.flatnonzero(could) + i + 1
        if len(others):
            mark[element[begin[i] : begin[i + 1]]] = True
            common = np.array([np.count_nonzero(mark[element[begin[j] : begin[j + 1]]]) for j in others])
            mark[element[begin[i] : begin[i + 1]]] = False
            union = sizes[others] + sizes[i] - common
            yield i, others[100 * common >= percent * union]


def _compare(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between the sets of each block pair.  ``rows``: ``cluster``,
    ``x``, ``y``, ``block``, ``member``, ``text``, with the rows of a block pair
    next to each other.  Returns for each member its links there and another
    member in the same component (itself, if none)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()

        def found(group: dict[int, tuple[int, np.ndarray]], paired: bool):
            members = list(group)
            root, links = list(range(len(members))), np.zeros(len(members), dtype=np.int64)

            def top(i):
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            side = np.array([group[m][0] for m in members]) if paired else None
            if len(members) > 1:
                for i, others in linked_pairs([group[m][1] for m in members], percent, side):
                    links[i] += len(others)
                    links[others] += 1
                    for j in others:
                        root[top(j)] = top(i)
            kept = [i for i in range(len(members)) if links[i]]
            return pa.RecordBatch.from_arrays(
                [pa.array([members[i] for i in kept], type=pa.int64()),
                 pa.array([members[top(i)] for i in kept], type=pa.int64()), pa.array(links[kept], type=pa.int64())],
                names=["u", "v", "links"])

        key, group = None, {}
        for batch in batches:
            for row in zip(*batch.columns):
                *now, block, member, text = (v.as_py() for v in row)
                if now != key:
                    if group:
                        yield found(group, key[1] != key[2])
                    key, group = now, {}
                if member not in group:
                    elements = shingles(hasher.hashes(text), size)
                    if set_hash(elements) == member:  # a repeated doc_id can bring other texts
                        group[member] = (block, elements)
        if group:
            yield found(group, key[1] != key[2])

    return rows.mapInArrow(run, "u long, v long, links long")


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                       percent: int = 80, parts: int = 2) -> DataFrame:
    """Group documents whose ``words``-word shingles share at least ``percent``
    of their union, directly or over other documents.

    Words are what stands between white space, with A-Z as a-z.  A text with
    fewer words is one shingle.  Returns one row for each input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links), ``n_links`` (other shingle sets linked to this one), ``set_id`` (equal
    for equal sets).

    Null and wordless texts have no shingles and stand alone: their component
    is their own ``doc_id``.  Repeated rows, and different texts under one
    ``doc_id``, are documents of their own.  Null ids are never a component's
    id unless the whole component has none.  Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), text_bytes(text_col).alias("text"))

    def measure():
        hasher = WordHasher()

        def one(row):
            elements = shingles(hasher.hashes(row[1]), words)
            return row[0], len(elements), set_hash(elements), sketch(elements).tobytes()

        return one

    sized = stored(map_rows(texts, measure, "doc_id long, n_shingles long, set_id long, sketch binary"), "shingle_sets")
    full = sized.where("n_shingles > 0")
    total = full.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 4 * max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // 4_000_000)
    shared = stored(_candidate_links(texts.select("text"), words, percent, parts, buckets), "shared_signatures")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n"))
    sketches = full.select("set_id", F.col("n_shingles").alias("n"), "sketch").dropDuplicates(["set_id"])
    teams = (shared.where("team is not null").join(sketches, F.col("u") == F.col("set_id"))
             .select("team", "u", "n", "sketch").repartition("team").sortWithinPartitions("team"))
    near = stored(_possible_links(teams, percent).union(shared.where("team is null").select("u", "v")).distinct(),
                  "possible_links")

    ends = near.select(F.col("u").alias("node")).union(near.select("v")).distinct()
    clusters = (connected_components(ends, near).withColumnRenamed("component", "cluster")
                .join(classes, F.col("node") == F.col("set_id")).select("cluster", "set_id", "first", "n"))
    clusters = stored(clusters, "clusters")
    blocks = clusters.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (clusters.join(blocks, "cluster")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("cluster", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
                      "block", F.col("set_id").alias("member"), F.col("first")))
    likely = _likely(texts, clusters)
    compared = (placed.join(likely, placed["first"].eqNullSafe(likely["doc_id"]))
                .select("cluster", "x", "y", "block", "member", "text")
                .repartition("cluster", "x", "y").sortWithinPartitions("cluster", "x", "y"))
    links = stored(_compare(compared, words, percent), "links")

    joined = connected_components(links.select(F.col("u").alias("node")), links.select("u", "v"))
    counts = links.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("n_links"))
    grouped = (classes.join(joined.join(counts, "node"), F.col("set_id") == F.col("node"), "left")
               .select("set_id", "first", F.coalesce("component", "set_id").alias("component"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links")))
    grouped = stored(grouped, "classes")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(smallest, "component").select("set_id", "component_id", "n_links"), "components")
    return (full.join(named, "set_id").select("doc_id", "n_shingles", "component_id", "n_links", "set_id")
            .unionByName(sized.where("n_shingles = 0").select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id"), F.lit(0).cast("long").alias("n_links"),
                "set_id")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the ``documents`` table whose three-word shingles share at
    least nine tenths of their union."""
    return jaccard_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=3, percent=90, parts=3)
