"""Secret scan with corpus-wide ownership frequency.

Patterns alone can't tell a live credential from the sample key that every
tutorial repeats.  Ownership does: candidates are hashed, and each hash is
counted by the distinct repositories and owners that hold it.  A value that
several owners hold, or very many repositories, is an example; one that stays
with its owner looks live.
Random-looking strings without a telling name before them count as secrets
only in the second case.

Everything runs as DataFrame expressions.  Match positions come from the
lengths of the text between matches, summed up in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.stored import stored

#: Kinds in the order of their rank: pattern, then the group that holds the secret.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1),
    "access": (r"AKIA[A-Z0-9]{16,}+", 0),
    "hex": (r"[0-9a-f]{24,}+", 0),
    "string": (r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+", 0),
}
#: A secret after a name has at least so many characters.
MIN_ASSIGNED = 6
#: Owners, and repositories, from which on a value counts as an example.
EXAMPLE_OWNERS, EXAMPLE_REPOSITORIES = 3, 50

_BASE = [k for k in KINDS if k != "string"]


def _matches(text: Column, rank: int, pattern: str) -> Column:
    """Each match with the length of the text before it, back to the last one."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("match"), F.split(text, pattern, -1).alias("gap"))
    return F.when(F.size(found) > 0, F.transform(pairs, lambda x, i: F.struct(
        F.lit(rank).alias("rank"), i.alias("at"), F.length(x["gap"]).alias("gap"), x["match"].alias("match"))))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.element_at(names, x["rank"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "doc_id",
                 owner_col: str = "source", example_owners: int = EXAMPLE_OWNERS,
                 example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """Find secrets in every document and weigh them by who holds them.

    Returns one row for each input row: ``doc_id`` and ``found``, an array of
    structs in text order: ``start`` and ``end`` (code points, end exclusive),
    ``rank`` (place in ``KINDS``), ``repositories`` and ``owners`` (how many hold
    the value), ``live`` (fewer than ``example_owners`` and ``example_repositories`` do).  Spans of kind
    ``string`` appear only if they look live.

    Null texts count as empty and have no spans.  A null repository or owner
    adds none to the counts.  Repeated rows are scanned each for itself."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    none = F.array().cast("array<struct<rank:int,at:int,gap:int,match:string>>")
    parts = [F.coalesce(_matches(text, rank, pattern), none) for rank, (pattern, _) in enumerate(KINDS.values())]
    scanned = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"),
        F.col(repository_col).cast("string").alias("repository"), F.col(owner_col).cast("string").alias("owner"),
        F.concat(*parts).alias("matches")), "secret_candidates")

    so_far = Window.partitionBy("row", "rank").orderBy("at")
    assigned = F.regexp_extract("match", KINDS["assign"][0], KINDS["assign"][1])
    value = F.when(F.col("rank") == 0, assigned).otherwise(F.col("match"))
    mixed = F.col("match").rlike("[0-9]") & F.col("match").rlike("[a-z]") & F.col("match").rlike("[A-Z]")
    spans = (scanned.select("row", "repository", "owner", F.inline("matches")).where("match is not null")
             .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far))
             .withColumn("start", F.col("end") - F.length("match")).withColumn("value", value)
             .where((F.col("rank") != 0) | (F.length("value") >= MIN_ASSIGNED))
             .where((F.col("rank") != len(KINDS) - 1) | mixed)
             .withColumn("hash", F.sha2("value", 256)).select("row", "repository", "owner", "rank", "start", "end", "hash"))
    spans = stored(spans, "secret_spans")
    held = stored(spans.groupBy("hash").agg(F.countDistinct("repository").alias("repositories"),
                                            F.countDistinct("owner").alias("owners")), "ownership")
    judged = (spans.join(held, "hash")
              .withColumn("live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
              .where((F.col("rank") != len(KINDS) - 1) | F.col("live"))
              .groupBy("row").agg(F.array_sort(F.collect_list(
                  F.struct("start", "rank", "end", "repositories", "owners", "live"))).alias("found")))
    empty = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,repositories:bigint,owners:bigint,live:boolean>>")
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("found", empty).alias("found"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, and the spans as text with a checksum of those that
    patterns alone decide."""
    def of(test):
        return F.filter("found", test)

    def count(rank: int) -> Column:
        return F.size(of(lambda x: x["rank"] == rank)).cast("long")

    counts = [count(rank).alias(f"n_{kind}") for rank, kind in enumerate(_BASE)]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(of(lambda x: x["rank"] < len(_BASE))), 256).alias("base_sha256"),
        _joined(F.col("found")).alias("spans"), F.size(of(lambda x: x["live"])).cast("long").alias("n_live"),
        F.size(of(lambda x: ~x["live"])).cast("long").alias("n_examples"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of the whole ``documents`` table; each document is a repository
    of its own and its source the owner."""
    return secret_digest(find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")))
