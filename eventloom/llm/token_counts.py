"""Token counts kept current by signed changes.

Counting the tokens of a corpus again for every change would tokenise all of it.
Here a batch of changes is turned into differences: new documents add their
counts, deleted ones take theirs away, revised ones do both.  Totals by source,
language and tokenizer are sums of the differences of all batches.  A batch tokenises
only what it changes, and looks up the earlier counts of those documents.  A batch that
is committed again changes nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.words import text_bytes, text_function
from eventloom.storage import TableStore

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOTALS = ["source", "lang", "tokenizer"]


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_tokenizers() -> dict[str, dict[bytes, int]]:
    return {RANKS_FILE.partition(".")[0]: read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))}


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], text_col: str = "text"):
    """Tokens of each text; null texts have none."""
    sent = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary

    def make():
        import tiktoken

        coder = tiktoken.Encoding("counted", pat_str=SPLIT, mergeable_ranks=sent.value, special_tokens={})
        return lambda text: len(coder.encode_ordinary(text.decode("utf-8", "replace"))) if text else 0

    return text_function(make, "long")(text_bytes(text_col))


class TokenTotals:
    """Totals over batches of changes, kept in the folder ``root``.

    Two tables grow with every batch: ``counts`` has the counts of each changed
    document, ``changes`` the differences to the totals.  A batch is committed
    once its ``changes`` are written; until then it can be run again."""

    def __init__(self, spark: SparkSession, root: str, tokenizers: Mapping[str, dict[bytes, int]]):
        self.spark, self.store, self.tokenizers = spark, TableStore(spark, root), dict(tokenizers)

    def _committed(self, name: str) -> DataFrame | None:
        paths = [self.store.path(name, v) for v in self.store.versions("changes")]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, batch: int, documents: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Apply a batch: ``documents`` (``doc_id``, ``text``, ``lang``, ``source``)
        are new or revised, ``deleted`` (``doc_id``) are gone.  Returns whether it
        was new; a number that is committed already is left as it is.  Numbers must
        grow, since the greatest one holds a document's latest state; one that was
        skipped can't be committed afterwards.

        All rows of a batch with one ``doc_id`` together are that document's new
        state, so repeated rows count each.  Rows with a null ``doc_id`` are
        counted but can't be revised or deleted.  A document that is both in
        ``documents`` and ``deleted`` is revised.  Deleting unknown documents
        changes nothing."""
        done = self.store.versions("changes")
        if batch in done:
            return False
        if done and batch < max(done):
            raise ValueError(f"batch {batch} comes after batch {max(done)}")
        kind = "doc_id long, source string, lang string, tokenizer string, docs long, tokens long"
        parts = [self.spark.createDataFrame([], kind)]
        if documents is not None:
            counted = documents.select(
                F.col("doc_id").cast("long").alias("doc_id"), "source", "lang",
                F.explode(F.create_map(*[x for name, ranks in self.tokenizers.items()
                                         for x in (F.lit(name), count_tokens(documents, ranks))])).alias("tokenizer", "n"))
            parts.append(counted.groupBy("doc_id", *TOTALS).agg(F.count("*").alias("docs"), F.sum("n").alias("tokens")))
        if deleted is not None:
            gone = deleted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
            if documents is not None:
                gone = gone.join(documents.select(F.col("doc_id").cast("long").alias("doc_id")), "doc_id", "left_anti")
            none = F.lit(None).cast("string")
            parts.append(gone.select("doc_id", *[none.alias(c) for c in TOTALS], F.lit(0).cast("long").alias("docs"),
                                     F.lit(0).cast("long").alias("tokens")))
        now = parts[0]
        for part in parts[1:]:
            now = now.unionByName(part)
        before = self._committed("counts")
        self.store.write("counts", now.withColumn("batch", F.lit(batch)), batch)
        now = self.spark.read.parquet(self.store.path("counts", batch)).drop("batch")
        changes = now.select(*TOTALS, "docs", "tokens")
        if before is not None:
            changed = now.select("doc_id").distinct()
            held = before.join(changed, "doc_id", "left_semi")
            latest = held.groupBy("doc_id").agg(F.max("batch").alias("batch"))
            changes = changes.unionByName(held.join(latest, ["doc_id", "batch"]).select(
                *TOTALS, (-F.col("docs")).alias("docs"), (-F.col("tokens")).alias("tokens")))
        self.store.write("changes", changes.where("docs <> 0").groupBy(*TOTALS).agg(
            F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")), batch)
        return True

    def totals(self) -> DataFrame:
        """``source``, ``lang``, ``tokenizer``, ``docs``, ``tokens``; groups
        without documents are left out."""
        changes = self._committed("changes")
        if changes is None:
            return self.spark.createDataFrame(
                [], "source string, lang string, tokenizer string, docs long, tokens long")
        return (changes.groupBy(*TOTALS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
                .where("docs <> 0"))
