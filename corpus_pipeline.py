"""From raw documents to training data, in five stages.

Each stage takes the documents that the one before has kept, and its result is
written as Parquet before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.jaccard_join import jaccard_components
from eventloom.llm.personal_data import learn_weights, without_private
from eventloom.llm.pieces import default_model, encode_documents
from eventloom.llm.quality_model import GOOD, model_from_tables, quality_score
from eventloom.llm.source_mix import mixed_documents
from eventloom.llm.stored import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.where(quality_score(docs, model_from_tables(spark, tables_dir)) >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: those that share four
    fifths of their five-word shingles, directly or over others.  Wordless texts
    all stay.  Rows are told apart by a number, because ids can repeat.  It is
    stored, as Spark could number them otherwise when it reads them again."""
    placed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = jaccard_components(placed.select("_row", "text"), id_col="_row", words=5, percent=80)
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_row")), "copies")
    return placed.join(copies, "_row", "left_anti").select(*docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put ``<kind>`` in place of personal data."""
    masked = docs.withColumn("text", without_private(docs, learn_weights(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out sources to their target weights, with copies numbered."""
    return mixed_documents(docs, copy_col="copy")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into pieces for training, each copy into its own."""
    return encode_documents(docs, default_model(), copy_col="copy")


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("PII", mask_private),
    ("mixing sources to target weights", mix_sources),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"stage_{place}")
    return docs
