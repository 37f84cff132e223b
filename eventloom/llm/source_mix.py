"""Mixing sources to target weights by capped water-filling.

A mix takes a given number of words, shared between sources by weight, but no
source is repeated more often than a maximum of epochs.  What a capped source
can't take goes to the others by weight, until none is above its cap.  Each
source is then repeated whole as often as its target allows, and a seeded part
of its documents once more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventloom.llm.stored import stored

#: The weights 3, 1, 2 go to the sources in the order of their names.
WEIGHTS, SHARE, MAX_EPOCHS, SEED = (3, 1, 2), 1.5, 2.0, 20_240_101

#: Text is counted in words: what stands between white space.
WORD = r"[^\x20\x09-\x0D]+"


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """The document's place in its source's seeded order."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    Targets follow min(cap, level x weight).  With sources in the order of cap
    over weight, the capped ones come first, so running sums give the level
    that repeated redistribution ends at.  The windows run over one row for
    each source."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    capped = (sources.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_epochs)
              .withColumn("full_at", F.col("cap") / F.col("weight")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - before) / rest
    fits = (capped.withColumn("level", level).withColumn("place", F.row_number().over(order))
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("place", "level")))
                        .over(everything)["level"]))
    return fits.select("source", "source_size",
                       F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_epochs: float = MAX_EPOCHS,
                seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Decide how often each source is taken.

    Returns the measured documents (``doc_id``, ``source``, ``size``, ``draw``)
    and one row for each source: ``source``, ``source_size``, ``target``,
    ``whole`` (repetitions of every document) and ``last`` (documents up to this
    place in the seeded order are taken once more; null: none).

    ``weights`` go to the sources by name in code-point order, null last, and
    repeat.  The mix holds ``share`` times the words of all sources, or less if
    every source is at ``max_epochs``."""
    sized = stored(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _draw(id_col, text_col, seed).alias("draw")), "sizes")
    # 4,096 slices of the seeded order: only the slice in which a source's
    # target is reached is looked at document by document.
    sliced = sized.withColumn("slice", F.shiftright("draw", 52))
    slices = stored(sliced.groupBy("source", "slice").agg(F.sum("size").alias("size")), "slices")
    targets = (source_targets(slices.groupBy("source").agg(F.sum("size").alias("source_size")),
                              weights, share, max_epochs)
               .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(0).cast("int"))
               .withColumn("part", F.col("target") - F.col("whole") * F.col("source_size")))
    targets = stored(targets, "targets")
    running = Window.partitionBy("source").orderBy("slice")
    met = (slices.withColumn("before", F.sum("size").over(running) - F.col("size"))
           .withColumnRenamed("source", "name").withColumnRenamed("size", "slice_size")
           .join(targets, F.col("name").eqNullSafe(F.col("source")))
           .where((F.col("part") > 0) & (F.col("before") < F.col("part"))
                  & (F.col("before") + F.col("slice_size") >= F.col("part")))
           .select("name", F.col("slice").alias("met"), "before", "part"))
    within = Window.partitionBy("source").orderBy("draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.sum("size").over(within)
    last = (sliced.join(met, F.col("name").eqNullSafe(F.col("source")) & (F.col("slice") == F.col("met")))
            .withColumn("middle", F.col("before") + at - F.col("size") / 2)
            .groupBy("name").agg(F.max(F.when(F.col("middle") <= F.col("part"), F.col("draw"))).alias("reached"),
                                 F.first("met").alias("met")))
    # No document of the slice fits: the order ends where the slice begins.
    last = last.select("name", F.coalesce("reached", F.shiftleft("met", 52) - 1).alias("last"))
    plan = (targets.join(last, F.col("name").eqNullSafe(F.col("source")), "left")
            .select("source", "source_size", "target", "whole", "last"))
    return sized, stored(plan, "plan")


def repetitions() -> Column:
    """How often a document is taken, given ``draw``, ``whole`` and ``last``."""
    return F.col("whole") + F.coalesce((F.col("draw") <= F.col("last")).cast("int"), F.lit(0))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    copy_col: str | None = None, **settings) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken, with
    their own columns and, as ``copy_col``, the number of the copy (from 1).
    ``settings`` as in :func:`mixing_plan`."""
    copy = [F.col("_copy").alias(copy_col)] if copy_col else []
    _, plan = mixing_plan(docs, id_col, text_col, source_col, **settings)
    plan = plan.select(F.struct("*").alias("_plan"))
    taken = (docs.withColumn("_draw", _draw(id_col, text_col, settings.get("seed", SEED)))
             .join(plan, docs[source_col].cast("string").eqNullSafe(F.col("_plan.source"))))
    times = F.col("_plan.whole") + F.coalesce((F.col("_draw") <= F.col("_plan.last")).cast("int"), F.lit(0))
    return (taken.withColumn("_times", times).where("_times > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
            .select(*[docs[c] for c in docs.columns], *copy))


def mix_report(docs: DataFrame, **settings) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``size`` (words),
    ``source_size``, ``target`` (words the mix wants of the source), ``taken``
    (words taken, repetitions counted), ``source``.

    Null texts have size 0.  Documents without a source are a source of their
    own, the last one.  Repeated rows are drawn alike.  An empty table gives no
    rows."""
    sized, plan = mixing_plan(docs, **settings)
    plan = plan.withColumnRenamed("source", "name")
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (repetitions() * F.col("size")).alias("taken"), "source"))


def mix_all_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix the whole ``documents`` table to one and a half times its words."""
    return mix_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
