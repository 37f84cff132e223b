"""Keyed upsert with delete+insert semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame


def upsert_delete_insert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Target rows whose key equals no batch key, plus the whole batch.

    Keys compare exactly and a null key never matches, so a null-keyed batch
    row deletes nothing; repeated batch rows all survive.  The anti-join
    needs only the batch's distinct keys, so Spark may broadcast them when
    the batch is small and shuffle-join otherwise (AQE decides at run time
    from the measured size)."""
    keys = batch.select(key).where(batch[key].isNotNull()).distinct()
    kept = target.join(keys, on=key, how="left_anti")
    return kept.unionByName(batch.select(*target.columns))
