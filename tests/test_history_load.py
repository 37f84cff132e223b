"""Bulk history loads skip unreadable files and report them."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from eventloom import catalog as c
from eventloom.sources.raw import history_records, read_history, unreadable_files


def test_corrupt_file_is_skipped_and_reported(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="history-")
    shutil.copy(c.table_path(sf0001, "event_history"), os.path.join(folder, "good.parquet"))
    with open(os.path.join(folder, "broken.parquet"), "wb") as f:
        f.write(b"PAR1 this is not a parquet file")  # made up for the test: a corrupt file
    rows = read_history(spark, folder).count()
    assert rows == spark.read.parquet(c.table_path(sf0001, "event_history")).count()
    bad = [r["file"] for r in unreadable_files(spark, folder).collect()]
    assert len(bad) == 1 and bad[0].endswith("broken.parquet")


def test_history_records_round_trip(spark, sf0001):
    h = read_history(spark, c.table_path(sf0001, "event_history"))
    back = history_records(h).select(F.from_json("raw_events", h.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, h.collect()), key=str)


def test_load_gets_a_new_batch_id(spark, sf0001):
    loaded = c.history_bulk_load(spark, sf0001)
    ids = {r["batch_id"] for r in loaded.select("batch_id").distinct().collect()}
    top = c.raw_events(spark, sf0001).agg(F.max("batch_id")).first()[0]
    assert ids == {top + 1}
    assert {r["source"] for r in loaded.select("source").distinct().collect()} == {"history"}
