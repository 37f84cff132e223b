"""Reading records from raw JSON text, on small made-up rows."""

import datetime as dt
import os

from pyspark.sql import functions as F

from eventloom.plans.models import parse_events
from eventloom.sources.raw import quarantine

NS = 1704067200 * 10**9  # 2024-01-01 00:00:00 UTC in epoch ns


def _raw(spark, texts):
    return spark.createDataFrame([(t, 1, "feed", dt.datetime(2024, 2, 1)) for t in texts],
                                 "raw_events string, batch_id bigint, source string, loaded_at timestamp_ntz")


def test_fields_are_read_by_type_and_case(spark):
    # Made-up event records for the test, one per JSON form.
    texts = [
        '{"event_id": "e1", "account_id": "a1", "device_id": "d1", "created_at": %d}' % (NS + 1999),
        '{"event_id": 42, "Account_ID": "A", "device_id": "", "created_at": "%d"}' % NS,
        '{"event_id": "e3", "account_id": null, "created_at": "2024-01-01T00:00:00Z"}',
        '{"event_id": "e4", "account_id": " a4\\t", "device_id": "dév", "created_at": 1.5e18}',
        '{"account_id": "a5", "device_id": "d5", "created_at": -1500}',
        '{"event_id": "e6", "props": {"x": 1}, "props": {"y": 2}, "created_at": %d}' % NS,
    ]
    rows = {r["event_id"]: r for r in parse_events(_raw(spark, texts)).collect()}
    assert rows["e1"]["created_at"] == dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    assert rows["e1"]["person_id"] == "a1-d1"
    assert rows["42"]["account_id"] is None and rows["42"]["cov_account_id"] == "DEAFULT-42"
    assert rows["42"]["con_device_id"] == "" and rows["42"]["created_at"] == dt.datetime(2024, 1, 1)
    assert rows["e3"]["created_at"] is None and rows["e3"]["cov_account_id"] == "DEAFULT-e3"
    assert rows["e4"]["account_id"] == " a4\t" and rows["e4"]["device_id"] == "dév"
    assert rows["e4"]["created_at"] is None
    assert rows["e6"]["created_at"] == dt.datetime(2024, 1, 1)
    anonymous = rows[None]
    assert anonymous["created_at"] == dt.datetime(1969, 12, 31, 23, 59, 59, 999998)
    assert anonymous["cov_account_id"] == "a5" and anonymous["person_id"] == "a5-d5"


def test_missing_event_id_placeholder_follows_the_text(spark):
    # Made-up records for the test.
    texts = ['{"created_at": 1}', '{"created_at": 1}', '{"created_at": 2}']
    rows = parse_events(_raw(spark, texts)).collect()
    ids = [r["cov_account_id"] for r in rows]
    assert ids[0] == ids[1] != ids[2] and all(i.startswith("DEAFULT-") for i in ids)


def test_non_objects_are_quarantined_with_a_reason(spark):
    # Made-up raw texts for the test, several deliberately broken.
    texts = ['{"event_id": "ok"}', '{"event_id": "x"', '{"a": 1} junk', '{"a": 1}}', '[1, 2]', '"text"',
             'null', '  {"event_id": "padded"}  \n']
    q = {r["raw_events"]: r["reason"] for r in quarantine(_raw(spark, texts)).collect()}
    assert q == {'{"event_id": "x"': "invalid_json", '{"a": 1} junk': "invalid_json",
                 '{"a": 1}}': "invalid_json", "[1, 2]": "not_object", '"text"': "not_object",
                 "null": "not_object"}
    parsed = {r["event_id"] for r in parse_events(_raw(spark, texts)).collect()}
    assert parsed == {"ok", "padded"}


def test_rank_within_groups_matches_row_number(spark):
    """A group holding most rows, spread over many partitions, numbered like
    row_number() over the group."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from eventloom.operators.sequence import rank_within_groups

    rows = [("hot", i // 3, f"p{i % 7}") for i in range(3000)] + [(f"g{i}", i, "p") for i in range(200)]
    rows += [(None, 1, "p"), (None, 1, "q")]
    df = spark.createDataFrame(rows, "g string, t int, p string")
    order = [F.col("t").desc_nulls_last(), F.col("p").desc_nulls_last()]
    got = rank_within_groups(df, "g", order, num_partitions=16)
    exp = df.withColumn("rnk", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("bigint"))
    key = ["g", "t", "p", "rnk"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == \
        sorted(map(tuple, exp.select(*key).collect()), key=str)
    hot_parts = got.where("g = 'hot'").select(F.spark_partition_id()).distinct().count()
    assert hot_parts >= 1


def test_previous_within_groups_matches_lag(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from eventloom.operators.sequence import previous_within_groups

    rows = [("hot", i, f"p{(i // 5) % 4}") for i in range(2000)] + [(f"g{i % 50}", i, f"p{i % 3}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, p string")
    got = previous_within_groups(df, "g", ["t", "p"], "p", num_partitions=12)
    exp = df.withColumn("_prev", F.lag("p").over(Window.partitionBy("g").orderBy("t", "p")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, exp.collect()), key=str)


def test_trailing_text_makes_a_record_invalid(spark):
    """The records are made up for this test."""
    from eventloom.functions.records import with_records
    from eventloom.sources.raw import quarantine

    good = ['{"event_id":"g1"}', ' {"event_id":"g2"}\n', '{"event_id":"a","event_id":"b"}', '{"a":"],[\\"x\\"]"}']
    bad = ['{"event_id":"g1"}] }', '{"event_id":"g1"}]{}', '{"event_id":"g1"},{}', '{"event_id":"g1"} x', "", "{", '{},"m"',
           '{"a":1},null', "[1] ]"]
    rows = spark.createDataFrame([(t, 1, None) for t in good + bad], "raw_events string, batch_id long, loaded_at timestamp_ntz")
    assert sorted(r["raw_events"] for r in with_records(rows).collect()) == sorted(good)
    assert sorted(r["raw_events"] for r in quarantine(rows).collect()) == sorted(bad)


def test_digits_before_a_line_break_are_no_time(spark):
    from eventloom.functions.records import field_epoch_ns, with_records

    rows = spark.createDataFrame([('{"created_at":"1704067200000000000\\n"}',), ('{"created_at":"1704067200000000000"}',)],
                                 "raw_events string")
    got = [r[0] for r in with_records(rows).select(field_epoch_ns(F.col("_record"))).collect()]
    assert sorted(got, key=str) == [1704067200000000000, None]


def test_ranks_have_no_gaps_when_partitions_stay_apart(spark):
    """All output columns are kept, which changes what a second pass would sample."""
    from eventloom.catalog import account_recency_rank

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = account_recency_rank(spark, tables)
        wrong = ranked.groupBy("account_id").agg(F.count("*").alias("n"), F.countDistinct("rnk").alias("d"), F.max("rnk").alias("m"))
        assert wrong.where("n <> d or n <> m").count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
