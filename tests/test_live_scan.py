"""The client of a live scan, loads past a mark, and long integers in records."""

import datetime as dt
import json
import os

import pytest
from comparing import assert_same_bag, data_dir

from eventloom import catalog as c
from eventloom.plans.refresh import incremental_refresh
from eventloom.sources.live_scan import scan_live
from eventloom.sources.raw import RawTable
from eventloom.storage import TableStore


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_client_finds_what_a_scan_of_the_log_finds(spark, folder):
    tables = os.path.join(data_dir(), folder)
    expected = c.api_paged_scan(spark, tables).select("label", "page_number", "pos", "record")
    assert_same_bag(c.api_live_scan(spark, tables).collect(), expected.collect())


def test_pages_are_requested_in_order_with_limited_retries(spark, tmp_path):
    bodies = {"good": [[{"event_id": "a"}], []], "broken": [[{"event_id": "b"}], None, []]}  # made up for the test
    for label, pages in bodies.items():
        os.makedirs(tmp_path / label)
        for i, page in enumerate(pages):
            (tmp_path / label / f"{i}.json").write_text("oops" if page is None else json.dumps({"data": json.dumps(page)}))
    labels = spark.createDataFrame([("good",), ("broken",), ("absent",)], "label string")
    log = scan_live(labels, {"transport": "files", "path": str(tmp_path)}, retries=2, wait=0.0)
    got = sorted((r.label, r.page_number, r.status) for r in log.collect())
    assert got == [("absent", 0, 404)] * 3 + [("broken", 0, 200)] + [("broken", 1, 200)] * 3 + [("good", 0, 200), ("good", 1, 200)]


def test_a_refresh_opens_only_loads_past_the_mark(spark, tmp_path):
    raw, store = RawTable(spark, None, str(tmp_path / "raw")), TableStore(spark, str(tmp_path / "models"))

    def append(load, *seconds):
        rows = [(json.dumps({"event_id": f"e{t}", "account_id": "a", "device_id": "d", "created_at": t * 10**9}),) for t in seconds]
        raw.append(spark.createDataFrame(rows, "raw_events string"), "feed", batch_id=load)

    append(1, 10, 20)
    append(2, 5)
    incremental_refresh(raw, store)
    append(3, 30)
    mark = dt.datetime(1970, 1, 1, 0, 0, 20)
    assert {path.split("/loads/")[1].split("/")[0] for path in raw.read_past(mark).inputFiles()} == {"000000000003"}
    append(2, 40)  # replaced
    assert len({path.split("/loads/")[1].split("/")[0] for path in raw.read_past(mark).inputFiles()}) == 2
    events = incremental_refresh(raw, store).tables["events"]
    assert sorted(row.event_id for row in events.collect()) == ["e10", "e20", "e30", "e40", "e5"]
