"""The lineage index against a scan of the whole event table."""

import json
import os
import random

import pyarrow.parquet as pq
import pytest

from eventledger.operators.lookup import LINEAGE_FIELDS, lineage
from eventledger.plans.ingest import indexed_lineage
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.lineage_index import LineageIndex
from eventledger.sources.tables import EVENT_COLUMNS, STORED_EVENTS

SHOWN = ["position", "stream_name", "stream_sequence", "subject", "message_id", "received_at_epoch_ns", "stored_at_epoch_ns", "context_keys"]


def event(rng, stream, sequence, arrival=None):
    """An event with a made-up context, at times none, broken, or with values that are no text."""
    context = {"correlation_id": rng.choice(["c1", "c2", "c=3", 7, None]), "mission_id": rng.choice(["m1", "ü\"m"]), "extra": 1}
    text = rng.choice([json.dumps(context)] * 6 + [None, "[1]", "{broken"])
    values = {"stream_name": stream, "stream_sequence": sequence, "subject": rng.choice(["a.b", "a.c"]), "message_id": rng.choice([None, "m-1", "m-2"]),
              "received_at_epoch_ns": rng.randrange(50), "stored_at_epoch_ns": 100, "mission_metadata_json": text}
    return tuple(values.get(c) for c in EVENT_COLUMNS) + (() if arrival is None else (arrival,))


def assert_equals_scan(table, index):
    state = table.read().checkpoint()
    for field, value in [("correlation_id", "c1"), ("correlation_id", "c=3"), ("correlation_id", "7"), ("mission_id", 'ü"m'), ("subject", "a.b"),
                         ("message_id", "m-2"), ("track_id", "none")]:
        assert index.find(field, value, 40).select(*SHOWN).collect() == lineage(state, field, value, 40).select(*SHOWN).collect(), (field, value)


def test_lookups_equal_the_scan_after_replaced_and_changed_events(spark, tmp_path):
    rng = random.Random(3)
    base = [event(rng, "S", i) for i in range(40)] + [event(rng, None, None), event(rng, "S", None)]
    index = LineageIndex(spark, f"file://{tmp_path}/index", fold_every=3)
    table = EventTable(spark, f"file://{tmp_path}/events", spark.createDataFrame(base, STORED_EVENTS), index=index)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED_EVENTS) + ", arrival long"
    for batch in range(3):  # the third one folds the index
        rows = [event(rng, rng.choice("ST"), rng.randrange(60), arrival) for arrival in range(30)]
        table.apply_batch(batch, spark.createDataFrame(rows, kinds))
        assert_equals_scan(table, index)
    assert index.entries.folded.batches()
    rows = spark.createDataFrame([event(rng, "S", i, i) for i in range(20)], kinds).select("stream_name", "stream_sequence", "mission_metadata_json", "arrival")
    table.apply_columns(3, rows, ["mission_metadata_json"])
    assert_equals_scan(table, index)


def test_a_run_stopped_before_indexing_is_finished_by_its_repetition(spark, tmp_path):
    rng = random.Random(4)
    rows = spark.createDataFrame([event(rng, "S", i) for i in range(20)], STORED_EVENTS).selectExpr("*", "stream_sequence AS arrival")
    EventTable(spark, f"file://{tmp_path}/events").apply_batch(0, rows)
    index = LineageIndex(spark, f"file://{tmp_path}/index")
    table = EventTable(spark, f"file://{tmp_path}/events", index=index)
    assert not table.apply_batch(0, rows)
    assert_equals_scan(table, index)


def test_an_id_is_in_few_files_even_when_many_events_share_another(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(f"S{i % 3}", i, "hot" if i % 2 else f"s-{i}", json.dumps({"correlation_id": f"c-{i // 4}"}), i) for i in range(4000)]
        events = spark.createDataFrame(rows, "stream_name string, stream_sequence long, subject string, mission_metadata_json string, received_at_epoch_ns long")
        index = LineageIndex(spark, f"file://{tmp_path}")
        index.apply_batch(0, events.selectExpr("*", "CAST(null AS string) AS message_id", "0L AS stored_at_epoch_ns"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [os.path.join(d, f) for d, _, names in os.walk(tmp_path / "entries") for f in names if f.endswith(".parquet")]
    groups = [pq.read_metadata(f).row_group(0) for f in files]
    ranges = [(g.column(0).statistics.min, g.column(0).statistics.max) for g in groups if g.num_rows]
    assert len(ranges) >= 6

    def holding(key):
        return sum(low <= key <= high for low, high in ranges)

    # the border between two files may fall within the events of one id
    assert holding("correlation_id=c-77") <= 2 and holding("subject=s-500") <= 2
    assert holding("subject=hot") >= 2  # spread over tasks
    assert index.find("correlation_id", "c-77").count() == 4


def test_lookup_bounds(spark, tmp_path):
    index = LineageIndex(spark, f"file://{tmp_path}")
    assert index.find(LINEAGE_FIELDS[0], "x").count() == 0
    with pytest.raises(ValueError):
        index.find("payload", "x")
    with pytest.raises(ValueError):
        index.find("subject", "x", 1001)


def test_indexed_ingest_finds_what_a_scan_of_its_table_finds(spark, small, tmp_path):
    root = f"file://{tmp_path}"
    found = indexed_lineage(spark, small, root=root)
    scanned = lineage(EventTable(spark, f"{root}/events").read(), "correlation_id", "corr-s0001").select(*found.columns)
    assert found.count() and found.collect() == scanned.collect()
