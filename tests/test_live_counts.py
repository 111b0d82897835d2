"""Counts observed while a stream is ingested against the delivery report over the whole log."""

from collections import Counter

from eventledger.plans import settings
from eventledger.plans.gates import delivery_report
from eventledger.plans.streams import live_ingest_counts
from eventledger.sinks.event_table import EventTable
from eventledger.sinks.table import AppendTable
from eventledger.sources.tables import read_table
from eventledger.streaming.ingest import IngestJob
from tests.helpers import frame


def test_live_counts_equal_the_report_also_after_a_restart(spark, small, tmp_path):
    root = f"file://{tmp_path}"
    messages = read_table(spark, small, "broker_messages").count()
    live = {r.metric: r.value for r in live_ingest_counts(spark, small, root, messages // 2 + 1).collect()}
    assert len(AppendTable(spark, f"{root}/counts").batches()) == 2
    report = Counter()
    for r in delivery_report(spark, small).collect():
        report[r.metric] += r.value
    assert live["fetched"] == report["fetched"] == messages
    for gate in ("context", "authenticity", "size", "content"):
        assert live[f"rejected.{gate}"] == report[f"rejected.{gate}"]
    later = live["rejected.encryption"] + live["rejected.payload"] + live["rejected.sink"]
    assert live["accepted"] == report["accepted"] - later and live["dead_lettered"] == report["dead_lettered"] + later
    # a repeated batch, as after a stop before its offsets were committed, counts once
    job = IngestJob(spark, EventTable(spark, f"{root}/events"), AppendTable(spark, f"{root}/dead_letters"), read_table(spark, small, "keyring"),
                    settings.INGEST, AppendTable(spark, f"{root}/counts"))
    job.run_batch(read_table(spark, small, "broker_messages").where("arrival is not null"), 1)
    assert {r.metric: r.value for r in live_ingest_counts(spark, small, root).collect()} == live


def test_a_batch_without_rows_counts_nothing(spark, small, tmp_path):
    root = f"file://{tmp_path}"
    job = IngestJob(spark, EventTable(spark, f"{root}/events"), None, read_table(spark, small, "keyring"), settings.INGEST, AppendTable(spark, f"{root}/counts"))
    assert job.run_batch(frame(spark, []), 0)["rejected"] == 0
    assert {r.value for r in AppendTable(spark, f"{root}/counts").read().collect()} == {0}
