"""The hourly metric stream keeps the ids it has seen in few files, however many hours they cover."""

import os

from eventledger.plans import streams
from eventledger.sources.tables import read_table


def test_seen_samples_share_files(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "scratch_path", lambda spark, name: f"file://{tmp_path}")
    assert streams.metric_summary_hourly_stream(spark, small).count() > 0
    hours = read_table(spark, small, "metric_samples").selectExpr("date_trunc('hour', recorded_at)").distinct().count()
    assert sum(f.endswith(".parquet") for _, _, files in os.walk(tmp_path / "seen") for f in files) < hours / 2
