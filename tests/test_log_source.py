"""The streaming log source on logs with gaps between positions and with files that are not in their order."""

from types import SimpleNamespace

import pytest

from eventledger.plans import streams
from eventledger.sinks.table import AppendTable
from eventledger.sources.ordered import ParquetLogClient, read_log_stream
from eventledger.sources.tables import BROKER_MESSAGES
from eventledger.streaming.run import drain
from tests.helpers import frame, message

GAP = 10**12


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    """Made-up messages at 4 x 50 positions, far apart from each other; every other file holds some of all."""
    folder = f"{tmp_path_factory.mktemp('log')}/messages"
    positions = [k * GAP + i for k in range(4) for i in range(50)]
    for part in (positions[:50], positions[50:100], positions[100::2], positions[101::2]):
        frame(spark, [message(p) for p in part]).coalesce(1).write.mode("append").parquet(f"file://{folder}")
    return folder, positions


def test_gaps_cost_no_batches(spark, log, tmp_path):
    folder, positions = log
    out = AppendTable(spark, f"file://{tmp_path}/out")
    stream = read_log_stream(spark, folder, BROKER_MESSAGES, rows_per_batch=40, progress_path=f"file://{tmp_path}/progress")
    drain(stream, lambda df, batch: out.append_batch(int(batch), df), f"file://{tmp_path}/checkpoint")
    assert sorted(r["arrival"] for r in out.read().select("arrival").collect()) == positions
    assert len(out.batches()) <= 6


def test_every_row_is_in_one_part_of_one_range(log):
    folder, positions = log
    client = ParquetLogClient(folder, "arrival", ["arrival"])
    for rows, parts in ((1, 1), (7, 3), (60, 4), (1000, 5)):
        at, read = client.first(), []
        while at < client.end():
            end = client.after(at, rows)
            assert end > at
            split = client.split(at, end, parts)
            assert len(split) <= parts + 1
            read += [v.as_py() for pieces in split for batch in client.fetch(pieces, client.schema) for v in batch["arrival"]]
            at = end
        assert sorted(read) == positions


def test_few_rows_are_one_task(log):
    client = ParquetLogClient(log[0], "arrival", ["arrival"])
    assert len(client.split(client.first(), client.end(), 40)) == 1


def test_batches_are_large_and_spread_before_the_executors_have_joined(monkeypatch):
    asked = {}
    monkeypatch.setattr(streams, "read_log_stream", lambda spark, path, schema, column, rows, tasks, progress: asked.update(rows=rows, tasks=tasks))
    streams._log_stream(SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=2)), "/messages", "/run")
    assert asked["rows"] >= 1_000_000 and asked["tasks"] >= 40
