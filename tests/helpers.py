"""Builders of small raw-message tables for tests."""

from __future__ import annotations

import datetime as dt

from eventledger.sources.tables import BROKER_MESSAGES

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def message(arrival: int, subject: str = "orders.created", data: bytes | None = b'{"order_id":"O-1001"}', headers=None,
            stream: str | None = "ORDERS", seq: int | None = 42, consumer_seq: int = 7, num_delivered: int | None = 1,
            pending: int | None = 0, timestamp=None, received_at=None):
    hdrs = [{"key": k, "value": v} for k, v in (headers if headers is not None else [("Nats-Msg-Id", "m-1")])]
    return (arrival, subject, data, hdrs, stream, "c1", seq, consumer_seq, num_delivered, pending, timestamp, None, None,
            received_at or T0)


def frame(spark, rows):
    return spark.createDataFrame(rows, BROKER_MESSAGES)
