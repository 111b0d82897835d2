"""Statement text of the relational staged merge (no database is needed to check it)."""

import pytest

from eventledger.sinks.jdbc import merge_statement


def test_ansi_merge_updates_listed_columns():
    sql = merge_statement("events", "events_stage", ["stream_name", "stream_sequence"],
                          ["stream_name", "stream_sequence", "subject", "priority"], ["priority"])
    assert sql.startswith("MERGE INTO events t USING (SELECT stream_name, stream_sequence, subject, priority FROM events_stage WHERE batch_id = ?) s")
    assert "ON (t.stream_name = s.stream_name AND t.stream_sequence = s.stream_sequence)" in sql
    assert "WHEN MATCHED THEN UPDATE SET priority = s.priority WHEN NOT MATCHED THEN INSERT" in sql


def test_mysql_upsert_and_no_update_columns():
    sql = merge_statement("events", "stage", ["k"], ["k", "v"], [], dialect="mysql")
    assert sql == "INSERT INTO events (k, v) SELECT k, v FROM stage WHERE batch_id = ? ON DUPLICATE KEY UPDATE k = k"


@pytest.mark.parametrize("bad", ["events; DROP TABLE x", "1abc", "a b", ""])
def test_identifiers_are_allow_listed(bad):
    with pytest.raises(ValueError):
        merge_statement(bad, "stage", ["k"], ["k", "v"], None)


def test_keys_cannot_be_updated():
    with pytest.raises(ValueError):
        merge_statement("t", "s", ["k"], ["k", "v"], ["k"])
