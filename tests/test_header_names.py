"""Header names that repeat, differ in case or have white space around them; the headers are made up for the test."""

from eventledger.operators.envelope import normalize_messages
from tests.helpers import frame, message


def test_repeated_names_are_joined_and_found_without_case(spark):
    entries = [("\u3000A\x1f", "1"), ("a", "2"), ("B", None), ("b\x00c", "3"), ("A", "4"), ("Message-ID", "m"), ("\t ", "5"), ("nats-msg-id", "")]
    plain = [("\xa0X", "1"), ("Y\u2028", "2")]
    rows = [message(1, headers=entries), message(2, headers=plain), message(3, headers=[])]
    found = {r["arrival"]: r for r in normalize_messages(frame(spark, rows)).collect()}
    assert [tuple(e) for e in found[1]["header_entries"]] == [("A", "4"), ("a", "2"), ("Message-ID", "m"), ("nats-msg-id", "")]
    assert found[1]["header_index"] == {"a": "4", "message-id": "m", "nats-msg-id": ""}
    assert found[1]["message_id"] == "m"
    assert found[2]["headers"] == {"X": "1", "Y": "2"} and found[2]["header_index"] == {"x": "1", "y": "2"}
    assert found[3]["header_entries"] == [] and found[3]["message_id"] is None
