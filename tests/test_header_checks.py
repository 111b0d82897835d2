"""Checks of structured headers get the values that Spark finds, not whole header lists."""

from eventledger.functions.headers import lookup_raw
from eventledger.functions.udfs import message_checks
from eventledger.operators.context import with_context, with_security_labels
from eventledger.operators.envelope import header, normalize_messages
from tests.helpers import frame, message

# made up for the test: headers with repeats, other spellings, unprintable names and blank values
HEADERS = [
    [],
    [("X-Context", '{"b":1,"a":"x"}'), ("X-Security-Labels", '{"owner":"o","labels":["l"]}')],
    [("x-context", '{"a":1}'), ("X-Context", '{"a":2}'), ("x-context", '{"a":3}')],
    [("X-\u0001Context", '{"a":1}'), (" X-CONTEXT ", '{"a":4}'), ("X-Security-Labels", "[]")],
    [("X-Context", None), ("X-CONTEXT", " "), ("x-security-labels", '{"priority":null}')],
    [("X-Context", "{"), ("X-Security-Labels", "")],
]


def test_checks_need_header_values_only(spark):
    env = normalize_messages(frame(spark, [message(i, headers=h) for i, h in enumerate(HEADERS)]))
    got = {r.arrival: r for r in with_context(env.drop("raw_headers")).select("arrival", "context", "context_reason", header("X-Context").alias("value")).collect()}
    for i, h in enumerate(HEADERS):
        assert got[i].value == lookup_raw([{"key": k, "value": v} for k, v in h], "X-Context")
    assert [got[i].context for i in range(6)] == [None, '{"a":"x","b":1}', '{"a":3}', '{"a":4}', None, None]
    assert [got[i].context_reason for i in range(6)] == [None] * 5 + ["invalid_json"]


def test_one_pass_equals_the_single_checks(spark):
    env = normalize_messages(frame(spark, [message(i, data=d, headers=h) for i, (h, d) in enumerate(zip(HEADERS, (b"{}", b"text", b"\xff", b"", None, b"[1]")))]))
    env = env.selectExpr("*", "'p' as priority", "'c' as classification", "array('d') as labels")
    both = env.withColumn("checks", message_checks(header("X-Context"), header("X-Security-Labels"), env.data))
    both = with_context(with_security_labels(both).withColumnRenamed("security_labels", "alone"))
    rows = {r.arrival: r for r in with_security_labels(both, checked=both.checks.security).collect()}
    assert all(r.alone == r.security_labels and r.context == r.checks.context.context for r in rows.values())
    assert [rows[i].security_labels.valid for i in range(6)] == [True, True, True, False, True, True]
    assert rows[1].security_labels.labels == ["l"] and rows[4].security_labels.priority is None and rows[0].security_labels.priority == "p"
    assert [rows[i].checks.payload.format for i in range(6)] == ["json", "text", "bytes", "text", "text", "json"]
