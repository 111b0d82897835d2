"""Handling rules, defaults and allow-lists as options."""

import json

from eventledger.operators.context import SECURITY_LABELS_HEADER, with_context, with_security_labels
from eventledger.operators.envelope import normalize_messages
from eventledger.operators.handling import HandlingPolicy, Labels, judge_handling
from eventledger.operators.metadata import with_message_metadata
from eventledger.plans import settings
from tests.helpers import frame, message


def judged(spark, policy):
    own = json.dumps({"profile": "security-labels", "classification": "secret", "retention_category": "long", "releasability": "x;y"})
    raw = frame(spark, [message(1), message(2, subject="a.b", headers=[]), message(3, headers=[(SECURITY_LABELS_HEADER, own)])])
    rows = with_security_labels(with_context(with_message_metadata(normalize_messages(raw), settings.METADATA_POLICY)))
    return judge_handling(rows, policy).orderBy("arrival").collect()


def test_first_rule_counts_and_own_labels_win(spark):
    rules = (("a.b", Labels(("t",), ("c",), "short")), ("a.>", None))
    rows = judged(spark, HandlingPolicy(context_rules=(("a.>", "{}"),), default_context=None, label_rules=rules))
    assert [r.handling_context for r in rows] == [None, "{}", None]
    assert rows[0].handling is None  # no default
    assert (rows[1].handling.releasability, rows[1].handling.handling_caveats, rows[1].handling.retention_category) == (["t"], ["c"], "short")
    assert (rows[2].handling.classification, rows[2].handling.releasability) == ("secret", ["x", "y"])
    assert [r.handling_reason for r in rows] == [None] * 3  # no list, no limit


def test_each_allow_list(spark):
    def reasons(**allowed):
        return [r.handling_reason for r in judged(spark, HandlingPolicy(default_labels=Labels(("x",), ("c",), "short"), **allowed))]

    assert reasons(allowed_classifications=("public", "internal", "restricted"))[2] == "classification_not_allowed"
    assert reasons(allowed_releasability=("x",)) == [None, None, "releasability_not_allowed"]
    assert reasons(allowed_caveats=("d",)) == ["caveat_not_allowed", "caveat_not_allowed", None]
    assert reasons(allowed_retention=("short",)) == [None, None, "retention_not_allowed"]
