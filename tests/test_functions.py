"""Pure helpers: strict JSON, canonical form, context validation, header lookup, subject patterns."""

import json
import random
import re

import pytest

from eventledger.functions import jsonfn
from eventledger.functions.headers import lookup_raw
from eventledger.functions.subjects import pattern_regex


@pytest.mark.parametrize("text,ok", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} x', False), ('{"k":1,"k":2}', False),
    ("NaN", False), ('{"a":NaN}', False), ("", False), ("[1,2]", True), ('"x"', True), ('{"a":Infinity}', False),
])
def test_strict_parse(text, ok):
    good, _ = jsonfn.parse_bytes_strict(text.encode())
    assert good is ok


def test_canonical_matches_python_json():
    rng = random.Random(7)
    for _ in range(200):
        obj = {f"k{rng.randint(0, 9)}": rng.choice([1, -3, 2.5, "éé", None, True, [1, {"z": 1, "a": 2}], "a\u001bb"]) for _ in range(5)}
        expected = json.dumps(obj, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
        ok, parsed = jsonfn.parse_bytes_strict(json.dumps(obj).encode())
        assert ok and jsonfn.canonical(parsed) == expected


def test_canonical_keeps_spelling_when_asked():
    v = jsonfn.loads_strict('{"b":1.50,"a":{"c":true}}', keep_spelling=True)
    assert jsonfn.canonical(v, keep_spelling=True) == '{"a":{"c":true},"b":1.50}'
    assert jsonfn.canonical(v) == '{"a":{"c":true},"b":1.5}'


def test_canonical_example():
    _, v = jsonfn.parse_bytes_strict(b'{"b":[2,1],"a":{"c":true}}')
    assert jsonfn.canonical(v) == '{"a":{"c":true},"b":[2,1]}'


def test_lookup_raw_collapses_and_ignores_case():
    h = [
        {"key": " X-Priority ", "value": "a"},
        {"key": "x-priority", "value": "b"},
        {"key": "X-Priority", "value": "c"},
        {"key": "X-\u0001Bad", "value": "d"},
        {"key": "", "value": "e"},
        {"key": "X-Null", "value": None},
    ]
    # first surviving name matching case-blind is "X-Priority"; its last value is "c"
    assert lookup_raw(h, "x-PRIORITY") == "c"
    assert lookup_raw(h, "X-Null") is None
    assert lookup_raw(h, "X-\u0001Bad") is None


def _brute_match(pattern: str, subject: str) -> bool:
    pt, st = pattern.split("."), subject.split(".")
    for i, tok in enumerate(pt):
        if tok == ">":
            return i == len(pt) - 1 and len(st) > i
        if i >= len(st):
            return False
        if tok != "*" and tok != st[i]:
            return False
    return len(st) == len(pt)


def test_subject_patterns_against_brute_force():
    rng = random.Random(3)
    tokens = ["a", "b", "orders", "Orders", "x.y", ""]
    patterns = ["a.*", "a.>", ">", "*", "orders.*", "orders.>", "*.b", "a.*.c", "tracks.*.position", "$JS.API.>"]
    for _ in range(2000):
        subject = ".".join(rng.choice(tokens) for _ in range(rng.randint(1, 4)))
        for p in patterns:
            assert bool(re.search(pattern_regex(p).replace("\\z", "\\Z"), subject)) == _brute_match(p, subject), (p, subject)
