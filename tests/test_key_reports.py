"""Key-management reports compared with plain-Python counts."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from eventledger.plans import gates, keys
from tests.test_brute_force import load, lookup, match, norm_headers


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def keyring(folder):
    return {k["key_id"]: k for k in pq.read_table(os.path.join(folder, "keyring.parquet")).to_pylist()}


def state(kr, kid, purpose):
    k = kr.get(kid)
    if k is None or k["purpose"] != purpose:
        return "unknown"
    return "retired" if k["retired_at"] is not None else "active"


def test_spool_key_inventory(spark, folder):
    kr = keyring(folder)
    want = collections.Counter()
    for r in pq.read_table(os.path.join(folder, "spool_records.parquet")).to_pylist():
        if not r["encrypted"]:
            continue
        try:
            kid = json.loads(r["encrypted_record"]).get("key_id")
        except (TypeError, ValueError, AttributeError):
            kid = None
        want[(kid, state(kr, kid, "encryption"))] += 1
    got = {(r["key_id"], r["key_state"]): r["records"] for r in keys.spool_key_inventory(spark, folder).collect()}
    assert got == dict(want)


def test_signature_key_usage(spark, folder):
    kr = keyring(folder)
    verdict = {r["arrival"]: r["accepted"] for r in gates.signature_verification(spark, folder).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for row in load(folder):
        if not match("payments.>", row["subject"]):
            continue
        kid = lookup(norm_headers(row["headers"]), "X-Signature-Key-Id")
        w = want[(kid, state(kr, kid, "signing"))]
        w[0] += 1
        w[1] += verdict[row["arrival"]]
    got = {(r["key_id"], r["key_state"]): [r["messages"], r["accepted"]] for r in keys.signature_key_usage(spark, folder).collect()}
    assert got == dict(want)
