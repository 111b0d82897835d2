"""Payload archive, review packages and spool quotas against plain recomputations."""

import gzip
import hashlib
import json
import os
import random

from eventledger.operators.spool_quota import judge_batches, offers_by_record, stored_records
from eventledger.plans.stored import custody_verification
from eventledger.sources.tables import read_table

OFFER = "offer_id long, spool_name string, batch_id long, idempotency_key_sha256 string, record_bytes long"
SPOOL = "spool_name string, max_records long, max_bytes long, duplicate_policy string"


def plain_quota(offers, spools):
    """Batches taken one after another, and the offer that each held record came from."""
    quotas, batches, decisions, held = {s[0]: s[1:] for s in spools}, {}, [], {}
    for o in sorted(offers):
        batches.setdefault((o[1], o[2]), []).append(o)
    for (name, batch), rows in sorted(batches.items()):
        mine = held.setdefault(name, {})
        new = [o for o in rows if o[3] not in mine]
        known = name in quotas
        most, most_bytes, policy = quotas.get(name, (0, 0, ""))
        status, added = "stored", {}
        if not known or (policy == "fail" and (len(new) < len(rows) or len({o[3] for o in rows}) < len(rows))):
            status = "rejected"
        elif new and (len(mine) + len(new) > most or sum(o[4] for o in mine.values()) + sum(o[4] for o in new) > most_bytes):
            status = "refused"
        else:
            for o in new:
                added.setdefault(o[3], o)
            mine.update(added)
        decisions.append((name, batch, status, len(rows), len(added), len(mine), sum(o[4] for o in mine.values())))
    return decisions, sorted((name, key, o[2], o[0], o[4]) for name, mine in held.items() for key, o in mine.items())


def made_offers(seed):
    """Batches that are offered again, overlap or repeat a key (made up for the test)."""
    rng, offers = random.Random(seed), []
    for name in ("a", "b", "c", "unknown"):
        earlier = []
        for batch in range(60):
            keys = list(rng.choice(earlier)) if earlier and rng.random() < 0.4 else [f"k{rng.randrange(400)}" for _ in range(rng.randrange(1, 9))]
            keys += [rng.choice(keys)] if rng.random() < 0.15 else []
            earlier.append(keys)
            offers += [(len(offers) + i, name, batch, k, rng.randrange(10, 90)) for i, k in enumerate(keys)]
    return offers


def test_quota_decisions_equal_a_plain_run(spark):
    spools = [("a", 90, 10**6, "skip_existing"), ("b", 10**6, 4000, "skip_existing"), ("c", 120, 9000, "fail")]
    for seed in (1, 2):
        offers = made_offers(seed)
        decisions, held = plain_quota(offers, spools)
        assert {d[2] for d in decisions} == {"stored", "refused", "rejected"}
        records = offers_by_record(spark.createDataFrame(offers, OFFER)).checkpoint()
        got = judge_batches(records, spark.createDataFrame(spools, SPOOL)).checkpoint()
        assert sorted(tuple(r) for r in got.collect()) == decisions
        assert sorted(tuple(r) for r in stored_records(records, got).collect()) == held


def files_below(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, names in os.walk(folder) for f in names if not f.endswith(".crc"))
