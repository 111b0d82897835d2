"""Jobs for and after an outage against plain recomputations."""

import hashlib
import os
import random

import pytest
from eventledger.operators.followers import sum_followers
from eventledger.operators.envelope import normalize_messages
from eventledger.sources.tables import read_table


def plain_followers(parents):
    """For each node, the other nodes from which following parents reaches it."""
    found = {n: set() for n in parents}
    for node in parents:
        at, seen = parents[node], set()
        while at is not None and at not in seen:
            seen.add(at)
            if at != node:
                found[at].add(node)
            at = parents[at]
    return found


def test_follower_sums_on_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    parents = {f"r{i}": rng.choice([None, *[f"r{rng.randrange(120)}" for _ in range(9)]]) for i in range(120)}
    parents |= {f"c{i}": f"c{i - 1}" if i else None for i in range(40)} | {f"s{i}": "s0" for i in range(60)}  # s0 causes itself
    parents |= {"a": "b", "b": "c", "c": "a", "d": "a", "e": "d"}
    weights = {n: rng.randrange(5) for n in parents}
    edges = spark.createDataFrame([(n, p, 1, weights[n]) for n, p in parents.items()], "node string, parent string, ones long, w long")
    got = {r.node: (r.ones, r.w) for r in sum_followers(edges, ["ones", "w"]).collect()}
    assert got == {n: (len(f), sum(weights[x] for x in f)) for n, f in plain_followers(parents).items()}
    assert sum_followers(edges.where("false"), ["w"]).count() == 0
