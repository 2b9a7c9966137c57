"""Order states over time, against a plain replay."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from marketlake.plans.history import state_versions
from marketlake.specs import ORDERS

STATES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.schema) + ", valid_from timestamp_ntz, file_id bigint, position bigint"


def replay(rows):
    """The versions of one order's states, which come in the order of delivery."""
    kept = []
    for i, row in enumerate(rows):
        state, at = row[:8], row[8]
        if i + 1 < len(rows) and at is not None and rows[i + 1][8] == at:
            continue
        if not kept or kept[-1][0] != state:
            kept.append((state, at))
    ends = [at for _, at in kept[1:]] + [None]
    return [(*state, n, at, end, n == len(kept)) for n, ((state, at), end) in enumerate(zip(kept, ends), start=1)]


def test_versions_equal_a_replay(spark):
    rng, start, rows, expected = random.Random(11), datetime(2024, 1, 1), [], []
    for order in range(200):
        own = []
        for i in range(rng.randint(1, 9)):
            at = None if i == 0 and rng.random() < 0.7 else start + timedelta(days=rng.randint(0, 4))
            state = (f"o{order}", "c", rng.choice(["created", "shipped", None]), rng.choice([None, start]), None, None, None, None)
            own.append((*state, at, rng.randint(1, 3) if at else 0, i))
        own.sort(key=lambda r: (r[8] is not None, r[8] or start, r[9], r[10]))
        rows += own
        expected += replay(own)
    rng.shuffle(rows)
    found = [tuple(r) for r in state_versions(spark.createDataFrame(rows, STATES)).collect()]
    key = lambda r: (r[0], r[8])
    assert sorted(found, key=key) == sorted(expected, key=key)
