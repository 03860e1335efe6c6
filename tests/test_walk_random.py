"""The page walk against a plain Python walk, on many generated loads."""

from __future__ import annotations

import datetime as dt
import json
import random
from strata.operators.typing import column_facts

# Made-up bodies of every kind a fetch can return.
BAD_BODIES = ['{"message":"limit"}', '[{"a":', "[1,2]", "null", '[{"a":1,"a":2}]', "[null]", ""]


def _classify(status, body):
    if status == 0:
        return "timeout", None
    if status == 404:
        return "not_found", None
    if status != 200:
        return "http_error", None
    if body is None:
        return "unparsable", None

    def unique(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError
        return dict(pairs)

    try:
        data = json.loads(body, object_pairs_hook=unique)
    except ValueError:
        return "unparsable", None
    if not isinstance(data, list):
        return "not_array", None
    if not all(isinstance(x, dict) for x in data):
        return "not_array", len(data)
    return ("empty" if not data else "good"), len(data)


def _walk(rows):
    """Cutoff, reason, kept, rows, beyond and status of one load."""
    standing = {}
    for r in rows:
        key = (r[5], r[9], r[0])
        if r[3] not in standing or key > standing[r[3]][0]:
            standing[r[3]] = (key, r)
    limit = rows[0][4]
    k, kept, recs = 0, 0, 0
    while True:
        off = k * limit
        if off not in standing:
            cut, reason = off, "absent"
            break
        cls, n = _classify(standing[off][1][6], standing[off][1][7])
        if cls != "good":
            cut = off
            reason = {"empty": "empty", "not_found": "not_found", "timeout": "error", "http_error": "error"}.get(
                cls, "bad_body"
            )
            break
        kept, recs, k = kept + 1, recs + n, k + 1
    beyond = len({o for o in standing if o > cut})
    first = _classify(standing[0][1][6], standing[0][1][7])[0] if 0 in standing else None
    if first == "not_found":
        status = "missing"
    elif first == "empty":
        status = "empty"
    elif cut == 0:
        status = "failed"
    elif reason == "empty":
        status = "complete"
    else:
        status = "truncated"
    return cut, reason, kept, recs, beyond, status


def _generate(seed: int, loads: int):
    rng = random.Random(seed)
    rows, pid = [], 0
    t0 = dt.datetime(2025, 1, 1)
    for load in range(loads):
        limit = rng.choice([2, 3, 5])
        n_pages = rng.randint(0, 6)
        offsets = [i * limit for i in range(n_pages + 1)]
        if rng.random() < 0.2 and len(offsets) > 2:
            offsets.pop(rng.randrange(1, len(offsets)))  # a gap
        for i, off in enumerate(offsets):
            for attempt in range(1, rng.choice([2, 2, 2, 3]) if rng.random() < 0.25 else 2):
                pid += 1
                last = i == len(offsets) - 1
                roll = rng.random()
                if last and roll < 0.7:
                    status, body = 200, "[]"
                elif roll < 0.75:
                    status = 200
                    body = json.dumps([{"id": rng.randint(1, 99), "v": rng.random()} for _ in range(rng.randint(1, limit))])
                elif roll < 0.85:
                    status, body = 200, rng.choice(BAD_BODIES)
                else:
                    status, body = rng.choice([0, 404, 500]), None
                at = t0 + dt.timedelta(seconds=rng.randint(0, 10_000))
                rows.append((pid, load % 7, f"e{load}", off, limit, attempt, status, body, None, at))
    return rows


def test_inference_job_count_does_not_grow_with_width(spark):
    def jobs_for(width: int) -> int:
        df = spark.createDataFrame(
            [tuple(str(i * j) for j in range(width)) for i in range(50)], ", ".join(f"c{j} string" for j in range(width))
        )
        group = f"width-{width}"
        spark.sparkContext.setJobGroup(group, group)
        try:
            column_facts(df, "t")
        finally:
            spark.sparkContext.setJobGroup("", "")
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(3) == jobs_for(40)
