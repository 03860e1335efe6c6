"""Made-up page requests for tests: every case a fetch can produce."""

from __future__ import annotations

import datetime as dt
import json

PAGE_SCHEMA = (
    "page_id bigint, run_id bigint, endpoint string, page_offset bigint, page_limit int, attempt int, "
    "http_status int, body string, error string, requested_at timestamp"
)

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def recs(*ids):
    return json.dumps([{"id": i, "v": f"r{i}"} for i in ids])


class Pages:
    """Builds page rows with increasing ids and request times."""

    def __init__(self):
        self.rows = []

    def add(self, run, endpoint, offset, body, status=200, attempt=1, limit=2, error=None, minute=None):
        pid = len(self.rows) + 1
        at = T0 + dt.timedelta(minutes=minute if minute is not None else pid)
        self.rows.append((pid, run, endpoint, offset, limit, attempt, status, body, error, at))
        return self


def case_pages() -> Pages:
    """One load per case of the walk, all in run 1, page size 2."""
    p = Pages()
    p.add(1, "normal", 0, recs(1, 2)).add(1, "normal", 2, recs(3)).add(1, "normal", 4, "[]")
    p.add(1, "exact", 0, recs(1, 2)).add(1, "exact", 2, recs(3, 4)).add(1, "exact", 4, "[]")
    p.add(1, "empty", 0, "[]")
    p.add(1, "missing", 0, None, status=404, error="Not Found")
    p.add(1, "later_failure", 0, recs(1, 2)).add(1, "later_failure", 2, None, status=500, error="boom")
    p.add(1, "later_failure", 4, recs(5, 6))
    p.add(1, "short_inner", 0, recs(1)).add(1, "short_inner", 2, recs(2, 3)).add(1, "short_inner", 4, "[]")
    p.add(1, "bad_body", 0, '{"message":"x"}')
    p.add(1, "cut_body", 0, '[{"a":')
    p.add(1, "gap", 0, recs(1, 2)).add(1, "gap", 4, recs(5, 6)).add(1, "gap", 6, "[]")
    # a timeout recovered by a second attempt, and a good page repeated
    p.add(1, "retried", 0, None, status=0, error="Read timed out")
    p.add(1, "retried", 0, recs(1, 2), attempt=2).add(1, "retried", 2, "[]")
    p.add(1, "repeated", 0, recs(1, 2)).add(1, "repeated", 0, recs(1, 2), attempt=2).add(1, "repeated", 2, "[]")
    # pages requested out of order in time
    p.add(1, "shuffled", 2, "[]", minute=1).add(1, "shuffled", 0, recs(1, 2), minute=90)
    return p


EXPECTED_CUTOFF = {
    # endpoint: (cutoff_offset, end_reason, pages_kept, pages_beyond)
    "normal": (4, "empty", 2, 0),
    "exact": (4, "empty", 2, 0),
    "empty": (0, "empty", 0, 0),
    "missing": (0, "not_found", 0, 0),
    "later_failure": (2, "error", 1, 1),
    "short_inner": (4, "empty", 2, 0),
    "bad_body": (0, "bad_body", 0, 0),
    "cut_body": (0, "bad_body", 0, 0),
    "gap": (2, "absent", 1, 2),
    "retried": (2, "empty", 1, 0),
    "repeated": (2, "empty", 1, 0),
    "shuffled": (2, "empty", 1, 0),
}

EXPECTED_STATUS = {
    # endpoint: (status, pages_kept, rows)
    "normal": ("complete", 2, 3),
    "exact": ("complete", 2, 4),
    "empty": ("empty", 0, 0),
    "missing": ("missing", 0, 0),
    "later_failure": ("truncated", 1, 2),
    "short_inner": ("complete", 2, 3),
    "bad_body": ("failed", 0, 0),
    "cut_body": ("failed", 0, 0),
    "gap": ("truncated", 1, 2),
    "retried": ("complete", 1, 2),
    "repeated": ("complete", 1, 2),
    "shuffled": ("complete", 1, 2),
}
