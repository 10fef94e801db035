"""Hand-derived cases for the attribution rules (invented rows, one rule per case)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from touchline.plans.attribution import first_touch_attribution
from touchline.schemas import APPOINTMENTS, OPTIONS

D = dt.date.fromisoformat
Q, O = "2025-03-01", "2025-06-15"

# (store, reference, quote, order, e-mail, phone) -> expected appointment ids (None: one
# unmatched row; [] no row) and the e-mail shown in the report.
CASES = [
    ("S1", "A", Q, O, "a@example.com", None, [1], "a@example.com"),
    ("S2", "A", Q, "2025-10-15", "a@example.com", None, [2], "a@example.com"),
    ("S1", "B", Q, O, None, "0002", [3], "b@example.com"),
    ("S1", "C", Q, O, "c@example.com", "0003", [4], "c@example.com"),
    ("S1", "D", Q, O, "d@example.com", "0004", [5, 6], "d@example.com"),
    ("S1", "E", Q, O, "e@example.com", None, [7], "e@example.com"),
    ("S1", "F", Q, O, "f@example.com", None, [None], "f@example.com"),
    ("S1", "G", Q, "2025-08-31", "g@example.com", None, [10], "g@example.com"),
    ("S1", "H", Q, None, "a@example.com", None, [None], "a@example.com"),
    ("S1", "I", "2024-12-31", O, "a@example.com", None, [], None),
    ("S1", "J", None, O, "a@example.com", None, [], None),
    ("S1", "K", "2025-01-01", "2025-02-01", "k@example.com", None, [12], "k@example.com"),
    ("S1", "L", Q, O, None, None, [None], None),
    ("S1", "M", Q, O, "m@example.com", "0013", [None], "m@example.com"),
    ("S1", "N", Q, O, "c@example.com", None, [4], "c@example.com"),
    ("S1", "N", Q, O, "n@example.com", None, [], None),
    ("S1", "O", Q, O, "o@example.com", None, [None], "o@example.com"),
    ("S1", "O", Q, O, "o@example.com", None, [None], "o@example.com"),
    ("S1", "P", Q, O, "c@example.com", "0003", [4], "c@example.com"),
    ("S1", "P", Q, O, "c@example.com", "0003", [4], "c@example.com"),
    ("S1", "Q", Q, O, "", None, [15], ""),
    ("S1", "R", Q, O, "r@example.com", None, [16, 16], "r@example.com"),
    ("S1", None, Q, O, "a@example.com", None, [1], "a@example.com"),
    ("S1", None, Q, O, "e@example.com", None, [], None),
    ("S1", "U", Q, O, "", "0002", [3], ""),
]

APPTS = [
    (1, "2025-04-01", None, "a@example.com"),
    (2, "2025-05-01", None, "a@example.com"),
    (3, "2025-05-01", "0002", "b@example.com"),
    (4, "2025-05-01", "0003", "c@example.com"),
    (5, "2025-05-01", None, "d@example.com"),
    (6, "2025-05-01", "0004", "other@example.com"),
    (7, "2025-06-15", None, "e@example.com"),
    (8, "2025-06-16", None, "f@example.com"),
    (9, "2025-02-27", None, "g@example.com"),
    (10, "2025-02-28", None, "g@example.com"),
    (11, "2024-12-31", None, "k@example.com"),
    (12, "2025-01-01", None, "k@example.com"),
    (13, "2025-05-01", None, None),
    (14, "2025-05-01", "00 13", "M@EXAMPLE.COM"),
    (15, "2025-05-02", None, ""),
    (16, "2025-05-01", None, "r@example.com"),
    (16, "2025-05-01", None, "r@example.com"),
    (17, None, None, "f@example.com"),
]


def _d(v):
    return D(v) if v else None


def test_golden_cases(spark):
    options = spark.createDataFrame(
        [(s, _d(o), _d(q), 1.5, 100.0, e, p, r) for s, r, q, o, e, p, _, _ in CASES], OPTIONS
    )
    appointments = spark.createDataFrame([(i, _d(d), p, e) for i, d, p, e in APPTS], APPOINTMENTS)
    got = Counter(
        (r.store_id, r.option_ref, r.appt_id, r.email)
        for r in first_touch_attribution(options, appointments).collect()
    )
    want = Counter()
    for s, r, _, _, _, _, ids, email in CASES:
        for i in ids:
            want[(s, r, i, email)] += 1
    assert got == want
    assert sum(got.values()) == 23
