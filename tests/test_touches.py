"""Reports over all touches: small made-up cases read pair by pair, and shared contacts."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plan_rows import fixed_plans, most_joined_rows, operators
from touchline.plans.attribution import rank_touches_at
from touchline.plans.audit import report_changes, report_reconciliation
from touchline.plans.touches import shared_revenue_credit, web_touch_conversion
from touchline.schemas import APPOINTMENTS, OPTIONS, REPORT

DAY = dt.date(2025, 3, 1)
keys = st.sampled_from([None, "", "a", "b"])
days = st.sampled_from([None, *(DAY + dt.timedelta(days=n) for n in (0, 1, 2))])
options = st.lists(st.tuples(days, keys, keys, st.sampled_from([None, 10.0, -3.0])), max_size=8)
appointments = st.lists(st.tuples(st.sampled_from([None, 1, 2]), days, keys, keys), max_size=10)


def frames(spark, opts, appts):
    rows = [("S", ordered, DAY, None, revenue, email, phone, "R") for ordered, email, phone, revenue in opts]
    return spark.createDataFrame(rows, OPTIONS), spark.createDataFrame(appts, APPOINTMENTS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(options, appointments)
def test_credit_equals_a_reading_pair_by_pair(spark, opts, appts):
    count, credit, total = Counter(), defaultdict(float), 0.0
    for ordered, email, phone, revenue in opts:
        met = {
            (i, day) for i, day, p, e in appts
            if ordered and day and day <= ordered and ((email is not None and e == email) or (phone is not None and p == phone))
        }
        total += (revenue or 0.0) if met else 0.0
        for appointment in met:
            count[appointment] += 1
            credit[appointment] += (revenue or 0.0) / len(met)
    found = shared_revenue_credit(*frames(spark, opts, appts)).collect()
    assert {(r["appt_id"], r["appt_date"]): r["n_options"] for r in found} == count
    assert len(found) == len(count)
    assert all(abs(r["credited_revenue"] - credit[r["appt_id"], r["appt_date"]]) < 1e-9 for r in found)
    assert abs(sum(r["credited_revenue"] for r in found) - total) < 1e-9


def test_a_shared_phone_makes_no_pairs(spark):
    # Invented contacts: everybody left the same placeholder phone.
    many = 3000
    opts = [(DAY, f"o{n}", "0000000000", 1.0) for n in range(many)]
    appts = [(n, DAY, "0000000000", f"a{n}") for n in range(many)]
    tables = frames(spark, opts, appts)
    with fixed_plans(spark):
        credit = shared_revenue_credit(*tables)
        assert most_joined_rows(credit) <= 3 * many
        assert {(r["n_options"], round(r["credited_revenue"], 6)) for r in credit.collect()} == {(many, 1.0)}
        assert most_joined_rows(web_touch_conversion(*tables)) <= 3 * many


def test_repeating_appointments_changes_no_conversion(spark):
    opts, appts = frames(spark, [(DAY, "a", None, 5.0), (None, "b", "x", 7.0), (None, "c", None, 1.0)], [(1, DAY, None, "a"), (2, DAY, "x", "b")])
    once = sorted(map(tuple, web_touch_conversion(opts, appts).collect()))
    assert once == [(DAY, False, 1, 0, 0.0, 0.0), (DAY, True, 2, 1, 0.5, 5.0)]
    assert sorted(map(tuple, web_touch_conversion(opts, appts.unionByName(appts)).collect())) == once


def test_ranked_pairs_are_built_once(spark, sf0001):
    with fixed_plans(spark):
        found = operators(rank_touches_at(spark, sf0001))
    # Pairs: one join. Options without a pair: one per key. Ranks: counting, and adding them.
    assert found["Join"] == 5
    assert found["Scan"] == 7


def test_changes_count_repeats_and_nulls(spark):
    def report(*rows):
        return spark.createDataFrame([(ref, DAY, None, 1.0, None, None, store, appt, day) for store, ref, appt, day in rows], REPORT)

    later = DAY + dt.timedelta(days=1)
    old = report(("A", "same", 1, DAY), ("A", "twice", 1, DAY), (None, None, None, None), ("B", "sooner", 2, later), ("C", "gone", None, None))
    new = report(("A", "same", 1, DAY), ("A", "twice", 1, DAY), ("A", "twice", 1, DAY), (None, None, 3, DAY), ("B", "sooner", 1, DAY), ("D", "new", None, None))
    assert {tuple(r) for r in report_changes(old, new).collect()} == {
        ("A", "twice", "changed", 1, 2, DAY, DAY),
        (None, None, "changed", 1, 1, None, DAY),
        ("B", "sooner", "changed", 1, 1, later, DAY),
        ("C", "gone", "removed", 1, 0, None, None),
        ("D", "new", "added", 0, 1, None, None),
    }
    assert report_changes(new, new).count() == 0


def test_reconciliation_follows_repeated_rows(spark):
    # One row is matched by two tied appointments, its copy as well; the third row drops out.
    opts, appts = frames(spark, [(DAY, "a", None, 10.0), (DAY, "a", None, 10.0), (DAY, "z", None, None)], [(1, DAY, None, "a"), (2, DAY, None, "a")])
    assert [tuple(r) for r in report_reconciliation(opts, appts).collect()] == [("S", 3, 1, 2, 4, 20.0, 0.0, 20.0, 40.0)]
