"""Property test: on small key domains with nulls, empty strings and repeated rows,
the two-pass first touch, the left join and the ranks equal a brute-force reading of
the rules (every pair of every option with every appointment)."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchline.operators.ranking import rank_touches
from touchline.plans.attribution import attribution_left_join, first_touch_attribution
from touchline.schemas import APPOINTMENTS, OPTIONS

BASE = dt.date(2025, 1, 1)
keys = st.sampled_from([None, "", "a", "b", "A"])
days = st.one_of(st.none(), st.integers(min_value=-40, max_value=400).map(lambda d: BASE + dt.timedelta(days=d)))
option_rows = st.tuples(
    st.sampled_from([None, "S1", "S2"]), days, days, keys, keys, st.sampled_from([None, "R1", "R2"])
)
appt_rows = st.tuples(st.integers(min_value=1, max_value=6), days, keys, keys)


def _months_back(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(d.day, last))


def _brute(opts, appts):
    cut = BASE
    o_rows = [o for o in opts if o[2] is not None and o[2] >= cut]
    a_rows = [a for a in appts if a[1] is not None and a[1] >= cut]
    joined = []
    for o in o_rows:
        store, order, quote, email, phone, ref = o
        matches = [
            a for a in a_rows
            if ((email is not None and email == a[3]) or (phone is not None and phone == a[2]))
            and order is not None and _months_back(order, 6) <= a[1] <= order
        ]
        joined += [(o, a) for a in matches] or [(o, None)]
    report = Counter()
    for o, a in joined:
        group = [(oo, aa) for oo, aa in joined if (oo[0], oo[5]) == (o[0], o[5])]
        dates = [aa[1] for _, aa in group if aa is not None]
        first = min(dates) if dates else None
        if (a is None and first is None) or (a is not None and a[1] == first):
            store, order, quote, email, phone, ref = o
            report[(ref, quote, order, email if email is not None else (a[3] if a else None), store,
                    a[0] if a else None, a[1] if a else None)] += 1
    return joined, report


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(st.lists(option_rows, min_size=1, max_size=10), st.lists(appt_rows, max_size=10))
def test_first_touch_equals_brute_force(spark, opts, appts):
    o_df = spark.createDataFrame([(s, od, qd, 1.0, 2.0, e, p, r) for s, od, qd, e, p, r in opts], OPTIONS)
    a_df = spark.createDataFrame(appts, APPOINTMENTS)
    joined, want = _brute(opts, appts)
    got = Counter(
        (r.option_ref, r.quote_date, r.order_date, r.email, r.store_id, r.appt_id, r.appt_date)
        for r in first_touch_attribution(o_df, a_df).collect()
    )
    assert got == want
    left = attribution_left_join(o_df, a_df)
    assert left.count() == len(joined)
    ranked = rank_touches(left, ["store_file", "option_ref"], "appt_date").where("touch_rank = 1")
    assert ranked.count() == sum(want.values())
