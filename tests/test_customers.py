"""Customers and their reports equal a plain reading of the same rows."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from touchline.plans.customers import assign_customers, customer_master, store_switching
from touchline.schemas import QUOTE_OPTIONS, WEB_APPOINTMENTS
from touchline.sources.tables import read_quote_options, read_web_appointments

UTC = dt.timezone.utc


def clean_email(value):
    return ("email", value.strip().lower()) if value and value.strip() else None


def clean_phone(value):
    digits = re.sub("[^0-9]", "", value or "")
    if value and value.startswith("+33"):
        digits = "0" + digits[2:]
    return ("phone", digits) if digits else None


def day(stamp):
    return stamp and (stamp.replace(tzinfo=UTC) if stamp.tzinfo is None else stamp.astimezone(UTC)).date()


def money(rows):
    return pytest.approx(sum(float(np.float32(r.order_revenue or 0.0)) for r in rows), rel=1e-9, abs=1e-6)


def plain_customers(options, appointments):
    """Option rows and appointment rows by customer."""
    rows = [(clean_email(r.e_mail), clean_phone(r.telephone1), r, None) for r in options]
    rows += [(clean_email(r.email), clean_phone(r.phone), None, r) for r in appointments]
    partners = defaultdict(set)
    for email, phone, *_ in rows:
        if email and phone:
            partners[email].add(phone)
            partners[phone].add(email)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    own = [[k for k in row[:2] if k and len(partners[k]) <= 5] for row in rows]
    for keys in own:
        first, last = sorted((find(keys[0]), find(keys[-1]))) if keys else (None, None)
        if keys:
            parent[last] = first
    found = defaultdict(lambda: (set(), []))
    for keys, (_, _, option, appointment) in zip(own, rows):
        if keys and option:
            found[find(keys[0])][0].add(option)
        elif keys:
            found[find(keys[0])][1].append(appointment)
    return found


def plain_master(found):
    for (kind, contact), (options, appointments) in found.items():
        quotes = [day(r.first_quote_at) for r in options if r.first_quote_at and day(r.first_quote_at).year >= 2000]
        met = [day(r.appt_at) for r in appointments if r.appt_at]
        first = min(quotes + met, default=None)
        ordered = [r for r in options if r.first_order_at]
        yield (
            kind, contact, first, first and ("web" if first in met else "store"),
            len({r.appt_id for r in appointments} - {None}), len({(r.store_file, r.option_ref) for r in options}),
            len({(r.store_file, r.option_ref) for r in ordered}), money(ordered),
        )


def plain_switching(found):
    customers, orders = defaultdict(int), defaultdict(list)
    for options, _ in found.values():
        rows = [(r.store_file.strip().upper(), r) for r in options if r.store_file is not None and r.first_quote_at and day(r.first_quote_at) >= dt.date(2025, 1, 1)]
        for store in {s for s, _ in rows}:
            start = min(day(r.first_quote_at) for s, r in rows if s == store)
            later = [(s, r) for s, r in rows if r.first_order_at and day(r.first_order_at) >= start]
            for other in {s for s, _ in later} or {None}:
                customers[store, other] += 1
                orders[store, other] += [r for s, r in later if s == other]
    return {stores: (*stores, n, money(orders[stores])) for stores, n in customers.items()}


def made_up(spark):
    """Invented rows with few contacts, so that they are shared, repeated and chained."""
    draw = random.Random(5)
    # Made-up contacts, some typed in another way.
    emails = [None, "", " ", *(f"c{n}@x.fr" for n in range(25)), " C3@X.FR", "C4@x.fr "]
    phones = [None, "", *(f"06000000{n:02d}" for n in range(30)), "+33600000003", "06 00 00 00 04"]
    stamps = [None, dt.datetime(1900, 1, 1, tzinfo=UTC), *(dt.datetime(2024, 12, 20, 23, tzinfo=UTC) + dt.timedelta(days=n) for n in range(30))]
    written = dt.datetime(2026, 1, 1, tzinfo=UTC)
    options = [
        (draw.choice(["A", "a ", "B", None]), draw.choice(stamps), draw.choice(stamps), None, draw.choice([None, 5.0, -1.5]), draw.choice(emails), draw.choice(phones), draw.choice(["r", "s", None]), written)
        for _ in range(45)
    ]
    appointments = [(draw.choice([None, 1, 2, 3]), draw.choice(stamps), draw.choice(phones), draw.choice(emails), written) for _ in range(25)]
    return spark.createDataFrame(options + options[:9], QUOTE_OPTIONS), spark.createDataFrame(appointments + appointments[:5], WEB_APPOINTMENTS)


@pytest.mark.parametrize("source", ["made up", "tables", "empty"])
def test_customers_equal_a_plain_reading(spark, sf0001, scratch, source):
    if source == "tables":
        options, appointments = read_quote_options(spark, sf0001), read_web_appointments(spark, sf0001)
    else:
        options, appointments = made_up(spark)
    if source == "empty":
        options, appointments = options.limit(0), appointments.limit(0)
    found = plain_customers(options.collect(), appointments.collect())
    with_customer = assign_customers(options, appointments, scratch)
    master = {(r.kind, r.contact): tuple(r) for r in customer_master(*with_customer).collect()}
    assert master == {row[:2]: row for row in plain_master(found)}
    switching = {tuple(r)[:2]: tuple(r) for r in store_switching(with_customer[0]).collect()}
    assert switching == plain_switching(found)
    kept = spark.read.schema(options.schema).parquet(f"{scratch}/options").count()
    assert kept == options.count()
