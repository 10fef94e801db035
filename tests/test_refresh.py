"""Incremental maintenance equals a full recomputation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import as_bag
from touchline.plans import refresh
from touchline.plans.attribution import first_touch_attribution
from touchline.sources.tables import load_appointments, load_options, read_quote_options, read_web_appointments


def test_incremental_refresh_equals_full_report(spark, sf001, scratch):
    options, appointments = read_quote_options(spark, sf001), read_web_appointments(spark, sf001)
    applied = []
    for until in (dt.datetime(2026, 3, 1), dt.datetime(2026, 6, 1), None, None):
        until = until and until.replace(tzinfo=dt.timezone.utc)
        got = refresh.incremental_attribution_refresh(spark, sf001, scratch, until)
        known = [rows if until is None else rows.where(F.col("updated_at") < F.lit(until)) for rows in (options, appointments)]
        wanted = first_touch_attribution(load_options(known[0]), load_appointments(known[1]))
        assert as_bag(got.collect()) == as_bag(wanted.collect())
        applied.append(len(refresh.attribution_table(spark, scratch).state()["batches"]))
    assert applied == [1, 2, 3, 3]  # the last run found nothing new


def test_latest_versions_keep_newest_row(spark, sf001, scratch):
    got = refresh.appointments_latest_version_at(spark, sf001)
    raw = read_web_appointments(spark, sf001)
    newest = raw.groupBy("appt_id").agg(F.max("updated_at").alias("updated_at"))
    assert got.count() == newest.count()
    assert set(got.select("appt_id", "updated_at").collect()) == set(newest.collect())
