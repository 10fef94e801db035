"""Snapshots, the CSV export job, its read-back and restart behaviour."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from compare import as_bag, assert_same_bag, duckdb_views
from touchline import schemas
from touchline.plans import jobs
from touchline.plans.attribution import report_at
from touchline.sources import snapshots
from touchline.sources.csv import scan_csv, sink_csv
from touchline.sources.tables import read_quote_options, read_web_appointments


def test_staged_snapshots_count_and_replace(spark, sf0001, scratch):
    first = {r.name: r.n_rows for r in jobs.staged_snapshot_refresh(spark, sf0001, scratch).collect()}
    assert first == {
        "options": read_quote_options(spark, sf0001).count(),
        "appointments": read_web_appointments(spark, sf0001).count(),
    }
    again = {r.name: r.n_rows for r in jobs.staged_snapshot_refresh(spark, sf0001, scratch).collect()}
    assert again == first
    assert snapshots.read_snapshot(spark, scratch, "options").count() == first["options"]
    assert snapshots.read_snapshot(spark, scratch, "options").schema == schemas.OPTIONS


def test_staged_snapshots_match_expected_sql(spark, sf0001, scratch):
    result = jobs.staged_snapshot_refresh(spark, sf0001, scratch)
    assert assert_same_bag(result, duckdb_views(sf0001), jobs.STAGED_SNAPSHOT_REFRESH_SQL) == 2


def test_export_job_reports_rows_and_size(spark, sf0001, scratch):
    out = f"{scratch}/export"
    row = jobs.attribution_export_job(spark, sf0001, out).first()
    expected = report_at(spark, sf0001)
    assert row.n_rows == expected.count()
    assert row.size_kib > 0 and row.seconds >= 0
    assert as_bag(jobs.read_export(spark, out).collect()) == as_bag(expected.collect())
    # A second run replaces the export for readers instead of appending to it.
    jobs.attribution_export_job(spark, sf0001, out)
    assert spark.read.csv(out, header=True, multiLine=True, escape='"').count() == row.n_rows


def test_export_size_is_exact_bytes(spark, scratch):
    folder = f"{scratch}/sized"
    df = spark.createDataFrame([(i, f"r{i}") for i in range(100)], "a int, b string")
    sink_csv(df, folder, single_file=True)
    local = folder.removeprefix("file:")
    total = sum(os.path.getsize(os.path.join(local, f)) for f in os.listdir(local) if f.endswith(".csv"))
    assert jobs.export_size_kib(spark, folder) == round(total / 1024, 1)


def test_failed_source_raises_and_keeps_old_export(spark, sf0001, scratch):
    out = f"{scratch}/export"
    jobs.attribution_export_job(spark, sf0001, out)
    before = jobs.read_export(spark, out).count()
    with pytest.raises(Exception):
        jobs.attribution_export_job(spark, f"{scratch}/missing-source", out)
    assert jobs.read_export(spark, out).count() == before


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up values: quotes, commas, padding, empty strings, nulls and line breaks.
    rows = [
        ('a"b,c', None, None, 12345678.0, None, "  padded  ", "", 1, None),
        ("line1\nline2", None, None, -0.5, 1.25, "", None, None, None),
        (None, None, None, None, None, None, "S1", None, None),
    ]
    df = spark.createDataFrame(rows, schemas.REPORT)
    back = jobs.report_csv_round_trip(df, f"{scratch}/rt")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, df.collect()))


def test_empty_report_writes_header_only(spark, scratch):
    df = spark.createDataFrame([], schemas.REPORT)
    folder = f"{scratch}/empty"
    sink_csv(df, folder, single_file=True)
    assert scan_csv(spark, folder, schemas.REPORT).count() == 0


@pytest.mark.parametrize("step", ["load_appointments", "first_touch_attribution", "csv_writer", "export_size_kib", "_publish"])
def test_stopped_run_leaves_the_export_and_no_copies(spark, sf0001, scratch, monkeypatch, step):
    out = f"{scratch}/export"
    jobs.attribution_export_job(spark, sf0001, out)
    clean = as_bag(jobs.read_export(spark, out).collect())

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(jobs, step, stop)
        jobs.attribution_export_job(spark, sf0001, out)
    assert as_bag(jobs.read_export(spark, out).collect()) == clean
    assert os.listdir(scratch.removeprefix("file:")) == ["export"]
    jobs.attribution_export_job(spark, sf0001, out)
    assert as_bag(jobs.read_export(spark, out).collect()) == clean
