"""Repeated refreshes of one export: what is left, what is logged, and how a kill heals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from touchline.plans import jobs
from touchline.plans.scheduled_export import ScheduledExport, read_run_log
from touchline.sources import files
from touchline.sources.tables import read_quote_options, read_web_appointments


def names(folder: str) -> list[str]:
    return sorted(n for n in os.listdir(folder.removeprefix("file:")) if not n.startswith("."))


def test_only_the_current_export_and_the_log_are_left(spark, sf0001, scratch):
    options, appointments = read_quote_options(spark, sf0001), read_web_appointments(spark, sf0001)
    export = ScheduledExport(spark, f"{scratch}/export", f"{scratch}/log")
    held = []
    for rows in (options.where("store_file < 'F1020'"), options):
        done = export.refresh(rows, appointments)
        plain = spark.read.csv(f"{scratch}/export", header=True, multiLine=True, escape='"')
        assert (plain.count(), plain.where("appt_date IS NOT NULL").count()) == (done.n_rows, done.n_matched)
        held.append(done)
    assert names(scratch) == ["export", "log"]

    with pytest.raises(Exception):
        export.refresh(options.withColumn("first_quote_at", F.raise_error(F.lit("source broke")).cast("timestamp")), appointments)
    assert names(scratch) == ["export", "log"]
    assert jobs.export_row_count(spark, f"{scratch}/export") == held[-1].n_rows
    log = read_run_log(spark, f"{scratch}/log").orderBy("started_at").collect()
    assert [(r["outcome"], r["n_rows"], r["n_matched"]) for r in log] == [*(("published", d.n_rows, d.n_matched) for d in held), ("failed", None, None)]
    assert log[0]["location"].endswith("/export") and log[-1]["error"]


def test_an_export_of_another_process_is_moved_aside_and_named_in_the_log(spark, sf0001, scratch):
    sources = read_quote_options(spark, sf0001), read_web_appointments(spark, sf0001)
    ScheduledExport(spark, f"{scratch}/export", f"{scratch}/log").refresh(*sources)
    done = ScheduledExport(spark, f"{scratch}/export", f"{scratch}/log").refresh(*sources)
    assert files.exists(spark, done.replaced)
    assert [r["replaced"] for r in read_run_log(spark, f"{scratch}/log").orderBy("started_at").collect()] == [None, done.replaced]


def test_a_kill_while_folders_change_places_is_healed(spark, sf0001, scratch, monkeypatch):
    out = f"{scratch}/export"
    jobs.attribution_export_job(spark, sf0001, out)
    clean = as_bag(jobs.read_export(spark, out).collect())
    parent, name = jobs._parts_of(spark, out)
    files.rename(spark, out, f"{parent}/_{name}-replaced-{1:020d}-a")  # what a killed process leaves
    assert jobs.restore_export(spark, out)
    assert as_bag(jobs.read_export(spark, out).collect()) == clean
    assert not jobs.restore_export(spark, out)


def test_relative_locations_stay_in_the_working_folder(spark, scratch):
    path = jobs.staging_path(spark, "exports")
    assert path.startswith(f"{files.resolved(spark, '.').rstrip('/')}/_exports-new-")
