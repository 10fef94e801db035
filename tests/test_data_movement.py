"""How rows move: nothing meets in one task for want of a key, and work done once is not
repeated. Results are compared elsewhere; the rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plan_rows import fixed_plans, most_joined_rows, operators
from touchline import schemas
from touchline.operators.components import _choices, _contracted, connected_components
from touchline.plans import customers, jobs, models, refresh, reports
from touchline.plans.attribution import first_touch_attribution, normalized_key_attribution
from touchline.sources import snapshots
from touchline.sources.csv import csv_writer, scan_csv, sink_csv

DAY = dt.date(2025, 9, 1)
OLD, NEW = dt.datetime(2024, 3, 1, 12), dt.datetime(2025, 9, 1, 12)


@pytest.fixture()
def large_table_joins(spark):
    """Joins move both sides by key, as they do when neither is small enough to be sent whole."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with fixed_plans(spark):
        yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _options(spark, rows):
    """rows: (store, order date, quote date, e-mail, phone, reference)."""
    return spark.createDataFrame([(s, o, q, 1.0, 2.0, e, p, r) for s, o, q, e, p, r in rows], schemas.OPTIONS)


def _unmatched(spark, n):
    return _options(spark, [("F1", DAY, DAY, f"o{i}@made.example", None, f"R{i}") for i in range(n)])


def _appointments(spark, rows):
    return spark.createDataFrame(rows, schemas.APPOINTMENTS)


def test_unmatched_options_are_spread_over_tasks(spark):
    appts = _appointments(spark, [(1, DAY, None, "a@made.example")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with fixed_plans(spark):
            report = first_touch_attribution(_unmatched(spark, 800), appts)
            sizes = [r["count"] for r in report.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(sizes) == 800
    assert max(sizes) < 400


def test_option_meets_a_shared_contact_once_however_many_days_it_has(spark):
    options = _options(spark, [("F1", DAY, DAY, "shop@made.example", None, f"R{i}") for i in range(50)])
    appts = _appointments(spark, [(i, DAY - dt.timedelta(days=i), None, "shop@made.example") for i in range(100)])
    with fixed_plans(spark):
        report = first_touch_attribution(options, appts)
        assert most_joined_rows(report) == 50
        assert {tuple(r) for r in report.select("appt_id", "appt_date").collect()} == {(99, DAY - dt.timedelta(days=99))}


def test_options_that_never_match_are_followed_once_for_all_lookbacks(spark):
    appts = _appointments(spark, [(1, DAY, None, "o1@made.example")])
    counts = reports.lookback_sensitivity(_unmatched(spark, 300), appts)
    assert {tuple(r) for r in counts.collect()} == {(m, 300, 1) for m in range(1, 13)}
    assert most_joined_rows(counts) < 600


def test_contraction_leaves_no_edge_between_joined_pairs(spark):
    pairs = spark.range(100).select((F.col("id") * 2 + 1).alias("hi"), (F.col("id") * 2).alias("lo"))
    assert _contracted(pairs, _choices(pairs, 1)).count() == 0


def test_long_chain_is_one_component_in_few_rounds(spark):
    vertices = spark.range(300).select("id")
    edges = spark.range(299).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(vertices, edges, max_rounds=16)
    assert [tuple(r) for r in found.groupBy("component").count().collect()] == [(0, 300)]


def test_model_scores_written_features(spark):
    rows = [(f"F{i % 3}", DAY if i % 2 else None, DAY, f"o{i}@made.example", None, f"R{i}") for i in range(60)]
    appts = _appointments(spark, [(1, DAY, None, "o1@made.example")])
    with fixed_plans(spark):
        assert operators(models.order_conversion_model(_options(spark, rows), appts))["Join"] == 0


def test_only_appointments_within_a_lookback_touch_a_group(spark):
    options = _options(spark, [
        ("F1", DAY, DAY, "near@made.example", None, "near"),
        ("F1", DAY, DAY, "late@made.example", None, "late"),
        ("F1", DAY, dt.date(2024, 5, 1), "near@made.example", None, "old"),
    ])
    appts = _appointments(spark, [(1, DAY, None, "near@made.example"), (2, dt.date(2025, 9, 2), None, "late@made.example")])
    new = {"options": options.limit(0), "appointments": appts}
    touched = refresh._touched_groups("2025-01-01", 6)({"options": options, "appointments": appts}, new)
    assert {tuple(r) for r in touched.collect()} == {("F1", "near")}


def test_rows_beyond_known_ones_count_repeats(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "n int, t string")
    known = spark.createDataFrame([(1, "a"), (3, "c")], "n int, t string")
    assert sorted(tuple(r) for r in refresh._rows_beyond(rows, known, f"{scratch}/some").collect()) == [(1, "a"), (2, None)]
    assert refresh._rows_beyond(rows, rows, f"{scratch}/none").count() == 0


def test_customer_rows_move_once_to_their_option(spark, sf0001, scratch):
    options, appointments = customers.assign_customers(
        *(spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("quote_options", "web_appointments")), scratch
    )
    with fixed_plans(spark):
        assert operators(customers.customer_master(options, appointments))["Exchange"] == 3


def test_csv_files_end_after_a_number_of_records(spark, scratch):
    rows = spark.range(25).coalesce(1)
    for single_file, sizes in ((False, [5, 10, 10]), (True, [25])):
        csv_writer(rows, single_file, file_records=10).save(f"{scratch}/{single_file}")
        back = scan_csv(spark, f"{scratch}/{single_file}", rows.schema)
        assert sorted(r["count"] for r in back.groupBy(F.input_file_name().alias("file")).count().collect()) == sizes


def test_export_copies_only_rows_since_the_cutoff(spark, scratch, monkeypatch):
    options = spark.createDataFrame([("F1", at, at, 1.0, 2.0, "a@made.example", None, "R", at) for at in (OLD, NEW)], schemas.QUOTE_OPTIONS)
    appts = spark.createDataFrame([(i, at, None, "a@made.example", at) for i, at in enumerate((OLD, OLD, NEW))], schemas.WEB_APPOINTMENTS)
    copied, write = {}, snapshots.write_snapshot

    def counted(frame, root, name):
        snapshot, copied[name] = write(frame, root, name)
        return snapshot, copied[name]

    monkeypatch.setattr(snapshots, "write_snapshot", counted)
    assert jobs.run_export(options, appts, f"{scratch}/export")[:2] == (1, 1)
    assert copied == {"options": 1, "appointments": 1, "report": 1}


def test_csv_of_unmatched_options_has_no_dominant_file(spark, scratch):
    appts = _appointments(spark, [(1, DAY, None, "a@made.example")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with fixed_plans(spark):
            back = jobs.report_csv_round_trip(first_touch_attribution(_unmatched(spark, 800), appts), scratch)
            sizes = [r["count"] for r in back.groupBy(F.input_file_name().alias("file")).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(sizes) == 800
    assert max(sizes) < 400


def _raw_unmatched(spark, n):
    """Options as the warehouse holds them, and an appointment that none of them matches."""
    options = [("F1", NEW, NEW, 1.0, 2.0, f"o{i}@made.example", None, f"R{i}", NEW) for i in range(n)]
    appts = [(1, NEW, None, "a@made.example", NEW)]
    return spark.createDataFrame(options, schemas.QUOTE_OPTIONS), spark.createDataFrame(appts, schemas.WEB_APPOINTMENTS)


def _records_per_file(export):
    return [r["count"] for r in export.groupBy(F.input_file_name().alias("file")).count().collect()]


def test_export_of_unmatched_options_has_no_dominant_file(spark, scratch, large_table_joins):
    assert jobs.run_export(*_raw_unmatched(spark, 800), f"{scratch}/export").n_rows == 800
    assert max(_records_per_file(jobs.read_export(spark, f"{scratch}/export"))) < 400


def test_restarted_export_has_no_dominant_file(spark, scratch, large_table_joins):
    out, (options, appts) = f"{scratch}/export", _raw_unmatched(spark, 800)
    jobs.run_export(options.limit(10), appts, out)
    sink_csv(spark.createDataFrame([], schemas.REPORT), jobs.staging_path(spark, out))  # left by a stopped run
    jobs.run_export(options, appts, out)
    sizes = _records_per_file(jobs.read_export(spark, out))
    assert sum(sizes) == 800
    assert max(sizes) < 400


def test_unmatched_options_are_spread_over_tasks_with_clean_keys(spark, large_table_joins):
    appts = _appointments(spark, [(1, DAY, None, "a@made.example")])
    report = normalized_key_attribution(_unmatched(spark, 800), appts)
    sizes = [r["count"] for r in report.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 800
    assert max(sizes) < 400
