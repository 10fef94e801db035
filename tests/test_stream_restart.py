"""A stream stopped around the table's commit continues with one restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.casts import utc_date
from touchline.sources.group_table import GroupReplaceTable
from touchline.sources.tables import read_web_appointments
from touchline.streaming import jobs


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_daily_appointments_after_a_stop(spark, sf0001, scratch, monkeypatch, stop_after_commit):
    rows = read_web_appointments(spark, sf0001)
    rows.repartitionByRange(3, "updated_at").write.parquet(f"{scratch}/source")

    def run() -> None:
        stream = jobs.read_table_stream(spark, f"{scratch}/source", schemas.WEB_APPOINTMENTS, files_per_batch=1)
        jobs.start_daily_appointments_stream(spark, stream, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()

    apply, calls = GroupReplaceTable.apply, []

    def stopped(self, *args):
        calls.append(args[0])
        if len(calls) < 2:
            return apply(self, *args)
        if stop_after_commit:
            apply(self, *args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(GroupReplaceTable, "apply", stopped)
        run()
    run()
    want = rows.groupBy(utc_date("appt_at").alias("appt_date")).agg(F.count("*").alias("n_rows"), F.count_distinct("appt_id").alias("n_ids"))
    assert {tuple(r) for r in jobs.daily_appointments_result(spark, f"{scratch}/table").collect()} == {tuple(r) for r in want.collect()}
