"""The command-line runner passes the source folder and stored tables to a job."""

import pytest
from pyspark.sql import functions as F

from clicktrail import jobs
from clicktrail.__main__ import available_jobs, call, deliver, main
from clicktrail.config import SETTINGS_PREFIX
from clicktrail.plans import facts
from clicktrail.sources.tables import Sources


def test_call_reads_stored_tables_in_parameter_order(spark, sf001, tmp_path):
    src = Sources(spark, sf001)
    cutoff = F.lit("2026-04-20 00:00:00").cast("timestamp_ntz")
    prior = facts.events_fact(src.all_events.where(F.col("time") <= cutoff), facts.DEFAULT_CONFIG)
    path = str(tmp_path / "stored_events")
    prior.write.parquet(path)
    got = call(available_jobs()["active_users_since_mark"], spark, sf001, [path])
    want = jobs.active_users_since_mark(spark, sf001, spark.read.parquet(path))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_call_without_a_needed_table_stops(spark, sf001):
    with pytest.raises(SystemExit):
        call(available_jobs()["events_fact_refresh"], spark, sf001, [])


def test_every_table_of_a_job_is_written(spark, odd, tmp_path):
    deliver(jobs.source_not_null_failures(spark, odd), str(tmp_path), 20)
    checks = {f"{r.table_name}.{r.column_name}": r.null_rows for r in jobs.source_not_null_checks(spark, odd).collect()}
    assert len(checks) == 5
    assert {name: spark.read.parquet(str(tmp_path / name)).count() for name in checks} == checks


def test_configuration_from_the_command_line(spark, odd, tmp_path):
    try:
        main(["funnel_report", odd, "--output", str(tmp_path / "report"), "--set", "funnel_steps=add_to_cart,order_submitted"])
        steps = spark.read.parquet(str(tmp_path / "report")).orderBy("step").collect()
        assert [r.step_name for r in steps] == ["add_to_cart", "order_submitted"]
    finally:
        spark.conf.unset(f"{SETTINGS_PREFIX}funnel_steps")
