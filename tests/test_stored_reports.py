"""What jobs set aside or store beside their result."""

import datetime as dt

from clicktrail import jobs
from clicktrail.sources.tables import CHANNEL_MAPPING_SCHEMA, SESSIONS_SCHEMA


def test_lookup_rows_without_channel_or_priority_are_set_aside(spark, tmp_path):
    rows = [
        ("google", None, None, None, "Search", 1),
        ("google", None, None, None, None, 2),
        (None, "cpc", None, None, "Paid", None),
        (None, None, None, None, None, None),
        (None, None, None, None, "", 0),
    ]
    spark.createDataFrame(rows, CHANNEL_MAPPING_SCHEMA).write.parquet(str(tmp_path / "utm_channel_mapping.parquet"))
    usable = jobs.read_channel_mapping(spark, str(tmp_path)).collect()
    rejected = jobs.rejected_channel_mapping(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in usable} == {rows[0], rows[4]}
    assert {tuple(r) for r in rejected} == set(rows[1:4])


def test_an_upsert_reports_repeated_update_keys(spark, tmp_path):
    def sessions(*rows):
        blank = [None] * (len(SESSIONS_SCHEMA) - 3)
        return spark.createDataFrame([(key, user, dt.datetime(2026, 4, 1), *blank) for key, user in rows], SESSIONS_SCHEMA)

    target, updates = sessions((1, 1), (2, 1)), sessions((2, 5), (2, 6), (3, 1), (None, 1), (None, 2))
    merged = jobs.upsert_sessions_by_key(spark, target, updates, str(tmp_path))
    assert {(r.session_id, r.user_id) for r in merged.collect()} == {(1, 1), (2, 5), (2, 6), (3, 1), (None, 1), (None, 2)}
    repeated = spark.read.parquet(str(tmp_path / "repeated_update_keys")).collect()
    assert [(r.session_id, r.row_count) for r in repeated] == [(2, 2)]
