"""Erasing inactive people from the source tables."""

import pytest

from clicktrail import jobs
from clicktrail.plans import people
from clicktrail.sources.tables import Sources


def test_tables_lose_exactly_the_reported_rows(spark, odd, tmp_path):
    report = jobs.purge_inactive_people(spark, odd, str(tmp_path))
    assert not report.isEmpty()
    kept = Sources(spark, jobs.purged_source_dir(spark, str(tmp_path)))
    for name, (_, count) in people.USER_TABLES.items():
        before, after = Sources(spark, odd).table(name), kept.table(name)
        assert before.count() - after.count() == sum(r[count] for r in report.collect())
        assert before.where("user_id is null").count() == after.where("user_id is null").count()
    assert jobs.purge_inactive_people(spark, kept.source_dir).isEmpty()


def test_a_stopped_purge_is_repeated_into_the_same_folder(spark, odd, tmp_path, monkeypatch):
    whole = jobs.purge_inactive_people(spark, odd, str(tmp_path / "whole"))
    with monkeypatch.context() as patched:
        patched.setattr(people, "user_columns", lambda table: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.purge_inactive_people(spark, odd, str(tmp_path / "again"))
    again = jobs.purge_inactive_people(spark, odd, str(tmp_path / "again"))
    assert whole.exceptAll(again).isEmpty() and again.exceptAll(whole).isEmpty()
    old, new = (Sources(spark, jobs.purged_source_dir(spark, str(tmp_path / d))) for d in ("whole", "again"))
    for name in (*people.USER_TABLES, "user_migrations", "user_migration_log"):
        assert old.table(name).exceptAll(new.table(name)).isEmpty() and old.table(name).count() == new.table(name).count()
