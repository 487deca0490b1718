"""What jobs report about themselves: stream metrics, window updates, rejected debits."""

import datetime as dt

from pyspark.sql import functions as F
from tallystream.session import run_folder
from tallystream.sources.tables import read_table
from tallystream.streaming import tables

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_the_last_update_of_each_window_is_its_count(spark, data_root, scratch):
    views, work = read_table(spark, f"{data_root}/odd", "page_views"), run_folder(spark, "t-updates")
    read_table(spark, f"{data_root}/odd", "user_profiles").write.parquet(f"{scratch}/user_profiles.parquet")
    for half in (0, 1):
        views.where(F.col("offset") % 2 == half).write.mode("append").parquet(f"{scratch}/page_views.parquet")
        tables.run_region_views(spark, scratch, work)
    updates = tables.read_region_updates(spark, work).orderBy("batch_id").collect()
    assert len({(r.batch_id, r.key) for r in updates}) == len(updates) and {r.batch_id for r in updates} == {0, 1}
    latest = {}
    for r in updates:
        assert r.value > latest.get(r.key, 0)  # a window is only reported when views were added
        latest[r.key] = r.value
    assert latest == {r.window_key: r.views for r in tables.read_region_counts(spark, work).collect()}
