"""Streaming jobs: equal to their batch counterparts, independent of how the log
is split into micro-batches, and safe to restart."""

import pytest
from pyspark.sql import functions as F

from tallystream.operators.ledger import lookup_balances
from tallystream.plans import music, shop, views
from tallystream.session import run_folder
from tallystream.sources.tables import SCHEMAS, read_table
from tallystream.streaming import logs as slogs
from tallystream.streaming import tables as stables

from helpers import assert_rows_match, rows_of_spark


def append_half(spark, src_folder, dest, name, half):
    """Append one half of a table (by offset parity, so both halves span the whole
    time range) to a streaming source folder `dest/<name>.parquet/`."""
    df = read_table(spark, src_folder, name)
    df.filter(F.pmod("offset", F.lit(2)) == half).write.mode("append").parquet(f"{dest}/{name}.parquet")


@pytest.fixture()
def odd(data_root):
    return f"{data_root}/odd"


def test_region_stream_equals_batch(spark, odd, scratch):
    src, work = f"{scratch}/src", run_folder(spark, "t-region")
    append_half(spark, odd, src, "page_views", 0)
    read_table(spark, odd, "user_profiles").write.parquet(f"{src}/user_profiles.parquet")
    stables.run_region_views(spark, src, work)
    got_first = stables.read_region_counts(spark, work).count()
    assert got_first > 0
    work2 = run_folder(spark, "t-region-all")
    src2 = f"{scratch}/src2"
    append_half(spark, odd, src2, "page_views", 0)
    append_half(spark, odd, src2, "page_views", 1)
    read_table(spark, odd, "user_profiles").write.parquet(f"{src2}/user_profiles.parquet")
    stables.run_region_views(spark, src2, work2)
    got = rows_of_spark(stables.read_region_counts(spark, work2))
    want = rows_of_spark(views.region_views(spark, odd))
    assert_rows_match(got, want)


def test_chart_stream_merges_counts_across_batches(spark, odd, scratch):
    src, work = f"{scratch}/src", run_folder(spark, "t-charts")
    read_table(spark, odd, "songs").write.parquet(f"{src}/songs.parquet")
    append_half(spark, odd, src, "plays", 0)
    stables.run_music_charts(spark, src, work)
    append_half(spark, odd, src, "plays", 1)
    stables.run_music_charts(spark, src, work)
    got = rows_of_spark(stables.read_music_charts(spark, work))
    want = rows_of_spark(music.music_charts(spark, odd))
    assert_rows_match(got, want)
    assert_rows_match(rows_of_spark(stables.read_genre_totals(spark, work)), rows_of_spark(music.genre_play_totals(spark, odd)))


def test_enrichment_stream_equals_batch(spark, odd, scratch):
    src, work = f"{scratch}/src", run_folder(spark, "t-enrich")
    for t in ("shop_customers", "shop_products"):
        read_table(spark, odd, t).write.parquet(f"{src}/{t}.parquet")
    append_half(spark, odd, src, "shop_orders", 0)
    stables.run_order_enrichment(spark, src, work)
    append_half(spark, odd, src, "shop_orders", 1)
    append_half(spark, odd, src, "shop_orders", 1)
    stables.run_order_enrichment(spark, src, work)
    got = rows_of_spark(stables.read_order_enrichment(spark, work))
    want = rows_of_spark(shop.enriched_orders(spark, odd))
    assert_rows_match(got, want)


def test_each_reset_counts_from_zero(spark, scratch):
    import datetime as dt
    source, work = f"{scratch}/src", run_folder(spark, "t-resets")
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)

    def append(*offsets):
        (spark.createDataFrame([("t", 0, n, t0 + dt.timedelta(days=n), b"", b"") for n in offsets],
                               SCHEMAS["raw_records"])
         .write.mode("append").parquet(f"{source}/raw_records.parquet"))

    def counts():
        slogs.run_topic_monitor(spark, source, work)
        return [(r["records"], r["total"]) for r in slogs.read_topic_monitor(spark, work).collect()]

    append(0, 1, 2)
    slogs.save_resets(spark, source, work, t0 + dt.timedelta(days=1))
    assert counts() == [(2, 3)]
    slogs.reset_counters(spark, work)
    append(2, 3)
    assert counts() == [(1, 4)]
    slogs.reset_counters(spark, work)
    assert counts() == [(0, 4)]
    append(4)
    assert counts() == [(1, 5)]
