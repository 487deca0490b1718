"""Streams joined to changelog tables: order enrichment, region windows, music charts.

These jobs use `foreachBatch`: each micro-batch of facts is joined to the
changelogs as they stand when the batch runs (so updates made while the stream
runs are seen), and the job's running tables are kept as snapshots versioned by
batch id. A replayed batch rebuilds its own snapshot from the previous one, so a
restart never counts a record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.columns import window_key
from tallystream.operators import changelog, charts, enrich, views
from tallystream.sources.tables import records, stream_table
from tallystream.streaming.store import (previous_version, read_batches, read_latest, run_to_completion,
                                         stage_batch, write_batch)

COUNT_SCHEMA = "region string, window_start timestamp, window_end timestamp, views long"
STREAM_TIME_SCHEMA = "partition int, stream_time timestamp"
SONG_COUNT_SCHEMA = ("song_id long, album string, artist string, name string, genre string, "
                     "plays long, last_play timestamp")


def _run(df: DataFrame, sink, checkpoint: str, max_files: int | None = None) -> None:
    run_to_completion(lambda: df.writeStream.foreachBatch(sink)
                      .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_order_enrichment(spark: SparkSession, source: str, work: str, max_files: int | None = None) -> None:
    """Enrich the order stream with the current customer and product of each
    order, written keyed by order id."""
    orders = stream_table(spark, source, "shop_orders", max_files).dropDuplicates(["partition", "offset"])

    def sink(df: DataFrame, batch_id: int) -> None:
        s = spark
        df = stage_batch(spark, df, f"{work}/input", batch_id)
        customers = changelog.latest_by_key(records(s, source, "shop_customers"), "customer_id", "customer")
        products = changelog.latest_by_key(records(s, source, "shop_products"), "product_id", "product")
        out = enrich.enrich_orders(df, customers, products)
        write_batch(out.withColumn("key", F.col("order.order_id")), f"{work}/enriched", batch_id)

    _run(orders, sink, f"{work}/checkpoint")


def read_order_enrichment(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/enriched").select("partition", "offset", "order", "customer", "product")


def run_region_views(spark: SparkSession, source: str, work: str, size: str = "2 minutes",
                     slide: str = "1 minute", grace_minutes: int = views.GRACE_MINUTES,
                     max_files: int | None = None) -> None:
    """Windowed view counts per user region, with late views accepted until the
    window end plus the grace period passes the stream time of their log
    partition. Each batch writes the new counts of the windows it changed as a
    keyed changelog (`[region@start/end]`, count) and a full count snapshot."""
    # The watermark is declared after the de-duplication so that Spark tracks event
    # time without dropping rows itself: lateness is judged per log partition below.
    stream = (stream_table(spark, source, "page_views", max_files)
              .dropDuplicates(["partition", "offset"])
              .withWatermark("ts", f"{grace_minutes} minutes"))

    def sink(df: DataFrame, batch_id: int) -> None:
        s = spark
        df = stage_batch(spark, df, f"{work}/input", batch_id)
        prev_counts = previous_version(s, f"{work}/counts", batch_id)
        prev_time = previous_version(s, f"{work}/stream_time", batch_id)
        counts = s.read.parquet(prev_counts).drop("batch_id") if prev_counts else s.createDataFrame([], COUNT_SCHEMA)
        seen = s.read.parquet(prev_time).drop("batch_id") if prev_time else s.createDataFrame([], STREAM_TIME_SCHEMA)
        regioned = views.views_with_region(df, records(s, source, "user_profiles"))
        timed = views.with_stream_time(regioned).join(seen.withColumnRenamed("stream_time", "__seen"), "partition", "left")
        timed = timed.withColumn("stream_time", F.greatest("stream_time", "__seen")).drop("__seen").persist()
        w = F.window("ts", size, slide)
        closes = F.col("w.end") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes))
        added = (timed.filter(F.col("region").isNotNull()).select("region", "stream_time", w.alias("w"))
                 .filter(closes > F.col("stream_time"))
                 .groupBy("region", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))
                 .agg(F.count(F.lit(1)).alias("views"))).persist()
        merged = (counts.unionByName(added)
                  .groupBy("region", "window_start", "window_end").agg(F.sum("views").cast("long").alias("views")))
        merged.persist()
        touched = merged.join(added.select("region", "window_start"), ["region", "window_start"], "left_semi")
        write_batch(touched.withColumn("window_key", window_key("region", "window_start", "window_end")),
                    f"{work}/updates", batch_id)
        write_batch(merged, f"{work}/counts", batch_id)
        new_time = (timed.groupBy("partition").agg(F.max("stream_time").alias("stream_time"))
                    .unionByName(seen).groupBy("partition").agg(F.max("stream_time").alias("stream_time")))
        write_batch(new_time, f"{work}/stream_time", batch_id)
        for cached in (merged, added, timed):
            cached.unpersist()

    _run(stream, sink, f"{work}/checkpoint")


def read_region_counts(spark: SparkSession, work: str) -> DataFrame:
    counts = read_latest(spark, f"{work}/counts", COUNT_SCHEMA + ", batch_id long")
    return counts.select("region", "window_start", "window_end", "views",
                         window_key("region", "window_start", "window_end").alias("window_key"))


def read_region_updates(spark: SparkSession, work: str) -> DataFrame:
    """The emitted changelog: every (batch, window) count update in batch order."""
    return read_batches(spark, f"{work}/updates").select(
        "batch_id", F.col("window_key").alias("key"), "region", "window_start", "window_end", F.col("views").alias("value"))


def run_music_charts(spark: SparkSession, source: str, work: str, k: int = 5, max_files: int | None = None) -> None:
    """Count chartable plays per song version as plays stream in, keep the count
    table as a snapshot per batch, and rebuild the three charts from the merged
    counts (never from a micro-batch alone)."""
    plays = stream_table(spark, source, "plays", max_files).dropDuplicates(["partition", "offset"])

    def sink(df: DataFrame, batch_id: int) -> None:
        s = spark
        df = stage_batch(spark, df, f"{work}/input", batch_id)
        prev = previous_version(s, f"{work}/counts", batch_id)
        counts = s.read.parquet(prev).drop("batch_id") if prev else s.createDataFrame([], SONG_COUNT_SCHEMA)
        batch_counts = charts.song_play_counts(charts.plays_with_song(charts.chartable_plays(df), records(s, source, "songs")))
        keys = ["song_id", *charts.SONG_FIELDS]
        merged = (counts.unionByName(batch_counts).groupBy(*keys)
                  .agg(F.sum("plays").cast("long").alias("plays"), F.max("last_play").alias("last_play")))
        write_batch(merged, f"{work}/counts", batch_id)
        current = s.read.parquet(f"{work}/counts/batch={batch_id}").drop("batch_id")
        write_batch(charts.all_charts(current, k), f"{work}/charts", batch_id)
        # Genre totals are rebuilt from the merged counts, so a song whose genre
        # changed moves its later plays to the new genre and is never added twice.
        write_batch(charts.genre_play_totals(current), f"{work}/genre_totals", batch_id)

    _run(plays, sink, f"{work}/checkpoint")


def read_genre_totals(spark: SparkSession, work: str) -> DataFrame:
    return read_latest(spark, f"{work}/genre_totals", "genre string, plays long, songs long, batch_id long").drop("batch_id")


def read_music_charts(spark: SparkSession, work: str) -> DataFrame:
    return read_latest(spark, f"{work}/charts",
                       "chart string, kind string, rank int, song_id long, plays long, batch_id long").drop("batch_id")
