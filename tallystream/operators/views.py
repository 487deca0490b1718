"""Page views by user region: as-of region lookup, hopping windows with a grace
period, and page rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.columns import floor_seconds_between, utc_day, utc_hour, window_key
from tallystream.operators.asof import asof_join
from tallystream.operators.scan import bucketed_running

# Grace period of the region job: 24 hours less the two-minute window.
GRACE_MINUTES = 1438


def views_with_region(views: DataFrame, profiles: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each view with its user's region as of the view time (null when the user has
    no earlier profile, was deleted, or the view has no user)."""
    changes = profiles.select("user_id", "ts", "partition", "offset", F.col("profile.region").alias("region"))
    return asof_join(views.select("partition", "offset", "user_id", "page", "ts"), changes,
                     "user_id", "user_id", "region", "region", bucket_seconds)


def hopping_counts(regioned: DataFrame, size: str = "2 minutes", slide: str = "1 minute") -> DataFrame:
    """View count per region and window; views without a region are not counted."""
    w = F.window("ts", size, slide)
    return (regioned.filter(F.col("region").isNotNull())
            .groupBy("region", w.alias("w")).agg(F.count(F.lit(1)).alias("views"))
            .select("region", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views"))


def with_stream_time(views: DataFrame, offset_bucket: int = 1 << 16) -> DataFrame:
    """Adds `stream_time`: the largest view time seen in the view's log partition
    up to and including its offset. Offsets are scanned in ranges per partition,
    so one partition's log is still split over many tasks."""
    b = (F.col("offset") - F.pmod(F.col("offset"), F.lit(offset_bucket))) / F.lit(offset_bucket)
    v = views.withColumn("__ob", b.cast("long"))
    return bucketed_running(v, ["partition"], "__ob", ["offset"], "ts", "stream_time", how="max").drop("__ob")


def _view_windows(regioned: DataFrame, size: str, slide: str, grace_minutes: int) -> DataFrame:
    timed = with_stream_time(regioned).filter(F.col("region").isNotNull())
    w = F.window("ts", size, slide)
    pairs = timed.select("partition", "offset", "region", "ts", "stream_time", w.alias("w"))
    closes = F.col("w.end") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes))
    return pairs.withColumn("__open", closes > F.col("stream_time"))


def windowed_counts_with_grace(regioned: DataFrame, size: str = "2 minutes", slide: str = "1 minute",
                               grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """Counts per region and window of the views that arrived before the window
    closed (window end plus grace after the stream time), with the window key."""
    pairs = _view_windows(regioned, size, slide, grace_minutes).filter("__open")
    counts = (pairs.groupBy("region", "w").agg(F.count(F.lit(1)).alias("views"))
              .select("region", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "views"))
    return counts.withColumn("window_key", window_key("region", "window_start", "window_end"))


def late_views(regioned: DataFrame, size: str = "2 minutes", slide: str = "1 minute",
               grace_minutes: int = GRACE_MINUTES) -> DataFrame:
    """View and window pairs dropped because the window had closed."""
    pairs = _view_windows(regioned, size, slide, grace_minutes).filter(~F.col("__open"))
    return pairs.select("partition", "offset", "region", F.col("w.start").alias("window_start"), "ts",
                        floor_seconds_between("stream_time", "ts").alias("lateness"))


def hourly_views_by_page(views: DataFrame) -> DataFrame:
    """Views and distinct users per page and UTC hour."""
    return (views.groupBy("page", utc_hour("ts").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("users")))


def top_pages_by_region(regioned: DataFrame, k: int = 5) -> DataFrame:
    """The k most viewed pages per region (ties by page text). The rank filter
    lets Spark keep only k rows per region in each task before the shuffle."""
    counts = (regioned.filter(F.col("region").isNotNull())
              .groupBy("region", "page").agg(F.count(F.lit(1)).alias("views")))
    w = Window.partitionBy("region").orderBy(F.desc("views"), F.asc("page"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("region", F.col("rank").cast("int"), "page", "views"))


def region_users_daily(regioned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct users per region and UTC day."""
    return (regioned.filter(F.col("region").isNotNull() & F.col("user_id").isNotNull())
            .groupBy("region", utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users")))
