"""Page-view jobs: region lookup as of the view, windowed counts, page rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import changelog, views
from tallystream.sources.tables import distinct_records, read_table, records


def _regioned(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a view get the same region and copies of a profile record change
    # nothing, so the lookup runs on the logs as read and copies are removed once,
    # from its output.
    return distinct_records(views.views_with_region(read_table(spark, folder, "page_views"),
                                                    read_table(spark, folder, "user_profiles")))


def views_with_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each view with its user's region as of the view time."""
    return _regioned(spark, folder).select("partition", "offset", "user_id", "page", "ts", "region")


def views_by_region(spark: SparkSession, folder: str, size: str = "2 minutes", slide: str = "1 minute") -> DataFrame:
    """Hopping-window view counts per region, every view counted."""
    return views.hopping_counts(_regioned(spark, folder), size, slide)


def region_views(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed region counts of views that arrived within the grace period."""
    return views.windowed_counts_with_grace(_regioned(spark, folder))


def late_view_report(spark: SparkSession, folder: str) -> DataFrame:
    """View and window pairs dropped by the grace rule."""
    return views.late_views(_regioned(spark, folder))


def current_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current region."""
    cur = changelog.latest_by_key(records(spark, folder, "user_profiles"), "user_id", "profile")
    return cur.select("user_id", F.col("profile.region").alias("region"), "updated_at")


def region_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a user's region."""
    ch = changelog.value_changes(records(spark, folder, "user_profiles"), "user_id", "region", "profile")
    return ch.select("user_id", "partition", "offset", F.col("__from").alias("from_region"),
                     F.col("__to").alias("to_region"), F.col("ts").alias("moved_at"))


def hourly_views_by_page(spark: SparkSession, folder: str) -> DataFrame:
    """Views and users per page and hour."""
    return views.hourly_views_by_page(records(spark, folder, "page_views"))


def top_pages_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """The five most viewed pages per region."""
    return views.top_pages_by_region(_regioned(spark, folder))


def approx_region_users_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users per region and day."""
    return views.region_users_daily(_regioned(spark, folder))
