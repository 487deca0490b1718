"""Erasing people from the logs that name them, once their profile has been deleted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deleted_keys(changelog: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose last changelog record is a delete, with its time and their number of records.
    A key that was added again afterwards is not among them."""
    last = F.max(F.struct("ts", "partition", "offset", F.col(value).isNull().alias("deleted")))
    return (changelog.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id"))
            .agg(last.alias("last"), F.count("*").alias("profile_records")).where("last.deleted")
            .select("id", F.col("last.ts").alias("deleted_at"), "profile_records"))


def without_records(changelog: DataFrame, key: str, deleted: DataFrame) -> DataFrame:
    """The changelog without any record of the deleted keys."""
    return changelog.join(deleted.select(F.col("id").alias(key)), key, "left_anti").select(*changelog.columns)


def without_names(activity: DataFrame, key: str, deleted: DataFrame) -> DataFrame:
    """The activity log with the deleted keys set to null and all else as it was."""
    gone = deleted.select(F.col("id").alias(key), F.lit(True).alias("__gone"))
    kept = F.when(F.col("__gone").isNull(), F.col(key)).alias(key)
    return activity.join(gone, key, "left").select(*[kept if c == key else F.col(c) for c in activity.columns])


def register(kind: str, deleted: DataFrame, activity: DataFrame, key: str) -> DataFrame:
    """One row per deleted key: what was removed, and how many activity records lost it."""
    named = activity.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count("*").alias("named"))
    return deleted.join(named, "id", "left").select(
        F.lit(kind).alias("kind"), "id", "deleted_at", "profile_records", F.coalesce("named", F.lit(0)).alias("activity_records"))
