"""How many users live in each region and how much they view, kept up to date from two logs.

A user who moves takes all views along. So a micro-batch takes what its users counted for
before out of their old regions and adds what they count for now to the new ones; all other
users stay untouched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.sources.tables import stream_table
from tallystream.streaming.positions import new_records, remember
from tallystream.streaming.store import add_changes, read_note, run_to_completion, summed, write_note

USERS = "user_id string, profile struct<ts:timestamp,partition:int,offset:long,region:string>, views long"
REGIONS = "region string, users long, active_users long, views long"
LOG = ["log", "partition"]


def run_region_audience(spark: SparkSession, source: str, work: str, max_files: int = 64) -> None:
    """Take in all profile changes and page views that have arrived, and stop."""
    profiles = stream_table(spark, source, "user_profiles", max_files).select(
        F.lit("profiles").alias("log"), "partition", "offset", "user_id",
        F.struct("ts", "partition", "offset", F.col("profile.region").alias("region")).alias("profile"))
    views = stream_table(spark, source, "page_views", max_files).select(
        F.lit("views").alias("log"), "partition", "offset", "user_id", F.lit(None).cast(profiles.schema["profile"].dataType).alias("profile"))

    def sink(df: DataFrame, batch: int) -> None:
        spark = df.sparkSession
        parts = read_note(spark, f"{work}/notes", batch - 1, {"users": [], "regions": []})
        users = (new_records(df, f"{work}/positions", batch, LOG).where("user_id is not null").groupBy("user_id")
                 .agg(F.max("profile").alias("profile"), F.count_if(F.col("log") == "views").alias("views")))
        users.write.mode("overwrite").parquet(f"{work}/touched/batch={batch}")
        touched = spark.read.schema(USERS).parquet(f"{work}/touched/batch={batch}")

        before = summed(spark, parts["users"], USERS).join(touched.select("user_id"), "user_id", "left_semi")
        after = before.union(touched).groupBy("user_id").agg(F.max("profile").alias("profile"), F.sum("views").alias("views"))
        changes = _counted(before, -1).union(_counted(after, 1)).groupBy("region").agg(
            *[F.sum(c).alias(c) for c in ("users", "active_users", "views")]).where("users <> 0 or active_users <> 0 or views <> 0")
        regions = add_changes(changes, f"{work}/regions", f"batch={batch}", parts["regions"], REGIONS)
        kept = add_changes(touched, f"{work}/users", f"batch={batch}", parts["users"], USERS)
        remember(df, f"{work}/positions", batch, LOG)
        write_note(spark, f"{work}/notes", batch, {"users": kept, "regions": regions})

    run_to_completion(lambda: profiles.union(views).writeStream.foreachBatch(sink)
                      .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def _counted(users: DataFrame, sign: int) -> DataFrame:
    """What users count for in their regions, or with the other sign what is taken back."""
    return users.where("profile.region is not null").select(
        "profile.region", F.lit(sign).alias("users"), (sign * (F.col("views") > 0).cast("int")).alias("active_users"),
        (sign * F.col("views")).alias("views"))


def read_region_audience(spark: SparkSession, work: str) -> DataFrame:
    """The regions that have users."""
    return summed(spark, read_note(spark, f"{work}/notes", default={"regions": []})["regions"], REGIONS).where("users > 0")
