"""Changelog tables: a log of (key, value) records where a later record for a key
overwrites earlier ones and a null value deletes the key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.functions.columns import log_position, utc_hour
from tallystream.streaming.store import committed_batches, previous_version, read_batches, write_batch


def latest_by_key(changelog: DataFrame, key: str, value: str) -> DataFrame:
    """Current table: the last record per key in log order (ts, partition, offset);
    keys whose last record is a delete are absent. `max_by` is a partial
    aggregate, so a key with many updates is combined before the shuffle."""
    last = (changelog.groupBy(key)
            .agg(F.max_by(F.struct(F.col(value).alias("v"), F.col("ts").alias("t")), log_position()).alias("__l")))
    return (last.filter(F.col("__l.v").isNotNull())
            .select(key, F.col("__l.v").alias(value), F.col("__l.t").alias("updated_at")))


def with_neighbours(changelog: DataFrame, key: str, value: Column, step: Column) -> DataFrame:
    """Each record with the sum of `step` over its key's records up to it (`__place`), the
    `value` of the key's record before it (`__before.v`, `__before` null for the first) and the
    time of the next (`__next`).

    An hour of a key is scanned at a time and takes from a small table of hours what lies
    before and after it, so one key's records are dealt out over many tasks."""
    rows = changelog.withColumn("__hour", utc_hour("ts")).withColumn("__v", F.struct(value.alias("v"))).withColumn("__step", step)
    hour = Window.partitionBy(key, "__hour").orderBy("ts", "partition", "offset")
    hours = rows.groupBy(F.col(key).alias("__key"), F.col("__hour").alias("__from")).agg(
        F.sum("__step").alias("__steps"), F.min("ts").alias("__start"), F.max_by("__v", log_position()).alias("__last"))
    order = Window.partitionBy("__key").orderBy("__from")
    around = hours.select("__key", "__from", F.sum("__steps").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"),
                          F.lag("__last").over(order).alias("__carried"), F.lead("__start").over(order).alias("__later"))
    scanned = (rows.withColumn("__inner", F.sum("__step").over(hour.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("__lag", F.lag("__v").over(hour)).withColumn("__lead", F.lead("ts").over(hour)))
    joined = scanned.join(around, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__hour") == F.col("__from")))
    return joined.select(*changelog.columns, (F.col("__inner") + F.coalesce("__earlier", F.lit(0))).alias("__place"),
                         F.coalesce("__lag", "__carried").alias("__before"), F.coalesce("__lead", "__later").alias("__next"))


def version_history(changelog: DataFrame, key: str, value: str, first: Column | None = None) -> DataFrame:
    """One row per changelog record with its version number per key and its
    validity interval [valid_from, valid_to); a delete is a version too. `first` is the
    number of a key's first record, where that isn't 1, and null for the others."""
    step = F.lit(1) if first is None else F.coalesce(first, F.lit(1))
    return (with_neighbours(changelog, key, F.lit(None), step)
            .withColumn("version", F.col("__place").cast("int")).withColumnRenamed("__next", "valid_to")
            .withColumn("deleted", F.col(value).isNull()).withColumnRenamed("ts", "valid_from").drop("__place", "__before"))


def merge_history(spark: SparkSession, table: str, new_records: DataFrame, key: str, value: str, batch: int) -> None:
    """Add newer changelog records to the version history kept in `table`: new versions are
    numbered after the key's last one, whose validity ends where the first of them begins.

    Versions that have ended never change, so a batch writes only the new ones, those it ends
    and each key's open version. Records must come later than those in the table. Adding the
    latest batch again replaces it."""
    log = new_records.select(key, value, "partition", "offset", "ts", F.lit(None).cast("int").alias("__first"))
    before = previous_version(spark, table, batch)
    if before:
        still_open = spark.read.parquet(before).where("valid_to is null")
        log = log.unionByName(still_open.select(key, value, "partition", "offset", F.col("valid_from").alias("ts"),
                                                F.col("version").alias("__first")))
    write_batch(version_history(log, key, value, F.col("__first")).drop("__first"), table, batch)


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """All versions in a kept history: those that ended in any batch and the last batch's open ones."""
    latest = committed_batches(spark, table)[-1]
    return read_batches(spark, table).where((F.col("batch_id") == latest) | F.col("valid_to").isNotNull()).drop("batch_id")


def value_changes(changelog: DataFrame, key: str, field: str, value: str) -> DataFrame:
    """Records whose `field` (null for a delete) differs from the key's previous
    record; a key's first record counts only if its field is not null."""
    to = F.col(value).getField(field)
    return (with_neighbours(changelog, key, to, F.lit(1)).withColumn("__to", to).withColumn("__from", F.col("__before.v"))
            .filter(~F.col("__to").eqNullSafe(F.col("__from"))).drop("__place", "__before", "__next"))
