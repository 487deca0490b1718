"""Removing deleted users and customers from the logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import erasure
from tallystream.session import run_folder
from tallystream.sources.tables import records, table_path

# What a person is called, the changelog with its key and value, and the log that names them.
PEOPLE = [("user", "user_profiles", "user_id", "profile", "page_views"),
          ("customer", "shop_customers", "customer_id", "customer", "shop_orders")]


def privacy_erasure_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Write the four logs without deleted users and customers, and a register of what was
    erased; returns the register.

    The register is written last, after the cleaned logs have been read back: if one still
    holds a deleted id, or has lost a view or an order, the job fails and there is no register."""
    work = work or run_folder(spark, "erasure")
    registers = []
    for kind, profiles, key, value, activity in PEOPLE:
        changes, log = records(spark, folder, profiles), records(spark, folder, activity)
        erasure.deleted_keys(changes, key, value).write.mode("overwrite").parquet(f"{work}/deleted/{kind}")
        deleted = spark.read.parquet(f"{work}/deleted/{kind}")
        cleaned = {name: table_path(f"{work}/logs", name) for name in (profiles, activity)}
        erasure.without_records(changes, key, deleted).write.mode("overwrite").parquet(cleaned[profiles])
        erasure.without_names(log, key, deleted).write.mode("overwrite").parquet(cleaned[activity])
        for name, path in cleaned.items():
            left = spark.read.parquet(path).join(deleted.select(F.col("id").alias(key)), key, "left_semi")
            if not left.isEmpty():
                raise RuntimeError(f"{name} still names a deleted {kind}")
        if spark.read.parquet(cleaned[activity]).count() != log.count():
            raise RuntimeError(f"{activity} has lost records")
        registers.append(erasure.register(kind, deleted, log, key))
    reduce(DataFrame.unionByName, registers).write.mode("overwrite").parquet(f"{work}/register")
    return spark.read.parquet(f"{work}/register")
