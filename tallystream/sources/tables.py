"""Schemas of the keyed logs and changelogs, and readers that always pass them.

A log row is identified by its source position (partition, offset), or
(topic, partition, offset) for raw topic records. A consumer that re-read after a
restart can leave exact copies of a record; `distinct_records` removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_ENVELOPE = [
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "transfers": T.StructType([
        T.StructField("tx_id", T.StringType()),
        T.StructField("from_account", T.StringType()),
        T.StructField("to_account", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("instant", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("retried_times", T.IntegerType()),
        *_ENVELOPE,
    ]),
    "accounts": T.StructType([
        T.StructField("account", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("opening_amount", T.DoubleType()),
        T.StructField("kind", T.StringType()),
    ]),
    "raw_records": T.StructType([
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]),
    "shop_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer", T.StructType([
            T.StructField("customer_id", T.StringType()), T.StructField("name", T.StringType())])),
        *_ENVELOPE,
    ]),
    "shop_products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product", T.StructType([
            T.StructField("product_id", T.StringType()), T.StructField("name", T.StringType())])),
        *_ENVELOPE,
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        *_ENVELOPE,
    ]),
    "user_profiles": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("profile", T.StructType([
            T.StructField("user_id", T.StringType()), T.StructField("region", T.StringType())])),
        *_ENVELOPE,
    ]),
    "page_views": T.StructType([
        T.StructField("user_id", T.StringType()),
        T.StructField("page", T.StringType()),
        *_ENVELOPE,
    ]),
    "songs": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("song", T.StructType([
            T.StructField("id", T.LongType()), T.StructField("album", T.StringType()),
            T.StructField("artist", T.StringType()), T.StructField("name", T.StringType()),
            T.StructField("genre", T.StringType())])),
        *_ENVELOPE,
    ]),
    "reader_commits": T.StructType([
        T.StructField("reader", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        *_ENVELOPE,
    ]),
    "plays": T.StructType([
        T.StructField("song_id", T.LongType()),
        T.StructField("duration", T.LongType()),
        *_ENVELOPE,
    ]),
}

# Columns that identify one record of each log.
RECORD_KEYS: dict[str, tuple[str, ...]] = {
    "raw_records": ("topic", "partition", "offset"),
    **{name: ("partition", "offset") for name in SCHEMAS if name not in ("accounts", "raw_records")},
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its explicit schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table as a stream of appended files. The table is either a folder
    `<name>.parquet/` that writers append files to, or a single file of that name
    in `folder`."""
    from tallystream.session import is_dir
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    path = table_path(folder, name)
    if is_dir(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def distinct_records(df: DataFrame, keys: tuple[str, ...] | list[str] = ("partition", "offset")) -> DataFrame:
    """One row per record: redelivered copies are equal in every column, so keeping
    any one of them per source position is exact."""
    return df.dropDuplicates(list(keys))


def records(spark: SparkSession, folder: str, name: str, where=None) -> DataFrame:
    """A log table with redelivered copies removed. A `where` condition is applied
    before the copies are removed: copies are equal in every column, so this is
    exact, and it lets the condition reach the parquet scan."""
    df = read_table(spark, folder, name)
    if where is not None:
        df = df.filter(where)
    return distinct_records(df, RECORD_KEYS[name])
