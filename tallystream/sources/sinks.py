"""Writing keyed records as a log: key and value bytes in a chosen format, with
the partition of each record chosen by key or given explicitly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.columns import col, double_bytes, long_bytes

# Text layout of a timestamp in plain-text messages.
TEXT_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"


def encode_value(value: str | Column | list, value_format: str) -> Column:
    """Value bytes: `json` (an object of the given columns, nulls written as null),
    `text` (UTF-8), `double` or `long` (8 big-endian bytes), or `bytes` as is."""
    if value_format == "json":
        cols = value if isinstance(value, list) else [value]
        return F.to_json(F.struct(*[col(c) for c in cols]), {"ignoreNullFields": "false"}).cast("binary")
    v = col(value)
    if value_format == "text":
        return v.cast("string").cast("binary")
    if value_format == "double":
        return double_bytes(v)
    if value_format == "long":
        return F.when(v.isNotNull(), long_bytes(v))
    if value_format == "bytes":
        return v.cast("binary")
    raise ValueError(f"unknown value format {value_format}")


def keyed_records(df: DataFrame, key: str | Column | None, value, value_format: str = "json",
                  partitions: int | None = None, explicit_partition: str | None = None) -> DataFrame:
    """Records in the log envelope: key bytes (UTF-8 text, or null for unkeyed
    records), value bytes, and, when `partitions` is given, the partition: the
    explicit one where present, otherwise a hash of the key bytes."""
    k = F.lit(None).cast("binary") if key is None else col(key).cast("string").cast("binary")
    out = df.select(k.alias("key"), encode_value(value, value_format).alias("value"),
                    *([col(explicit_partition).alias("__p")] if explicit_partition else []))
    if partitions:
        by_key = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
        chosen = F.coalesce(F.col("__p").cast("int"), by_key) if explicit_partition else by_key
        out = out.withColumn("partition", chosen)
    return out.drop("__p") if explicit_partition else out


def write_log(records: DataFrame, path: str, mode: str = "append") -> None:
    """Append records to a log folder, one sub-folder per partition when the
    records carry one. A message broker takes the same columns plus `topic`
    through Spark's broker connector."""
    w = records.write.mode(mode)
    if "partition" in records.columns:
        w = w.partitionBy("partition")
    w.parquet(path)
