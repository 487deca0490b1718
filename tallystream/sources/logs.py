"""Log positions: reading from saved offsets, bounded reads, gap checks, counters
since a reset, and key-based placement into output partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]


def read_from_offsets(log: DataFrame, starts: DataFrame | None, default: int = 0) -> DataFrame:
    """Records at or after their partition's saved start offset; partitions with no
    saved offset are read from `default`. `starts` has one row per (topic, partition),
    so it is as small as the topic's partition count."""
    if starts is None:
        return log.filter(F.col("offset") >= default)
    s = starts.select(F.col("topic").alias("__t"), F.col("partition").alias("__p"), F.col("offset").alias("__s"))
    j = log.join(F.broadcast(s), (log["topic"] == s["__t"]) & (log["partition"] == s["__p"]), "left")
    return j.filter(F.col("offset") >= F.coalesce("__s", F.lit(default))).select(*log.columns)


def next_offsets(read: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """The offsets to resume from after a read: one past the last record read per
    (topic, partition); partitions with nothing read keep their saved start."""
    nxt = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
    if starts is None:
        return nxt
    kept = starts.join(nxt.select("topic", "partition"), ["topic", "partition"], "left_anti")
    return nxt.unionByName(kept.select("topic", "partition", "offset"))


def head_log(log: DataFrame, n: int = 3) -> DataFrame:
    """The first n records in log order (timestamp, partition, offset), numbered. The log may
    hold copies, which share a place; every task keeps the rows of its first n places only."""
    place = F.dense_rank().over(Window.orderBy("timestamp", "partition", "offset")).cast("int")
    columns = ["partition", "offset", "timestamp", "key", "value"]
    return log.select(place.alias("position"), *columns).filter(F.col("position") <= n).dropDuplicates(["position"])


def offset_gaps(raw: DataFrame) -> DataFrame:
    """Per (topic, partition): distinct offsets, first and last offset, offsets
    missing in between and redelivered rows. Raw rows (copies included) go in;
    the per-offset pre-aggregation keeps the final shuffle small."""
    per_offset = raw.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("__rows"))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.sum(F.col("__rows") - 1).cast("long").alias("redelivered"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
            .select("topic", "partition", "records", "first_offset", "last_offset", "missing", "redelivered"))


def reset_offsets_at(log: DataFrame, instant) -> DataFrame:
    """A counter reset saved as offsets: per (topic, partition), the first offset
    whose timestamp is at or after `instant`."""
    return (log.filter(F.col("timestamp") >= F.lit(instant))
            .groupBy("topic", "partition").agg(F.min("offset").alias("offset")))


def counts_since_reset(log: DataFrame, resets: DataFrame, by: tuple[str, ...] = ("topic",)) -> DataFrame:
    """Per topic (or per `by`): records at or after their partition's reset offset, and
    all records. Partitions without a reset count nothing since it; every topic gets
    a row."""
    r = resets.select(F.col("topic").alias("__t"), F.col("partition").alias("__p"), F.col("offset").alias("__r"))
    j = log.join(F.broadcast(r), (log["topic"] == r["__t"]) & (log["partition"] == r["__p"]), "left")
    since = F.col("__r").isNotNull() & (F.col("offset") >= F.col("__r"))
    return j.groupBy(*by).agg(F.count(F.when(since, 1)).alias("records"), F.count(F.lit(1)).alias("total"),
                              (F.max("offset") + 1).alias("next_offset"))


def assign_partitions(log: DataFrame, n: int) -> DataFrame:
    """Output partition per record from a hash of its key bytes: equal keys land
    together, independent of row order or input partitioning. Records without a key
    are spread by their position in the log."""
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    return log.withColumn("out_partition", F.pmod(spread, F.lit(n)).cast("int"))


def write_partitioned(df: DataFrame, path: str, column: str = "out_partition") -> None:
    """Write records into one folder per output partition, one shuffle. Ranges of
    positions are dealt to tasks by size, so a large output partition is written by
    several. The path must not exist yet."""
    (df.repartitionByRange(column, "partition", "offset")
     .write.mode("errorifexists").partitionBy(column).parquet(path))


def reader_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """How far each reader's committed offset lies behind the end of every partition of the
    topics it reads.

    `commits` is a changelog (reader, topic, topic_partition -> next_offset) whose last record
    in log order counts; without a committed offset a reader starts at the earliest record."""
    ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("last_offset"), F.min("offset").alias("__first"))
    committed = commits.groupBy("reader", "topic", F.col("topic_partition").alias("partition")).agg(
        F.max_by("next_offset", F.struct("ts", commits["partition"], "offset")).alias("committed_offset"))
    lag = F.col("last_offset") + 1 - F.coalesce("committed_offset", "__first")
    return (commits.select("reader", "topic").distinct().join(ends, "topic")
            .join(committed, ["reader", "topic", "partition"], "left")
            .select("reader", "topic", "partition", "last_offset", "committed_offset", F.greatest(lag, F.lit(0)).alias("lag")))
