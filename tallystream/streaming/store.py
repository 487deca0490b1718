"""Tables kept by streaming jobs: per-batch output folders and versioned snapshots."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystream.session import list_dirs, list_files, path_exists, read_marker, write_marker

CHANGES = 8  # sets of changes that a summed table is read from before it is written as a whole


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to `table/batch=<id>`; a replay overwrites it."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def stage_batch(spark: SparkSession, df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write a micro-batch's input to `table/batch=<id>` and read it back, through
    the job's own session, as a plain batch table.

    The session a streaming query hands to `foreachBatch` is a clone with adaptive
    execution switched off; work done on the staged copy in the job's session gets
    adaptive execution (partition coalescing, runtime broadcast, skew splits) and
    file statistics. A replayed batch rewrites the same folder."""
    path = f"{table}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def committed_batches(spark: SparkSession, table: str) -> list[int]:
    ids = []
    for name in list_dirs(spark, table):
        if name.startswith("batch=") and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All committed batches of a per-batch table (empty if none yet)."""
    ids = committed_batches(spark, table)
    if not ids:
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*[f"{table}/batch={i}" for i in ids])


def previous_version(spark: SparkSession, table: str, batch_id: int) -> str | None:
    """Folder of the latest committed snapshot written before `batch_id`."""
    ids = [i for i in committed_batches(spark, table) if i < batch_id]
    return f"{table}/batch={ids[-1]}" if ids else None


def latest_version(spark: SparkSession, table: str) -> str | None:
    ids = committed_batches(spark, table)
    return f"{table}/batch={ids[-1]}" if ids else None


def read_latest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The latest committed snapshot of a versioned table."""
    path = latest_version(spark, table)
    return spark.read.parquet(path) if path else spark.createDataFrame([], schema)


def summed(spark: SparkSession, parts: list[str], schema: str) -> DataFrame:
    """A table of sums per key, kept as the tables `parts`: an earlier state of it and the
    changes since. The first column of `schema` is the key. Of structs the largest is kept
    instead of a sum."""
    rows = spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)
    key, *values = rows.schema.fields
    kept = [F.max(v.name) if isinstance(v.dataType, StructType) else F.sum(v.name).cast(v.dataType) for v in values]
    return rows.groupBy(key.name).agg(*[column.alias(v.name) for column, v in zip(kept, values)])


def add_changes(changes: DataFrame, table: str, version: str, parts: list[str], schema: str) -> list[str]:
    """Add changes per key to a summed table; returns its new parts. Only the changes are
    written, but for every CHANGES-th time, when the whole table is. Writing a version again
    replaces it. Files are sorted by key, so that a search for a few keys reads a page of each."""
    spark = changes.sparkSession
    key = changes.columns[0]
    changes.sortWithinPartitions(key).write.mode("overwrite").parquet(f"{table}/changes/{version}")
    parts = [*parts, f"{table}/changes/{version}"]
    if len(parts) <= CHANGES:
        return parts
    summed(spark, parts, schema).sortWithinPartitions(key).write.mode("overwrite").parquet(f"{table}/whole/{version}")
    return [f"{table}/whole/{version}"]


def write_note(spark: SparkSession, folder: str, batch: int, content: object) -> None:
    """What a job has to remember after a batch. It is written last, so it also says that the
    batch is finished."""
    write_marker(spark, f"{folder}/{batch}", json.dumps(content))


def read_note(spark: SparkSession, folder: str, batch: int | None = None, default: object = None) -> object:
    """The note of a batch, or else the latest; `default` before the first."""
    if batch is None:
        batch = max((int(name) for name in list_files(spark, folder) if name.isdigit()), default=-1)
    return json.loads(read_marker(spark, f"{folder}/{batch}") or json.dumps(default))


def run_to_completion(writer_factory: Callable[[], StreamingQuery]) -> None:
    """Start a query that processes everything available and wait for it."""
    q = writer_factory()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def with_grace(stream: DataFrame, ts: str = "ts", grace: str = "1438 minutes") -> DataFrame:
    """Declare event time and how late a record may be (the default is one day less
    a two-minute window); stateful windowed aggregates then keep a window open
    until the watermark passes its end."""
    return stream.withWatermark(ts, grace)
