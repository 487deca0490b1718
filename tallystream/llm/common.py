"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from tallystream.session import checkpoint_root
from tallystream.sources.tables import table_path

# The six ASCII white-space characters (space, tab to carriage return) as a character class.
SPACES = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables: `documents`, `labels`, `pages`, `embeddings`."""
    return spark.read.parquet(table_path(folder, name))


def map_values(fn: Callable[[object], object], kind: str) -> Callable[..., Column]:
    """A column function that applies `fn` to one value at a time, in Arrow batches.

    Only the argument column goes to Python; the row's other columns stay in the JVM.
    It counts as non-deterministic so that a filter on its result does not make Spark
    evaluate it a second time below the projection."""
    arrow_type = _arrow_type(kind)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array((fn(v.as_py()) for v in batch), type=arrow_type, size=len(batch))

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind).asNondeterministic()


def _arrow_type(kind: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(DataType.fromDDL(kind))


def record_batch(rows: Iterable[tuple], schema: StructType) -> pa.RecordBatch:
    """Rows as one Arrow batch of a Spark schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(arrow)
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)


def keep_row(docs: DataFrame, *needed: str) -> DataFrame:
    """The whole input row as one struct column `row`, beside copies of the columns an
    operator works on. Whatever names the input's other columns have, they cannot clash
    with an operator's own; `select("row.*")` restores the input."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[F.col(f"`{c}`") for c in needed])


ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_AT_ONCE = 1000  # rows that a task hands to Python together: texts are long


def saved(df: DataFrame) -> DataFrame:
    """The table written to the cluster's checkpoint folder and read from there: later
    steps neither recompute it nor depend on the executors that made it."""
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(TEXTS_AT_ONCE))
    try:
        return df.checkpoint()
    finally:
        spark.conf.set(ARROW_ROWS, before)


def join_by_digest(left: DataFrame, right: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join a large table with per-key results on `key`, which may be very uneven.

    `right` comes from an aggregate, so it already lies partitioned by `key`, and Spark
    would bring each key's rows of `left` to that one place. Joining on a text made from the
    key makes Spark deal out both sides anew, and then adaptive execution can split a hot
    key's rows over many tasks. Null keys match each other."""
    spread = "__spread"
    text = F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))
    right = right.withColumn(spread, text).drop(key)
    return left.withColumn(spread, text).join(right, spread, how).drop(spread)


def schema_of(ddl: str) -> StructType:
    kind = DataType.fromDDL(ddl)
    return kind if isinstance(kind, StructType) else StructType([StructField("value", kind)])
