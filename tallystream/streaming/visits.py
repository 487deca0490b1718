"""Visits kept up to date from the stream of page views.

A micro-batch writes the visits among its own views. Reading the table joins them with those
of other batches, so a late view lengthens a visit, or makes one of two, however late it
comes. From time to time the batches are joined for good, which bounds what a reader joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators.visits import PIECES, join_pieces, sessions, view_pieces
from tallystream.sources.tables import stream_table
from tallystream.streaming import store
from tallystream.streaming.positions import new_records, remember


def run_view_sessions(spark: SparkSession, source: str, work: str, max_files: int = 64) -> None:
    """Take in all page views that have arrived, and stop."""

    def sink(df: DataFrame, batch: int) -> None:
        spark = df.sparkSession
        parts = store.read_note(spark, f"{work}/notes", batch - 1, [])
        parts.append(f"{work}/visits/batch={batch}")
        # Joining reads the views twice, so they are written once free of copies.
        new = store.stage_batch(spark, new_records(df, f"{work}/positions", batch), f"{work}/new", batch)
        join_pieces(view_pieces(new)).write.mode("overwrite").parquet(parts[-1])
        if len(parts) > store.CHANGES:
            whole = f"{work}/whole/batch={batch}"
            join_pieces(spark.read.schema(PIECES).parquet(*parts)).write.mode("overwrite").parquet(whole)
            parts = [whole]
        remember(df, f"{work}/positions", batch)
        store.write_note(spark, f"{work}/notes", batch, parts)

    store.run_to_completion(lambda: stream_table(spark, source, "page_views", max_files).writeStream.foreachBatch(sink)
                            .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def read_view_sessions(spark: SparkSession, work: str) -> DataFrame:
    """All visits so far."""
    parts = store.read_note(spark, f"{work}/notes", default=[])
    pieces = spark.read.schema(PIECES).parquet(*parts) if parts else spark.createDataFrame([], PIECES)
    return sessions(join_pieces(pieces))
