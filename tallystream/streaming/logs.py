"""Streaming jobs over raw topic records: relay, intake, dead letters, counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import transfers
from tallystream.operators.routing import route_amounts
from tallystream.sources import decode, logs
from tallystream.sources.tables import records, stream_table
from tallystream.streaming.positions import new_records, remember
from tallystream.streaming.store import committed_batches, latest_version, read_batches, run_to_completion, write_batch

LOG = ["topic", "partition"]


def _topic_stream(spark: SparkSession, source: str, name: str | None) -> DataFrame:
    raw = stream_table(spark, source, "raw_records")
    return raw.filter(F.col("topic") == name) if name else raw


def _run(stream: DataFrame, sink, work: str, log: list[str] = LOG) -> None:
    """Hand every micro-batch's new records to `sink`; copies of earlier ones are left out."""
    def new_only(df: DataFrame, batch: int) -> None:
        sink(new_records(df, f"{work}/positions", batch, log), batch)
        remember(df, f"{work}/positions", batch, log)

    run_to_completion(lambda: stream.writeStream.foreachBatch(new_only)
                      .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def run_relay(spark: SparkSession, source: str, work: str, name: str = decode.TEXT) -> None:
    """Copy a topic's records unchanged into a clean log, once each."""
    clean = [F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "timestamp", "key", "value"]
    _run(_topic_stream(spark, source, name), lambda df, i: write_batch(df.select(*clean), f"{work}/clean", i), work)


def read_relay(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/clean").drop("batch_id")


def run_transfer_intake(spark: SparkSession, source: str, work: str) -> None:
    """Decode JSON transfer records into a typed table; undecodable records go to a
    quarantine log with their original bytes."""
    def sink(df: DataFrame, batch_id: int) -> None:
        df = decode.parse_transfers(df).persist()
        write_batch(df.filter("decodable").select("partition", "offset", *decode.TRANSFER_FIELDS), f"{work}/transfers", batch_id)
        write_batch(df.filter(~F.col("decodable")).select("topic", "partition", "offset", "timestamp", "key", "value"),
                    f"{work}/quarantine", batch_id)
        df.unpersist()

    _run(_topic_stream(spark, source, decode.TRANSFERS), sink, work)


def read_transfer_intake(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/transfers").drop("batch_id")


def run_transfer_requests(spark: SparkSession, source: str, work: str) -> None:
    """Complete bare requests (sender, receiver, amount) into transfers and publish each once."""
    _run(stream_table(spark, source, "transfers").select("partition", "offset", "ts", "from_account", "to_account", "amount"),
         lambda df, i: write_batch(transfers.complete_requests(df), f"{work}/transfers", i), work, ["partition"])


def read_transfer_requests(spark: SparkSession, work: str) -> DataFrame:
    return read_batches(spark, f"{work}/transfers").drop("batch_id")


def run_amount_routing(spark: SparkSession, source: str, work: str, failing=None) -> None:
    """Route amount records: clean ones to the onward log, undecodable ones to the
    decoding dead-letter log and business failures to the business dead-letter
    log, each dead letter with its original key and value bytes and an error text."""
    def sink(df: DataFrame, batch_id: int) -> None:
        df = route_amounts(df, failing).persist()
        cols = ["partition", "offset", "timestamp", "key", "value", "attempts"]
        write_batch(df.filter(F.col("route") == "clean").select(*cols), f"{work}/clean", batch_id)
        write_batch(df.filter(F.col("route") == "decode_dlt").select(*cols, "error"), f"{work}/decode_dlt", batch_id)
        write_batch(df.filter(F.col("route") == "business_dlt").select(*cols, "error"), f"{work}/business_dlt", batch_id)
        df.unpersist()

    _run(_topic_stream(spark, source, decode.AMOUNTS), sink, work)


def read_amount_routes(spark: SparkSession, work: str) -> DataFrame:
    parts = [read_batches(spark, f"{work}/{r}").select("partition", "offset", F.lit(r).alias("route"), "attempts")
             for r in ("clean", "decode_dlt", "business_dlt")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def save_resets(spark: SparkSession, source: str, work: str, instant) -> None:
    """Start a monitor's counters at `instant`, saved as one offset per (topic,
    partition). Does nothing if the monitor has resets already."""
    if latest_version(spark, f"{work}/resets") is None:
        write_batch(logs.reset_offsets_at(records(spark, source, "raw_records"), instant), f"{work}/resets", 0)


def reset_counters(spark: SparkSession, work: str) -> None:
    """Count from zero again: save the offsets after the last records the monitor has
    counted. Partitions it has not seen by then count from the next reset on."""
    last = committed_batches(spark, f"{work}/resets")
    seen = read_batches(spark, f"{work}/counts").groupBy("topic", "partition").agg(F.max("next_offset").alias("offset"))
    write_batch(seen, f"{work}/resets", last[-1] + 1)


def run_topic_monitor(spark: SparkSession, source: str, work: str) -> None:
    """Count records per topic partition, in total and since the latest reset."""
    reset = committed_batches(spark, f"{work}/resets")[-1]
    offsets = spark.read.parquet(f"{work}/resets/batch={reset}")

    def sink(df: DataFrame, batch_id: int) -> None:
        counts = logs.counts_since_reset(df, offsets, ("topic", "partition"))
        write_batch(counts.withColumn("reset", F.lit(reset)), f"{work}/counts", batch_id)

    _run(_topic_stream(spark, source, None), sink, work)


def read_topic_monitor(spark: SparkSession, work: str) -> DataFrame:
    """Per topic: records counted since the latest reset, and all records."""
    current = F.col("reset") == committed_batches(spark, f"{work}/resets")[-1]
    return (read_batches(spark, f"{work}/counts").groupBy("topic")
            .agg(F.sum(F.when(current, F.col("records")).otherwise(0)).alias("records"), F.sum("total").alias("total")))
