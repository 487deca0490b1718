"""Ordered debit checks on the transfer stream, with a kept balance for each sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.columns import MONEY, is_external, money
from tallystream.operators.settlement import ordered_debits
from tallystream.session import path_exists
from tallystream.sources.tables import stream_table
from tallystream.streaming.positions import new_records, remember
from tallystream.streaming.store import (add_changes, read_batches, read_note, run_to_completion, stage_batch, summed,
                                         write_batch, write_note)

CHECKED = "tx_id string, partition int, offset long, from_account string, accepted boolean, balance_after decimal(38,18)"
BALANCE = "account string, balance decimal(38,18)"


def run_debit_checks(spark: SparkSession, source: str, work: str, opening: DataFrame, max_files: int = 64) -> None:
    """Check the debits that have arrived, in log order for each sender, and stop; the next
    run with the same `work` goes on from the balances it left. Credits do not count.

    A micro-batch's debits are folded together, however many senders they have, on top of the
    balances that the batch before left. A copy of an earlier record is not checked again,
    however late it comes. `opening` (account, balance) is read in the first run. The note on a
    batch is written last, so a batch that was stopped midway is simply checked again."""
    if not path_exists(spark, f"{work}/opening/_SUCCESS"):
        kept = opening.where(~F.coalesce(is_external("account"), F.lit(False)))
        kept.select("account", F.col("balance").cast(MONEY).alias("balance")).write.mode("overwrite").parquet(f"{work}/opening")
    debits = stream_table(spark, source, "transfers", max_files).select(
        "tx_id", "partition", "offset", "ts", "from_account", money("amount").alias("amount")).where(
        F.col("from_account").isNotNull() & F.col("amount").isNotNull())

    def sink(df: DataFrame, batch: int) -> None:
        arrived = stage_batch(spark, df, f"{work}/input", batch)
        parts = read_note(spark, f"{work}/notes", batch - 1, [f"{work}/opening"])
        new = new_records(arrived, f"{work}/positions", batch)
        checked = ordered_debits(new, summed(spark, parts, BALANCE))
        write_batch(checked.select("tx_id", "partition", "offset", "from_account", "accepted", "balance_after", "amount"),
                    f"{work}/debits", batch)
        paid = spark.read.parquet(f"{work}/debits/batch={batch}").where(F.col("accepted") & ~is_external("from_account"))
        changes = paid.groupBy(F.col("from_account").alias("account")).agg((-F.sum("amount")).cast(MONEY).alias("balance"))
        parts = add_changes(changes, f"{work}/balances", f"batch={batch}", parts, BALANCE)
        remember(arrived, f"{work}/positions", batch)
        write_note(spark, f"{work}/notes", batch, parts)

    run_to_completion(lambda: debits.writeStream.foreachBatch(sink)
                      .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start())


def read_debit_checks(spark: SparkSession, work: str) -> DataFrame:
    """Every debit with its decision and the balance after it."""
    return read_batches(spark, f"{work}/debits", f"{CHECKED}, amount decimal(38,18), batch_id long").drop("amount", "batch_id")
