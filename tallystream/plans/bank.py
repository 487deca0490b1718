"""Ledger, balance and transfer-report jobs over the `transfers` and `accounts` tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.columns import to_double
from tallystream.operators import ledger
from tallystream.session import run_folder
from tallystream.sources.tables import read_table, records
from tallystream.streaming.ledger import read_ledger, run_ledger

UTC = dt.timezone.utc
# Instant that splits the transfer log in two for point-in-time and merge jobs.
MIDPOINT = dt.datetime(2026, 3, 16, tzinfo=UTC)


def _transfers(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder, "transfers")


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.account_balances(ledger.split_legs(_transfers(spark, folder)))


def _double_balance(df: DataFrame) -> DataFrame:
    return df.withColumn("balance", to_double("balance"))


def split_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Debit and credit legs of every transfer, external and null accounts dropped."""
    legs = ledger.split_legs(_transfers(spark, folder))
    return legs.select("tx_id", "partition", "offset", "leg", "account", to_double("amount").alias("amount"))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per account over all transfers, with no funds check."""
    return _double_balance(_ledger(spark, folder))


def running_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Account statement: each leg with the balance before and after it."""
    # Copies in the log may only add to the busy accounts, which changes no balance.
    busy = ledger.busy_accounts(read_table(spark, folder, "transfers"))
    theirs = records(spark, folder, "transfers", F.col("from_account").isin(busy) | F.col("to_account").isin(busy))
    st = ledger.running_balances(ledger.split_legs(_transfers(spark, folder)), busy=busy, busy_legs=ledger.split_legs(theirs))
    return st.select("account", "tx_id", "partition", "offset", "leg", "ts", to_double("amount").alias("amount"),
                     to_double("balance_before").alias("balance_before"), to_double("balance_after").alias("balance_after"))


def account_daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's closing balance at the end of every UTC day it had legs."""
    st = ledger.running_balances(ledger.split_legs(_transfers(spark, folder)))
    return ledger.daily_close(st).select("account", "day", to_double("closing_balance").alias("closing_balance"), "legs")


def overdraft_report(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose ungated balance ever went below zero."""
    return ledger.overdrafts(ledger.running_balances(ledger.split_legs(_transfers(spark, folder))))


def balances_as_of(spark: SparkSession, folder: str, as_of: dt.datetime = MIDPOINT) -> DataFrame:
    """Balances counting only records logged at or before `as_of`."""
    recs = records(spark, folder, "transfers", F.col("ts") <= F.lit(as_of))
    return _double_balance(ledger.balances_as_of(recs, as_of))


def balance_lookup(spark: SparkSession, folder: str, accounts: DataFrame | None = None,
                   work: str | None = None) -> DataFrame:
    """Balances of a list of accounts, read from the balance table that a ledger job keeps
    below `work`; without one, the ledger job runs first. By default looks up every account
    text of the accounts table plus two texts the ledger never holds."""
    if work is None:
        work = run_folder(spark, "ledger")
        run_ledger(spark, folder, work)
    if accounts is None:
        listed = read_table(spark, folder, "accounts").select("account")
        extra = spark.createDataFrame([("nosuch",), ("EXTERNAL",)], "account string")
        accounts = listed.unionByName(extra)
    return ledger.lookup_balances(read_ledger(spark, work), accounts)


def rebalance_to_target(spark: SparkSession, folder: str, target: float = 0.0) -> DataFrame:
    """Transfers that would bring every off-target account back to `target`."""
    return ledger.rebalance_to_target(_ledger(spark, folder), target)


def balance_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose balance differs from the expected opening balance."""
    return ledger.verify_balances(_ledger(spark, folder), read_table(spark, folder, "accounts"))


def daily_account_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Money in, out and net per account and UTC day."""
    f = ledger.daily_account_flows(ledger.split_legs(_transfers(spark, folder)))
    return f.select("account", "day", *[to_double(c).alias(c) for c in ("inflow", "outflow", "net")], "legs")


def ledger_invariant_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row checking that the ledger conserves money."""
    return ledger.ledger_invariant(_transfers(spark, folder))


def merged_balance_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Balance lists of three store instances, concatenated with every row kept."""
    return _double_balance(ledger.shard_balances(_transfers(spark, folder), 3)).select("shard", "account", "balance")


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    """First and last activity, sent and received counts, counterparties per account."""
    return ledger.account_activity(_transfers(spark, folder))


def top_counterparties(spark: SparkSession, folder: str) -> DataFrame:
    """The three receivers each sender sent the most money to."""
    return ledger.top_counterparties(_transfers(spark, folder), 3)


def hourly_transfer_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer count, amount and distinct senders per UTC hour."""
    return ledger.hourly_volume(_transfers(spark, folder))


def external_flow_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Money entering and leaving the bank through external, per day."""
    return ledger.external_flow_daily(_transfers(spark, folder))


def duplicate_tx_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transfer ids sent more than once, with agreement and overpayment."""
    fields = ["from_account", "to_account", "amount", "instant", "status", "retried_times"]
    return ledger.duplicate_requests(_transfers(spark, folder), "tx_id", fields, overpaid_col="amount")


def late_transfer_report(spark: SparkSession, folder: str, limit_seconds: int = 3600) -> DataFrame:
    """Transfers logged more than an hour after their request, or before it."""
    return ledger.late_records(_transfers(spark, folder), limit_seconds)


def opening_deposits(spark: SparkSession, folder: str) -> DataFrame:
    """One deposit transfer from external per accounts row with an opening amount."""
    from tallystream.operators.transfers import opening_deposits as deposits
    return deposits(read_table(spark, folder, "accounts"))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of amounts per day."""
    from tallystream.operators.sketches import daily_quantiles
    return daily_quantiles(_transfers(spark, folder), "amount", [0.5, 0.95, 0.99], ["p50", "p95", "p99"], "double")


def approx_distinct_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate number of distinct senders per day."""
    from tallystream.operators.sketches import daily_distinct
    return daily_distinct(_transfers(spark, folder), [], "from_account", "senders")


def balance_upsert(spark: SparkSession, folder: str, cutoff: dt.datetime = MIDPOINT, table: str | None = None) -> DataFrame:
    """The balance table of the records before `cutoff`, merged with the batch of
    records at or after it; `touched` marks accounts the batch changed."""
    from tallystream.operators.retries import merge_balances
    before = records(spark, folder, "transfers", F.col("ts") < F.lit(cutoff))
    batch = records(spark, folder, "transfers", F.col("ts") >= F.lit(cutoff))
    table = table or run_folder(spark, "balances")
    merge_balances(spark, table, ledger.split_legs(before), 0)
    latest = merge_balances(spark, table, ledger.split_legs(batch), 1)
    return spark.read.parquet(latest).select("account", to_double("balance").alias("balance"), "touched")
