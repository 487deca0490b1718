"""Double-entry ledger: legs, balances, statements and reports over transfers.

A transfer record (from_account, to_account, amount) is posted as a debit leg
(from_account, -amount) and a credit leg (to_account, +amount). Legs of the
`external` account (any case, no trimming) and of null accounts are not kept:
external stands for money entering or leaving the bank. Sums are exact decimals.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.columns import (MONEY, is_external, is_kept_account, money, to_double,
                                           utc_day, utc_hour)
from tallystream.operators.scan import bucketed_running

LEG_COLUMNS = ["tx_id", "partition", "offset", "ts", "leg", "account", "amount"]


def all_legs(records: DataFrame) -> DataFrame:
    """Both legs of every record with an amount that can be posted, external and null accounts included.
    `amount` is the signed exact decimal; `leg_order` puts the debit first. Records without a
    tx_id give legs without one."""
    a = money("amount")
    ids = [c for c in records.columns if c == "tx_id"]
    return (records.filter(F.col("amount").isNotNull() & a.isNotNull())
            .select(*ids, "partition", "offset", "ts", F.inline(F.array(
                F.struct(F.lit("debit").alias("leg"), F.lit(0).alias("leg_order"),
                         F.col("from_account").alias("account"), (-a).alias("amount")),
                F.struct(F.lit("credit").alias("leg"), F.lit(1).alias("leg_order"),
                         F.col("to_account").alias("account"), a.alias("amount"))))))


def split_legs(records: DataFrame) -> DataFrame:
    """The kept legs: null accounts and the external account are dropped."""
    return all_legs(records).filter(is_kept_account("account"))


def account_balances(legs: DataFrame) -> DataFrame:
    """Balance per account: the exact sum of its legs (a partial and a final
    hash aggregate around one shuffle on account)."""
    return legs.groupBy("account").agg(F.sum("amount").alias("balance"))


def opening_balances(accounts: DataFrame) -> DataFrame:
    """Opening balance per account text: the sum of its non-null opening amounts.
    Accounts whose amounts are all null have no row."""
    return (accounts.filter(F.col("opening_amount").isNotNull())
            .groupBy("account").agg(F.sum(money("opening_amount")).alias("balance")))


def busy_accounts(records: DataFrame) -> list[str]:
    """The accounts with so many legs that one task should not get them all: more than a
    quarter of what a task gets on average. Some others may be among them."""
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = records.select(F.explode(F.array("from_account", "to_account")).alias("account")).filter(is_kept_account("account"))
    return named.freqItems(["account"], max(0.25 / tasks, 0.0001)).first()[0] or []


def running_balances(legs: DataFrame, bucket: str = "hour", busy: list[str] | None = None,
                     busy_legs: DataFrame | None = None) -> DataFrame:
    """Account statement: every leg with the balance before and after it, legs in
    the record's log order (ts, partition, offset), debit before credit.

    The running sum is computed per (account, hour) and the totals of earlier hours
    are added, so an account that holds a large share of all legs is still scanned
    by many tasks. If the `busy` accounts are named, only these are cut by the hour, and
    `busy_legs`, which must hold all their legs, are all that hourly totals are made of."""
    hour = utc_hour("ts") if bucket == "hour" else F.col(bucket)
    cut = None
    if busy is not None:
        is_busy = F.col("account").isin(busy)
        cut = busy_legs.filter(is_busy).withColumn("__b", hour)
        hour = F.when(is_busy, hour)
    out = bucketed_running(legs.withColumn("__b", hour), ["account"], "__b",
                           ["ts", "partition", "offset", "leg_order"], "amount", "balance_after", cut=cut)
    return out.withColumn("balance_before", F.col("balance_after") - F.col("amount")).drop("__b")


def daily_close(statement: DataFrame) -> DataFrame:
    """Closing balance per account and UTC day it had legs: the balance after its
    last leg of the day (a partial aggregate, so a busy account is combined before
    the shuffle)."""
    last = F.struct("ts", "partition", "offset", "leg_order")
    return (statement.groupBy("account", utc_day("ts").alias("day"))
            .agg(F.max_by("balance_after", last).alias("closing_balance"), F.count(F.lit(1)).alias("legs")))


def balances_as_of(records: DataFrame, as_of) -> DataFrame:
    """Ledger balances counting only records with ts at or before `as_of`."""
    return account_balances(split_legs(records.filter(F.col("ts") <= F.lit(as_of))))


def daily_account_flows(legs: DataFrame) -> DataFrame:
    """Per account and UTC day: money in, money out, net and number of legs."""
    zero = F.lit(0).cast(MONEY)
    return (legs.withColumn("day", utc_day("ts"))
            .groupBy("account", "day")
            .agg(F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), zero).alias("inflow"),
                 F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), zero).alias("outflow"),
                 F.count(F.lit(1)).alias("legs"))
            .withColumn("net", F.col("inflow") - F.col("outflow")))


def ledger_invariant(records: DataFrame) -> DataFrame:
    """One row checking conservation of money: the sum of the ledger's balance table equals
    the money that entered through external, minus what left, minus legs lost to null accounts."""
    legs = all_legs(records)
    ext = F.coalesce(is_external("account"), F.lit(False))
    zero = F.lit(0).cast(MONEY)
    totals = legs.agg(
        F.coalesce(F.sum(F.when(ext & (F.col("leg") == "debit"), -F.col("amount"))), zero).alias("external_in"),
        F.coalesce(F.sum(F.when(ext & (F.col("leg") == "credit"), F.col("amount"))), zero).alias("external_out"),
        F.coalesce(F.sum(F.when(F.col("account").isNull(), F.col("amount"))), zero).alias("null_legs"),
    )
    balances = account_balances(split_legs(records)).agg(
        F.coalesce(F.sum("balance"), zero).alias("total_balance"))
    totals = balances.crossJoin(totals)  # one row each
    gap = F.abs(F.col("total_balance") - (F.col("external_in") - F.col("external_out") - F.col("null_legs")))
    largest = F.greatest(*[F.abs(F.col(c)) for c in ("total_balance", "external_in", "external_out", "null_legs")])
    tolerance = F.greatest(largest * F.lit(0.000001), F.lit(0.01))
    return totals.select(*[to_double(c).alias(c) for c in ("total_balance", "external_in", "external_out", "null_legs")],
                         (gap.cast("double") <= tolerance.cast("double")).alias("balanced"))


def shard_balances(records: DataFrame, shards: int = 3) -> DataFrame:
    """Balances as kept by `shards` store instances, instance i owning the log
    partitions with partition mod shards = i; every instance's rows are listed."""
    legs = split_legs(records).withColumn("shard", F.pmod(F.col("partition"), F.lit(shards)).cast("int"))
    return legs.groupBy("shard", "account").agg(F.sum("amount").alias("balance"))


def account_activity(records: DataFrame) -> DataFrame:
    """Per account: first and last record time, records sent and received, and the
    number of distinct counterparties (external included, itself for self-transfers)."""
    sides = records.select("ts", F.inline(F.array(
        F.struct(F.col("from_account").alias("account"), F.col("to_account").alias("other"), F.lit(1).alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("to_account").alias("account"), F.col("from_account").alias("other"), F.lit(0).alias("sent"), F.lit(1).alias("received")))))
    return (sides.filter(is_kept_account("account"))
            .groupBy("account")
            .agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                 F.sum("sent").cast("long").alias("sent"), F.sum("received").cast("long").alias("received"),
                 F.count_distinct("other").alias("counterparties")))


def top_counterparties(records: DataFrame, k: int = 3) -> DataFrame:
    """For each non-external sender, the k receivers it sent the most money to
    (amount descending, then receiver text ascending)."""
    pairs = (records.filter(F.col("from_account").isNotNull() & F.col("to_account").isNotNull()
                            & F.col("amount").isNotNull() & ~is_external("from_account"))
             .groupBy("from_account", "to_account")
             .agg(F.sum(money("amount")).alias("amount"), F.count(F.lit(1)).alias("transfers")))
    w = Window.partitionBy("from_account").orderBy(F.desc("amount"), F.asc("to_account"))
    return (pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("from_account", F.col("rank").cast("int"), "to_account", to_double("amount").alias("amount"), "transfers"))


def hourly_volume(records: DataFrame) -> DataFrame:
    """Records, amount and distinct senders per UTC hour of record time."""
    return (records.groupBy(utc_hour("ts").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("records"), to_double(F.sum(money("amount"))).alias("amount"),
                 F.count_distinct("from_account").alias("senders")))


def external_flow_daily(records: DataFrame) -> DataFrame:
    """Money entering (sender external only) and leaving (receiver external only)
    per UTC day."""
    fe = F.coalesce(is_external("from_account"), F.lit(False))
    te = F.coalesce(is_external("to_account"), F.lit(False))
    a = money("amount")
    zero = F.lit(0).cast(MONEY)
    inflow, outflow = fe & ~te, te & ~fe
    return (records.filter(F.col("amount").isNotNull() & (inflow | outflow))
            .groupBy(utc_day("ts").alias("day"))
            .agg(F.coalesce(F.sum(F.when(inflow, a)), zero).alias("inflow"),
                 F.coalesce(F.sum(F.when(outflow, a)), zero).alias("outflow"),
                 F.count(F.when(inflow, 1)).alias("deposits"), F.count(F.when(outflow, 1)).alias("withdrawals"))
            .select("day", to_double("inflow").alias("inflow"), to_double("outflow").alias("outflow"),
                    to_double(F.col("inflow") - F.col("outflow")).alias("net"), "deposits", "withdrawals"))


def duplicate_requests(records: DataFrame, id_col: str, fields: list[str], overpaid_col: str | None = None) -> DataFrame:
    """Ids sent more than once: how many records, their time span, whether all
    copies agree on `fields` (nulls equal), and optionally the amount posted beyond
    the earliest record. `min` and `max` of a struct are equal exactly when all
    structs are equal, so agreement needs no distinct count."""
    body = F.struct(*[F.col(c) for c in fields])
    aggs = [F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
            F.min(body).eqNullSafe(F.max(body)).alias("agree")]
    if overpaid_col:
        aggs.append(F.min_by(overpaid_col, F.struct("ts", "partition", "offset")).alias("__first"))
    out = records.groupBy(id_col).agg(*aggs).filter(F.col("records") >= 2)
    if overpaid_col:
        out = out.withColumn("overpaid", (F.col("records") - 1) * F.col("__first")).drop("__first")
    return out


def late_records(records: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Records whose log time is more than `limit_seconds` after the request time
    (late) or before it (ahead); lag in whole seconds, rounded down."""
    from tallystream.functions.columns import floor_seconds_between
    lag = floor_seconds_between("ts", "instant")
    return (records.filter(F.col("instant").isNotNull()).withColumn("lag", lag)
            .filter((F.col("lag") > limit_seconds) | (F.col("lag") < 0))
            .select("tx_id", "partition", "offset", "lag",
                    F.when(F.col("lag") < 0, F.lit("ahead")).otherwise(F.lit("late")).alias("kind")))


def overdrafts(statement: DataFrame) -> DataFrame:
    """Accounts whose running balance went below zero: first time, lowest balance
    and number of legs that left it negative."""
    neg = statement.filter(F.col("balance_after") < 0)
    return neg.groupBy("account").agg(F.min("ts").alias("first_negative_ts"),
                                      to_double(F.min("balance_after")).alias("min_balance"),
                                      F.count(F.lit(1)).alias("negative_legs"))


def lookup_balances(balances: DataFrame, requested: DataFrame, few: int = 100) -> DataFrame:
    """Balance of each requested account text; `found` is false when the ledger
    has no row for it.

    Up to `few` accounts are named in a filter, which reaches the files of a kept balance
    table and skips the pages without them. More are joined."""
    named = [r.account for r in requested.select("account").distinct().limit(few + 1).collect()]
    if len(named) <= few:
        # Single comparisons, as Parquet reads the whole range that a longer IN list spans.
        balances = balances.filter(reduce(or_, [F.col("account") == a for a in named if a is not None], F.lit(False)))
    b = balances.select("account", F.col("balance").alias("__bal"), F.lit(True).alias("__hit"))
    return (requested.select("account").distinct().join(b, "account", "left")
            .select("account", F.coalesce("__hit", F.lit(False)).alias("found"), to_double("__bal").alias("balance")))


def rebalance_to_target(balances: DataFrame, target: float = 0.0, tolerance: float = 0.000001) -> DataFrame:
    """One transfer per account off target by more than `tolerance`: surplus goes
    to external, a shortfall comes from it."""
    t = F.lit(target).cast(MONEY)
    diff = F.col("balance") - t
    off = balances.filter(F.abs(diff) > F.lit(tolerance))
    above = diff > 0
    return off.select(F.when(above, F.col("account")).otherwise(F.lit("external")).alias("from_account"),
                      F.when(above, F.lit("external")).otherwise(F.col("account")).alias("to_account"),
                      to_double(F.abs(diff)).alias("amount"))


def verify_balances(ledger: DataFrame, accounts: DataFrame, tolerance: float = 0.000001) -> DataFrame:
    """Accounts whose actual balance (opening deposits plus ledger) differs from the
    expected one (opening amounts), sorted by account text ignoring case."""
    zero = F.lit(0).cast(MONEY)
    expected = (accounts.groupBy("account")
                .agg(F.coalesce(F.sum(money("opening_amount")), zero).alias("expected")))
    both = expected.join(ledger.select("account", F.col("balance").alias("ledger")), "account", "full")
    both = both.filter(~F.coalesce(is_external("account"), F.lit(False)))
    e = F.coalesce("expected", zero)
    actual = e + F.coalesce("ledger", zero)
    out = both.select("account", e.alias("expected"), actual.alias("actual"))
    out = out.withColumn("difference", F.col("actual") - F.col("expected"))
    return (out.filter(F.abs("difference") > F.lit(tolerance))
            .select("account", *[to_double(c).alias(c) for c in ("expected", "actual", "difference")])
            .orderBy(F.lower("account"), "account"))


def union_shards(*shards: DataFrame) -> DataFrame:
    """Concatenate balance lists of several store instances, duplicates kept. A
    missing shard is an error, never a shorter list."""
    if not shards or any(s is None for s in shards):
        raise ValueError("every shard must be readable")
    out = shards[0]
    for s in shards[1:]:
        out = out.unionByName(s)
    return out


def reconcile(balances: DataFrame, expected, max_account: int | None = None, tolerance: float = 0.000001) -> DataFrame:
    """Non-external accounts whose balance differs from `expected` (a column
    expression over `account`, e.g. a rule on the account number), optionally only
    numeric accounts up to `max_account`; sorted by account text ignoring case."""
    b = balances.filter(~F.coalesce(is_external("account"), F.lit(False)))
    if max_account is not None:
        n = F.col("account").try_cast("long")
        b = b.filter(n.isNotNull() & (n <= max_account))
    out = b.withColumn("expected", expected.cast(MONEY)).withColumn("difference", F.col("balance") - F.col("expected"))
    return (out.filter(F.col("expected").isNull() | (F.abs("difference") > F.lit(tolerance)))
            .select("account", to_double("expected").alias("expected"), to_double("balance").alias("actual"),
                    to_double("difference").alias("difference"))
            .orderBy(F.lower("account"), "account"))
