"""Round trips, conservation laws and estimate accuracy."""

import datetime as dt
import decimal
import json
import math

import pytest
from pyspark.sql import functions as F

from tallystream.functions.columns import be_double, be_long, utf8_text
from tallystream.operators import ledger, sketches
from tallystream.plans import bank, music
from tallystream.sources import logs as slogs
from tallystream.sources.sinks import keyed_records, write_log
from tallystream.sources.tables import SCHEMAS, records

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def all_pairs(spark, n):
    """Accounts 100001..100000+n each open at n; each pays 1 to every later one."""
    accounts = spark.createDataFrame([(str(100000 + i), T0, float(n), "checking") for i in range(1, n + 1)], SCHEMAS["accounts"])
    pays = [(f"p{i}-{j}", str(100000 + i), str(100000 + j), 1.0, T0, "CREATED", 0, 0, k, T0 + dt.timedelta(seconds=k))
            for k, (i, j) in enumerate((i, j) for i in range(1, n + 1) for j in range(i + 1, n + 1))]
    return accounts, spark.createDataFrame(pays, SCHEMAS["transfers"])


def test_deposits_then_lookup(spark):
    amounts = spark.createDataFrame([("100001", 1.0), ("100002", 2.0), ("100003", 3.0)], "key string, value double")
    legs = amounts.select(F.col("key").alias("account"), F.col("value").cast("decimal(38,18)").alias("amount"))
    got = {r["account"]: (r["found"], r["balance"]) for r in ledger.lookup_balances(
        ledger.account_balances(legs), spark.createDataFrame([("100001",), ("nosuch",)], "account string")).collect()}
    assert got == {"100001": (True, 1.0), "nosuch": (False, None)}


def test_value_formats_round_trip(spark, scratch):
    # made-up values covering nulls, signs, extremes and non-ASCII text
    rows = [("a", 1.5, 7, "héllo"), ("b", -0.0, -1, ""), (None, float("nan"), 2**62, None), ("c", 1e308, -(2**63), "xÿ")]
    df = spark.createDataFrame(rows, "k string, d double, n long, t string")
    d = keyed_records(df, "k", "d", "double").select(be_double("value").alias("v")).collect()
    for (_, x, _, _), r in zip(rows, d):
        assert (math.isnan(x) and math.isnan(r.v)) or (x == r.v and math.copysign(1, x) == math.copysign(1, r.v))
    n = keyed_records(df, "k", "n", "long").select(be_long("value").alias("v")).collect()
    assert [r.v for r in n] == [x[2] for x in rows]
    t = keyed_records(df, "k", "t", "text").select(utf8_text("key").alias("k"), utf8_text("value").alias("v")).collect()
    assert [(r.k, r.v) for r in t] == [(x[0], x[3]) for x in rows]
    placed = keyed_records(df, "k", ["k", "n"], "json", partitions=4).collect()
    write_log(keyed_records(df, "k", "t", "text", partitions=4), f"{scratch}/log")
    assert spark.read.parquet(f"{scratch}/log").count() == len(rows)
    assert all(0 <= r.partition < 4 for r in placed)
    assert [json.loads(bytes(r.value)) for r in placed] == [{"k": x[0], "n": x[2]} for x in rows]


def test_shard_balances_sum_to_ledger(spark, data_root):
    folder = f"{data_root}/sf0.01"
    shards = bank.merged_balance_shards(spark, folder).groupBy("account").agg(F.sum("balance").alias("s"))
    whole = bank.account_balances(spark, folder)
    diff = shards.join(whole, "account", "full").filter(F.abs(F.coalesce("s", F.lit(0.0)) - F.coalesce("balance", F.lit(0.0))) > 1e-6)
    assert diff.count() == 0
    parts = [ledger.shard_balances(records(spark, folder, "transfers"), 3).filter(F.col("shard") == i).drop("shard") for i in range(3)]
    assert ledger.union_shards(*parts).count() == bank.merged_balance_shards(spark, folder).count()
    with pytest.raises(ValueError):
        ledger.union_shards(parts[0], None)


def test_rebalancing_transfers_bring_accounts_to_target(spark, data_root):
    folder = f"{data_root}/sf0.01"
    for target in (0.0, 25.5):
        moves = bank.rebalance_to_target(spark, folder, target)
        assert moves.filter("amount <= 0").count() == 0
        tx = moves.select(F.lit("r").alias("tx_id"), "from_account", "to_account", "amount", F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"), F.lit(T0).cast("timestamp").alias("ts"))
        after = ledger.account_balances(ledger.split_legs(records(spark, folder, "transfers").select(*tx.columns).unionByName(tx)))
        assert after.filter(F.abs(F.col("balance") - F.lit(target)) > 1e-6).count() == 0


def test_ledger_conserves_money(spark, data_root):
    for which in ("sf0.01", "odd"):
        row = bank.ledger_invariant_check(spark, f"{data_root}/{which}").first()
        assert row["balanced"] is True


def test_reading_from_saved_offsets_resumes_exactly(spark, data_root):
    raw = records(spark, f"{data_root}/odd", "raw_records")
    starts = raw.select("topic", "partition").distinct().withColumn("offset", F.lit(50).cast("long"))
    first = slogs.read_from_offsets(raw.filter("offset < 120"), starts)
    second = slogs.read_from_offsets(raw, slogs.next_offsets(first, starts))
    once = slogs.read_from_offsets(raw, starts)
    key = ["topic", "partition", "offset"]
    assert first.unionByName(second).select(*key).exceptAll(once.select(*key)).count() == 0
    assert once.select(*key).exceptAll(first.unionByName(second).select(*key)).count() == 0


def test_estimates_within_their_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    plays = records(spark, folder, "plays")
    n = plays.count()
    exact = {r["song_id"]: r["c"] for r in plays.groupBy("song_id").agg(F.count("*").alias("c")).collect()}
    est = {r["song_id"]: r["plays"] for r in sketches.heavy_hitters(plays, "song_id", 0.01).collect()}
    assert all(s in est for s, c in exact.items() if c >= 0.01 * n)
    assert all(exact.get(s, 0) >= 0.005 * n and abs(v - exact[s]) <= 0.001 * n for s, v in est.items())
    q = music.approx_duration_quantiles(spark, folder).collect()
    days = plays.filter("duration IS NOT NULL").select(F.to_date("ts").alias("day"), "duration").toPandas()
    for r in q:
        vals = sorted(days[days.day == r["day"]].duration)
        for qq, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            target = qq * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1
    senders = bank.approx_distinct_senders(spark, folder).collect()
    tr = records(spark, folder, "transfers").filter("from_account IS NOT NULL")
    exact_s = {r["day"]: r["c"] for r in tr.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("from_account").alias("c")).collect()}
    assert all(abs(r["senders"] - exact_s[r["day"]]) <= 0.05 * exact_s[r["day"]] for r in senders)


def test_daily_close_of_last_day_is_the_balance(spark, data_root):
    folder = f"{data_root}/odd"
    close = bank.account_daily_close(spark, folder)
    last = close.groupBy("account").agg(F.max_by("closing_balance", "day").alias("c"))
    diff = last.join(bank.account_balances(spark, folder), "account", "full").filter(F.abs(F.col("c") - F.col("balance")) > 1e-6)
    assert diff.count() == 0 and last.count() == bank.account_balances(spark, folder).count()


def test_daily_chart_history_equals_chart_recomputed_each_day(spark, data_root):
    from tallystream.operators import charts
    from tallystream.functions.columns import utc_day
    folder = f"{data_root}/odd"
    hist = {}
    for r in music.daily_chart_history(spark, folder).collect():
        hist.setdefault(r["day"], []).append((r["rank"], r["song_id"], r["plays"]))
    pws = music.plays_with_song(spark, folder).persist()
    days = sorted({r["d"] for r in pws.select(utc_day("ts").alias("d")).distinct().collect()})
    first = min(hist)
    assert sorted(hist) == [first + dt.timedelta(days=i) for i in range((days[-1] - first).days + 1)]
    for d in days[:: max(1, len(days) // 6)] + [days[-1]]:
        end = dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
        top = charts.top_songs(charts.song_play_counts(pws.filter(F.col("ts") < F.lit(end))))
        want = sorted((r["rank"], r["song_id"], r["plays"]) for r in top.collect())
        assert sorted(hist.get(d, [])) == want, d


def test_grace_kept_plus_dropped_equals_all_views(spark, data_root):
    from tallystream.plans import views as vplan
    folder = f"{data_root}/odd"
    kept = vplan.region_views(spark, folder).select("region", "window_start", "views")
    dropped = vplan.late_view_report(spark, folder).groupBy("region", "window_start").agg(F.count("*").alias("late"))
    total = vplan.views_by_region(spark, folder).select("region", "window_start", F.col("views").alias("all"))
    j = total.join(kept, ["region", "window_start"], "left").join(dropped, ["region", "window_start"], "left")
    assert j.filter(F.coalesce("views", F.lit(0)) + F.coalesce("late", F.lit(0)) != F.col("all")).count() == 0
    assert kept.join(total, ["region", "window_start"], "left_anti").count() == 0


def test_every_order_is_enriched_or_reported_missing(spark, data_root):
    from tallystream.plans import shop
    folder = f"{data_root}/odd"
    a = shop.enriched_orders(spark, folder).select("partition", "offset")
    b = shop.orders_missing_dimension(spark, folder).select("partition", "offset")
    every = records(spark, folder, "shop_orders").select("partition", "offset")
    both = a.unionByName(b)
    assert both.count() == every.count() == both.distinct().count()


def test_every_chartable_play_is_counted_or_unmatched(spark, data_root):
    folder = f"{data_root}/odd"
    counted = music.song_play_counts(spark, folder).agg(F.sum("plays")).first()[0] or 0
    lost = music.unmatched_plays_report(spark, folder).agg(F.sum("plays")).first()[0] or 0
    assert counted + lost == music.chartable_plays(spark, folder).count()
