"""Small hand-built scenarios for joins, windows, charts, changelogs and routing."""

import datetime as dt

from pyspark.sql import functions as F

from tallystream.operators import changelog, charts, enrich, ledger, views
from tallystream.operators.asof import asof_join
from tallystream.operators.routing import route_amounts
from tallystream.plans import bank
from tallystream.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(minutes=0, seconds=0):
    return T0 + dt.timedelta(minutes=minutes, seconds=seconds)


def test_order_enrichment_with_overwritten_customer(spark):
    # made-up shop records
    customers = spark.createDataFrame([("1", ("1", "Old"), 0, 0, at(0)), ("1", ("1", "ZhangSan"), 0, 1, at(1))], SCHEMAS["shop_customers"])
    products = spark.createDataFrame([("1", ("1", "Asus_VivoBook"), 0, 0, at(0)), ("2", None, 0, 1, at(1))], SCHEMAS["shop_products"])
    orders = spark.createDataFrame([("o1", "1", "1", 2, 0, 0, at(2)), ("o2", "1", "2", 1, 0, 1, at(2)),
                                    ("o3", "9", "1", 1, 0, 2, at(2)), ("o4", None, "1", 1, 0, 3, at(2))], SCHEMAS["shop_orders"])
    cur_c = changelog.latest_by_key(customers, "customer_id", "customer")
    cur_p = changelog.latest_by_key(products, "product_id", "product")
    rows = enrich.enrich_orders(orders, cur_c, cur_p).collect()
    assert [(r["order"]["order_id"], r["customer"]["name"], r["product"]["name"]) for r in rows] == [("o1", "ZhangSan", "Asus_VivoBook")]
    missing = {r["order_id"]: r["reason"] for r in enrich.orders_missing_dimension(orders, cur_c, cur_p).collect()}
    assert missing == {"o2": "product", "o3": "customer", "o4": "customer"}


def profiles_df(spark, rows):
    return spark.createDataFrame([(u, None if r == "DELETE" else (u, r), 0, i, t) for i, (u, r, t) in enumerate(rows)], SCHEMAS["user_profiles"])


def views_df(spark, rows):
    return spark.createDataFrame([(u, p, 0, i, t) for i, (u, p, t) in enumerate(rows)], SCHEMAS["page_views"])


def test_views_by_region_in_hopping_windows(spark):
    profiles = profiles_df(spark, [("Jason", "Asia", at(0)), ("ZhangSan", "Asia", at(0)), ("Chris", "NorthAmerica", at(0))])
    v = views_df(spark, [(u, "index.html", at(1, 30)) for u in ("Jason", "ZhangSan", "Chris")])
    counts = views.hopping_counts(views.views_with_region(v, profiles)).collect()
    got = sorted((r["region"], r["window_start"].minute, r["views"]) for r in counts)
    assert got == [("Asia", 0, 2), ("Asia", 1, 2), ("NorthAmerica", 0, 1), ("NorthAmerica", 1, 1)]


def test_view_on_a_window_boundary(spark):
    profiles = profiles_df(spark, [("u", "R", at(0))])
    v = views_df(spark, [("u", "/", at(1, 0))])
    starts = sorted(r["window_start"].minute for r in views.hopping_counts(views.views_with_region(v, profiles)).collect())
    assert starts == [0, 1]


def test_region_is_taken_as_of_the_view(spark):
    profiles = profiles_df(spark, [("u", "A", at(10)), ("u", "B", at(20)), ("u", "DELETE", at(30)), ("u", "C", at(40))])
    v = views_df(spark, [("u", "/", at(5)), ("u", "/", at(10)), ("u", "/", at(15)), ("u", "/", at(25)),
                         ("u", "/", at(35)), ("u", "/", at(45)), (None, "/", at(45)), ("nobody", "/", at(45))])
    got = [r["region"] for r in views.views_with_region(v, profiles).orderBy("offset").collect()]
    assert got == [None, "A", "A", "B", None, "C", None, None]


def test_asof_join_across_many_buckets_with_ties(spark):
    # changes hours apart, facts in buckets with and without changes, equal timestamps
    ch = spark.createDataFrame([("k", at(0), 0, 0, "v0"), ("k", at(0), 0, 1, "v1"), ("k", at(300), 1, 0, "v2")],
                               "key string, ts timestamp, partition int, offset long, value string")
    facts = spark.createDataFrame([("k", at(0)), ("k", at(120)), ("k", at(299)), ("k", at(300)), ("k", at(900)), ("j", at(900))],
                                  "key string, ts timestamp")
    got = [(r["ts"], r["v"]) for r in asof_join(facts, ch, "key", "key", "value", "v", bucket_seconds=3600).orderBy("key", "ts").collect()]
    assert [v for _, v in got] == [None, "v1", "v1", "v1", "v2", "v2"]


def plays_df(spark, rows):
    return spark.createDataFrame([(s, d, 0, i, t) for i, (s, d, t) in enumerate(rows)], SCHEMAS["plays"])


def songs_df(spark, rows):
    return spark.createDataFrame([(i, None if g == "DELETE" else (i, "album", "artist", n, g), 0, k, t)
                                  for k, (i, n, g, t) in enumerate(rows)], SCHEMAS["songs"])


def test_charts_for_twenty_one_songs(spark):
    genres = {**{i: "Punk" for i in range(1, 7)}, **{i: "Hip Hop" for i in (7, 8, 9, 10, 11, 14, 20, 21)},
              **{i: "Pop" for i in (12, 13, 15, 16, 17, 18, 19)}}
    songs = songs_df(spark, [(i, f"song{i}", g, at(0)) for i, g in genres.items()])
    plays = plays_df(spark, [(i, 40_000, at(1)) for i in range(1, 22) for _ in range(i)])
    counts = charts.song_play_counts(charts.plays_with_song(charts.chartable_plays(plays), songs))
    assert [r["song_id"] for r in charts.top_songs(counts).orderBy("rank").collect()] == [21, 20, 19, 18, 17]
    by_genre = {}
    for r in charts.genre_charts(counts).orderBy("genre", "rank").collect():
        by_genre.setdefault(r["genre"], []).append(r["song_id"])
    assert by_genre == {"punk": [6, 5, 4, 3, 2], "hip hop": [21, 20, 14, 11, 10], "pop": [19, 18, 17, 16, 15]}
    bottom = [r["song_id"] for r in charts.genre_charts(counts, ascending=True).filter("genre = 'punk'").orderBy("rank").collect()]
    assert bottom == [1, 2, 3, 4, 5]


def test_chart_edges(spark):
    songs = songs_df(spark, [(1, "a", "Pop", at(0)), (2, "b", "POP", at(0)), (3, "c", "pop ", at(0)),
                             (4, "old", "Rock", at(0)), (4, "new", "Rock", at(10))])
    plays = plays_df(spark, [(1, 30_000, at(1)), (2, 30_000, at(1)), (3, 29_999, at(1)), (3, None, at(1)),
                             (4, 60_000, at(5)), (4, 60_000, at(6)), (4, 60_000, at(11)), (9, 60_000, at(11))])
    counts = charts.song_play_counts(charts.plays_with_song(charts.chartable_plays(plays), songs))
    assert sorted((r["song_id"], r["name"], r["plays"]) for r in counts.collect()) == [(1, "a", 1), (2, "b", 1), (4, "new", 1), (4, "old", 2)]
    pop = [(r["rank"], r["song_id"]) for r in charts.genre_charts(counts).filter("genre = 'pop'").orderBy("rank").collect()]
    assert pop == [(1, 1), (2, 2)]
    top = [(r["song_id"], r["name"], r["plays"]) for r in charts.top_songs(counts).orderBy("rank").collect()]
    assert top[0] == (1, "a", 1) and (4, "new", 1) in top
    unmatched = {r["song_id"]: r["reason"] for r in charts.unmatched_plays(
        charts.plays_with_song(charts.chartable_plays(plays), songs), songs).collect()}
    assert unmatched == {9: "never"}


def test_changelog_delete_then_value(spark):
    log = spark.createDataFrame([("1", ("1", "a"), 0, 0, at(0)), ("1", None, 0, 1, at(1)), ("2", ("2", "b"), 0, 2, at(0)),
                                 ("2", None, 0, 3, at(1)), ("2", ("2", "c"), 0, 4, at(2))], SCHEMAS["shop_customers"])
    cur = {r["customer_id"]: r["customer"]["name"] for r in changelog.latest_by_key(log, "customer_id", "customer").collect()}
    assert cur == {"2": "c"}
    hist = [(r["customer_id"], r["version"], r["deleted"], r["valid_to"]) for r in
            changelog.version_history(log, "customer_id", "customer").orderBy("customer_id", "version").collect()]
    assert [h[:3] for h in hist] == [("1", 1, False), ("1", 2, True), ("2", 1, False), ("2", 2, True), ("2", 3, False)]


def test_kept_history_equals_one_made_at_once(spark, scratch):
    # One busy customer with records over many hours, one that later batches leave alone, and one without an id.
    rows = [("1", None if i % 4 == 3 else ("1", f"n{i // 2}"), i % 2, i, at(i * 25)) for i in range(24)]
    rows += [("2", ("2", "b"), 0, 90, at(100)), (None, (None, "c"), 0, 91, at(0)), (None, (None, "d"), 0, 92, at(30_000))]
    log = spark.createDataFrame(rows, SCHEMAS["shop_customers"])
    full = changelog.version_history(log, "customer_id", "customer")
    ordered = sorted((r for r in rows if r[0] == "1"), key=lambda r: (r[4], r[2], r[3]))
    got = full.where("customer_id = '1'").orderBy("version").collect()
    assert [(r.version, r.offset, r.deleted) for r in got] == [(n + 1, r[3], r[1] is None) for n, r in enumerate(ordered)]
    assert [r.valid_to for r in got] == [*[r.valid_from for r in got[1:]], None]
    steps = [at(-1), at(150), at(151), at(500), at(10**6)]
    for batch, (after, until) in enumerate(zip(steps, steps[1:])):
        for _ in range(1 + batch % 2):  # a repeated batch changes nothing
            changelog.merge_history(spark, f"{scratch}/history", log.where((F.col("ts") > after) & (F.col("ts") <= until)),
                                    "customer_id", "customer", batch)
    kept = changelog.read_history(spark, f"{scratch}/history")
    assert sorted(kept.select(*full.columns).collect(), key=str) == sorted(full.collect(), key=str)


def test_legs_self_transfer_and_resend(spark):
    rows = [("t1", "a", "a", 5.0, None, "CREATED", 0, 0, 0, at(0)), ("t2", "a", "EXTERNAL", 2.0, None, "CREATED", 0, 0, 1, at(0)),
            ("t2", "a", "EXTERNAL", 2.0, None, "CREATED", 0, 0, 2, at(1)), ("t3", "external", "b", None, None, "CREATED", 0, 0, 3, at(1))]
    tx = spark.createDataFrame(rows, SCHEMAS["transfers"])
    legs = ledger.split_legs(tx)
    assert sorted((r["tx_id"], r["leg"], r["account"]) for r in legs.collect()) == [
        ("t1", "credit", "a"), ("t1", "debit", "a"), ("t2", "debit", "a"), ("t2", "debit", "a")]
    assert {r["account"]: float(r["balance"]) for r in ledger.account_balances(legs).collect()} == {"a": -4.0}


def test_dead_letter_routes(spark):
    import struct
    raw = spark.createDataFrame([(b"100001", struct.pack(">d", 1.0)), (b"100002", struct.pack(">d", 1.0)),
                                 (b"100003", b"a"), (None, None)], "key binary, value binary")
    got = [(r["route"], r["attempts"]) for r in route_amounts(raw).collect()]
    assert got == [("clean", 1), ("business_dlt", 3), ("decode_dlt", 1), ("decode_dlt", 1)]


def test_running_balance_splits_hot_account_by_hour(spark):
    rows = [(f"t{i}", "hot", "b", 1.0, None, "CREATED", 0, i % 3, i, at(i * 7)) for i in range(40)]
    tx = spark.createDataFrame(rows, SCHEMAS["transfers"])
    st = ledger.running_balances(ledger.split_legs(tx)).filter("account = 'hot'").orderBy("ts").collect()
    assert [float(r["balance_after"]) for r in st] == [-(i + 1.0) for i in range(40)]
    assert all(float(r["balance_before"]) - float(r["balance_after"]) == 1.0 for r in st)


def test_statement_cuts_only_busy_accounts_by_hour(spark, scratch):
    # Made-up transfers: "hot" takes part in all; some have no amount or time, and the first come twice.
    others, rows = [*(f"q{i}" for i in range(60)), None, "External"], []
    for i in range(300):
        pair = ("hot", others[i % 62]) if i % 3 else (others[i % 62], "hot")
        rows.append((f"t{i}", *pair, None if i % 50 == 7 else i / 4, None, "CREATED", 0, i % 3, i, None if i % 40 == 9 else at(i * 7 % 301)))
    spark.createDataFrame(rows + rows[:40], SCHEMAS["transfers"]).write.parquet(f"{scratch}/transfers.parquet")
    busy = ledger.busy_accounts(spark.read.parquet(f"{scratch}/transfers.parquet"))
    assert "hot" in busy and len(busy) <= 32
    found = bank.running_balances(spark, scratch)
    all_cut = ledger.running_balances(ledger.split_legs(spark.createDataFrame(rows, SCHEMAS["transfers"])))
    columns = ["account", "partition", "offset", "leg", "balance_before", "balance_after"]
    plain = [sorted((*r[:4], float(r[4]), float(r[5])) for r in df.select(columns).collect()) for df in (found, all_cut)]
    assert plain[0] == plain[1] and len(plain[0]) > 500
