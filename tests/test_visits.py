"""Visits from a stream of page views, against a plain pass over all of them. All views are made up."""

import datetime as dt
import random

from tallystream.operators.visits import join_pieces, sessions, view_pieces
from tallystream.session import run_folder
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming import store, visits

START = dt.datetime(2026, 3, 2, 23, tzinfo=dt.timezone.utc)
GAP = dt.timedelta(minutes=30)


def plain_visits(views):
    found = []
    for user in {v[0] for v in views} - {None}:
        last = None
        for _, page, *place in sorted((v for v in set(views) if v[0] == user), key=lambda v: (v[4], v[2], v[3])):
            at = place[2]
            if last is None or at - last > GAP:
                found.append((user, []))
            found[-1][1].append((at, page))
            last = at
    return sorted((user, v[0][0], v[-1][0], len(v), len({p for _, p in v}), v[0][1], v[-1][1]) for user, v in found)


def test_late_views_join_visits(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "CHANGES", 2)
    rng, work, views = random.Random(8), run_folder(spark, "t-visits"), []
    for batch in range(5):
        for i in range(40):
            # Whole multiples of ten minutes: many views at one time, and many pauses of exactly the gap.
            at = START + dt.timedelta(minutes=10 * rng.randrange(150))
            views.append((rng.choice(["a", "b", "B", None]), rng.choice("xyz"), i % 2, batch * 40 + i, at))
        new = views[-40:] + views[:5]  # and copies of the first ones
        spark.createDataFrame(new, SCHEMAS["page_views"]).coalesce(1).write.mode("append").parquet(f"{scratch}/page_views.parquet")
        visits.run_view_sessions(spark, scratch, work)
        got = [(r[0], *[t.astimezone(dt.timezone.utc) for t in r[1:3]], *r[3:]) for r in visits.read_view_sessions(spark, work).collect()]
        assert sorted(got) == plain_visits(views)


def test_views_without_a_time_or_a_page(spark):
    rows = [("a", "x", 0, 0, None), ("a", None, 0, 1, START), ("b", "x", 0, 2, START), ("b", None, 0, 3, START + GAP)]
    found = sessions(join_pieces(view_pieces(spark.createDataFrame(rows, SCHEMAS["page_views"]))))
    assert sorted(tuple(r[i] for i in (0, 3, 4, 5, 6)) for r in found.collect()) == [("a", 1, 0, None, None), ("b", 2, 1, "x", None)]


def test_joining_shuffles_views_twice(spark):
    """Once by half hour and once by visit; the other shuffles have one row per half hour of a user."""
    views = spark.createDataFrame([], SCHEMAS["page_views"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = join_pieces(view_pieces(views))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") <= 5
