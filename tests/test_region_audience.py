"""Regions' audiences from two streams: equal to a recount of everything, whatever came when.
All users and views are made up."""

import datetime as dt
import random

from tallystream.session import run_folder
from tallystream.sources.tables import SCHEMAS
from tallystream.streaming import audience, store

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def recount(profiles, views):
    latest = {}
    for user, profile, partition, offset, ts in profiles:
        latest[user] = max(latest.get(user, ((START, -1, -1), None)), ((ts, partition, offset), profile and profile[1]), key=lambda x: x[0])
    counts = {}
    for user, (_, region) in latest.items():
        n = len({v[2:4] for v in views if v[0] == user})
        if region is not None:
            old = counts.get(region, (0, 0, 0))
            counts[region] = (old[0] + 1, old[1] + (n > 0), old[2] + n)
    return counts


def test_moves_deletes_and_late_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(store, "CHANGES", 2)
    rng, work, profiles, views = random.Random(4), run_folder(spark, "t-audience"), [], []
    users = [*"abcdefgh", None]
    for batch in range(3):
        for i in range(15):
            at, user = START + dt.timedelta(minutes=rng.randrange(500)), rng.choice(users[:-1])
            profiles.append((user, rng.choice([None, (user, None), (user, "north"), (user, "south"), (user, "West ")]), 0, batch * 15 + i, at))
            views.append((rng.choice([*users, "nobody"]), "/", i % 2, batch * 15 + i, at))
        for name, rows in (("user_profiles", profiles), ("page_views", views)):
            new = rows[-15:] + rows[:3]  # and copies of the first records
            spark.createDataFrame(new, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        audience.run_region_audience(spark, scratch, work)
        found = {r.region: (r.users, r.active_users, r.views) for r in audience.read_region_audience(spark, work).collect()}
        assert found == recount(profiles, views)
