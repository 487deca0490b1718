"""Royalties: exact to the cent, whatever the plays. All plays but the last test's are made up."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from tallystream.operators.royalties import POOL, artist_royalties, unbalanced_months
from tallystream.plans import music

MAY = dt.datetime(2026, 5, 31, 23, 59, tzinfo=dt.timezone.utc)
SONG = "ts timestamp, song struct<artist:string>"


def check(rows):
    months = Counter()
    for r in rows:
        months[r.month] += r.plays
    assert {m: sum(r.amount for r in rows if r.month == m) for m in months} == dict.fromkeys(months, POOL)
    for r in rows:
        assert r.amount >= 0 and abs(r.amount - POOL * r.plays / months[r.month]) < Decimal("0.01")


def test_months_and_artists(spark):
    june = MAY + dt.timedelta(minutes=1)
    plays = [(MAY, ("a",)), (MAY, ("A",)), (MAY, (None,)), (june, ("a",)), (june, None)]
    rows = artist_royalties(spark.createDataFrame(plays, SONG)).collect()
    assert {(r.month.month, r.artist, r.plays) for r in rows} == {(5, "a", 1), (5, "A", 1), (5, None, 1), (6, "a", 1)}
    check(rows)


def test_many_artists_with_few_plays(spark):
    plays = spark.range(30_000).selectExpr("timestamp'2026-05-01 12:00:00' as ts", "struct(string(cast(sqrt(id) * 40 as int)) as artist) as song")
    rows = artist_royalties(plays).collect()
    check(rows)
    assert sorted(rows) == sorted(artist_royalties(plays.orderBy("song", "ts").repartition(3)).collect())


def test_missing_cents_are_noticed(spark):
    paid = spark.createDataFrame([(MAY.date(), POOL), (dt.date(2026, 6, 1), POOL - Decimal("0.01"))], "month date, amount decimal(18,2)")
    assert [r.month.month for r in unbalanced_months(paid).collect()] == [6]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_plays_add_up_to_the_charts(spark, data_root, which):
    folder = f"{data_root}/{which}"
    rows = music.artist_royalties_job(spark, folder).collect()
    check(rows)
    charts = music.song_play_counts(spark, folder).groupBy("artist").sum("plays").collect()
    plays = Counter()
    for r in rows:
        plays[r.artist] += r.plays
    assert plays == dict(map(tuple, charts))
