"""Monthly royalties: a fixed pool divided among artists by their counted plays, to the cent."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.columns import utc_day
from tallystream.operators.scan import bucketed_running

POOL = decimal.Decimal("100000.00")
SHARES = 1024  # a month's artists are summed up in so many places


def artist_royalties(with_song: DataFrame, pool: decimal.Decimal = POOL) -> DataFrame:
    """Per UTC month and artist, the plays and their part of the pool.

    A play belongs to the artist that its song had at the time; plays of songs without an
    artist form a row of their own, whose amount is held back. Artists stand in a fixed order,
    and each gets what the pool owes for all plays up to its own, in whole cents, less what
    those before it got. So every amount is less than a cent from the exact part, and a
    month's amounts add up to the pool."""
    plays = (with_song.where("song is not null")
             .groupBy(F.trunc(utc_day("ts"), "month").alias("month"), F.col("song.artist").alias("artist"))
             .agg(F.count("*").alias("plays")).withColumn("place", F.pmod(F.xxhash64("artist"), F.lit(SHARES))))
    months = plays.groupBy("month").agg(F.sum("plays").alias("all_plays"))
    upto = bucketed_running(plays, ["month"], "place", ["artist"], "plays", "upto").join(months, "month")
    cents = int(pool * 100)

    def owed(count: str) -> str:
        return f"cast(({count}) as decimal(20,0)) * {cents} div cast(all_plays as decimal(20,0))"

    return upto.select("month", "artist", "plays", F.expr(
        f"cast(({owed('upto')} - {owed('upto - plays')}) / 100bd as decimal(18,2))").alias("amount"))


def unbalanced_months(royalties: DataFrame, pool: decimal.Decimal = POOL) -> DataFrame:
    """Months whose amounts do not add up to the pool; there should be none."""
    return royalties.groupBy("month").agg(F.sum("amount").alias("paid")).where(F.col("paid") != F.lit(pool))
