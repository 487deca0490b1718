"""Music charts: chartable plays, play counts per song version, and top/bottom
five charts overall and per genre.

A play counts for the song record current at the time of the play, so editing a
song (a rename, a genre change) starts a new count. A chart holds one entry per
song id: the version played last (ties: more plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.columns import utc_day
from tallystream.operators.asof import asof_join
from tallystream.operators.changelog import version_history

SONG_FIELDS = ["album", "artist", "name", "genre"]


def chartable_plays(plays: DataFrame, min_ms: int = 30_000) -> DataFrame:
    """Plays lasting at least `min_ms` milliseconds (null durations dropped)."""
    return plays.filter(F.col("duration") >= min_ms)


def plays_with_song(chartable: DataFrame, songs: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each play with the song record current at its time (null if none or deleted)."""
    return asof_join(chartable.select("partition", "offset", "song_id", "ts"), songs,
                     "song_id", "id", "song", "song", bucket_seconds)


def song_versions(chartable: DataFrame, songs: DataFrame) -> DataFrame:
    """Every record of the songs changelog as a version: its validity, the plays counted under
    it, and whether it starts a count (an edit back to an earlier value goes on with that one's)."""
    first = F.struct("ts", "partition", "offset")
    history = version_history(songs, "id", "song").withColumn(
        "__first", F.min(F.struct(F.col("valid_from").alias("ts"), "partition", "offset")).over(Window.partitionBy("id", "song")))
    tagged = songs.withColumn("place", F.when(F.col("song").isNotNull(), first))
    plays = (asof_join(chartable.select("song_id", "ts"), tagged, "song_id", "id", "place", "place")
             .filter("place is not null").groupBy(F.col("song_id").alias("id"), "place.partition", "place.offset")
             .agg(F.count("*").alias("plays")))
    started = ~F.col("deleted") & (F.col("__first") == F.struct(F.col("valid_from").alias("ts"), "partition", "offset"))
    return history.join(plays, ["id", "partition", "offset"], "left").select(
        "id", "version", "song", "valid_from", "valid_to", F.coalesce("plays", F.lit(0)).alias("plays"), started.alias("starts_count"))


def song_play_counts(with_song: DataFrame) -> DataFrame:
    """Plays and last play time per distinct song record value."""
    return (with_song.filter(F.col("song").isNotNull())
            .groupBy(F.col("song.id").alias("song_id"), *[F.col(f"song.{c}").alias(c) for c in SONG_FIELDS])
            .agg(F.count(F.lit(1)).alias("plays"), F.max("ts").alias("last_play")))


def _latest_version(counts: DataFrame, chart_cols: list[str]) -> DataFrame:
    """Per chart and song id, the version with the latest last play (ties: more plays)."""
    keep = F.max_by(F.struct("plays", "name"), F.struct("last_play", "plays"))
    return (counts.groupBy(*chart_cols, "song_id").agg(keep.alias("__v"))
            .select(*chart_cols, "song_id", F.col("__v.plays").alias("plays"), F.col("__v.name").alias("name")))


def ranked(df: DataFrame, part: list[str], order: list, k: int) -> DataFrame:
    """Rows ranked 1..k per partition (Spark keeps k rows per task per group
    before the shuffle)."""
    w = Window.partitionBy(*part).orderBy(*order) if part else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def top_songs(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most played songs overall (plays descending, then song id)."""
    latest = _latest_version(counts, [])
    top = latest.orderBy(F.desc("plays"), F.asc("song_id")).limit(k)
    return ranked(top, [], [F.desc("plays"), F.asc("song_id")], k).select("rank", "song_id", "name", "plays")


def genre_charts(counts: DataFrame, k: int = 5, ascending: bool = False) -> DataFrame:
    """Top (or bottom) k songs per lower-cased genre; null genres join no chart."""
    g = counts.filter(F.col("genre").isNotNull()).withColumn("genre", F.lower("genre"))
    latest = _latest_version(g, ["genre"])
    order = [F.asc("plays") if ascending else F.desc("plays"), F.asc("song_id")]
    return ranked(latest, ["genre"], order, k).select("genre", "rank", "song_id", "plays")


def all_charts(counts: DataFrame, k: int = 5) -> DataFrame:
    """The three charts in one table: (chart, kind, rank, song_id, plays)."""
    overall = top_songs(counts, k).select(F.lit("all").alias("chart"), F.lit("top").alias("kind"), "rank", "song_id", "plays")
    top = genre_charts(counts, k).select(F.col("genre").alias("chart"), F.lit("top").alias("kind"), "rank", "song_id", "plays")
    bottom = genre_charts(counts, k, ascending=True).select(F.col("genre").alias("chart"), F.lit("bottom").alias("kind"), "rank", "song_id", "plays")
    return overall.unionByName(top).unionByName(bottom)


def genre_play_totals(counts: DataFrame) -> DataFrame:
    """Plays and distinct songs per lower-cased genre; a song's plays stay with the
    genre it had when played."""
    return (counts.filter(F.col("genre").isNotNull())
            .groupBy(F.lower("genre").alias("genre"))
            .agg(F.sum("plays").cast("long").alias("plays"), F.count_distinct("song_id").alias("songs")))


def daily_chart_history(with_song: DataFrame, k: int = 5) -> DataFrame:
    """The overall top-k chart as it stood at the end of each UTC day.

    A song's chart value only changes on days it is played, so per song and play
    day the value (plays of its latest-played version up to that day) is computed
    once and held until the song's next play day; the rank per day keeps k rows
    per task before shuffling."""
    p = with_song.filter(F.col("song").isNotNull()).withColumn("day", utc_day("ts"))
    # The chart is sampled through the last day holding any chartable play.
    all_days = with_song.select(utc_day("ts").alias("day"))
    per_version_day = (p.groupBy("song_id", "song", "day")
                       .agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("last")))
    wv = Window.partitionBy("song_id", "song").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_version_day.withColumn("cum", F.sum("n").over(wv))
    per_song_day = (cum.groupBy("song_id", "day")
                    .agg(F.max_by("cum", F.struct("last", "cum")).alias("plays")))
    last_day = all_days.agg(F.max("day").alias("__last")).withColumn("__j", F.lit(1))
    ws = Window.partitionBy("song_id").orderBy("day")
    held = (per_song_day.withColumn("__next", F.lead("day").over(ws))
            .withColumn("__j", F.lit(1))
            # one row: the last day of the data (a global aggregate, safe to broadcast)
            .join(F.broadcast(last_day), "__j")
            .withColumn("__until", F.coalesce(F.date_sub("__next", 1), F.col("__last")))
            .select("song_id", "plays", F.explode(F.sequence("day", "__until")).alias("day")))
    return ranked(held, ["day"], [F.desc("plays"), F.asc("song_id")], k).select("day", "rank", "song_id", "plays")


def trending_songs(with_song: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k songs whose plays grew most against the previous day."""
    daily = (with_song.filter(F.col("song").isNotNull())
             .groupBy("song_id", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("plays")))
    prev = daily.select("song_id", F.date_add("day", 1).alias("day"), F.col("plays").alias("__prev"))
    grown = (daily.join(prev, ["song_id", "day"], "left")
             .withColumn("growth", F.col("plays") - F.coalesce("__prev", F.lit(0))))
    return ranked(grown, ["day"], [F.desc("growth"), F.asc("song_id")], k).select("day", "rank", "song_id", "plays", "growth")


def unmatched_plays(with_song: DataFrame, songs: DataFrame) -> DataFrame:
    """Chartable plays that no chart counts, per song id, with the reason: the id
    was never in the catalogue, the plays came before its first record, or it
    was deleted."""
    lost = with_song.filter(F.col("song").isNull()).groupBy("song_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min("ts").alias("__first_play"))
    cat = songs.groupBy(F.col("id").alias("song_id")).agg(
        F.min("ts").alias("__first_rec"), F.max(F.col("song").isNull().cast("int")).alias("__has_delete"))
    j = lost.join(cat, "song_id", "left")
    reason = (F.when(F.col("__first_rec").isNull(), F.lit("never"))
              .when((F.col("__first_rec") > F.col("__first_play")) & (F.col("__has_delete") == 0), F.lit("later"))
              .otherwise(F.lit("deleted")))
    return j.select("song_id", "plays", reason.alias("reason"))
