"""Music chart jobs over the play log and the songs changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import changelog, charts, royalties
from tallystream.operators.sketches import daily_quantiles, heavy_hitters
from tallystream.session import run_folder
from tallystream.sources.tables import distinct_records, read_table, records


def _with_song(spark: SparkSession, folder: str) -> DataFrame:
    # Copies of a play get the same song and copies of a song record change
    # nothing, so the lookup runs on the logs as read and copies are removed once,
    # from its output.
    plays = charts.chartable_plays(read_table(spark, folder, "plays"))
    return distinct_records(charts.plays_with_song(plays, read_table(spark, folder, "songs")))


def _counts(spark: SparkSession, folder: str) -> DataFrame:
    return charts.song_play_counts(_with_song(spark, folder))


def chartable_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of at least 30 seconds."""
    return records(spark, folder, "plays", F.col("duration") >= 30_000).select("partition", "offset", "song_id", "duration", "ts")


def plays_with_song(spark: SparkSession, folder: str) -> DataFrame:
    """Each chartable play with the song record current at its time."""
    return _with_song(spark, folder)


def song_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Chartable plays per song version."""
    return _counts(spark, folder)


def top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played songs."""
    return charts.top_songs(_counts(spark, folder))


def top_songs_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The five most played songs per genre."""
    return charts.genre_charts(_counts(spark, folder))


def bottom_songs_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """The five least played charted songs per genre."""
    return charts.genre_charts(_counts(spark, folder), ascending=True)


def music_charts(spark: SparkSession, folder: str) -> DataFrame:
    """All three charts in one table."""
    return charts.all_charts(_counts(spark, folder))


def genre_play_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and songs per genre."""
    return charts.genre_play_totals(_counts(spark, folder))


def current_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The current song catalogue."""
    cur = changelog.latest_by_key(records(spark, folder, "songs"), "id", "song")
    return cur.select("id", *[F.col(f"song.{c}").alias(c) for c in charts.SONG_FIELDS], "updated_at")


def daily_chart_history(spark: SparkSession, folder: str) -> DataFrame:
    """The overall top five at the end of each day."""
    return charts.daily_chart_history(_with_song(spark, folder))


def trending_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the five songs whose plays grew most."""
    return charts.trending_songs(_with_song(spark, folder))


def unmatched_plays_report(spark: SparkSession, folder: str) -> DataFrame:
    """Chartable plays that no chart counts, with the reason."""
    return charts.unmatched_plays(_with_song(spark, folder), records(spark, folder, "songs"))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of play duration per day."""
    return daily_quantiles(records(spark, folder, "plays"), "duration", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], "long")


def approx_heavy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs with at least 1% of all plays, in one bounded-memory pass."""
    return heavy_hitters(records(spark, folder, "plays"), "song_id", 0.01)


def song_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each version of every song with its validity and the plays counted under it."""
    plays = records(spark, folder, "plays", F.col("duration") >= 30_000)
    return charts.song_versions(plays, records(spark, folder, "songs"))


def artist_royalties_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Divide each month's royalty pool among artists by their plays. The table is written and
    then checked: if a month's amounts do not add up to the pool, the job fails."""
    path = f"{work or run_folder(spark, 'royalties')}/royalties"
    royalties.artist_royalties(_with_song(spark, folder)).write.mode("overwrite").parquet(path)
    paid = spark.read.parquet(path)
    wrong = royalties.unbalanced_months(paid).first()
    if wrong:
        raise RuntimeError(f"royalties of {wrong.month} add up to {wrong.paid}")
    return paid
