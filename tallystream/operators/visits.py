"""Visits: a user's page views with no pause longer than a gap between them.

Visits are kept in pieces, one row per visit and page: the page's first and last view in the
visit, and its number of views. A single view is such a piece as well, so `join_pieces` both
finds visits among views and joins the visits of earlier views with those of later ones, in
any order.

Time is cut into slots as long as the gap. What a user views within one slot belongs to one
visit, so a visit is known by its user and the slot it starts in. Only a row per slot, not per
view, is compared over a user's whole history, as one user may have a large share of all views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.columns import slot_start

GAP = dt.timedelta(minutes=30)
PLACE = "struct<ts:timestamp,partition:int,offset:long>"
# `start` is any time in the slot that the visit starts in.
PIECES = f"user_id string, start timestamp, page string, first {PLACE}, last {PLACE}, views long"


def view_pieces(views: DataFrame) -> DataFrame:
    """Each view as a visit of its own. Views without a user or a time belong to no visit."""
    place = F.struct("ts", "partition", "offset")
    return views.where("user_id is not null and ts is not null").select(
        "user_id", F.col("ts").alias("start"), "page", place.alias("first"), place.alias("last"), F.lit(1).cast("long").alias("views"))


def _continued(pieces: DataFrame, gap: dt.timedelta) -> DataFrame:
    """The slots whose views continue a visit from an earlier slot, `joined`."""
    slots = pieces.groupBy("user_id", "start").agg(F.min("first.ts").alias("begin"), F.max("last.ts").alias("end"))
    in_order = Window.partitionBy("user_id").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("begin") > reached + F.lit(gap))
    return (slots.withColumn("opens", F.when(apart, F.col("start")))
            .select("user_id", "start", F.max("opens").over(in_order).alias("joined")).where("joined < start"))


def join_pieces(pieces: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Join pieces of visits that lie no more than the gap apart; one row per visit and page."""
    pieces = pieces.withColumn("start", slot_start("start", gap))
    return (pieces.join(_continued(pieces, gap), ["user_id", "start"], "left")
            .groupBy("user_id", F.coalesce("joined", "start").alias("start"), "page")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views")))


def sessions(joined: DataFrame) -> DataFrame:
    """One row per visit, from pieces that `join_pieces` returned."""
    return joined.groupBy("user_id", "start").agg(
        F.min("first.ts").alias("session_start"), F.max("last.ts").alias("session_end"), F.sum("views").alias("views"),
        F.count("page").alias("pages"), F.min_by("page", "first").alias("entry_page"),
        F.max_by("page", "last").alias("exit_page")).drop("start")
