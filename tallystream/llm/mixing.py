"""Mixing sources to target weights.

Each source's documents are dealt into blocks. A mixture takes whole blocks, in an order
that a hash permutes, until the source's target is met; the last document is cut. The
block copies that all sources give are then divided among output shards by a splitting
tree: a node knows how many block copies of each source it holds and draws, without
replacement, how many of them go to its left half, which is a draw from the multivariate
hypergeometric distribution. The leaves say how many block copies each shard gets from
each source; shards then take disjoint runs of each source's permuted blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.llm.common import SPACES, WORD, join_by_digest, keep_row, read_corpus, saved

BLOCK_WORDS = 1_000_000
SHARD_BLOCKS = 16
DRAW_STEPS = (1 << 31) - 1  # a uniform draw is a hash modulo this prime


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2,
        seed: int = 0) -> DataFrame:
    """How much of each document a mixture takes, and which output shards get it.

    Sources in code point order, a null last, have the weights in turn. They share
    `share` times all words; no source gives more than `max_repeats` times its words, and
    what it cannot give is shared anew by weight. Returns a row per input row: `doc_id`,
    `size` (words), `source_size`, `target` (of its source), `taken` (words, repeats
    counted) and `draws` (an array of `shard` and `words`, one per copy). The same
    documents give the same mixture. Null and empty texts have no words and are never
    drawn. Without any words every target is 0. Other input columns are ignored."""
    sized = saved(_sized(docs).select("doc_id", "source", "size", "pick"))
    return _draw(sized, _block_plan(sized, weights, share, max_repeats, seed)).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d.words).alias("taken"), "draws")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                    max_repeats: float = 2, seed: int = 0) -> DataFrame:
    """The mixture itself, with the columns of `docs`: a row for each copy that `mix`
    draws, each shard's rows together and in a shuffled order. Where a source's target
    ends within a document, only the words up to there are in the text."""
    sized = _sized(docs)
    plan = _block_plan(saved(sized.select("doc_id", "source", "size", "pick")), weights, share, max_repeats, seed)
    rows = keep_row(docs, "doc_id", "text", "source")
    drawn = _draw(_sized(rows, "row"), plan).select("row", "size", "pick", F.posexplode("draws").alias("copy", "draw"))
    spaces = f"{SPACES}+"
    words = F.split(F.regexp_replace("row.text", f"^{spaces}", ""), spaces)
    cut = F.array_join(F.slice(words, 1, F.col("draw.words").cast("int")), " ")
    text = F.when(F.col("draw.words") < F.col("size"), cut).otherwise(F.col("row.text"))
    return (drawn.withColumn("row", F.col("row").withField("text", text))
            .repartition(F.col("draw.shard")).sortWithinPartitions("draw.shard", F.xxhash64(F.lit(seed), "copy", "pick"))
            .select("row.*"))


def _sized(docs: DataFrame, *more: str) -> DataFrame:
    """Documents with their number of words and a hash that places them at random."""
    return docs.select(*more, "doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("doc_id", "text").alias("pick"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float) -> DataFrame:
    """Add `target` to a table of `source` and `source_size`.

    With the sources ordered by how soon they run out (limit by weight), a source gives
    its limit if what is left to share, by weight, reaches it; the others share the rest."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(turn - 1, F.lit(len(weights))) + 1)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
             .withColumn("left", F.sum("source_size").over(everything) * F.lit(share)
                         - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             .withColumn("level", F.col("left") / F.sum("weight").over(onward)))
    full = F.col("limit") <= F.col("level") * F.col("weight")
    rest = F.max(F.when(~full, F.col("level"))).over(everything)
    return table.select("source", "source_size",
                        F.when(full, F.col("limit")).otherwise(rest * F.col("weight")).alias("target"))


def _block_plan(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float,
                seed: int) -> tuple[DataFrame, DataFrame]:
    """The sources with their targets, and the blocks with what is taken of each.

    A block has `whole` (times it is taken whole), `part` (words taken on top) and
    `shards` (one per copy, a partial one last)."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = saved(source_targets(sizes, weights, share, max_repeats)
                    .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.lit(BLOCK_WORDS))))
                    .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                                .otherwise(0).cast("long"))
                    .withColumn("rest", F.round("target").cast("long") - F.col("whole") * F.col("source_size")))
    words = (_in_blocks(sized, sources).groupBy("source", "block", "whole", "rest")
             .agg(F.sum("size").alias("words")).where("words > 0"))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "block"), "block")
    before = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = saved(words.select("source", "block", "whole", F.row_number().over(order).alias("number"),
                                F.greatest(F.lit(0), F.least("words", F.col("rest") - before)).alias("part")))
    copies = blocks.select("source", "block", "number", F.explode(F.expr(
        "filter(sequence(1L, whole + 1), c -> c <= whole or part > 0)")).alias("copy"))
    turn = F.row_number().over(Window.partitionBy("source").orderBy("copy", "number")).cast("long")
    copies = copies.select("source", "block", "copy", turn.alias("turn"))
    shards = (join_by_digest(copies.withColumn("key", _numbered("turn")),
                             split_quotas(copies.groupBy("source").agg(F.count("*").alias("quota")), seed)
                             .select(_numbered("turn").alias("key"), "shard"), "key", "inner")
              .groupBy(_numbered("block").alias("place")).agg(F.sort_array(F.collect_list(F.struct("copy", "shard"))).alias("copies")))
    parts = blocks.select(_numbered("block").alias("place"), "part")
    placed = parts.join(shards, "place").select("place", "part", F.col("copies.shard").alias("shards"))
    return sources, placed


def _numbered(number: str) -> Column:
    """One text for a source, null or not, and a number in it."""
    return F.concat(F.col(number).cast("string"), F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))


def _in_blocks(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents with their source's figures and their block of it."""
    return join_by_digest(sized.withColumn("key", F.col("source")), sources.withColumnRenamed("source", "key"), "key",
                          "inner").drop("key").withColumn("block", F.pmod("pick", F.col("blocks")))


def split_quotas(quotas: DataFrame, seed: int) -> DataFrame:
    """Deal each source's `quota` of block copies among shards of about SHARD_BLOCKS.

    Returns `source`, `turn` (1 to quota) and `shard`: each shard gets a run of turns of
    each source. A tree node holds one number per source, and no blocks."""
    total = quotas.agg(F.sum("quota")).first()[0] or 0
    nodes = quotas.agg(F.sort_array(F.collect_list(F.struct("source", "quota"))).alias("quotas")).select(
        F.lit(0).cast("long").alias("shard"), F.lit(max(1, -(-total // SHARD_BLOCKS))).cast("long").alias("width"),
        "quotas")
    width = max(1, -(-total // SHARD_BLOCKS))
    while width > 1:
        nodes = _halve(nodes, seed)
        width = -(-width // 2)
        nodes = nodes.repartition("shard")
    leaves = nodes.select("shard", F.explode("quotas").alias("q")).select("shard", "q.source", "q.quota").where("quota > 0")
    end = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    return leaves.withColumn("end", end).select("source", "shard", F.explode(F.expr("sequence(end - quota + 1, end)")).alias("turn"))


def _halve(nodes: DataFrame, seed: int) -> DataFrame:
    """Split every node's shards in two and draw what each source sends to the left ones."""
    size = F.aggregate("quotas", F.lit(0).cast("long"), lambda n, q: n + q.quota)
    left_width = F.floor(F.col("width") / 2).cast("long")
    nodes = nodes.withColumn("size", size).withColumn("left_width", left_width)
    draws = F.floor(F.col("size") * F.col("left_width") / F.col("width")).cast("long")

    def urn(left: Column, draws: Column, found: Column) -> Column:
        return F.struct(left.alias("left"), draws.alias("draws"), found.alias("found"))

    def one(state: Column, _: Column) -> Column:
        """One block copy leaves the urn: does it go left?"""
        chance = F.pmod(F.xxhash64(F.lit(seed), "shard", "width", state.left), F.lit(DRAW_STEPS))
        hit = F.when(chance * state.left < state.draws * F.lit(float(DRAW_STEPS)), 1).otherwise(0).cast("long")
        return urn(state.left - 1, state.draws - hit, state.found + hit)

    def source(state: Column, q: Column) -> Column:
        steps = F.when(q.quota > 0, F.sequence(F.lit(1).cast("long"), q.quota)).otherwise(F.array().cast("array<bigint>"))
        after = F.aggregate(steps, urn(state.left, state.draws, F.lit(0).cast("long")), one)
        return F.struct(after.left.alias("left"), after.draws.alias("draws"),
                        F.concat(state.taken, F.array(after.found)).alias("taken"))

    start = F.struct(F.col("size").alias("left"), draws.alias("draws"), F.array().cast("array<bigint>").alias("taken"))
    nodes = nodes.withColumn("taken", F.aggregate("quotas", start, source, lambda state: state.taken))

    def half(first: Column, width: Column, count) -> Column:
        quotas = F.zip_with("quotas", "taken", lambda q, t: F.struct(q.source.alias("source"), count(q, t).alias("quota")))
        return F.struct(first.alias("shard"), width.alias("width"), quotas.alias("quotas"))

    halves = F.filter(F.array(half(F.col("shard"), F.col("left_width"), lambda q, t: t),
                              half(F.col("shard") + F.col("left_width"), F.col("width") - F.col("left_width"),
                                   lambda q, t: q.quota - t)), lambda h: h.width > 0)
    return nodes.select(F.inline(F.when(F.col("width") > 1, halves).otherwise(
        F.array(half(F.col("shard"), F.col("width"), lambda q, t: q.quota)))))


def _draw(sized: DataFrame, plan: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Give every document its `draws`: one for each whole copy, then one for the words
    that a partial copy of its block takes of it."""
    sources, blocks = plan
    rows = _in_blocks(sized, sources)
    rows = rows.withColumn("place", _numbered("block")).join(blocks, "place", "left")
    order = Window.partitionBy("place").orderBy("pick", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(order), F.lit(0))
    rows = rows.withColumn("more", F.greatest(F.lit(0), F.least("size", F.col("part") - before)))
    draws = F.transform("shards", lambda shard, i: F.struct(
        shard.alias("shard"), F.when(i < F.col("whole"), F.col("size")).otherwise(F.col("more")).alias("words")))
    return rows.withColumn("draws", F.coalesce(F.filter(draws, lambda d: d.words > 0),
                                               F.array().cast("array<struct<shard:bigint,words:bigint>>")))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed with source weights 5, 2, 1, to 1.5 times their words."""
    return mix(read_corpus(spark, folder, "documents"))
