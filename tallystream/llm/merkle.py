"""A Merkle manifest of a dataset: one digest for all of it, and for every row a proof that
ties it to that digest.

The rows of each source form a tree whose nodes hash up to three digests each; the sources'
top digests form one more tree. A node is known by its level (0: the leaves) and its place
there. A run of neighbouring leaves needs few nodes from elsewhere: at each level at most
the siblings at its two ends. So each task works out that small union for its leaves, gets
those digests once, derives every node above its leaves itself and writes out each leaf's
own proof from them (an octopus multiproof, taken apart again where it is made).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystream.llm.common import keep_row, record_batch, saved, schema_of

ARITY = 3
BLOCK_LEVELS = 7
BLOCK = ARITY ** BLOCK_LEVELS  # neighbouring leaves, or nodes of one level, that a task handles together

PROOF = "array<struct<left:string,right:string>>"
NODE = "tree string, level int, place long, digest string, top boolean"


def field_text(column: str | Column) -> Column:
    """A value as its length in UTF-8 bytes, a colon and the value itself; a null as `-`."""
    value = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def leaf_digest(*columns: str | Column) -> Column:
    """The digest of a row: SHA-256 of its fields one after another, in hexadecimal."""
    return F.sha2(F.concat(*map(field_text, columns)), 256)


def proof_digest(proof: str | Column) -> Column:
    """SHA-256 of a proof's digests in order, to compare proofs by."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.left, step.right)), ""), 256)


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that follows from a leaf and its proof. The row is unchanged if and only if
    this is the manifest's root."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step.left, below, step.right), 256))


def parents(digests: list[str]) -> list[str]:
    """The nodes above a level's digests, whose first is the first of its run."""
    return [hashlib.sha256("".join(digests[i:i + ARITY]).encode()).hexdigest() for i in range(0, len(digests), ARITY)]


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """Level and place of the nodes that the proofs for leaves `first` to `last` need besides
    those that follow from these leaves, in a tree of `size` leaves."""
    level = 0
    while size > 1:
        start, end = first - first % ARITY, min(last - last % ARITY + ARITY, size)
        yield from ((level, place) for place in (*range(start, first), *range(last + 1, end)))
        first, last, size, level = first // ARITY, last // ARITY, -(-size // ARITY), level + 1


def expand_proofs(first: int, leaves: list[str], size: int, given: dict[tuple[int, int], str]
                  ) -> tuple[list[list[tuple[str, str]]], str]:
    """For each level up to the root, the digests left and right of every own node there, and
    the root. `given` has the digests of `missing_nodes`."""
    levels, own, level = [], leaves, 0
    while size > 1:
        last = first + len(own) - 1
        start, end = first - first % ARITY, min(last - last % ARITY + ARITY, size)
        row = [*(given[level, p] for p in range(start, first)), *own, *(given[level, p] for p in range(last + 1, end))]
        steps = []
        for at in range(first - start, first - start + len(own)):
            run = at - at % ARITY
            steps.append(("".join(row[run:at]), "".join(row[at + 1:run + ARITY])))
        levels.append(steps)
        own, first, size, level = parents(row), first // ARITY, -(-size // ARITY), level + 1
    return levels, own[0]


def placed(leaves: DataFrame) -> DataFrame:
    """Give each leaf its `place` in its tree and the tree's `size`.

    `leaves` has `tree`, `key`, `digest` and others. Leaves ascend by key, then digest. They
    are sorted by range over all tasks, so a large tree is spread over many; a small table of
    the trees' counts per task gives the places at which each task's run of a tree starts."""
    order = ["tree", "key", "digest"]
    task = F.shiftright("row_number", 33)
    rows = leaves.withColumn("spread", F.monotonically_increasing_id())  # splits rows that are equal
    rows = saved(rows.repartitionByRange(*order, "spread").sortWithinPartitions(*order).drop("spread")
                 .withColumn("row_number", F.monotonically_increasing_id()))
    tree = Window.partitionBy("run_tree")
    runs = rows.groupBy(F.col("tree").alias("run_tree"), task.alias("run_task")).agg(
        F.count("*").alias("count"), F.min("row_number").alias("start"))
    runs = runs.select("run_tree", "run_task", F.sum("count").over(tree).alias("size"),
                       (F.sum("count").over(tree.orderBy("run_task")) - F.col("count") - F.col("start")).alias("shift"))
    same = F.col("tree").eqNullSafe(F.col("run_tree")) & (task == F.col("run_task"))
    return rows.join(runs, same).withColumn("place", F.col("row_number") + F.col("shift")).drop(
        "run_tree", "run_task", "shift", "row_number")


def upper_nodes(leaves: DataFrame) -> DataFrame:
    """The nodes of all trees that more than one block of leaves needs, and every tree's top.

    Each pass puts BLOCK_LEVELS levels on top of the nodes so far, a block of neighbours at a time."""
    schema = schema_of(NODE)

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        digests, place = table["digest"].to_pylist(), table["place"][0].as_py()
        tree, level, size = (table[c][0].as_py() for c in ("tree", "level", "size"))
        base, rows = level, []
        while size > 1 and level < base + BLOCK_LEVELS:
            digests, place, size, level = parents(digests), place // ARITY, -(-size // ARITY), level + 1
            if level > BLOCK_LEVELS:
                rows += [(tree, level, place + i, d, size == 1) for i, d in enumerate(digests)]
        if level <= BLOCK_LEVELS:
            rows = [(tree, level, place, digests[0], size == 1)]
        return pa.Table.from_batches([record_batch(rows, schema)])

    def grown(nodes: DataFrame) -> DataFrame:
        return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK)).applyInArrow(grow, schema)

    sizes = leaves.groupBy("tree").agg(F.max("size").alias("size"))
    most = sizes.agg(F.max("size")).first()[0] or 0
    nodes = made = saved(grown(leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")))
    base = BLOCK_LEVELS
    while ARITY ** base < most:
        counts = sizes.select(F.col("tree").alias("of"), F.ceil(F.col("size") / ARITY ** base).alias("size"))
        open_nodes = made.where((F.col("level") == base) & ~F.col("top")).join(counts, F.col("tree").eqNullSafe(F.col("of")))
        made = saved(grown(open_nodes.select("tree", "level", "place", "size", "digest")))
        nodes, base = nodes.union(made), base + BLOCK_LEVELS
    return nodes


def proofs(leaves: DataFrame, nodes: DataFrame, above: DataFrame | None = None) -> DataFrame:
    """Each leaf's `row` with `subroot` (its tree's top), `root` and `proof`.

    `leaves` comes from `placed`, `nodes` from `upper_nodes`. `above` has the `root` and
    `proof` of each `tree` among the trees; without it a tree's top is the root."""
    union = schema_of("block_tree string, block long, at_level int, at_place long")

    def unions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield record_batch([(r["block_tree"], r["block"], *node) for r in batch.to_pylist() for node in missing_nodes(
                r["block"] * BLOCK, min(r["block"] * BLOCK + BLOCK, r["size"]) - 1, r["size"])], union)

    leaves = leaves.withColumn("block", F.floor(F.col("place") / BLOCK))
    blocks = leaves.groupBy(F.col("tree").alias("block_tree"), "block").agg(F.max("size").alias("size"))
    here = (F.col("tree").eqNullSafe(F.col("block_tree")) & (F.col("level") == F.col("at_level"))
            & (F.col("place") == F.col("at_place")))
    given = blocks.mapInArrow(unions, union).join(nodes, here).select(
        "block_tree", "block", F.struct("level", "place", "digest").alias("node"), F.lit(None).cast("string").alias("root"),
        F.lit(None).cast(PROOF).alias("proof"))
    if above is not None:
        above = above.select(F.col("tree").alias("of"), "root", "proof")
        given = given.unionByName(blocks.join(above, F.col("block_tree").eqNullSafe(F.col("of"))).select(
            "block_tree", "block", "root", "proof"), allowMissingColumns=True)
    schema = StructType([leaves.schema["row"], *schema_of(f"subroot string, root string, proof {PROOF}")])
    return (leaves.groupBy("tree", "block").cogroup(given.groupBy("block_tree", "block"))
            .applyInArrow(_expand_block, schema))


def _expand_block(leaves: pa.Table, given: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("place")
    first, size, count = leaves["place"][0].as_py(), leaves["size"][0].as_py(), len(leaves)
    rest = given.to_pylist()
    nodes = {(n["level"], n["place"]): n["digest"] for n in (r["node"] for r in rest) if n}
    levels, subroot = expand_proofs(first, leaves["digest"].to_pylist(), size, nodes)
    above = next((r for r in rest if r["root"] is not None), {"root": subroot, "proof": []})

    def side(number: int, name: str) -> pa.Array:
        """One side of all steps, each leaf's from its own level up."""
        by_level = [[steps[place // ARITY ** level - first // ARITY ** level][number] for place in range(first, first + count)]
                    for level, steps in enumerate(levels)] + [[step[name]] * count for step in above["proof"]]
        return pa.array([text for texts in zip(*by_level) for text in texts], pa.string())

    height = len(levels) + len(above["proof"])
    steps = pa.StructArray.from_arrays([side(0, "left"), side(1, "right")], ["left", "right"])
    return pa.table({"row": leaves["row"], "subroot": [subroot] * count, "root": [above["root"]] * count,
                     "proof": pa.ListArray.from_arrays(pa.array([i * height for i in range(count + 1)], pa.int32()), steps)})


def manifest(rows: DataFrame) -> DataFrame:
    """Prove each row of a dataset.

    `rows` has `source`, `doc_id` and `leaf` (see `leaf_digest`) and any others. Returns them
    with `subroot` (the digest of the row's source), `root` (the digest of the dataset)
    and `proof`: from the leaf up, the digests to the left and right of the own one, which
    `folded` checks. Leaves ascend by doc_id within their source, sources by their UTF-8
    bytes, nulls first; leaves with equal ids ascend by digest, so that repeated rows have
    proofs of their own. An empty table gives an empty manifest."""
    leaves = placed(keep_row(rows, "source", "doc_id", "leaf").toDF("row", "tree", "key", "digest"))
    nodes = upper_nodes(leaves)
    tops = nodes.where("top").select(F.struct(F.col("tree").alias("source")).alias("row"), F.lit("").alias("tree"),
                                     F.col("tree").alias("key"), "digest")
    sources = placed(tops)
    above = proofs(sources, upper_nodes(sources)).select(F.col("row.source").alias("tree"), "root", "proof")
    return proofs(leaves, nodes, above).select("row.*", "subroot", "root", "proof")
