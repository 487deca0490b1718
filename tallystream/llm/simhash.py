"""Near-duplicate documents by SimHash fingerprints a few bits apart.

The search follows the general pigeonhole principle. The fingerprint's bits are
grouped into parts, correlated bits together. If every part i has a threshold t_i >= -1
and the thresholds sum to `max_distance` - parts + 1, then two fingerprints within
`max_distance` bits differ by at most t_i bits in at least one part i. So it is enough to
look up, part by part, the values at most t_i bits away. Number of parts and thresholds
come from dynamic programming over the expected numbers of look-ups and candidates,
which follow from bit statistics of all fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.llm.common import join_by_digest, keep_row, map_values, read_corpus, record_batch, saved, schema_of
from tallystream.llm.components import connected_components

BITS = 64
SEED = 42
# What comparing one candidate pair costs, in look-ups: a look-up is a row that is shuffled and sorted.
PAIR_COST = 0.1


def fingerprint(text: str | None, words: int = 3) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    A bit is set if it is set in more than half of the shingles' hashes, repeats counted.
    A text with fewer words than a shingle counts as one shingle; a text without words,
    or a null, has fingerprint 0."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    shingles = list(map(b" ".join, zip(*[tokens[i:] for i in range(words)]))) or [b" ".join(tokens)]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(shingles), 50_000):
        part = shingles[i:i + 50_000]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in part), "<u8", len(part))
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(shingles), bitorder="little").view("<i8")[0])


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of `max_distance` bits or fewer.

    Returns a row per input row: `doc_id`, `fingerprint` (16 hexadecimal digits),
    `component_id` (the smallest doc_id reachable, its own included) and `text_key` (a hash
    of the text, which tells apart rows that share a doc_id). Null and empty texts have
    fingerprint 0 and are linked like any other. Rows with a null doc_id take part;
    a group of only such rows has a null component_id. Other input columns are ignored."""
    code = map_values(lambda text: fingerprint(text, words), "long")
    prints = saved(docs.select("doc_id", F.xxhash64("text").alias("text_key"), code("text").alias("code")))
    codes = saved(prints.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(close_codes(codes.select("code"), max_distance))
    ids = codes.join(roots.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("root", "code").alias("root"))
    groups = ids.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = join_by_digest(ids.select("code", "root"), groups, "root").select("code", "component_id")
    return join_by_digest(prints, ids, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3) -> DataFrame:
    """The documents with one row of each near-duplicate group: that with the smallest
    doc_id (a repeated or missing id: the smallest text hash with it)."""
    found = near_duplicates(docs, words, max_distance)
    first = (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
             .groupBy("component_id").agg(F.min("text_key").alias("keep_key"))
             .withColumnRenamed("component_id", "keep_id"))
    rows = keep_row(docs, "doc_id").withColumn("text_key", F.xxhash64("row.text"))
    kept = rows.join(first, (F.col("text_key") == F.col("keep_key")) & F.col("doc_id").eqNullSafe(F.col("keep_id")),
                     "left_semi")
    return kept.dropDuplicates(["text_key", "doc_id"]).select("row.*")


def close_codes(codes: DataFrame, max_distance: int) -> DataFrame:
    """All pairs (`a`, `b`), a < b, of distinct fingerprints at most `max_distance` bits
    apart. A pair may come more than once. `codes` has one row per fingerprint."""
    count, joint = bit_statistics(codes)
    probes = []
    for number, (bits, limit) in enumerate(plan_search(count, joint, max_distance)):
        mask = sum(1 << b for b in bits)
        probes += [(number, _signed(mask), _signed(sum(1 << b for b in flips)))
                   for near in range(limit + 1) for flips in combinations(bits, near)]
    look_up = F.explode(F.array(*[F.struct(*map(F.lit, p)) for p in probes]))
    places = F.explode(F.array(*[F.struct(*map(F.lit, p[:2])) for p in probes if p[2] == 0]))
    wanted = codes.select(F.col("code").alias("a"), look_up.alias("p")).select(
        "a", F.col("p.col1").alias("part"),
        F.col("a").bitwiseXOR(F.col("p.col3")).bitwiseAND(F.col("p.col2")).alias("value"))
    index = codes.select(F.col("code").alias("b"), places.alias("p")).select(
        "b", F.col("p.col1").alias("part"), F.col("b").bitwiseAND(F.col("p.col2")).alias("value"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return wanted.join(index, (wanted.part == index.part) & (wanted.value == index.value) & near).select("a", "b")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bit_statistics(codes: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each two bits how many fingerprints have both set."""
    schema = schema_of("count long, joint array<long>")

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, joint = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total, joint = total + len(bits), joint + bits.T @ bits
        yield record_batch([(total, joint.astype(np.int64).ravel().tolist())], schema)

    sums = (codes.mapInArrow(count_batches, schema).select("count", F.posexplode("joint"))
            .groupBy("pos").agg(F.sum("count").alias("count"), F.sum("col").alias("n")).collect())
    joint = np.zeros(BITS * BITS)
    for row in sums:
        joint[row.pos] = row.n
    return (sums[0]["count"] if sums else 0), joint.reshape(BITS, BITS)


def plan_search(count: int, joint: np.ndarray, max_distance: int) -> list[tuple[list[int], int]]:
    """The parts to look up, each as its bits and its threshold, at the least expected cost."""
    order = correlated_order(count, joint)
    best, plan = math.inf, []
    for parts in range(1, max_distance + 2):
        cuts = [round(i * BITS / parts) for i in range(parts + 1)]
        groups = [order[a:b] for a, b in zip(cuts, cuts[1:])]
        # cheapest[s]: the least cost of thresholds for the groups so far that sum to s
        cheapest = {0: (0.0, [])}
        for bits in groups:
            shares = agreement(count, joint, bits, max_distance)
            options = [(-1, 0.0)] + [
                (t, count * (1 + sum(math.comb(len(bits), k) for k in range(t + 1)))
                 + PAIR_COST * count ** 2 * shares[t]) for t in range(max_distance + 1)]
            longer: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, limits) in cheapest.items():
                for t, more in options:
                    if cost + more < longer.get(total + t, (math.inf,))[0]:
                        longer[total + t] = (cost + more, [*limits, t])
            cheapest = longer
        cost, limits = cheapest[max_distance - parts + 1]
        if cost < best or not plan:
            best, plan = cost, [(g, t) for g, t in zip(groups, limits) if t >= 0]
    return plan


def correlated_order(count: int, joint: np.ndarray) -> list[int]:
    """The bits in an order that puts each next to the free bit it correlates with most."""
    share = joint / max(count, 1)
    p = np.diag(share)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    strength = np.abs(share - np.outer(p, p)) / np.outer(spread, spread)
    order = [0]
    while len(order) < BITS:
        free = [b for b in range(BITS) if b not in order]
        order.append(max(free, key=lambda b: strength[order[-1], b]))
    return order


def agreement(count: int, joint: np.ndarray, bits: list[int], most: int) -> list[float]:
    """The expected share of fingerprint pairs that differ in at most 0, 1, ... `most` of
    `bits`. Each bit's agreement depends on that of the bit before it (a Markov chain)."""
    share = joint / max(count, 1)
    same = lambda b: share[b, b] ** 2 + (1 - share[b, b]) ** 2
    agree, differ = np.zeros(most + 2), np.zeros(most + 2)  # by number of differing bits so far
    agree[0], differ[1] = same(bits[0]), 1 - same(bits[0])
    for a, b in zip(bits, bits[1:]):
        p11 = share[a, b]
        cells = np.array([p11, share[a, a] - p11, share[b, b] - p11, 1 - share[a, a] - share[b, b] + p11])
        both = float((cells ** 2).sum())
        after_same = min(1.0, both / max(same(a), 1e-12))
        after_other = min(1.0, max(0.0, same(b) - both) / max(1 - same(a), 1e-12))
        step = agree * (1 - after_same) + differ * (1 - after_other)
        agree, differ = agree * after_same + differ * after_other, np.append(0.0, step[:-1])
    return np.cumsum(agree + differ)[:most + 1].tolist()


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: shingles of three words, three bits."""
    return near_duplicates(read_corpus(spark, folder, "documents"), words=3, max_distance=3)
