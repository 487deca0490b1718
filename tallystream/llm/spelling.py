"""Spelling variants: words that differ by one letter, grouped under the most common form.

Most of the edits of a word are no words. So the vocabulary goes into a blocked Bloom
filter, a shard for each word length, and tasks that hold the filter try every edit of their
words on it. Only edits that may be words are shuffled, to a join with the vocabulary that
sorts out the false ones.

A word's code is a polynomial over its letters modulo 2^64, so the code of an edit follows
from the word's own in a few operations, for whole arrays of edits at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.common import record_batch, saved, schema_of

RUN = r"[A-Za-zÀ-ÿ]+"  # a word: letters of the Latin-1 alphabets
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)

LONGEST_SHARD = 64  # longer words share the last shard
WORDS_PER_BLOCK = 16  # 16 bits a word: about one false positive in 1,000
LANES = 8  # a block is 8 numbers of 32 bits; a word sets one bit in each
CHUNK_BLOCKS = 1 << 15  # blocks (1 MB) that one task fills
BROADCAST_BLOCKS = 1 << 21  # blocks (64 MB) sent to all tasks at once; a larger filter takes several passes
EDITS_AT_ONCE = 1 << 19

BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
SALTS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], np.uint32)


def lower_ascii(word: str | Column) -> Column:
    """A word with the letters A to Z in lower case and all others as they are."""
    word = F.col(word) if isinstance(word, str) else word
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        F.translate(word, capitals, capitals.lower()))


def document_words(docs: DataFrame) -> DataFrame:
    """A row for each word of each document: `doc_id` and `word`, A to Z in lower case. Null
    and empty texts have none."""
    return (docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUN), F.lit(0))).alias("word"))
            .select("doc_id", lower_ascii("word").alias("word")))


class Letters:
    """The letters of some words side by side: `letter`, the `word` it is in and its `place`
    there, `power` (the factor of that place), and each word's `code`."""

    def __init__(self, words: pa.Array):
        sizes = np.array([len(w) for w in words.to_pylist()], np.int64)
        text = "".join(words.to_pylist())
        self.letter = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        self.sizes, self.start = sizes, np.cumsum(sizes) - sizes
        self.word = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(self.letter)) - self.start[self.word]
        powers = np.full(int(sizes.max(initial=0)) + 1, BASE, np.uint64)
        powers[0] = 1
        self.power = np.cumprod(powers)[self.place]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.letter * self.power)])
        self.code = self.sums[self.start + sizes] - self.sums[self.start]


def mixed(code: np.ndarray) -> np.ndarray:
    """Codes with all bits depending on all others."""
    code = (code ^ (code >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return code ^ (code >> np.uint64(29))


def places_in_filter(code: np.ndarray, length: np.ndarray, layout: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The filter block of each code, and the number that its bits there follow from.
    `layout` has the first block and the number of blocks of each length's shard."""
    code = mixed(code)
    first, blocks = layout[np.minimum(length, LONGEST_SHARD)].T
    return first + (((code >> np.uint64(32)) * blocks.astype(np.uint64)) >> np.uint64(32)).astype(np.int64), code.astype(np.uint32)


def bit(key: np.ndarray, lane: int) -> np.ndarray:
    return np.uint32(1) << ((key * SALTS[lane]) >> np.uint32(27))


def near_codes(words: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """The edits that link each pair of near words once: every deletion, and every replacement
    of a letter by a later one. Yields arrays of the word's number, the edit's code, its
    length, the letter's place and the new letter (0: deleted)."""
    w = Letters(words)
    after = w.sums[w.start + w.sizes][w.word] - w.sums[1:]
    before = w.sums[:-1] - w.sums[w.start][w.word]
    yield w.word, before + after * np.uint64(UNBASE), w.sizes[w.word] - 1, w.place, np.zeros(len(w.word), np.uint64)
    step = EDITS_AT_ONCE // len(LETTERS)
    for i in range(0, len(w.word), step):
        part = slice(i, i + step)
        at, new = np.nonzero(LETTERS > w.letter[part, None])
        at += i
        letter = LETTERS[new]
        yield w.word[at], w.code[w.word[at]] + (letter - w.letter[at]) * w.power[at], w.sizes[w.word[at]], w.place[at], letter


def filter_layout(vocabulary: DataFrame) -> np.ndarray:
    """The first block and the number of blocks of each word length's shard."""
    blocks = np.ones(LONGEST_SHARD + 1, np.int64)
    for row in vocabulary.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("length")).count().collect():
        blocks[row["length"]] = math.ceil(row["count"] / WORDS_PER_BLOCK)
    return np.stack([np.cumsum(blocks) - blocks, blocks], 1)


def filter_chunks(vocabulary: DataFrame, layout: np.ndarray) -> DataFrame:
    """The Bloom filter of a vocabulary in chunks of CHUNK_BLOCKS blocks: `chunk`, `bits`."""
    schema = schema_of("chunk long, bits binary")

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Letters(batch.column(0))
            block, key = places_in_filter(words.code, words.sizes, layout)
            yield pa.RecordBatch.from_arrays([pa.array(block // CHUNK_BLOCKS), pa.array(block % CHUNK_BLOCKS),
                                              pa.array(key.astype(np.int64))], ["chunk", "block", "key"])

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros((CHUNK_BLOCKS, LANES), np.uint32)
        block, key = table["block"].to_numpy(), table["key"].to_numpy().astype(np.uint32)
        for lane in range(LANES):
            np.bitwise_or.at(bits[:, lane], block, bit(key, lane))
        return pa.Table.from_batches([record_batch([(table["chunk"][0].as_py(), bits.tobytes())], schema)])

    places = vocabulary.select("word").mapInArrow(locate, "chunk long, block long, key long")
    return places.groupBy("chunk").applyInArrow(fill, schema)


def possible_edits(vocabulary: DataFrame, layout: np.ndarray, chunks: DataFrame) -> DataFrame:
    """The edits of all words that the filter holds: `code` of the word and of the `edit`, the
    `place` and the new `letter` (empty: deleted). A few are no words."""
    total, spark = int(layout[-1].sum()), vocabulary.sparkSession
    found = None
    for start in range(0, total, BROADCAST_BLOCKS):
        rows = chunks.where(F.col("chunk").between(start // CHUNK_BLOCKS, (start + BROADCAST_BLOCKS) // CHUNK_BLOCKS - 1)).collect()
        bits = np.zeros((min(BROADCAST_BLOCKS, total - start), LANES), np.uint32)
        for row in rows:
            first = row["chunk"] * CHUNK_BLOCKS - start
            part = bits[first:first + CHUNK_BLOCKS]
            part[:] = np.frombuffer(row["bits"], np.uint32).reshape(-1, LANES)[:len(part)]
        part = saved(_probe(vocabulary, layout, start, spark.sparkContext.broadcast(bits)))
        found = part if found is None else found.union(part)
    return found


def _probe(vocabulary: DataFrame, layout: np.ndarray, start: int, shared) -> DataFrame:
    schema = "code long, edit long, place int, letter string"

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            codes = batch.column(1).to_numpy()
            for word, code, length, place, letter in near_codes(batch.column(0)):
                block, key = places_in_filter(code, length, layout)
                block -= start
                keep = np.flatnonzero((block >= 0) & (block < len(bits)))
                for lane in range(LANES):
                    keep = keep[bits[block[keep], lane] & bit(key[keep], lane) != 0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(codes[word[keep]]), pa.array(code[keep].view(np.int64)), pa.array(place[keep].astype(np.int32)),
                    pa.array([chr(c) if c else "" for c in letter[keep].tolist()], pa.string())],
                    ["code", "edit", "place", "letter"])

    return vocabulary.select("word", "code").mapInArrow(probe, schema)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one inserted, deleted or replaced letter,
    each in both directions: `word`, `near` and `near_n`. `vocabulary` has distinct words and
    their `n`; their letters are LETTERS."""
    def code(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(Letters(batch).code.view(np.int64))

    code.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    words = saved(vocabulary.select("word", "n", F.arrow_udf(code, "long")("word").alias("code")))
    layout = filter_layout(words)
    edits = possible_edits(words, layout, saved(filter_chunks(words, layout)))
    other = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("code").alias("edit"))
    edited = F.concat(F.expr("substring(word, 1, place)"), "letter", F.expr("substring(word, place + 2)"))
    pairs = saved(edits.join(other, "edit").join(words, "code").where(edited == F.col("near"))
                  .select("word", "n", "near", "near_n").distinct())
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """Follow each `word` from `form` to form to the last one, its `root`. Every pass doubles
    the steps taken; no chain has more than `longest` steps."""
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def spelling_variants(words: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spelling variants among word occurrences.

    `words` has a row for each occurrence with its `word`, as `document_words` returns them;
    other columns are ignored and nulls count for nothing. Returns a row for each distinct
    word of at least `min_length` letters and `min_count` occurrences (`n`): `form`, its near
    word of the largest n (ties: the first in code-point order) if that is at least `ratio`
    times its own; `root`, the last of the forms that follow from it, or the word itself;
    `n_near`, how many near words it has; and `form_n`. No words give an empty table."""
    vocabulary = saved(words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                       .where(F.col("n") >= min_count))
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    best = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(vocabulary.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    roots = last_forms(forms.where("form is not null"), int(math.log(most, ratio)) + 1)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
