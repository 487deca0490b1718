"""Packing documents into token sequences of one length, related documents together.

Documents are cut freely. Whole windows of a long document are sequences by themselves.
What is left of each document is packed by lexical retrieval: every shard has a BM25
inverted index, and a seed document's nearest unused neighbours fill its window."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallystream.llm.common import map_values, read_corpus, record_batch, saved

WINDOW = 1024
END_ID = 0  # ends every document
SHARD_TOKENS = 1_000_000  # of document ends that share an index
QUERY_TERMS = 12  # a seed document searches with so many of its terms at a time, the rarest first
K1, B = 1.2, 0.75  # the usual BM25 parameters
VOCABULARY = "byte_bpe_50k.tiktoken"
SLOW_VOCABULARY = "byte_bpe_50k.json"  # for texts whose white space is too long for the faster library
LONG_SPACE = re.compile(r"(?<!\s)\s{100000}")
END_OF_TEXT = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ENCODED = "struct<doc_tokens:long,windows:array<long>,tail:binary,likeness:long>"
PIECE = StructType([StructField(name, LongType()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def tokenizer(folder: str):
    """The byte-level vocabulary of 50,257 ids. tiktoken gives the same ids as the
    vocabulary's `tokenizers` file, several times faster."""
    import tiktoken
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def encoder(folder: str) -> Callable[[str | None], dict]:
    """A function that gives a text's number of ids, the checksums of its whole windows, the
    ids after them and a number that texts which share many word pairs tend to share.

    The ids end with the end id; a null is an empty text. The vocabulary is loaded at the
    first text, in the task."""
    loaded: list = []

    def encode(text: str | None) -> dict:
        if not loaded:
            loaded.append(tokenizer(folder))
        if text and LONG_SPACE.search(text):
            from tokenizers import Tokenizer
            ids = Tokenizer.from_file(os.path.join(folder, SLOW_VOCABULARY)).encode(text, add_special_tokens=False).ids
        else:
            ids = loaded[0].encode_to_numpy(text or "", allowed_special="all")
        ids = np.append(ids, END_ID).astype("<u4")
        whole = len(ids) // WINDOW * WINDOW
        tail = ids[whole:].astype("<u2")
        pairs = (tail[:-1].astype(np.uint64) << np.uint64(16)) | tail[1:]
        mixed = (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(20)
        return {"doc_tokens": len(ids), "windows": [checksum(ids[i:i + WINDOW]) for i in range(0, whole, WINDOW)],
                "tail": tail.tobytes(), "likeness": int(mixed.min()) if len(mixed) else 0}

    return encode


class ShardIndex:
    """A BM25 inverted index over token ids, which hands out each document once."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents), dtype=np.int64), sizes)
        places, counts = np.unique((np.concatenate(documents).astype(np.int64) << 32) | owner, return_counts=True)
        terms, self.owners = places >> 32, places & 0xFFFFFFFF
        self.first = np.searchsorted(terms, np.arange(1 << 16 | 1))
        self.spread = np.diff(self.first)  # in how many documents a term is
        rarity = np.log1p((len(documents) - self.spread + 0.5) / (self.spread + 0.5))
        norm = K1 * (1 - B + B * sizes / sizes.mean())
        self.weights = rarity[terms] * counts * (K1 + 1) / (counts + norm[self.owners])
        self.documents = documents
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share terms with a document: first those that share its
        rarest terms, best first, then those that share only more common ones."""
        terms = np.unique(self.documents[seed])
        terms = terms[self.spread[terms] > 1]
        terms = terms[np.argsort(self.spread[terms], kind="stable")]
        for i in range(0, len(terms), QUERY_TERMS):
            runs = [slice(self.first[t], self.first[t + 1]) for t in terms[i:i + QUERY_TERMS]]
            scores = np.bincount(np.concatenate([self.owners[r] for r in runs]),
                                 np.concatenate([self.weights[r] for r in runs]), len(self.documents)) * self.unused
            found = np.flatnonzero(scores)
            yield from found[np.argsort(-scores[found], kind="stable")].tolist()


def fill_windows(documents: list[np.ndarray], window: int = WINDOW) -> Iterator[list[tuple[int, int, int]]]:
    """Pack documents into windows: lists of (document, start, length). All but the last
    window are full. A document that does not fit is cut, and its rest seeds the next window."""
    index = ShardIndex(documents)
    following, rest = 0, None  # the rest of a cut document: its number and start
    while True:
        if rest is None:
            while following < len(documents) and not index.unused[following]:
                following += 1
            if following == len(documents):
                return
            rest = following, 0
            index.unused[following] = False
        seed, pieces, free, ranked = rest[0], [], window, None
        while rest is not None:
            number, start = rest
            length = min(free, len(documents[number]) - start)
            pieces.append((number, start, length))
            free -= length
            rest = (number, start + length) if start + length < len(documents[number]) else None
            if not free:
                break
            if ranked is None:
                ranked = index.neighbours(seed)
            best = next(ranked, None)
            if best is None:
                while following < len(documents) and not index.unused[following]:
                    following += 1
                best = following
            if best < len(documents):
                index.unused[best] = False
                rest = int(best), 0
        yield pieces


def pack(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most WINDOW tokens, a row per piece.

    `start` and `length` say which of its document's ids a piece holds, `offset` where it
    lies in its sequence, `ids_crc32` is the checksum of its ids, `doc_tokens` counts the
    document's ids, the end id included. Null and empty texts have the end id only;
    repeated rows are packed each. The last window of a task is cut into powers of two,
    which need no padding, so there is none. Other input columns are ignored."""
    code = map_values(encoder(tokenizer_dir), ENCODED)
    encoded = saved(docs.select("doc_id", code("text").alias("e")).select("doc_id", "e.*"))
    size = encoded.agg(F.sum(F.octet_length("tail") / 2)).first()[0] or 0
    shards = max(1, round(size / SHARD_TOKENS))
    return (encoded.repartitionByRange(shards, "likeness", F.xxhash64("doc_id", "tail"))
            .sortWithinPartitions("likeness", F.xxhash64("doc_id", "tail"))
            .mapInArrow(_pack_task, PIECE))


def _pack_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a task's documents, an index for each SHARD_TOKENS of them."""
    task = TaskContext.get()
    sequence = (task.partitionId() if task else 0) << 40
    waiting, tokens = [], 0
    for batch in batches:
        pieces = []
        for row in batch.to_pylist():
            for i, crc in enumerate(row["windows"]):
                pieces.append((row["doc_id"], i * WINDOW, WINDOW, crc, row["doc_tokens"], sequence, 0))
                sequence += 1
            tail = np.frombuffer(row["tail"], "<u2")
            if len(tail):
                waiting.append((row["doc_id"], len(row["windows"]) * WINDOW, row["doc_tokens"], tail))
                tokens += len(tail)
            if tokens >= SHARD_TOKENS:
                done, waiting = _pack_shard(waiting, sequence, False)
                sequence = done[-1][5] + 1 if done else sequence
                pieces += done
                tokens = sum(len(w[3]) for w in waiting)
        yield record_batch(pieces, PIECE)
    yield record_batch(_pack_shard(waiting, sequence, True)[0], PIECE)


def _pack_shard(waiting: list[tuple], sequence: int, last: bool) -> tuple[list[tuple], list[tuple]]:
    """Pack some documents' ends. A window that is not full goes on to the next shard or,
    in the last one, into sequences whose lengths are powers of two."""
    pieces: list[tuple] = []

    def put(number: int, start: int, length: int, offset: int) -> None:
        doc_id, before, doc_tokens, ids = waiting[number]
        pieces.append((doc_id, before + start, length, checksum(ids[start:start + length]), doc_tokens, sequence, offset))

    for window in fill_windows([w[3] for w in waiting]) if waiting else ():
        size = sum(length for _, _, length in window)
        if size < WINDOW and not last:
            return pieces, [(waiting[n][0], waiting[n][1] + start, waiting[n][2], waiting[n][3][start:start + length])
                            for n, start, length in window]
        room, offset = 1 << (size.bit_length() - 1), 0
        for number, start, length in window:
            while length:
                part = min(length, room - offset)
                put(number, start, part, offset)
                start, length, offset, size = start + part, length - part, offset + part, size - part
                if offset == room:
                    sequence, offset, room = sequence + 1, 0, 1 << max(0, size.bit_length() - 1)
    return pieces, []


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed, with the tokenizer files in the folder TOKENIZER_DIR names."""
    return pack(read_corpus(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
