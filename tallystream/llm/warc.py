"""Web archives (WARC) compressed with Zstandard: a writer that stores equal payloads once,
and a reader.

An archive starts with a skippable frame that holds the compression dictionary. Every
record is a frame of its own. A page whose payload equals an earlier one's becomes a revisit
record, which has the HTTP headers but not the payload."""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallystream.llm.common import join_by_digest, read_corpus, record_batch, saved
from tallystream.session import run_folder

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = 0xFD2FB528
DICTIONARY_BYTES = 64 * 1024
SAMPLE_PAGES = 500  # that the dictionary is trained on
SAMPLE_BYTES = 64 * 1024  # of each of them
SMALL_PAYLOAD = 100  # bytes below which a payload is stored each time
CHUNK = 64 * 1024
DATE = "1970-01-01T00:00:00Z"  # pages carry no date
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = StructType([StructField("path", StringType()), StructField("records", LongType())])
RECORDS = StructType([StructField("page_id", LongType()), StructField("payload_bytes", LongType()),
                      StructField("payload_digest", StringType()), StructField("record_type", StringType()),
                      StructField("refers_to", LongType()), StructField("url", StringType())])


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the place in it. Spark's names for S3 are known too."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", path))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_of(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A response record, or a revisit of the page `original`."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    body = http if original is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_urn(page_id)}",
               f"WARC-Date: {DATE}", "Content-Type: application/http;msgtype=response",
               f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(body)}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''':/?#[]@!$&'()*+,;=%~''')}")
    if original is not None:
        headers += [f"WARC-Refers-To: {_urn(original)}", f"WARC-Profile: {REVISIT}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _headers(block: bytes, first: str) -> dict[str, str]:
    lines = block.decode("utf-8").split("\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"not a {first} header: {lines[0][:40]!r}")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def read_record(record: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """A record's headers, its page's payload length and, but for revisits, the payload.

    Raises ValueError if a header is malformed, a length is wrong or the payload does not
    have its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, "WARC/1.")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"a record of {len(rest) - 4} bytes says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http, "HTTP/1.")["content-length"])
    if headers["warc-type"] == "revisit":
        return headers, size, None
    if len(payload) != size or headers["warc-payload-digest"] != f"sha256:{hashlib.sha256(payload).hexdigest()}":
        raise ValueError("a payload does not have its length or digest")
    return headers, size, payload


def read_frames(stream) -> Iterator[bytes]:
    """The records of an archive, one frame at a time, whatever its size. The dictionary is
    optional and may itself be compressed."""
    data, words = stream.read(CHUNK), None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_MAGIC:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size:
            if not (more := stream.read(CHUNK)):
                raise ValueError("the archive ends in its dictionary")
            data += more
        words, data = data[8:8 + size], data[8 + size:]
        if words[:4] == struct.pack("<I", FRAME_MAGIC):
            words = zstandard.ZstdDecompressor().decompressobj().decompress(words)
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    while data := data or stream.read(CHUNK):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if not (data := data or stream.read(CHUNK)):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(data))
            data = frame.unused_data
        yield b"".join(parts)


def train_dictionary(samples: list[bytes]) -> bytes | None:
    """A dictionary for pages like the samples; None if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) > 7 else None
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to archives in `folder`, one per task; returns their `path` and
    number of `records`.

    Payload is the html in UTF-8, empty for a null. Of equal payloads of SMALL_PAYLOAD bytes
    or more, that with the smallest page_id is stored; the others, also those without an
    id, refer to it. If none has an id, all are stored. A task that runs again writes
    another file, and only one of them is in the returned table."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = (pages.where(F.octet_length("payload") >= SMALL_PAYLOAD).groupBy("digest")
              .agg(F.min("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1"))
    rows = join_by_digest(pages, stored.drop("copies"), "digest").withColumn(
        "original", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")))
    samples = pages.limit(SAMPLE_PAGES).select(F.substring("payload", 1, SAMPLE_BYTES).alias("start")).collect()
    words = train_dictionary([bytes(r.start) for r in samples if r.start])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records = f"{folder}/pages-{uuid.uuid4().hex}.warc.zst", 0
        system, place = file_system(path)
        system.create_dir(place.rpartition("/")[0])
        compressor = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        with system.open_output_stream(place) as out:
            if words:
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(words)) + words)
            for batch in batches:
                for row in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "original")]):
                    out.write(compressor.compress(write_record(*row)))
                    records += 1
        yield record_batch([(path, records)], ARCHIVES)

    return saved(rows.select("page_id", "url", "payload", "digest", "original").mapInArrow(write, ARCHIVES))


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages in the archives that `path` names, a row per record: `page_id`,
    `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`. A damaged
    archive raises an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = file_system(path)
                with system.open_input_stream(place) as stream:
                    rows = []
                    for headers, size, _ in map(read_record, read_frames(stream)):
                        rows.append((_page_of(headers["warc-record-id"]), size,
                                     headers["warc-payload-digest"].removeprefix("sha256:"), headers["warc-type"],
                                     _page_of(headers.get("warc-refers-to")), headers.get("warc-target-uri")))
                        if len(rows) == 10_000:
                            yield record_batch(rows, RECORDS)
                            rows = []
                    yield record_batch(rows, RECORDS)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to archives in the checkpoint folder and read back."""
    return read_archives(write_archives(read_corpus(spark, folder, "pages"), run_folder(spark, "archives")))
