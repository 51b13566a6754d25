"""Read and write WARC 1.1 web archives, compressed per record with a shared Zstandard dictionary.

The files follow the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the dictionary, then
one frame per record. This allows random access to records, and the dictionary recovers most of the compression
ratio lost by compressing small inputs. Spark builds and parses the records; Python only handles frames.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwatch.functions.text import first_match
from basketwatch.llm.arrays import let
from basketwatch.llm.batches import BATCH_BYTES, limit_arrow_batch_size, to_utf8_bytes
from basketwatch.llm.scratch import Materializer, broadcast_if_small, temporary_tables
from basketwatch.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from basketwatch.sources.filesystem import Folder

EXTENSION = ".warc.zst"
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"  # skippable frame header: magic number and length
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 4 << 10

# Spark's text writer ends each row with a separator. Use an empty skippable frame, which readers ignore.
_EMPTY_FRAME = struct.pack(_FRAME_HEADER, 0x184D2A50, 0).decode("ascii")

# Each archive is passed to the text writer in this many chunks, one per row, to limit task memory.
_PIECES_PER_ARCHIVE = 32

IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
DEFAULT_URL = "about:invalid"
DEFAULT_DATE = datetime(1970, 1, 1, tzinfo=UTC)

# The dictionary is trained on record chunks. Chunk size and count together bound the size of the training sample.
SAMPLE_PIECE_BYTES = 32 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime = DEFAULT_DATE,
    min_revisit_bytes: int = 0,
    dictionary_bytes: int = 110 << 10,
    sample_records: int = 1000,
    level: int = 3,
    archive_bytes: int = 32 << 20,
) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a WARC record in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes a
    response record, and the others become revisit records that refer to it. Rows tied for that id are all responses,
    and null ids sort lowest. Null html becomes an empty payload and a null URL becomes ``about:invalid``. Other
    columns are ignored, and empty input produces no records.

    The dictionary is trained on at most ``sample_records`` records, or 32 KB chunks of longer ones (up to 32 MB by
    default). Each page is written in full as a single frame, regardless of size. Spark's writer commits the files,
    so any file system it supports works and task retries leave no duplicates. A task rolls over to a new file after
    about ``archive_bytes``, which bounds reader memory regardless of how the pages are partitioned.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    captures = _build_captures(
        pages, captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    dictionary = _train_dictionary(captures, dictionary_bytes, sample_records)
    with temporary_tables(spark) as materialize:
        records = _with_originals(captures, min_revisit_bytes, materialize).select(
            _build_record(F.col("original"))
        )
        chunks = records.mapInArrow(
            lambda batches: _compress_batches(
                batches, dictionary, level, archive_bytes
            ),
            "frames binary",
        )
        writer = chunks.select(F.col("frames").cast("string")).write.option(
            "maxRecordsPerFile", _PIECES_PER_ARCHIVE
        )
        writer.text(folder, compression="none", lineSep=_EMPTY_FRAME)
    _rename_part_files(Folder(spark, folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder``, returning one row per record. A corrupt file fails the job.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page of a revisit),
    ``payload`` (null for a revisit), ``payload_bytes`` and ``payload_digest`` (base32 SHA-1). Size and digest are
    computed from the payload for responses and taken from the headers for revisits. ``archive``, ``offset`` and
    ``frame_bytes`` locate the record: decompress that byte range with the file's dictionary to retrieve it.
    """
    limit_arrow_batch_size(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(folder)
    )
    schema = (
        "archive string, offset long, frame_bytes long, head string, payload binary"
    )
    records = files.select("path", "content").mapInArrow(_decompress_batches, schema)

    def extract_header(name: str) -> Column:
        return first_match("head", rf"\r\n{name}: ([^\r]*)")

    is_revisit = F.col("record_type") == "revisit"
    declared_bytes = first_match("head", r"Content-Length: ([0-9]+)\z").cast("long")
    declared_digest = F.substring_index(extract_header("WARC-Payload-Digest"), ":", -1)
    return records.withColumn("record_type", extract_header("WARC-Type")).select(
        extract_header("Page-ID").cast("long").alias("page_id"),
        extract_header("WARC-Target-URI").alias("url"),
        "record_type",
        extract_header("Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(_hex_to_base32(F.sha1("payload")))
        .alias("payload_digest"),
        "archive",
        "offset",
        "frame_bytes",
    )


def _rename_part_files(folder: Folder) -> None:
    """Replace the ``.txt`` extension of Spark's part files with the WARC extension."""

    def rename_files(names: list[str]) -> None:
        for name in names:
            folder.rename(name, name.removesuffix(".txt") + EXTENSION)

    part_files = [name for name in folder.names() if name.endswith(".txt")]
    num_workers = MAX_CONCURRENT_ACTIONS
    run_concurrently(
        folder.spark,
        *(
            partial(rename_files, part_files[i::num_workers])
            for i in range(num_workers)
        ),
    )


def _build_captures(pages: DataFrame, warc_date: str) -> DataFrame:
    # Percent-encode line breaks and spaces. A raw line break in a URL would terminate its header field.
    url = F.coalesce("url", F.lit(DEFAULT_URL))
    for character in "\r\n ":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return pages.select(
        F.struct(F.col("page_id").cast("long").alias("id"), url.alias("url")).alias(
            "page"
        ),
        to_utf8_bytes("html").alias("payload"),
        F.sha1(to_utf8_bytes("html")).alias("sha1"),
        F.lit(warc_date).alias("date"),
    )


def _with_originals(
    captures: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add an ``original`` column with the page that each capture duplicates, or null if there is none.

    SHA-1 collisions can be crafted, so payloads must also match on a second hash.
    """
    captures = captures.withColumn("second_hash", F.xxhash64("payload"))
    groups = (
        captures.filter(F.length("payload") >= min_bytes)
        .groupBy("sha1", "second_hash")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
    )
    originals = broadcast_if_small(
        materialize(groups.filter(F.col("copies") > 1)),
        128 + F.octet_length("original.url"),
    )
    joined = captures.join(originals, ["sha1", "second_hash"], "left")
    return joined.withColumn(
        "original",
        F.when(~F.col("original.id").eqNullSafe(F.col("page.id")), F.col("original")),
    )


def _build_record(original: Column) -> Column:
    """Build a capture's WARC record: a revisit referring to ``original``, or a response if ``original`` is null."""
    page = F.col("page")
    is_revisit = original.isNotNull()
    http_headers = _build_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": F.col("date"),
        "WARC-Target-URI": page.url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": original.url,
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("date")),
        "Page-ID": page.id,
        "Refers-To-Page-ID": original.id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_headers) + F.length(body),
    }
    return F.concat(
        _build_header_block("WARC/1.1", fields), http_headers, body, F.lit(_BLANK_LINE)
    ).alias("record")


def _build_header_block(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block terminated by a blank line, omitting fields with null values."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page: Column) -> Column:
    """Return a deterministic, name-based UUID, so a revisit can derive its response's record ID without a lookup."""
    digest = F.md5(F.concat_ws(" ", page.id.cast("string"), page.url, "date", "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32. Every 10 hex digits map to 8 base32 characters."""

    def convert(digits: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digits, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )

    return F.translate(
        let(sha1, convert),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _train_dictionary(
    captures: DataFrame, dictionary_bytes: int, sample_records: int
) -> bytes:
    """Train a Zstandard dictionary on a uniform sample of the records. Return empty bytes if the sample is empty."""
    page_hash = F.xxhash64("page")
    # Downsample first so that each task does not contribute a full-size sample of its own.
    downsampled = captures.filter(
        F.pmod(page_hash, F.lit(max(captures.count() // (2 * sample_records), 1))) == 0
    )
    records = downsampled.select(
        page_hash.alias("draw"),
        _build_record(F.lit(None).cast("struct<id long, url string>")),
    )
    chunk_starts = F.sequence(F.lit(1), F.length("record"), F.lit(SAMPLE_PIECE_BYTES))
    chunk_array = F.transform(
        chunk_starts, lambda start: F.substring("record", start, SAMPLE_PIECE_BYTES)
    )
    chunks = records.select(
        "draw", F.posexplode_outer(chunk_array).alias("at", "piece")
    )
    samples = [
        bytes(row.piece)
        for row in chunks.orderBy(F.xxhash64("draw", "at"), "piece").take(
            sample_records
        )
    ]
    if not samples:
        return b""
    # The trainer fails on too few samples, so repeat them if necessary.
    return zstandard.train_dictionary(
        dictionary_bytes, samples * (1 + 10 // len(samples)), k=200, d=8
    ).as_bytes()


def _compress_batches(
    batches: Iterator[pa.RecordBatch], dictionary: bytes, level: int, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Compress a partition into archive chunks, one per row. Each archive's first chunk starts with the dictionary."""
    compressor = zstandard.ZstdCompressor(
        level, _load_dictionary(dictionary), write_checksum=True
    )
    dictionary_frame = (
        struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(dictionary)) + dictionary
        if dictionary
        else b""
    )
    frames = (
        compressor.compress(record)
        for batch in batches
        for record in batch["record"].to_pylist()
    )
    for i, chunk in enumerate(
        _concat_frames(frames, archive_bytes // _PIECES_PER_ARCHIVE)
    ):
        yield pa.record_batch(
            {"frames": [chunk if i % _PIECES_PER_ARCHIVE else dictionary_frame + chunk]}
        )


def _concat_frames(frames: Iterator[bytes], min_bytes: int) -> Iterator[bytes]:
    """Concatenate consecutive frames into chunks of at least ``min_bytes``. The last chunk may be smaller."""
    buffer = bytearray()
    for frame in frames:
        buffer += frame
        if len(buffer) >= min_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for start, end, headers, payload in _iter_records(
                content.as_buffer(), path
            ):
                location = {
                    "archive": path,
                    "offset": start,
                    "frame_bytes": end - start,
                }
                rows.append(
                    location
                    | {"head": headers.decode(errors="replace"), "payload": payload}
                )
                buffered_bytes += len(headers) + len(payload)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _iter_records(
    archive: pa.Buffer, path: str
) -> Iterator[tuple[int, int, bytes, bytes]]:
    """Yield each record's frame start and end offsets, its WARC and HTTP headers, and its payload."""
    content, dictionary = memoryview(archive), b""
    magic, size = struct.unpack_from(_FRAME_HEADER, content)
    if magic == DICTIONARY_MAGIC:
        dictionary = bytes(content[struct.calcsize(_FRAME_HEADER) :][:size])
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    offset = 0
    while offset < len(content):
        frame_decoder = decompressor.decompressobj()
        parts = []
        start = offset
        while not frame_decoder.eof:
            if not (chunk := content[offset : offset + _READ_BYTES]):
                raise ValueError(f"{path} ends inside a record.")
            parts.append(frame_decoder.decompress(chunk))
            offset += len(chunk) - len(frame_decoder.unused_data)
        if record := b"".join(parts):
            warc_headers, http_headers, payload = record[: -len(_BLANK_LINE)].split(
                _BLANK_LINE, 2
            )
            yield start, offset, warc_headers + b"\r\n" + http_headers, payload
