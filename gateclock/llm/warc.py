"""Write and read web archives (WARC 1.1) compressed with Zstandard and a shared dictionary.

Following the IIPC specification, each file starts with a skippable frame containing the dictionary, and each record is
a separate frame. This allows random access by offset while still compressing content shared between pages. Tasks
stream their files to and from any file system that PyArrow supports.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    octet_length,
    sha2,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gateclock.errors import StorageError
from gateclock.llm.frames import bounded_sample
from gateclock.llm.tasks import map_batches
from gateclock.sources import files
from gateclock.sources.scratch import materialize, materialized

# Defined by the specifications: the dictionary frame's magic number and the identical-payload revisit profile.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

MANIFEST = "manifest"
_FRAME_HEADER = struct.Struct("<II")
_URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="
_READ_BYTES = 2**14
_RECORDS_PER_BATCH = 256
_SAMPLE_PER_DICTIONARY = 50
_MANIFEST_SCHEMA = pa.schema(
    [("file", pa.string()), ("n_records", pa.int64()), ("n_bytes", pa.int64())]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in (
                "file",
                "record_id",
                "record_type",
                "url",
                "payload_digest",
                "refers_to",
            )
        ),
        *((name, pa.int64()) for name in ("offset", "page_id")),
        ("payload", pa.binary()),
    ]
)


def _target_uri(url: str | None) -> str:
    return quote(url, safe=_URI_CHARACTERS) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, content_hash: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, content_hash))).urn}>"


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join([*lines, "", ""]).encode()


def format_record(page: dict, date: str) -> bytes:
    """Serialize a `plan_records` row as a response record, or as a revisit with the HTTP header but no payload."""
    payload = page["payload"]
    original = page["original"]
    block = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], page["content"]
        )
        fields["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    else:
        block += payload
    return (
        _format_header("WARC/1.1", {**fields, "Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def parse_record(record: bytes) -> dict:
    """Parse a record's main header fields and its payload (the content block without any HTTP header)."""
    header, _, body = record.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "payload_digest": fields.get("warc-payload-digest"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
    }


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Return each page's `page_id`, `url`, `payload`, `content` (payload SHA-256) and, for revisits, `original`."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    page_key = F.struct("page_id", "url")
    groups = pages.where(length("payload") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max(page_key).alias("original"), count("*").alias("copies")
    ).where("copies > 1")
    record_plan = pages.join(materialize(duplicates.drop("copies")), "content", "left")
    return record_plan.withColumn("original", nullif("original", page_key))


def train_dictionary(
    record_plan: DataFrame, date: str, max_bytes: int, level: int
) -> bytes:
    """Train a dictionary of at most `max_bytes` on a sample of full records. Return empty bytes if too few exist."""
    record_bytes = length("payload") + coalesce(octet_length("url"), lit(0)) + 512
    sample = bounded_sample(
        record_plan, lit(0), record_bytes, _SAMPLE_PER_DICTIONARY * max_bytes
    )
    records = [format_record(row.asDict(recursive=True), date) for row in sample]
    try:
        return zstandard.train_dictionary(
            max_bytes, records, k=512, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _dictionary_option(dictionary: bytes) -> dict:
    return (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )


def _write_files(
    frames: Iterator[bytes], dictionary: bytes, folder_uri: str, file_bytes: int
) -> Iterator[dict]:
    fs, folder = files.resolve_arrow_path(folder_uri)
    compressed_dict = zstandard.compress(dictionary)
    dict_frame = (
        _FRAME_HEADER.pack(DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        if dictionary
        else b""
    )
    task = TaskContext.get()
    for file_index, first_frame in enumerate(frames):
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}-{file_index:03d}.warc.zst"
        n_records = 0
        with fs.open_output_stream(
            f"{folder}/{name}", compression=None, buffer_size=2**20
        ) as stream:
            n_bytes = stream.write(dict_frame)
            for frame in chain([first_frame], frames):
                n_bytes, n_records = n_bytes + stream.write(frame), n_records + 1
                if n_bytes >= file_bytes:
                    break
        yield {"file": name, "n_records": n_records, "n_bytes": n_bytes}


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, schema)


@materialized
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    dictionary_bytes: int = 110 * 2**10,
    level: int = 6,
    file_bytes: int = 2**30,
) -> DataFrame:
    """Archive pages (`page_id`, `url`, `html`) in a new or empty folder, and return `file`, `n_records`, `n_bytes`.

    Each row becomes a record whose payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest id, then URL (nulls lowest), becomes the response
    and the others become revisits. Fully duplicated rows produce duplicate records. A missing URL is written as
    `about:blank`, and empty input produces no archive files.

    Each task attempt writes uniquely named files. The archive consists of the files listed in its `manifest` table,
    which Spark commits only for successful attempts, so losing an executor does not duplicate records.
    """
    spark = pages.sparkSession
    if files.names_in(spark, folder):
        raise StorageError(f"{folder} is not empty.")
    files.make_folder(spark, folder)
    folder_uri = files.uri_of(spark, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%FT%TZ}"
    record_plan = plan_records(pages, min_revisit_bytes)
    dictionary = train_dictionary(record_plan, date, dictionary_bytes, level)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, write_checksum=True, **_dictionary_option(dictionary)
        )
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        frames = (compressor.compress(format_record(row, date)) for row in rows)
        return _to_record_batches(
            _write_files(frames, dictionary, folder_uri, file_bytes), _MANIFEST_SCHEMA
        )

    map_batches(
        record_plan, write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    ).write.parquet(f"{folder}/{MANIFEST}")
    return _read_manifest(spark, folder)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(
        f"{folder}/{MANIFEST}"
    )


def read_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed bytes of each record in a file. Raise if the file is corrupt or truncated."""
    buffer = stream.read(_FRAME_HEADER.size)
    offset = 0
    dictionary = b""
    if (
        len(buffer) == _FRAME_HEADER.size
        and (header := _FRAME_HEADER.unpack(buffer))[0] == DICTIONARY_MAGIC
    ):
        buffer = b""
        offset = _FRAME_HEADER.size + header[1]
        dictionary = stream.read(header[1])
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(**_dictionary_option(dictionary))
    while buffer := buffer or stream.read(_READ_BYTES):
        frame = decompressor.decompressobj()
        parts = [frame.decompress(buffer)]
        bytes_read = len(buffer)
        while not frame.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise StorageError(
                    f"The archive ends inside the record at byte {offset}."
                )
            parts.append(frame.decompress(buffer))
            bytes_read += len(buffer)
        if record := b"".join(parts):
            yield offset, record
        buffer = frame.unused_data
        offset += bytes_read - len(buffer)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the files listed in a folder's manifest.

    Columns: `file`, `offset`, `record_id`, `record_type`, `url`, `page_id`, `payload_digest`, `payload` (empty for a
    revisit) and `refers_to` (the id of a revisit's original record).
    """
    folder_uri = files.uri_of(spark, folder)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        fs, path = files.resolve_arrow_path(folder_uri)
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with fs.open_input_stream(
                f"{path}/{name}", compression=None, buffer_size=2**20
            ) as stream:
                yield from (
                    {"file": name, "offset": offset, **parse_record(raw)}
                    for offset, raw in read_frames(stream)
                )

    # Set the partition count explicitly, or Spark would coalesce the small rows that name large files into one task.
    file_names = _read_manifest(spark, folder).select("file")
    repartitioned = file_names.repartition(max(file_names.count(), 1))
    return map_batches(
        repartitioned,
        lambda batches: _to_record_batches(read_records(batches), _RECORDS_SCHEMA),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return `page_id`, `record_type`, `payload_digest`, resolved `payload_bytes` and, for revisits, `original_id`."""
    size = length("payload").cast("long").alias("payload_bytes")
    metadata = materialize(
        records.select(
            "page_id", "record_id", "record_type", "payload_digest", "refers_to", size
        )
    )
    responses = metadata.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to", "page_id AS original_id", "payload_bytes"
    ).distinct()
    revisits = metadata.where("record_type = 'revisit'").drop("payload_bytes")
    resolved = revisits.join(materialize(originals), "refers_to", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop(
        "record_id", "refers_to"
    )
