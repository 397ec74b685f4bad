"""Test lossless WARC round trips and the archive file layout. All pages and URLs are synthetic."""

import base64
import hashlib
import io
import shutil
import struct

import pytest
import zstandard

from gateclock.errors import StorageError
from gateclock.llm import warc
from tests.compare import assert_rows, collect_tuples
from tests.llm.corpus import generate_text, with_conflicting_columns

TEMPLATE = f"<html><nav>{generate_text(150, 'menu')}</nav><p>%s</p></html>"
NORMAL_PAGES = [
    (n, f"https://site.example/{n}", TEMPLATE % generate_text(30, n, "bb"))
    for n in range(100, 300)
]
WARC_LIKE_PAYLOAD = "WARC/1.1\r\nContent-Length: 1\r\n\r\n\x00é\r\n\r\n"
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "https://site.example/ä b\r\nWARC-Type: x", ""),
    (None, "https://site.example/", WARC_LIKE_PAYLOAD),
    (4, "https://site.example/", WARC_LIKE_PAYLOAD),
    *[(5, "https://site.example/", WARC_LIKE_PAYLOAD)] * 2,
    (6, "", generate_text(200_000, "long")),
]
DUPLICATE_TO_ORIGINAL_ID = {1: 2, None: 5, 4: 5}


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    warc.write_archives(
        pages(spark, NORMAL_PAGES + EDGE_CASE_PAGES),
        str(archive_dir),
        dictionary_bytes=4096,
        file_bytes=10_000,
    )
    return archive_dir


def test_every_page_round_trips_as_response_or_revisit(spark, archive):
    records_df = warc.read_archives(spark, str(archive))
    payloads = [
        (page_id, (html or "").encode())
        for page_id, _, html in NORMAL_PAGES + EDGE_CASE_PAGES
    ]
    assert_rows(
        records_df.select("page_id", "payload"),
        [
            (n, b"" if n in DUPLICATE_TO_ORIGINAL_ID else payload)
            for n, payload in payloads
        ],
    )

    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "original_id"
    digests = {
        payload: "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for _, payload in payloads
    }
    record_types = {
        n: "revisit" if n in DUPLICATE_TO_ORIGINAL_ID else "response"
        for n, _ in payloads
    }
    expected = [
        (
            n,
            len(payload),
            digests[payload],
            record_types[n],
            DUPLICATE_TO_ORIGINAL_ID.get(n),
        )
        for n, payload in payloads
    ]
    assert_rows(warc.resolve_revisits(records_df).select(*columns), expected)
    expected_urls = [
        (1, "about:blank"),
        (2, "https://site.example/%C3%A4%20b%0D%0AWARC-Type:%20x"),
    ]
    assert_rows(
        records_df.filter("page_id < 3").select("page_id", "url"), expected_urls
    )


def test_record_is_single_frame_requiring_only_leading_dictionary(spark, archive):
    file_name, offset = (
        warc.read_archives(spark, str(archive))
        .filter("page_id = 207")
        .select("file", "offset")
        .first()
    )
    content = (archive / file_name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D and file_name.endswith(".warc.zst")

    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
    record = decompressor.decompress(content[offset:])
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        NORMAL_PAGES[107][2].encode() + b"\r\n\r\n"
    )
    parameters = zstandard.get_frame_parameters(content[offset:])
    assert (parameters.dict_id, parameters.content_size) == (
        dictionary.dict_id(),
        len(record),
    )
    assert parameters.has_checksum
    assert len(content) - offset - len(decompressor.unused_data) < 0.5 * len(
        zstandard.compress(record)
    )


def test_ignores_files_from_failed_task_attempts(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    (archive_copy / "part-00000-999999-000.warc.zst").write_bytes(
        next(archive_copy.glob("*.zst")).read_bytes()[:-5]
    )
    assert warc.read_archives(spark, str(archive_copy)).count() == len(
        NORMAL_PAGES + EDGE_CASE_PAGES
    )


def test_truncated_file_raises_storage_error(archive):
    with pytest.raises(StorageError, match="ends inside the record"):
        list(
            warc.read_frames(io.BytesIO(next(archive.glob("*.zst")).read_bytes()[:-5]))
        )


def test_does_not_overwrite_existing_archive(spark, archive):
    with pytest.raises(StorageError, match="not empty"):
        warc.write_archives(pages(spark, []), str(archive))


def test_small_payloads_skip_deduplication_and_small_inputs_need_no_dictionary(
    spark, tmp_path
):
    rows = [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    manifest_df = warc.write_archives(
        pages(spark, rows), str(tmp_path), min_revisit_bytes=3
    )
    assert all(
        (tmp_path / file_name).stat().st_size == size
        for file_name, _, size in collect_tuples(manifest_df)
    )
    record_types_df = warc.read_archives(spark, str(tmp_path)).select(
        "page_id", "record_type"
    )
    assert_rows(
        record_types_df,
        [(0, "response"), (1, "response"), (2, "revisit"), (3, "response")],
    )


def test_empty_input_writes_no_archive_files(spark, tmp_path):
    assert_rows(warc.write_archives(pages(spark, []), str(tmp_path)), [])
    assert_rows(warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))), [])
