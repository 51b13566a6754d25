import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from basketwatch.llm import queries, warc
from tests.comparing import assert_rows_equal
from tests.llm import brute_force, corpora

TEMPLATE = f"<html><nav>{corpora.generate_text('menu', 150)}</nav><p>{{}}</p></html>"
PAGES = [
    (
        i,
        f"https://site.example/{i}",
        TEMPLATE.format(corpora.generate_text(i % 190, 20)),
    )
    for i in range(200)
]


def split_archive_dictionary(content):
    """Split an archive into its zstd dictionary and the remaining bytes."""
    magic, size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    return zstandard.ZstdCompressionDict(content[8 : 8 + size]), content[8 + size :]


def read_archive_records(path):
    """Read an archive's records frame by frame, using only the zstandard library."""
    (dictionary, remaining), records = split_archive_dictionary(path.read_bytes()), []
    while remaining:
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        if record := decompressor.decompress(remaining):
            header = zstandard.get_frame_parameters(remaining)
            assert header.has_checksum and (header.dict_id, header.content_size) == (
                dictionary.dict_id(),
                len(record),
            )
            records.append(record)
        remaining = decompressor.unused_data
    return records


def fields_of(record):
    header, block = record.split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (
        version == "WARC/1.1" and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
    )
    return fields


def test_archived_records_match_source_pages(spark, corpus):
    pages = corpora.read(corpus, "pages", "page_id", "html")
    assert_rows_equal(
        queries.archived_pages(spark, corpus), brute_force.build_archive_records(pages)
    )


def test_builds_dictionary_when_all_pages_are_large(spark, output):
    boilerplate = corpora.generate_text("page frame", 17_000)
    pages = [
        (
            i,
            f"https://site.example/{i}",
            f"{boilerplate}<p>{corpora.generate_text(i, 20)}</p>",
        )
        for i in range(60)
    ]
    assert len(boilerplate) > 100_000
    warc.write_archives(
        corpora.make_table_df(spark, pages, "pages").coalesce(1), output
    )
    [archive] = Path(output).glob(f"*{warc.EXTENSION}")
    assert len(read_archive_records(archive)) == 60
    assert (
        archive.stat().st_size < 60 * len(zstandard.compress(boilerplate.encode())) / 2
    )


def test_archive_contains_dictionary_and_one_frame_per_record(spark, output):
    warc.write_archives(
        corpora.make_table_df(spark, PAGES, "pages").coalesce(1),
        output,
        datetime(2026, 5, 1, tzinfo=UTC),
    )
    (archive,) = Path(output).glob("*.warc.zst")
    records = read_archive_records(archive)
    fields_by_id = {
        fields["WARC-Record-ID"]: fields for fields in map(fields_of, records)
    }
    revisits = [
        fields for fields in fields_by_id.values() if fields["WARC-Type"] == "revisit"
    ]
    assert (len(fields_by_id), len(revisits)) == (200, 10)
    for revisit in revisits:
        response = fields_by_id[revisit["WARC-Refers-To"]]
        assert int(response["Page-ID"]) == int(revisit["Page-ID"]) + 190
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        assert (
            response["WARC-Date"]
            == revisit["WARC-Refers-To-Date"]
            == "2026-05-01T00:00:00Z"
        )
    assert archive.stat().st_size < 0.75 * sum(
        len(zstandard.compress(record)) for record in records
    )


def test_large_partition_is_split_into_small_archives_with_random_access(spark, output):
    warc.write_archives(
        corpora.make_table_df(spark, PAGES, "pages").coalesce(1),
        output,
        archive_bytes=8 << 10,
    )
    archives = {
        path.name: path.read_bytes() for path in Path(output).glob("*.warc.zst")
    }
    assert len(archives) > 1 and all(
        len(split_archive_dictionary(content)[1]) < 24 << 10
        for content in archives.values()
    )
    index_rows = warc.read_archives(spark, output).collect()
    assert sorted(row.page_id for row in index_rows) == list(range(200))
    for row in index_rows:
        content = archives[Path(row.archive).name]
        frame = content[row.offset : row.offset + row.frame_bytes]
        record = zstandard.ZstdDecompressor(
            split_archive_dictionary(content)[0]
        ).decompress(frame, allow_extra_data=False)
        assert fields_of(record)["Page-ID"] == str(row.page_id)


def test_payloads_round_trip_and_are_not_deduplicated_below_min_revisit_bytes(
    spark, output
):
    warc.write_archives(
        corpora.make_table_df(spark, corpora.EDGE_CASE_PAGES, "pages"),
        output,
        min_revisit_bytes=12,
    )
    records_df = warc.read_archives(spark, output)
    expected = [
        (page_id, "response", (html or "").encode())
        for page_id, _, html in corpora.EDGE_CASE_PAGES
    ]
    assert_rows_equal(records_df.select("page_id", "record_type", "payload"), expected)
    urls = dict(records_df.select("page_id", "url").collect())
    assert (urls[3], urls[5]) == (
        "about:invalid",
        "https://b.example/a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_handles_duplicate_and_null_ids(spark, output):
    pages = [(2, "a", "x"), (2, "a", "x"), (None, "b", "x"), (None, "c", "y")]
    warc.write_archives(corpora.make_table_df(spark, pages, "pages"), output)
    expected = [
        (2, "response", None),
        (2, "response", None),
        (None, "revisit", 2),
        (None, "response", None),
    ]
    assert_rows_equal(
        warc.read_archives(spark, output).select("page_id", "record_type", "refers_to"),
        expected,
    )


def test_truncated_archive_raises_error(spark, output, tmp_path):
    warc.write_archives(
        corpora.make_table_df(spark, PAGES, "pages").coalesce(1), output
    )
    (archive,) = Path(output).glob("*.warc.zst")
    (corrupt_dir := tmp_path / "damaged").mkdir()
    # Deliberately truncate the archive partway through the last record.
    (corrupt_dir / archive.name).write_bytes(archive.read_bytes()[:-30])
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(corrupt_dir)).collect()
