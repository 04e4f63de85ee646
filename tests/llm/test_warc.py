"""Tests for WARC round trips and for normalised archives against standard gzip decompression."""

import base64
import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tallyhouse.llm import queries, warc
from tests.helpers import assert_rows_equal, make_df
from tests.llm.samples import random_text, read_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# Synthetic records simulating a third-party crawler. One content block itself resembles a record.
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: %s\r\nX-Note: a\r\nX-Note: b\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
    % (record_type, len(block), block)
    for record_type, block in [
        (b"warcinfo", b""),
        (b"resource", b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\n\xff"),
        (b"resource", random_text("large", 400_000).encode()),
    ]
]


def expected_records(pages):
    latest_id_by_html = {}
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        latest_id_by_html[html or ""] = page_id
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = latest_id_by_html[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        yield page_id, len(payload), digest, *type_and_reference


def round_trip(spark, tmp_path, pages):
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, pages)
    ).repartition(3)
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    return queries.warc_round_trip(spark, str(tmp_path))


def normalise(spark, tmp_path, content):
    (source_path := tmp_path / "crawl 1.warc.gz").write_bytes(content)
    archives_df = make_df(spark, "archive string", [(str(source_path),)] * 2)
    return warc.normalise_archives(archives_df, str(tmp_path / "seek able")).collect()


def test_round_trip_matches_reference_on_sample_pages(spark, data_dir):
    pages = [tuple(row.values()) for row in read_rows(data_dir, "pages")]
    assert_rows_equal(queries.warc_round_trip(spark, data_dir), expected_records(pages))


def test_round_trip_handles_edge_cases_and_many_duplicates(spark, tmp_path):
    pages = [
        (1, None, None),
        (2, "", ""),
        (-3, "//a.example/é \r\nWARC-Type: x", "é\r\n\r\n"),
    ]
    pages += [(4, "u", EXTERNAL_RECORDS[0].decode()), (5, "u", random_text(5, 600_000))]
    pages += [
        (page_id, f"http://b.example/{page_id}", "<p>same")
        for page_id in range(10, 400)
    ]
    assert_rows_equal(round_trip(spark, tmp_path, pages), expected_records(pages))


def test_writes_one_response_per_payload_with_duplicate_and_null_ids(spark, tmp_path):
    actual_df = round_trip(
        spark, tmp_path, [(7, "u", "x"), (7, "u", "x"), (None, "u", "x")]
    )
    expected = [(7, "response", None), (7, "revisit", 7), (None, "revisit", 7)]
    assert_rows_equal(actual_df.select("page_id", "record_type", "refers_to"), expected)


def test_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).count() == 0


def test_archives_are_single_gzip_streams_of_bounded_size(spark, tmp_path):
    pages_df = make_df(
        spark, PAGES_SCHEMA, [(n, "u", random_text(n, 200)) for n in range(9)]
    ).coalesce(1)
    written_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=4000)
    assert written_df.count() == 9
    assert len(files := list(tmp_path.iterdir())) == 3
    for file in files:
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") == 3
        assert decompressor.eof and not decompressor.unused_data


def test_each_record_is_preserved_as_gzip_member_at_indexed_offset(spark, tmp_path):
    normalise(spark, tmp_path, gzip.compress(b"".join(EXTERNAL_RECORDS)))
    (result,) = normalise(spark, tmp_path, gzip.compress(b"".join(EXTERNAL_RECORDS)))
    archive_path, index_path = (
        Path(result[name].removeprefix("file:")) for name in ("archive", "index")
    )
    assert sorted(archive_path.parent.iterdir()) == [archive_path, index_path]
    entries = map(json.loads, index_path.read_text().splitlines())
    content = archive_path.read_bytes()
    members = [content[entry["offset"] :][: entry["length"]] for entry in entries]
    assert [zlib.decompress(member, 31) for member in members] == EXTERNAL_RECORDS
    assert b"".join(members) == content and result.n_records == 3

    small_entries_df = warc.read_index(spark, str(archive_path.parent)).filter(
        "length < 1000"
    )
    actual_df = warc.read_archives(small_entries_df).selectExpr(
        "record_type", "length(payload)"
    )
    assert_rows_equal(actual_df, [("warcinfo", 0), ("resource", 36)])


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(EXTERNAL_RECORDS[1])[:-12],
        gzip.compress(EXTERNAL_RECORDS[1][:-9]),
        gzip.compress(b"x"),
        b"no",
    ],
    ids=["stream cut short", "record cut short", "not an archive", "not gzip"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_output(
    spark, tmp_path, content
):
    with pytest.raises(PySparkException, match="crawl 1.warc.gz is damaged"):
        normalise(spark, tmp_path, content)
    assert not list((tmp_path / "seek able").glob("[!.]*"))
