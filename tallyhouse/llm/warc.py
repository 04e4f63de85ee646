"""Write pages as WARC archives, make gzipped archives seekable, and read them back.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the
start. Normalisation decompresses it once and writes each record as a separate gzip member, with a
sidecar offset index. Any number of tasks can then seek directly to their records.

Payloads are never shuffled. Duplicates are detected by digest and rewritten as revisit records
during normalisation.
"""

from __future__ import annotations

import gzip
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.arrays import SLICE_BYTES, batch_by_size, iter_rows
from tallyhouse.llm.tables import store
from tallyhouse.llm.warc_records import (
    RECORD_END,
    to_revisit_record,
    create_whole,
    parse_header_fields,
    open_archive,
    payload_digest,
    read_records,
    format_record_header,
    split_http,
)
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.sources.files import qualify_path, resolve_hadoop_path, escape_glob

INDEX_SUFFIX = ".index.jsonl"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_INDEX_SCHEMA = "offset long, length long, record_id string, record_type string, url string, file string"
_TEXT, _NUMBER = pa.string(), pa.int64()
_WRITTEN_SCHEMA = pa.schema(
    {"archive": _TEXT, "record_id": _TEXT, "page_id": _NUMBER, "digest": _TEXT}
)
_NORMALISED_SCHEMA = pa.schema(
    {"source": _TEXT, "archive": _TEXT, "index": _TEXT, "n_records": _NUMBER}
)
_RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["record_id", "record_type", "url", "refers_to"], _TEXT),
        **{"page_id": _NUMBER, "payload": pa.binary(), "payload_digest": _TEXT},
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 << 20,
    level: int = 1,
) -> DataFrame:
    """Write each ``page_id``, ``url``, ``html`` row as a response record, gzipping whole files.

    Rolls over to a new archive after ``archive_bytes`` of records. Null HTML becomes an empty
    payload, a missing URL becomes ``about:blank``, and a null page id is omitted from the record.
    Duplicate rows are written as separate records, and other columns are ignored.

    Returns the ``archive``, ``record_id``, ``page_id`` and payload ``digest`` of each record. Only
    the archives in this manifest are valid: failed tasks may leave orphan files in the folder.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_partition,
        _make_folder(pages.sparkSession, folder),
        date,
        archive_bytes,
        level,
    )
    url = F.col("url").cast("binary")
    html = F.coalesce("html", F.lit("")).cast("binary")
    input_df = pages.select(F.col("page_id").cast("long"), url, html.alias("html"))
    return store(input_df.mapInArrow(write, from_arrow_schema(_WRITTEN_SCHEMA)))


def find_revisits(records: DataFrame) -> DataFrame:
    """Return records with duplicate payloads, except the one with the largest ``page_id`` per digest.

    ``refers_to`` holds the id of that canonical record. Null page ids sort first, and ties are
    broken by ``record_id``.
    """
    canonical_id = F.max(F.struct("page_id", "record_id")).record_id.alias("refers_to")
    joined = join_aggregates(
        records, records.groupBy("digest").agg(canonical_id), "digest"
    )
    return joined.where("record_id != refers_to").select(
        "archive", "record_id", "refers_to"
    )


def normalise_archives(
    archives: DataFrame, folder: str, revisits: DataFrame | None = None, level: int = 4
) -> DataFrame:
    """Rewrite each gzipped ``archive`` to ``folder`` with one gzip member per record, and index it.

    Record order is preserved, as are the bytes of all records not listed in ``revisits``. Each
    archive streams through one task in bounded memory; a corrupt one raises an error with its path.
    The index is JSON Lines with each record's ``offset``, ``length``, id, type and URL. Reruns are
    idempotent. Returns each ``source`` with its new ``archive``, ``index`` and ``n_records``.
    """
    spark = archives.sparkSession
    sources = archives.select("archive").distinct()
    if revisits is None:
        revisits = spark.createDataFrame(
            [], "archive string, record_id string, refers_to string"
        )
    # Sort the entries so that the repartition is deterministic across task retries.
    revisit_map = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("record_id", "refers_to")))
    )
    input_df = sources.join(
        revisits.groupBy("archive").agg(revisit_map.alias("revisits")),
        "archive",
        "left",
    )
    normalise = partial(_normalise_partition, _make_folder(spark, folder), level)
    input_df = input_df.repartition(max(sources.count(), 1))
    return store(input_df.mapInArrow(normalise, from_arrow_schema(_NORMALISED_SCHEMA)))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, adding the ``archive`` path."""
    reader = spark.read.schema(_INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    entries = reader.json(escape_glob(folder))
    archive = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file")
    return entries.withColumn("archive", archive).drop("file")


def read_archives(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index``. Filter the index first to read a subset.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``page_id``, the record's own
    ``payload`` (revisits are not resolved) and a ``payload_digest`` computed from that payload.
    """
    locations = index.select("archive", "offset", "length")
    return locations.mapInArrow(_read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _make_folder(spark: SparkSession, folder: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return qualify_path(spark, folder)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*rows)], schema)


def _write_partition(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pages = iter_rows(batches)
    for first_page in pages:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        manifest = []
        size = 0
        with create_whole(archive) as file:
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for page_id, url, payload in chain([first_page], pages):
                record_id, digest = f"<{uuid.uuid4().urn}>", payload_digest(payload)
                fields = {
                    "WARC-Type": "response",
                    "WARC-Record-ID": record_id,
                    "WARC-Date": date,
                    "WARC-Target-URI": quote(url or b"about:blank", _URL_PUNCTUATION),
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Page-ID": page_id,
                    "Content-Type": "application/http; msgtype=response",
                }
                block = _HTTP_HEADER % len(payload) + payload
                record = format_record_header(fields, len(block)) + block + RECORD_END
                file.write(compressor.compress(record))
                manifest.append((archive, record_id, page_id, digest))
                if (size := size + len(record)) >= archive_bytes:
                    break
            file.write(compressor.flush())
        yield _to_record_batch(manifest, _WRITTEN_SCHEMA)


def _normalise_partition(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for source, revisits in iter_rows(batches):
        stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
        archive = f"{folder}/{xxhash.xxh64_hexdigest(source.encode())}-{stem}.warc.gz"
        try:
            count = _rewrite_archive(source, archive, dict(revisits or ()), level)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{source} is damaged: {error}") from error
        yield _to_record_batch(
            [(source, archive, archive + INDEX_SUFFIX, count)], _NORMALISED_SCHEMA
        )


def _rewrite_archive(
    source: str, archive: str, revisits: dict[str, str], level: int
) -> int:
    """Rewrite one archive, committing its index last so it never references a missing file."""
    count = 0
    with (
        create_whole(archive + INDEX_SUFFIX) as index,
        create_whole(archive) as file,
        open_archive(source) as compressed,
        gzip.GzipFile(fileobj=compressed, mode="rb") as stream,
    ):
        for count, (header, fields, block) in enumerate(read_records(stream), 1):
            record_id, record_type = fields.get("warc-record-id"), fields.get(
                "warc-type"
            )
            content = chain([header], block)
            if record_id in revisits:
                content, record_type = [
                    to_revisit_record(header, b"".join(block), revisits[record_id])
                ], "revisit"
            offset, compressor = file.tell(), zlib.compressobj(level, wbits=_GZIP_WBITS)
            for chunk in content:
                file.write(compressor.compress(chunk))
            file.write(compressor.compress(RECORD_END) + compressor.flush())
            entry = {
                "offset": offset,
                "length": file.tell() - offset,
                "record_id": record_id,
                "record_type": record_type,
                "url": fields.get("warc-target-uri"),
                "file": archive.rpartition("/")[2],
            }
            index.write(f"{json.dumps(entry)}\n".encode())
    return count


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for archive, locations in groupby(iter_rows(batches), itemgetter(0)):
        with open_archive(archive) as file:
            members = (file.read_at(length, offset) for _, offset, length in locations)
            records = (zlib.decompress(member, _GZIP_WBITS) for member in members)
            for batch in batch_by_size(records, len, SLICE_BYTES):
                yield _to_record_batch(
                    [_describe(record) for record in batch], _RECORD_SCHEMA
                )


def _describe(record: bytes) -> tuple:
    header, body = split_http(record)
    fields = parse_header_fields(header)
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        _, payload = split_http(payload)
    raw_page_id = fields.get("warc-page-id", "")
    field_names = ["warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"]
    page_id = int(raw_page_id) if raw_page_id.removeprefix("-").isdigit() else None
    return *map(fields.get, field_names), page_id, payload, payload_digest(payload)
