"""Archive web pages as WARC records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to its bundle, its frame and its offset in that frame, so fetching a record takes one small read.

Tasks write uniquely named bundles, and Spark commits only the index. A bundle is part of the
archive only if the index references it, so orphan files from failed or retried tasks are never
read. Executors access the folder through ``pyarrow.fs``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    length,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tippool.llm.corpus import text_bytes
from tippool.llm.seekable import SeekableReader, SeekableWriter
from tippool.llm.warc_records import decode_record, encode_record
from tippool.llm.workers import ship_package
from tippool.operators.skew.joins import broadcast_if_small
from tippool.settings import utc_now
from tippool.storage.files import Location
from tippool.storage.scratch import materialize

FRAME_BYTES = 2**20
BUNDLE_BYTES = 2**30

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1024
_FRAMES_PER_READ = 16
# Each row includes a URL, so the broadcast threshold is lower than for key-only rows.
_MAX_BROADCAST_ORIGINALS = 100_000


@dataclass(frozen=True)
class WarcArchive:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> "WarcArchive":
        """Write each row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive folder.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        smallest id becomes the response record and the others become revisit records. Null ids
        sort last, and ties are broken by URL. Record ids are deterministic, so duplicate rows
        produce duplicate records. Null html is treated as empty. URLs are percent-encoded, and a
        missing URL becomes ``about:blank``. ``captured_at`` is in UTC and defaults to now.
        ``frame_bytes`` and ``bundle_bytes`` are uncompressed sizes.
        """
        archive = cls(pages.sparkSession, folder)
        ship_package(archive.spark)
        archive._bundles.make_folder()
        bundles_uri = archive._bundles.full_address()
        warc_date = f"{captured_at or utc_now():%Y-%m-%dT%H:%M:%SZ}"

        def write_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = _iter_rows(batches)
            for first_row in rows:
                remaining = chain([first_row], rows)
                yield from _write_bundle(
                    remaining, bundles_uri, warc_date, frame_bytes, bundle_bytes
                )

        records = _with_originals(pages, min_revisit_bytes)
        entries = records.mapInArrow(write_bundles, from_arrow_schema(_INDEX_SCHEMA))
        entries.write.parquet(f"{folder}/index")
        return archive

    @property
    def index(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def records(self) -> DataFrame:
        """Read all records from the bundles and verify their payload digests.

        A revisit record has a null ``payload`` but keeps the original payload's size and digest.
        It references its response by record id (``refers_to_record``) and page id (``refers_to``).
        """
        return self._read(self.index)

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them."""
        return self._read(self.index.join(record_ids, "record_id", "left_semi"))

    @property
    def _bundles(self) -> Location:
        return Location(self.spark, f"{self.folder}/bundles")

    def _read(self, entries: DataFrame) -> DataFrame:
        ship_package(self.spark)
        bundles_uri = self._bundles.full_address()

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = _resolve_file_system(bundles_uri)
            for bundle, bundle_entries in groupby(
                _iter_rows(batches), itemgetter("bundle")
            ):
                with fs.open_input_file(f"{folder}/{bundle}") as file:
                    reader = SeekableReader(file)
                    for frame, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        content = reader.read_frame(frame)
                        records = [
                            decode_record(content, entry["offset"])
                            for entry in frame_entries
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        # Index entries are far smaller than their records, so AQE must not coalesce by their size.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        frame_bucket = expr(f"frame DIV {_FRAMES_PER_READ}")
        locations = entries.select("bundle", "frame", "offset").repartition(
            num_partitions, "bundle", frame_bucket
        )
        sorted_locations = locations.sortWithinPartitions("bundle", "frame", "offset")
        return sorted_locations.mapInArrow(
            read_frames, from_arrow_schema(_RECORD_SCHEMA)
        )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Prepare pages for ``encode_record``, linking each duplicate payload to its original.

    Duplicates are aggregated by digest, so they are never collected into a single task.
    """
    records = pages.select(
        col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload")
    ).withColumns({"payload_bytes": length("payload"), "sha1": unhex(sha1("payload"))})
    records = records.withColumn("record_id", _record_id())

    sort_key = struct(
        isnull("page_id").alias("lacks_id"), "page_id", "url", "record_id"
    )
    duplicates = (
        records.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("sha1", xxhash64("payload").alias("second_hash"))
        .agg(F.min(sort_key).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    originals = broadcast_if_small(
        materialize(duplicates, "shared-payloads"), _MAX_BROADCAST_ORIGINALS
    )
    is_revisit = col("original.record_id") != col("record_id")
    return (
        records.withColumn("second_hash", xxhash64("payload"))
        .join(originals, ["sha1", "second_hash"], "left")
        .withColumn("original", when(is_revisit, col("original")))
        .withColumn("payload", when(isnull("original"), col("payload")))
        .drop("second_hash", "copies")
    )


def _record_id() -> Column:
    """Build a version 8 UUID from the hash of a page's id, URL and payload digest."""
    hex_digest = sha2(to_json(struct("page_id", "url", "sha1")), 256)
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return regexp_replace(hex_digest, uuid_pattern, "urn:uuid:$1-$2-8$3-8$4-$5")


def _write_bundle(
    pages: Iterator[dict],
    bundles_uri: str,
    warc_date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write pages until the bundle is full, and yield their index entries."""
    fs, folder = _resolve_file_system(bundles_uri)
    filename = f"{uuid4().hex}.warc.zst"
    entries = []
    bytes_written = 0
    with fs.open_output_stream(f"{folder}/{filename}", compression=None) as stream:
        writer = SeekableWriter(stream, frame_bytes)
        for page in pages:
            record = encode_record(page, warc_date)
            entry = (
                page["record_id"],
                page["page_id"],
                filename,
                *writer.append(record),
                len(record),
            )
            entries.append(dict(zip(_INDEX_SCHEMA.names, entry)))
            if len(entries) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                entries = []
            bytes_written += len(record)
            if bytes_written >= bundle_bytes:
                break
        writer.finish()
    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, which is not percent-encoded."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), ":/@"))
