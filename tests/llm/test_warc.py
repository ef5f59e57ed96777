"""Tests that pages round-trip through standard Zstandard files. All pages are synthetic."""

import io
from base64 import b32encode
from collections import Counter
from datetime import datetime
from hashlib import sha1
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PythonException

from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, table
from tests.support import row_multiset
from tippool.llm import queries
from tippool.llm.seekable import SeekableReader, SeekableWriter
from tippool.llm.warc import WarcArchive

PAGES = [(n, f"https://example.org/{n}", f"<p>{prose(n)}</p>") for n in range(60)]
PAGES += [(60, "https://example.org/é\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\x00")]
PAGES += [(61, None, None)]
PAGES += [(62, "https://example.org/copy", PAGES[0][2])]


@pytest.fixture
def archive(spark, tmp_path):
    pages_df = table(spark, "pages", PAGES).coalesce(1)
    captured_at = datetime(2026, 3, 2, 9)
    folder = f"{tmp_path}/a crawl"
    return WarcArchive.write(
        pages_df, folder, captured_at, frame_bytes=3000, bundle_bytes=25_000
    )


def test_frames_are_independent_and_seek_table_is_skippable():
    records = [prose(seed).encode() for seed in range(20)]
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=1500)
    positions = [writer.append(record) for record in records]
    writer.finish()
    reader = SeekableReader(file)
    assert 1 < reader.frames < len(records) and file.getvalue().endswith(
        b"\xb1\xea\x92\x8f"
    )
    for record, (frame, offset) in zip(records, positions):
        assert reader.read_frame(frame).startswith(record, offset)
    stream = zstandard.ZstdDecompressor().stream_reader(
        file.getvalue(), read_across_frames=True
    )
    assert stream.read() == b"".join(records)


def test_pages_round_trip_and_duplicates_become_revisit_records(archive):
    records = {row.page_id: row for row in archive.records().collect()}
    for page_id, _, html in PAGES[:62]:
        assert records[page_id].payload == (html or "").encode()
    assert records[60].url == "https://example.org/%C3%A9%0D%0AWARC-Type:%20x"
    assert records[61].url == "about:blank"
    assert (records[62].payload, records[62].refers_to_record) == (
        None,
        records[0].record_id,
    )

    bundles = [*Path(archive.folder, "bundles").iterdir()]
    decompressed = b"".join(zstandard.open(bundle).read() for bundle in bundles)
    assert len(bundles) == 3 and decompressed.count(
        b"WARC-Date: 2026-03-02T09:00:00Z\r\n"
    ) == len(PAGES)


def test_fetch_reads_only_the_required_frame(archive):
    first_df, target_df = (archive.index.filter(f"page_id = {n}") for n in (0, 10))
    bundle = Path(archive.folder, "bundles", first_df.first().bundle)
    assert target_df.first().bundle == bundle.name
    # Deliberately corrupt the first frame.
    bundle.write_bytes(bundle.read_bytes()[:40] + bytes(40) + bundle.read_bytes()[80:])
    assert (
        archive.fetch(target_df.select("record_id")).first().payload
        == PAGES[10][2].encode()
    )
    with pytest.raises(PythonException, match="ZstdError"):
        archive.fetch(first_df.select("record_id")).collect()


def test_ignores_partial_files_from_failed_tasks(archive):
    bundle = next(Path(archive.folder, "bundles").iterdir())
    bundle.with_name("unfinished.warc.zst").write_bytes(bundle.read_bytes()[:-30])
    assert archive.records().count() == len(PAGES)


def test_edge_case_page_metadata_matches_brute_force(spark, odd_corpus):
    pages = [(page_id, (html or "").encode()) for page_id, html in EDGE_CASE_DOCUMENTS]
    expected = Counter()
    for page_id, payload in pages:
        original_id = min(
            (n for n, other in pages if other == payload and n is not None),
            default=None,
        )
        type_and_ref = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        expected[
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        ] += 1
    assert row_multiset(queries.archived_pages(spark, odd_corpus)) == expected


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark, "pages", [(n, None, html) for n, html in enumerate(["ab", "abc"] * 2)]
    )
    records_df = WarcArchive.write(
        pages_df, str(tmp_path), min_revisit_bytes=3
    ).records()
    assert set(
        row_multiset(
            records_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
        )
    ) == {(3, 1)}


def test_empty_corpus_returns_empty_archive(spark, empty_corpus):
    assert queries.archived_pages(spark, empty_corpus).isEmpty()
