"""Tests for WARC archives: file format, round trips and random access to records."""

import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.errors import AnalysisException

from kelvinlake.llm.jobs import archive_round_trip
from kelvinlake.llm.plain_sql import ARCHIVED_PAYLOADS_SQL
from kelvinlake.llm.scratch import materialize_result
from kelvinlake.llm.seekable import SeekableReader, SeekableWriter
from kelvinlake.llm.warc import Archive, resolve_revisits
from kelvinlake.llm.warc_records import parse
from tests.llm.support import TABLES, random_text, run_sql
from tests.support import (
    assert_same_rows,
    frame,
    collect_records,
    collect_sorted_tuples,
)

# A synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "ü\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def test_seekable_file_supports_random_access_and_standard_zstd_decoding():
    file = io.BytesIO()
    contents = [random_text(n, 5 * n).encode() for n in range(1, 40)]
    writer = SeekableWriter(file, frame_bytes=500)
    locations = list(map(writer.add, contents))
    writer.finish()
    reader = SeekableReader(file)
    data = file.getvalue()
    assert 1 < len(reader) < len(contents) and data.endswith(bytes.fromhex("b1ea928f"))
    for content, (frame_index, offset) in reversed(list(zip(contents, locations))):
        assert reader.frame(frame_index).startswith(content, offset)
    stream = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True)
    assert stream.read() == b"".join(contents)
    for corrupted in (b"", data[:-1], data[1:]):
        with pytest.raises(ValueError, match="seek table"):
            SeekableReader(io.BytesIO(corrupted))


def test_duplicate_payloads_of_at_least_100_bytes_become_revisit_records(
    spark, either_way, tmp_path
):
    large, small = "é" * 50, "x" * 99
    ids_and_html = [
        (7, large),
        (3, large),
        (3, large),
        (None, large),
        (1, small),
        (2, small),
    ]
    pages = [
        (n, f"http://a.example/{n}", html)
        for n, html in [*ids_and_html, (4, WARC_LIKE_PAYLOAD)]
    ]
    archive = Archive(spark, str(tmp_path / "my archive"))
    archive.write(
        frame(spark, TABLES["pages"], [*pages, (5, None, None), (6, "a\r\nB: ü", "")])
    )
    assert collect_sorted_tuples(
        archive.read(), "page_id", "record_type", "payload"
    ) == [
        *((n, "response", small.encode()) for n in (1, 2)),
        *[(3, "response", large.encode())] * 2,
        (4, "response", WARC_LIKE_PAYLOAD.encode()),
        *((n, "response", b"") for n in (5, 6)),
        *((n, "revisit", None) for n in (7, None)),
    ]
    by_id = {row.page_id: row for row in collect_records(archive.read())}
    assert (
        by_id[7].refers_to_record == by_id[None].refers_to_record == by_id[3].record_id
    )
    assert [by_id[n].url for n in (4, 5, 6)] == [
        "http://a.example/4",
        None,
        "a%0D%0AB:%20%C3%BC",
    ]


def test_resolves_revisit_payload_only_when_response_is_present(spark, tmp_path):
    pages = [(n, None, random_text(n % 2, 50)) for n in range(5)]
    archive = Archive(spark, str(tmp_path))
    archive.write(frame(spark, TABLES["pages"], pages))
    records_df = materialize_result(archive.read())
    assert collect_sorted_tuples(
        resolve_revisits(records_df), "page_id", "refers_to", "payload"
    ) == [(n, n % 2 if n > 1 else None, html.encode()) for n, _, html in pages]
    assert collect_sorted_tuples(
        resolve_revisits(records_df.filter("page_id = 4")), "payload"
    ) == [(None,)]


def test_fetches_record_without_reading_other_frames(spark, tmp_path):
    pages = [(n, f"http://a.example/{n}", random_text(n, 100)) for n in range(60)]
    archive = Archive(spark, str(tmp_path))
    pages_df = frame(spark, TABLES["pages"], pages).coalesce(1)
    archive.write(
        pages_df,
        datetime(2025, 3, 3, tzinfo=UTC),
        frame_bytes=3000,
        bundle_bytes=20_000,
    )
    bundles = sorted((tmp_path / "bundles").iterdir())
    first_frame = zstandard.decompress(bundles[0].read_bytes())
    assert len(bundles) == 3 and b"WARC-Date: 2025-03-03T00:00:00Z\r\n" in first_frame
    with pytest.raises(ValueError, match="no whole WARC record"):
        list(parse(first_frame[:-9]))

    for bundle in bundles:
        bundle.write_bytes(b"damage" + bundle.read_bytes()[6:])
    index_entries = archive.index().filter("frame > 0 AND offset > 0")
    actual = collect_sorted_tuples(archive.fetch(index_entries), "page_id", "payload")
    assert (
        actual
        == [
            (n, pages[n][2].encode())
            for (n,) in collect_sorted_tuples(index_entries, "page_id")
        ]
        != []
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        archive.write(pages_df)


def test_read_ignores_orphaned_bundle_from_failed_task(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(frame(spark, TABLES["pages"], [(1, None, "page")]))
    (bundle,) = (tmp_path / "bundles").iterdir()
    bundle.with_name("stray.warc.zst").write_bytes(bundle.read_bytes())
    assert collect_sorted_tuples(archive.read(), "payload") == [(b"page",)]


@pytest.mark.parametrize("corpus", ["small_fleet", "odd_corpus"])
def test_job_matches_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    assert_same_rows(
        archive_round_trip(spark, corpus_dir),
        run_sql(corpus_dir, ARCHIVED_PAYLOADS_SQL),
    )
