"""Web archives: WARC records in seekable Zstandard bundles, with an index of record locations.

::

    FOLDER/bundles/DIGEST.warc.zst   written by the executors, content-addressed
    FOLDER/index/                    Parquet: record_id, page_id, bundle, frame, offset

Spark commits the index, and only the bundles it references belong to the archive, so failed or
retried tasks add no extra records. Executors access the folder through Arrow filesystems, which
support HDFS, object stores and shared mounts.
"""

import hashlib
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.llm.scratch import Scratch, materialize_result
from kelvinlake.llm.seekable import SeekableReader, SeekableWriter
from kelvinlake.llm.tasks import (
    MEGABYTE,
    Columns,
    rows_to_columns,
    map_sorted_rows,
    map_partition_batches,
    iter_rows,
)
from kelvinlake.llm.warc_records import Record, parse, serialise
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import SHUFFLE_PARTITIONS_CONF
from kelvinlake.storage.files import Files

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame int, offset int"
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, payload_digest string, "
    "refers_to_record string, payload binary"
)
# Number of consecutive frames in a bundle that are assigned to the same read task.
_FRAMES_PER_SPLIT = 16


class Archive:
    """An indexed WARC archive stored in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.folder = Files(spark, folder).absolute(folder)

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        frame_bytes: int = MEGABYTE // 4,
        bundle_bytes: int = 256 * MEGABYTE,
    ) -> None:
        """Write one record per page. The folder must not already contain an archive.

        The payload is the UTF-8 encoded ``html``, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is written as a response
        and the rest as revisits. Null IDs sort last, rows tied for the smallest ID are all
        responses, and duplicate rows produce identical records. The ``url`` is percent-encoded;
        an empty one reads back as null. ``frame_bytes`` and ``bundle_bytes`` are uncompressed sizes.
        """
        payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
        rows = pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            payload.alias("payload"),
            F.length(payload).alias("payload_bytes"),
            F.sha2(payload, 256).alias("digest"),
        )
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        first_id = F.col("first_id")
        is_revisit = first_id.isNotNull() & ~first_id.eqNullSafe(F.col("page_id"))
        original = F.struct(first_id.alias("page_id"), F.col("first_url").alias("url"))
        with Scratch(self._spark) as scratch:
            canonical_pages = scratch.table(
                _find_canonical_pages(
                    rows.filter(rows.payload_bytes >= min_revisit_bytes)
                )
            )
            rows = lookup_join(rows, canonical_pages, ["digest"], "left").withColumns(
                {
                    "original": F.when(is_revisit, original),
                    "payload": F.when(~is_revisit, rows.payload),
                }
            )
            write_partition = partial(
                _write_archives, self.folder, date, frame_bytes, bundle_bytes
            )
            map_partition_batches(rows, write_partition, _INDEX_SCHEMA).write.parquet(
                f"{self.folder}/index"
            )

    def index(self) -> DataFrame:
        """Return each record's location: its bundle, frame and offset within the frame."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def read(self) -> DataFrame:
        """Read all records, with the fields of ``Record``. A bundle can be split across tasks."""
        return self._read(self.index())

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Look up records by ``record_id``, reading only the frames that contain them."""
        return self._read(
            self.index().join(record_ids.select("record_id"), "record_id", "semi")
        )

    def _read(self, locations: DataFrame) -> DataFrame:
        frames = locations.groupBy("bundle", "frame").agg(
            F.collect_list("offset").alias("offsets")
        )
        split_id = F.floor(F.col("frame") / _FRAMES_PER_SPLIT)
        # Set the partition count explicitly, or Spark would size tasks by the tiny index rows.
        n_partitions = int(self._spark.conf.get(SHUFFLE_PARTITIONS_CONF))
        frames = frames.repartition(n_partitions, "bundle", split_id)
        read_partition = partial(_read_frames, self.folder)
        return map_sorted_rows(
            frames, ["bundle", "frame"], read_partition, _RECORDS_SCHEMA
        )


def resolve_revisits(
    records: DataFrame, inherited_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill in each revisit's ``inherited_columns`` from the response it references.

    Adds ``refers_to``, the referenced response's ``page_id`` (null for responses). If the response
    is missing, ``refers_to`` and the inherited columns are null. Only referenced responses are
    shuffled or broadcast, salted if they have many revisits. ``records`` is scanned more than once.
    """
    responses = records.filter(F.col("record_type") == "response").drop("refers_to")
    revisits = records.filter(F.col("record_type") == "revisit").drop(
        "refers_to", *inherited_columns
    )
    join_key = "refers_to_record"
    id_columns = F.col("record_id").alias(join_key), F.col("page_id").alias("refers_to")
    referenced_ids = materialize_result(revisits.select(join_key).distinct())
    targets = lookup_join(
        responses.select(*id_columns, *inherited_columns),
        referenced_ids,
        [join_key],
        "semi",
    )
    resolved = lookup_join(
        revisits, materialize_result(targets.distinct()), [join_key], "left"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_canonical_pages(pages: DataFrame) -> DataFrame:
    """Return the page with the smallest ID for each duplicated payload."""
    first = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("first")
    duplicates = (
        pages.groupBy("digest").agg(first, F.count("*").alias("n")).filter("n > 1")
    )
    return duplicates.select("digest", "first.*").toDF(
        "digest", "first_id", "first_url"
    )


def _resolve_bundle_folder(folder: str) -> tuple[fs.FileSystem, str]:
    uri = quote(f"{folder}/bundles", safe=":/@")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_archives(
    folder: str, date: str, frame_bytes: int, bundle_bytes: int, pieces: Iterator
) -> Iterator[Columns]:
    filesystem, bundle_dir = _resolve_bundle_folder(folder)
    pages = iter_rows(pieces)
    for first_page in pages:
        filesystem.create_dir(bundle_dir)
        temp_path = f"{bundle_dir}/_{uuid4().hex}"
        hasher = hashlib.sha256()
        size = 0
        locations = []
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            writer = SeekableWriter(file, frame_bytes)
            for page in chain([first_page], pages):
                record_id, record = serialise(page, date)
                locations.append((record_id, page["page_id"], *writer.add(record)))
                hasher.update(record_id.encode())
                size += len(record)
                if size >= bundle_bytes:
                    break
            writer.finish()
        bundle_name = f"{hasher.hexdigest()[:32]}.warc.zst"
        filesystem.move(temp_path, f"{bundle_dir}/{bundle_name}")
        columns = rows_to_columns(locations, "record_id", "page_id", "frame", "offset")
        yield {**columns, "bundle": [bundle_name] * len(locations)}


def _read_frames(folder: str, frames: Iterator[dict]) -> Iterator[Columns]:
    filesystem, bundle_dir = _resolve_bundle_folder(folder)
    for bundle_name, bundle_frames in groupby(frames, itemgetter("bundle")):
        with filesystem.open_input_file(f"{bundle_dir}/{bundle_name}") as file:
            reader = SeekableReader(file)
            for row in bundle_frames:
                data = reader.frame(row["frame"])
                yield rows_to_columns(
                    (next(parse(data, offset)) for offset in row["offsets"]),
                    *Record._fields,
                )
