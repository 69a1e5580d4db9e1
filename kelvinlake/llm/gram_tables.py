"""Count and look up n-grams, packing many of them into each Spark row.

A corpus has as many n-grams as words, so one row per n-gram would be ten times the size of the
text. Instead, each block of text deduplicates its n-grams, hash-partitions them into shards and
emits one packed row per shard. A block emits each n-gram only once, however frequent it is.

With a very large shard count, each row would hold only a few n-grams. Blocks then partition into
buckets that each cover a range of shards. Intermediate relays merge the rows that several blocks
sent to a bucket and repartition them into narrower ranges.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import lengths_to_offsets, combine, find_run_offsets
from kelvinlake.llm.packing import pack, unpack
from kelvinlake.llm.scratch import Scratch
from kelvinlake.llm.tasks import (
    Columns,
    rows_to_columns,
    map_sorted_rows,
    map_partition_batches,
    iter_rows,
)

# Equal-length columns, with one table entry per position.
Entries = Sequence[np.ndarray]

PARTS_SCHEMA = "table string, shard int, keys binary, values binary"
_RESPONSES_SCHEMA = "block long, table string, shard int, values binary"
# A model gets one replica for every this many requesting blocks per shard.
_BLOCKS_PER_REPLICA = 4


class Blocks:
    """Materialized rows, each with a unique ``block`` id and packed columns in ``content``."""

    def __init__(self, rows: DataFrame):
        self.rows, self.count = rows, rows.count()

    @classmethod
    def stored(cls, rows: DataFrame, scratch: Scratch) -> "Blocks":
        """Assign block ids to rows with a ``content`` column and write them to scratch storage."""
        return cls(
            scratch.table(rows.withColumn("block", F.monotonically_increasing_id()))
        )


class Hop(NamedTuple):
    """One hop of a multi-stage shuffle into ``shards``. Each bucket covers ``span`` shards."""

    shards: int
    span: int = 1
    fanout: int = 1

    @classmethod
    def first(cls, n_shards: int, max_fanout: int) -> "Hop":
        """Return the first hop of the shortest route with a uniform fanout up to ``max_fanout``."""
        n_hops = max(1, math.ceil(math.log(n_shards, max_fanout)))
        fanout = math.ceil(n_shards ** (1 / n_hops))
        return cls(n_shards, fanout ** (n_hops - 1), fanout)

    def next(self) -> "Hop":
        """Return the next hop, which relays use to repartition."""
        return self._replace(span=self.span // self.fanout)


class PartitionedKeys:
    """Deduplicated ``keys``, sorted by bucket and ordered within it for compact packing."""

    def __init__(self, keys: Entries, hop: Hop = Hop(shards=1)):
        codes, fingerprints = pd.factorize(_fingerprints(keys))
        unique_indices = np.empty(len(fingerprints), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        buckets = (fingerprints % np.uint64(hop.shards)).view(np.int64) // hop.span
        order = _argsort_by_address(buckets, keys[0][unique_indices])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        offsets = find_run_offsets(buckets[order])
        unique_indices = unique_indices[order]
        self.keys = [column[unique_indices] for column in keys]
        self._places = inverse_order[codes]
        self._addresses = buckets[order[offsets[:-1]]]
        self._slices = [slice(*bounds) for bounds in pairwise(offsets.tolist())]

    def sums(self, values: Entries) -> Entries:
        """Sum each column of ``values`` by key."""
        return [np.bincount(self._places, column) for column in values]

    def parts(self, table: str, values: Entries = ()) -> Columns:
        """Return one packed row per bucket, with its keys and their summed ``values``."""
        return {
            "table": [table] * len(self._addresses),
            "shard": self._addresses,
            "keys": self._packed(self.keys),
            "values": self._packed(self.sums(values)),
        }

    def spread(self, responses: Mapping[int, bytes]) -> Entries:
        """Map per-bucket responses back to the original keys, using 0 for missing responses."""
        values = []
        for bucket, bucket_slice in zip(self._addresses.tolist(), self._slices):
            columns = unpack(responses[bucket]) if bucket in responses else []
            values = values or [np.zeros(len(self.keys[0])) for _ in columns]
            for output, bucket_values in zip(values, columns):
                output[bucket_slice] = bucket_values
        return [column[self._places] for column in values]

    def _packed(self, columns: Entries) -> list[bytes]:
        return [
            pack(column[bucket_slice] for column in columns)
            for bucket_slice in self._slices
        ]


def merge_partial_counts(
    partials_df: DataFrame, hop: Hop, finalize: Callable = lambda shard, sums: sums
) -> DataFrame:
    """Merge partial counts partitioned for ``hop`` into one row per table and shard.

    Each row's values are ``finalize(shard, sums)``.
    """

    def merge_partition(rows: Iterator[dict]) -> Iterator[Columns]:
        for (table, shard, _), group in groupby(
            rows, itemgetter("table", "shard", "relay")
        ):
            keys, values = map(
                _unpack_and_concat, zip(*map(itemgetter("keys", "values"), group))
            )
            if hop.span > 1:
                yield PartitionedKeys(keys, hop.next()).parts(table, values)
            else:
                entries = PartitionedKeys(keys)
                merged_row = (
                    table,
                    shard,
                    pack(entries.keys),
                    pack(finalize(shard, entries.sums(values))),
                )
                yield rows_to_columns([merged_row], "table", "shard", "keys", "values")

    relay_col = F.pmod(F.hash("keys", F.spark_partition_id()), hop.span)
    merged_df = _map_by_relay(partials_df, relay_col, merge_partition, PARTS_SCHEMA)
    return (
        merge_partial_counts(merged_df, hop.next(), finalize)
        if hop.span > 1
        else merged_df
    )


@dataclass(frozen=True)
class GramTables:
    """Aggregated n-gram tables, identified by name, and the first hop towards their shards."""

    rows: DataFrame
    hop: Hop

    def plus(self, rows: DataFrame) -> "GramTables":
        """Return a copy that also includes the tables in ``rows``."""
        return replace(self, rows=self.rows.unionByName(rows))

    def as_blocks(self, table: str) -> Blocks:
        """Return one block per shard of ``table``, with its keys and values as the content."""
        content = F.array("keys", "values").alias("content")
        table_df = self.rows.where(F.col("table") == table)
        return Blocks(
            table_df.select(F.col("shard").cast("long").alias("block"), content)
        )

    def consult(
        self,
        blocks: Blocks,
        tables: Sequence[str],
        get_keys: Callable[[Entries], dict[str, Entries]],
        process_block: Callable[[Entries, dict[str, Entries]], Iterable[Columns]],
        schema: str,
        scratch: Scratch,
    ) -> DataFrame:
        """Look up each block's keys and return the rows of ``process_block(content, values)``.

        ``values`` maps each of ``tables`` to its values for the keys from ``get_keys(content)``.
        Unknown keys get 0. If all of the keys' shards are empty, no columns are returned.
        """
        hop = self.hop

        def build_requests(batches) -> Iterator[Columns]:
            for row in iter_rows(batches):
                for table, keys in get_keys(_unpack_content(row)).items():
                    requests = PartitionedKeys(keys, hop).parts(table)
                    yield {**requests, "block": [row["block"]] * len(requests["shard"])}

        def process_responses(rows: Iterator[dict]) -> Iterator[Columns]:
            for _, group in groupby(rows, itemgetter("block")):
                content = _unpack_content(next(group))
                responses = {table: {} for table in tables}
                for row in group:
                    responses[row["table"]][row["shard"]] = row["values"]
                values = {
                    table: PartitionedKeys(keys, hop).spread(responses[table])
                    for table, keys in get_keys(content).items()
                }
                yield from process_block(content, values)

        blocks_df = blocks.rows.select("block", "content")
        requests_df = map_partition_batches(
            blocks_df,
            build_requests,
            "table string, shard int, keys binary, block long",
        )
        blocks_per_shard = blocks.count / hop.shards
        if hop.span > 1:
            responses_df = self._relayed(
                requests_df,
                tables,
                math.ceil(blocks_per_shard * hop.span) or 1,
                scratch,
            )
        else:
            responses_df = self._answered(
                requests_df,
                tables,
                math.ceil(blocks_per_shard / _BLOCKS_PER_REPLICA) or 1,
            )
        combined_df = _stack(blocks_df, responses_df).repartition("block")
        return map_sorted_rows(
            combined_df, ["block", "table"], process_responses, schema
        )

    def _answered(
        self, requests_df: DataFrame, tables: Sequence[str], n_replicas: int
    ) -> DataFrame:
        shards_df = self.rows.where(F.col("table").isin(*tables))
        shards_df = shards_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        salted_requests_df = requests_df.withColumn(
            "copy", F.pmod(F.hash("block"), n_replicas)
        )
        combined_df = _stack(shards_df, salted_requests_df).repartition(
            "table", "shard", "copy"
        )
        return map_sorted_rows(
            combined_df, ["table", "shard", "block"], _serve_lookups, _RESPONSES_SCHEMA
        )

    def _relayed(
        self,
        requests_df: DataFrame,
        tables: Sequence[str],
        n_relays: int,
        scratch: Scratch,
    ) -> DataFrame:
        """Merge each bucket's requests into ``n_relays`` blocks to look up via the next hop."""
        relay_col = F.pmod(F.hash("block"), n_relays)
        merge_requests = partial(_merge_requests, tables)
        relay_blocks = Blocks.stored(
            _map_by_relay(
                requests_df, relay_col, merge_requests, "content array<binary>"
            ),
            scratch,
        )

        def get_keys(content: Entries) -> dict[str, Entries]:
            (table_idx, _), _, _, *keys = content
            return {tables[table_idx]: keys}

        next_hop_tables = replace(self, hop=self.hop.next())
        return next_hop_tables.consult(
            relay_blocks, tables, get_keys, _route_responses, _RESPONSES_SCHEMA, scratch
        )


def _map_by_relay(
    df: DataFrame, relay_col: Column, func: Callable, schema: str
) -> DataFrame:
    partition_cols = ["table", "shard", "relay"]
    partitioned_df = df.withColumn("relay", relay_col).repartition(*partition_cols)
    return map_sorted_rows(partitioned_df, partition_cols, func, schema)


def _merge_requests(
    tables: Sequence[str], requests: Iterator[dict]
) -> Iterator[Columns]:
    """Yield each relay's content: table index and bucket, requester ids, key counts and keys."""
    for (table, bucket, _), group in groupby(
        requests, itemgetter("table", "shard", "relay")
    ):
        block_ids, keys = zip(*((row["block"], unpack(row["keys"])) for row in group))
        metadata = (
            [tables.index(table), bucket],
            block_ids,
            [len(columns[0]) for columns in keys],
        )
        yield {
            "content": [
                [pack([*map(np.array, metadata), *map(np.concatenate, zip(*keys))])]
            ]
        }


def _route_responses(
    content: Entries, values_by_table: dict[str, Entries]
) -> Iterator[Columns]:
    (_, bucket), block_ids, lengths, *_ = content
    ((table, values),) = values_by_table.items()
    responses = (
        (block_id, table, bucket, pack(column[start:end] for column in values))
        for block_id, (start, end) in zip(
            block_ids, pairwise(lengths_to_offsets(lengths))
        )
    )
    yield rows_to_columns(responses, "block", "table", "shard", "values")


def _serve_lookups(rows: Iterator[dict]) -> Iterator[Columns]:
    """Serve the requests that follow each shard's data row. Shards without one are skipped."""
    for (table, shard), group in groupby(rows, itemgetter("table", "shard")):
        shard_row = next(group)
        if shard_row["block"] is not None:
            continue
        index = pd.Index(_fingerprints(unpack(shard_row["keys"])))
        values = [np.append(column, 0) for column in unpack(shard_row["values"])]
        responses = []
        for row in group:
            if row["block"] is not None:
                positions = index.get_indexer(_fingerprints(unpack(row["keys"])))
                responses.append(
                    (
                        row["block"],
                        table,
                        shard,
                        pack(column[positions] for column in values),
                    )
                )
        yield rows_to_columns(responses, "block", "table", "shard", "values")


def _argsort_by_address(buckets: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Return a stable argsort by bucket and low key bits, using a single fast integer sort."""
    buckets = buckets - buckets.min(initial=np.iinfo(np.int64).max)
    index_bits = len(key).bit_length()
    key_bits = 62 - index_bits - int(buckets.max(initial=0)).bit_length()
    sort_keys = buckets << key_bits | key & (2**key_bits - 1)
    return np.sort(sort_keys << index_bits | np.arange(len(key))) & (2**index_bits - 1)


def _unpack_content(row: dict) -> Entries:
    return [column for packed in row["content"] for column in unpack(packed)]


def _unpack_and_concat(packed: Iterable[bytes]) -> Entries:
    return [np.concatenate(chunks) for chunks in zip(*map(unpack, packed))]


def _fingerprints(keys: Entries) -> np.ndarray:
    columns = [column.view(np.uint64) for column in keys]
    return reduce(combine, columns, np.ones(1, np.uint64))


def _stack(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.unionByName(right_df, allowMissingColumns=True)
