"""Sharded numeric tables keyed by 64-bit hash, built and queried one corpus block at a time.

Each block sends each shard one packet with its distinct keys in that shard's range. A key is therefore shuffled
once per block regardless of its frequency, and uniform hashes give evenly sized shards. Packets shrink as the
shard count grows, in the worst case to one row per distinct key in a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gainboard.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    distinct_hashes,
    from_binary_array,
    is_run_start,
    compress_array,
    decompress_array,
)
from gainboard.llm.steps import store

# Minimum keys per packet for per-packet compression to pay off. Smaller packets are sliced from one buffer.
_LARGE_PACKET = 256

Columns = Mapping[str, np.ndarray]
Types = Mapping[str, type]
Row = Mapping[str, pa.Scalar]
Entries = Callable[[Row], tuple[np.ndarray, Columns]]
"""Maps a block's row to its distinct keys in ascending order and their values."""


@dataclass(frozen=True)
class Sharding:
    """The number of hash range partitions, and whether their packets are compressed."""

    count: int
    compressed: bool

    @classmethod
    def for_keys(cls, total: int, per_block: int) -> Sharding:
        """Choose enough shards that each receives no more keys than a block can hold."""
        num_shards = math.ceil(max(total, 1) / per_block)
        return cls(num_shards, compressed=per_block >= _LARGE_PACKET * num_shards)


@dataclass(frozen=True)
class ShardedTable:
    """A lookup table with one row per hash range: `shard`, packed `keys` and the packed columns in `types`."""

    read: Callable[[], DataFrame]
    sharding: Sharding
    types: Types

    @cached_property
    def rows(self) -> DataFrame:
        return self.read()

    @classmethod
    def of_sums(
        cls,
        blocks: DataFrame,
        entries: Entries,
        types: Types,
        sharding: Sharding,
        finalize: Callable[[Columns], Columns] = dict,
    ) -> ShardedTable:
        """Sum values by key across blocks and apply `finalize`. The table is materialized on first use."""
        output_types = _infer_output_types(types, finalize)

        def aggregate_shard(packets: pa.Table) -> pa.Table:
            received = _ShardPackets(packets, types, sharding.compressed)
            keys, sums = received.keys, received.sums()
            packed = {
                name: [_compress(values)]
                for name, values in {"keys": keys, **finalize(sums)}.items()
            }
            return pa.table({"shard": packets["shard"][:1], **packed})

        by_shard = _build_packets(blocks, entries, types, sharding).groupBy("shard")
        rows = by_shard.applyInArrow(
            aggregate_shard, _build_schema(["shard"], ["keys", *output_types])
        )
        return cls(partial(store, rows), sharding, output_types)

    def save(self, path: str) -> dict:
        """Write the rows to a new directory, and return the JSON-serializable layout that `load` needs."""
        self.rows.write.parquet(path)
        return {
            "sharding": asdict(self.sharding),
            "types": {name: np.dtype(t).name for name, t in self.types.items()},
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, layout: dict) -> ShardedTable:
        types = {name: np.dtype(dtype).type for name, dtype in layout["types"].items()}
        return cls(
            partial(spark.read.parquet, path), Sharding(**layout["sharding"]), types
        )

    def look_up(
        self, blocks: DataFrame, keys: Callable[[Row], np.ndarray], name: str
    ) -> DataFrame:
        """Look up each block's distinct, ascending `keys`. Return `block` and column `name` for `read_lookup_results`."""
        types = self.types
        compressed = self.sharding.compressed

        def build_response(requests: pa.Table, shard: pa.Table) -> pa.Table:
            return _build_lookup_response(requests, shard, types, compressed)

        requests = _build_packets(
            blocks, lambda block: (keys(block), {}), {}, self.sharding
        )
        cogrouped = requests.groupBy("shard").cogroup(self.rows.groupBy("shard"))
        responses = cogrouped.applyInArrow(
            build_response, _build_schema(["block", "shard"], types)
        )
        return store(
            responses.groupBy("block").agg(
                _collect_packets(types, compressed).alias(name)
            )
        )


def exchange_sums(
    blocks: DataFrame,
    entries: Entries,
    types: Types,
    sharding: Sharding,
    name: str,
    finalize: Callable[[Columns], Columns] = dict,
    asking: str | None = None,
    summarize: Callable[[Columns], list[int]] | None = None,
) -> DataFrame:
    """Combine `ShardedTable.of_sums` with a lookup of the same keys, shuffling them once without storing them.

    If `asking` names a column, a block gets results only for keys where its own value in it is nonzero, and has
    no row if there are none. Each shard's `summarize` output appears once, in one block's `summaries`.
    """
    output_types = _infer_output_types(types, finalize)
    compressed = sharding.compressed

    def build_response(packets: pa.Table) -> pa.Table:
        received = _ShardPackets(packets, types, compressed)
        values = finalize(received.sums())
        offsets = received.bounds
        key_indices = received.places
        if asking:
            requested = np.flatnonzero(received.column(asking))
            offsets = np.searchsorted(requested, offsets)
            key_indices = key_indices[requested]
        response = received.packets.select(["block", "shard"]).filter(
            np.diff(offsets) > 0
        )
        for column in output_types:
            response = response.append_column(
                column,
                _encode(np.unique(offsets), values[column][key_indices], compressed),
            )
        summaries = [
            summarize(values) if summarize and row == 0 else None
            for row in range(len(response))
        ]
        return response.append_column(
            "summary", pa.array(summaries, pa.list_(pa.int64()))
        )

    by_shard = _build_packets(blocks, entries, types, sharding).groupBy("shard")
    responses = by_shard.applyInArrow(
        build_response,
        f"{_build_schema(['block', 'shard'], output_types)}, summary array<long>",
    )
    summaries = F.collect_list("summary").alias("summaries")
    return store(
        responses.groupBy("block").agg(
            _collect_packets(output_types, compressed).alias(name), summaries
        )
    )


def read_lookup_results(
    results: pa.StructScalar, column: str, dtype: type
) -> np.ndarray:
    """Return one value per key requested by a block, in key order. Missing keys get 0."""
    packets = results["packets"].values.sort(by="shard")
    return _decode(packets.field(column), dtype, results["compressed"].as_py())[1]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """Yield the rows of a block table one at a time."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield {name: batch[name][row_index] for name in batch.column_names}


def _build_schema(numbers: Iterable[str], binary_cols: Iterable[str]) -> str:
    return ", ".join(
        [
            *(f"{name} long" for name in numbers),
            *(f"{name} binary" for name in binary_cols),
        ]
    )


def _infer_output_types(types: Types, finalize: Callable[[Columns], Columns]) -> Types:
    sample_output = finalize(
        {name: np.zeros(0, dtype) for name, dtype in types.items()}
    )
    return {name: values.dtype.type for name, values in sample_output.items()}


def _collect_packets(types: Types, compressed: bool) -> Column:
    packets = F.collect_list(F.struct("shard", *types)).alias("packets")
    return F.struct(packets, F.lit(compressed).alias("compressed"))


def _compress(values: np.ndarray) -> bytes:
    """Compress an array. Only keys are unsigned; they are sorted, so delta encoding saves space."""
    return compress_array(
        np.diff(values, prepend=np.uint64(0)) if values.dtype == np.uint64 else values
    )


def _decompress(payload: pa.Scalar, dtype: type) -> np.ndarray:
    values = decompress_array(payload.as_py(), dtype)
    return values.cumsum() if values.dtype == np.uint64 else values


def _compress_packet(values: np.ndarray) -> bytes:
    """Compress a packet. Floats are dictionary-encoded, since values derived from small counts repeat often."""
    if values.dtype.kind != "f":
        return _compress(values)
    encoded = pa.array(values).dictionary_encode()
    dictionary = compress_array(encoded.dictionary.to_numpy())
    return (
        len(dictionary).to_bytes(4)
        + dictionary
        + compress_array(encoded.indices.to_numpy())
    )


def _decompress_packet(packet: pa.Scalar, dtype: type) -> np.ndarray:
    if np.dtype(dtype).kind != "f":
        return _decompress(packet, dtype)
    payload = packet.as_py()
    dictionary_end = 4 + int.from_bytes(payload[:4])
    return decompress_array(payload[4:dictionary_end], dtype)[
        decompress_array(payload[dictionary_end:], np.int32)
    ]


def _encode(offsets: np.ndarray, values: np.ndarray, compressed: bool) -> pa.Array:
    if not compressed:
        return to_binary_array(offsets, values)
    return pa.array(
        [_compress_packet(values[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _decode(
    packets: pa.Array, dtype: type, compressed: bool
) -> tuple[np.ndarray, np.ndarray]:
    if not len(packets):
        return np.zeros(1, np.int64), np.zeros(0, dtype)
    if not compressed:
        return from_binary_array(packets, dtype)
    parts = [_decompress_packet(packet, dtype) for packet in packets]
    return sizes_to_offsets(np.array([len(part) for part in parts])), np.concatenate(
        parts
    )


def _build_packets(
    blocks: DataFrame, entries: Entries, types: Types, sharding: Sharding
) -> DataFrame:
    split = partial(_split_by_shard, entries=entries, sharding=sharding)
    return blocks.mapInArrow(split, _build_schema(["block", "shard"], ["keys", *types]))


def _split_by_shard(
    batches: Iterator[pa.RecordBatch], entries: Entries, sharding: Sharding
) -> Iterator[pa.RecordBatch]:
    for block in iter_rows(batches):
        keys, columns = entries(block)
        if not len(keys):
            continue
        shard_ids = ((keys >> 32) * sharding.count >> 32).view(np.int64)
        starts = np.flatnonzero(is_run_start(shard_ids))
        offsets, columns = np.append(starts, len(keys)), {"keys": keys, **columns}
        packed = {
            name: _encode(offsets, values, sharding.compressed)
            for name, values in columns.items()
        }
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(starts)),
                "shard": shard_ids[starts],
                **packed,
            }
        )


class _ShardPackets:
    """One shard's packets and distinct `keys`. `places` maps each received key to its index in `keys`."""

    def __init__(self, packets: pa.Table, types: Types, compressed: bool):
        # Sort by block so floating-point rounding is deterministic across task retries.
        self.packets = packets.sort_by("block")
        self._types = types
        self._compressed = compressed
        self.bounds, keys = _decode(self.packets["keys"], np.uint64, compressed)
        self.keys, self.places = distinct_hashes(keys)

    def column(self, name: str) -> np.ndarray:
        return _decode(self.packets[name], self._types[name], self._compressed)[1]

    def sums(self) -> Columns:
        sums = {
            name: np.zeros(len(self.keys), dtype) for name, dtype in self._types.items()
        }
        for name, total in sums.items():
            np.add.at(total, self.places, self.column(name))
        return sums


def _build_lookup_response(
    requests: pa.Table, shard: pa.Table, types: Types, compressed: bool
) -> pa.Table:
    def read_column(name: str, dtype: type) -> np.ndarray:
        return _decompress(shard[name][0], dtype) if len(shard) else np.zeros(1, dtype)

    shard_keys = read_column("keys", np.uint64)
    offsets, requested_keys = _decode(requests["keys"], np.uint64, compressed)
    key_indices = np.minimum(
        np.searchsorted(shard_keys, requested_keys), len(shard_keys) - 1
    )
    found = shard_keys[key_indices] == requested_keys
    packed = {
        name: _encode(
            offsets, read_column(name, dtype)[key_indices] * found, compressed
        )
        for name, dtype in types.items()
    }
    return pa.table({"block": requests["block"], "shard": requests["shard"], **packed})
