"""Compute corpus-wide key counts and make them available to each block of texts.

One row per word or n-gram would shuffle many times the size of the corpus. Instead, each block
pre-aggregates its keys and sends the counts as a few compressed messages. Equal keys are routed to
the same node, which sums their counts and returns the totals along the same route.

With very many blocks, each message would hold a single key, so keys are then routed through a
butterfly network and aggregated at every hop. No node holds much more than one block's worth of
keys, regardless of key skew.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import mix64, find_group_offsets
from quayside.llm.batches import map_texts
from quayside.operators.execution import materialize, repartition_by_keys

BLOCK_BYTES = 4 << 20

# Distinct unsigned keys in ascending order, and their counts with one row per count type.
KeyCounts = tuple[np.ndarray, np.ndarray]
# Maps the keys of a block's local counts to their corpus-wide counts.
GlobalCountLookup = Callable[[np.ndarray], np.ndarray]

_REQUEST_SCHEMA = "node BIGINT, sender BIGINT, keys BINARY, counts BINARY"
_RESPONSE_SCHEMA = "node BIGINT, sender BIGINT, counts BINARY"


class TextBlockStore:
    """Rows with a ``text`` column, materialized to shared storage as compressed blocks with IDs."""

    def __init__(
        self, docs: DataFrame, block_bytes: int = BLOCK_BYTES, max_fan_out: int = 1024
    ) -> None:
        blocks_df = map_texts(
            docs, _serialize_block, "n_bytes BIGINT, rows BINARY", block_bytes
        )
        self._stored = materialize(
            blocks_df.withColumn("block", F.monotonically_increasing_id())
        )
        self.n_bytes = self._stored.agg(F.sum("n_bytes")).first()[0] or 0
        n_cores = docs.sparkSession.sparkContext.defaultParallelism
        n_nodes = max(self.n_bytes / block_bytes, n_cores, 2)
        self._n_hops = math.ceil(math.log(n_nodes, max_fan_out))
        self._fan_out = math.ceil(n_nodes ** (1 / self._n_hops))

    def map(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's ID and rows, and return the combined output."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, rows in zip(batch["block"].to_pylist(), batch["rows"]):
                    yield from func(block_id, _deserialize_block(rows)).to_batches()

        return self._stored.mapInArrow(map_blocks, schema)

    def map_with(
        self,
        side_input_df: DataFrame,
        func: Callable[[int, pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` the side input rows with a matching ``block``."""

        def map_block(block: pa.Table, side_input: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(),
                _deserialize_block(block["rows"][0]),
                side_input,
            )

        return _apply_cogrouped(self._stored, side_input_df, "block", map_block, schema)

    def map_with_totals(
        self,
        count_func: Callable[[pa.RecordBatch], KeyCounts],
        func: Callable[[int, pa.RecordBatch, GlobalCountLookup], pa.Table],
        schema: str,
        n_kinds: int = 1,
    ) -> DataFrame:
        """Like ``map``, but also pass ``func`` a lookup of key counts summed over all blocks."""
        network = _ButterflyNetwork(self._fan_out, self._n_hops, n_kinds)

        def apply_with_totals(
            block_id: int, rows: pa.RecordBatch, responses: pa.Table
        ) -> pa.Table:
            return func(block_id, rows, lambda keys: network.totals(0, keys, responses))

        requests_df = self.map(
            lambda block_id, rows: network.asks(block_id, 0, *count_func(rows)),
            _REQUEST_SCHEMA,
        )
        responses_df = _resolve_requests(requests_df, network, hop=1).withColumnRenamed(
            "node", "block"
        )
        return self.map_with(responses_df, apply_with_totals, schema)


def count_keys(keys: np.ndarray) -> KeyCounts:
    """Count the occurrences of each distinct key."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys, counts[None]


def lookup_global_counts(
    keys: np.ndarray, count_lookup: GlobalCountLookup
) -> np.ndarray:
    """Return the corpus-wide count of each key that was passed to ``count_keys``."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return count_lookup(unique_keys)[0, inverse]


@dataclass(frozen=True)
class _ButterflyNetwork:
    """Router with node IDs in base ``fan_out``. Each hop sets one digit from the key's hash."""

    fan_out: int
    n_hops: int
    n_kinds: int

    def asks(
        self, sender: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        order, digits = self._route(hop, keys)
        offsets = find_group_offsets(digits)
        # Block IDs are not contiguous, so hash the ID to choose the block's entry node.
        node = (
            sender
            if hop
            else mix64(np.uint64([sender])).item() % self.fan_out**self.n_hops
        )
        stride = self.fan_out**hop
        partitions = [order[start:stop] for start, stop in pairwise(offsets)]
        return _build_messages(
            node
            + (digits[offsets[:-1]].astype(np.int64) - node // stride % self.fan_out)
            * stride,
            sender,
            keys=[
                _compress_integers(np.diff(keys[idx], prepend=np.uint64(0)))
                for idx in partitions
            ],
            counts=[_compress_integers(counts[:, idx]) for idx in partitions],
        )

    def merge(self, requests: pa.Table) -> tuple[KeyCounts, list[np.ndarray]]:
        """Return a node's counts summed by key, and each request's indices into the merged keys."""
        key_arrays = [
            np.cumsum(_decompress_integers(keys), dtype=np.uint64)
            for keys in requests["keys"].to_pylist()
        ]
        keys, inverse = np.unique(np.concatenate(key_arrays), return_inverse=True)
        sums = np.array(
            [np.bincount(inverse, counts) for counts in self._counts(requests)],
            np.int64,
        )
        return (keys, sums), np.split(
            inverse, np.cumsum([len(array) for array in key_arrays[:-1]])
        )

    def totals(self, hop: int, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        totals = np.empty((self.n_kinds, len(keys)), np.int64)
        if len(keys):
            totals[:, self._route(hop, keys)[0]] = self._counts(
                responses.sort_by("sender")
            )
        return totals

    def _route(self, hop: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        digits = (mix64(keys) // self.fan_out**hop % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        return order, digits[order]

    def _counts(self, messages: pa.Table) -> np.ndarray:
        compressed = messages["counts"].to_pylist()
        return np.hstack(
            [
                _decompress_integers(counts).reshape(self.n_kinds, -1)
                for counts in compressed
            ]
        )


def _resolve_requests(
    requests_df: DataFrame, network: _ButterflyNetwork, hop: int
) -> DataFrame:
    """Return the response to each request from the nodes at depth ``hop`` in the network."""

    def build_responses(
        requests: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray]
    ) -> pa.Table:
        counts = [_compress_integers(totals[:, idx]) for idx in key_indices]
        return _build_messages(
            requests["sender"].to_numpy(), requests["node"][0].as_py(), counts=counts
        )

    def aggregate_and_respond(requests: pa.Table) -> pa.Table:
        (_, sums), key_indices = network.merge(requests)
        return build_responses(requests, sums, key_indices)

    def forward_requests(requests: pa.Table) -> pa.Table:
        return network.asks(
            requests["node"][0].as_py(), hop, *network.merge(requests)[0]
        )

    def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
        (keys, _), key_indices = network.merge(requests)
        return build_responses(
            requests, network.totals(hop, keys, responses), key_indices
        )

    if hop == network.n_hops:
        return (
            repartition_by_keys(requests_df, "node")
            .groupBy("node")
            .applyInArrow(aggregate_and_respond, _RESPONSE_SCHEMA)
        )
    requests_df = materialize(requests_df)
    forwarded_df = (
        repartition_by_keys(requests_df, "node")
        .groupBy("node")
        .applyInArrow(forward_requests, _REQUEST_SCHEMA)
    )
    return _apply_cogrouped(
        requests_df,
        _resolve_requests(forwarded_df, network, hop + 1),
        "node",
        relay_responses,
        _RESPONSE_SCHEMA,
    )


def _apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    left_groups, right_groups = (
        repartition_by_keys(df, key).groupBy(key) for df in (left, right)
    )
    return left_groups.cogroup(right_groups).applyInArrow(func, schema)


def _serialize_block(rows: pa.RecordBatch) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return pa.record_batch(
        {"n_bytes": [rows.nbytes], "rows": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_block(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(serialized.as_py(), options=options).read_next_batch()


def _build_messages(
    nodes: np.ndarray, sender: int, **payloads: list[bytes]
) -> pa.Table:
    columns = {name: pa.array(values, pa.binary()) for name, values in payloads.items()}
    return pa.table({"node": nodes, "sender": np.full(len(nodes), sender), **columns})


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers by byte plane, so unused high bytes take almost no space."""
    planes = values.astype("<u8").ravel().view(np.uint8).reshape(-1, 8).T
    return values.size.to_bytes(4) + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _decompress_integers(compressed: bytes) -> np.ndarray:
    planes = pa.decompress(compressed[4:], 8 * int.from_bytes(compressed[:4]), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()
