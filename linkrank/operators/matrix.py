"""The link graph as a sparse block matrix, for algorithms that use every edge in every iteration.

Nodes are hash-partitioned into shards, and the edges from one shard to another form a tile. Both
shards know the order of the tile's *slots*, so an iteration shuffles only packed numbers, not ids.
A slot represents either one source, whose value fans out after the shuffle, or one target, whose
values are summed before the shuffle. Each edge uses the slot of its higher-degree endpoint, which
distributes a hub's edges across its neighbours' shards.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkrank.plans.shipping import pickle_module_by_value
from linkrank.plans.skew import get_hot_key_threshold
from linkrank.plans.storage import checkpoint_partitioned

pickle_module_by_value(__name__)

# Target number of edges per shard, which bounds task memory.
EDGES_PER_SHARD = 1_000_000

# The message topic under which a shard stores the values of its own nodes.
STATE = "state"

Arrays = dict[str, np.ndarray]
Message = tuple[int, str, Arrays]

_MESSAGE_SCHEMA = (
    "recipient INT, sender INT, topic STRING, data BINARY, figures ARRAY<DOUBLE>"
)
_MESSAGE_ARROW_TYPES = {
    "recipient": pa.int32(),
    "sender": pa.int32(),
    "topic": pa.string(),
    "data": pa.binary(),
    "figures": pa.list_(pa.float64()),
}


@dataclass(frozen=True)
class LinkMatrix:
    """Distinct edges in a checkpointed ``layout`` of one row per shard, never shuffled again.

    Values are stored in tables of *messages*: named arrays addressed to a shard under a topic. An
    array named ``figures`` is also exposed as a column, so algorithms can collect progress metrics.
    """

    layout: DataFrame
    shards: int

    @classmethod
    def build(cls, links: DataFrame, n_links: int, summing: bool = True) -> LinkMatrix:
        """Build from about ``n_links`` rows of ``src, dst`` and optional ``weight``, deduplicating pairs.

        If ``summing`` is False, all slots represent sources, so targets receive unaggregated values.
        """
        spark = links.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        target_shards = parallelism * math.ceil(n_links / EDGES_PER_SHARD / parallelism)
        min_shard_size = min(get_hot_key_threshold(spark), EDGES_PER_SHARD)
        # With a single partition, Spark would reshuffle the layout in every iteration.
        n_shards = max(
            2, min(target_shards, math.ceil(n_links / max(min_shard_size, 1)))
        )
        sharded = links.dropna(subset=["src", "dst"]).selectExpr(
            "*",
            *(
                f"{_shard_id_sql(side, n_shards)} AS {side}_shard"
                for side in ("src", "dst")
            ),
        )
        # Each task gets one tile per matrix row and column, so even a hub's edges are spread evenly.
        diagonals = sharded.repartitionById(
            n_shards, expr(f"(src_shard + dst_shard) % {n_shards}")
        )
        schema = f"shard INT, nodes ARRAY<{dict(links.dtypes)['src']}>, edges BINARY"
        tile_halves = diagonals.mapInArrow(
            partial(_build_tile_halves, n_shards, summing),
            f"{schema}, end STRING, peer INT",
        )
        by_shard = tile_halves.repartitionById(n_shards, "shard").groupBy("shard")
        layout = by_shard.applyInArrow(
            lambda table: _merge_tile_halves(n_shards, table), schema
        )
        sharded = layout.repartitionById(n_shards, "shard").sortWithinPartitions(
            "shard"
        )
        return cls(checkpoint_partitioned(sharded), n_shards)

    def state_of(self, values: DataFrame) -> DataFrame:
        """Pack the numeric columns of ``values`` into `STATE` messages, summed by ``node``.

        An additional boolean array, ``known``, flags the nodes present in ``values``.
        """

        def pack_state(layout: pa.Table, rows: pa.Table) -> pa.Table:
            if not layout.num_rows:
                return _build_message_table(0, [])
            nodes = layout["nodes"][0].values
            input_nodes = rows["node"].cast(nodes.type)
            indices = _dictionary_encode(
                pa.chunked_array([nodes, *input_nodes.chunks])
            )[1][len(nodes) :]
            is_matched = indices < len(nodes)
            state = {
                "known": np.bincount(indices[is_matched], minlength=len(nodes)) > 0
            }
            for name in value_columns:
                column = rows[name].to_numpy()
                state[name] = np.zeros(len(nodes), column.dtype)
                np.add.at(state[name], indices[is_matched], column[is_matched])
            shard_id = layout["shard"][0].as_py()
            return _build_message_table(shard_id, [(shard_id, STATE, state)])

        value_columns = [name for name in values.columns if name != "node"]
        typed = values.withColumn("node", col("node").cast(self._node_type))
        sharded = typed.selectExpr(
            "*", f"{_shard_id_sql('node', self.shards)} AS recipient"
        )
        return self._cogrouped(["nodes"], sharded, pack_state, _MESSAGE_SCHEMA)

    def start(self, init_fn: Callable[[Shard], Arrays]) -> DataFrame:
        """Return the initial `STATE`, which ``init_fn`` computes from each shard's edges alone."""
        placeholders = self.layout.selectExpr(
            "shard AS recipient", "shard AS sender", "'' AS topic"
        )
        return self.exchange(placeholders, lambda shard: [shard.keep(init_fn(shard))])

    def exchange(
        self,
        messages: DataFrame,
        step_fn: Callable[[Shard], Iterable[Message]],
        **node_exprs: str,
    ) -> DataFrame:
        """Shuffle ``messages`` to their shards and return the messages that ``step_fn`` emits.

        ``node_exprs`` are named SQL expressions over ``node``, available through `Shard.column`.
        """
        n_shards = self.shards

        def run_step(layout: pa.Table, received: pa.Table) -> pa.Table:
            shard_id = (layout["shard"] if layout.num_rows else received["recipient"])[
                0
            ].as_py()
            return _build_message_table(
                shard_id, step_fn(Shard(shard_id, n_shards, layout, received))
            )

        columns = [
            f"transform(nodes, node -> {sql}) AS {name}"
            for name, sql in node_exprs.items()
        ]
        return self._cogrouped(["edges", *columns], messages, run_step, _MESSAGE_SCHEMA)

    def multiply(
        self,
        state: DataFrame,
        iterations: int,
        message_fn: Callable[[Shard, Arrays], Arrays],
        update_fn: Callable[[Shard, Arrays, Arrays], Arrays],
    ) -> DataFrame:
        """Run ``iterations`` steps in which each node sends its ``message_fn`` values along its edges
        and ``update_fn`` computes the next state from the previous state and the incoming sums.
        """

        def run_iteration(iteration: int, shard: Shard) -> Iterator[Message]:
            values = shard.received(STATE)
            if iteration:
                names = message_fn(shard, values)
                values = update_fn(shard, values, shard.sums("shares", names))
            yield shard.keep(values)
            if iteration < iterations:
                yield from shard.send_sums("shares", message_fn(shard, values))

        for iteration in range(iterations + 1):
            state = self.exchange(state, partial(run_iteration, iteration))
        return state

    def rows(
        self,
        messages: DataFrame,
        schema: str,
        columns_fn: Callable[[Shard], dict[str, object]],
    ) -> DataFrame:
        """Shuffle ``messages`` to their shards and return the output of ``columns_fn`` as rows."""
        n_shards = self.shards

        def build_table(layout: pa.Table, received: pa.Table) -> pa.Table:
            return pa.table(
                columns_fn(
                    Shard(layout["shard"][0].as_py(), n_shards, layout, received)
                )
            )

        return self._cogrouped(["nodes", "edges"], messages, build_table, schema)

    def node_rows(self, messages: DataFrame, **sql_types: str) -> DataFrame:
        """Return one row per ``node``, with a column for each `STATE` array in ``sql_types``."""

        def get_columns(shard: Shard) -> dict[str, object]:
            state = shard.received(STATE)
            return {
                "node": shard.column("nodes"),
                **{name: state[name] for name in sql_types},
            }

        fields = (
            f"{name} {dtype}"
            for name, dtype in {"node": self._node_type, **sql_types}.items()
        )
        return self.rows(
            messages.filter(col("topic") == STATE), ", ".join(fields), get_columns
        )

    @property
    def _node_type(self) -> str:
        return self.layout.schema["nodes"].dataType.elementType.simpleString()

    def _cogrouped(
        self, columns: Sequence[str], df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        by_recipient = df.repartitionById(self.shards, "recipient").groupBy("recipient")
        layout = self.layout.selectExpr("shard", *columns).groupBy("shard")
        return layout.cogroup(by_recipient).applyInArrow(func, schema)


class Shard:
    """Task-local view of shard ``number`` out of ``count``, with its edges and incoming messages."""

    def __init__(
        self, shard_id: int, n_shards: int, layout: pa.Table, messages: pa.Table
    ) -> None:
        self.number, self.count = shard_id, n_shards
        self._layout, self._parcels = layout, messages

    @cached_property
    def edges(self) -> Arrays:
        """The edge arrays: ``out_degree`` per node; each ``src_node`` and the ``src_slot`` it writes;
        and each ``dst_node``, the ``dst_slot`` it reads and that edge's ``weight``, if any.
        """
        return _deserialize_arrays(self._layout["edges"][0])

    def column(self, name: str) -> pa.Array:
        """Return the ``nodes`` array, or a per-node column computed by Spark."""
        return self._layout[name][0].values

    def received(self, topic: str) -> Arrays:
        """Return the arrays received for ``topic``, concatenated in sender order."""
        headers = zip(
            self._parcels["sender"].to_pylist(), self._parcels["topic"].to_pylist()
        )
        rows = sorted(
            (sender, row) for row, (sender, name) in enumerate(headers) if name == topic
        )
        return concat_arrays(
            _deserialize_arrays(self._parcels["data"][row]) for _, row in rows
        )

    def sums(self, topic: str, names: Iterable[str]) -> Arrays:
        """Return the per-node sums of the values received from `send_sums`."""
        slots, edges = self.received(topic), self.edges
        targets = edges["dst_node"].astype(np.intp)
        dst_slots = edges["dst_slot"].astype(np.intp)
        n_nodes = len(edges["out_degree"])
        return {
            name: _sum_by_index(
                targets, slots.pop(name, np.zeros(0))[dst_slots], n_nodes
            )
            for name in names
        }

    def keep(self, arrays: Arrays, topic: str = STATE) -> Message:
        """Return a message that sends ``arrays`` back to this shard."""
        return self.number, topic, arrays

    def send(
        self, topic: str, recipients: np.ndarray, arrays: Arrays
    ) -> Iterator[Message]:
        """Route each row of ``arrays`` to its recipient shard, preserving row order."""
        order = np.argsort(recipients, kind="stable")
        bounds = np.searchsorted(recipients[order], np.arange(self.count + 1))
        return _split_into_messages(topic, take_rows(arrays, order), bounds)

    def send_sums(self, topic: str, values: Arrays) -> Iterator[Message]:
        """Send the nodes' floating-point ``values`` along their edges, summed by slot."""
        edges = self.edges
        sources = edges["src_node"].astype(np.intp)
        src_slots = edges["src_slot"].astype(np.intp)
        slots = {
            name: _sum_by_index(src_slots, value[sources], edges["bounds"][-1]).astype(
                value.dtype
            )
            for name, value in values.items()
        }
        return _split_into_messages(topic, slots, edges["bounds"])

    def send_copies(self, topic: str, values: Arrays) -> Iterator[Message]:
        """Send the nodes' ``values`` along the edges of a matrix built with ``summing=False``."""
        sources = np.zeros(self.edges["bounds"][-1], np.intp)
        sources[self.edges["src_slot"]] = self.edges["src_node"]
        return _split_into_messages(
            topic, take_rows(values, sources), self.edges["bounds"]
        )


def take_rows(arrays: Arrays, indexer: np.ndarray | slice) -> Arrays:
    """Apply the same indices, mask or slice to every array."""
    return {name: values[indexer] for name, values in arrays.items()}


def concat_arrays(parts: Iterable[Arrays]) -> Arrays:
    """Concatenate arrays by name."""
    chunks = defaultdict(list)
    for part in parts:
        for name, values in part.items():
            chunks[name].append(values)
    return {name: np.concatenate(chunks.pop(name)) for name in list(chunks)}


def _shard_id_sql(node_col: str, n_shards: int) -> str:
    return f"int(pmod(xxhash64({node_col}), {n_shards}))"


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.float64, copy=False)


def _split_into_messages(
    topic: str, arrays: Arrays, bounds: np.ndarray
) -> Iterator[Message]:
    for shard_id in np.flatnonzero(np.diff(bounds)):
        yield int(shard_id), topic, take_rows(
            arrays, slice(bounds[shard_id], bounds[shard_id + 1])
        )


def _serialize_arrays(arrays: Arrays) -> bytes:
    """Byte-shuffle and compress numeric arrays, so that unused high bytes take almost no space."""
    compressed = {}
    for name, values in arrays.items():
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        compressed[name] = (
            values.dtype.str,
            values.nbytes,
            pa.compress(planes.tobytes(), "zstd", True),
        )
    return pickle.dumps(compressed)


def _deserialize_arrays(data: pa.BinaryScalar) -> Arrays:
    arrays = {}
    for name, (dtype, n_bytes, planes) in pickle.loads(data.as_buffer()).items():
        planes = np.frombuffer(pa.decompress(planes, n_bytes, "zstd"), np.uint8)
        planes = planes.reshape(np.dtype(dtype).itemsize, -1)
        arrays[name] = np.stack(list(planes), axis=1).ravel().view(dtype)
    return arrays


def _build_message_table(sender: int, messages: Iterable[Message]) -> pa.Table:
    rows = [
        dict(
            zip(
                _MESSAGE_ARROW_TYPES,
                (
                    recipient,
                    sender,
                    topic,
                    _serialize_arrays(data),
                    data.get("figures"),
                ),
            )
        )
        for recipient, topic, data in messages
    ]
    return pa.Table.from_pylist(rows, pa.schema(_MESSAGE_ARROW_TYPES))


def _dictionary_encode(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct ``ids`` in order of first occurrence, and each row's index into them."""
    ids = keys = ids.combine_chunks()
    if pa.types.is_nested(ids.type):
        keys = pa.array(map(repr, ids.to_pylist()), pa.string())
    encoded = pc.dictionary_encode(keys)
    representative_rows = np.zeros(len(encoded.dictionary), np.intp)
    representative_rows[encoded.indices.to_numpy()] = np.arange(len(ids))
    return ids.take(representative_rows), encoded.indices.to_numpy()


def _build_layout_row(
    shard_id: int, nodes: pa.Array, edges: Arrays
) -> dict[str, pa.Array]:
    return {
        "shard": pa.array([shard_id], pa.int32()),
        "nodes": pa.ListArray.from_arrays([0, len(nodes)], nodes),
        "edges": pa.array([_serialize_arrays(edges)]),
    }


def _build_tile_halves(
    n_shards: int, summing: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign slot indices within each tile and emit a node-to-slot mapping for both its shards."""
    if not (batches := list(batches)):
        return
    links = pa.Table.from_batches(batches)
    (sources, src), (targets, dst) = _dictionary_encode(
        links["src"]
    ), _dictionary_encode(links["dst"])
    tile_ids = (
        links["src_shard"].to_numpy().astype(np.int64) * n_shards
        + links["dst_shard"].to_numpy()
    )
    weights = {
        name: links[name].to_numpy() for name in {"weight"} & {*links.column_names}
    }
    unique_rows = np.unique(
        src.astype(np.int64) * len(targets) + dst, return_index=True
    )[1]
    unique_rows = unique_rows[np.argsort(tile_ids[unique_rows], kind="stable")]
    for rows in np.split(
        unique_rows, np.flatnonzero(np.diff(tile_ids[unique_rows])) + 1
    ):
        src_shard, dst_shard = divmod(int(tile_ids[rows[0]]), n_shards)
        tile_srcs, src_idx, fan_out = np.unique(
            src[rows], return_inverse=True, return_counts=True
        )
        tile_dsts, dst_idx, fan_in = np.unique(
            dst[rows], return_inverse=True, return_counts=True
        )
        is_summed = (fan_in[dst_idx] > fan_out[src_idx]) & summing
        slot_keys = np.where(is_summed, len(tile_srcs) + dst_idx, src_idx)
        _, first_rows, slot = np.unique(
            slot_keys, return_index=True, return_inverse=True
        )
        is_first = np.bincount(first_rows, minlength=len(rows)) > 0
        src_edges = take_rows({"node": src_idx, "slot": slot}, is_summed | is_first) | {
            "degree": fan_out
        }
        dst_edges = take_rows(
            {"node": dst_idx, "slot": slot, **take_rows(weights, rows)},
            ~is_summed | is_first,
        )
        for side, shard_id, peer, nodes, edges in (
            ("src", src_shard, dst_shard, sources.take(tile_srcs), src_edges),
            ("dst", dst_shard, src_shard, targets.take(tile_dsts), dst_edges),
        ):
            metadata = {"end": pa.array([side]), "peer": pa.array([peer], pa.int32())}
            yield pa.record_batch(_build_layout_row(shard_id, nodes, edges) | metadata)


def _merge_tile_halves(n_shards: int, tile_halves: pa.Table) -> pa.Table:
    """Merge a shard's tile halves into one layout row with shard-wide node and slot indices."""
    tile_halves = tile_halves.sort_by([("end", "descending"), ("peer", "ascending")])
    nodes, indices = _dictionary_encode(pc.list_flatten(tile_halves["nodes"]))
    indices = np.split(
        indices, np.cumsum(pc.list_value_length(tile_halves["nodes"]).to_numpy())[:-1]
    )
    slot_counts = {side: np.zeros(n_shards + 1, np.int64) for side in ("src", "dst")}
    out_degree = np.zeros(len(nodes), np.int64)
    parts = [
        {
            f"{side}_{field}": np.zeros(0, np.int32)
            for side in slot_counts
            for field in ("node", "slot")
        }
    ]
    for row, node_indices in enumerate(indices):
        side, peer = tile_halves["end"][row].as_py(), tile_halves["peer"][row].as_py()
        edges = _deserialize_arrays(tile_halves["edges"][row])
        node = edges.pop("node")
        slot = edges.pop("slot")
        offset = slot_counts[side].sum()
        out_degree[node_indices] += edges.pop("degree", 0)
        slot_counts[side][peer + 1] = slot.max() + 1
        reindexed = {
            f"{side}_node": node_indices[node],
            f"{side}_slot": (slot + offset).astype(np.int32),
        }
        parts.append(reindexed | edges)
    edges = concat_arrays(parts) | {
        "out_degree": out_degree,
        "bounds": np.cumsum(slot_counts["src"]),
    }
    return pa.table(_build_layout_row(tile_halves["shard"][0].as_py(), nodes, edges))
