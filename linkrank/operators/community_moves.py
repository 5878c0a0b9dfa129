"""One Louvain local-move iteration, as three message exchanges over a symmetric `LinkMatrix`.

Each community has an owner shard that aggregates its volume. Nodes then send their community label
and its volume to their neighbours, and each node picks the best candidate. No task sees all
neighbours of a *hub*: its candidates are scored on the owner shards, which return only a shortlist.

The state holds each node's ``label``, ``volume``, internal weight (``inside``) and ``is_hub`` flag.
Every node has a zero-weight self-loop, so its current community is always a candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from linkrank.operators.matrix import (
    STATE,
    Arrays,
    Message,
    Shard,
    concat_arrays,
    take_rows,
)
from linkrank.plans.shipping import pickle_module_by_value

pickle_module_by_value(__name__)


def announce_hubs(shard: Shard) -> Iterator[Message]:
    """Send each hub's address (local index and shard) and volume to its neighbours."""
    state = shard.received(STATE)
    address = np.arange(len(state["label"])) * shard.count + shard.number
    hubs = {"hub_address": address, "hub_volume": state["volume"]}
    yield shard.keep(state)
    yield from shard.send_copies(
        "hubs", {name: hubs[name] * state["is_hub"] for name in hubs}
    )


def note_hubs(shard: Shard) -> Iterator[Message]:
    """Record which slots belong to hubs and send the initial community statistics."""
    hubs = shard.received("hubs")
    slots = np.flatnonzero(hubs["hub_volume"])
    return _send_community_stats(
        shard, shard.received(STATE) | take_rows(hubs, slots) | {"hub_slot": slots}
    )


def weigh(total_volume: int, shard: Shard) -> Iterator[Message]:
    """Send total community volumes to member shards and a candidate shortlist to each hub."""
    if state := shard.received(STATE):
        yield shard.keep(state)
    if not (members := shard.received("members")):
        return
    labels, label_idx = np.unique(members["label"], return_inverse=True)
    volumes = np.bincount(label_idx, members["volume"]).astype(np.int64)
    yield from shard.send("volumes", members["shard"], {"volume": volumes[label_idx]})
    if candidates := shard.received("hub offers"):
        candidates["label_volume"] = volumes[
            np.searchsorted(labels, candidates["label"])
        ]
        aggregated, best_idx = _find_best_candidates(candidates, total_volume)
        shortlist = take_rows(
            aggregated, np.union1d(best_idx, np.flatnonzero(aggregated["own"]))
        )
        node, hub_shard = np.divmod(shortlist["node"], shard.count)
        yield from shard.send("shortlist", hub_shard, shortlist | {"node": node})


def offer(shard: Shard) -> Iterator[Message]:
    """Send each node's community label and community volume to its neighbours."""
    state = shard.received(STATE)
    labels, label_idx = np.unique(state["label"], return_inverse=True)
    volumes = np.zeros(len(labels), np.int64)
    volumes[np.argsort(_get_owner_shard(labels, shard), kind="stable")] = (
        shard.received("volumes")["volume"]
    )
    candidates = {"label": state["label"], "label_volume": volumes[label_idx]}
    yield shard.keep(state)
    yield shard.keep(shard.received("shortlist"), "shortlist")
    yield from shard.send_copies("offers", candidates)


def choose(total_volume: int, shard: Shard) -> Iterator[Message]:
    """Assign nodes flagged ``may_move`` to their best community and send the updated statistics.

    ``figures`` holds this shard's contribution to the modularity terms before the move:
    intra-community weight and the sum of squared community volumes.
    """
    state, edges = shard.received(STATE), shard.edges
    to_non_hub = ~state["is_hub"][edges["dst_node"]]
    node = edges["dst_node"][to_non_hub].astype(np.int64)
    weight = edges["weight"][to_non_hub]
    candidates = take_rows(shard.received("offers"), edges["dst_slot"][to_non_hub])
    candidates |= {
        "node": node,
        "volume": state["volume"][node],
        "weight": weight,
        "own": weight == 0,
    }
    aggregated, best_idx = _find_best_candidates(
        concat_arrays([candidates, shard.received("shortlist")]), total_volume
    )
    current = take_rows(aggregated, aggregated["own"])
    sum_of_squares = np.dot(
        current["volume"].astype(object), current["label_volume"].astype(object)
    )
    may_move = shard.column("may_move").to_numpy(zero_copy_only=False)
    state["label"] = np.where(may_move, aggregated["label"][best_idx], state["label"])
    return _send_community_stats(
        shard,
        state | {"figures": np.array([current["weight"].sum(), sum_of_squares], float)},
    )


def tell_labels(shard: Shard) -> Iterator[Message]:
    """Send each node's community label to its neighbours."""
    state = shard.received(STATE)
    yield shard.keep(state)
    yield from shard.send_copies("labels", {"label": state["label"]})


def merged_edges(shard: Shard) -> Arrays:
    """Map each undirected edge to communities ``src <= dst``; callers must sum duplicate pairs."""
    state, edges = shard.received(STATE), shard.edges
    node = edges["dst_node"]
    slot = edges["dst_slot"]
    weight = edges["weight"]
    src_label = shard.received("labels")["label"][slot]
    dst_label = state["label"][node]
    # The matrix omits edges from non-hubs to hubs, so the reverse edge counts for both directions.
    one_way = np.isin(slot, state["hub_slot"]) & ~state["is_hub"][node]
    weight = np.where(
        weight == 0,
        state["inside"][node],
        weight << (one_way & (src_label == dst_label)),
    )
    pairs = {
        "src": np.minimum(src_label, dst_label),
        "dst": np.maximum(src_label, dst_label),
        "weight": weight,
    }
    return take_rows(pairs, (one_way | (src_label <= dst_label)) & (weight > 0))


def _send_community_stats(shard: Shard, state: Arrays) -> Iterator[Message]:
    """Send this shard's partial volumes and hub edge weights to each community's owner shard."""
    labels, label_idx = np.unique(state["label"], return_inverse=True)
    volumes = np.bincount(label_idx, state["volume"]).astype(np.int64)
    members = {
        "label": labels,
        "volume": volumes,
        "shard": np.full(len(labels), shard.number),
    }
    yield shard.keep(state)
    yield from shard.send("members", _get_owner_shard(labels, shard), members)
    if len(state["hub_slot"]):
        edges = shard.edges
        from_hub = np.isin(edges["dst_slot"], state["hub_slot"])
        hub_idx = np.searchsorted(state["hub_slot"], edges["dst_slot"][from_hub])
        weight = edges["weight"][from_hub]
        candidates = {
            "node": state["hub_address"][hub_idx],
            "volume": state["hub_volume"][hub_idx],
        }
        candidates["label"] = state["label"][edges["dst_node"][from_hub]]
        candidates = _aggregate_candidates(
            candidates | {"weight": weight, "own": weight == 0}
        )
        yield from shard.send(
            "hub offers", _get_owner_shard(candidates["label"], shard), candidates
        )


def _get_owner_shard(labels: np.ndarray, shard: Shard) -> np.ndarray:
    hashes = labels.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return hashes.astype(np.int64) % shard.count


def _aggregate_candidates(candidates: Arrays) -> Arrays:
    """Group and sort candidates by node and label, summing their weights."""
    labels, label_idx = np.unique(candidates["label"], return_inverse=True)
    keys = candidates["node"] * len(labels) + label_idx
    order = np.argsort(keys)
    starts = _find_run_starts(keys[order])
    return take_rows(candidates, order[starts]) | {
        "weight": np.add.reduceat(candidates["weight"][order], starts),
        "own": np.logical_or.reduceat(candidates["own"][order], starts),
    }


def _find_best_candidates(
    candidates: Arrays, total_volume: int
) -> tuple[Arrays, np.ndarray]:
    """Return aggregated candidates and the index of each node's best; the largest label wins ties."""
    aggregated = _aggregate_candidates(candidates)
    other_volume = aggregated["label_volume"] - aggregated["volume"] * aggregated["own"]
    gain = (
        aggregated["weight"]
        - aggregated["volume"].astype(float) * other_volume / total_volume
    )
    starts = _find_run_starts(aggregated["node"])
    max_gain = np.repeat(
        np.maximum.reduceat(gain, starts), np.diff(starts, append=len(gain))
    )
    return aggregated, np.maximum.reduceat(
        np.where(gain == max_gain, np.arange(len(gain)), 0), starts
    )


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(keys, prepend=-1))
