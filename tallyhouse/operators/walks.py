"""Sequential algorithms that run inside tasks, each over a bounded subset of the rows."""

import heapq
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterable[pa.RecordBatch]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in columns))


def grant_free_keys(batches: Batches, group: str, keys: list[list[str]]) -> Batches:
    """Keep the claims that share no key with a previously granted claim in the same group.

    The input must be sorted by group, then by processing order.
    """
    current_group, claimed_keys = None, set()
    for batch in batches:
        granted_mask = []
        for row_group, *key_values in zip(
            _iter_rows(batch, group), *(_iter_rows(batch, *key) for key in keys)
        ):
            if row_group != current_group:
                current_group, claimed_keys = row_group, set()
            requested_keys = set(enumerate(key_values))
            granted_mask.append(claimed_keys.isdisjoint(requested_keys))
            if granted_mask[-1]:
                claimed_keys |= requested_keys
        yield batch.filter(pa.array(granted_mask, pa.bool_()))


def _find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def shorten_chains(batches: Batches, chunk_rows: int) -> Batches:
    """Run union-find on each chunk of edges, linking nodes to their component's smallest node."""
    edges = (edge for batch in batches for edge in _iter_rows(batch, "node", "parent"))
    while chunk := list(islice(edges, chunk_rows)):
        roots = _find_component_roots(chunk)
        columns = [
            pa.array(list(node_ids), pa.int64()) for node_ids in (roots, roots.values())
        ]
        yield pa.record_batch(columns, names=["node", "parent"])


class _MinStockTracker:
    """Track the minimum stock of a product's inventory rows. Adjustments update a shared offset."""

    def __init__(self) -> None:
        self._offset = 0
        self._own_level: set[int] = set()
        self._heap: list[tuple[int, int]] = []
        self._counted: set[int] = set()
        self._counted_level = 0

    def lowest(self) -> int | None:
        while self._heap and self._heap[0][1] not in self._own_level:
            heapq.heappop(self._heap)
        levels = [self._heap[0][0]] if self._heap else []
        if self._counted:
            levels.append(self._counted_level)
        return min(levels) + self._offset if levels else None

    def apply(
        self, event_type: str, inventory_id: int | None, units: int | None
    ) -> None:
        if event_type == "open":
            self._own_level.add(inventory_id)
            heapq.heappush(self._heap, (units - self._offset, inventory_id))
        elif event_type == "close":
            self._own_level.discard(inventory_id)
            self._counted.discard(inventory_id)
        elif event_type == "count":
            self._counted |= self._own_level
            self._own_level, self._heap, self._counted_level = (
                set(),
                [],
                units - self._offset,
            )
        elif event_type in ("add", "undo"):
            self._offset += units
        elif event_type == "sell":
            self._offset -= units


def track_available_stock(batches: Batches) -> Batches:
    """Replay stock events and append ``available``, the minimum stock before each event.

    The input must be sorted by product and ``turn``. A return references its sale in ``added_at``
    and restores no stock if that sale was rejected. An 'undo' is a return that applies only if the
    sale was fulfilled in this same replay.
    """
    current_segment = tracker = fulfilled = None
    for batch in batches:
        available = []
        events = _iter_rows(batch, "turn", "step", "inventory_id", "units", "added_at")
        segments = _iter_rows(batch, "product_id", "stretch")
        for segment, (seq, event_type, inventory_id, units, sale_seq) in zip(
            segments, events
        ):
            if segment != current_segment:
                current_segment = segment
                tracker = _MinStockTracker()
                fulfilled = {}
            available.append(tracker.lowest())
            if event_type == "sell":
                sale_seq, fulfilled[seq] = seq, units <= (available[-1] or 0)
            if fulfilled.get(sale_seq, event_type != "undo"):
                tracker.apply(event_type, inventory_id, units)
        yield batch.append_column("available", pa.array(available, pa.int64()))


def follow_names(batches: Batches) -> Batches:
    """Replay catalog requests, correcting the state each one sees when earlier outcomes change.

    The input must be sorted by processing order.
    """
    name_count_deltas, state_overrides = Counter(), {}
    state_cols = ("name_holders", "product_id_exists", "own_name")
    request_cols = (
        "request_type",
        "product_id",
        "product_name",
        "old_name",
        "is_valid",
        "had_succeeded",
    )
    for batch in batches:
        corrected_states = []
        for request, (name_count, *state) in zip(
            _iter_rows(batch, *request_cols), _iter_rows(batch, *state_cols)
        ):
            request_type, product_id, name, old_name, is_valid, had_succeeded = request
            is_add = request_type == "add_product"
            is_remove = request_type == "remove_product"
            exists, current_name = (
                (False, None) if is_add else state_overrides.get(product_id, state)
            )
            name_count = (name_count or 0) + name_count_deltas[name]
            corrected_states.append((name_count, exists, current_name))
            succeeds = (
                is_valid
                and (is_add or exists)
                and (is_remove or name_count <= 0 or current_name == name)
            )
            if (succeeds, current_name if succeeds else None) != (
                had_succeeded,
                old_name,
            ):
                name_count_deltas[None if is_remove else name] += (
                    succeeds - had_succeeded
                )
                name_count_deltas[old_name] += had_succeeded
                name_count_deltas[current_name] -= succeeds
            if product_id is not None and (
                succeeds != had_succeeded or product_id in state_overrides
            ):
                state_overrides[product_id] = (
                    (not is_remove, name) if succeeds else (exists, current_name)
                )
        for column, values in zip(state_cols, zip(*corrected_states)):
            field_index = batch.schema.get_field_index(column)
            batch = batch.set_column(
                field_index, column, pa.array(values, batch.schema.types[field_index])
            )
        yield batch
