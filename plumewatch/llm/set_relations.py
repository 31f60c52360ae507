"""Executor-side steps of the Jaccard join: set bundling, posting list probing and candidate verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plumewatch.llm.arrays import (
    to_list_array,
    to_struct_array,
    isin_sorted,
    distinct,
    flatten_lists,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from plumewatch.llm.frames import iter_slices

BUNDLE_SETS = 1024
MAX_BUNDLE_DIFFERENCES = 1 << 18
BUNDLES_SCHEMA = (
    "family long, nodes array<long>, sizes array<long>, copies array<long>, leader array<long>, "
    "differences array<long>, n_differences array<long>, entries array<struct<shingle long, size long, position long>>"
)
_PROBES_AT_ONCE = 2048
_SHINGLES_AT_ONCE = 2048


class SetBundle(NamedTuple):
    """Delta-encoded sets: a leader's sorted shared shingles and each member's symmetric difference from them."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    leader: np.ndarray
    differences: np.ndarray
    n_differences: np.ndarray

    def overlaps(self, other: SetBundle) -> np.ndarray:
        """Return the pairwise intersection sizes between the members of this bundle and those of `other`.

        A member is its leader plus signed differences, so its overlap with another set is the leader's overlap, plus
        one for each added shingle in that set and minus one for each removed shingle in that set.
        """
        self_diffs = self._signed()
        other_diffs = other._signed()
        leader_overlaps = isin_sorted(
            self.leader, other.leader
        ).sum() + other_diffs.gains(self.leader)
        return (
            leader_overlaps
            + self_diffs.gains(other.leader)[:, None]
            + self_diffs.products(other_diffs)
        )

    def _signed(self) -> _DifferenceMatrix:
        signs = np.where(isin_sorted(self.differences, self.leader), -1, 1)
        return _DifferenceMatrix(
            len(self.nodes),
            counts_to_row_indices(self.n_differences),
            self.differences,
            signs,
        )


class _DifferenceMatrix(NamedTuple):
    """A sparse member-by-shingle matrix of signed differences from the leader."""

    n_members: int
    members: np.ndarray
    shingles: np.ndarray
    signs: np.ndarray

    def gains(self, sorted_shingles: np.ndarray) -> np.ndarray:
        """Return each member's overlap with `sorted_shingles` minus the leader's overlap."""
        return np.bincount(
            self.members,
            self.signs * isin_sorted(self.shingles, sorted_shingles),
            self.n_members,
        ).astype(int)

    def products(self, other: _DifferenceMatrix) -> np.ndarray:
        products = np.zeros((self.n_members, other.n_members), np.float32)
        common_shingles = np.intersect1d(
            distinct(self.shingles), distinct(other.shingles), assume_unique=True
        )
        for start in range(0, len(common_shingles), _SHINGLES_AT_ONCE):
            columns = common_shingles[start : start + _SHINGLES_AT_ONCE]
            products += self._dense(columns) @ other._dense(columns).T
        return products.astype(int)

    def _dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.n_members, len(columns)), np.float32)
        mask = isin_sorted(self.shingles, columns)
        matrix[self.members[mask], np.searchsorted(columns, self.shingles[mask])] = (
            self.signs[mask]
        )
        return matrix


class _BundleMember(NamedTuple):
    family: int | None
    node: int
    size: int
    copies: int
    first_position: int
    prefix: np.ndarray
    differences: np.ndarray


def ceil_fraction(sizes: np.ndarray, fraction: Fraction) -> np.ndarray:
    """Compute `ceil(sizes * fraction)` using exact integer arithmetic."""
    return -(-sizes * fraction.numerator // fraction.denominator)


def pack_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack sets into bundles in input order. The grouping affects only performance, not the resulting links."""
    buffer, buffer_size = [], 0
    for leader, members in _group_similar_sets(batches):
        bundle = _build_bundle(leader, members)
        entries = _build_index_entries(members)
        buffer.append((members[0].family, bundle, entries))
        buffer_size += len(leader) + len(bundle.differences) + len(entries)
        if buffer_size >= MAX_BUNDLE_DIFFERENCES:
            yield _to_record_batch(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield _to_record_batch(buffer)


def probe_posting_lists(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Generate candidate pairs by self-joining each posting list. Each entry probes sets no larger than its own.

    If a shingle is the first that two sets share, only shingles from that position on can match. This bounds the
    candidate sizes (length filter) and the positions within each block of equal size (positional filter), so the
    rest of the block is skipped.
    """
    overlap_ratio = threshold / (1 + threshold)
    for lists in (
        batch["entries"][rows]
        for batch in batches
        for rows in iter_slices(batch["entries"])
    ):
        entries, lengths = flatten_lists(lists)
        columns = counts_to_row_indices(lengths), *(
            field.to_numpy() for field in entries.flatten()
        )
        order = np.lexsort(columns[2::-1])
        list_idx, size, position, bundle = (column[order] for column in columns)
        bundle_ids, bundle = np.unique(bundle, return_inverse=True)
        is_block_start = run_start_mask(list_idx, size)
        block_starts = np.flatnonzero(is_block_start)
        block_keys = ((list_idx << 32) + size)[is_block_start]
        entry_keys = ((np.cumsum(is_block_start) - 1) << 32) + position

        max_size = np.clip(
            (size - position) * overlap_ratio.denominator // overlap_ratio.numerator
            - size,
            0,
            size,
        )
        first_block = np.searchsorted(
            block_keys, (list_idx << 32) + ceil_fraction(size, threshold)
        )
        n_blocks = np.maximum(
            np.searchsorted(block_keys, (list_idx << 32) + max_size, "right")
            - first_block,
            0,
        )
        for start in range(0, len(size), _PROBES_AT_ONCE):
            chunk = slice(start, start + _PROBES_AT_ONCE)
            probe = start + counts_to_row_indices(n_blocks[chunk])
            block = concat_ranges(first_block[chunk], n_blocks[chunk])
            first_entry = block_starts[block]
            max_position = size[first_entry] - ceil_fraction(
                size[probe] + size[first_entry], overlap_ratio
            )
            n_candidates = (
                np.searchsorted(entry_keys, (block << 32) + max_position, "right")
                - first_entry
            )
            left = np.repeat(bundle[probe], n_candidates)
            right = bundle[concat_ranges(first_entry, n_candidates)]
            pairs = distinct(
                ((np.minimum(left, right) << 32) + np.maximum(left, right))[
                    left != right
                ]
            )
            yield pa.record_batch(
                {
                    "one": bundle_ids[pairs >> 32],
                    "other": bundle_ids[pairs & 0xFFFFFFFF],
                }
            )


def verify_bundle_pairs(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Verify candidate bundle pairs, yielding each linked set's component root and linked document count per pair."""
    results, n_rows = [], 0
    for batch in batches:
        for left, right in zip(
            _iter_bundles(batch["left"]), _iter_bundles(batch["right"])
        ):
            results.append(_verify_bundle_pair(left, right, threshold))
            n_rows += results[-1].shape[1]
            if n_rows + len(results) >= MAX_BUNDLE_DIFFERENCES:
                yield pa.record_batch(
                    list(np.hstack(results)), ["node", "root", "n_links"]
                )
                results, n_rows = [], 0
    if results:
        yield pa.record_batch(list(np.hstack(results)), ["node", "root", "n_links"])


def _verify_bundle_pair(
    left: SetBundle, right: SetBundle, threshold: Fraction
) -> np.ndarray:
    overlaps = left.overlaps(right)
    links = (
        overlaps * threshold.denominator
        >= (left.sizes[:, None] + right.sizes - overlaps) * threshold.numerator
    )
    if left.nodes[0] == right.nodes[0]:
        np.fill_diagonal(links, True)
        results = np.stack(
            [
                left.nodes,
                left.nodes[_find_component_roots(links)],
                links @ right.copies - left.copies,
            ]
        )
    else:
        roots = left.nodes[_find_component_roots(links)]
        results = np.hstack(
            [
                [left.nodes, roots, links @ right.copies],
                [right.nodes, roots[links.argmax(axis=0)], left.copies @ links],
            ]
        )
    return results[:, results[2] > 0]


def _find_component_roots(links: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given a bipartite adjacency matrix."""
    roots = np.arange(len(links))
    unvisited_rows = links.any(axis=1)
    unvisited_columns = np.ones(links.shape[1], bool)
    while len(frontier := np.flatnonzero(unvisited_rows)[:1]):
        root = frontier[0]
        while len(frontier):
            roots[frontier], unvisited_rows[frontier] = root, False
            columns = links[frontier].any(axis=0) & unvisited_columns
            unvisited_columns &= ~columns
            frontier = np.flatnonzero(links[:, columns].any(axis=1) & unvisited_rows)
    return roots


def _group_similar_sets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, list[_BundleMember]]]:
    """Group consecutive sets with the same (possibly null) family under a leader.

    A set joins the current group if there is room and it has fewer differences from the leader than shared shingles.
    """
    leader = np.empty(0, np.int64)
    members = []
    n_differences = 0
    for batch in batches:
        scalars = zip(
            *(batch[name].to_pylist() for name in ("family", "node", "size", "copies"))
        )
        arrays = zip(
            _to_numpy_arrays(batch["shared"]), _to_numpy_arrays(batch["prefix"])
        )
        for (family, node, size, copies), (shared, prefix) in zip(scalars, arrays):
            differences = np.setxor1d(leader, shared, assume_unique=True)
            n_differences += len(differences)
            is_full = (
                len(members) >= BUNDLE_SETS or n_differences > MAX_BUNDLE_DIFFERENCES
            )
            if (
                is_full
                or len(differences) >= len(shared)
                or family != members[0].family
            ):
                if members:
                    yield leader, members
                leader = shared
                members = []
                differences = differences[:0]
                n_differences = 0
            members.append(
                _BundleMember(
                    family,
                    node,
                    size,
                    copies,
                    size - len(shared),
                    prefix.copy(),
                    differences,
                )
            )
    if members:
        yield leader, members


def _build_bundle(leader: np.ndarray, members: list[_BundleMember]) -> SetBundle:
    _, nodes, sizes, copies, _, _, differences = zip(*members)
    n_differences = np.array([len(member_diffs) for member_diffs in differences])
    return SetBundle(
        *np.array([nodes, sizes, copies]),
        leader,
        np.concatenate(differences),
        n_differences,
    )


def _build_index_entries(members: list[_BundleMember]) -> pa.StructArray:
    """Build index entries from the members' prefixes, keeping only the earliest position per (shingle, set size)."""
    _, _, sizes, _, first_positions, prefixes, _ = zip(*members)
    lengths = np.array([len(prefix) for prefix in prefixes])
    columns = (
        np.concatenate(prefixes),
        np.repeat(sizes, lengths),
        concat_ranges(np.array(first_positions), lengths),
    )
    order = np.lexsort(columns[::-1])
    shingle, size, position = (column[order] for column in columns)
    is_earliest = run_start_mask(shingle, size)
    return to_struct_array(
        shingle=shingle[is_earliest],
        size=size[is_earliest],
        position=position[is_earliest],
    )


def _to_record_batch(
    rows: list[tuple[int | None, SetBundle, pa.StructArray]],
) -> pa.RecordBatch:
    families, bundles, entries = zip(*rows)
    columns = {"family": pa.array(families, pa.int64())}
    for name, arrays in zip(SetBundle._fields, zip(*bundles)):
        columns[name] = to_list_array(
            np.concatenate(arrays), counts_to_offsets([len(array) for array in arrays])
        )
    columns["entries"] = to_list_array(
        pa.concat_arrays(entries),
        counts_to_offsets([len(bundle_entries) for bundle_entries in entries]),
    )
    return pa.record_batch(columns)


def _iter_bundles(column: pa.StructArray) -> Iterator[SetBundle]:
    return map(SetBundle, *map(_to_numpy_arrays, column.flatten()))


def _to_numpy_arrays(lists: pa.ListArray) -> list[np.ndarray]:
    values, lengths = flatten_lists(lists)
    return np.split(values.to_numpy(), np.cumsum(lengths))[:-1]
