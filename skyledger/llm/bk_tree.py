"""Burkhard-Keller (BK) trees over 64-bit fingerprints, stored as flat lists for vectorized search."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from skyledger.llm.blocks import spans_to_indices

# Nodes are stored breadth-first, so siblings are contiguous. ``edge`` is a node's Hamming distance to its parent.
TREE_SCHEMA = "array<struct<fingerprint: bigint, edge: tinyint, first_child: int, n_children: tinyint>>"

_UINT64_MASK = 2**64 - 1


def build_bk_tree(fingerprints: Sequence[int]) -> list[tuple[int, int, int, int]]:
    """Build a BK-tree from one or more distinct fingerprints and return its nodes."""
    nodes, subtrees = [], [(0, sorted(fingerprints))]
    for edge, (pivot, *rest) in subtrees:
        children: dict[int, list[int]] = {}
        for fingerprint in rest:
            children.setdefault(
                ((fingerprint ^ pivot) & _UINT64_MASK).bit_count(), []
            ).append(fingerprint)
        nodes.append((pivot, edge, len(subtrees), len(children)))
        subtrees.extend(children.items())
    return nodes


def search(
    trees: pa.ListArray, probes: np.ndarray, radius: int, n_probes: np.ndarray | int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (probe, fingerprint) pairs within Hamming distance ``radius``, searching each probe's own tree.

    Probes are assigned to trees in order, ``n_probes`` per tree. By the triangle inequality, a subtree can contain a
    match only if its edge is within ``radius`` of the probe's distance to the parent. All other subtrees are pruned.
    """
    fingerprint, edge, first_child, n_children = (
        field.to_numpy() for field in trees.flatten().flatten()
    )
    root = (trees.offsets.to_numpy()[:-1] - trees.offsets[0].as_py()).repeat(n_probes)
    probe = np.arange(len(probes))
    node = root
    pairs = [np.empty((2, 0), np.int64)]
    while len(probe):
        distance = np.bitwise_count(
            (probes[probe] ^ fingerprint[node]).view(np.uint64)
        ).astype(np.int8)
        pairs.append(
            np.stack([probes[probe], fingerprint[node]])[:, distance <= radius]
        )
        fan_out = n_children[node]
        child = spans_to_indices(root[probe] + first_child[node], fan_out)
        should_visit = np.abs(edge[child] - distance.repeat(fan_out)) <= radius
        probe = probe.repeat(fan_out)[should_visit]
        node = child[should_visit]
    return tuple(np.hstack(pairs))
