"""Task-local kernels that speed up the distributed graph algorithms.

Like a combiner before a shuffle, each is valid on any subset of the rows. The distributed
iterations that follow determine the result; these kernels only reduce how many are needed.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative tolerance: smaller increases are treated as floating-point error.
ROUNDING = 1e-14
MAX_CYCLE_NODES = 512

_PATH_STEPS = 64
_FIRST_SWEEPS = 64
_MAX_ROW_SWEEPS = 1 << 27
_FEW_ROWS = 1000
_MAX_GAIN = 1e100


def merge_edges(edges: pa.Table, scope: Sequence[str]) -> pa.Table:
    """Rewrite edges so each node links directly to the lowest node in its connected component."""
    endpoints = pa.chunked_array(
        edges["high"].chunks + edges["low"].chunks
    ).combine_chunks()
    positions, high, low = _index_endpoints([edges[name] for name in scope], endpoints)
    root = _connected_component_roots(high, low)
    is_leaf = root != np.arange(len(root))
    leaf_positions = positions[is_leaf]
    root_positions = positions[root[is_leaf]]
    scopes = {name: edges[name].take(leaf_positions % len(edges)) for name in scope}
    return pa.table(
        scopes
        | {
            "high": endpoints.take(leaf_positions),
            "low": endpoints.take(root_positions),
        }
    )


def propagate_depths(inputs: pd.DataFrame) -> pd.DataFrame:
    """Propagate minimum depths from resolved inputs (null ``source``) for a fixed number of steps.

    Return the unresolved inputs plus one resolved input for each node reached.
    """
    has_source = inputs["source"].notna().to_numpy()
    sources = inputs["source"].fillna(inputs["node"])
    nodes, node, source = _index_nodes(
        inputs[["snapshot_date"]], inputs["node"], sources
    )
    steps = inputs["steps"].to_numpy(float)
    depth = np.full(len(nodes), np.inf)
    for _ in range(_PATH_STEPS):
        np.minimum.at(depth, node, steps + np.where(has_source, depth[source], 0))
    reached = nodes.assign(steps=depth, improved=True)[np.isfinite(depth)]
    return pd.concat([inputs[has_source], reached.astype({"steps": "int32"})])


def propagate_flows(inputs: pd.DataFrame) -> pd.DataFrame:
    """Propagate ownership shares along stake inputs and solve cycles that have not converged.

    Inputs outside this batch can only increase a share, so flows are never overestimated. Connected
    components are skipped once they converge. A component whose cycle is too large to solve is left
    to the distributed iterations when the local iteration budget runs out.
    """
    sources = inputs["source"].fillna(inputs["node"])
    _, node, source = _index_nodes(inputs[["snapshot_date"]], inputs["node"], sources)
    component = _connected_component_roots(node, source)[node]
    terms = (
        inputs[["base", "gain", "cap", "adds_up"]].astype(float).fillna(0.0).to_numpy()
    )
    flow = inputs["flow"].to_numpy(copy=True)

    active_rows = np.arange(len(flow))
    iterations = _FIRST_SWEEPS
    while (
        len(active_rows)
        and iterations * max(len(active_rows), _FEW_ROWS) <= _MAX_ROW_SWEEPS
    ):
        active_inputs = node[active_rows], source[active_rows], terms[active_rows]
        midpoint_flow = _iterate_flows(
            *active_inputs, flow[active_rows], iterations // 2
        )
        flow[active_rows] = _iterate_flows(
            *active_inputs, midpoint_flow, iterations // 2
        )
        unconverged = active_rows[
            flow[active_rows] > midpoint_flow * (1 + iterations * ROUNDING)
        ]
        for rows in _find_cycles(node, source, unconverged):
            flow[rows] = _solve_cycle(node[rows], source[rows], terms[rows], flow[rows])
        active_rows = active_rows[
            np.isin(component[active_rows], component[unconverged])
        ]
        iterations = 2 * iterations
    return inputs.assign(
        flow=flow, improved=inputs["improved"] | (flow > inputs["flow"])
    )


def _aggregate_shares(
    node: np.ndarray, flow: np.ndarray, is_additive: np.ndarray, num_nodes: int
) -> np.ndarray:
    shares = np.minimum(np.bincount(node, flow * is_additive, num_nodes), 1.0)
    np.maximum.at(shares, node, flow)
    return shares


def _iterate_flows(
    node: np.ndarray,
    source: np.ndarray,
    terms: np.ndarray,
    flow: np.ndarray,
    iterations: int,
) -> np.ndarray:
    base, gain, cap, is_additive = terms.T
    unique_nodes, codes = np.unique(np.concatenate([node, source]), return_inverse=True)
    node, source = np.split(codes, 2)
    for _ in range(iterations):
        shares = _aggregate_shares(node, flow, is_additive, len(unique_nodes))
        flow = np.maximum(flow, np.minimum(cap, base + gain * shares[source]))
    return flow


def _find_cycles(
    node: np.ndarray, source: np.ndarray, unconverged: np.ndarray
) -> Iterator[np.ndarray]:
    """For each small cycle among the unconverged rows, yield the indices of its nodes' inputs."""
    while True:
        is_internal = np.isin(node[unconverged], source[unconverged]) & np.isin(
            source[unconverged], node[unconverged]
        )
        if is_internal.all():
            break
        unconverged = unconverged[is_internal]
    cycle_id = union_components(
        np.arange(node.max() + 1), node[unconverged], source[unconverged]
    )
    is_solvable = np.isin(node, node[unconverged]) & (
        np.bincount(cycle_id)[cycle_id[node]] <= MAX_CYCLE_NODES
    )
    rows = np.flatnonzero(is_solvable)
    if len(rows):
        rows = rows[np.argsort(cycle_id[node[rows]], kind="stable")]
        yield from np.split(rows, np.flatnonzero(np.diff(cycle_id[node[rows]])) + 1)


def _solve_cycle(
    node: np.ndarray, source: np.ndarray, terms: np.ndarray, flow: np.ndarray
) -> np.ndarray:
    """Solve a cycle's fixed-point flows by policy iteration, holding external flows constant.

    Shares follow a linear system as long as no input reaches its cap and no company's dominant
    input changes. Each iteration solves that system over the range where it remains valid.
    """
    cycle_nodes, node = np.unique(node, return_inverse=True)
    base, gain, cap, is_additive = terms.T
    gain = gain * np.isin(source, cycle_nodes)
    source = np.searchsorted(cycle_nodes, source) % len(cycle_nodes)
    shares = _aggregate_shares(node, flow, is_additive, len(cycle_nodes))
    while True:
        uncapped = base + gain * shares[source]
        flow = np.maximum(flow, np.minimum(cap, uncapped))
        new_shares = _aggregate_shares(node, flow, is_additive, len(cycle_nodes))
        delta = np.where(new_shares > shares * (1 + ROUNDING), new_shares - shares, 0)
        if not delta.any():
            return flow
        is_unsaturated = (
            (gain > 0) & (uncapped == flow) & (uncapped < cap) & (new_shares[node] < 1)
        )
        dominant = np.flatnonzero(
            is_unsaturated & (is_additive == 0) & (flow == new_shares[node])
        )
        dominant = dominant[np.unique(node[dominant], return_index=True)[1]]
        active = np.append(np.flatnonzero(is_unsaturated & (is_additive > 0)), dominant)
        gains = np.zeros((len(cycle_nodes), len(cycle_nodes)))
        np.add.at(gains, (node[active], source[active]), gain[active])
        max_delta = 1 + ROUNDING - shares
        np.minimum.at(
            max_delta,
            source[active],
            np.minimum(cap - uncapped, gain)[active] / gain[active],
        )
        shares = np.maximum(
            new_shares, shares + _sum_geometric_series(gains, delta, max_delta)
        )


def _sum_geometric_series(
    gains: np.ndarray, delta: np.ndarray, max_delta: np.ndarray
) -> np.ndarray:
    """Sum ``delta + gains @ delta + ...`` until it converges or would exceed ``max_delta``.

    Repeated squaring doubles the number of terms at each step. Unlike matrix inversion, it never
    overshoots, even when the product of the stakes around a cycle is 1 or more.
    """
    while ((next_delta := delta + gains @ delta) <= max_delta).all() and (
        next_delta > delta
    ).any():
        delta = next_delta
        gains = np.minimum(gains @ gains, _MAX_GAIN)
    return delta


def _index_nodes(
    scopes: pd.DataFrame, left: pd.Series, right: pd.Series
) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """Return the distinct nodes in ascending order and the indices of each edge's two endpoints."""
    endpoints = pd.concat([left, right])
    positions, *node_indices = _index_endpoints(
        [pa.array(scopes[name]) for name in scopes], pa.array(endpoints)
    )
    return (
        scopes.iloc[positions % len(scopes)].assign(
            node=endpoints.to_numpy()[positions]
        ),
        *node_indices,
    )


def _index_endpoints(
    scopes: Sequence[pa.Array], endpoints: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes' positions in ``endpoints``, and each edge's node indices.

    ``endpoints`` holds the left endpoints of all edges, followed by the right endpoints.
    """
    scope = np.zeros(len(endpoints) // 2, np.int64)
    for column in scopes:
        scope = _ranks(pa.array(scope * len(endpoints) + _ranks(column)))
    node_indices = _ranks(
        pa.array(np.tile(scope, 2) * len(endpoints) + _ranks(endpoints))
    )
    positions = np.empty(node_indices.max() + 1, np.int64)
    positions[node_indices] = np.arange(len(node_indices))
    return positions, *np.split(node_indices, 2)


def _ranks(values: pa.Array) -> np.ndarray:
    # Arrow compares strings the same way as Spark, whereas pandas stops at a NUL character.
    return pc.rank(values, tiebreaker="dense").to_numpy().view(np.int64) - 1


def _connected_component_roots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    return union_components(np.arange(max(left.max(), right.max()) + 1), left, right)


def union_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge components along new edges (union-find) and return each node's lowest connected node.

    ``root`` is mutated and should not be reused.
    """
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root
