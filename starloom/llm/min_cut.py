"""Optimal binary labelling of a graph via minimum cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the node set that maximizes total ``gains`` minus the weight of cut edges.

    A positive gain is the capacity from the source to the node; a negative gain gives the capacity
    from the node to the sink. Edges are undirected ``(node, node, capacity)`` tuples. Maximum flow
    is computed by preflow-push with global relabelling. Ties resolve to the largest node set.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    while True:
        distances = _distances_to_sink(excess, residual)
        if all(excess[node] <= 0 for node in distances):
            return [node not in distances for node in range(len(excess))]
        for node in reversed(distances):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distances.get(neighbour) == distances[node] - 1:
                    flow = min(capacity, excess[node])
                    excess[node] -= flow
                    excess[neighbour] += flow
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow


def _distances_to_sink(
    excess: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS distance of each node with a residual path to the sink, nearest first."""
    queue = [node for node, amount in enumerate(excess) if amount < 0]
    distances = dict.fromkeys(queue, 0)
    for node in queue:
        for neighbour in residual[node]:
            if neighbour not in distances and residual[neighbour][node] > 0:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances
