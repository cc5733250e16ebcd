"""Minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable


def minimum_cut(
    terminal_capacities: list[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label each node true or false to minimise the total cost; ties favour false.

    A positive terminal capacity is an edge from the source: the cost of labelling the node false.
    A negative one is an edge to the sink: its magnitude is the cost of labelling the node true. An
    edge (u, v, capacity) costs its capacity if its endpoints get different labels.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, end = _search(start, excess, residual, source_side)
            if end is None:
                # These nodes can never reach the sink again, so later searches skip them.
                for node in parents:
                    source_side[node] = True
            else:
                _augment(start, end, parents, excess, residual)
    return source_side


def _search(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Find an augmenting path by BFS to the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[u][v] for u, v in path))
    excess[start] -= flow
    excess[end] += flow
    for u, v in path:
        residual[u][v] -= flow
        residual[v][u] += flow
