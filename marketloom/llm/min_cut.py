"""Binary labelling of a small sparse graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence
from itertools import pairwise


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, breaking ties by the smallest source side.

    A positive terminal capacity is a source-to-node capacity, and a negative one is a node-to-sink capacity. Edges
    are undirected (u, v, capacity) tuples. Flow is pushed along shortest augmenting paths until none remain.
    Nodes visited by a failed search can never reach the sink again, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(predecessors[path[-1]])
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for head, tail in pairwise(path))
            )
            excess[start], excess[end] = excess[start] - flow, excess[end] + flow
            for head, tail in pairwise(path):
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[dict], on_source_side: list[bool]
) -> tuple[dict, int | None]:
    """Return the BFS predecessor map and the nearest node with residual capacity to the sink (None if not found)."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return predecessors, node
        for neighbor, capacity in residual[node].items():
            if (
                capacity
                and neighbor not in predecessors
                and not on_source_side[neighbor]
            ):
                predecessors[neighbor] = node
                queue.append(neighbor)
    return predecessors, None
