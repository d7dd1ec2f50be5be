"""Minimum cut of a small graph in which every node leans to one of two sides."""

from __future__ import annotations

from collections import deque


def source_side(leaning: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes the minimum cut leaves on the source's side.

    A node with positive `leaning` has an edge of that capacity from the source, one with a
    negative leaning to the sink. `edges` are (node, node, capacity), open both ways. The flow
    is raised along shortest paths, one layered search at a time (Dinic). A node that could
    stand on either side goes to the sink's."""
    n = len(leaning)
    supply = [max(x, 0) for x in leaning]
    demand = [max(-x, 0) for x in leaning]
    heads: list[int] = []
    room: list[int] = []
    around: list[list[int]] = [[] for _ in range(n)]
    for a, b, capacity in edges:
        around[a].append(len(heads))
        around[b].append(len(heads) + 1)
        heads += (b, a)
        room += (capacity, capacity)
    while True:
        level = [0 if s else -1 for s in supply]
        queue = deque(i for i in range(n) if supply[i])
        ends = False
        while queue:
            node = queue.popleft()
            ends = ends or demand[node] > 0
            for e in around[node]:
                if room[e] and level[heads[e]] < 0:
                    level[heads[e]] = level[node] + 1
                    queue.append(heads[e])
        if not ends:
            return [x >= 0 for x in level]
        tried = [0] * n
        for start in range(n):
            path: list[int] = []
            node = start
            while supply[start]:
                if demand[node]:
                    flow = min([supply[start], demand[node], *(room[e] for e in path)])
                    supply[start] -= flow
                    demand[node] -= flow
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path.clear()
                    node = start
                elif tried[node] < len(around[node]):
                    e = around[node][tried[node]]
                    if room[e] and level[heads[e]] == level[node] + 1:
                        path.append(e)
                        node = heads[e]
                    else:
                        tried[node] += 1
                elif path:
                    node = heads[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    break
