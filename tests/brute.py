"""Plain-Python reference computations for small inputs."""

from __future__ import annotations

import hashlib
from collections import defaultdict, deque
from itertools import combinations


def h(s: str) -> int:
    return int(hashlib.md5(s.encode("utf-8")).hexdigest()[:8], 16)


def minhash(members: set[str], coefficients, p: int = (1 << 31) - 1) -> list[int]:
    xs = [h(m) % p for m in members]
    return [min((a * x + b) % p for x in xs) for a, b in coefficients]


def frequent_sets(baskets: list[set[str]], support: int) -> dict[tuple, int]:
    """All itemsets with support >= support, level by level."""
    out = {}
    level = {}
    for b in baskets:
        for i in b:
            level[(i,)] = level.get((i,), 0) + 1
    level = {k: v for k, v in level.items() if v >= support}
    while level:
        out.update(level)
        items = sorted({i for k in level for i in k})
        size = len(next(iter(level))) + 1
        counts = defaultdict(int)
        for b in baskets:
            present = [i for i in items if i in b]
            for combo in combinations(present, size):
                if all(sub in level for sub in combinations(combo, size - 1)):
                    counts[combo] += 1
        level = {k: v for k, v in counts.items() if v >= support}
    return out


def adjacency(edges) -> dict[str, set[str]]:
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    return adj


def betweenness(edges) -> dict[tuple, float]:
    adj = adjacency(edges)
    score = defaultdict(float)
    for s in adj:
        dist, sigma, order, preds = {s: 0}, defaultdict(float), [], defaultdict(list)
        sigma[s] = 1.0
        q = deque([s])
        while q:
            v = q.popleft()
            order.append(v)
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
                if dist[w] == dist[v] + 1:
                    sigma[w] += sigma[v]
                    preds[w].append(v)
        delta = defaultdict(float)
        for w in reversed(order):
            for v in preds[w]:
                c = sigma[v] / sigma[w] * (1 + delta[w])
                score[tuple(sorted((v, w)))] += c
                delta[v] += c
    return {e: v / 2 for e, v in score.items()}


def distance_sum(edges) -> int:
    adj = adjacency(edges)
    total = 0
    for s in adj:
        dist = {s: 0}
        q = deque([s])
        while q:
            v = q.popleft()
            for w in adj[v]:
                if w not in dist:
                    dist[w] = dist[v] + 1
                    q.append(w)
        total += sum(dist.values())
    return total // 2


def components(vertices, edges) -> dict[str, str]:
    adj = adjacency(edges)
    label = {}
    for v in sorted(vertices):
        if v in label:
            continue
        label[v] = v
        stack = [v]
        while stack:
            x = stack.pop()
            for w in adj[x]:
                if w not in label:
                    label[w] = v
                    stack.append(w)
    return label


def modularity(original_edges, label) -> float:
    m = len(original_edges)
    deg = defaultdict(int)
    for a, b in original_edges:
        deg[a] += 1
        deg[b] += 1
    inside, dsum = defaultdict(int), defaultdict(int)
    for a, b in original_edges:
        if label[a] == label[b]:
            inside[label[a]] += 1
    for v, d in deg.items():
        dsum[label[v]] += d
    return sum(inside[c] / m - (dsum[c] / (2 * m)) ** 2 for c in dsum)


def girvan_newman(edges, tol: float = 1e-9, max_rounds: int | None = None):
    """(best label, best Q) over the partitions before and after each round."""
    original = list(edges)
    verts = {v for e in original for v in e}
    current = set(original)
    label = components(verts, current)
    best_q, best = modularity(original, label), label
    rounds = 0
    while current and (max_rounds is None or rounds < max_rounds):
        scores = betweenness(current)
        top = max(scores.values())
        current = {e for e in current if scores[e] < top - tol}
        label = components(verts, current)
        q = modularity(original, label)
        rounds += 1
        if q > best_q + 1e-12:
            best_q, best = q, label
    return best, best_q
