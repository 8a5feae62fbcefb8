"""Plain-Python models of the ordered and graph jobs, used as brute-force checks on small
tables."""

from __future__ import annotations

import heapq
import os
from collections import defaultdict, deque

import pyarrow.parquet as pq


def table(root: str, name: str) -> list:
    """Rows of a table in file (arrival) order, as dicts."""
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def login_bursts(rows, within=2, min_count=2):
    rank = {"fail": 0, "success": 1}
    per = defaultdict(list)
    for r in rows:
        if r["state"] in rank:
            per[r["user_id"]].append((r["ts"], rank[r["state"]], r["state"]))
    out = []
    for user, evs in per.items():
        evs.sort()
        first = last = None
        count = 0
        for ts, _, state in evs:
            if first is not None and ts > first + within:
                if count >= min_count:
                    out.append((user, first, last, count))
                first = None
            if state == "fail":
                if first is None:
                    first, last, count = ts, ts, 1
                else:
                    last, count = ts, count + 1
            elif first is not None:
                first = None
        if first is not None and count >= min_count:
            out.append((user, first, last, count))
    return sorted(out)


def sustained_rise(rows, duration=5):
    horizon = max(r["ts"] for r in rows)
    per = defaultdict(list)
    for r in rows:
        if r["temperature"] is not None:
            per[r["id"]].append((r["ts"], r["temperature"]))
    out = []
    for sid, rs in per.items():
        rs.sort()
        armed = None
        prev = None
        for ts, temp in rs:
            if armed is not None and ts >= armed + duration:
                out.append((sid, armed, armed + duration))
                armed = None
            if prev is None or temp >= prev:
                if armed is None:
                    armed = ts
            else:
                armed = None
            prev = temp
        if armed is not None and armed + duration <= horizon:
            out.append((sid, armed, armed + duration))
    return sorted(out)


def java_hash_times(text: str, factor: int) -> int:
    h = 0
    for ch in text:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    v = (h * factor) & 0xFFFFFFFF
    return v - (1 << 32) if v >= (1 << 31) else v


def late_routes(rows, size=15, delay=2, lateness=60):
    out = []
    mx = None
    for r in rows:
        wm = None if mx is None else mx - delay
        end = r["ts"] - r["ts"] % size + size
        if wm is None or end > wm:
            route = "on_time"
        elif end + lateness > wm:
            route = "revision"
        else:
            route = "late"
        out.append((r["id"], r["ts"], r["temperature"], route))
        mx = r["ts"] if mx is None else max(mx, r["ts"])
    return out


def hot_pages(parsed, size=600, slide=5, n=3, delay=1, lateness=60):
    """``parsed``: (ts_seconds, method, url) of the valid lines in arrival order."""
    counts = defaultdict(int)
    mx = None
    static = (".css", ".js", ".png", ".ico")
    for ts, method, url in parsed:
        wm = None if mx is None else mx - delay
        if method == "GET" and not url.endswith(static):
            last = ts - ts % slide
            for start in range(last - size + slide, last + 1, slide):
                if wm is None or start + size + lateness > wm:
                    counts[(start, url)] += 1
        mx = ts if mx is None else max(mx, ts)
    per = defaultdict(list)
    for (start, url), c in counts.items():
        per[start].append((-c, url))
    out = []
    for start, items in per.items():
        for rank, (c, url) in enumerate(sorted(items)[:n], 1):
            out.append((start + size, rank, url, -c))
    return sorted(out)


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: min(vs) for vs in groups.values() for v in vs}


def bfs_hops(edges, source):
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    hops = {source: 0}
    q = deque([source])
    while q:
        v = q.popleft()
        for w in adj[v]:
            if w not in hops:
                hops[w] = hops[v] + 1
                q.append(w)
    return hops


def dijkstra(wedges, source):
    adj = defaultdict(list)
    for a, b, w in wedges:
        adj[a].append((b, w))
    dist = {source: 0.0}
    pq_ = [(0.0, source)]
    while pq_:
        d, v = heapq.heappop(pq_)
        if d > dist.get(v, float("inf")):
            continue
        for w, c in adj[v]:
            if d + c < dist.get(w, float("inf")) - 1e-12:
                dist[w] = d + c
                heapq.heappush(pq_, (d + c, w))
    return dist


def has_cycle(edges):
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    color = {}
    for s in list(adj):
        if s in color:
            continue
        stack = [(s, iter(adj[s]))]
        color[s] = 1
        while stack:
            v, it = stack[-1]
            nxt = next(it, None)
            if nxt is None:
                color[v] = 2
                stack.pop()
            elif color.get(nxt) == 1:
                return True
            elif nxt not in color:
                color[nxt] = 1
                stack.append((nxt, iter(adj[nxt])))
    return False


def longest_levels(edges):
    preds = defaultdict(list)
    verts = set()
    for a, b in edges:
        preds[b].append(a)
        verts |= {a, b}
    level = {}

    def lv(v):
        stack = [v]
        while stack:
            x = stack[-1]
            pending = [p for p in preds[x] if p not in level]
            if pending:
                stack.extend(pending)
            else:
                level[x] = 1 + max((level[p] for p in preds[x]), default=-1)
                stack.pop()
        return level[v]
    return {v: lv(v) for v in verts}


def mst_weight(wedges):
    best = {}
    for a, b, w in wedges:
        if a == b:
            continue
        k = (min(a, b), max(a, b))
        best[k] = min(best.get(k, w), w)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    total, count = 0.0, 0
    for (a, b), w in sorted(best.items(), key=lambda kv: (kv[1], kv[0])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            total += w
            count += 1
    return total, count
