"""Graph jobs against brute-force path search on small built networks, and the
approximate reports against exact answers."""

import itertools
import math
from collections import deque

import pandas as pd

from conftest import data_dir
from gridframe.operators import network as N
from gridframe.plans import demand

# Transfer links made up for the test: two islands, a self link, a fractional
# key, a zero limit and a repeated link with two limits.
LINKS = [
    (1, 1.0, 2.0, 1.0, 2030, 100.0),
    (1, 2.0, 3.0, 1.0, 2030, 50.0),
    (1, 3.0, 1.0, 1.0, 2030, 70.0),
    (1, 1.0, 3.0, 1.0, 2030, 20.0),
    (1, 1.0, 3.0, 1.0, 2030, 30.0),
    (1, 4.0, 5.0, 1.0, 2030, 10.0),
    (1, 5.0, 5.0, 1.0, 2030, 99.0),
    (1, 5.0, 6.5, 1.0, 2030, 99.0),
    (1, 6.0, 4.0, 1.0, 2030, 0.0),
    (1, 4.0, 6.0, 2.0, 2030, 5.0),
    (2, 1.0, 2.0, 1.0, 2031, None),
    (2, 2.0, 1.0, 1.0, 2031, 8.0),
]
SCHEMA = "package_id long, region double, region1 double, season double, year long, TranLimit double"


def _edges():
    edges = {}
    for pkg, a, b, season, year, limit in LINKS:
        if a != b and a == int(a) and b == int(b) and season == int(season) and limit is not None and limit > 0:
            key = (pkg, int(season), year, int(a), int(b))
            edges[key] = max(edges.get(key, 0), limit)
    return edges


def test_reach_hops_and_widest_path(spark):
    df = spark.createDataFrame(LINKS, SCHEMA)
    edges = _edges()
    nets = {k[:3] for k in edges}
    hops, width = {}, {}
    for net in nets:
        adj = {}
        for (p, s, y, a, b), w in edges.items():
            if (p, s, y) == net:
                adj.setdefault(a, []).append((b, w))
        nodes = set(adj) | {b for v in adj.values() for b, _ in v}
        for o in nodes:
            dist, q = {o: 0}, deque([o])
            while q:
                u = q.popleft()
                for v, _ in adj.get(u, []):
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        q.append(v)
            for d, h in dist.items():
                if d != o:
                    hops[(*net, o, d)] = h
            best = {o: math.inf}
            for _ in nodes:
                for u in list(best):
                    for v, w in adj.get(u, []):
                        cand = min(best[u], w)
                        if cand > best.get(v, -math.inf):
                            best[v] = cand
            for d, w in best.items():
                if d != o:
                    width[(*net, o, d)] = w
    got_hops = {tuple(r[:5]): r[5] for r in N.transfer_reach_hops(df).collect()}
    got_width = {tuple(r[:5]): r[5] for r in N.widest_transfer_path(df).collect()}
    assert got_hops == hops
    assert got_width == width


def test_components(spark):
    df = spark.createDataFrame(LINKS, SCHEMA)
    got = {(r.package_id, r.year, r.region): r.component for r in N.region_network_components(df).collect()}
    assert got == {
        (1, 2030, 1): 1, (1, 2030, 2): 1, (1, 2030, 3): 1,
        (1, 2030, 4): 4, (1, 2030, 5): 4, (1, 2030, 6): 4,
        (2, 2031, 1): 1, (2, 2031, 2): 1,
    }


def test_price_quantiles_within_rank_error(spark):
    root = data_dir() / "sf0.01"
    prices = pd.read_parquet(root / "elec_prices.parquet").dropna(subset=["price_wt"]).drop_duplicates()
    got = demand.approx_price_quantiles(spark, str(root)).toPandas()
    for r in got.itertuples():
        values = sorted(prices[(prices.region == r.region) & (prices.year == r.year)].price_wt)
        n = len(values)
        assert r.n_rows == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.99, r.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_all_pairs_is_not_needed_for_closure(spark):
    # A chain of 20 regions needs five rounds of squaring, not nineteen.
    chain = [(1, float(i), float(i + 1), 1.0, 2030, 1.0) for i in range(1, 20)]
    df = spark.createDataFrame(chain, SCHEMA)
    got = {(r.origin, r.destination): r.hops for r in N.transfer_reach_hops(df).collect()}
    assert got == {(a, b): b - a for a, b in itertools.combinations(range(1, 21), 2)}
