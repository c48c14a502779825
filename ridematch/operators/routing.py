"""Road routing: directed arcs, many-pairs shortest path costs and least-cost paths.

Two strategies compute the least total arc cost c(a, b) for a set of (src, dst) pairs:

* ``broadcast``: the arcs, once their count is checked against a limit, are broadcast as
  compact adjacency arrays. Pairs are grouped by source and each group runs one Dijkstra
  search on an executor, stopping as soon as its targets are settled. A group holds at most
  one row per graph vertex, whatever the data volume, because pairs are made distinct first.
* ``iterative``: for graphs too large to broadcast, distances are relaxed with a join against
  the arcs and a ``min`` aggregation per (source, vertex) until no distance improves,
  checkpointing each round to keep the lineage short.

Equal endpoints cost 0; a pair without a path gets NULL.
"""

from __future__ import annotations

import heapq
import math
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ridematch.session import reliable_checkpoint

COSTS_SCHEMA = StructType(
    [StructField("src", LongType()), StructField("dst", LongType()), StructField("cost", DoubleType())]
)
PATHS_SCHEMA = StructType(
    [
        StructField("src", LongType()),
        StructField("dst", LongType()),
        StructField("cost", DoubleType()),
        StructField("path", ArrayType(LongType())),
    ]
)

DEFAULT_MAX_BROADCAST_ARCS = 20_000_000


def directed_arcs(ways: DataFrame) -> DataFrame:
    """One arc per open direction of each edge: forward uses cost_s, backward reverse_cost_s."""
    both = F.array(
        F.struct(
            F.lit(True).alias("forward"),
            F.col("source").alias("src"),
            F.col("target").alias("dst"),
            F.col("cost_s").alias("cost"),
        ),
        F.struct(
            F.lit(False).alias("forward"),
            F.col("target").alias("src"),
            F.col("source").alias("dst"),
            F.col("reverse_cost_s").alias("cost"),
        ),
    )
    return ways.select("gid", F.inline(both)).filter(F.col("cost") >= 0)


class RoadGraph:
    """Compact adjacency arrays of the arcs, shipped once to every executor.

    Vertex ids are mapped to dense indices; ``indptr``/``nbr``/``cost``/``gid`` are the CSR
    arrays of outgoing arcs.
    """

    def __init__(self, vertex_ids: np.ndarray, indptr: np.ndarray, nbr: np.ndarray, cost: np.ndarray, gid: np.ndarray):
        # Identifies this graph in per-worker caches, whatever object carries it there.
        self.token = uuid.uuid4().hex
        self.vertex_ids = vertex_ids
        self.indptr = indptr
        self.nbr = nbr
        self.cost = cost
        self.gid = gid

    @staticmethod
    def from_arcs(arcs: pd.DataFrame) -> "RoadGraph":
        src = arcs["src"].to_numpy(dtype=np.int64)
        dst = arcs["dst"].to_numpy(dtype=np.int64)
        vertex_ids = np.unique(np.concatenate([src, dst]))
        s = np.searchsorted(vertex_ids, src)
        d = np.searchsorted(vertex_ids, dst)
        order = np.lexsort((arcs["cost"].to_numpy(), s))
        counts = np.bincount(s, minlength=len(vertex_ids))
        indptr = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        return RoadGraph(
            vertex_ids,
            indptr,
            d[order].astype(np.int64),
            arcs["cost"].to_numpy(dtype=np.float64)[order],
            arcs["gid"].to_numpy(dtype=np.int64)[order],
        )


# Per Python worker: adjacency lists built once per broadcast graph.
_ADJACENCY_CACHE: dict[int, tuple] = {}


def _adjacency(bc) -> tuple:
    g: RoadGraph = bc.value
    key = g.token
    cached = _ADJACENCY_CACHE.get(key)
    if cached is None:
        ptr = g.indptr.tolist()
        nbr = g.nbr.tolist()
        cost = g.cost.tolist()
        gid = g.gid.tolist()
        adj = [list(zip(nbr[ptr[i]:ptr[i + 1]], cost[ptr[i]:ptr[i + 1]], range(ptr[i], ptr[i + 1])))
               for i in range(len(ptr) - 1)]
        index = {v: i for i, v in enumerate(g.vertex_ids.tolist())}
        tails = np.repeat(np.arange(len(ptr) - 1), np.diff(g.indptr)).tolist()
        cached = (adj, index, gid, tails)
        _ADJACENCY_CACHE.clear()
        _ADJACENCY_CACHE[key] = cached
    return cached


def dijkstra(adj: list, source: int, targets: set[int], scratch: dict | None = None) -> tuple[dict, dict]:
    """Least costs from ``source`` until every target is settled; returns (dist, predecessor arc).

    ``scratch`` (per worker) holds distance and settled arrays sized to the graph; only the
    entries a search touches are reset afterwards, so a short search stays cheap.
    """
    n = len(adj)
    if scratch is None:
        scratch = {}
    if len(scratch.get("dist", ())) != n:
        scratch["dist"] = [math.inf] * n
        scratch["done"] = bytearray(n)
    dist = scratch["dist"]
    done = scratch["done"]
    touched = [source]
    prev: dict[int, int] = {}
    remaining = set(targets)
    dist[source] = 0.0
    heap = [(0.0, source)]
    pop, push = heapq.heappop, heapq.heappush
    try:
        while heap and remaining:
            d, u = pop(heap)
            if done[u]:
                continue
            done[u] = 1
            remaining.discard(u)
            for v, c, arc in adj[u]:
                nd = d + c
                if nd < dist[v]:
                    if dist[v] == math.inf:
                        touched.append(v)
                    dist[v] = nd
                    prev[v] = arc
                    push(heap, (nd, v))
        settled = {t: dist[t] for t in targets if done[t]}
    finally:
        for v in touched:
            dist[v] = math.inf
            done[v] = 0
    return settled, prev


_SCRATCH: dict = {}


def _search_group(bc, with_paths: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        adj, index, gids, tails = _adjacency(bc)
        src_id = int(pdf["src"].iloc[0])
        dst_ids = pdf["dst"].tolist()
        s = index.get(src_id)
        targets = {index[d] for d in dst_ids if d in index}
        if s is None:
            settled, prev = {}, {}
        else:
            settled, prev = dijkstra(adj, s, targets, _SCRATCH)
        costs, paths = [], []
        for d in dst_ids:
            t = index.get(d)
            if d == src_id:
                costs.append(0.0)
                paths.append([])
            elif t is not None and t in settled:
                costs.append(settled[t])
                if with_paths:
                    paths.append(_walk_back(prev, gids, tails, source=s, target=t))
            else:
                costs.append(None)
                paths.append(None)
        out = pd.DataFrame({"src": src_id, "dst": dst_ids, "cost": pd.array(costs, dtype="Float64")})
        if with_paths:
            out["path"] = paths
        return out

    return run


def _walk_back(prev: dict, gids: list, tails: list, source: int, target: int) -> list[int]:
    """Edge ids of the search-tree path from ``source`` to ``target``, in travel order."""
    path = []
    v = target
    while v != source:
        arc = prev[v]
        path.append(gids[arc])
        v = tails[arc]
    path.reverse()
    return path


def broadcast_graph(spark: SparkSession, arcs: DataFrame, max_arcs: int = DEFAULT_MAX_BROADCAST_ARCS):
    """Broadcast the arcs as a :class:`RoadGraph` after checking their count, else None."""
    n = arcs.count()
    if n > max_arcs:
        return None
    pdf = arcs.select("gid", "src", "dst", "cost").toPandas()
    return spark.sparkContext.broadcast(RoadGraph.from_arcs(pdf))


def _by_source(pairs: DataFrame, per_core: int = 4) -> DataFrame:
    """Spread the searches: hash-partition pairs by source into a fixed number of partitions.

    The pair rows are tiny while each search is CPU-heavy, so letting adaptive execution
    coalesce this shuffle by bytes would put every search in one task. A repartition with an
    explicit count is left as is, and the grouping by source reuses its partitioning.
    """
    spark = pairs.sparkSession
    n = max(spark.sparkContext.defaultParallelism * per_core, 1)
    return pairs.repartition(n, "src")


def shortest_costs(
    pairs: DataFrame,
    arcs: DataFrame,
    strategy: str = "auto",
    with_paths: bool = False,
    graph=None,
    max_broadcast_arcs: int = DEFAULT_MAX_BROADCAST_ARCS,
    max_rounds: int = 100_000,
) -> DataFrame:
    """Least arc cost (and optionally one least-cost path of edge ids) for each distinct pair.

    ``pairs`` has columns src, dst. Result: src, dst, cost[, path]; one row per distinct pair.
    """
    spark = pairs.sparkSession
    distinct_pairs = pairs.select(F.col("src").cast("long"), F.col("dst").cast("long")).dropna().distinct()
    if strategy in ("auto", "broadcast"):
        bc = graph if graph is not None else broadcast_graph(spark, arcs, max_broadcast_arcs)
        if bc is not None:
            schema = PATHS_SCHEMA if with_paths else COSTS_SCHEMA
            return _by_source(distinct_pairs).groupBy("src").applyInPandas(_search_group(bc, with_paths), schema)
        if strategy == "broadcast":
            raise ValueError("road graph exceeds the broadcast limit")
    if with_paths:
        raise ValueError("paths need the broadcast strategy")
    return iterative_costs(distinct_pairs, arcs, max_rounds=max_rounds)


def iterative_costs(pairs: DataFrame, arcs: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """Shortest costs by repeated relaxation with joins (for graphs too large to broadcast).

    State is (src, node, dist) for every source in ``pairs``; each round joins the vertices
    improved last round with their outgoing arcs and keeps the per-(src, node) minimum.
    Stops when nothing improves; raises instead of returning partial costs at ``max_rounds``.
    """
    arc_cols = arcs.select(F.col("src").alias("node"), F.col("dst").alias("next"), F.col("cost").alias("arc_cost"))
    sources = pairs.select("src").distinct()
    state = reliable_checkpoint(sources.select("src", F.col("src").alias("node"), F.lit(0.0).alias("dist")))
    frontier = state
    rounds = 0
    while True:
        if frontier.isEmpty():
            break
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError("shortest path relaxation did not converge within max_rounds")
        reached = (
            frontier.join(arc_cols, "node")
            .select("src", F.col("next").alias("node"), (F.col("dist") + F.col("arc_cost")).alias("dist"))
            .groupBy("src", "node")
            .agg(F.min("dist").alias("dist"))
        )
        improved = (
            reached.join(state.withColumnRenamed("dist", "old"), ["src", "node"], "left")
            .filter(F.col("old").isNull() | (F.col("dist") < F.col("old")))
            .select("src", "node", "dist")
        )
        improved = reliable_checkpoint(improved)
        state = reliable_checkpoint(
            state.join(improved.select("src", "node"), ["src", "node"], "left_anti").unionByName(improved)
        )
        frontier = improved
    found = state.withColumnRenamed("node", "dst").withColumnRenamed("dist", "cost")
    return pairs.join(found, ["src", "dst"], "left").select(
        "src", "dst", F.when(F.col("src") == F.col("dst"), F.lit(0.0)).otherwise(F.col("cost")).alias("cost")
    )


def one_to_many(sources: DataFrame, targets: DataFrame, arcs: DataFrame, max_targets: int = 100_000,
                graph=None, max_broadcast_arcs: int = DEFAULT_MAX_BROADCAST_ARCS) -> DataFrame:
    """Least costs from every vertex in ``sources`` (column src) to every vertex in ``targets`` (dst).

    For cost matrices: the target set, checked to be at most ``max_targets`` vertices, is
    broadcast with the graph, and one search per source emits its whole row of the matrix,
    so the pairs are never built by a join.
    """
    spark = sources.sparkSession
    dst = targets.select(F.col("dst").cast("long")).dropna().distinct()
    n = dst.count()
    if n > max_targets:
        raise ValueError("target set exceeds max_targets; route explicit pairs with shortest_costs")
    bc = graph if graph is not None else broadcast_graph(spark, arcs, max_broadcast_arcs)
    if bc is None:
        raise ValueError("road graph exceeds the broadcast limit; route explicit pairs with shortest_costs")
    wanted = spark.sparkContext.broadcast([int(r[0]) for r in dst.collect()])
    search = _search_group(bc, with_paths=False)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        src = int(pdf["src"].iloc[0])
        return search(pd.DataFrame({"src": [src] * len(wanted.value), "dst": wanted.value}))

    srcs = sources.select(F.col("src").cast("long")).dropna().distinct()
    return _by_source(srcs).groupBy("src").applyInPandas(run, COSTS_SCHEMA)


# DuckDB statement of the same result, for testing against an independent engine.
DIRECTED_ARCS_SQL = """
SELECT gid, true AS forward, source AS src, target AS dst, cost_s AS cost FROM ways WHERE cost_s >= 0
UNION ALL
SELECT gid, false AS forward, target AS src, source AS dst, reverse_cost_s AS cost FROM ways WHERE reverse_cost_s >= 0
"""


def least_costs_sql(sources_sql: str) -> str:
    """Named input ``dist(src, node, d)``: least costs from every source (recursive relaxation).

    Needs the named input ``arcs`` (see DIRECTED_ARCS_SQL) and a WITH RECURSIVE clause.
    """
    return f"""
sources AS ({sources_sql}),
dist(src, node, d) USING KEY (src, node) AS (
  SELECT src, src, 0.0::DOUBLE FROM sources
  UNION
  SELECT n.src, n.node, n.d FROM (
    SELECT w.src, a.dst AS node, min(w.d + a.cost) AS d
    FROM dist w JOIN arcs a ON a.src = w.node
    GROUP BY w.src, a.dst
  ) n LEFT JOIN recurring.dist r ON r.src = n.src AND r.node = n.node
  WHERE r.d IS NULL OR n.d < r.d
)"""
