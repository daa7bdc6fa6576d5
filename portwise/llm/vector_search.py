"""Approximate search for the largest inner products with a pruned neighbour graph per shard.

Equal vectors are one node that remembers its smallest ids. Nodes are dealt to shards of bounded size.
In each shard one more coordinate makes all vectors equally long, which turns the largest inner product
into the smallest distance. Greedy searches propose neighbours for every node, and robust pruning keeps
those that no kept neighbour is much closer to, so that a few links reach everywhere. A query walks
every shard's graph with a beam; scores are exact inner products in double precision.

NULL, empty and zero vectors and those with a NULL, NaN or infinite component take no part. Vectors are
only compared with others of their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portwise.llm.components import stored

SHARD_ROWS = 20_000
QUERY_BLOCK = 4_096
LINKS = 32
BUILD_BEAM = 48
BEAM = 96
RELAX = 1.2
BATCH = 512


def _distances(x: np.ndarray, nodes: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Squared distances of each row's nodes from its point; missing nodes (-1) are infinitely far."""
    near = x[nodes]
    found = np.einsum("bkd,bkd->bk", near, near) - 2 * np.einsum("bkd,bd->bk", near, points)
    found += np.einsum("bd,bd->b", points, points)[:, None]
    found[nodes < 0] = np.inf
    return found


def _closest(nodes: np.ndarray, far: np.ndarray, most: int, *more: np.ndarray) -> list[np.ndarray]:
    """Each row's ``most`` closest distinct nodes; of equal nodes the first stays."""
    by = np.argsort(nodes, axis=1, kind="stable")
    same = np.take_along_axis(nodes, by, 1)
    again = np.zeros_like(same, bool)
    again[:, 1:] = same[:, 1:] == same[:, :-1]
    far = far.copy()
    np.put_along_axis(far, by, np.where(again, np.inf, np.take_along_axis(far, by, 1)), 1)
    order = np.argsort(far, axis=1, kind="stable")[:, :most]
    picked = [np.take_along_axis(a, order, 1) for a in (nodes, far, *more)]
    picked[0] = np.where(np.isinf(picked[1]), -1, picked[0])
    return picked


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The closest nodes found for each point, closest first, and their distances."""
    nodes = np.full((len(points), 1), entry)
    far, done = _distances(x, nodes, points), np.zeros((len(points), 1), bool)
    rows = np.arange(len(points))
    while True:
        waiting = np.where(done | (nodes < 0), np.inf, far)
        pick = waiting.argmin(axis=1)
        live = np.flatnonzero(np.isfinite(waiting[rows, pick]))
        if not len(live):
            return nodes, far
        done[live, pick[live]] = True
        new = np.full((len(points), graph.shape[1]), -1)
        new[live] = graph[nodes[live, pick[live]]]
        reach = np.full(new.shape, np.inf, far.dtype)
        reach[live] = _distances(x, new[live], points[live])
        nodes, far, done = _closest(
            np.hstack([nodes, new]), np.hstack([far, reach]), beam, np.hstack([done, np.zeros(new.shape, bool)])
        )


def robust_prune(x: np.ndarray, nodes: np.ndarray, far: np.ndarray, links: int) -> np.ndarray:
    """Each row's diverse neighbours: the closest left, without those much closer to it, again and again."""
    near = x[nodes]
    squares = np.einsum("bkd,bkd->bk", near, near)
    between = squares[:, :, None] + squares[:, None, :] - 2 * near @ near.transpose(0, 2, 1)
    left, kept, rows = far.copy(), np.full((len(nodes), links), -1), np.arange(len(nodes))
    for k in range(links):
        pick = left.argmin(axis=1)
        live = np.isfinite(left[rows, pick])
        if not live.any():
            break
        kept[live, k] = nodes[rows, pick][live]
        left[RELAX**2 * between[rows, pick] <= far] = np.inf
        left[rows, pick] = np.inf
    return kept


def build_graph(x: np.ndarray, links: int = LINKS, beam: int = BUILD_BEAM) -> tuple[np.ndarray, int]:
    """Neighbours of every node (-1 where there are fewer) and the node to start from."""
    n, draw = len(x), np.random.default_rng(1)
    entry = int(((x - x.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = draw.integers(0, n, (n, links))
    graph[graph == np.arange(n)[:, None]] = -1
    for nodes in np.array_split(draw.permutation(n), -(-n // BATCH)):
        found, _ = beam_search(x, graph, entry, x[nodes], beam)
        found = np.hstack([found, graph[nodes]])
        found[found == nodes[:, None]] = -1
        found, far = _closest(found, _distances(x, found, x[nodes]), beam + links)
        graph[nodes] = robust_prune(x, found, far, links)
        source, target = np.repeat(nodes, links), graph[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((((x[source] - x[target]) ** 2).sum(axis=1), target))
        source, target = source[order], target[order]
        changed, starts, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(starts, counts)
        back = np.full((len(changed), links), -1)  # the closest of those that link here
        fits = place < links
        back[np.repeat(np.arange(len(changed)), counts)[fits], place[fits]] = source[fits]
        both = np.hstack([graph[changed], back])
        both, far = _closest(both, _distances(x, both, x[changed]), 2 * links)
        graph[changed] = robust_prune(x, both, far, links)
    return graph, entry


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _level(vectors: np.ndarray) -> np.ndarray:
    """Vectors with a coordinate that makes them equally long."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    scale = np.sqrt(squares.max())
    return np.hstack([vectors / scale, np.sqrt(np.maximum(0, 1 - squares / scale**2))[:, None]]).astype(np.float32)


def nearest(
    vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest others of each query row."""
    vector = F.col("vector")
    odd = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<float>").alias("vector")).where(
        "id is not null and size(vector) > 0"
    ).where(~odd & F.exists(vector, lambda v: v != 0)).withColumn(
        "vector", F.transform(vector, lambda v: v + F.lit(0.0).cast("float"))
    )
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    nodes = stored(
        usable.withColumn("turn", turn).where(F.col("turn") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),  # k + 1 ids at most
        "vectors",
    )
    sizes = nodes.groupBy(F.size("vector").alias("width")).agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    shard = F.pmod(F.xxhash64("vector"), F.col("shards"))
    dealt = nodes.withColumn("width", F.size("vector")).join(F.broadcast(sizes), "width").withColumn("shard", shard)

    def build(key: tuple, table: pa.Table) -> pa.Table:
        own = _matrix(table["vector"])
        graph, entry = build_graph(_level(own))
        return pa.table({
            "width": pa.array([own.shape[1]], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
            "entry": pa.array([entry], pa.int32()), "vectors": [own.astype("<f4").tobytes()],
            "graph": [graph.astype("<i4").tobytes()], "ids": pa.array([table["ids"].to_pylist()], pa.list_(pa.list_(pa.int64()))),
        })

    index = stored(
        dealt.select("width", "shard", "vector", "ids").groupBy("width", "shard").applyInArrow(
            build, "width int, shard long, entry int, vectors binary, graph binary, ids array<array<long>>"
        ),
        "graphs",
    )
    asked = usable.where(is_query(F.col("id"))).withColumn("width", F.size("vector"))
    blocks = asked.groupBy("width").agg(F.ceil(F.count("*") / QUERY_BLOCK).alias("blocks")).join(sizes, "width")
    blocks = stored(blocks, "blocks")
    queries = asked.join(F.broadcast(blocks), "width").select(
        "id", "vector", "width", F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
    )
    graphs = index.join(F.broadcast(blocks), "width").select(
        index["*"], F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: tuple[list, list, list] = ([], [], [])
        if left.num_rows and right.num_rows:
            graph = right.slice(0, 1).to_pylist()[0]
            own = np.frombuffer(graph["vectors"], "<f4").reshape(-1, graph["width"])
            links = np.frombuffer(graph["graph"], "<i4").reshape(len(own), -1)
            points, level = _matrix(left["vector"]), _level(own)
            ids = left["id"].to_pylist()
            for at in range(0, len(points), BATCH):
                part = points[at : at + BATCH].astype(np.float64)
                unit = part / np.sqrt((part**2).sum(axis=1, keepdims=True))
                lifted = np.hstack([unit, np.zeros((len(part), 1))]).astype(np.float32)
                found, _ = beam_search(level, links, graph["entry"], lifted, max(BEAM, 2 * k))
                for query, point, near in zip(ids[at : at + BATCH], part, found):
                    near = near[near >= 0]
                    scores = own[near].astype(np.float64) @ point
                    pairs = sorted((-s, i) for s, n in zip(scores.tolist(), near) for i in graph["ids"][n] if i != query)
                    for score, i in pairs[:k]:
                        out[0].append(query), out[1].append(i), out[2].append(-score)
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    keys = ["width", "shard", "block"]
    found = queries.groupBy(*keys).cogroup(graphs.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
