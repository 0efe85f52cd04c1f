"""Nearest neighbours of vectors through navigable small-world graphs.

The vectors are dealt to shards of bounded size.  Each shard holds a graph of several levels:
all vectors on the lowest, fewer on each one above.  A search descends from the top, following
neighbours that are closer to the query, and ends with a wider search on the lowest level.  A
shard is stored as one row of flat arrays, is searched for a block of queries at once, and the
shards' answers are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

INDEX = "shard long, dim int, ids binary, vectors binary, group_of binary, levels array<int>, links binary"


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two arrays."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * (a @ b.T), 0)


def _spread(vectors: np.ndarray, near: np.ndarray, far: np.ndarray, degree: int) -> np.ndarray:
    """Of each row's candidates, nearest first, keep those closer to it than to any kept one."""
    points = vectors[near]
    own = (points * points).sum(2)
    between = own[:, :, None] + own[:, None] - 2 * points @ points.transpose(0, 2, 1)
    kept = np.zeros(near.shape, bool)
    for c in range(near.shape[1]):
        blocked = (kept & (between[:, c] < far[:, c : c + 1])).any(1)
        kept[:, c] = ~blocked & (kept.sum(1) < degree) & np.isfinite(far[:, c])
    order = np.argsort(~kept, axis=1, kind="stable")[:, :degree]  # then the nearest of the rest
    out = np.take_along_axis(near, order, 1)
    return np.where(np.isfinite(np.take_along_axis(far, order, 1)), out, -1)


def build_level(vectors: np.ndarray, degree: int, block: int = 256) -> np.ndarray:
    """Neighbours of every vector on one level, -1 where there are fewer.

    Half of the candidates are the nearest of all, half the nearest among the vectors before
    it: those before the first ones lie far apart, which keeps distant regions connected.
    Free places take links back from vectors that point here.
    """
    n = len(vectors)
    k = min(2 * degree, n - 1)
    out = np.full((n, 2 * degree), -1, np.int32)
    if n < 2:
        return np.full((n, 3 * degree), -1, np.int32)
    for i in range(0, n, block):
        rows = np.arange(i, min(i + block, n))
        d = squared(vectors[rows], vectors)
        d[np.arange(len(rows)), rows] = np.inf
        for at, limited in ((0, False), (degree, True)):
            if limited:
                d = np.where(np.arange(n)[None] < rows[:, None], d, np.inf)
            near = np.argpartition(d, k - 1, 1)[:, :k]
            far = np.take_along_axis(d, near, 1)
            order = np.argsort(far, 1, kind="stable")
            near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
            chosen = _spread(vectors, near, far, degree)
            out[rows, at : at + chosen.shape[1]] = chosen
    # links back, so that the vectors before one lead to it as well
    back = [[] for _ in range(n)]
    for i, row in enumerate(out[:, degree:].tolist()):
        for j in row:
            if j >= 0 and len(back[j]) < degree:
                back[j].append(i)
    links = np.full((n, 3 * degree), -1, np.int32)
    links[:, : 2 * degree] = out
    for i, extra in enumerate(back):
        links[i, 2 * degree : 2 * degree + len(extra)] = extra
    links.sort(1)
    links[:, 1:][links[:, 1:] == links[:, :-1]] = -1
    return links


def build_graph(vectors: np.ndarray, degree: int, fan: int = 16) -> tuple[list[int], np.ndarray]:
    """Level sizes, lowest first, and the levels' neighbour lists one after another.

    The vectors of a level are the first ones of the level below, so their order has to be
    random.
    """
    sizes = [len(vectors)]
    while sizes[-1] > 4 * fan:
        sizes.append(sizes[-1] // fan)
    return sizes, np.concatenate([build_level(vectors[:n], degree) for n in sizes])


def search_graph(
    queries: np.ndarray, vectors: np.ndarray, sizes: list[int], links: np.ndarray, breadth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and squared distances of up to ``breadth`` vectors near each query, nearest first."""
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    near = np.zeros((len(queries), 1), np.int64)
    for level in range(len(sizes) - 1, -1, -1):
        width = breadth if level == 0 else min(breadth, 16)
        near, far = _search_level(queries, vectors, links[starts[level] : starts[level] + sizes[level]], near, width)
    return near, far


def _search_level(queries, vectors, links, entry, width):
    n_queries, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n_queries, len(links) + 1), bool)  # the last column stands for "none"
    seen[:, -1] = True
    lengths = (vectors[: len(links)] ** 2).sum(1)
    own = (queries * queries).sum(1)[:, None]

    def distance(at, q):
        return np.maximum(own[q] + lengths[at] - 2 * np.einsum("qkd,qd->qk", vectors[at], queries[q]), 0)

    near = np.full((n_queries, width), -1, np.int64)
    far = np.full((n_queries, width), np.inf)
    k = min(width, entry.shape[1])
    near[:, :k] = entry[:, :k]
    far[:, :k] = np.where(near[:, :k] >= 0, distance(near[:, :k], rows[:, 0]), np.inf)
    seen[rows, near] = True
    open_ = np.isfinite(far)
    while True:
        best = np.argmin(np.where(open_, far, np.inf), 1)
        q = np.flatnonzero(open_[np.arange(n_queries), best])
        if not len(q):
            order = np.argsort(far, 1, kind="stable")
            return np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        open_[q, best[q]] = False
        new = links[near[q, best[q]]].astype(np.int64)
        fresh = ~seen[q[:, None], new]
        seen[q[:, None], new] = True
        d = np.where(fresh, distance(new, q), np.inf)
        all_near, all_far = np.concatenate([near[q], new], 1), np.concatenate([far[q], d], 1)
        all_open = np.concatenate([open_[q], fresh], 1)
        order = np.argpartition(all_far, width - 1, 1)[:, :width]
        near[q], far[q] = np.take_along_axis(all_near, order, 1), np.take_along_axis(all_far, order, 1)
        open_[q] = np.take_along_axis(all_open, order, 1) & np.isfinite(far[q])


def _centred(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The rows as seen from the middle of ``vectors``, in single precision, which then loses
    little of the distances between them however far they lie from 0."""
    return (rows - vectors.mean(0)).astype(np.float32)


def usable(vector: str) -> Column:
    """Whether a vector is there, all of its components are finite numbers and not all are 0."""
    column = F.coalesce(F.col(vector), F.array())
    bad = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return ~bad & F.exists(column, lambda x: x != 0)


def build_index(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 8192, degree: int = 16
) -> DataFrame:
    """A graph for every shard of about ``shard_rows`` vectors; see ``INDEX`` for the columns.

    Equal vectors of a shard share one place in its graph.  ``ids`` are sorted by group and
    id, ``group_of`` has each id's place.  Unusable vectors are left out, and vectors of
    different lengths go to different shards.
    """
    good = rows.where(usable(vector_col) & F.col(id_col).isNotNull())
    n_shards = max(1, math.ceil(good.count() / shard_rows))
    dealt = good.select(
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(n_shards)).alias("shard"), F.size(vector_col).alias("dim"),
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
    )

    def build(table: pa.Table) -> pa.Table:
        dim = table["dim"][0].as_py()
        ids = table["id"].to_numpy()
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dim)
        distinct, group = np.unique(vectors, axis=0, return_inverse=True)
        shuffled = np.random.default_rng(len(ids)).permutation(len(distinct))
        place = np.empty(len(distinct), np.int64)
        place[shuffled] = np.arange(len(distinct))
        group, distinct = place[group.reshape(-1)], distinct[shuffled]
        order = np.lexsort((ids, group))
        sizes, links = build_graph(_centred(distinct, distinct), degree)
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()], pa.int64()), "dim": pa.array([dim], pa.int32()),
            "ids": [ids[order].astype("<i8").tobytes()], "vectors": [distinct.astype("<f8").tobytes()],
            "group_of": [group[order].astype("<i4").tobytes()], "levels": pa.array([sizes], pa.list_(pa.int32())),
            "links": [links.astype("<i4").tobytes()],
        })

    return dealt.groupBy("shard", "dim").applyInArrow(build, INDEX)


def _search_shard(shard: dict, ids: np.ndarray, queries: np.ndarray, k: int, breadth: int) -> Iterator[tuple]:
    """(query id, id, distance) of the ``k`` nearest in one shard, never the query itself."""
    vectors = np.frombuffer(shard["vectors"], "<f8").reshape(-1, shard["dim"])
    links = np.frombuffer(shard["links"], "<i4").reshape(sum(shard["levels"]), -1)
    members, group = np.frombuffer(shard["ids"], "<i8"), np.frombuffer(shard["group_of"], "<i4")
    first = np.searchsorted(group, np.arange(len(vectors) + 1))
    near, far = search_graph(_centred(queries, vectors), _centred(vectors, vectors), shard["levels"], links, breadth)
    for q, query in enumerate(queries):
        places = near[q][np.isfinite(far[q])]
        exact = np.sqrt(((vectors[places] - query) ** 2).sum(1))
        found = []
        for i in np.argsort(exact, kind="stable"):
            if len(found) >= k and exact[i] > found[k - 1][0]:
                break
            own = members[first[places[i]] : min(first[places[i] + 1], first[places[i]] + k + 1)]
            found += [(exact[i], m) for m in own if m != ids[q]]
            found.sort()
        yield from ((ids[q], m, d) for d, m in found[:k])


def search_index(
    index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10,
    breadth: int = 96, block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest indexed vectors of each query: query_id, rank from 1, vec_id, score.

    ``index`` should be stored or checkpointed, as it is read twice.  ``score`` is the
    Euclidean distance in double precision; ties go to smaller ids, and a query's own id is
    no answer.  Queries meet every shard in blocks of about ``block_rows``, so a task holds
    one shard and one block.  Unusable queries are left out.
    """
    asked = queries.where(usable(vector_col) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("query_id"), F.size(vector_col).alias("dim"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    ).dropDuplicates(["query_id"])
    n_blocks = max(1, math.ceil(asked.count() / block_rows))
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_shards - 1).cast("long")))
    )
    shards = index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = [[], [], []]
        if asked.num_rows and shard.num_rows:
            ids = asked["query_id"].to_numpy()
            vectors = asked["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            found = list(zip(*_search_shard(shard.to_pylist()[0], ids, vectors, k, breadth))) or found
        return pa.table({
            "query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
            "score": pa.array(found[2], pa.float64()),
        })

    on = ["shard", "block", "dim"]
    found = asked.groupBy(*on).cogroup(shards.groupBy(*on)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
