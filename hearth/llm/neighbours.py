"""Nearest neighbours by cosine over sharded hierarchical small-world graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.llm.common import cut

#: Links of a node (twice as many on the lowest layer), and candidates kept while linking.
LINKS, BUILD_WIDTH = 16, 48
#: Nodes or queries that walk the graph together, and nodes that each expands at a time.
TOGETHER, STRIDE = 512, 4


def walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int):
    """The ``width`` nearest nodes that each query meets, nearest first: their numbers (-1: none)
    and cosines.  Always goes on from the nearest nodes not yet expanded."""
    count = len(queries)
    rows = np.arange(count)
    nodes, near = np.full((count, width), -1), np.full((count, width), -np.inf, np.float32)
    fresh = np.zeros((count, width), bool)
    met = np.zeros((count, len(vectors) + 1), bool)
    met[:, -1] = True  # stands for "no node"
    found = entries
    live = rows
    while len(live):
        found = np.sort(found, axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
        found[met[live[:, None], found]] = -1
        met[live[:, None], found] = True
        cosines = np.matmul(vectors[found], queries[live][:, :, None])[:, :, 0]
        cosines[found < 0] = -np.inf
        all_nodes = np.concatenate([nodes[live], found], axis=1)
        all_near = np.concatenate([near[live], cosines], axis=1)
        all_fresh = np.concatenate([fresh[live], found >= 0], axis=1)
        best = np.argsort(-all_near, axis=1, kind="stable")[:, :width]
        nodes[live], near[live], fresh[live] = (np.take_along_axis(x, best, 1) for x in (all_nodes, all_near, all_fresh))
        live = live[fresh[live].any(axis=1)]
        # The first fresh nodes of each row, in order of nearness.
        ahead = np.argsort(~fresh[live], axis=1, kind="stable")[:, :STRIDE]
        chosen = np.where(np.take_along_axis(fresh[live], ahead, 1), np.take_along_axis(nodes[live], ahead, 1), -1)
        fresh[live[:, None], ahead] = False
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(live), chosen.shape[1] * links.shape[1])
    return nodes, near


def spread(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's ``nodes``, given nearest first, that lie in different directions.

    A node is left out while it is nearer to one already chosen than to the row's own;
    places that stay free go to the nearest of those left out.
    """
    own = vectors[nodes]
    between = np.matmul(own, own.transpose(0, 2, 1))
    chosen = np.zeros(nodes.shape, bool)
    for i in range(nodes.shape[1]):
        closest = np.where(chosen, between[:, i], -np.inf).max(axis=1)
        chosen[:, i] = (nodes[:, i] >= 0) & (closest < near[:, i]) & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, np.where(nodes >= 0, 1, 2)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(nodes, order, 1)


class Graph:
    """A hierarchical graph over unit ``vectors``, as an array of neighbour numbers per layer.

    Nodes are in order of their highest layer, so each layer holds the first so many.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.layers = vectors, []
        sizes = [len(vectors)]
        while sizes[-1] > 2 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        for size in reversed(sizes):
            self._add_layer(size, 2 * LINKS if size == len(vectors) else LINKS)

    def _entries(self, queries: np.ndarray) -> np.ndarray:
        entries = np.zeros((len(queries), 1), int)
        for links in self.layers:
            entries = walk(self.vectors[: len(links)], links, queries, entries, STRIDE)[0]
        return entries

    def _add_layer(self, size: int, most: int) -> None:
        vectors = self.vectors[:size]
        links = np.full((size, most), -1)
        start = 0
        while start < size:
            stop = min(size, start + min(max(start, 1), TOGETHER))
            new = np.arange(start, stop)
            nodes, near = walk(vectors, links, vectors[new], np.minimum(self._entries(vectors[new]), start - 1), BUILD_WIDTH)
            among = vectors[new] @ vectors[new].T
            np.fill_diagonal(among, -np.inf)
            nodes = np.concatenate([nodes, np.where(np.isfinite(among), new[None], -1)], axis=1)
            near = np.concatenate([near, among], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_WIDTH]
            links[new] = spread(vectors, np.take_along_axis(nodes, best, 1), np.take_along_axis(near, best, 1), most)[:, :most]
            self._link_back(vectors, links, new)
            start = stop
        self.layers.append(links)

    @staticmethod
    def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
        """Adds the links from the new nodes' neighbours to them; full nodes keep a spread of all."""
        source, target = np.repeat(new, links.shape[1]), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        if not len(target):
            return
        cosines = np.einsum("ij,ij->i", vectors[source], vectors[target])
        order = np.lexsort((-cosines, target))
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, counts)
        most = links.shape[1]
        added = np.full((len(nodes), most), -1)
        within = place < most
        added[np.repeat(np.arange(len(nodes)), counts)[within], place[within]] = source[within]
        added[(added[:, :, None] == links[nodes][:, None]).any(axis=2)] = -1
        both = np.concatenate([links[nodes], added], axis=1)
        near = np.where(both >= 0, np.matmul(vectors[both], vectors[nodes][:, :, None])[:, :, 0], -np.inf)
        best = np.argsort(-near, axis=1, kind="stable")
        links[nodes] = spread(vectors, np.take_along_axis(both, best, 1), np.take_along_axis(near, best, 1), most)

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The ``width`` nearest nodes that each of the unit ``queries`` meets, -1 where fewer."""
        parts = []
        for at in range(0, len(queries), TOGETHER):
            own = queries[at : at + TOGETHER]
            entries = np.zeros((len(own), 1), int)
            for links in self.layers[:-1]:
                entries = walk(self.vectors[: len(links)], links, own, entries, STRIDE)[0]
            parts.append(walk(self.vectors, self.layers[-1], own, entries, width)[0])
        return np.concatenate(parts)


class Shard:
    """Part of the vectors with a graph over the distinct ones; copies hang on one node."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        ids, first = np.unique(ids, return_index=True)
        self.vectors, which, copies = np.unique(vectors[first], axis=0, return_inverse=True, return_counts=True)
        order = np.random.default_rng(len(ids)).permutation(len(self.vectors))
        self.vectors, copies = self.vectors[order], copies[order]
        self.ids = ids[np.argsort(np.argsort(order)[which.ravel()], kind="stable")]  # by node, then by id
        self.begins = np.concatenate([[0], np.cumsum(copies)])
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        self.graph = Graph((self.vectors / self.norms[:, None]).astype(np.float32))

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, count: int, width: int) -> Iterator[tuple[int, int, float]]:
        """Query, vector and cosine of each query's ``count`` nearest, all but itself."""
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        found = self.graph.search((vectors / norms[:, None]).astype(np.float32), width)
        for query, vector, norm, nodes in zip(ids, vectors, norms, found):
            nodes = nodes[nodes >= 0]
            cosines = (self.vectors[nodes] * vector).sum(axis=1) / (self.norms[nodes] * norm)
            own = [self.ids[self.begins[n] : self.begins[n + 1]][: count + 1] for n in nodes]
            scores = np.repeat(cosines, [len(o) for o in own])
            others = np.concatenate(own) if own else np.zeros(0, int)
            scores, others = scores[others != query], others[others != query]
            for i in np.lexsort((others, -scores))[:count]:
                yield int(query), int(others[i]), float(scores[i])


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(embeddings: DataFrame, is_query: Column, count: int = 5, shard_rows: int = 10_000, width: int = 128) -> DataFrame:
    """The ``count`` nearest other vectors of each query, by cosine in double precision.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows.
    Vectors are dealt by a hash of their id into shards of about ``shard_rows``, each with a
    graph of its own; every query searches all shards with ``width`` candidates, and the
    shards' nearest are merged.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    equal scores are in order of ``vec_id``.

    Rows take no part whose id is null, or whose vector is null, zero or has a component
    that is null or not finite.  Vectors of different lengths are never compared.  Of
    rows that repeat an id, the one with the least vector counts.
    """
    vectors = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("query"))
    vectors = vectors.filter(F.col("vec_id").isNotNull() & _usable(F.col("vector"))).withColumn("length", F.size("vector"))
    vectors = cut(vectors)
    shards = max(-(-vectors.count() // shard_rows), 1)
    queries = vectors.filter("query").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    rows = vectors.select("length", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = queries.select("length", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(1).alias("asks"), "vec_id", "vector")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, shard = None, [], None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("length", "shard", "asks")], axis=1)
            bounds = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
            for start, stop in zip(bounds[:-1], bounds[1:]):
                if start == stop:
                    continue
                length, number, asks = keys[start]
                if at != (length, number):
                    at, held, shard = (length, number), [], None
                part = batch.slice(start, stop - start)
                ids = part["vec_id"].to_numpy()
                values = part["vector"].flatten().to_numpy().reshape(-1, length)
                values = values / np.abs(values).max(axis=1, keepdims=True) if np.abs(values).max() > 1e100 else values
                if not asks:
                    held.append((ids, values))
                    continue
                if held:
                    shard, held = Shard(*(np.concatenate(x) for x in zip(*held))), []
                found = list(zip(*shard.nearest(ids, values, count, width))) if shard else []
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    found = (
        rows.unionByName(asked)
        .repartition(shards, "length", "shard")
        .sortWithinPartitions("length", "shard", "asks", "vec_id", "vector")
        .mapInArrow(searched, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
