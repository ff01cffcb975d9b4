"""Near copies among embeddings, by range search in a robust-pruned flat graph.

Vectors are dealt into cells around centroids, each into its nearest few, so cells
overlap; a vector is searched for in its nearest cell.  How many cells a vector needs
so that others meet it there is measured on some vectors.  Every cell (or tile of a crowded one) links its vectors into a graph whose
neighbour lists are pruned to point in different directions.  A vector's lists from
all its cells are united.  A search starts at the graph's medoids, walks greedily
towards the query, and once inside the wanted range expands every vector it
meets there.  Links are checked in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellhour.llm.components import connected_components
from cellhour.llm.staging import hash_share, read_table, staged

MIN_COSINE = 0.9
# Vectors of one graph; cells with more are split into tiles.
TILE_ROWS = 4096
# Cells a vector is stored in at least.
CELLS_PER_VECTOR = 2
# Vectors the centroids are fitted on, on average, and most centroids.
TRAINING_VECTORS = 20_000
MOST_CENTROIDS = 1024
# Nearest and random candidates of a neighbour list, and its length after pruning.
NEAR_CANDIDATES, RANDOM_CANDIDATES, DEGREE = 40, 16, 24
# A neighbour is dropped if a nearer one is closer to it by this factor.
PRUNE_FACTOR = 1.2
MEDOIDS = 64
BEAM = 32
# Queries walked at once, and vectors each of them expands in a step.
QUERY_BLOCK, STEP = 512, 4
# Average share of a vector's links to find, and to have within reach of its search.
LEAST_RECALL, LEAST_REACH = 0.9, 0.98
AUDIT_QUERIES = 500


def clean_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``unit``, the vector scaled to length 1, null if it has no direction.

    Null, empty and zero vectors and those with null or non-finite components
    have none.
    """
    values = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("norm").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    return (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), values.alias("v"))
        .withColumn("norm", norm)
        .select("vec_id", F.when(usable, F.transform("v", lambda x: x / F.col("norm"))).alias("unit"))
    )


def fit_centroids(points: DataFrame, rows: int, tile_rows: int = TILE_ROWS, rounds: int = 8) -> np.ndarray:
    """Centres of the cells by k-means on a bounded sample of distinct vectors."""
    share = min(1.0, TRAINING_VECTORS / max(1, rows))
    sample = [r["unit"] for r in points.where(hash_share(F.col("node"), share)).orderBy("node").select("unit").collect()]
    x = np.array(sample, dtype=np.float32)
    k = max(1, min(MOST_CENTROIDS, len(x), math.ceil(CELLS_PER_VECTOR * rows / tile_rows)))
    centres = x[np.random.default_rng(0).choice(len(x), k, replace=False)] if len(x) else np.zeros((1, 1), np.float32)
    for _ in range(rounds if k > 1 else 0):
        nearest = np.argmax(x @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, x)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def cells_needed(distinct: DataFrame, audit: DataFrame, centres: np.ndarray, min_cosine: float) -> int:
    """Cells each vector must be stored in so that searches of one cell can meet their links.

    The audited vectors are compared with all others.  On average over those with
    links, ``LEAST_REACH`` of a vector's links must be stored in its nearest cell.
    """
    queries = audit.select("node", "unit").collect()
    if len(centres) <= CELLS_PER_VECTOR or not queries:
        return CELLS_PER_VECTOR
    ids, q = np.array([r["node"] for r in queries]), np.array([r["unit"] for r in queries])
    home = np.argsort(-(q.astype(np.float32) @ centres.T), axis=1, kind="stable")[:, 0]

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["unit"])
                a, b = np.nonzero((x @ q.T >= min_cosine) & (batch["node"].to_numpy()[:, None] != ids))
                # Which of the vector's nearest cells the query's cell is.
                place = np.argsort(np.argsort(-(x.astype(np.float32) @ centres.T), axis=1, kind="stable"), axis=1)[a, home[b]]
                yield pd.DataFrame({"node": ids[b], "place": place, "links": batch["copies"].to_numpy()[a]}).groupby(["node", "place"], as_index=False).sum()

    met = distinct.mapInPandas(places, "node bigint, place bigint, links bigint").groupBy("node", "place").agg(F.sum("links").alias("links")).collect()
    totals: dict[int, int] = {}
    for r in met:
        totals[r["node"]] = totals.get(r["node"], 0) + r["links"]
    reach = np.zeros(len(centres))
    for r in met:
        reach[r["place"]] += r["links"] / totals[r["node"]] / len(totals)
    return max(CELLS_PER_VECTOR, int(np.argmax(np.cumsum(reach) >= LEAST_REACH)) + 1)


def in_cells(points: DataFrame, centres: np.ndarray, cells: int = CELLS_PER_VECTOR) -> DataFrame:
    """Each point in its nearest cells; ``home`` marks the nearest of all."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(np.stack(batch["unit"]).astype(np.float32) @ centres.T), axis=1, kind="stable")
                for i in range(min(cells, len(centres))):
                    yield batch.assign(cell=near[:, i].astype(np.int32), home=i == 0)

    return points.mapInPandas(place, "node bigint, copies bigint, unit array<double>, cell int, home boolean")


def pruned_neighbours(x: np.ndarray) -> np.ndarray:
    """Neighbour lists of one graph as positions, ``-1`` where a list is shorter.

    Candidates are the nearest vectors, some random ones, which keep distant groups
    connected.  From near to far a candidate stays unless one that stayed before
    is closer to it than the vector itself by the prune factor.
    """
    n = len(x)
    near = min(NEAR_CANDIDATES, n - 1)
    lists = np.full((n, DEGREE), -1, dtype=np.int32)
    if n < 2:
        return lists
    random = np.random.default_rng(n)
    for start in range(0, n, 256):
        own = np.arange(start, min(start + 256, n))
        close = x[own] @ x.T
        close[np.arange(len(own)), own] = -2
        nearest = np.argpartition(-close, near - 1, axis=1)[:, :near]
        candidates = np.concatenate([nearest, random.integers(0, n, (len(own), RANDOM_CANDIDATES))], axis=1)
        gap = 1 - np.take_along_axis(close, candidates, axis=1)
        order = np.argsort(gap, axis=1, kind="stable")
        candidates, gap = np.take_along_axis(candidates, order, axis=1), np.take_along_axis(gap, order, axis=1)
        between = 1 - np.einsum("qad,qbd->qab", x[candidates], x[candidates], optimize=True)
        open_ = candidates != own[:, None]
        for place in range(DEGREE):
            has = open_.any(axis=1)
            if not has.any():
                break
            rows = np.flatnonzero(has)
            best = open_[rows].argmax(axis=1)
            lists[own[rows], place] = candidates[rows, best]
            # Squared distances of unit vectors are twice their gaps.
            open_[rows] &= PRUNE_FACTOR**2 * between[rows, best] > gap[rows]
            open_[rows] &= candidates[rows] != candidates[rows, best][:, None]
    return lists


def range_search(x: np.ndarray, lists: np.ndarray, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) of at least the given cosine, block by block.

    Every query keeps the vectors it has met.  It expands the best unexpanded ones
    among its ``beam`` best and all that lie in range, until none is left.  A beam as
    wide as the graph compares all vectors.
    """
    spread = np.random.default_rng(1).permutation(len(x))[: 4 * MEDOIDS]
    # Of each part of the sample the vector closest to the part's mean.
    medoids = np.unique([part[np.argmax(x[part] @ x[part].mean(axis=0))] for part in np.array_split(spread, MEDOIDS) if len(part)])
    if beam >= len(x):
        medoids = np.arange(len(x))
    for start in range(0, len(queries), QUERY_BLOCK):
        q = queries[start : start + QUERY_BLOCK]
        met = np.full((len(q), len(x)), -2, dtype=np.float32)
        waiting = np.zeros((len(q), len(x)), dtype=bool)
        met[:, medoids] = q @ x[medoids].T
        waiting[:, medoids] = beam < len(x)
        live = np.arange(len(q))
        while live.size:
            known = met[live]
            bar = -np.partition(-known, beam, axis=1)[:, beam] if len(x) > beam else np.full(len(live), -2, np.float32)
            wanted = np.where(waiting[live] & (known >= np.minimum(bar, least)[:, None]), known, -3)
            picks = np.argpartition(-wanted, STEP - 1, axis=1)[:, :STEP] if len(x) > STEP else np.tile(np.arange(len(x)), (len(live), 1))
            real = np.take_along_axis(wanted, picks, axis=1) > -3
            row, col = np.nonzero(real)
            who, node = live[row], picks[row, col]
            waiting[who, node] = False
            to = lists[node]
            who = np.repeat(who, to.shape[1])
            to = to.ravel()
            new = to >= 0
            who, to = who[new], to[new]
            new = met[who, to] == -2
            key = np.unique(who[new].astype(np.int64) * len(x) + to[new])
            who, to = key // len(x), key % len(x)
            met[who, to] = np.einsum("nd,nd->n", q[who], x[to])
            waiting[who, to] = True
            live = live[real.any(axis=1)]
        a, b = np.nonzero(met >= least)
        yield a + start, b


def _linked(radius: float, beam: int):
    """Searches one tile's graph for the queries of another and reports counts and links."""

    def search(group: pd.DataFrame) -> pd.DataFrame:
        stored, asked = group[~group["query"]], group[group["query"]]
        exact = np.stack(stored["unit"]) if len(stored) else np.zeros((0, 1))
        if not len(stored) or not len(asked):
            return pd.DataFrame({"node": [], "found": [], "other": []}).astype("int64")
        nodes, copies = stored["node"].to_numpy(), stored["copies"].to_numpy()
        order = np.argsort(nodes)
        lists = np.full((len(stored), max(1, max(map(len, stored["near"])))), -1, dtype=np.int64)
        for i, near in enumerate(stored["near"]):
            at = order[np.minimum(np.searchsorted(nodes, near, sorter=order), len(nodes) - 1)]
            # Neighbours stored in other tiles only are left out.
            lists[i, : len(near)] = np.where(nodes[at] == near, at, -1)
        ids, q = asked["node"].to_numpy(), np.stack(asked["unit"])
        found = np.zeros(len(asked), dtype=np.int64)
        label = np.concatenate([nodes, ids])
        # Everything a query reaches gets the smallest id seen there, so links stay as few as rows.
        best_stored, best_asked = nodes.copy(), ids.copy()
        links = []
        for a, b in range_search(exact.astype(np.float32), lists, q.astype(np.float32), radius - 1e-4, beam):
            sure = np.concatenate([np.einsum("nd,nd->n", q[a[i : i + 65536]], exact[b[i : i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)]) >= radius
            a, b = a[sure], b[sure]
            other = ids[a] != nodes[b]
            a, b = a[other], b[other]
            np.add.at(found, a, copies[b])
            links.append(_spanning(ids[a], nodes[b]))
        pairs = _spanning(*np.concatenate(links, axis=1)) if links else np.zeros((2, 0), np.int64)
        counts = pd.DataFrame({"node": ids, "found": found, "other": ids})
        return pd.concat([counts, pd.DataFrame({"node": pairs[0], "found": 0, "other": pairs[1]})]).astype("int64")

    return search


def _spanning(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """As few links as join what the given links join: each node with the smallest it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while (apart := root[left] != root[right]).any():
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        np.minimum.at(root, high[apart], low[apart])
        while not np.array_equal(root, following := root[root]):
            root = following
    moved = root != np.arange(len(nodes))
    return np.stack([nodes[moved], nodes[root[moved]]])


def near_copies(vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS, beam: int = BEAM) -> DataFrame:
    """Groups of vectors joined by cosines of at least ``min_cosine``.

    ``vectors`` has ``vec_id`` and ``embedding`` (all of one length).  Returns one row
    per input row: ``vec_id``, ``n_links`` (other rows linked directly) and
    ``component_id`` (the smallest ``vec_id`` that links reach, itself included).
    Vectors without a direction link with nothing.  Equal vectors are searched once
    and counted as often as they come.  No pair below the threshold is ever linked; the search is
    audited against a full comparison of some queries and repeated with a wider beam
    while it finds too few.  If even a full comparison within cells does, an error is raised.
    """
    points = staged(clean_vectors(vectors), "unit-vectors")
    distinct = staged(
        points.where("unit IS NOT NULL AND vec_id IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    ).select("node", "copies", "unit")
    rows = distinct.count()
    audit = distinct.where(hash_share(F.col("node"), AUDIT_QUERIES / max(1, rows)))
    centres = fit_centroids(distinct, rows, tile_rows)
    stored = staged(in_cells(distinct, centres, cells_needed(distinct, audit, centres, min_cosine)), "cells")
    # One row per cell, of which there are at most as many as centroids.
    tiles = F.broadcast(stored.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")))
    tiled = stored.join(tiles, "cell").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        nodes = group["node"].to_numpy()
        lists = pruned_neighbours(np.stack(group["unit"]).astype(np.float32))
        return pd.DataFrame({"node": nodes, "near": [nodes[row[row >= 0]] for row in lists]})

    graph = tiled.groupBy("cell", "tile").applyInPandas(build, "node bigint, near array<bigint>")
    united = staged(graph.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")

    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    shelves = tiled.join(united, "node").select("cell", "tile", every.alias("from_tile"), "node", "copies", "unit", "near", F.lit(False).alias("query"))
    asked = tiled.where("home").select(
        "cell", every.alias("tile"), F.col("tile").alias("from_tile"), "node", "copies", "unit", F.array().cast("array<bigint>").alias("near"), F.lit(True).alias("query")
    )
    searches = shelves.unionByName(asked).groupBy("cell", "tile", "from_tile")
    while True:
        met = staged(searches.applyInPandas(_linked(min_cosine, beam), "node bigint, found bigint, other bigint"), "range-search")
        found = recall(distinct, audit, met, min_cosine)
        if found >= LEAST_RECALL:
            break
        # Tiles are dealt by hash, so some hold more than the wanted rows.
        if beam >= 4 * tile_rows:
            raise RuntimeError(f"the search finds {found:.3f} of the links, less than {LEAST_RECALL}")
        beam *= 4

    counts = met.groupBy("node").agg(F.sum("found").alias("found"))
    joined = connected_components(met.where("node <> other"), "node", "other").withColumnRenamed("component", "joined")
    classes = distinct.join(counts, "node", "left").join(joined, "node", "left").select(
        "unit", (F.col("found") + F.col("copies") - 1).alias("n_links"), F.coalesce("joined", "node").alias("component_id")
    )
    # Equal vectors meet again by value; rows without a vector or an id stand alone.
    return points.join(classes, "unit", "left").select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    )


def recall(distinct: DataFrame, audit: DataFrame, met: DataFrame, min_cosine: float) -> float:
    """Share of its links that the search has found for an audited vector, on average over those with links.

    The audited vectors, a few hundred at any size, are compared with all others.
    """
    queries = audit.select("node", "unit").collect()
    if not queries:
        return 1.0
    ids, q = np.array([r["node"] for r in queries]), np.array([r["unit"] for r in queries])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(q), dtype=np.int64)
        for batch in batches:
            if len(batch):
                close = (np.stack(batch["unit"]) @ q.T >= min_cosine) & (batch["node"].to_numpy()[:, None] != ids)
                total += batch["copies"].to_numpy() @ close
        yield pd.DataFrame({"node": ids, "links": total})

    true = distinct.mapInPandas(compare, "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
    got = met.groupBy("node").agg(F.sum("found").alias("found"))
    share = F.least(F.lit(1.0), F.coalesce("found", F.lit(0)) / F.col("links"))
    average = true.where("links > 0").join(got, "node", "left").agg(F.avg(share)).first()[0]
    return 1.0 if average is None else average


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all embeddings; one vector of each group is kept."""
    found = near_copies(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
