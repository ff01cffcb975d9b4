"""The exact best matches of query vectors among all vectors, by inner product.

Components are rounded down to whole steps, so scores are whole numbers and equal ones
tie.  Instead of sorting all scores, the search narrows down where each query's k-th best
score lies: a pass scores all vectors, counts the scores in bins, and the bin that holds
the k-th one is split by the next pass.  At the end the vectors from that bin on are kept
and ranked.

Scores are never stored.  Queries and candidates are dealt to the cells of a grid, each
with a bounded number of both, and a cell compares its vectors as two matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellhour.llm.staging import read_table, staged

# Whole steps in a component of 1.0.
STEPS = 64
# Bins that a range of scores is split into.
BINS = 1024
# Queries and candidates in a cell of the grid, on average at most.
QUERIES_PER_CELL = 8_192
CANDIDATES_PER_CELL = 65_536
# Cells are not made smaller than this only to occupy more tasks: each reports up to k bins a query.
LEAST_CANDIDATES = 2_048
# A query needs no further pass once at most so many times k vectors reach its bin.
ENOUGH = 2
# Scores held in memory at a time.
_SCORES = 2_000_000
# Number types, each with the whole number up to which it is exact.
_EXACT = [(np.float32, 2**24), (np.float64, 2**53)]
_LONG = np.iinfo(np.int64)


def _stepped(vector: str) -> F.Column:
    """Components in steps, rounded down, as whole doubles; null if any is null or not finite."""
    steps = F.transform(vector, lambda x: x.cast("double") * STEPS)
    finite = F.forall(steps, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.col(vector).cast("array<double>"))


def _extent(vectors: DataFrame) -> tuple[int, float, float]:
    """Number of vectors, and the greatest length (as a sum of steps) and component among them."""
    steps = F.transform("vector", lambda x: F.abs(x * STEPS) + 1)
    length = F.aggregate(steps, F.lit(0.0), lambda total, x: total + x)
    n, longest, largest = vectors.agg(F.count("*"), F.max(length), F.max(F.array_max(steps))).first()
    return n, longest or 0.0, largest or 0.0


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors in whole steps, one per row; shorter ones are filled up with zeros."""
    column = vectors.combine_chunks()
    out = np.zeros((len(column), width))
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    out[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy() * STEPS)
    return out


def _scores(queries: pa.Table, candidates: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Exact scores of a cell, some queries at a time, and which of them count.

    The number type follows from the largest possible score.  Where doubles are not exact,
    Python's whole numbers are used and scores are held at the ends of a 64-bit number.
    """
    longest = [t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (queries, candidates)]
    left, right = (_matrix(t["vector"], max(longest)) for t in (queries, candidates))
    most = np.abs(left).sum(axis=1).max() * np.abs(right).max(initial=0)
    kind = next((kind for kind, exact in _EXACT if most < exact), object)
    if kind is object:
        left, right = (np.vectorize(int, otypes=[object])(m) for m in (left, right))
    left, right = left.astype(kind), right.astype(kind).T
    query_ids, vec_ids = queries["query_id"].to_numpy(), candidates["vec_id"].to_numpy()
    rows = max(1, _SCORES // len(vec_ids))
    for i in range(0, len(query_ids), rows):
        some = slice(i, i + rows)
        scores = left[some] @ right
        if kind is object:
            scores = np.clip(scores, _LONG.min, _LONG.max)
        yield some, scores.astype(np.int64), query_ids[some, None] != vec_ids


class _Grid:
    """All pairs of queries and candidates, dealt to cells of bounded size."""

    def __init__(self, candidates: DataFrame, query_count: int, candidate_count: int):
        self._candidates = candidates
        tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._blocks = max(1, -(-query_count // QUERIES_PER_CELL))
        worthwhile = min(-(-2 * tasks // self._blocks), candidate_count // LEAST_CANDIDATES)
        self._parts = max(1, -(-candidate_count // CANDIDATES_PER_CELL), worthwhile)

    def _dealt(self, rows: DataFrame, block: F.Column, part: F.Column) -> DataFrame:
        cells = rows.select("*", block.alias("block")).select("*", part.alias("part"))
        # A number of partitions that is set here is kept, however few bytes the rows have.
        return cells.repartition(self._blocks * self._parts, "block", "part")

    def compare(self, queries: DataFrame, compare, schema: str) -> DataFrame:
        """``compare(queries, candidates)`` of every cell; both are Arrow tables with rows."""

        def cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if queries.num_rows and candidates.num_rows:
                return compare(queries, candidates)
            return empty

        empty = pa.table({name: pa.array([], pa.int64()) for name in (c.split()[0] for c in schema.split(", "))})

        def number(count: int, key: str) -> F.Column:
            return F.pmod(F.xxhash64(key), F.lit(count)).cast("int")

        def every(count: int) -> F.Column:
            return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

        left = self._dealt(queries, number(self._blocks, "query_id"), every(self._parts))
        right = self._dealt(self._candidates, every(self._blocks), number(self._parts, "vec_id"))
        grouped = [side.groupBy("block", "part") for side in (left, right)]
        return grouped[0].cogroup(grouped[1]).applyInArrow(cell, schema)


def _bins(k: int, range_width: int, width: int):
    """Counts the scores of a cell in bins of ``width`` from each query's ``low`` on.

    ``range_width`` is the width of the range that is split.  Bins below a cell's own k-th
    score cannot hold the k-th of all, and are left out.
    """

    def count(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, low, above = (queries[c].to_numpy() for c in ("query_id", "low", "above"))
        found = []
        for some, scores, counts in _scores(queries, candidates):
            # Differences of 64-bit numbers may need all 64 bits.
            place = scores.astype(np.uint64) - low[some, None].astype(np.uint64)
            inside = counts & (scores >= low[some, None]) & (place <= np.uint64(range_width - 1))
            row, column = np.nonzero(inside)
            bins = (place[row, column] // np.uint64(width)).astype(np.int64)
            table = np.bincount(row * BINS + bins, minlength=len(scores) * BINS).reshape(-1, BINS)
            higher = table[:, ::-1].cumsum(axis=1)[:, ::-1] - table
            row, bins = np.nonzero((table > 0) & (higher + above[some, None] < k))
            found.append((ids[some][row], bins, table[row, bins]))
        return pa.table(dict(zip(("query_id", "bin", "n"), (np.concatenate(c).astype(np.int64) for c in zip(*found)))))

    return count


def _best(k: int):
    """Of each query's candidates in a cell that reach ``low``, the ``k`` best."""

    def select(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, low, vec_ids = queries["query_id"].to_numpy(), queries["low"].to_numpy(), candidates["vec_id"].to_numpy()
        found = []
        for some, scores, counts in _scores(queries, candidates):
            row, column = np.nonzero(counts & (scores >= low[some, None]))
            score, vec_id = scores[row, column], vec_ids[column]
            # Inverting a score's bits turns its order round, and cannot overflow.
            order = np.lexsort((vec_id, ~score, row))
            row, score, vec_id = row[order], score[order], vec_id[order]
            first = np.searchsorted(row, row)
            kept = np.arange(len(row)) - first < k
            found.append((ids[some][row[kept]], vec_id[kept], score[kept]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (np.concatenate(c).astype(np.int64) for c in zip(*found)))))

    return select


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query, all if there are fewer.

    ``queries`` has ``query_id`` and ``vector``, ``candidates`` has ``vec_id`` and
    ``vector``; other columns are not read.  A score is the inner product of two vectors
    whose components are floor(64 x).  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``; of equal scores the smaller ``vec_id`` comes first.  A candidate with
    the query's own id does not count for it.

    Rows with a null id or vector, or with a component that is null or not finite, take no
    part.  Vectors of different lengths are compared as if the shorter one went on with
    zeros.  Scores that do not fit 64 bits are held at the ends of that range.  Of several
    queries with one id the smallest vector counts; candidates with one id all count.
    """
    queries = (
        queries.select(F.col("query_id").cast("bigint"), _stepped("vector").alias("vector"))
        .where("query_id IS NOT NULL AND vector IS NOT NULL")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    candidates = candidates.select(F.col("vec_id").cast("bigint"), _stepped("vector").alias("vector")).where(
        "vec_id IS NOT NULL AND vector IS NOT NULL"
    )
    (query_count, longest, _), (candidate_count, _, largest) = _extent(queries), _extent(candidates)
    grid = _Grid(candidates, query_count, candidate_count)
    # No score lies further from 0 than that of the longest query with the largest component.
    low = max(_LONG.min, -int(min(longest * largest, 2.0**64)) - 1)
    width = min(-2 * low + 1, 2**64)
    pending = queries.select("*", F.lit(low).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("above"))
    finished = []
    while width > 1:
        range_width, width = width, -(-width // BINS)
        pending = staged(pending, "queries")
        counts = grid.compare(pending, _bins(k, range_width, width), "query_id bigint, bin bigint, n bigint")
        from_top = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        located = (
            counts.groupBy("query_id", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("reached", F.sum("n").over(from_top))
            .join(pending.select("query_id", F.col("above").alias("before")), "query_id")
            .where((F.col("before") + F.col("reached") >= k) & (F.col("before") + F.col("reached") - F.col("n") < k))
            .select("query_id", "bin", (F.col("reached") - F.col("n")).alias("higher"), "reached")
        )
        # A query without such a bin has fewer than k candidates, and all count.
        next_low = F.col("low") + F.coalesce(F.col("bin") * F.lit(width).cast("decimal(20,0)"), F.lit(0)).cast("decimal(20,0)")
        refined = staged(
            pending.join(located, "query_id", "left").select(
                "query_id",
                "vector",
                next_low.cast("bigint").alias("low"),
                (F.col("above") + F.coalesce("higher", F.lit(0))).alias("above"),
                F.coalesce(F.col("above") + F.col("reached") <= ENOUGH * k, F.lit(True)).alias("enough"),
            ),
            "refined",
        )
        finished.append(refined.where("enough").drop("enough"))
        pending = refined.where("NOT enough").drop("enough")
        if pending.isEmpty():
            break
    for part in finished:
        pending = pending.unionAll(part)
    best = grid.compare(pending, _best(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_matches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` best matches of every twentieth embedding among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    queries = vectors.where(F.col("vec_id") % 20 == 0).withColumnRenamed("vec_id", "query_id")
    return top_k(queries, vectors, k)
