"""Exact top-k inner product search using a pivot table (Micó, Oncina and Vidal's LAESA, 1994).

The table stores the distance from every vector to a few dozen pivots. By the triangle inequality, the distance
between a query and a vector is at least the difference of their distances to any pivot, which gives an upper bound
on their inner product. Vectors are scored in descending order of that bound, until it falls below the k-th best score.

The same bound prunes whole cells (groups of vectors with the same nearest pivot). Each query first searches one
block of its own cell, uses the k-th best score there as a threshold, and then probes only the cells that can reach it.
Pruning depends on the data: it skips most of the work for clustered vectors, but little for uniformly
distributed ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from postlake.llm.corpus import Workspace, arrow_schema, map_batches

# Sample size for pivot selection. The choice of pivots affects performance only, never the result.
PIVOT_SAMPLE_ROWS = 2048

# Below this squared norm, neither an inner product nor its partial sums can overflow a long.
_MAX_SQUARED_NORM = 9.2e18
# Distances are float32, so upper bounds are padded by this fraction of the squared norms, well above rounding error.
_TOLERANCE = 1e-5
# float32 represents every integer up to this value exactly.
_MAX_EXACT_FLOAT32_INT = 2**24
_NO_THRESHOLD = -(2**63)
_PIVOT_TABLE_SCHEMA = (
    "vec_id long, vector array<long>, distances array<float>, square double, cell int"
)
_SCORES_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each valid ``embedding`` as ``floor(scale * x)``, returning ``vec_id`` and the integer ``vector``.

    Rows are dropped if the id or vector is null, if a component is null or not finite, or if the squared norm
    would overflow a long. Other columns are ignored.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes this null, and Spark orders NaN above every number, so the filter drops both.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid = embeddings.filter(isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_NORM))
    return valid.select(
        col("vec_id").cast("long"),
        transform(scaled, lambda x: floor(x)).alias("vector"),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    pivots: int = 32,
    block_rows: int = 4096,
) -> DataFrame:
    """Return the ``k`` ``vectors`` with the highest inner product for each query, or all if there are fewer.

    Both inputs come from :func:`quantize`. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. Each task
    searches one block of vectors for one block of queries, so neither input has to fit in memory.

    Ties are broken by ascending id, and vectors with the query's own id are excluded. Shorter vectors are
    zero-padded. Duplicate vectors are ranked separately; queries are deduplicated by id, keeping the
    lexicographically smallest vector. If either input is empty, so is the result.
    """
    return PivotIndex.build(vectors, pivots, block_rows).search(queries, k)


@dataclass(frozen=True)
class PivotIndex:
    """Pivot table over all vectors, persisted once to the shared directory and reused across searches."""

    table: DataFrame
    pivots: np.ndarray
    cells: CellStats
    block_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, pivots: int = 32, block_rows: int = 4096
    ) -> PivotIndex:
        """Index every vector. Only the pivot sample and per-cell statistics are collected to the driver."""
        if min(pivots, block_rows) < 1:
            raise ValueError("pivots and block_rows must be positive")
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(PIVOT_SAMPLE_ROWS)
            .select("vector")
            .toArrow()
        )
        pivot_vectors = choose_pivots(
            _to_matrix(sample["vector"].combine_chunks()), pivots
        )
        rows = _with_distances(vectors, pivot_vectors).withColumn(
            "row", monotonically_increasing_id()
        )
        table = Workspace(vectors.sparkSession, "pivot-table").save(rows)
        return cls(
            table, pivot_vectors, CellStats.of(table, len(pivot_vectors)), block_rows
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """See :func:`top_k`."""
        home_scores, probes = self.plan_visits(queries, k)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        ranked = home_scores.union(self._visit(probes, k)).select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        )
        return ranked.filter(col("rank") <= k)

    def plan_visits(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return each query's top scores in its home block, and one probe row per query and other unpruned block."""
        if k < 1:
            raise ValueError("k must be positive")
        workspace = Workspace(queries.sparkSession, "queries")
        cells = self.cells

        def add_candidate_cells(batch: pa.RecordBatch) -> list:
            candidates = [
                cells.reaching(*query)
                for query in zip(
                    *_distances_and_squared_norms(batch), batch["bar"].to_numpy()
                )
            ]
            return [*batch.columns, candidates]

        deduplicated = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        home_block = pmod(F.hash("vec_id"), greatest(self._parts(), lit(1)))
        home_probes = workspace.save(
            _with_distances(deduplicated, self.pivots).withColumn("part", home_block)
        )
        home_scores = workspace.save(
            self._visit(home_probes.withColumn("bar", lit(_NO_THRESHOLD)), k)
        )

        threshold = when(count("*") >= k, F.min("score")).alias("bar")
        thresholds = home_scores.groupBy(col("query_id").alias("vec_id")).agg(threshold)
        with_thresholds = home_probes.join(thresholds, "vec_id", "left").withColumn(
            "bar", coalesce("bar", lit(_NO_THRESHOLD))
        )
        routed = workspace.save(
            map_batches(
                with_thresholds,
                add_candidate_cells,
                f"{_PIVOT_TABLE_SCHEMA}, part int, bar long, open array<int>",
            )
        )
        probes = (
            routed.withColumn("home", array("cell", "part"))
            .withColumn("cell", explode("open"))
            .withColumn("part", explode(sequence(lit(0), self._parts() - 1)))
        )
        return home_scores, probes.filter(array("cell", "part") != col("home")).drop(
            "home", "open"
        )

    def _parts(self) -> Column:
        """Return the number of blocks in a row's ``cell``."""
        return _lookup_by_cell(
            [math.ceil(size / self.block_rows) for size in self.cells.sizes]
        )

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        """Return each query's top scores in every block it probes. Hot blocks are replicated across tasks."""
        schema = arrow_schema(_SCORES_SCHEMA)
        block_keys = ["cell", "part"]

        def search_block(queries: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(queries) or not len(rows):
                return schema.empty_table()
            matrix = _to_matrix(
                pa.concat_arrays(queries["vector"].chunks + rows["vector"].chunks)
            )
            table = PivotTable(
                rows["vec_id"].to_numpy(),
                matrix[len(queries) :],
                _distances_and_squared_norms(rows)[0],
            )
            query_ids = queries["vec_id"].to_numpy()
            query_args = zip(
                matrix,
                _distances_and_squared_norms(queries)[0],
                query_ids,
                queries["bar"].to_numpy(),
            )
            ids, scores = zip(
                *(
                    table.search(vector, distances, k, query_id, threshold)
                    for vector, distances, query_id, threshold in query_args
                )
            )
            columns = [
                np.repeat(query_ids, list(map(len, ids))),
                np.concatenate(ids),
                np.concatenate(scores),
            ]
            return pa.table(columns, schema=schema)

        # Home blocks are assigned uniformly, so all blocks of a cell receive about the same number of probes.
        salts_needed = ceil(
            count("*") / greatest(self._parts(), lit(1)) / self.block_rows
        )
        salts_by_cell = dict(probes.groupBy("cell").agg(salts_needed).collect())
        num_salts = _lookup_by_cell(
            [salts_by_cell.get(cell, 0) for cell in range(len(self.pivots))]
        )
        salted_probes = probes.withColumn(
            "lane", pmod(xxhash64("vec_id"), num_salts).cast("int")
        )
        replicated = self.table.filter(num_salts > 0).withColumns(
            {
                "part": pmod(F.hash("row"), self._parts()),
                "lane": explode(sequence(lit(0), num_salts - 1)),
            }
        )
        return (
            salted_probes.groupBy(*block_keys, "lane")
            .cogroup(replicated.groupBy(*block_keys, "lane"))
            .applyInArrow(search_block, _SCORES_SCHEMA)
        )


@dataclass(frozen=True)
class CellStats:
    """Per-cell statistics: row count, minimum and maximum distance to each pivot, and maximum squared norm."""

    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    squares: np.ndarray

    @classmethod
    def of(cls, table: DataFrame, pivots: int) -> CellStats:
        """Compute the statistics of a pivot table, collecting one row per (cell, pivot) pair."""
        stats = cls(
            np.zeros(pivots, np.int64), *np.zeros((2, pivots, pivots)), np.zeros(pivots)
        )
        pairs = table.select(
            "cell", "square", posexplode("distances").alias("pivot", "distance")
        )
        ranges = pairs.groupBy("cell", "pivot").agg(
            count("*"), F.max("square"), F.min("distance"), F.max("distance")
        )
        for (
            cell,
            pivot,
            size,
            max_squared_norm,
            min_distance,
            max_distance,
        ) in ranges.collect():
            stats.sizes[cell], stats.squares[cell] = size, max_squared_norm
            stats.nearest[cell, pivot], stats.farthest[cell, pivot] = (
                min_distance,
                max_distance,
            )
        return stats

    def reaching(
        self, distances: np.ndarray, squared_norm: float, threshold: int
    ) -> list[int]:
        """Return the cells that may contain a vector scoring at least ``threshold`` against the query."""
        min_distances = np.maximum(
            self.nearest - distances, distances - self.farthest
        ).max(axis=1, initial=0)
        return np.flatnonzero(
            (self.sizes > 0)
            & (
                _score_upper_bounds(
                    squared_norm, distances, self.squares, min_distances
                )
                >= threshold
            )
        ).tolist()


class PivotTable:
    """One in-memory block of the pivot table: integer vectors with their ids and pivot distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._floats = vectors.astype(np.float32)
        self._distances = np.ascontiguousarray(distances.T)
        self._squares = _squares(vectors)
        self._longest = self._squares.max()
        # Number of inner products computed across all searches so far.
        self.evaluated = 0

    def search(
        self,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        query_id: int,
        threshold: int = _NO_THRESHOLD,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores at or above ``threshold``, best first, excluding ``query_id``."""
        squared_norm = _squares(query)
        min_distances = (
            np.abs(self._distances - distances[:, None]).max(axis=0).astype(np.float64)
        )
        upper_bounds = _score_upper_bounds(
            squared_norm, distances, self._squares, min_distances
        )
        candidates = np.flatnonzero(
            (upper_bounds >= threshold) & (self._ids != query_id)
        )
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        # Use float32 when it is exact: no partial sum exceeds the product of the two norms.
        vectors = (
            self._floats
            if squared_norm * self._longest < _MAX_EXACT_FLOAT32_INT**2
            else self._vectors
        )
        query = query.astype(vectors.dtype)
        ids = self._ids[:0]
        scores = np.empty(0, np.int64)
        batch_size = 4 * k
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            self.evaluated += len(batch)
            ids = np.concatenate([ids, self._ids[batch]])
            scores = np.concatenate([scores, (vectors[batch] @ query).astype(np.int64)])
            if len(scores) >= k:
                threshold = max(threshold, np.partition(scores, -k)[-k])
            ids = ids[scores >= threshold]
            scores = scores[scores >= threshold]
            candidates = candidates[upper_bounds[candidates] >= threshold]
        top_indices = np.lexsort((ids, -scores))[:k]
        return ids[top_indices], scores[top_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector to each pivot, zero-padding to a common dimension."""
    dim = max(vectors.shape[1], pivots.shape[1])
    points, pivots = (
        np.pad(rows.astype(float), [(0, 0), (0, dim - rows.shape[1])])
        for rows in (vectors, pivots)
    )
    return np.sqrt(
        np.stack([_squares(points - pivot) for pivot in pivots], axis=1)
    ).astype(np.float32)


def choose_pivots(vectors: np.ndarray, max_pivots: int) -> np.ndarray:
    """Select up to ``max_pivots`` distinct vectors by farthest-first traversal, or the origin for empty input."""
    selected = []
    min_squared_distances = np.full(len(vectors), np.inf)
    while len(selected) < max_pivots and min_squared_distances.any():
        selected.append(min_squared_distances.argmax())
        min_squared_distances = np.minimum(
            min_squared_distances, _squares(vectors - vectors[selected[-1]])
        )
    return vectors[selected] if selected else np.zeros((1, 0), np.int64)


def _lookup_by_cell(values: list[int]) -> Column:
    return lit(values).cast("array<int>")[col("cell")]


def _with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batch: pa.RecordBatch) -> tuple:
        matrix = _to_matrix(batch["vector"])
        distances = pivot_distances(matrix, pivots)
        distance_lists = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * len(pivots), distances.ravel()
        )
        return (
            *batch.columns,
            distance_lists,
            _squares(matrix),
            distances.argmin(axis=1).astype(np.int32),
        )

    return map_batches(
        vectors.select("vec_id", "vector"), compute_distances, _PIVOT_TABLE_SCHEMA
    )


def _score_upper_bounds(
    query_squared_norm: float,
    distances: np.ndarray,
    squared_norms: np.ndarray,
    min_distances: np.ndarray,
) -> np.ndarray:
    """Compute score upper bounds by evaluating ``q·x = (|q|² + |x|² - |q - x|²) / 2`` at ``min_distances``."""
    return (query_squared_norm + squared_norms - min_distances**2) / 2 + _TOLERANCE * (
        query_squared_norm + squared_norms + float(distances.max()) ** 2
    )


def _distances_and_squared_norms(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pivot distances and squared norm of each row."""
    return (
        pc.list_flatten(rows["distances"]).to_numpy().reshape(len(rows), -1),
        rows["square"].to_numpy(),
    )


def _squares(vectors: np.ndarray) -> np.ndarray:
    points = vectors.astype(np.float64, copy=False)
    return np.einsum("...i,...i", points, points)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
