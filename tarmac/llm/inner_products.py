"""Exact top-k inner product search with norm and partial-product pruning.

Candidates are scanned in descending norm order, and a query terminates early once no remaining
vector can reach its k-th best score. Both sides are rotated into the candidates' SVD basis, so the
leading coordinates account for most of each inner product. The Cauchy-Schwarz inequality bounds
the contribution of the rest, and only pairs that could still enter the top k are scored (Li et
al., "FEXIPRO", 2017).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil, sumprod

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    row_number,
    size,
    transform,
    when,
)

from tarmac.llm.support.arrays import to_padded_matrix, concat_ranges, run_offsets
from tarmac.llm.support.frames import MAX_LONG, is_finite_vector, stored
from tarmac.operators.keyed import union_all
from tarmac.operators.ordered import with_row_number
from tarmac.runtime.scratch import new_scratch_folder, scope

# Queries are broadcast in blocks of at most this many vector elements (16 MB).
QUERY_BLOCK_NUMBERS = 2**21
NUMBERS_PER_STEP = 2**21
HEAD_ENERGY = 0.8
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Upper bounds are padded by this fraction of the product of the norms, well above rounding error.
PRUNING_TOLERANCE = 1e-9


def quantise(embedding: Column | str, scale: int) -> Column:
    """Quantise each element to ``floor(scale * x)``, returning null unless all are finite."""
    quantised = transform(embedding, lambda x: floor(x.cast("double") * scale))
    return when(is_finite_vector(embedding), quantised)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_numbers: int = QUERY_BLOCK_NUMBERS,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``. Ties go to the smaller
    id, and a query never matches its own id. Rows with a null id, vector or element are ignored.
    Shorter vectors are zero-padded, and scores are clamped to the 64-bit range. Duplicate
    candidates are ranked separately; queries are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    folder = new_scratch_folder(spark, "neighbours")
    with scope(spark):
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        candidates = _filter_valid_vectors(candidates).withColumn(
            "square", squared_norm
        )
        candidates = stored(candidates.sortWithinPartitions(desc("square")), bulky=True)
        queries = stored(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        width = (
            union_all([queries, candidates]).agg(F.max(size("vector"))).first()[0] or 1
        )
        queries_per_block = max(block_numbers // width, 1)
        numbered_queries = stored(with_row_number(queries, [], ["vec_id"], "number"))

        for block in range(ceil(queries.count() / queries_per_block) or 1):
            in_block = col("number").between(
                block * queries_per_block + 1, (block + 1) * queries_per_block
            )
            broadcast_queries = spark.sparkContext.broadcast(
                numbered_queries.filter(in_block).toArrow()
            )
            stored(
                _search_query_block(broadcast_queries, candidates, width, k),
                folder / f"block-{block}",
            )
            broadcast_queries.destroy()
    return spark.read.schema(RESULT_SCHEMA).parquet(
        str(folder), recursiveFileLookup=True
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _search_query_block(
    queries: Broadcast, candidates: DataFrame, width: int, k: int
) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.select("vec_id", "vector")
        .mapInArrow(
            partial(_scan_partition, queries, width, k),
            "query_id long, vec_id long, score long",
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _scan_partition(
    queries: Broadcast, width: int, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's top ``k`` per query. Each input file is sorted by descending norm."""
    query_table, search = queries.value, None
    if not query_table.num_rows:
        return
    for batch in batches:
        vectors = to_padded_matrix(batch["vector"], width, np.int64)
        if search is None:
            query_vectors = to_padded_matrix(
                query_table["vector"].combine_chunks(), width, np.int64
            )
            search = PrunedSearch(
                query_table["vec_id"].to_numpy(), query_vectors, vectors, k
            )
        search.offer(batch["vec_id"].to_numpy(), vectors)
    if search:
        yield search.best()


class PrunedSearch:
    """Running top-k results for a block of queries, using an SVD basis fitted to ``sample``."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, sample: np.ndarray, k: int
    ):
        sample = sample.astype(np.float64)
        self._basis, energies, _ = np.linalg.svd(sample.T @ sample)
        self._head = (
            np.searchsorted(np.cumsum(energies), HEAD_ENERGY * energies.sum()) + 1
        )
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._lengths, self._outlines = self._outline(vectors)
        self._bars = np.full(len(ids), -np.inf)
        self._best = np.empty((3, 0), np.int64)
        self._seen = 0
        self.scored_pairs = 0

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Scan candidates by descending norm. Passing high-norm batches first prunes the most."""
        norms, sketches = self._outline(vectors)
        order = np.argsort(-norms, kind="stable")
        ids, vectors, norms, sketches = (
            v[order] for v in (ids, vectors, norms, sketches)
        )
        start = 0
        while start < len(ids):
            active = np.flatnonzero(
                self._lengths * norms[start] * (1 + PRUNING_TOLERANCE) >= self._bars
            )
            if not len(active):
                return
            # Start with small chunks so the score thresholds rise before many pairs are evaluated.
            chunk_size = min(
                max(self._seen, self._k), max(NUMBERS_PER_STEP // len(active), 1)
            )
            upper_bounds = (
                self._outlines[active] @ sketches[start : start + chunk_size].T
            )
            query_idx, candidate_idx = np.nonzero(
                upper_bounds >= self._bars[active, None]
            )
            self._admit(active[query_idx], start + candidate_idx, ids, vectors, norms)
            start, self._seen = start + chunk_size, self._seen + chunk_size

    def best(self) -> pa.RecordBatch:
        """Return the current results, with at most ``k`` rows per query."""
        query_idx, ids, scores = self._best
        return pa.record_batch(
            {"query_id": self._ids[query_idx], "vec_id": ids, "score": scores}
        )

    def _outline(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms, and sketches whose inner products upper-bound the exact ones.

        A sketch holds the leading rotated coordinates, the norm of the rest and a tolerance term.
        """
        rotated = vectors.astype(np.float64) @ self._basis
        norms = np.linalg.norm(rotated, axis=1)
        tail_norms = np.linalg.norm(rotated[:, self._head :], axis=1)
        return norms, np.column_stack(
            [rotated[:, : self._head], tail_norms, norms * PRUNING_TOLERANCE**0.5]
        )

    def _admit(
        self,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        norms: np.ndarray,
    ) -> None:
        """Compute exact scores for query-candidate pairs and update each query's top k."""
        scores = np.empty(len(query_idx), np.int64)
        chunk_size = max(NUMBERS_PER_STEP // vectors.shape[1], 1)
        for start in range(0, len(query_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            scores[chunk] = np.vecdot(
                self._vectors[query_idx[chunk]], vectors[candidate_idx[chunk]]
            )
        for pair in np.flatnonzero(
            self._lengths[query_idx] * norms[candidate_idx] > MAX_LONG / 2
        ):
            exact_score = sumprod(
                self._vectors[query_idx[pair]].tolist(),
                vectors[candidate_idx[pair]].tolist(),
            )
            scores[pair] = min(max(exact_score, -MAX_LONG), MAX_LONG)
        self.scored_pairs += len(scores)

        is_eligible = (scores >= self._bars[query_idx]) & (
            ids[candidate_idx] != self._ids[query_idx]
        )
        merged = np.hstack(
            [
                self._best,
                np.stack([query_idx, ids[candidate_idx], scores])[:, is_eligible],
            ]
        )
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = concat_ranges(1, np.diff(run_offsets(merged[0])))
        self._best = merged[:, ranks <= self._k]
        self._bars[merged[0, ranks == self._k]] = merged[2, ranks == self._k]
