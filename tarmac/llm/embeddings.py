"""Near-duplicate embedding detection using cross-polytope LSH and cosine verification.

Candidate pairs are never shuffled. Each verification task emits a link count per vector and one
edge per vector that preserves connectivity. A pair that collides in several buckets is counted
only in the first. Identical vectors are deduplicated into one node, and skewed buckets are split
into tiles.

A large cluster of near-duplicates would still require an all-pairs comparison. However, by the
triangle inequality, vectors within half the threshold angle of a common centre all link to each
other. Centres are therefore sampled from the densest buckets, and the link counts within each such
*clique* are derived from its size.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exists,
    explode,
    floor,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tarmac.functions.text import is_true
from tarmac.llm.polytope import CrossPolytopeHash, normalise_vectors
from tarmac.llm.support.arrays import (
    list_array,
    to_padded_matrix,
    runs,
    rebatch_by_group,
)
from tarmac.llm.support.frames import (
    stash_columns,
    find_component_leaders,
    is_finite_vector,
    alias_columns,
    restore_columns,
    stored,
)
from tarmac.operators.joins import lookup_join
from tarmac.runtime.scratch import new_scratch_folder, scope

TILE_SIDE = 512
MAX_CLIQUES = 1024
DENSE_BUCKET_THRESHOLD = 32

# Prevents floating-point error from assigning a borderline vector to a clique.
CLIQUE_MARGIN = 1e-9


def cluster_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    probes: int = 6,
    seed: int = 0,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest ``vec_id`` in the connected component.

    Two rows are linked if they have the same ``label`` and their ``embedding`` values have the same
    dimension and a double-precision cosine similarity of at least ``threshold``. A pair exactly at
    the threshold is found with probability ``recall``, and closer pairs with higher probability.
    Pairs below the threshold are never linked.

    A row has no links if its label is null, or its vector is null, zero or contains a null or
    non-finite value. Each row counts as a separate vector regardless of its id, so duplicate rows
    link to each other. Input columns are preserved unless an output column has the same name.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "threshold and recall must be between 0 and 1, and probes positive"
        )
    is_comparable = (
        isnotnull("label")
        & is_finite_vector("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    folder = new_scratch_folder(vectors.sparkSession, "links")
    with scope(vectors.sparkSession):
        distinct_vectors = (
            vectors.filter(is_comparable)
            .groupBy("label", "embedding")
            .agg(*alias_columns(copies=count("*"), first_id=F.min("vec_id")))
        )
        node_cols = alias_columns(
            node=monotonically_increasing_id(),
            group=xxhash64("label", F.size("embedding")),
            fingerprint=_fingerprint(),
        )
        nodes = stored(distinct_vectors.select("*", *node_cols), bulky=True)
        group_stats = nodes.groupBy("group").agg(
            *alias_columns(n=count("*"), d=F.max(F.size("embedding")))
        )
        dimension, max_group_size = (
            value or 1 for value in group_stats.agg(F.max("d"), F.max("n")).first()
        )
        hashing = CrossPolytopeHash.tuned(
            dimension, max_group_size, threshold, recall, probes, seed
        )
        clusters = stored(_cluster_nodes(nodes, hashing, threshold, tile_side), folder)

    rows = stash_columns(
        vectors, id="vec_id", fingerprint=when(is_comparable, _fingerprint())
    )
    rows = lookup_join(rows, clusters, ["fingerprint"])
    output_cols = {
        "n_links": zeroifnull("n_links"),
        "component_id": coalesce("component_id", "id"),
    }
    return restore_columns(rows, vectors, **output_cols)


def _fingerprint() -> Column:
    """Return a 128-bit hash of the label and embedding."""
    return array(*(xxhash64(lit(salt), "label", "embedding") for salt in (0, 1)))


def _cluster_nodes(
    nodes: DataFrame, hashing: CrossPolytopeHash, threshold: float, tile_side: int
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each node, keyed by ``fingerprint``."""

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        codes = hashing.codes(
            normalise_vectors(to_padded_matrix(embeddings, hashing.width))
        )
        return list_array(codes.ravel(), np.arange(len(codes) + 1) * codes[0].size)

    codes_col = arrow_udf(hash_embeddings, "array<long>")("embedding").alias("codes")
    hashed = stored(
        nodes.select("node", "group", "copies", "embedding", codes_col), bulky=True
    )
    hashed = _with_cliques(hashed, hashing.width, threshold)
    tiles = _tiles(_assign_buckets(hashed, hashing.probes), tile_side)
    verified_links = stored(
        lookup_join(tiles, hashed.drop("group"), ["node"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(
            partial(_verify_candidate_pairs, hashing, threshold),
            "node long, links long, root long",
        )
    )
    all_links = verified_links.union(_links_within_cliques(hashed))
    link_counts = all_links.groupBy("node").agg(F.sum("links").alias("links"))
    leaders = stored(
        find_component_leaders(all_links.select("node", "root").toDF("a", "b"), nodes)
    )
    output_cols = alias_columns(
        n_links=zeroifnull("links") + col("copies") - 1,
        component_id=coalesce("component_id", "first_id"),
    )
    joined = nodes.join(link_counts, "node", "left").join(leaders, "node", "left")
    return joined.select("fingerprint", *output_cols)


def _with_cliques(hashed: DataFrame, width: int, threshold: float) -> DataFrame:
    """Add each node's ``clique`` id, or -1 for none. Cliques from denser buckets get lower ids."""
    home_buckets = hashed.select("group", "embedding", get("codes", 0).alias("home"))
    dense_buckets = (
        home_buckets.groupBy("group", "home")
        .count()
        .filter(col("count") > DENSE_BUCKET_THRESHOLD)
    )
    top_buckets = dense_buckets.orderBy(desc("count"), "group", "home").limit(
        MAX_CLIQUES
    )
    centres = (
        home_buckets.join(broadcast(top_buckets), ["group", "home"])
        .groupBy("group", "home", "count")
        .agg(min_by("embedding", xxhash64("embedding")).alias("centre"))
        .toArrow()
        .sort_by([("count", "descending"), ("home", "ascending")])
    )
    if not centres.num_rows:
        return hashed.withColumn("clique", lit(-1).cast("long"))
    unit_centres = normalise_vectors(
        to_padded_matrix(centres["centre"].combine_chunks(), width)
    )
    broadcast_centres = hashed.sparkSession.sparkContext.broadcast(
        (centres["group"].to_numpy(), unit_centres)
    )
    half_angle_cosine = sqrt((1 + threshold) / 2) + CLIQUE_MARGIN

    def find_first_clique(groups: pa.Array, embeddings: pa.Array) -> pa.Array:
        centre_groups, centres = broadcast_centres.value
        is_near = (
            normalise_vectors(to_padded_matrix(embeddings, width)) @ centres.T
            >= half_angle_cosine
        )
        is_near &= groups.to_numpy()[:, None] == centre_groups
        return pa.array(np.where(is_near.any(axis=1), is_near.argmax(axis=1), -1))

    clique = arrow_udf(find_first_clique, "long")("group", "embedding")
    return stored(hashed.withColumn("clique", clique), bulky=True)


def _links_within_cliques(hashed: DataFrame) -> DataFrame:
    members = hashed.filter("clique >= 0")
    cliques = members.groupBy("clique").agg(
        *alias_columns(size=F.sum("copies"), root=F.min("node"))
    )
    link_count = (col("size") - col("copies")).alias("links")
    return members.join(broadcast(cliques), "clique").select("node", link_count, "root")


def _assign_buckets(hashed: DataFrame, probes: int) -> DataFrame:
    """Assign nodes to comparison groups (``contest``), with role flags and counts per role.

    A node is on the probe side (``visits``) of every bucket it probes, and on the index side
    (``resides``) of its home bucket. Each bucket is split into two groups so that members of its
    lowest-id clique are never compared with each other: non-members probe all indexed nodes, and
    members probe only the non-members.
    """
    table = floor(col("place") / probes)
    is_home = col("place") % probes == 0
    bucket_cols = alias_columns(
        table=table, is_home=is_home, bucket=xxhash64("group", table, "code")
    )
    exploded = hashed.select("*", posexplode("codes").alias("place", "code"))
    probe_rows = exploded.select("node", "clique", *bucket_cols)
    count_cols = alias_columns(visitors=count("*"), residents=count_if("is_home"))
    buckets = (
        probe_rows.groupBy("bucket")
        .agg(*count_cols)
        .filter("visitors > 1 and residents > 0")
    )
    cliques = (
        probe_rows.filter("clique >= 0").groupBy("bucket", "clique").agg(*count_cols)
    )
    first_clique = F.min(struct("clique", "visitors", "residents")).alias("inner")
    buckets = buckets.join(
        cliques.groupBy("bucket").agg(first_clique), "bucket", "left"
    )

    is_member = is_true(col("clique") == col("inner.clique"))
    is_member_group = col("members_visit")
    probe_count = col("visitors")
    clique_probe_count, clique_index_count = map(
        zeroifnull, ("inner.visitors", "inner.residents")
    )
    role_cols = alias_columns(
        contest=xxhash64("bucket", is_member_group),
        visits=is_member == is_member_group,
        resides=col("is_home") & ~(is_member & is_member_group),
        visitors=when(is_member_group, clique_probe_count).otherwise(
            probe_count - clique_probe_count
        ),
        residents=col("residents")
        - when(is_member_group, clique_index_count).otherwise(0),
    )
    return (
        lookup_join(probe_rows, buckets, ["bucket"], "inner")
        .withColumn("members_visit", explode(lit([False, True])))
        .select("node", "table", *role_cols)
        .filter("(visits or resides) and visitors > 0 and residents > 0")
    )


def _tiles(contests: DataFrame, tile_side: int) -> DataFrame:
    """Split comparison groups into tiles, each pairing a probe-side and an index-side block."""
    num_rows, num_cols = (
        ceil(col(side) / tile_side) for side in ("visitors", "residents")
    )
    row, column = (
        pmod(xxhash64("node"), num_blocks) for num_blocks in (num_rows, num_cols)
    )
    is_probe = col("visits")
    is_indexed = col("resides")
    cell = col("cell")
    probe_cells = when(is_probe, sequence(row * num_cols, (row + 1) * num_cols - 1))
    index_cells = when(is_indexed, sequence(column, num_rows * num_cols - 1, num_cols))
    cells = coalesce(array_union(probe_cells, index_cells), probe_cells, index_cells)
    return contests.withColumn("cell", explode(cells)).select(
        "node",
        "table",
        xxhash64("contest", cell).alias("tile"),
        (is_probe & (floor(cell / num_cols) == row)).alias("visits"),
        (is_indexed & (cell % num_cols == column)).alias("resides"),
    )


def _verify_candidate_pairs(
    hashing: CrossPolytopeHash, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        tiles, nodes, copies, cliques, tables, is_probe, is_indexed = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (
                "tile",
                "node",
                "copies",
                "clique",
                "table",
                "visits",
                "resides",
            )
        )
        unit_vectors = normalise_vectors(
            to_padded_matrix(batch["embedding"], hashing.width)
        )
        codes = (
            batch["codes"].flatten().to_numpy().reshape(len(nodes), -1, hashing.probes)
        )
        link_counts = np.zeros_like(nodes)
        roots = nodes.copy()
        for tile in runs(tiles):
            a, b = (
                tile.start + np.flatnonzero(mask[tile])
                for mask in (is_probe, is_indexed)
            )
            is_link = (unit_vectors[a] @ unit_vectors[b].T >= threshold) & (
                a[:, None] != b
            )
            is_link &= (cliques[a, None] != cliques[b]) | (cliques[b] < 0)
            if not is_link.any():
                continue
            has_lower_id = nodes[a, None] < nodes[b]
            is_link &= _is_first_collision(
                codes[a], codes[b], tables[tile.start], has_lower_id
            )
            link_counts[a] += is_link @ copies[b]
            link_counts[b] += copies[a] @ is_link
            left, right = (
                indices[i] - tile.start
                for indices, i in zip((a, b), np.nonzero(is_link))
            )
            roots[tile] = nodes[tile][
                _label_components(left, right, tile.stop - tile.start)
            ]
        yield pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)


def _is_first_collision(
    visitors: np.ndarray, residents: np.ndarray, table: int, has_lower_id: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs to count in this tile, so that none is counted twice.

    ``visitors`` and ``residents`` are the probe-side and index-side hash codes. Pairs that collided
    in an earlier table are excluded. If two nodes probe each other's home bucket in this table,
    the pair is counted where the lower id is on the probe side.
    """

    def find_collisions(
        probe_codes: np.ndarray, index_codes: np.ndarray, table_idx: int
    ) -> np.ndarray:
        home_codes, inverse = np.unique(
            index_codes[:, table_idx, 0], return_inverse=True
        )
        return (probe_codes[:, table_idx, :, None] == home_codes).any(axis=1)[
            :, inverse
        ]

    is_first = has_lower_id | ~find_collisions(residents, visitors, table).T
    for earlier_table in range(table):
        if is_first.any():
            is_first &= ~find_collisions(visitors, residents, earlier_table)
            is_first &= ~find_collisions(residents, visitors, earlier_table).T
    return is_first


def _label_components(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest index in its connected component."""
    labels = np.arange(size)
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
