"""Connected components and shortest paths.

Functions that run in tasks are nested so that they are pickled by value and executors do not need
this package installed.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import aggregate_by
from tarmac.runtime.scratch import materialise

MAX_EDGES_PER_TASK = 500_000
COMPACTION_INTERVAL_HOPS = 8


def connected_components(
    edges: DataFrame,
    max_edges_per_task: int = MAX_EDGES_PER_TASK,
    store: Callable[[DataFrame], DataFrame] = materialise,
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component`` representative.

    The graph is contracted by mapping each node to the lowest-hash node among itself and its
    neighbours, which shrinks even long chains by a constant factor per iteration (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). Once at most
    ``max_edges_per_task`` edges remain, a single task finishes with union-find. Nodes are strings
    or numbers; those with only self-loops are omitted. ``store`` materialises intermediate tables.
    """
    contractions = []
    edges = store(_normalise_edges(edges))
    while edges.count() > max_edges_per_task:
        contraction_map = store(_build_contraction_map(edges, seed=len(contractions)))
        contractions.append(contraction_map)
        for endpoint in ("a", "b"):
            relabelled = lookup_join(
                edges.withColumnRenamed(endpoint, "node"), contraction_map, ["node"]
            )
            edges = relabelled.drop("node").withColumnRenamed("component", endpoint)
        edges = store(_normalise_edges(edges))

    labels = store(_union_find(edges))
    for contraction_map in reversed(contractions):
        resolved = lookup_join(
            contraction_map, labels.toDF("component", "final"), ["component"]
        )
        component = coalesce("final", "component").alias("component")
        labels = store(resolved.select("node", component))
    return labels


def build_star_edges(df: DataFrame, node_col: str, group_cols: list[str]) -> DataFrame:
    """Connect nodes with equal ``group_cols`` values using a star per group, not all pairs."""
    df = df.select(*group_cols, node_col)
    hubs = aggregate_by(
        df,
        group_cols,
        hub=F.min(node_col),
        is_shared=F.min(node_col) != F.max(node_col),
    )
    spokes = lookup_join(df, hubs.filter("is_shared"), group_cols, "inner")
    return spokes.select("hub", node_col).toDF("a", "b")


def compute_hop_counts(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Compute the shortest path length, in ``hops``, between distinct nodes.

    Edges are directed ``(source, target)`` string pairs. A graph of at most ``max_edges_per_task``
    edges is broadcast, and the source nodes are partitioned across tasks. A larger graph uses a
    breadth-first search with one round of joins per hop.
    """
    is_not_self_loop = col("source") != col("target")
    edges = materialise(
        edges.select("source", "target").filter(is_not_self_loop).distinct()
    )
    if edges.count() <= max_edges_per_task:
        return _broadcast_bfs(edges)

    frontier = visited = edges.withColumn("hops", lit(1))
    outgoing_edges = edges.toDF("via", "target")
    for hops in count(2):
        extended = frontier.withColumnRenamed("target", "via").join(
            outgoing_edges, "via"
        )
        pairs = extended.select("source", "target").filter(is_not_self_loop).distinct()
        new_pairs = pairs.join(visited, ["source", "target"], "left_anti")
        frontier = materialise(new_pairs.withColumn("hops", lit(hops)))
        if frontier.isEmpty():
            return visited
        visited = visited.union(frontier)
        if hops % COMPACTION_INTERVAL_HOPS == 0:
            visited = materialise(visited)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    ordered = edges.filter(a != b).select(
        least(a, b).alias("a"), greatest(a, b).alias("b")
    )
    return ordered.distinct()


def _build_contraction_map(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the lowest-hash node among itself and its neighbours."""

    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("draw"), col(endpoint).alias("node")
        )

    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        least(build_sort_key("a"), build_sort_key("b")).alias("offer"),
    )
    return aggregate_by(candidates, ["node"], component=F.min("offer")["node"])


def _union_find(edges: DataFrame) -> DataFrame:
    def label_components(batches):
        import pyarrow

        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = parents[parents[node]]
                node = parents[node]
            return node

        for batch in batches:
            node_type = batch.schema.field("a").type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                low, high = sorted((find_root(a), find_root(b)))
                parents[high] = low
        if parents:
            columns = {
                "node": list(parents),
                "component": [find_root(node) for node in parents],
            }
            yield pyarrow.record_batch(
                {n: pyarrow.array(v, node_type) for n, v in columns.items()}
            )

    node_type = edges.schema["a"].dataType
    schema = StructType(
        [StructField("node", node_type), StructField("component", node_type)]
    )
    return edges.coalesce(1).mapInArrow(label_components, schema)


def _broadcast_bfs(edges: DataFrame) -> DataFrame:
    sc = edges.sparkSession.sparkContext
    adjacency = edges.groupBy("source").agg(collect_list("target"))
    graph = sc.broadcast(dict(adjacency.collect()))

    def run_bfs(batches):
        import pyarrow

        for source in (
            node for batch in batches for node in batch["source"].to_pylist()
        ):
            hops, queue = {source: 0}, [source]
            for node in queue:
                for target in graph.value.get(node, ()):
                    if target not in hops:
                        hops[target] = hops[node] + 1
                        queue.append(target)
            del hops[source]
            yield pyarrow.record_batch(
                {
                    "source": [source] * len(hops),
                    "target": list(hops),
                    "hops": pyarrow.array(hops.values(), pyarrow.int32()),
                }
            )

    sources = (
        edges.select("source").distinct().repartition(sc.defaultParallelism, "source")
    )
    return sources.mapInArrow(run_bfs, "source string, target string, hops int")
