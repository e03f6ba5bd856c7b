"""DataFrame helpers for document identity, passthrough columns and scratch tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    floor,
    forall,
    isnull,
    lit,
    log2,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tarmac.llm.support.arrays import text_slices
from tarmac.operators.graph import connected_components
from tarmac.operators.joins import lookup_join
from tarmac.operators.keyed import get_shuffle_partitions
from tarmac.runtime.files import Location
from tarmac.runtime.scratch import new_scratch_folder

MAX_LONG = 2**63 - 1
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PARTITIONS_PER_FILE = 16

# Parquet verifies its own page checksums, so skip Hadoop's checksum files on mounted scratch
# folders. Executors without native libraries would spawn extra subprocesses for each one.
SCRATCH_OPTIONS = {
    "compression": "zstd",
    "parquet.page.verify-checksum.enabled": "true",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def digest(text: Column | str) -> Column:
    """Return a 128-bit content hash to shuffle in place of the full text."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def is_finite_vector(vector: Column | str) -> Column:
    """Check that all elements are finite. Never true if the array is null or contains a null."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def corpus_position() -> dict[str, Column]:
    """Return two key columns that order and identify documents, even with null or duplicate ids.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash. Rows with the
    same id and text count as one document.
    """
    return {
        "place": coalesce(col("doc_id").cast("long"), lit(MAX_LONG)),
        "owner": xxhash64(text_or_empty()),
    }


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def stash_columns(rows: DataFrame, **working_columns: Column | str) -> DataFrame:
    """Add ``working_columns``, giving the existing columns temporary names to avoid collisions."""
    stashed_names = (f"_carried_{i}" for i in range(len(rows.columns)))
    return rows.select("*", *working_columns.values()).toDF(
        *stashed_names, *working_columns
    )


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **results: Column
) -> DataFrame:
    """Restore the stashed columns; ``results`` replace same-named columns or are appended."""
    original_names = {name.lower() for name in original_df.columns}
    columns = [
        results.get(name.lower(), col(f"_carried_{i}")).alias(name)
        for i, name in enumerate(original_df.columns)
    ]
    return rows.select(
        *columns,
        *(c.alias(name) for name, c in results.items() if name not in original_names),
    )


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], text: Column, return_type: str
) -> Column:
    """Apply ``function`` to blocks of texts as an Arrow UDF. The texts must not be null."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[block]) for block in text_slices(texts)]
        )

    # Mark as nondeterministic so a filter on the result does not evaluate the UDF twice.
    return arrow_udf(apply, return_type).asNondeterministic()(text)


def stored(
    rows: DataFrame, folder: Location | None = None, bulky: bool = False
) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and read them back to truncate lineage.

    Upstream shuffle files are cleaned up immediately. Shuffle partitions are sized for the full
    corpus, so the output is coalesced into fewer files unless ``bulky`` is set. Use ``bulky`` for
    the corpus itself or a scan of it.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(rows)
    num_files = max(
        num_partitions // PARTITIONS_PER_FILE, spark.sparkContext.defaultParallelism
    )
    if not bulky and num_partitions > 2 * num_files:
        # Rebalance by key, because a retried task may emit its rows in a different order.
        rows = rows.hint("rebalance", rows.columns[0]).coalesce(num_files)
    path = str(folder or new_scratch_folder(spark, "corpus"))
    with _enable_shuffle_cleanup(spark):
        rows.write.options(**SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).options(**SCRATCH_OPTIONS).parquet(path)


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` rows with the highest ``count`` from a materialized DataFrame.

    The cutoff comes from a histogram, which avoids a global ranking in a single task.
    """
    bucket_expr = floor(4 * log2(col("count") + 1))
    histogram = counts.groupBy(bucket_expr).agg(count("*")).collect()
    for bucket, row_count in sorted(histogram, reverse=True):
        limit -= row_count
        if limit < 0:
            return counts.filter(bucket_expr > bucket).toArrow()
    return counts.toArrow()


def find_component_leaders(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its connected component's ``leader`` and id.

    The leader is the node with the lowest ``first_id``, nulls last; that id is ``component_id``.
    """
    members = connected_components(edges, store=stored)
    members = members.join(nodes.select("node", "first_id"), "node")
    min_node = F.min(struct(isnull("first_id"), "first_id", "node"))
    leaders = members.groupBy("component").agg(
        *alias_columns(leader=min_node["node"], component_id=min_node["first_id"])
    )
    return lookup_join(members, leaders, ["component"], "inner").select(
        "node", "leader", "component_id"
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
