"""Exact Jaccard self-join over word shingles, with prefix filtering under multiple orderings.

The prefix filter relies on two similar sets sharing one of their first few shingles under any
global ordering. Each ordering here sorts rare shingles first and breaks ties with its own hash. The
first ordering generates candidate pairs, and only those whose prefixes also overlap under every
other ordering are verified (Rong et al., "Efficient and scalable processing of string similarity
join", 2013).

Large clusters are never expanded into all their pairs. Identical texts are deduplicated into one
node. Nodes that share a prefix shingle are first compared with a single pivot and, in large groups,
with a small random sample. A final pass compares only the pairs that are still in different
components, since no other pair could change the result.
"""

from fractions import Fraction
from itertools import count
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    arrays_overlap,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    log2,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tarmac.functions.text import is_true
from tarmac.llm.support.frames import (
    stash_columns,
    find_component_leaders,
    digest,
    alias_columns,
    apply_text_udf,
    restore_columns,
    stored,
    text_or_empty,
)
from tarmac.llm.support.sharing import find_shared_keys
from tarmac.llm.support.words import WORD_PATTERN, Words
from tarmac.operators.joins import lookup_join
from tarmac.runtime.scratch import new_scratch_folder, scope

# Sampling continues while unresolved pairs per posting exceed this and their total keeps halving.
TRIAL_PARTNERS = 32
POSTINGS_PER_CELL = 256
BITMAP_WORDS = 16


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, num_orderings: int = 3
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Each document is represented by its distinct shingles of ``width`` words, with A-Z lowercased; a
    shorter text is a single shingle. Documents are linked if their Jaccard similarity is at least
    ``threshold``. A text that is null or has no words has no links. Each row counts as a separate
    document regardless of its id, and a component with only null ids has a null ``component_id``.
    Input columns are preserved unless an output column has the same name.
    """
    clusters = _cluster_texts(docs, threshold, width, num_orderings)
    rows = lookup_join(
        stash_columns(docs, id="doc_id", digest=digest(text_or_empty())),
        clusters,
        ["digest"],
    )
    output_cols = {
        "n_shingles": zeroifnull("size"),
        "component_id": coalesce("component_id", "id"),
    }
    return restore_columns(rows, docs, **output_cols)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, num_orderings: int = 3
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, per ``cluster_near_duplicates`` component."""
    leaders = _cluster_texts(docs, threshold, width, num_orderings).filter("is_leader")
    text = text_or_empty()
    rows = stash_columns(
        docs,
        has_words=text.rlike(WORD_PATTERN),
        key=_document_key(digest(text), "doc_id"),
    )
    leader_keys = leaders.select(_document_key("digest", "component_id").alias("key"))
    deduplicated = (
        rows.filter("has_words")
        .dropDuplicates(["key"])
        .join(leader_keys, "key", "left_semi")
    )
    return restore_columns(deduplicated.unionByName(rows.filter("not has_words")), docs)


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, num_orderings: int = 3
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    Each text with words is identified by its smallest ``doc_id``. The pairs have columns ``a``,
    ``b`` and ``similarity``; the mapping has ``doc_id`` and ``text_id``. The number of pairs is
    quadratic in cluster size, so prefer ``cluster_near_duplicates`` if only components are needed.
    """
    spark = docs.sparkSession
    bound = _validate_and_convert_threshold(threshold, width, num_orderings)
    pair_folder = new_scratch_folder(spark, "pairs")
    text_folder = new_scratch_folder(spark, "texts")
    with scope(spark):
        nodes, sets = _build_nodes_and_sets(docs, bound, width, num_orderings)
        singleton_cols = {"leader": col("node"), "is_stray": lit(True)}
        postings = _build_postings(sets, bound).withColumns(singleton_cols)
        token_counts = (
            postings.groupBy("token")
            .agg(F.count("*").alias("members"))
            .filter("members > 1")
        )
        candidates = _pairs_with_strays(
            lookup_join(postings, token_counts, ["token"], "inner"), sets, bound
        )
        pairs = _verified(candidates, sets, bound)
        for side in "ab":
            pairs = lookup_join(
                pairs, sets.select("node", "first_id").toDF(side, f"id_{side}"), [side]
            )
        id_cols = alias_columns(a=least("id_a", "id_b"), b=greatest("id_a", "id_b"))
        pairs = stored(pairs.select(*id_cols, "similarity"), pair_folder)
        text_ids = stored(
            nodes.select("digest", col("first_id").alias("text_id")), text_folder
        )
    doc_digests = docs.select("doc_id", digest("text").alias("digest"))
    return pairs, lookup_join(doc_digests, text_ids, ["digest"], "inner").drop("digest")


def _document_key(text_digest: Column | str, doc_id: str) -> Column:
    return concat_ws(":", F.hex(text_digest), doc_id)


def _validate_and_convert_threshold(
    threshold: float, width: int, num_orderings: int
) -> Fraction:
    if not (0 < threshold <= 1 and width >= 1 and num_orderings >= 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, width and orders positive"
        )
    return Fraction(threshold).limit_denominator(10**6)


def _cluster_texts(
    docs: DataFrame, threshold: float, width: int, num_orderings: int
) -> DataFrame:
    """Return ``digest``, ``size``, ``component_id`` and ``is_leader`` for each text with words."""
    bound = _validate_and_convert_threshold(threshold, width, num_orderings)
    folder = new_scratch_folder(docs.sparkSession, "classes")
    with scope(docs.sparkSession):
        nodes, sets = _build_nodes_and_sets(docs, bound, width, num_orderings)
        cluster_cols = alias_columns(
            component_id=coalesce("component_id", "first_id"),
            is_leader=coalesce("leader", "node") == col("node"),
        )
        joined = nodes.join(_find_components(sets, bound), "node", "left")
        return stored(joined.select("digest", "size", *cluster_cols), folder)


def _build_nodes_and_sets(
    docs: DataFrame, bound: Fraction, width: int, num_orderings: int
) -> tuple[DataFrame, DataFrame]:
    """Build a ``node`` per distinct text with words, and ordered sets for those that may match."""

    def extract_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return Words.of(pc.ascii_lower(texts)).shingles(width)

    def count_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(np.bincount(extract_shingles(texts)[0], minlength=len(texts)))

    docs_with_words = docs.select("doc_id", "text").filter(
        col("text").rlike(WORD_PATTERN)
    )
    node_cols = alias_columns(
        node=monotonically_increasing_id(),
        digest=digest("text"),
        size=apply_text_udf(count_shingles, col("text"), "long"),
    )
    distinct_texts = docs_with_words.groupBy("text").agg(
        F.min("doc_id").alias("first_id")
    )
    nodes = stored(distinct_texts.select("*", *node_cols), bulky=True)
    shared_shingles = find_shared_keys(
        nodes.withColumnRenamed("node", "owner"), extract_shingles
    )
    return nodes, stored(
        _build_ordered_sets(nodes, shared_shingles, bound, num_orderings)
    )


def _build_ordered_sets(
    nodes: DataFrame, shared_shingles: DataFrame, bound: Fraction, num_orderings: int
) -> DataFrame:
    """Return the nodes that may have a match, with their shared ``shingles`` and ``prefixes``.

    Unique shingles sort first in every ordering and never match, so they only shorten the prefix.
    """
    min_overlap = _ceil_fraction(col("size"), bound)

    def build_prefix(ordering: int) -> Column:
        def sort_key(shingle: Column) -> Column:
            frequency_bucket = shiftleft(floor(log(4.0, shingle["count"])), 58)
            return frequency_bucket + shiftrightunsigned(
                xxhash64(lit(ordering), shingle["key"]), 6
            )

        sorted_keys = sort_array(transform("shared", sort_key))
        return F.slice(sorted_keys, 1, F.size("shared") - min_overlap + 1)

    return (
        nodes.join(shared_shingles.withColumnRenamed("owner", "node"), "node")
        .filter(F.size("shared") >= min_overlap)
        .select(
            "node",
            "first_id",
            "size",
            F.size("shared").alias("n_shared"),
            col("shared.key").alias("shingles"),
            build_prefix(0).alias("prefix"),
            array(*map(build_prefix, range(1, num_orderings)))
            .cast("array<array<long>>")
            .alias("prefixes"),
        )
    )


def _build_postings(sets: DataFrame, bound: Fraction) -> DataFrame:
    """Build an inverted index with one posting per prefix ``token`` in the first ordering.

    ``rest`` counts the set's shingles from that token onwards. A posting is dropped if it cannot
    reach the required overlap even with the token's smallest set. This avoids comparing pages that
    share a template but have too much unique text.
    """
    postings = sets.select("*", posexplode("prefix").alias("place", "token")).select(
        "token",
        "node",
        "size",
        (col("n_shared") - col("place")).alias("rest"),
        get("prefix", col("place") - 1).alias("previous"),
        (col("n_shared") / col("size")).alias("shared_part"),
    )
    token_stats = postings.groupBy("token").agg(
        *alias_columns(smallest=F.min("size"), count=F.count("*"))
    )
    shared_postings = lookup_join(
        postings, token_stats.filter("count > 1"), ["token"], "inner"
    )
    can_reach_overlap = col("rest") >= _min_overlap(
        col("size") + col("smallest"), bound
    )
    return stored(shared_postings.filter(can_reach_overlap).select(postings.columns))


def _find_components(sets: DataFrame, bound: Fraction) -> DataFrame:
    """Return the ``leader`` and ``component_id`` of every linked node."""

    def verify_links(pairs: DataFrame) -> DataFrame:
        return stored(_verified(pairs, sets, bound).select("a", "b"))

    postings = _build_postings(sets, bound)
    links = verify_links(_pair_with_pivots(postings, bound))
    prev_pair_count = inf
    for iteration in count():
        leaders = stored(find_component_leaders(links, sets))
        unresolved = stored(_filter_unresolved_postings(postings, leaders))
        posting_count, pair_count = unresolved.agg(
            F.count("*"), F.sum("strays")
        ).first()
        if not posting_count:
            return leaders
        is_final_pass = (
            pair_count <= TRIAL_PARTNERS * posting_count
            or pair_count > prev_pair_count / 2
        )
        pairs = _pairs_with_strays(
            unresolved, sets, bound, None if is_final_pass else iteration
        )
        links = links.union(verify_links(pairs))
        prev_pair_count = pair_count
        if is_final_pass:
            return find_component_leaders(links, sets)


def _filter_unresolved_postings(postings: DataFrame, leaders: DataFrame) -> DataFrame:
    """Keep the postings of tokens that span multiple components.

    ``is_stray`` flags the postings outside their token's largest component.
    """
    postings = postings.join(leaders, "node", "left").withColumn(
        "leader", coalesce("leader", "node")
    )
    largest_component = F.max(struct("count", "leader"))
    token_stats = (
        postings.groupBy("token", "leader")
        .count()
        .groupBy("token")
        .agg(
            F.sum("count").alias("members"),
            (F.sum("count") - largest_component["count"]).alias("strays"),
            largest_component["leader"].alias("largest"),
        )
    )
    unresolved = lookup_join(
        postings, token_stats.filter("strays > 0"), ["token"], "inner"
    )
    return unresolved.withColumn("is_stray", col("leader") != col("largest"))


def _pair_with_pivots(postings: DataFrame, bound: Fraction) -> DataFrame:
    """Pair each posting with its token's pivot, the node with the highest shared-shingle ratio."""
    postings = postings.withColumn("leader", col("node"))
    pivot = max_by(_posting_struct(), struct("shared_part", "node")).alias("b")
    pivots = (
        postings.groupBy("token")
        .agg(pivot, F.count("*").alias("count"))
        .filter("count > 1")
    )
    pairs = lookup_join(
        postings.select("token", _posting_struct().alias("a")),
        pivots,
        ["token"],
        "inner",
    )
    return pairs.filter(_is_candidate_pair(bound))


def _pairs_with_strays(
    postings: DataFrame,
    sets: DataFrame,
    bound: Fraction,
    sample_seed: int | None = None,
) -> DataFrame:
    """Pair each ``is_stray`` posting with postings of the same token in other components.

    If ``sample_seed`` is set, only a sample of the pairs is generated. Most pairs do not match, so
    the bitmap filter rejects them inside the join, before they are materialised.
    """
    cell_size = POSTINGS_PER_CELL if sample_seed is None else TRIAL_PARTNERS
    # Use a power of two so that nodes sharing a cell for one token tend to share one for all.
    num_cells = F.pow(2, ceil(log2(ceil(col("members") / cell_size)))).cast("long")
    hashed_cell = pmod(xxhash64("node", lit(sample_seed)), num_cells).alias("cell")
    all_cells = explode(sequence(lit(0), num_cells - 1)).alias("cell")
    probe_cell = all_cells if sample_seed is None else hashed_cell
    postings = postings.join(_build_bitmaps(sets), "node")
    posting_col = _posting_struct("unique", "bitmap")
    probe_side = postings.filter("is_stray").select(
        "token", probe_cell, posting_col.alias("a")
    )
    index_side = postings.select(
        "token", hashed_cell, "is_stray", posting_col.alias("b")
    )

    is_canonical_pair = ~col("is_stray") | (col("a.node") < col("b.node"))
    shares_previous_token = is_true(col("a.previous") == col("b.previous"))
    is_candidate = (
        is_canonical_pair
        & ~shares_previous_token
        & _is_candidate_pair(bound)
        & _passes_bitmap_filter(bound)
    )
    return probe_side.join(index_side, ["token", "cell"]).filter(is_candidate)


def _build_bitmaps(sets: DataFrame) -> DataFrame:
    """Return each node's ``unique`` shingle count and an XOR ``bitmap`` of its shared shingles."""
    shingle = col("shingle")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shingle.bitwiseAND(63).cast("int")
    )
    word_idx = pmod(shiftright(shingle, 6), lit(BITMAP_WORDS))
    bitmap_words = (
        bit_xor(when(word_idx == i, bit_mask).otherwise(0)) for i in range(BITMAP_WORDS)
    )
    unique_count = (col("size") - col("n_shared")).alias("unique")
    exploded = sets.select("node", unique_count, explode("shingles").alias("shingle"))
    return exploded.groupBy("node", "unique").agg(array(*bitmap_words).alias("bitmap"))


def _passes_bitmap_filter(bound: Fraction) -> Column:
    """Check whether a pair can still reach the required overlap, given its bitmaps.

    Each differing bit implies at least one shingle in the symmetric difference of the two sets.
    """
    a = col("a.bitmap")
    b = col("b.bitmap")
    total_size = col("a.size") + col("b.size")
    hamming_distance = sum(
        bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITMAP_WORDS)
    )
    min_unmatched = hamming_distance + col("a.unique") + col("b.unique")
    return total_size - min_unmatched >= 2 * _min_overlap(total_size, bound)


def _posting_struct(*extra_cols: str) -> Column:
    return struct("node", "leader", "size", "rest", "previous", *extra_cols)


def _is_candidate_pair(bound: Fraction) -> Column:
    """Check that two postings are in different components and pass the positional filter.

    Assuming this is their first common token, both need enough shingles left to reach the overlap.
    """
    min_overlap = _min_overlap(col("a.size") + col("b.size"), bound)
    return (least("a.rest", "b.rest") >= min_overlap) & (
        col("a.leader") != col("b.leader")
    )


def _min_overlap(total_size: Column, bound: Fraction) -> Column:
    return _ceil_fraction(total_size, bound / (1 + bound))


def _ceil_fraction(size: Column, share: Fraction) -> Column:
    """Return ``ceil(size * share)`` using exact integer arithmetic."""
    dividend = size * share.numerator + (share.denominator - 1)
    return call_function("div", dividend, lit(share.denominator)).cast("int")


def _verified(pairs: DataFrame, sets: DataFrame, bound: Fraction) -> DataFrame:
    """Return the candidate pairs ``(a, b)`` that meet the threshold, with their ``similarity``."""
    pair_cols = alias_columns(
        a=least("a.node", "b.node"),
        b=greatest("a.node", "b.node"),
        sizes=col("a.size") + col("b.size"),
    )
    pairs = pairs.select(*pair_cols).distinct()
    min_overlap = _min_overlap(col("sizes"), bound)
    overlap = col("overlap")

    def join_set_columns(candidates: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            set_lookup = sets.select(
                col("node").alias(side), struct(*columns).alias(f"of_{side}")
            )
            candidates = candidates.drop(f"of_{side}").join(set_lookup, side)
        return candidates

    def prefixes_overlap(prefix_a: Column, prefix_b: Column) -> Column:
        len_a, len_b = (
            greatest(col(f"of_{side}.n_shared") - min_overlap + 1, lit(0))
            for side in "ab"
        )
        return arrays_overlap(F.slice(prefix_a, 1, len_a), F.slice(prefix_b, 1, len_b))

    all_prefixes_overlap = ~array_contains(
        zip_with("of_a.prefixes", "of_b.prefixes", prefixes_overlap), False
    )
    candidates = join_set_columns(pairs, "n_shared", "prefixes").filter(
        all_prefixes_overlap
    )
    return (
        join_set_columns(candidates, "shingles")
        .withColumn(
            "overlap", F.size(array_intersect("of_a.shingles", "of_b.shingles"))
        )
        .filter(overlap >= min_overlap)
        .select("a", "b", (overlap / (col("sizes") - overlap)).alias("similarity"))
    )
