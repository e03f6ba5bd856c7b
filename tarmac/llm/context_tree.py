"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a table of byte counts.

A *gram* is a byte and its preceding context, encoded as one big-endian integer. The byte is
predicted bit by bit, with a separate context tree for each bit prefix. Each node averages its
Krichevsky-Trofimov (KT) estimate with the product of its children's probabilities, so the
prediction at the root weights every pruning of the tree by how well it explains the counts.

The full tree is never held in memory. Weights are computed bottom-up in *tiers* of two levels, and
each subtree in a tier has at most 256 * 256 grams, regardless of corpus size or skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from math import lgamma, log, pi
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log2, shiftright

from tarmac.llm.support.arrays import rebatch_by_group
from tarmac.llm.support.frames import stored
from tarmac.operators.joins import lookup_join

MAX_DEPTH = 7
DEPTHS_PER_TIER = 2
BIT_POSITIONS = range(8)


def compute_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Return each ``gram``, its training ``count`` and its last byte's code length in ``bits``.

    Grams have ``depth`` bytes of context. Zero-count grams are scored but do not affect the model.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 0 and {MAX_DEPTH}")
    tiers, grams = [], counts
    for tier_depth in range(depth, -1, -DEPTHS_PER_TIER):
        depths = range(tier_depth, max(tier_depth - DEPTHS_PER_TIER, -1), -1)
        tier = _compute_tier_weights(grams, depths, has_leaves=not tiers)
        tiers.append((tier_depth, tier))
        sum_columns = ("count", *_bit_column_names("evidence"))
        by_suffix = tier.groupBy(_gram_suffix(depths[-1]).alias("gram"))
        grams = by_suffix.agg(*(F.sum(name).alias(name) for name in sum_columns))

    probs = tiers[0][1].select("gram", "count", *_bit_column_names("own"))
    for tier_depth, tier in tiers[1:]:
        child_probs = probs.toDF("gram", "count", *_bit_column_names("deeper"))
        parent_tier = tier.select(
            col("gram").alias("ending"),
            *_bit_column_names("own"),
            *_bit_column_names("passed"),
        )
        mixed_probs = (
            col(f"own{b}") + col(f"passed{b}") * col(f"deeper{b}")
            for b in BIT_POSITIONS
        )
        joined = lookup_join(
            child_probs.withColumn("ending", _gram_suffix(tier_depth + 1)),
            parent_tier,
            ["ending"],
        )
        probs = joined.select("gram", "count", *mixed_probs)
    probs = probs.toDF("gram", "count", *_bit_column_names("chance"))
    bits = -reduce(add, map(log2, _bit_column_names("chance")))
    return probs.select("gram", "count", bits.alias("bits"))


def _bit_column_names(prefix: str) -> list[str]:
    return [f"{prefix}{bit}" for bit in BIT_POSITIONS]


def _gram_suffix(num_bytes: int) -> Column:
    return col("gram").bitwiseAND(lit(256**num_bytes - 1).cast("long"))


def _compute_tier_weights(
    grams: DataFrame, depths: range, has_leaves: bool
) -> DataFrame:
    """Compute the mixture terms at the given depths for each bit of each gram.

    A bit's probability is ``own + passed * deeper``, where ``deeper`` is its probability in the
    next tier down. The ``evidence`` of a node's grams sums to the log of its weighted probability.
    """
    output_prefixes = (
        ("evidence", "own") if has_leaves else ("evidence", "own", "passed")
    )
    bit_schema = ", ".join(
        f"{prefix}{bit} double" for bit in BIT_POSITIONS for prefix in output_prefixes
    )
    subtrees = grams.withColumn("subtree", shiftright(_gram_suffix(depths[-1] + 1), 8))
    return stored(
        subtrees.repartition("subtree")
        .sortWithinPartitions("subtree", "gram")
        .mapInArrow(
            partial(_compute_batch_weights, depths, has_leaves),
            f"gram long, count long, {bit_schema}",
        )
    )


def _compute_batch_weights(
    depths: range, has_leaves: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "subtree"):
        grams = batch["gram"].to_numpy()
        counts = batch["count"].to_numpy()
        columns = {"gram": grams, "count": counts}
        for bit in BIT_POSITIONS:
            is_one = (grams >> (7 - bit)) & 1
            evidence = None if has_leaves else batch[f"evidence{bit}"].to_numpy()
            tier_term, child_weight = 0.0, 1.0
            for depth in depths:
                context_and_prefix = (grams >> (8 - bit)) & (2 ** (8 * depth + bit) - 1)
                estimate, kt_weight, evidence = _compute_node_estimates(
                    context_and_prefix, is_one, counts, evidence
                )
                tier_term = kt_weight * estimate + (1 - kt_weight) * tier_term
                child_weight = (1 - kt_weight) * child_weight
            columns |= {f"evidence{bit}": evidence, f"own{bit}": tier_term}
            if not has_leaves:
                columns[f"passed{bit}"] = child_weight
        yield pa.record_batch(columns)


def _compute_node_estimates(
    keys: np.ndarray,
    is_one: np.ndarray,
    counts: np.ndarray,
    evidence: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per gram, the node's KT estimate of the bit, its weight and the updated evidence."""
    _, first_idx, node_idx = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(node_idx, counts)
    ones = np.bincount(node_idx, counts * is_one)
    zeros = total - ones
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(total + 1)
        - log(pi)
    )
    if evidence is None:
        log_weighted = log_kt
        kt_weight = np.ones_like(log_kt)
    else:
        log_sum = np.logaddexp(log_kt, np.bincount(node_idx, evidence))
        log_weighted = log_sum - log(2)
        kt_weight = np.exp(log_kt - log_sum)

    estimate = (np.where(is_one, ones[node_idx], zeros[node_idx]) + 0.5) / (
        total[node_idx] + 1
    )
    evidence = np.zeros(len(keys))
    evidence[first_idx] = log_weighted
    return estimate, kt_weight[node_idx], evidence


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse_idx = np.unique(values, return_inverse=True)
    return np.fromiter(map(lgamma, unique_values), np.float64)[inverse_idx]
