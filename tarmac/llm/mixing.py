"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is 2.3 times its size, every document gets two guaranteed copies and the
remaining 0.3 is sampled. Each document is ranked by the odds of a uniform random value divided by
the odds of its inclusion probability, and the lowest ratios are selected. The sample size is fixed
in advance, in words, so a source misses its target by at most half a document.

Only sizes and ratios are sorted. This yields a per-source cutoff that each row is compared with in
its own partition, so text is not shuffled unless the source table is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tarmac.functions.text import is_true
from tarmac.llm.support.frames import (
    stash_columns,
    alias_columns,
    restore_columns,
    stored,
)
from tarmac.operators.joins import broadcast_if_small, lookup_join
from tarmac.operators.ordered import with_preceding_aggregates, total, with_row_number

# Unlike floating-point sums, decimal sums do not depend on task completion order.
DECIMAL_TYPE = "decimal(24, 6)"
SAMPLING_ORDER = ["ratio", "lot", "size", "row"]


def mix_sources(
    docs: DataFrame,
    size: Column,
    weights: Sequence[float] | DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the number of ``copies`` to emit for each row.

    The total budget is ``share`` times the corpus size, allocated to sources by weight. Each target
    is capped at ``max_copies`` times the source size, and any excess is redistributed. ``weights``
    is either a DataFrame of ``source`` and ``weight``, where missing sources get weight 0, or a
    sequence cycled over the sources in name order, nulls last. Within a source, the probability of
    sampling one extra copy is proportional to ``preference``, or uniform if it is omitted.

    A null source forms its own group, and a null size or preference is treated as 0. Each row is a
    separate document regardless of its id. Sampling randomness depends only on ``doc_id``, size and
    ``seed``, so results are reproducible; ties are broken by input order. Other columns are
    preserved unless they share a name with an output column.
    """
    if share < 0 or max_copies < 1:
        raise ValueError("share must not be negative, and max_copies must be positive")
    df = stash_columns(
        docs,
        source=_source_key(),
        size=greatest(size, lit(0)).cast("long"),
        preference=lit(1) if preference is None else greatest(preference, lit(0)),
        row=monotonically_increasing_id(),
        lot=xxhash64(lit(seed), "doc_id"),
    )
    df = stored(df, bulky=True)
    weighted_size = (col("size") * col("preference")).cast(DECIMAL_TYPE)
    aggregates = alias_columns(source_size=F.sum("size"), mass=F.sum(weighted_size))
    sources = stored(df.groupBy("source").agg(*aggregates))
    sources = stored(
        _with_targets(stored(_with_weights(sources, weights)), share, max_copies)
    )
    sources = stored(
        sources.join(
            _compute_sampling_cutoffs(_with_odds_ratios(df, sources)), "source", "left"
        )
    )
    is_sampled = (col("size") > 0) & is_true(struct(*SAMPLING_ORDER) <= col("cutoff"))
    copies = (col("certain") + is_sampled.cast("int")).cast("int")
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return restore_columns(
        _with_odds_ratios(df, sources), docs, **output_cols, copies=copies
    )


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times, dropping rows where ``copies`` is null or 0."""
    repeated = stash_columns(df, copies=copies).withColumn(
        "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
    )
    return restore_columns(repeated, df)


def _source_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts nulls last."""
    name = col("source").cast("string")
    return struct(*alias_columns(is_null=isnull(name), name=coalesce(name, lit(""))))


def _with_weights(
    sources: DataFrame, weights: Sequence[float] | DataFrame
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key().alias("source")).agg(
            F.sum("weight").alias("weight")
        )
        sources, weight = sources.join(source_weights, "source", "left"), col("weight")
    else:
        sources = with_row_number(sources, [], ["source"], "number")
        weight_array = array(*(lit(float(weight)) for weight in weights))
        weight = get(weight_array, ((col("number") - 1) % len(weights)).cast("int"))
    return sources.withColumn("weight", greatest(weight, lit(0)).cast(DECIMAL_TYPE))


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's ``target`` by water-filling: ``min(cap, level * weight)``.

    Sources saturate in order of ``cap / weight``. Each source yields a candidate level by assuming
    that only the preceding sources are saturated. No candidate exceeds the true level and one
    equals it, so the maximum is used.
    """
    cap = col("source_size") * max_copies
    weight = col("weight").cast("double")
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    aggregates = {"full": total(cap), "spent": total("weight")}
    running_totals = with_preceding_aggregates(
        sources.filter(weight > 0), [], [cap / weight, "source"], **aggregates
    )
    remaining_weight = (lit(total_weight).cast(DECIMAL_TYPE) - col("spent")).cast(
        "double"
    )
    candidate_level = (lit(share * (total_size or 0)) - col("full")) / remaining_weight
    level = running_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn("target", least(cap.cast("double"), weight * level))


def _with_odds_ratios(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add guaranteed copies (``certain``), the source's ``sample_size`` and the odds ``ratio``."""
    size = col("size")
    source_size = col("source_size")
    target = col("target")
    guaranteed_copies = zeroifnull(floor(try_divide(target, source_size)))
    sample_size = target - guaranteed_copies * source_size

    def to_odds(probability: Column) -> Column:
        return try_divide(probability, 1 - probability)

    inclusion_prob = try_divide(
        sample_size * col("preference"), col("mass").cast("double")
    )
    uniform = (shiftrightunsigned(xxhash64("lot", size), 12) + 0.5) / 2**52
    ratio = when(inclusion_prob >= 1, 0.0).otherwise(
        try_divide(to_odds(uniform), to_odds(inclusion_prob))
    )
    ratio = coalesce(ratio, lit(float("inf")))
    joined = lookup_join(df, broadcast_if_small(sources), ["source"], "inner")
    return joined.select(
        "*",
        *alias_columns(certain=guaranteed_copies, sample_size=sample_size, ratio=ratio)
    )


def _compute_sampling_cutoffs(df: DataFrame) -> DataFrame:
    """Return the ``cutoff``, the sort key of the last sampled row, for each sampled source."""
    candidates = df.select("source", "sample_size", *SAMPLING_ORDER)
    ranked = with_preceding_aggregates(
        candidates, ["source"], SAMPLING_ORDER, before=total("size")
    )
    sampled = ranked.filter(col("before") + col("size") / 2 < col("sample_size"))
    return sampled.groupBy("source").agg(F.max(struct(*SAMPLING_ORDER)).alias("cutoff"))
