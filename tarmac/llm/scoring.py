"""Text scoring with a context-tree language model and a unigram baseline.

Both models use the same tokens: the ASCII-lowercased words of a text, followed by an end token.
The model tables grow with the corpus and stay distributed. The most frequent entries are broadcast,
which scores nearly all tokens without a shuffle and removes the hot keys from the remaining join.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from tarmac.llm.context_tree import compute_code_lengths
from tarmac.llm.support.arrays import (
    byte_ngrams,
    bytes_of,
    list_array,
    lengths_to_offsets,
    row_sums,
    run_offsets,
    text_blocks,
)
from tarmac.llm.support.frames import (
    collect_most_frequent,
    alias_columns,
    stored,
    text_or_empty,
)
from tarmac.llm.support.words import Words
from tarmac.operators.joins import lookup_join
from tarmac.runtime.scratch import new_scratch_folder, scope

END_TOKEN = b"\n"
SMOOTHING = 0.1
MAX_BROADCAST_ENTRIES = 2**19
MAX_BROADCAST_TOKEN_LENGTH = 64

# Small blocks keep scoring within the CPU cache.
SCORING_BLOCK_BYTES = 2**20


def score_texts(
    docs: DataFrame,
    held_out: Column,
    depth: int = 5,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on the rows of ``docs`` that are not ``held_out``, then score every row.

    Returns ``doc_id``, ``held_out`` and

    - ``score``: log10 probability of the space-joined tokens under context-tree weighting with
      ``depth`` bytes of context; ``bits_per_byte`` expresses it as a code length;
    - ``base_score``: log10 probability under a unigram model with additive smoothing of 0.1;
    - ``n_tokens`` and ``n_known``: the text's total and in-vocabulary token counts;
    - ``train_tokens``: the number of tokens in the training set.

    A null text is treated as empty, so it has only the end token. A null ``held_out`` counts as
    true. Duplicate rows each count in training and scoring. Without training data, a byte costs
    8 bits.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", coalesce(held_out, lit(True)), text_or_empty())
    texts = texts.toDF("doc_id", "held_out", "text")
    folder = new_scratch_folder(spark, "scores")
    with scope(spark):
        train_df = texts.where(~col("held_out")).select("text")
        token_counts = stored(
            _sum_counts(train_df.mapInArrow(_count_tokens, "token binary, count long"))
        )
        ngram_counts = _sum_counts(
            texts.mapInArrow(partial(_count_ngrams, depth), "gram long, count long")
        )
        ngram_costs = stored(compute_code_lengths(ngram_counts, depth))
        sums = _sum_scores_per_text(
            texts, token_counts, ngram_costs, depth, broadcast_entries
        )

        total_tokens, vocab_size = token_counts.agg(
            zeroifnull(F.sum("count")), count("*")
        ).first()
        oov_log_prob = log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
        score_columns = alias_columns(
            train_tokens=lit(total_tokens).cast("long"),
            base_score=col("n_tokens") * oov_log_prob + col("gain"),
            score=col("bits") * -log10(2),
            bits_per_byte=col("bits") / col("n_bytes"),
        )
        return stored(
            sums.select("doc_id", "held_out", "n_tokens", "n_known", *score_columns),
            folder,
        )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.columns[0]).agg(F.sum("count").alias("count"))


def _sum_scores_per_text(
    texts: DataFrame,
    token_counts: DataFrame,
    ngram_costs: DataFrame,
    depth: int,
    broadcast_entries: int,
) -> DataFrame:
    """Sum each text's ``bits`` and its log-probability ``gain`` over out-of-vocabulary tokens."""
    short_tokens = token_counts.where(length("token") <= MAX_BROADCAST_TOKEN_LENGTH)
    frequent = texts.sparkSession.sparkContext.broadcast(
        [
            collect_most_frequent(df, broadcast_entries).sort_by("count")
            for df in (short_tokens, ngram_costs)
        ]
    )
    partial_sums = texts.mapInArrow(
        partial(_sum_frequent_scores, frequent, depth),
        f"doc_id {texts.dtypes[0][1]}, held_out boolean, n_tokens long, n_bytes long, n_known long,"
        " gain double, bits double, tokens array<binary>, grams array<long>",
    )
    sums = stored(
        partial_sums.withColumn("row", monotonically_increasing_id()), bulky=True
    )
    frequent.destroy()

    def aggregate_rare_keys(
        key: str, lookup_df: DataFrame, **agg_exprs: Column
    ) -> DataFrame:
        keys = sums.select("row", explode(f"{key}s").alias(key))
        return (
            lookup_join(keys, lookup_df, [key], "inner")
            .groupBy("row")
            .agg(*alias_columns(**agg_exprs))
        )

    gain = F.log10(1 + col("count") / SMOOTHING)
    rare_tokens = aggregate_rare_keys(
        "token", token_counts, more_n_known=count("*"), more_gain=F.sum(gain)
    )
    rare_ngrams = aggregate_rare_keys("gram", ngram_costs, more_bits=F.sum("bits"))
    totals = {
        name: col(name) + zeroifnull(f"more_{name}")
        for name in ("n_known", "gain", "bits")
    }
    return (
        sums.join(rare_tokens, "row", "left")
        .join(rare_ngrams, "row", "left")
        .withColumns(totals)
    )


def _tokenise(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    vocabulary = pa.concat_arrays(
        [words.vocabulary.cast("binary"), pa.array([END_TOKEN])]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
    return Words(vocabulary, codes, lengths_to_offsets(words.counts + 1))


def _extract_ngrams(tokens: Words, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the joined tokens, along with row offsets.

    Each text is left-padded with end tokens.
    """
    joined = pc.binary_join(
        list_array(tokens.vocabulary.take(tokens.codes), tokens.offsets), b" "
    )
    data, offsets = bytes_of(
        pc.binary_join_element_wise(END_TOKEN * depth, joined, b"")
    )
    is_within_text = np.ones(len(data) - depth, bool)
    is_within_text[offsets[1:-1, None] - np.arange(1, depth + 1)] = False
    return byte_ngrams(data, depth + 1)[is_within_text], lengths_to_offsets(
        np.diff(offsets) - depth
    )


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        tokens = _tokenise(block["text"])
        yield pa.record_batch({"token": tokens.vocabulary, "count": tokens.frequencies})


def _count_ngrams(
    depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count n-grams per block. Held-out n-grams are emitted with count 0 so they still get a cost."""
    for block in text_blocks(batches):
        for weight, mask in enumerate(
            [block["held_out"], pc.invert(block["held_out"])]
        ):
            if mask.true_count:
                ngrams, _ = _extract_ngrams(
                    _tokenise(block["text"].filter(mask)), depth
                )
                ngrams.sort()
                boundaries = run_offsets(ngrams)
                yield pa.record_batch(
                    {
                        "gram": ngrams[boundaries[:-1]],
                        "count": weight * np.diff(boundaries),
                    }
                )


def _sum_frequent_scores(
    frequent: Broadcast, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each text's scores for broadcast tokens and n-grams, and list the rest for a later join."""
    token_table, ngram_table = frequent.value
    ngram_lookup = _CachedIndex(ngram_table["gram"].to_numpy())
    # Missing keys have index -1, which selects the appended 0.
    gains = np.append(np.log10(1 + token_table["count"].to_numpy() / SMOOTHING), 0.0)
    costs = np.append(ngram_table["bits"].to_numpy(), 0.0)
    for block in text_blocks(batches, SCORING_BLOCK_BYTES):
        tokens = _tokenise(block["text"])
        ngrams, offsets = _extract_ngrams(tokens, depth)
        token_indices = _find_indices(tokens.vocabulary, token_table["token"])[
            tokens.codes
        ]
        ngram_indices = ngram_lookup.places(ngrams)
        token_misses, token_offsets = _find_missing(token_indices, tokens.offsets)
        ngram_misses, ngram_offsets = _find_missing(ngram_indices, offsets)
        rare_tokens = tokens.vocabulary.take(tokens.codes[token_misses])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": tokens.counts,
                "n_bytes": np.diff(offsets),
                "n_known": tokens.counts - np.diff(token_offsets),
                "gain": row_sums(gains[token_indices], tokens.offsets),
                "bits": row_sums(costs[ngram_indices], offsets),
                "tokens": list_array(rare_tokens, token_offsets),
                "grams": list_array(ngrams[ngram_misses], ngram_offsets),
            }
        )


def _find_indices(keys: pa.Array, lookup_keys: pa.ChunkedArray) -> np.ndarray:
    """Return the indices of a small set of distinct ``keys`` in ``lookup_keys``; -1 if missing."""
    indices = np.full(len(keys) + 1, -1, np.int32)
    indices[pc.index_in(lookup_keys, keys).fill_null(len(keys)).to_numpy()] = np.arange(
        len(lookup_keys)
    )
    return indices[:-1]


def _find_missing(
    indices: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of lookup misses and the offsets that group them by row."""
    misses = np.flatnonzero(indices < 0)
    return misses, np.searchsorted(misses, offsets)


class _CachedIndex:
    """An integer index with a direct-mapped cache. On collision, later keys evict earlier ones."""

    SLOT_BITS = 21
    GOLDEN_RATIO = 0x9E3779B97F4A7C15

    def __init__(self, keys: np.ndarray):
        self._index = pd.Index(keys)
        self._keys = np.append(keys, 0)
        self._cache = np.full(2**self.SLOT_BITS, -1, np.int32)
        self._cache[self._slots(keys)] = np.arange(len(keys))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        indices = self._cache.take(self._slots(keys))
        misses = np.flatnonzero(self._keys.take(indices) != keys)
        indices[misses] = self._index.get_indexer(keys[misses])
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * self.GOLDEN_RATIO >> 64 - self.SLOT_BITS).view(
            np.int64
        )
