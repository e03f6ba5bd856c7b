"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are interleaved by slot, so a few lookups and a bitwise AND give a mask of every
language containing an n-gram. The language with the most hits, corrected for expected false
positives, is predicted.

Rare n-grams are not pruned, since they make up most of a text written in a large alphabet. Instead,
the filters are split into as many equal-sized partitions as the language with the most distinct
n-grams requires.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    lit,
    make_valid_utf8,
    pmod,
)

from tarmac.llm.support.arrays import (
    bytes_of,
    lengths_to_offsets,
    row_sums,
    splitmix64,
    text_blocks,
)
from tarmac.llm.support.frames import (
    stash_columns,
    alias_columns,
    apply_text_udf,
    restore_columns,
    stored,
    text_or_empty,
)
from tarmac.llm.support.words import Words
from tarmac.runtime.scratch import scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Three 21-bit slot indices are extracted from one 64-bit hash. Each filter partition takes 256 KB
# and has a 3% false positive rate at NGRAMS_PER_PART entries.
NUM_HASHES = 3
SLOT_BITS = 21
NGRAMS_PER_PART = 2**18
MAX_LANGUAGES = 512

# An n-gram is added to a language's filter unless its relative frequency in another language is
# more than RIVAL_FACTOR times as high.
RIVAL_FACTOR = 8


@dataclass(frozen=True)
class LanguageFilters:
    """Fitted Bloom filters. ``masks`` has one row per slot and one bit per ``languages`` entry."""

    languages: list[str]
    masks: Broadcast
    false_positive_rates: np.ndarray

    def guess(self) -> Column:
        """Predict the language of the ``text`` column as a struct of ``lang_pred`` and ``score``.

        The score, from 0 to 1, estimates the fraction of the text's n-grams known for the language.
        Ties go to the language with more training text. A text that is null or has no letters gets
        ``und`` with score 0, as does every text if no languages were fitted.
        """
        text = make_valid_utf8(text_or_empty())
        return apply_text_udf(
            self._guess, text, "struct<lang_pred: string, score: double>"
        )

    def _guess(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of(texts)
        mask_table = self.masks.value
        num_parts = len(mask_table) >> SLOT_BITS
        ngram_counts = np.zeros(len(words.vocabulary), np.int64)
        masks_by_length = []
        for ngrams, ngrams_per_word in _hash_ngrams(words.vocabulary):
            masks = reduce(
                and_,
                (mask_table.take(slots, axis=0) for slots in _slots(ngrams, num_parts)),
            )
            masks_by_length.append((masks, lengths_to_offsets(ngrams_per_word)))
            ngram_counts += ngrams_per_word

        ngrams_per_text = np.maximum(words.totals(ngram_counts), 1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_langs = np.full(len(texts), len(self.languages))
        best_scores = np.full(len(texts), -np.inf)
        for lang_idx, fp_rate in enumerate(self.false_positive_rates):
            byte, bit = divmod(lang_idx, 8)
            hits = sum(
                row_sums(masks[:, byte] >> bit & 1, offsets)
                for masks, offsets in masks_by_length
            )
            scores = (words.totals(hits) / ngrams_per_text - fp_rate) / (1 - fp_rate)
            is_better = has_letter & (scores > best_scores)
            best_langs[is_better], best_scores[is_better] = lang_idx, scores[is_better]
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_langs)
        return pa.StructArray.from_arrays(
            [predictions, best_scores.clip(0, 1)], ["lang_pred", "score"]
        )


def fit_language_filters(docs: DataFrame) -> LanguageFilters:
    """Fit filters on the full ``text`` of every row with a non-null ``lang``, including duplicates.

    Labels are assumed correct: every n-gram in a text is attributed to its labelled language. For
    every eight languages, the filters take about 8 bytes per distinct n-gram in the language that
    has the most.
    """
    spark = docs.sparkSession
    labelled = docs.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    )
    with scope(spark):
        counts = labelled.dropna().mapInArrow(
            _count_ngrams, "lang string, gram long, count long"
        )
        counts = stored(
            counts.groupBy("gram", "lang").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("lang").agg(
            *alias_columns(total=F.sum("count"), grams=count("*"))
        )
        totals = (
            totals.orderBy(desc("total"), "lang").limit(MAX_LANGUAGES + 1).toArrow()
        )
        if totals.num_rows > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

        # Use an odd count so an n-gram's partition is independent of the bits that pick its slots.
        num_parts = (
            -(-max(totals["grams"].to_pylist(), default=0) // NGRAMS_PER_PART) | 1
        )
        relative_freq = col("count") / col("total")
        filter_parts = (
            counts.join(broadcast(spark.createDataFrame(totals)), "lang")
            .withColumn(
                "highest", F.max(relative_freq).over(Window.partitionBy("gram"))
            )
            .filter(relative_freq * RIVAL_FACTOR >= col("highest"))
            .select("lang", "gram", pmod("gram", lit(num_parts)).alias("part"))
            .groupBy("lang", "part")
            .applyInArrow(_build_filter_part, "lang string, part long, bits binary")
            .collect()
        )

    languages = totals["lang"].to_pylist()
    masks = np.zeros((num_parts << SLOT_BITS, -(-len(languages) // 8)), np.uint8)
    fp_rates = np.zeros(len(languages))
    for language, part, packed in filter_parts:
        lang_idx = languages.index(language)
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        masks[part << SLOT_BITS : (part + 1) << SLOT_BITS, lang_idx // 8] |= (
            bits << lang_idx % 8
        )
        fp_rates[lang_idx] += bits.mean() ** NUM_HASHES / num_parts
    return LanguageFilters(languages, spark.sparkContext.broadcast(masks), fp_rates)


def filter_by_language_score(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.65
) -> DataFrame:
    """Keep the rows, unchanged, whose detected language scores at least ``min_score``."""
    rows = stash_columns(docs, guess=filters.guess())
    is_confident = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= min_score
    )
    return restore_columns(rows.filter(is_confident), docs)


def _hash_ngrams(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes of all words and the count per word, for each n-gram length.

    N-grams are extracted from each run of letters, lowercased and padded with a space on each side.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "  ")
    padded = pc.binary_join_element_wise("", letters.cast("string"), "", " ")
    code_points = np.frombuffer(
        bytes_of(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    is_letter = code_points != ord(" ")

    hashes = np.zeros(len(code_points), np.int64)
    is_ngram_start = is_letter
    for last_idx in range(MAX_NGRAM_LENGTH):
        hashes = splitmix64(hashes + np.roll(code_points, -last_idx))
        # Only the first and last characters may be spaces, and at least one must be a letter in
        # n-grams that have no other characters.
        if last_idx == 1:
            is_ngram_start = is_letter | np.roll(is_letter, -1)
        elif last_idx > 1:
            is_ngram_start = is_ngram_start & np.roll(is_letter, 1 - last_idx)
        yield hashes[is_ngram_start], row_sums(is_ngram_start, offsets)


def _slots(ngrams: np.ndarray, num_parts: int = 1) -> Iterator[np.ndarray]:
    """Yield slot indices for each hash function. An n-gram's slots are all in one partition."""
    part_offsets = (ngrams % num_parts) << SLOT_BITS
    for hash_idx in range(NUM_HASHES):
        yield part_offsets + ((ngrams >> SLOT_BITS * hash_idx) & (2**SLOT_BITS - 1))


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        for language in pc.unique(block["lang"]):
            words = Words.of(block["text"].filter(pc.equal(block["lang"], language)))
            frequencies = words.frequencies
            for ngrams, ngrams_per_word in _hash_ngrams(words.vocabulary):
                encoded = pa.array(ngrams).dictionary_encode()
                counts = np.bincount(
                    encoded.indices.to_numpy(), np.repeat(frequencies, ngrams_per_word)
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "gram": encoded.dictionary,
                        "count": counts.astype(np.int64),
                    }
                )


def _build_filter_part(members: pa.Table) -> pa.Table:
    bits = np.zeros(2**SLOT_BITS, bool)
    for slots in _slots(members["gram"].to_numpy()):
        bits[slots] = True
    packed = np.packbits(bits).tobytes()
    return members.select(["lang", "part"])[:1].append_column("bits", [[packed]])
