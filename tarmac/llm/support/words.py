"""Word splitting and shingling. A word is a sequence of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from tarmac.llm.support.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    run_offsets,
    splitmix64,
    string_hashes,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block of texts, so each distinct word is processed once."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words and dictionary-encode them. ``texts`` must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        counts = row_sums(
            is_word, lengths_to_offsets(token_lists.value_lengths().to_numpy())
        )
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def frequencies(self) -> np.ndarray:
        """The number of occurrences of each vocabulary word."""
        return np.bincount(self.codes, minlength=len(self.vocabulary))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary word, over the words of each text."""
        return row_sums(values[self.codes], self.offsets)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and 64-bit hashes for each text's distinct ``width``-word shingles.

        A text with fewer than ``width`` words yields one shingle; a text with no words yields none.
        """
        counts = self.counts
        starts = lengths_to_offsets(counts + width)
        padded = np.zeros(starts[-1] + width, np.int64)
        padded[concat_ranges(starts[:-1], counts)] = string_hashes(self.vocabulary)[
            self.codes
        ]
        window_hashes = combine_hashes(
            [padded[shift : shift + starts[-1]] for shift in range(width)]
        )

        shingle_counts = np.maximum(counts - width + 1, counts > 0)
        rows = lengths_to_row_indices(shingle_counts)
        hashes = splitmix64(window_hashes[concat_ranges(starts[:-1], shingle_counts)])
        dedup_keys = hashes + rows
        order = np.argsort(dedup_keys)
        distinct_indices = order[run_offsets(dedup_keys[order])[:-1]]
        return rows[distinct_indices], hashes[distinct_indices]
