"""Tokenize documents into chunks of token ids that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tarmac.llm.support.arrays import (
    binary_array,
    bytes_of,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    text_blocks,
)
from tarmac.llm.support.frames import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
SEGMENTS_PER_CALL = 64

# The flattened token ids of a block of texts, and the start offset of each text.
RaggedIds = tuple[np.ndarray, np.ndarray]

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
WHITESPACE_PREFIX_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def get_default_tokenizer_path() -> Path:
    """Return the path of the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_file: str | Path, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split into chunks of at most ``capacity`` ids.

    Only the first chunk of a document may be shorter. Returns ``doc_id``, the zero-based chunk
    index ``piece``, its ``start`` offset in the document, ``length``, and ``ids`` as little-endian
    uint32 values. Null text is treated as empty and yields only ``end_id``. Each row is a separate
    document, regardless of ``doc_id``. ``tokenizer_file`` is a JSON definition for the
    ``tokenizers`` library and is read on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = docs.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    return texts.mapInArrow(
        partial(
            _tokenize_batches,
            docs.sparkSession.sparkContext.broadcast(definition),
            capacity,
            end_id,
        ),
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary",
    )


def _tokenize_batches(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    token_byte_lengths = _get_token_byte_lengths(tokenizer)
    for batch in batches:
        blocks = list(text_blocks([batch]))
        texts = [block["text"] for block in blocks]
        if token_byte_lengths is None:
            encoded = _encode_full_texts(tokenizer, texts)
        else:
            encoded = _encode_by_segments(tokenizer, token_byte_lengths, texts)
        for block, (ids, offsets) in zip(blocks, encoded):
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_chunks(
                block["doc_id"], terminated_ids, np.diff(offsets) + 1, capacity
            )


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    rows = lengths_to_row_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    stops = doc_lengths[rows] - (chunk_counts[rows] - 1 - chunk_indices) * capacity
    starts = np.maximum(stops - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": stops - starts,
            "ids": binary_array(
                ids, lengths_to_offsets(stops - starts) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id for a plain byte-level BPE, otherwise ``None``.

    With such a tokenizer, no token spans the boundary between a word and the following space.
    """
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
        and not any(
            t.lstrip or t.rstrip or " " in t.content for t in added_tokens.values()
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    for token, token_id in vocabulary.items():
        byte_lengths[token_id] = len(
            token.encode() if token_id in added_tokens else token
        )
    return byte_lengths


def _encode_full_texts(
    tokenizer: Tokenizer, blocks: list[pa.Array]
) -> Iterator[RaggedIds]:
    for texts in blocks:
        ids = [_encode(tokenizer, text.as_py()) for text in texts]
        yield np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )


def _encode_by_segments(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, blocks: list[pa.Array]
) -> Iterator[RaggedIds]:
    """Split texts at word ends and encode each distinct segment once.

    Yields the same ids as ``_encode_full_texts``.
    """
    segments, segment_offsets_by_block = [], []
    for data, offsets in map(bytes_of, blocks):
        is_boundary = _find_word_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments.append(binary_array(data, boundaries))
        segment_offsets_by_block.append(np.searchsorted(boundaries, offsets))
    dict_array = pa.chunked_array(segments).dictionary_encode().combine_chunks()
    encoded = _encode_segments(tokenizer, token_byte_lengths, dict_array.dictionary)

    for start, segment_offsets in zip(
        lengths_to_offsets(list(map(len, segments))), segment_offsets_by_block
    ):
        ids_by_segment = encoded.take(
            dict_array.indices.slice(start, segment_offsets[-1])
        )
        yield ids_by_segment.flatten().to_numpy(), ids_by_segment.offsets.to_numpy()[
            segment_offsets
        ]


def _encode_segments(
    tokenizer: Tokenizer, token_byte_lengths: np.ndarray, segments: pa.Array
) -> pa.Array:
    """Return each segment's token ids, batching adjacent segments whose boundary is a word end."""
    data, offsets = bytes_of(segments)
    is_batch_start = ~_find_word_ends(data)[offsets]
    is_batch_start[::SEGMENTS_PER_CALL] = True
    texts = (
        data[start:stop].tobytes().decode()
        for start, stop in pairwise(offsets[is_batch_start])
    )
    ids = np.concatenate(
        [np.empty(0, TOKEN_ID_DTYPE), *(_encode(tokenizer, text) for text in texts)]
    )
    return list_array(
        ids, np.searchsorted(lengths_to_offsets(token_byte_lengths[ids]), offsets)
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets guaranteed to lie between a word and a following space."""
    may_be_whitespace = np.isin(np.arange(256), WHITESPACE_PREFIX_BYTES)[data[:-2]]
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[2:-1] = (
        (data[2:] == ord(" ")) & (data[1:-1] > ord(" ")) & ~may_be_whitespace
    )
    return is_word_end


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        TOKEN_ID_DTYPE,
    )
