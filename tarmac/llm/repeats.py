"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A byte is removed if it lies in a *window*, a substring of ``length`` bytes, that also occurs
earlier in the corpus. The LPF of each suffix (Crochemore and Ilie, 2008) identifies such windows.

A corpus-wide suffix array would need one row per byte, so it is built in independent partitions.
The *anchor* of a window is its minimizer, the minimum hash of its fixed-width substrings, so
identical windows have the same anchor. Adjacent windows usually share an anchor and are shuffled
together as a *fragment*. Fragments with a unique anchor contain no repeats; the rest are grouped
by anchor and suffix-sorted. To avoid skew on hot anchors, each task first deduplicates its windows
locally, then repartitions the remainder by a hash of their full content. Only the first copy of a
duplicate text is indexed, since its suffixes are the previous factors of all later copies.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from tarmac.llm.support.arrays import (
    binary_array,
    byte_ngrams,
    bytes_of,
    combine_hashes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    lengths_to_row_indices,
    run_offsets,
    splitmix64,
    string_hashes,
    text_blocks,
    text_slices,
)
from tarmac.llm.support.frames import (
    stash_columns,
    corpus_position,
    digest,
    alias_columns,
    restore_columns,
    stored,
    text_or_empty,
)
from tarmac.llm.support.sharing import HOT_KEY_THRESHOLD, find_shared_keys
from tarmac.operators.joins import lookup_join
from tarmac.runtime.scratch import new_scratch_folder, scope

WINDOWS_PER_FRAGMENT = 64
FRAGMENTS_PER_SORT = 512
WINDOWS_PER_SCAN = 2**16

# A fragment covers `windows` consecutive windows from `start`. Null `bytes` marks them as repeats.
FRAGMENT_SCHEMA = (
    "anchor long, place long, owner long, start long, windows long, bytes binary"
)
SPAN_REMOVAL_SCHEMA = (
    "struct<kept: binary, spans: array<struct<start: long, stop: long>>>"
)


def remove_repeated_substrings(
    docs: DataFrame, length: int = 100, hot_count: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Remove repeats from each ``text``, adding the removed ``spans`` and the ``kept`` bytes.

    Texts are treated as UTF-8 bytes, and null as empty. Occurrences are ordered by ``doc_id``,
    then by start offset. Matches may overlap, never cross documents, and are computed on the
    original input. Spans are maximal (start, stop) ranges in ascending order. They can split a
    multi-byte character, so ``kept`` is binary.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the
    same id and text count as one document and get the same result. Input columns are preserved
    unless an output column has the same name.
    """
    if length < 1:
        raise ValueError("length must be positive")
    text = text_or_empty()
    byte_length = octet_length("text").cast("long")
    df = stash_columns(docs, **corpus_position(), text=text, digest=digest(text))
    folder = new_scratch_folder(docs.sparkSession, "repeats")
    with scope(docs.sparkSession):
        agg_exprs = alias_columns(
            place=F.min("place"), has_copies=F.min("place") < F.max("place")
        )
        deduplicated = (
            df.filter(byte_length >= length).groupBy("owner", "text").agg(*agg_exprs)
        )
        texts = stored(deduplicated.withColumn("digest", digest("text")), bulky=True)
        with_spans = texts.join(
            _find_repeated_spans(texts, length, hot_count), ["place", "owner"], "left"
        )
        affected = with_spans.filter(col("has_copies") | isnotnull("spans"))
        repeats = stored(
            affected.select("digest", "spans", col("place").alias("first")), folder
        )

    full_text_span = array(
        struct(*alias_columns(start=lit(0).cast("long"), stop=byte_length))
    )
    spans = when(col("place") > col("first"), full_text_span).otherwise(col("spans"))
    removal_result = arrow_udf(_remove_spans_in_blocks, SPAN_REMOVAL_SCHEMA)(
        "text", spans
    )
    df = lookup_join(df, repeats, ["digest"]).withColumn("cut", removal_result)
    return restore_columns(df, docs, spans=col("cut.spans"), kept=col("cut.kept"))


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with any earlier-positioned suffix.

    In suffix array order, the best match is the nearest such suffix on either side. Factors
    shorter than ``min_length`` are reported as 0, which prunes the search.
    """
    count, width = suffixes.shape
    suffix_array = np.argsort(suffixes.view(f"S{width}")[:, 0], kind="stable")
    sorted_suffixes = suffixes[suffix_array]
    mismatches = sorted_suffixes[1:] != sorted_suffixes[:-1]
    first_mismatch = mismatches.argmax(axis=1)
    lcp = np.where(
        mismatches[np.arange(count - 1), first_mismatch], first_mismatch, width
    )
    lcp = np.where(lcp >= min_length, lcp, 0).astype(np.int32)

    positions = positions[suffix_array]
    factors = np.empty(count, np.int32)
    factors[suffix_array] = np.maximum(
        _match_with_previous_smaller(positions, lcp),
        _match_with_previous_smaller(positions[::-1], lcp[::-1])[::-1],
    )
    return factors


def _match_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with the nearest preceding suffix of smaller position.

    Uses binary lifting on a sparse table whose level ``k`` holds minima over the last ``2**k``
    suffixes.
    """
    match_lengths = np.insert(lcp, 0, 0)
    levels = [(positions, match_lengths.copy())]
    while levels[-1][1].any():
        step = 2 ** (len(levels) - 1)
        next_level = (
            np.append(v[:step], np.minimum(v[step:], v[:-step])) for v in levels[-1]
        )
        levels.append(tuple(next_level))

    active = np.flatnonzero(match_lengths)
    active_positions = positions[active]
    active_lcp = match_lengths[active]
    candidates = active - 1
    for level, (min_positions, min_lcp) in reversed(list(enumerate(levels))):
        to_advance = np.flatnonzero(min_positions[candidates] >= active_positions)
        active_lcp[to_advance] = np.minimum(
            active_lcp[to_advance], min_lcp[candidates[to_advance]]
        )
        candidates[to_advance] = np.maximum(candidates[to_advance] - 2**level, 0)
    match_lengths[active] = active_lcp
    return match_lengths


def _find_repeated_spans(texts: DataFrame, length: int, hot_count: int) -> DataFrame:
    """Return the unsorted, possibly overlapping ``spans`` of each document that has repeats."""

    def extract_anchors(block: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rows, _, _, anchors = _find_anchor_runs(*bytes_of(block), length)
        return rows, anchors

    texts = texts.select("place", "owner", "text")
    candidates = texts.join(
        find_shared_keys(texts, extract_anchors, hot_count), "owner"
    )
    fragments = candidates.mapInArrow(
        partial(_extract_fragments, length, hot_count), FRAGMENT_SCHEMA
    )
    # Map-side deduplication depends on row order, so materialize it to keep task retries consistent.
    fragments = stored(fragments, bulky=True)
    reduce_side_repeats = (
        fragments.filter(isnotnull("bytes"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_find_repeats_by_anchor, length), FRAGMENT_SCHEMA)
    )
    span = struct("start", (col("start") + col("windows") + (length - 1)).alias("stop"))
    repeats = reduce_side_repeats.union(fragments.filter(isnull("bytes")))
    return repeats.groupBy("place", "owner").agg(collect_set(span).alias("spans"))


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, start in ``data``, size and anchor of each same-anchor window run."""
    change_points, anchors, anchor_hits = _scan_anchors(data, length)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, start_limits]))
    boundaries = boundaries[run_offsets(boundaries)[:-1]]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    anchors = splitmix64(anchors[np.searchsorted(change_points, starts, "right") - 1])

    # A run whose anchor recurs may contain its own repeats. Split it so the anchor counts as shared.
    anchor_recurs = np.searchsorted(anchor_hits, stops) > np.searchsorted(
        anchor_hits, starts, "right"
    )
    sizes = stops - starts
    part_counts = np.maximum(-(-sizes // WINDOWS_PER_FRAGMENT), 1 + anchor_recurs)
    run = lengths_to_row_indices(part_counts)
    part = concat_ranges(0, part_counts)
    part_starts, part_stops = (
        starts[run] + sizes[run] * i // part_counts[run] for i in (part, part + 1)
    )
    return rows[run], part_starts, part_stops - part_starts, anchors[run]


def _scan_anchors(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor change points, the anchor at each, and the windows ending in their anchor."""
    hashes_per_window = min(WINDOWS_PER_FRAGMENT, max(2 * length // 3, 1))
    chunk_results = [(np.empty(0, np.int64),) * 3]
    for start in range(0, len(data) - length + 1, WINDOWS_PER_SCAN):
        chunk = data[start : start + WINDOWS_PER_SCAN + length - 1]
        hashes = _substring_hashes(chunk, length - hashes_per_window + 1)
        min_hashes = _sliding_minimum(hashes, hashes_per_window)
        change_points = run_offsets(min_hashes)[:-1]
        anchor_hits = np.flatnonzero(hashes[hashes_per_window - 1 :] == min_hashes)
        chunk_results.append(
            (start + change_points, min_hashes[change_points], start + anchor_hits)
        )
    change_points, anchors, anchor_hits = map(np.concatenate, zip(*chunk_results))
    run_starts = run_offsets(anchors)[:-1]
    return change_points[run_starts], anchors[run_starts], anchor_hits


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    step = min(width, 8)
    ngram_hashes = splitmix64(byte_ngrams(data, step))
    count = len(data) - width + 1
    offsets = [*range(0, width - step, step), width - step]
    return combine_hashes([ngram_hashes[offset : offset + count] for offset in offsets])


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _extract_fragments(
    length: int, hot_count: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments with a ``shared`` anchor, deduplicating those with hot anchors locally."""
    for block in text_blocks(batches):
        data, offsets = bytes_of(block["text"])
        runs = _find_anchor_runs(data, offsets, length)
        keys, counts = block["shared"].flatten().flatten()
        counts = counts.take(pc.index_in(runs[-1], keys)).fill_null(0).to_numpy()
        rows, starts, window_counts, anchors = (column[counts > 0] for column in runs)
        fragments = pa.record_batch(
            {
                "anchor": anchors,
                "place": block["place"].take(rows),
                "owner": block["owner"].take(rows),
                "start": starts - offsets[rows],
                "windows": window_counts,
                "bytes": _extract_substrings(data, starts, window_counts + length - 1),
            }
        )
        is_hot = counts[counts > 0] > hot_count
        yield fragments.filter(~is_hot)
        for hot_batch in _split_batches([fragments.filter(is_hot).sort_by("anchor")]):
            suffixes, is_repeat = _flag_repeated_windows(hot_batch, length)
            yield _build_repeat_fragments(hot_batch, is_repeat)
            yield _build_window_fragments(hot_batch, suffixes, ~is_repeat)


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    width = sizes.max(initial=1)
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    return binary_array(
        padded[np.arange(width) < sizes[:, None]], lengths_to_offsets(sizes)
    )


def _find_repeats_by_anchor(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats found in fragments sorted by anchor.

    The last anchor may continue into the next batch. Only its fragments that contain a first
    occurrence are carried over.
    """
    carryover = []
    for batch in _split_batches(batches):
        fragments = pa.concat_batches([*carryover, batch])
        _, is_repeat = _flag_repeated_windows(fragments, length)
        yield _build_repeat_fragments(fragments, is_repeat)
        anchors = fragments["anchor"].to_numpy()
        window_counts = fragments["windows"].to_numpy()
        has_first_occurrence = (
            row_sums(~is_repeat, lengths_to_offsets(window_counts)) > 0
        )
        carryover = [fragments.filter(has_first_occurrence & (anchors == anchors[-1]))]


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, FRAGMENTS_PER_SORT):
            yield batch.slice(start, FRAGMENTS_PER_SORT)


def _flag_repeated_windows(
    fragments: pa.RecordBatch, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows in the batch and a mask of those with an earlier occurrence in it."""
    window_counts = fragments["windows"].to_numpy()
    data, offsets = bytes_of(fragments["bytes"])
    suffixes = sliding_window_view(data, length)[
        concat_ranges(offsets[:-1], window_counts)
    ]
    doc_keys = np.column_stack([fragments["place"], fragments["owner"]])
    doc_ranks = np.unique(doc_keys, axis=0, return_inverse=True)[1]
    positions = concat_ranges(
        doc_ranks << 32 | fragments["start"].to_numpy(), window_counts
    )
    return suffixes, longest_previous_factors(suffixes, positions, length) == length


def _build_repeat_fragments(
    fragments: pa.RecordBatch, is_repeat: np.ndarray
) -> pa.RecordBatch:
    """Build a fragment with null ``bytes`` for each run of repeated windows."""
    fragment_indices = lengths_to_row_indices(fragments["windows"].to_numpy())
    boundaries = run_offsets(2 * fragment_indices + is_repeat)
    is_repeat_run = is_repeat[boundaries[:-1]]
    starts = boundaries[:-1][is_repeat_run]
    sizes = np.diff(boundaries)[is_repeat_run]
    return _build_subfragments(
        fragments, starts, sizes, np.zeros_like(sizes), pa.nulls(len(sizes), "binary")
    )


def _build_window_fragments(
    fragments: pa.RecordBatch, suffixes: np.ndarray, mask: np.ndarray
) -> pa.RecordBatch:
    """Build a fragment for each window selected by ``mask``, with its content hash as the anchor."""
    starts = np.flatnonzero(mask)
    contents = binary_array(
        suffixes[starts], np.arange(len(starts) + 1) * suffixes.shape[1]
    )
    return _build_subfragments(
        fragments, starts, np.ones_like(starts), string_hashes(contents), contents
    )


def _build_subfragments(
    fragments: pa.RecordBatch,
    starts: np.ndarray,
    sizes: np.ndarray,
    anchors: np.ndarray,
    contents: pa.Array,
) -> pa.RecordBatch:
    """Build subfragments beginning at ``starts``, which index the batch's flattened windows."""
    offsets = lengths_to_offsets(fragments["windows"].to_numpy())
    parent_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "anchor": anchors,
            "place": fragments["place"].take(parent_indices),
            "owner": fragments["owner"].take(parent_indices),
            "start": fragments["start"].to_numpy()[parent_indices]
            + starts
            - offsets[parent_indices],
            "windows": sizes,
            "bytes": contents,
        }
    )


def _remove_spans_in_blocks(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_spans(texts[block], spans[block]) for block in text_slices(texts)]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove the spans from each text and return the remaining bytes and the merged spans."""
    data, offsets = bytes_of(texts)
    rows = lengths_to_row_indices(spans.value_lengths().fill_null(0).to_numpy())
    # Leave a one-byte gap after each text so spans of adjacent texts are not merged.
    shifts = offsets[rows] + rows
    starts, stops = (
        np.sort(endpoints.to_numpy() + shifts)
        for endpoints in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    rows, shifts = rows[is_new_span], shifts[is_new_span]
    starts = starts[is_new_span] - shifts
    stops = stops[np.roll(is_new_span, -1)] - shifts

    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(offsets[rows] + starts, stops - starts)] = False
    kept_bytes = binary_array(
        data[keep_mask], lengths_to_offsets(row_sums(keep_mask, offsets))
    )
    merged_spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    merged_spans = list_array(
        merged_spans, lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    )
    return pa.StructArray.from_arrays([kept_bytes, merged_spans], ["kept", "spans"])
