"""Deduplicate substrings across documents with a depth-limited suffix sort, keeping the earliest document's copy.

Two suffixes start with the same ``length``-byte window if and only if they are still tied after a
most-significant-digit radix sort over that many bytes, so the sort stops at that depth.

Shuffling every suffix would move ``length`` times the corpus size. Instead, each window is bucketed by its anchor
(minimizer), the substring with the lowest hash (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). Equal windows have equal anchors, and adjacent windows usually share one, so they are shuffled
together as a single text segment. Hashes are only used for partitioning: matches always compare the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.names import column
from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    to_list_array,
    mix64,
    lengths_to_run_ids,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from tallyhouse.llm.buckets import Buckets, KeyedBatches, KeyShard, SizingConfig
from tallyhouse.llm.expressions import complement_spans, extract_substrings
from tallyhouse.llm.frames import stored, text_or_empty, with_lookup_fields

SPANS_TYPE = "array<struct<start:int,end:int>>"

# Approximate chunk size for segmenting texts and sorting segments.
CHUNK_BYTES = 1 << 20

# Maximum bytes per batch of copied segments. Repetitive text produces segments totalling many times its own size.
PORTION_BYTES = 8 << 20

# Approximate number of windows sorted per batch. A single anchor can have millions of windows.
PORTION_WINDOWS = 1 << 18


def remove_duplicate_substrings(
    documents: DataFrame,
    length: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    sizing: SizingConfig = SizingConfig(),
) -> DataFrame:
    """Remove every window of ``length`` UTF-8 bytes that also occurs in a document with a smaller integer id.

    Adds or replaces three columns: ``removed``, the maximal spans of removed bytes; ``kept_bytes``, the remaining
    bytes; and ``kept_text``, the remaining text with partially removed characters dropped.

    Windows are matched against the original input and never cross document boundaries. Null text is treated as empty.
    Rows with the same id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Long texts are checked in full, and an empty input returns no rows.
    """
    if length < 1:
        raise ValueError("A window holds at least one byte.")
    text = text_or_empty(text_column).cast("binary")
    join_keys = {"id": column(id_column).cast("long"), "version": F.hash(text)}
    texts_df = (
        documents.select(*join_keys.values(), text)
        .toDF(*join_keys, "text")
        .where("id IS NOT NULL")
    )

    # Sort so that a retried task resolves the same segments map-side.
    buckets = Buckets(texts_df.sortWithinPartitions(*join_keys), sizing)
    skewed_keys, _ = buckets.heavy_keys(
        partial(_anchor_keys, length), bytes_per_record=_anchor_width(length)
    )
    map_fn = partial(_emit_keyed_segments, length, skewed_keys)
    reduce_fn = partial(_find_bucket_duplicates, length)
    duplicates_df = buckets.exchange(
        map_fn, gather=reduce_fn, schema="id long, version int, range long"
    )
    ranges_df = (
        duplicates_df.repartition(*join_keys)
        .groupBy(*join_keys)
        .agg(F.collect_list("range").alias("ranges"))
    )
    spans_df = stored(
        ranges_df.select(
            *join_keys, F.arrow_udf(_merge_ranges, SPANS_TYPE)("ranges").alias("spans")
        )
    )
    return with_lookup_fields(
        documents,
        spans_df,
        join_keys,
        lambda match: _remove_spans(text, F.coalesce(match["spans"], F.array())),
    )


def _remove_spans(text: Column, removed: Column) -> Column:
    def trim_partial_chars(fragment: Column) -> Column:
        return F.coalesce(
            F.try_validate_utf8(fragment),
            F.btrim(F.make_valid_utf8(fragment), F.lit("\ufffd")),
        )

    fragments = extract_substrings(
        text, complement_spans(removed, F.length(text))
    ).cast("array<string>")
    return F.struct(
        removed.alias("removed"),
        F.concat_ws("", fragments).cast("binary").alias("kept_bytes"),
        F.concat_ws("", F.transform(fragments, trim_partial_chars)).alias("kept_text"),
    )


class SortKeyReader:
    """Reads up to eight bytes at arbitrary offsets as integer sort keys that preserve lexicographic order."""

    def __init__(self, data: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._words = np.ndarray(len(data) + 1, ">u8", padded, strides=1)

    def read(self, starts: np.ndarray | slice, depth: int, width: int) -> np.ndarray:
        return self._words[depth:][starts] >> np.uint64(64 - 8 * width)

    def hashes(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        hashes = np.uint64(length)
        for depth in range(0, length, 8):
            hashes = mix64(hashes ^ self.read(starts, depth, min(8, length - depth)))
        return hashes


def sort_suffixes(
    reader: SortKeyReader, starts: np.ndarray, ids: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort suffixes by their first ``length`` bytes, keeping those that match a suffix of another document.

    Returns their indices into ``starts``, in suffix order, and the minimum id in each one's group. Each pass sorts the
    groups by as many further bytes as fit alongside the group id in a 64-bit key, then drops singleton groups.
    """
    indices = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    depth = 0
    while depth < length and len(indices):
        width = min((63 - int(group_ids[-1]).bit_length()) // 8, length - depth)
        keys = group_ids << np.uint64(8 * width) | reader.read(
            starts[indices], depth, width
        )
        order = np.argsort(keys, kind="stable" if depth else None)
        is_group_start = run_start_mask(keys[order])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        indices = indices[order[is_tied]]
        group_ids = np.cumsum(is_group_start[is_tied], dtype=np.uint64)
        depth = depth + width

    group_starts, group_sizes = find_runs(group_ids)
    min_ids = np.minimum.reduceat(ids[indices], group_starts)
    is_shared = min_ids < np.maximum.reduceat(ids[indices], group_starts)
    return indices[np.repeat(is_shared, group_sizes)], np.repeat(
        min_ids[is_shared], group_sizes[is_shared]
    )


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. ``start`` and ``anchor`` are offsets into a text chunk."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    key: np.ndarray

    def only(self, wanted: np.ndarray) -> "Segments":
        return Segments(*(field[wanted] for field in self))


def _anchor_width(length: int) -> int:
    return max(1, length // 3)


def _iter_chunks(
    texts: pa.Array, length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield overlapping chunks of the concatenated texts with chunk-relative text offsets. Each window appears once."""
    data, offsets = to_byte_buffer(texts)
    for chunk_start in range(0, len(data) - length + 1, CHUNK_BYTES):
        yield data[
            chunk_start : chunk_start + CHUNK_BYTES + length - 1
        ], offsets - chunk_start


def _build_segments(chunk: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    width = _anchor_width(length)
    position_mask = np.uint64(0xFFFFFFFF)
    hashes = SortKeyReader(chunk).hashes(slice(len(chunk) - width + 1), width)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step

    # Also split segments where windows start or stop crossing a text boundary, and drop the windows that cross one.
    is_segment_start = run_start_mask(minimizers)
    boundaries = np.concatenate([offsets, offsets - length + 1])
    is_segment_start[
        boundaries[(boundaries >= 0) & (boundaries < len(is_segment_start))]
    ] = True
    starts = np.flatnonzero(is_segment_start)
    in_bounds = starts + length <= offsets[np.searchsorted(offsets, starts, "right")]
    starts, window_counts = (
        starts[in_bounds],
        np.diff(starts, append=len(is_segment_start))[in_bounds],
    )
    anchors = (minimizers[starts] & position_mask).astype(np.int64)
    return Segments(starts, window_counts, anchors, hashes[anchors])


def _anchor_keys(length: int, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (
        _build_segments(chunk, offsets, length).key
        for chunk, offsets in _iter_chunks(batch["text"], length)
    )


def _split_skewed_segments(
    segments: Segments, heavy: np.ndarray, chunk: np.ndarray, length: int
) -> Segments:
    """Split segments with a skewed anchor key into single-window segments, keyed by a hash of the whole window."""
    is_skewed = np.isin(segments.key, heavy)
    starts = concat_ranges(segments.start[is_skewed], segments.windows[is_skewed])
    anchors = np.repeat(segments.anchor[is_skewed], segments.windows[is_skewed])
    split_segments = Segments(
        starts,
        np.ones_like(starts),
        anchors,
        SortKeyReader(chunk).hashes(starts, length),
    )
    return Segments(
        *(
            np.concatenate([field[~is_skewed], split_field])
            for field, split_field in zip(segments, split_segments)
        )
    )


def _emit_keyed_segments(
    length: int, heavy: np.ndarray, share: KeyShard, batch: pa.RecordBatch
) -> KeyedBatches:
    """Yield shuffle keys and records for the batch's segments that belong to the given key shard."""
    for chunk, offsets in _iter_chunks(batch["text"], length):
        segments = _split_skewed_segments(
            _build_segments(chunk, offsets, length), heavy, chunk, length
        )
        segments = segments.only(share.holds(segments.key))
        for segment_batch in _batch_segments(segments, length):
            yield _build_shuffle_records(segment_batch, chunk, offsets, batch, length)


def _batch_segments(segments: Segments, length: int) -> Iterator[Segments]:
    """Split segments into size-bounded batches, keeping identical segments together where they fit."""
    batch_size = max(PORTION_BYTES // (2 * length), 1)
    order = (
        np.argsort(segments.key)
        if len(segments.key) > batch_size
        else np.arange(len(segments.key))
    )
    return (
        segments.only(order[start : start + batch_size])
        for start in range(0, len(order), batch_size)
    )


def _build_shuffle_records(
    segments: Segments,
    chunk: np.ndarray,
    offsets: np.ndarray,
    batch: pa.RecordBatch,
    length: int,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Build shuffle keys and records for segments, deduplicating map-side so frequent passages do not cause skew.

    A segment that matches one from an earlier document in ``segments`` is a known duplicate. It is shuffled without
    its bytes and keyed by document id. A segment repeated within one text is emitted once, with the relative offsets
    of its repeats in ``echoes``.
    """
    row_indices = np.searchsorted(offsets, segments.start, "right") - 1
    ids = batch["id"].to_numpy()[row_indices]
    texts = _copy_byte_ranges(chunk, segments.start, segments.windows + length - 1)
    codes = texts.dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(codes), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    is_duplicate = ids > min_ids[codes]
    records = {
        "id": ids,
        "version": batch["version"].take(row_indices),
        "start": (segments.start - offsets[row_indices]).astype(np.int32),
        "windows": segments.windows.astype(np.min_scalar_type(length)),
        "anchor": (segments.anchor - segments.start).astype(np.min_scalar_type(length)),
        "text": pc.if_else(is_duplicate, b"", texts),
    }

    order = np.argsort(codes.astype(np.int64) << 32 | segments.start, kind="stable")
    run_starts, run_lengths = find_runs(codes[order], row_indices[order])
    first_indices = order[run_starts]
    distances = segments.start[order] - np.repeat(
        segments.start[first_indices], run_lengths
    )
    repeat_offsets = to_list_array(
        distances[distances > 0].astype(np.int32), run_lengths - 1
    )
    keys = np.where(is_duplicate, ids.view(np.uint64), segments.key)
    return keys[first_indices], pa.record_batch(records).take(
        first_indices
    ).append_column("echoes", repeat_offsets)


def _copy_byte_ranges(
    chunk: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Copy short byte ranges from a chunk without building a per-byte index."""
    max_size = sizes.max()
    padded = np.lib.stride_tricks.sliding_window_view(
        np.pad(chunk, (0, max_size)), max_size
    )[starts]
    buffers = [
        lengths_to_offsets(sizes).astype(np.int32),
        padded[np.arange(max_size) < sizes[:, None]],
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, *map(pa.py_buffer, buffers)]
    )


def _find_bucket_duplicates(
    length: int, bucket: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate byte ranges in one bucket. Segments are chunked by anchor and each chunk sorted separately."""
    data, offsets = to_byte_buffer(bucket["text"])
    known_duplicates = bucket.filter(np.diff(offsets) == 0)
    unresolved_indices = np.flatnonzero(np.diff(offsets))
    yield _windows_to_byte_ranges(
        known_duplicates, 0, known_duplicates["windows"].to_numpy(), length
    )

    anchors = (offsets[:-1] + bucket["anchor"].to_numpy())[unresolved_indices]
    n_chunks = len(data) // CHUNK_BYTES + 1
    hashes = np.zeros(len(anchors), np.uint64)
    for byte_index in range(_anchor_width(length)):
        hashes = hashes * np.uint64(257) + data[anchors + byte_index]
    chunk_ids = mix64(hashes) % np.uint64(n_chunks)
    for chunk_id in range(n_chunks):
        yield _find_duplicate_ranges(
            bucket.take(unresolved_indices[chunk_ids == chunk_id]), length
        )


def _find_duplicate_ranges(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = to_byte_buffer(segments["text"])
    reader = SortKeyReader(data)
    ids = segments["id"].to_numpy()
    candidates = _find_candidate_segments(
        reader, offsets, offsets[:-1] + segments["anchor"].to_numpy(), ids, length
    )
    window_counts = segments["windows"].to_numpy()[candidates].astype(np.int64)

    # One flag per window, plus a sentinel before each segment and after the last, so runs never cross segments.
    flag_offsets = offsets + np.arange(len(offsets)) + 1
    is_duplicate = np.zeros(flag_offsets[-1], bool)
    for starts, segment_indices in _batch_windows(
        reader, offsets, candidates, window_counts, length
    ):
        match_indices, min_ids = sort_suffixes(
            reader, starts, ids[segment_indices], length
        )
        duplicate_indices = match_indices[ids[segment_indices[match_indices]] > min_ids]
        is_duplicate[
            starts[duplicate_indices] + segment_indices[duplicate_indices] + 1
        ] = True
    run_starts, run_ends = (np.flatnonzero(np.diff(is_duplicate)) + 1).reshape(-1, 2).T
    segment_indices = np.searchsorted(flag_offsets, run_starts, "right") - 1
    return _windows_to_byte_ranges(
        segments.take(segment_indices),
        run_starts - flag_offsets[segment_indices],
        run_ends - run_starts,
        length,
    )


def _batch_windows(
    reader: SortKeyReader,
    offsets: np.ndarray,
    candidates: np.ndarray,
    windows: np.ndarray,
    length: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start offsets and segment indices of candidate windows, batched so equal windows stay together."""
    n_batches = int(windows.sum()) // PORTION_WINDOWS + 1
    if n_batches == 1:
        yield concat_ranges(offsets[candidates], windows), np.repeat(
            candidates, windows
        )
        return
    batch_ids = np.full(offsets[-1], n_batches, np.min_scalar_type(n_batches))
    for indices in np.array_split(np.arange(len(candidates)), n_batches):
        starts = concat_ranges(offsets[candidates[indices]], windows[indices])
        batch_ids[starts] = reader.hashes(starts, length) % np.uint64(n_batches)
    for batch_id in range(n_batches):
        starts = np.flatnonzero(batch_ids == batch_id)
        yield starts, np.searchsorted(offsets, starts, "right") - 1


def _windows_to_byte_ranges(
    segments: pa.RecordBatch, first: np.ndarray | int, counts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return the byte ranges covered by ``counts`` windows from index ``first``, for each segment and its repeats."""
    segment_indices = lengths_to_run_ids(
        segments["echoes"].value_lengths().to_numpy() + 1
    )
    starts = (segments["start"].to_numpy().astype(np.int64) + first)[segment_indices]
    is_range_start = run_start_mask(segment_indices)
    starts[~is_range_start] += segments["echoes"].flatten().to_numpy()
    ends = starts + counts[segment_indices] + length - 1
    is_range_start[1:] |= starts[1:] > ends[:-1]
    packed_ranges = pa.array(
        starts[is_range_start] << 32 | ends[np.roll(is_range_start, -1)]
    )
    return (
        segments.select(["id", "version"])
        .take(segment_indices[is_range_start])
        .append_column("range", packed_ranges)
    )


def _find_candidate_segments(
    reader: SortKeyReader,
    offsets: np.ndarray,
    anchors: np.ndarray,
    ids: np.ndarray,
    length: int,
) -> np.ndarray:
    """Find segments that may share a window with another document, sorting only two suffixes per segment.

    Every window contains its anchor, with at least half of the remaining bytes on one side. If neither the anchor with
    its left flank nor the anchor with its right flank occurs elsewhere, none of the segment's windows can.
    """
    width = _anchor_width(length)
    flank = (length - width + 1) // 2
    starts = np.concatenate([anchors - flank, anchors])
    segment_indices = np.tile(np.arange(len(ids)), 2)
    in_bounds = (starts >= offsets[segment_indices]) & (
        starts + width + flank <= offsets[segment_indices + 1]
    )
    starts = starts[in_bounds]
    segment_indices = segment_indices[in_bounds]
    return np.unique(
        segment_indices[
            sort_suffixes(reader, starts, ids[segment_indices], width + flank)[0]
        ]
    )


def _merge_ranges(ranges_per_row: pa.Array) -> pa.Array:
    """Merge each row's overlapping or adjacent ranges. Input ranges are packed as ``start << 32 | end``."""
    row_indices = lengths_to_run_ids(ranges_per_row.value_lengths().to_numpy())
    packed_ranges = ranges_per_row.flatten().to_numpy()
    starts = np.sort(row_indices << 32 | packed_ranges >> 32)
    ends = np.sort(row_indices << 32 | packed_ranges & 0xFFFFFFFF)
    is_span_start = starts > np.concatenate([[-1], ends[:-1]])
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(
        spans, np.bincount(starts >> 32, minlength=len(ranges_per_row))
    )
