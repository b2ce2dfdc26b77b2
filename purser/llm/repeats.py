"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A window is any ``min_bytes`` consecutive bytes of a text. It is a *first occurrence* if no
identical window starts earlier in the corpus. Every byte covered by any other window is removed.

A single BWT of the whole corpus would shuffle every byte in each merge round. Instead, windows
are partitioned so that identical ones are co-located:

1. A window's anchor (minimizer) is its substring with the smallest hash, so identical windows have
   the same anchor. Consecutive windows with the same anchor form a segment. If an anchor is unique
   in the corpus, its windows are first occurrences and need no index.
2. All other segments are extracted and deduplicated, keeping the earliest copy. Segments whose
   anchor is still a hot key are re-segmented with longer anchors, which bounds the group size.
3. Segments that share an anchor are bucketed by anchor and sharded by document. Each shard is
   transformed independently. Merging a bucket's BWTs yields the common prefix lengths, and hence
   the intervals of identical windows. The earliest window in each interval is the first occurrence.

Only first occurrences are returned, so the many copies of a passage never end up in a single task.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    flatten,
    left,
    length,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from purser.llm.batches import (
    Batches,
    to_bytes_array,
    split_batches,
    hash_pairs,
    to_list_array,
    list_parts,
    find_run_starts,
)
from purser.llm.bwt import END, merge, transform
from purser.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    get_distinct_texts,
    build_document_key,
    text_or_empty,
)
from purser.operators.lookup import LookupTable, skew_join
from purser.workspace import checkpoint, release_checkpoints, repartition_if_small

# A run of windows is packed into one integer: start offset in the high bits, length in the low bits.
_RUN_BITS = 32
_RUN_LENGTH_MASK = 2**_RUN_BITS - 1
_WINDOWS_PER_CHUNK = 2**15

_RUN_SCHEMA = f"{KEY_SCHEMA}, run long"
_PASSAGE_SCHEMA = f"{KEY_SCHEMA}, start long, bytes binary"
_SEGMENT_SCHEMA = f"{_PASSAGE_SCHEMA}, anchor long"
_BWT_SCHEMA = (
    "bucket long, symbols binary, ends array<int>, "
    "id array<long>, text_hash array<long>, start array<long>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum repeat length to remove, plus partitioning settings that do not affect results."""

    min_bytes: int = 100
    bucket_bytes: int = 2**18
    shards_per_bucket: int = 2
    segments_per_anchor: int = 2_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError(f"settings must be positive: {self}")

    def anchor_widths(self) -> list[int]:
        """Return the anchor widths in ascending order, from the default to the full window."""
        return sorted(
            {max(self.min_bytes * percent // 100, 1) for percent in (32, 84, 100)}
        )


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it is covered by a window that also occurs earlier, in
    the same document or in one with a smaller id. Windows may overlap, never cross document
    boundaries and are compared against the original input. Spans are maximal, with a ``start`` and
    an exclusive ``end``. Null text is treated as empty, and text shorter than a window is unchanged.
    Duplicate rows get the same result. Duplicate and null ids are ordered as in
    ``build_document_key``. Other columns are ignored.
    """
    deduped = _remove_repeated_spans(docs.select("doc_id", "text"), settings)
    return deduped.select("row.doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by ``find_repeats``, dropping rows whose entire text is removed.

    A multi-byte character split by a span boundary is also removed. Null and empty texts, and all
    other columns, are left unchanged.
    """
    deduped = _remove_repeated_spans(docs, settings).filter(
        ~col("shortened").eqNullSafe("")
    )
    original_text = when(col("row.text").isNotNull(), col("kept").cast("string"))
    row = col("row").withField("text", coalesce("shortened", original_text))
    return deduped.select(row.alias("row")).select("row.*")


def _remove_repeated_spans(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    unique_runs = checkpoint(_find_unique_anchor_runs(docs, settings))
    candidates = checkpoint(
        get_distinct_texts(docs)
        .join(unique_runs, KEY_COLUMNS, "left")
        .mapInArrow(partial(_extract_passages, settings.min_bytes), _PASSAGE_SCHEMA)
    )
    segments = _deduplicate_segments(candidates, settings)
    first_occurrence_runs = checkpoint(_find_first_occurrence_runs(segments, settings))
    release_checkpoints(candidates, segments)
    retained_runs = unique_runs.unionByName(first_occurrence_runs).groupBy(*KEY_COLUMNS)
    retained_runs = retained_runs.agg(flatten(collect_list("runs")).alias("runs"))
    # Avoid shuffling the text twice: the row struct only records whether it was null.
    row = struct("*").withField("text", left("text", lit(0))).alias("row")
    joined = skew_join(
        docs.select(row, *build_document_key(), text_or_empty()),
        retained_runs,
        KEY_COLUMNS,
        "left",
    )
    added_fields = (
        "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
    schema = StructType.fromDDL(f"{added_fields}, shortened string").add(
        joined.schema["row"]
    )
    return joined.drop(*KEY_COLUMNS).mapInArrow(
        partial(_remove_spans, settings.min_bytes), schema
    )


def _find_unique_anchor_runs(docs: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor is unique in the corpus."""
    texts = repartition_if_small(docs.select(*build_document_key(), text_or_empty()))
    extract_anchors = partial(
        _extract_anchors, settings.min_bytes, settings.anchor_widths()[0]
    )
    return (
        texts.mapInArrow(extract_anchors, f"{_RUN_SCHEMA}, anchor long")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("n"),
            *[F.min(name).alias(name) for name in (*KEY_COLUMNS, "run")],
        )
        .filter("n = 1")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("run").alias("runs"))
    )


def _deduplicate_segments(passages: DataFrame, settings: RepeatSettings) -> DataFrame:
    """Return the earliest copy of each segment, re-segmenting hot anchors to limit skew.

    ``has_rivals`` indicates whether a different segment has the same anchor.
    """
    checkpoints, parts = [], []
    for width in settings.anchor_widths():
        segments = checkpoint(
            passages.mapInArrow(
                partial(_extract_segments, settings.min_bytes, width), _SEGMENT_SCHEMA
            )
            .groupBy("anchor", "bytes")
            .agg(F.min(struct(*KEY_COLUMNS, "start")).alias("earliest"))
            .select("earliest.*", "anchor", "bytes")
        )
        checkpoints.append(segments)
        anchor_counts = segments.groupBy("anchor").count()
        hot_anchors = checkpoint(
            anchor_counts.filter(col("count") > settings.segments_per_anchor)
        )
        if width == settings.min_bytes or hot_anchors.isEmpty():
            parts.append(segments)
            break
        hot_anchors = LookupTable(hot_anchors, ["anchor"])
        parts.append(hot_anchors.join(segments, "anti"))
        passages = hot_anchors.join(segments, "semi").drop("anchor")
    shares_anchor = F.count("*").over(Window.partitionBy("anchor")) > 1
    deduped = checkpoint(
        reduce(DataFrame.unionByName, parts).withColumn("has_rivals", shares_anchor)
    )
    release_checkpoints(*checkpoints)
    return deduped


def _find_first_occurrence_runs(
    segments: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Return each document's ``runs`` of windows with no earlier occurrence in any segment."""
    candidates = segments.filter("has_rivals")
    total_bytes = candidates.agg(F.sum(length("bytes"))).first()[0] or 0
    bucket = pmod(xxhash64("anchor"), total_bytes // settings.bucket_bytes + 1)
    shard = pmod("text_hash", settings.shards_per_bucket)
    full_run = (
        shiftleft("start", _RUN_BITS) + length("bytes") - (settings.min_bytes - 1)
    )
    return (
        candidates.select(
            *KEY_COLUMNS, "start", "bytes", bucket.alias("bucket"), shard.alias("shard")
        )
        .groupBy("bucket", "shard")
        .applyInArrow(_build_shard_bwt, _BWT_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda shards: _merge_bucket(shards, settings.min_bytes), _RUN_SCHEMA
        )
        .unionByName(
            segments.filter("NOT has_rivals").select(
                *KEY_COLUMNS, full_run.alias("run")
            )
        )
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("run").alias("runs"))
    )


def _build_shard_bwt(segments: pa.Table) -> pa.Table:
    data = np.frombuffer(b"".join(segments["bytes"].to_numpy()), np.uint8)
    symbols = transform(data, pc.binary_length(segments["bytes"]).to_numpy())
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "symbols": [symbols.astype(np.uint8).tobytes()],
            "ends": to_list_array([np.flatnonzero(symbols == END)], np.int32),
            **{
                name: to_list_array([segments[name].to_numpy()], np.int64)
                for name in (*KEY_COLUMNS, "start")
            },
        }
    )


def _merge_bucket(shards: pa.Table, window: int) -> pa.Table:
    transforms = [
        np.frombuffer(x, np.uint8).astype(np.int16)
        for x in shards["symbols"].to_numpy()
    ]
    for symbols, ends in zip(transforms, list_parts(shards["ends"])):
        symbols[ends] = END
    merged = merge(transforms, window)

    ids, hashes, starts = (
        pc.list_flatten(shards[name]).to_numpy() for name in (*KEY_COLUMNS, "start")
    )
    keys, doc_indices = np.unique(
        np.column_stack([ids, hashes]), axis=0, return_inverse=True
    )
    # End markers sort first, in string order, and each marker's offset is its string's length.
    lengths = merged.offset[: len(starts)]
    full_windows = np.flatnonzero(merged.offset + window <= lengths[merged.string])
    positions = (doc_indices << _RUN_BITS | starts)[
        merged.string[full_windows]
    ] + merged.offset[full_windows]
    interval_starts = np.flatnonzero(merged.common_prefix[full_windows] < window)
    earliest = np.sort(np.minimum.reduceat(positions, interval_starts))

    run_starts = find_run_starts(earliest - np.arange(len(earliest)))
    runs = (earliest[run_starts] & _RUN_LENGTH_MASK) << _RUN_BITS | np.diff(
        run_starts, append=len(earliest)
    )
    run_keys = keys[earliest[run_starts] >> _RUN_BITS]
    return pa.table({"id": run_keys[:, 0], "text_hash": run_keys[:, 1], "run": runs})


def _extract_anchors(window: int, width: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        results = [
            (np.full(len(starts), row), starts << _RUN_BITS | counts, anchors)
            for row, text in enumerate(to_bytes_array(chunk["text"]))
            for starts, counts, anchors in _segment_text(text, window, width)
        ]
        if results:
            row_indices, runs, anchors = map(np.concatenate, zip(*results))
            yield _with_keys(chunk, row_indices, run=runs, anchor=anchors)


def _extract_passages(window: int, batches: Batches) -> Batches:
    """Yield the passages that cover the windows outside each row's ``runs``."""
    for chunk in split_batches(batches):
        texts = zip(to_bytes_array(chunk["text"]), list_parts(chunk["runs"]))
        results = [
            (row, start, text[start : end + window - 1])
            for row, (text, runs) in enumerate(texts)
            for start, end in _find_gaps(runs, len(text) - window + 1)
        ]
        if results:
            row_indices, starts, passages = map(pa.array, zip(*results))
            yield _with_keys(chunk, row_indices, start=starts, bytes=passages)


def _extract_segments(window: int, width: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches, "bytes"):
        first_offsets = {}
        passages = zip(to_bytes_array(chunk["bytes"]), chunk["start"].to_pylist())
        for row, (text, offset) in enumerate(passages):
            for segment_arrays in _segment_text(text, window, width):
                for start, count, anchor in zip(
                    *map(np.ndarray.tolist, segment_arrays)
                ):
                    segment = text[start : start + count + window - 1]
                    first_offsets.setdefault((row, anchor, segment), offset + start)
        if first_offsets:
            row_indices, anchors, segments = map(pa.array, zip(*first_offsets))
            starts = list(first_offsets.values())
            yield _with_keys(
                chunk, row_indices, start=starts, bytes=segments, anchor=anchors
            )


def _with_keys(
    chunk: pa.RecordBatch, row_indices: Sequence[int], **columns: Sequence
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: chunk[name].take(row_indices) for name in KEY_COLUMNS} | columns
    )


def _segment_text(
    text: bytes, window: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the start offsets, window counts and anchors of a text's segments, chunk by chunk."""
    end = len(text) - window + 1
    for offset in range(0, end, _WINDOWS_PER_CHUNK):
        n_windows = min(_WINDOWS_PER_CHUNK, end - offset)
        data = np.frombuffer(text, np.uint8, n_windows + window - 1, offset)
        hashes = _reduce_sliding_window(hash_pairs, data.astype(np.uint64), width).view(
            np.int64
        )
        # Pack the position into the low bits so that ties resolve to the leftmost hash.
        packed = hashes & ~_RUN_LENGTH_MASK | np.arange(len(hashes))
        minimizers = _reduce_sliding_window(np.minimum, packed, window - width + 1)
        starts = find_run_starts(minimizers)
        counts = np.append(starts[1:], n_windows) - starts
        yield starts + offset, counts, hashes[minimizers[starts] & _RUN_LENGTH_MASK]


def _reduce_sliding_window(
    combine: np.ufunc, values: np.ndarray, window_size: int
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` values, doubling the covered width per step."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_gaps(runs: np.ndarray, n_windows: int) -> Iterator[tuple[int, int]]:
    """Return the window ranges not covered by ``runs``, which must be disjoint."""
    runs = np.sort(runs)
    starts = np.append(0, (runs >> _RUN_BITS) + (runs & _RUN_LENGTH_MASK))
    ends = np.append(runs >> _RUN_BITS, n_windows)
    return zip(starts[starts < ends].tolist(), ends[starts < ends].tolist())


def _remove_spans(window: int, batches: Batches) -> Batches:
    for chunk in split_batches(batches):
        all_spans = []
        retained_bytes = []
        deduped_texts = []
        for text, runs in zip(to_bytes_array(chunk["text"]), list_parts(chunk["runs"])):
            spans = []
            for gap_start, end in _find_gaps(runs, len(text) - window + 1):
                start = (
                    spans.pop()[0] if spans and gap_start <= spans[-1][1] else gap_start
                )
                spans.append((start, end + window - 1))
            boundaries = [
                0,
                *[boundary for span in spans for boundary in span],
                len(text),
            ]
            parts = [
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ]
            all_spans.append(spans)
            retained_bytes.append(b"".join(parts))
            deduped_texts.append(
                "".join(x.decode(errors="ignore") for x in parts) if spans else None
            )
        yield pa.record_batch(
            {
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "spans": pa.array(all_spans, _SPANS_TYPE),
                "kept": pa.array(retained_bytes, pa.binary()),
                "shortened": pa.array(deduped_texts, pa.string()),
                "row": chunk["row"],
            }
        )
