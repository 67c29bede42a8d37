"""Exact substring deduplication (Lee et al., 2022) without a corpus-wide suffix array.

A *window* is a substring of the minimum length. Its *anchor* is its minimizer (Roberts et al., 2004), the smallest hash
among its shorter substrings, so equal windows have equal anchors. Adjacent windows usually share an anchor, and the
bytes covered by such a run of windows form a *segment*. Spark counts the anchors of all segments without shuffling any
text. Only segments whose anchor occurs more than once can contain a repeat. These are deduplicated and grouped by
anchor into blocks, where a Burrows-Wheeler transform finds the repeated windows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from blackspot.functions.reshape import let_bind, pushdown_barrier
from blackspot.llm import bwt
from blackspot.llm.batches import (
    lengths_to_offsets,
    batch_by_size,
    iter_values,
    iter_row_groups,
    with_memory_release,
    run_start_mask,
    mix64,
    encode_utf8,
)
from blackspot.llm.joins import (
    ROW_KEY,
    selective_join,
    select_keyed_texts,
    unwrap_document,
    join_document_results,
)
from blackspot.workspace import materialize, materialize_with_metric, scratch_space

MIN_LENGTH = 400
_SEGMENT_KEY = ["anchor", "digest"]
_BYTES_AT_ONCE = 2**16


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_length``-byte substring that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document. Substrings never cross
    document boundaries. Adds ``removed``, the maximal removed spans as byte ranges ``[start, end)``, and ``kept``, the
    remaining bytes. A span may split a multi-byte character; use :func:`cut_repeats` to get valid text.

    Each task sorts ``block_bytes`` at a time. Anchors with more distinct text than that are split using longer anchors.

    Null text is treated as empty. Ids are ignored, so a duplicate row counts as another occurrence of its text. Other
    columns pass through; existing ``removed`` and ``kept`` columns are overwritten.
    """
    with_spans = join_document_results(
        documents, _find_repeated_spans(documents, min_length, block_bytes)
    )
    return unwrap_document(
        with_spans,
        removed=coalesce("spans", array()),
        kept=_remove_spans(col("document.text"), col("spans")),
    )


def cut_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = 2**19
) -> DataFrame:
    """Strip the repeats defined by :func:`remove_repeats` from ``text``, and update ``n_chars`` if present.

    Partially covered characters are removed entirely. Documents left empty or whitespace-only are dropped. Documents
    without repeats are unchanged, including null and empty ones.
    """
    with_spans = join_document_results(
        documents, _find_repeated_spans(documents, min_length, block_bytes)
    )
    cleaned_text = pushdown_barrier(
        _remove_spans(col("document.text"), col("spans"), whole_characters=True).cast(
            "string"
        )
    )
    cleaned = (
        with_spans.filter(col("spans").isNotNull())
        .withColumn("kept", cleaned_text)
        .filter(col("kept").rlike(r"\S"))
    )
    updates = {"text": col("kept")}
    if "n_chars" in documents.columns:
        updates["n_chars"] = F.length("kept").cast(documents.schema["n_chars"].dataType)
    return unwrap_document(with_spans.filter(col("spans").isNull())).union(
        unwrap_document(cleaned, **updates)
    )


def _find_repeated_spans(
    documents: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Return the sorted, maximal ``spans`` for each row key with a repeat. The span count is bounded by text length."""
    if not 0 < 2 * length <= block_bytes <= bwt.MAX_SYMBOLS:
        raise ValueError(
            f"block_bytes must lie between twice the positive min_length and {bwt.MAX_SYMBOLS}"
        )
    # Short anchors produce fewer segments. A window-length anchor has one distinct segment, so it always fits a block.
    anchor_lengths = sorted({max(1, length // 5), length - length // 8, length})
    with scratch_space(documents.sparkSession) as materialize_result:
        windows = _find_repeated_windows(
            select_keyed_texts(documents), length, anchor_lengths, block_bytes
        )
        return materialize_result(
            _merge_spans(
                windows.withColumn(
                    "end", col("start") + col("n_windows") + (length - 1)
                )
            )
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(*ROW_KEY, "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window_spec))
        .groupBy(*ROW_KEY, "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return the window runs (``start``, ``n_windows``) covering exactly the repeated bytes of each row key's ``data``.

    Each run begins and ends with a repeated window, and each segment produces at most one run.
    """
    anchor_length, *longer_anchor_lengths = anchor_lengths
    with scratch_space(texts.sparkSession) as materialize_result:
        segments = materialize(_segments(texts, length, anchor_length))
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("n_anchors").alias("n"))
            .filter("n > 1")
            .select("anchor")
        )
        candidates = materialize_result(
            selective_join(
                segments.drop("n_anchors"), materialize(repeated_anchors), ["anchor"]
            )
        )

    n_bytes = col("n_windows") + (length - 1)
    distinct_segments = materialize(
        candidates.groupBy(*_SEGMENT_KEY)
        .agg(
            count("*").alias("copies"),
            F.min(struct(*ROW_KEY, "start", "n_windows")).alias("first"),
        )
        .select(*_SEGMENT_KEY, "copies", "first.*")
    )
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum(n_bytes + 1).alias("size")
    )
    skewed_anchors, n_skewed = materialize_with_metric(
        anchor_sizes.filter((col("size") > block_bytes) & bool(longer_anchor_lengths)),
        count("*"),
    )

    def fetch_data(selected_segments: DataFrame) -> DataFrame:
        segment = struct(*_SEGMENT_KEY, "copies", "start", "n_windows")
        segments_by_row = selected_segments.groupBy(*ROW_KEY).agg(
            collect_list(segment).alias("segments")
        )
        return selective_join(
            texts, materialize(segments_by_row), ROW_KEY, distinct=True
        ).select(inline(_extract_segments(length)))

    runs = _search_blocks(
        fetch_data(distinct_segments.join(skewed_anchors, "anchor", "anti")),
        length,
        block_bytes,
    )
    if n_skewed:
        skewed_segments = materialize(
            fetch_data(distinct_segments.join(skewed_anchors, "anchor", "semi"))
        )
        runs = runs.unionByName(
            _search_skewed_anchors(
                skewed_segments, length, longer_anchor_lengths, block_bytes
            )
        )
    occurrences = candidates.select(
        *_SEGMENT_KEY, *ROW_KEY, col("start").alias("segment_start")
    )
    return occurrences.join(
        materialize(_merge_runs_per_segment(runs)), _SEGMENT_KEY
    ).select(
        *ROW_KEY, (col("segment_start") + col("start")).alias("start"), "n_windows"
    )


def _merge_runs_per_segment(runs: DataFrame) -> DataFrame:
    """Merge each segment's runs into one, so that joining back yields one row per occurrence of the segment.

    A segment has no more windows than a window has bytes, so its first and last repeated windows overlap and cover
    everything between them.
    """
    start = F.min("start")
    end = F.max(col("start") + col("n_windows"))
    return runs.groupBy(*_SEGMENT_KEY).agg(
        start.alias("start"), (end - start).alias("n_windows")
    )


def _extract_segments(length: int) -> Column:
    """Add a ``data`` field with its bytes to each element of ``segments``, reading the row's text only once."""

    def extract(data: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            return segment.withField(
                "data",
                data.substr(segment["start"] + 1, segment["n_windows"] + (length - 1)),
            )

        return transform("segments", with_bytes)

    return let_bind(col("data"), into=extract)


def _search_skewed_anchors(
    segments: DataFrame, length: int, anchor_lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Search the distinct segments of skewed anchors as a separate corpus. Duplicated segments are repeats in full."""
    texts = segments.select(*_SEGMENT_KEY, "data").toDF(*ROW_KEY, "data")
    runs = _find_repeated_windows(texts, length, anchor_lengths, block_bytes).toDF(
        *_SEGMENT_KEY, "start", "n_windows"
    )
    return runs.union(
        segments.filter("copies > 1").select(*_SEGMENT_KEY, lit(0), "n_windows")
    )


def _search_blocks(segments: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Find the runs of repeated windows in each distinct segment. Segments with the same anchor share a block."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in batch_by_size(
            iter_row_groups(batches),
            block_bytes,
            lambda rows: sum(len(row[-1]) + 1 for row in rows),
        ):
            anchors, digests, copies, strings = zip(
                *(row for rows in groups for row in rows)
            )
            is_repeated, bounds = bwt.find_repeat_starts(
                strings, np.array(copies), length
            )
            starts, ends = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            segment_indices = bounds.searchsorted(starts, side="right") - 1
            yield pa.record_batch(
                {
                    "anchor": np.array(anchors)[segment_indices],
                    "digest": np.array(digests)[segment_indices],
                    "start": (starts - bounds[segment_indices]).astype(np.int32),
                    "n_windows": (ends - starts).astype(np.int32),
                }
            )

    by_anchor = (
        segments.select(*_SEGMENT_KEY, "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return by_anchor.mapInArrow(
        with_memory_release(search_partition),
        "anchor bigint, digest bigint, start int, n_windows int",
    )


def _segments(texts: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return each segment's position, ``anchor``, ``digest`` and ``n_anchors`` (2 if the anchor recurs within it)."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (row, start, data[start : start + _BYTES_AT_ONCE + length - 1])
                for row, data in enumerate(iter_values(batch["data"]))
                for start in range(0, len(data) - length + 1, _BYTES_AT_ONCE)
            )
            results = []
            for chunk_batch in batch_by_size(
                chunks, _BYTES_AT_ONCE, size=lambda chunk: len(chunk[-1])
            ):
                rows, offsets, strings = zip(*chunk_batch)
                chunk_indices, starts, *other_columns = _find_segments(
                    strings, length, anchor_length
                )
                starts = (np.array(offsets)[chunk_indices] + starts).astype(np.int32)
                results.append((np.array(rows)[chunk_indices], starts, *other_columns))
            if results:
                rows, *columns = map(np.concatenate, zip(*results))
                names = [*ROW_KEY, "start", "n_windows", *_SEGMENT_KEY, "n_anchors"]
                yield pa.record_batch(
                    [*batch.select(ROW_KEY).take(rows).columns, *columns], names=names
                )

    position_schema = "id_hash bigint, text_hash bigint, start int, n_windows int"
    return texts.mapInArrow(
        with_memory_release(segment_partition),
        f"{position_schema}, anchor bigint, digest bigint, n_anchors int",
    )


def _find_segments(
    strings: Sequence[bytes], length: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    data = b"".join(strings)
    bounds = lengths_to_offsets([len(string) for string in strings])
    hashes = mix64(
        _rolling_reduce(
            np.frombuffer(data, dtype=np.uint8).astype(np.uint64),
            anchor_length,
            _hash_pair,
        )
    )
    anchors = _rolling_reduce(
        hashes, length - anchor_length + 1, lambda a, b, _: np.minimum(a, b)
    )

    window_start_limits = bounds[1:] - length + 1
    is_start = np.append(run_start_mask(anchors), True)
    is_start[bounds[:-1]] = is_start[window_start_limits] = True
    starts = np.flatnonzero(is_start)
    # Split runs that are longer than a window, which only occur in periodic text.
    for run in np.flatnonzero(np.diff(starts) > length):
        is_start[starts[run] : starts[run + 1] : length] = True
    starts = np.flatnonzero(is_start)
    string_indices = bounds.searchsorted(starts[:-1], side="right") - 1
    in_bounds = starts[:-1] < window_start_limits[string_indices]
    string_indices, starts, ends = (
        string_indices[in_bounds],
        starts[:-1][in_bounds],
        starts[1:][in_bounds],
    )

    # If a window starts with its anchor and the next window has the same anchor, it must occur there a second time.
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    has_repeated_anchor = anchor_positions.searchsorted(
        ends - 1
    ) > anchor_positions.searchsorted(starts)
    digests = [
        xxh3_64_intdigest(data[a : b + length - 1])
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return (
        string_indices,
        starts - bounds[string_indices],
        (ends - starts).astype(np.int32),
        anchors[starts].view(np.int64),
        np.array(digests, dtype=np.uint64).view(np.int64),
        has_repeated_anchor.astype(np.int32) + 1,
    )


def _rolling_reduce(values: np.ndarray, window_size: int, combine) -> np.ndarray:
    """Reduce each sliding window of values by doubling the covered width per pass. The last two halves may overlap."""
    reach = 1
    while reach < window_size:
        step = min(reach, window_size - reach)
        values = combine(values[:-step], values[step:], reach)
        reach += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    return left * np.uint64(xxh3_64_intdigest(b"", seed=reach) | 1) + right


def _remove_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes outside the sorted ``spans``. ``whole_characters`` also removes partially covered characters."""

    def remove_from(data: Column) -> Column:
        def align_to_char_boundary(offset: Column, step: int) -> Column:
            candidates = [
                offset + step * distance
                for distance in range(4 if whole_characters else 0)
            ]
            is_char_start = [
                ~data.substr(pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf"))
                for pos in candidates
            ]
            return coalesce(*map(when, is_char_start, candidates), offset)

        def extract_gap(start: Column, end: Column) -> Column:
            start = align_to_char_boundary(start, 1)
            end = align_to_char_boundary(end, -1)
            return data.substr(start + 1, end - start).cast("string")

        gaps = zip_with(
            array_prepend(spans["end"], 0),
            array_append(spans["start"], F.length(data)),
            extract_gap,
        )
        return array_join(gaps, "").cast("binary")

    return when(spans.isNull(), encode_utf8(text)).otherwise(
        let_bind(encode_utf8(text), into=remove_from)
    )
