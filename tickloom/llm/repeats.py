"""Exact substring deduplication using a bucketed suffix array.

A substring of ``min_bytes`` is repeated when adjacent suffix array entries share a prefix of that
length. The full array is never materialized: each task sorts a few buckets at a time, using the
difference cover in :mod:`tickloom.llm.suffix_sort`.

Suffixes are bucketed by *minimizer*: the minimum hash of the shorter n-grams in their first
``min_bytes``. Equal substrings share a bucket, as with range partitioning, but so do runs of
consecutive suffixes. Each run is shuffled as one text *segment*, so the shuffle is a fraction of
the corpus size rather than a multiple. Identical segments are deduplicated and sorted once with a
copy count, and a bucket whose only segment cannot contain a repeat is skipped. Skewed buckets with
many distinct segments, such as a common line in many different contexts, are split recursively
using longer n-grams, up to the full substring length. Nothing is capped or sampled.

Repeated word sequences are found the same way, using word hashes instead of bytes as symbols.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import let, alias_columns, record
from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    is_run_start,
    mix64,
    chunk_slices,
    expand_counts,
)
from tickloom.llm.corpus import wrap_in_struct, join_findings, join_texts
from tickloom.llm.suffix_sort import MIN_DEPTH, rank_suffixes
from tickloom.llm.text import merge_spans, positions, encode_utf8
from tickloom.llm.units import BYTES, WORDS, TextUnit
from tickloom.operators.joins import join_lookup
from tickloom.schemas import BOOLEAN, LONG, build_schema
from tickloom.sources.storage import materialize, materialize_result

MIN_BYTES = 400
SEGMENTS_PER_BUCKET = 512

_SCAN_CHUNK_SYMBOLS = 2**15
_BLOCK_BYTES = 2**20
_SUFFIXES_PER_SEGMENT = 1024
_NARROWING_FACTOR = 16
_MULTIPLIERS = mix64(np.arange(64, dtype=np.uint64)) | 1

# Composite key of a text. When a segment is split recursively, its own key becomes the text key.
_TEXT_KEYS = ["text_id", "text_hash"]
_SEGMENT_KEYS = ["bucket", "digest"]
_SEGMENT_SCHEMA = build_schema(
    **dict.fromkeys([*_TEXT_KEYS, "copies", *_SEGMENT_KEYS, "first", "suffixes"], LONG),
    recurs=BOOLEAN,
)
_RANGE_SCHEMA = build_schema(**dict.fromkeys([*_SEGMENT_KEYS, "start", "end"], LONG))


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_stretches: int = SEGMENTS_PER_BUCKET,
    min_words: int | None = None,
) -> DataFrame:
    """Find repeated spans in each (doc_id, text) row and return (doc_id, n_bytes, spans, kept).

    ``spans`` are the maximal [start, end) ranges of UTF-8 bytes covered by substrings of
    ``min_bytes`` that also occur elsewhere, in the same or another document. ``kept`` holds the
    bytes outside them. Every occurrence counts, including overlapping ones, and matches never cross
    document boundaries.

    If ``min_words`` is set, a ``word_spans`` column holds the equivalent ranges, as word offsets,
    for sequences of that many words. Words are split on any ASCII whitespace, so passages match
    regardless of word length or line wrapping. These spans do not affect ``kept``.

    Null text is treated as empty, and long texts are not truncated. Each row is a separate
    document regardless of its id, so duplicate rows count as repeats of each other. Other columns
    are ignored, and empty input returns no rows.
    """
    text_bytes = encode_utf8("doc.text")
    remaining_bytes = F.array_join(
        _split_around_spans(text_bytes, F.col("spans")), ""
    ).cast("binary")
    result_cols = alias_columns(
        n_bytes=F.octet_length(text_bytes).cast("long"),
        spans="spans",
        kept=remaining_bytes,
    )
    docs_with_spans = _with_spans(
        docs.select("doc_id", "text"), min_bytes, bucket_stretches, min_words
    )
    return docs_with_spans.select(
        "doc.doc_id", *result_cols, *(["word_spans"] if min_words else [])
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    should_remove: Callable[[Column], Column] = F.isnotnull,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document, preserving all columns.

    A span is removed only if ``should_remove`` is true for its text. Characters split by a span
    boundary are removed too. Documents left with only whitespace are dropped, and documents
    without spans are unchanged.
    """

    def filter_spans(data: Column) -> Column:
        return F.filter(
            "spans",
            lambda span: should_remove(_slice_as_string(data, span.start, span.end)),
        )

    def trim_partial_chars(fragment: Column) -> Column:
        return F.btrim(F.make_valid_utf8(fragment), F.lit("\N{REPLACEMENT CHARACTER}"))

    data = encode_utf8("doc.text")
    spans_to_remove = F.col("cuts")
    remaining_text = F.array_join(
        F.transform(_split_around_spans(data, spans_to_remove), trim_partial_chars), ""
    )
    non_blank_texts = F.filter(F.array(remaining_text), lambda text: text.rlike(r"\S"))
    texts = F.when(F.size(spans_to_remove) > 0, non_blank_texts).otherwise(
        F.array("doc.text")
    )
    return (
        _with_spans(docs, min_bytes, SEGMENTS_PER_BUCKET)
        .select("doc", let(data, filter_spans).alias("cuts"))
        .select("doc", F.explode(texts).alias("text"))
        .select(F.col("doc").withField("text", F.col("text")).alias("doc"))
        .select("doc.*")
    )


def _with_spans(
    docs: DataFrame, min_bytes: int, bucket_stretches: int, min_words: int | None = None
) -> DataFrame:
    if min_bytes < MIN_DEPTH:
        raise ValueError(f"repeats must be at least {MIN_DEPTH} bytes long")
    if min_words is not None and min_words < 1:
        raise ValueError("repeats must be at least one word long")
    keyed_docs = wrap_in_struct(
        docs, text_id=F.xxhash64("doc_id"), text_hash=F.xxhash64("text")
    )
    texts = keyed_docs.select(
        *_TEXT_KEYS,
        *alias_columns(copies=F.lit(1).cast("long"), data=encode_utf8("doc.text")),
    )
    run_and_materialize = partial(materialize_result, docs.sparkSession)

    def find_spans(unit: TextUnit, length: int) -> DataFrame:
        starts = _find_repeat_starts(
            texts, unit, length, _gram_sizes(length), bucket_stretches
        )
        return merge_spans(
            starts.withColumn("end", F.col("end") + length - 1), _TEXT_KEYS
        )

    def build_findings() -> DataFrame:
        if min_words is None:
            return find_spans(BYTES, min_bytes)
        # Materialize separately so the first search's temp tables are dropped before the second.
        byte_spans = run_and_materialize(partial(find_spans, BYTES, min_bytes))
        word_spans = run_and_materialize(partial(find_spans, WORDS, min_words))
        return byte_spans.join(
            word_spans.withColumnRenamed("spans", "word_spans"), _TEXT_KEYS, "full"
        )

    findings = run_and_materialize(build_findings)
    return join_findings(keyed_docs, findings, _TEXT_KEYS, "left").withColumns(
        {
            name: F.coalesce(name, F.array())
            for name in findings.drop(*_TEXT_KEYS).columns
        }
    )


def _slice_as_string(data: Column, start: Column, end: Column) -> Column:
    """Return a byte range as a string, which may not be valid UTF-8."""
    return F.substring(data, start + 1, end - start).cast("string")


def _split_around_spans(data: Column, spans: Column) -> Column:
    """Return the text fragments before, between and after the spans."""

    def get_fragment(data: Column, index: Column) -> Column:
        start = F.zeroifnull(F.get(spans, index - 1).end)
        end = F.coalesce(F.get(spans, index).start, F.octet_length(data))
        return _slice_as_string(data, start, end)

    return let(
        data,
        lambda data: F.transform(
            positions(F.size(spans) + 1), partial(get_fragment, data)
        ),
    )


def _gram_sizes(length: int) -> list[int]:
    """Return increasing n-gram sizes, from about a third of ``length`` up to ``length``."""
    sizes, slack = [], 2 * length // 3
    while slack > 1:
        sizes.append(length - slack)
        slack //= _NARROWING_FACTOR
    return [*sizes, length]


def _find_repeat_starts(
    texts: DataFrame,
    unit: TextUnit,
    length: int,
    gram_sizes: Sequence[int],
    bucket_stretches: int,
) -> DataFrame:
    """Return each text's [start, end) ranges of positions where a repeated substring starts."""
    gram, *larger_gram_sizes = gram_sizes
    segments = materialize(
        texts.mapInArrow(
            partial(_segment_suffixes, unit, length, gram), _SEGMENT_SCHEMA
        )
    )
    candidates = materialize(_select_candidates(segments))
    is_skewed = (F.col("variants") > bucket_stretches) & bool(larger_gram_sizes)
    candidate_data = _fetch_candidate_bytes(texts, candidates, unit, length)
    has_skewed_buckets = not candidates.filter(is_skewed).isEmpty()
    if has_skewed_buckets:
        candidate_data = materialize(candidate_data)

    ranges = (
        candidate_data.filter(~is_skewed)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_sort_buckets, unit, length), _RANGE_SCHEMA)
    )
    if has_skewed_buckets:
        skewed_segments = candidate_data.filter(is_skewed).select(
            *_SEGMENT_KEYS, "copies", "data"
        )
        skewed_segments = skewed_segments.withColumnsRenamed(
            dict(zip(_SEGMENT_KEYS, _TEXT_KEYS))
        )
        skewed_ranges = _find_repeat_starts(
            skewed_segments, unit, length, larger_gram_sizes, bucket_stretches
        )
        ranges = ranges.union(
            merge_spans(skewed_ranges, _TEXT_KEYS).select(
                *_TEXT_KEYS, F.inline("spans")
            )
        )
    return join_lookup(segments, ranges, _SEGMENT_KEYS, F.struct(*_TEXT_KEYS)).select(
        *_TEXT_KEYS,
        *alias_columns(
            start=F.col("first") + F.col("start"), end=F.col("first") + F.col("end")
        ),
    )


def _select_candidates(segments: DataFrame) -> DataFrame:
    """Return the deduplicated segments of the buckets that may contain a repeat."""
    location_cols = [*_TEXT_KEYS, "first", "suffixes"]
    representative_cols = [
        F.min_by(name, F.xxhash64(*location_cols)).alias(name) for name in location_cols
    ]
    candidate_buckets = (
        segments.groupBy("bucket")
        .agg(F.sum(F.col("copies") + F.col("recurs").cast("long")).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("bucket")
    )
    distinct_segments = materialize(
        join_lookup(segments, candidate_buckets, ["bucket"], F.struct(*_TEXT_KEYS))
        .groupBy(*_SEGMENT_KEYS)
        .agg(F.sum("copies").alias("copies"), *representative_cols)
    )
    bucket_sizes = distinct_segments.groupBy("bucket").agg(
        F.count("*").alias("variants")
    )
    return join_lookup(distinct_segments, bucket_sizes, ["bucket"], "digest")


def _fetch_candidate_bytes(
    texts: DataFrame, candidates: DataFrame, unit: TextUnit, length: int
) -> DataFrame:
    """Attach each candidate's bytes, joining each text only once for all of its candidates."""
    passthrough_cols = [*_SEGMENT_KEYS, "copies", "variants"]
    candidates_by_text = candidates.groupBy(*_TEXT_KEYS).agg(
        F.collect_list(F.struct(*passthrough_cols, "first", "suffixes")).alias("wanted")
    )

    def extract_segment(data: Column, segment: Column) -> Column:
        data = unit.excerpt(
            data, segment["first"] + 1, segment["suffixes"] + length - 1
        )
        return record(**{name: segment[name] for name in passthrough_cols}, data=data)

    symbols = unit.split(F.col("data"))
    segments = let(
        symbols, lambda data: F.transform("wanted", partial(extract_segment, data))
    )
    source_texts = join_texts(
        texts.drop("copies"), materialize(candidates_by_text), _TEXT_KEYS
    )
    return source_texts.dropDuplicates(_TEXT_KEYS).select(F.inline(segments))


def _segment_suffixes(
    unit: TextUnit, length: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each text's suffixes of at least ``length`` symbols into single-bucket segments."""
    for batch in batches:
        for row_slice in chunk_slices(pc.binary_length(batch["data"]), _BLOCK_BYTES):
            symbols, offsets = unit.symbols(batch["data"][row_slice])
            if len(symbols) < length:
                continue
            run_starts, buckets, recurring_buckets = _bucket_runs(symbols, length, gram)
            limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
            boundaries = np.union1d(run_starts, np.concatenate([offsets, limits]))
            run_idx, segment_idx = expand_counts(
                -(-np.diff(boundaries) // _SUFFIXES_PER_SEGMENT)
            )
            starts = boundaries[run_idx] + segment_idx * _SUFFIXES_PER_SEGMENT
            ends = np.minimum(starts + _SUFFIXES_PER_SEGMENT, boundaries[run_idx + 1])
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            starts, ends, text_idx = (
                x[starts < limits[text_idx]] for x in (starts, ends, text_idx)
            )

            buffer, run_idx = (
                symbols.data,
                np.searchsorted(run_starts, starts, "right") - 1,
            )
            segment_bounds = zip(starts.tolist(), (ends + length - 1).tolist())
            digests = np.fromiter(
                (xxhash.xxh3_64_intdigest(buffer[a:b]) for a, b in segment_bounds), "u8"
            )
            columns = [
                *batch[row_slice]
                .select([*_TEXT_KEYS, "copies"])
                .take(text_idx)
                .columns,
                buckets[run_idx].view(np.int64),
                digests.view(np.int64),
                starts - offsets[text_idx],
                ends - starts,
                np.isin(buckets[run_idx], recurring_buckets),
            ]
            yield pa.record_batch(columns, _SEGMENT_SCHEMA.names)


def _bucket_runs(symbols: np.ndarray, length: int, gram: int) -> list[np.ndarray]:
    """Return the start of each same-bucket run, the bucket of each run, and the recurring buckets.

    A bucket recurs if its n-gram slides out of the window and the minimizer stays the same. Only
    then can two suffixes in one run share their first ``length`` symbols.
    """
    chunk_results = []
    for chunk_start in range(0, len(symbols) - length + 1, _SCAN_CHUNK_SYMBOLS):
        chunk = symbols[
            chunk_start : chunk_start + _SCAN_CHUNK_SYMBOLS + length
        ].astype(np.uint64)
        hashes = _sliding_reduce((chunk + 1) * GOLDEN_RATIO_64, gram, _combine_hashes)
        minimizers = _sliding_reduce(
            hashes, length - gram + 1, lambda one, other, _: np.minimum(one, other)
        )
        is_new_run = is_run_start(minimizers)
        recurring = minimizers[1:][
            ~is_new_run[1:] & (hashes[: len(minimizers) - 1] == minimizers[1:])
        ]
        # Chunks overlap by one suffix, which the previous chunk has already emitted.
        is_new_run[0] = chunk_start == 0
        run_starts = np.flatnonzero(is_new_run)
        chunk_results.append(
            (
                chunk_start + run_starts,
                minimizers[run_starts],
                recurring[is_run_start(recurring)],
            )
        )
    return [np.concatenate(parts) for parts in zip(*chunk_results)]


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the window size on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width.bit_length())
        current_width += step
    return values


def _combine_hashes(one: np.ndarray, other: np.ndarray, level: int) -> np.ndarray:
    return one * _MULTIPLIERS[level] + other


def _sort_buckets(
    unit: TextUnit, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_bucket(batches):
        symbols, offsets = unit.symbols(block["data"])
        segment_idx, suffix_idx = expand_counts(np.diff(offsets) - length + 1)
        buckets = np.cumsum(is_run_start(block["bucket"].to_numpy())) - 1
        starts = (offsets[segment_idx] + suffix_idx) * symbols.itemsize
        depth = length * symbols.itemsize
        ranks = rank_suffixes(
            symbols.view(np.uint8), starts, buckets[segment_idx], depth
        )
        is_repeated = (
            np.bincount(ranks, block["copies"].to_numpy()[segment_idx])[ranks] > 1
        )

        run_starts = np.flatnonzero(is_run_start(is_repeated) | (suffix_idx == 0))
        run_lengths = np.diff(run_starts, append=len(suffix_idx))[
            is_repeated[run_starts]
        ]
        run_starts = run_starts[is_repeated[run_starts]]
        segment_keys = block.select(_SEGMENT_KEYS).take(segment_idx[run_starts])
        columns = [
            *segment_keys.columns,
            suffix_idx[run_starts],
            suffix_idx[run_starts] + run_lengths,
        ]
        yield pa.record_batch(columns, _RANGE_SCHEMA.names)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup bucket-sorted batches into blocks of bounded size without splitting any bucket."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        bucket_starts = np.flatnonzero(is_run_start(batch["bucket"].to_numpy()))
        bucket_sizes = np.add.reduceat(
            pc.binary_length(batch["data"]).to_numpy(), bucket_starts
        )
        for bucket_slice in chunk_slices(bucket_sizes[:-1], _BLOCK_BYTES):
            yield batch[
                bucket_starts[bucket_slice.start] : bucket_starts[bucket_slice.stop]
            ]
        pending = [batch[bucket_starts[-1] :]]
    yield from pending
