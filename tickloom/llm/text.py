"""Spark expressions for text bytes, words and spans. Null text is treated as an empty string."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

# Matches a run of ASCII letters, ASCII digits and non-ASCII characters in lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def text_or_empty(text: ColumnOrName) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def encode_utf8(text: ColumnOrName) -> Column:
    return text_or_empty(text).cast("binary")


def fingerprint(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the content."""
    return F.unhex(F.sha2(content, 256))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def extract_words(text: ColumnOrName) -> Column:
    """Extract lowercased words, dropping ASCII punctuation and whitespace."""
    return F.regexp_extract_all(
        lower_ascii(text_or_empty(text)), F.lit(WORD_PATTERN), 0
    )


def shingle_hash(
    words: str, start: Column, max_size: int, size: Column | None = None
) -> Column:
    """Hash ``size`` words (default and limit: ``max_size``) from ``start`` without copying them."""
    size = F.lit(max_size) if size is None else size
    return F.xxhash64(
        *(F.when(size > i, F.get(words, start + i)) for i in range(max_size))
    )


def positions(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array column that always includes 0."""
    return F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)), F.lit(step))


def merge_spans(spans: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [start, end) rows into a sorted ``spans`` array per key."""
    window = Window.partitionBy(*key_columns).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_span_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.withColumn("opening", new_span_start)
        .withColumn("start", F.max("opening").over(window))
        .groupBy(*key_columns, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: ColumnOrName) -> Column:
    """Sum the lengths of the spans in an array."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
