"""Detect benchmark contamination with a prefix-filtered set similarity join in pure Spark SQL.

Each sliding word window of a benchmark item is a set of shingles at fixed offsets. A document that
contains ``needed`` of a window's ``n`` shingles must contain at least one of any
``n - needed + 1``. Each window is therefore joined on only that many, its *prefix*: the shingles
with the lowest corpus frequency. For exact matching the prefix is a single shingle, and a very
common phrase is used as a join key only if the window has nothing rarer.

The corpus is scanned and tokenized once, without a shuffle. A size-bounded Bloom filter selects
the positions that may start a benchmark shingle, along with their context. These postings provide
the shingle frequencies and the candidates, which are verified word by word against their windows.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.bloom import apply_bloom_filter
from tickloom.llm.corpus import wrap_in_struct, join_findings
from tickloom.llm.text import (
    total_span_length,
    merge_spans,
    positions,
    shingle_hash,
    extract_words,
)
from tickloom.operators.joins import join_lookup, join_materialized_lookup
from tickloom.sources.storage import materialize, materialize_result

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
MIN_HIT_RATIO = 0.05


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    containment: float = 1.0,
    min_hit_ratio: float = MIN_HIT_RATIO,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, spans, item_ids and contaminated per (doc_id, text) row.

    A window is ``window_words`` consecutive words of an item (item_id, text), or the whole item if
    it is shorter. It matches where a document has at least ``containment`` of its shingles at the
    same relative offsets; the default requires an exact match. ``spans`` are the merged
    [start, end) word ranges of all matches. A document is contaminated if its spans are non-empty
    and cover at least ``min_hit_ratio`` of its words.

    Null and empty texts have no words, and long texts are not truncated. Rows are evaluated
    independently, regardless of id. Duplicate item ids are listed once; items with a null id
    produce hits but are not listed. Other columns are ignored. With no items, nothing is flagged.
    """
    if not 0 < containment <= 1 or min(window_words, shingle_words) < 1:
        raise ValueError(
            "containment must be in (0, 1], and windows and shingles hold a word"
        )
    shingle_words = min(shingle_words, window_words)

    def build() -> DataFrame:
        windows = materialize(_extract_windows(items, window_words))
        shingles = materialize(
            _explode_shingles(windows, shingle_words, Fraction(str(containment)))
        )
        scanned = materialize(_scan(docs, shingles, window_words, shingle_words))
        postings = scanned.filter(F.col("shingle").isNotNull())
        hits = materialize(
            _find_occurrences(postings, _select_prefix_shingles(shingles, postings))
        )
        window_items = windows.select("window_id", "item_id")
        item_ids = (
            join_materialized_lookup(
                hits.select("row", "window_id").distinct(),
                window_items,
                ["window_id"],
                "row",
            )
            .groupBy("row")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        findings = merge_spans(hits, ["row"]).join(item_ids, "row")
        doc_rows = scanned.filter("is_first").select("row", "doc_id", "n_words")
        return doc_rows.join(findings, "row", "left").drop("row")

    min_ratio = Fraction(str(min_hit_ratio))
    n_hit = F.col("n_hit")
    meets_threshold = (
        n_hit * min_ratio.denominator >= F.col("n_words") * min_ratio.numerator
    )
    spans, item_ids = (F.coalesce(name, F.array()) for name in ("spans", "item_ids"))
    return (
        materialize_result(docs.sparkSession, build)
        .select(
            "doc_id",
            "n_words",
            *alias_columns(
                n_hit=total_span_length(spans), spans=spans, item_ids=item_ids
            ),
        )
        .withColumn("contaminated", (n_hit > 0) & meets_threshold)
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, **settings: float
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns.

    Rows with a duplicate or null doc_id are distinguished by their text hash.
    """
    keyed = wrap_in_struct(
        docs, doc_id=F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    )
    findings = find_contamination(keyed.select("doc_id", "doc.text"), items, **settings)
    contaminated_ids = findings.filter("contaminated").select("doc_id")
    return join_findings(keyed, contaminated_ids, ["doc_id"], "left_anti").select(
        "doc.*"
    )


def _extract_windows(items: DataFrame, window_words: int) -> DataFrame:
    starts = positions(F.size("words") - window_words + 1)
    return (
        items.select("item_id", extract_words("text").alias("words"))
        .withColumn("start", F.explode(F.when(F.size("words") > 0, starts)))
        .select(
            "item_id",
            F.slice("words", F.col("start") + 1, window_words).alias("window"),
        )
        .withColumn("window_id", F.unhex(F.md5(F.array_join("window", " "))))
        .distinct()
    )


def _explode_shingles(
    windows: DataFrame, shingle_words: int, containment: Fraction
) -> DataFrame:
    """Return one row per shingle of each distinct window."""
    size = F.col("size")
    n_shingles = F.col("n_shingles")
    return (
        windows.select("window_id", "window")
        .distinct()
        .withColumn("size", F.least(F.size("window"), F.lit(shingle_words)))
        .withColumn("n_shingles", F.size("window") - size + 1)
        .withColumn(
            "needed",
            F.ceil(n_shingles * containment.numerator / containment.denominator),
        )
        .withColumn("offset", F.explode(positions(n_shingles)))
        .withColumn(
            "shingle", shingle_hash("window", F.col("offset"), shingle_words, size)
        )
    )


def _scan(
    docs: DataFrame, shingles: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return each document's first position and all positions that pass the Bloom filter.

    ``shingle`` is null unless the position passes the filter.
    """
    # Collects at most ``shingle_words`` values: only items shorter than a shingle add extra sizes.
    sizes = [row.size for row in shingles.select("size").distinct().collect()] or [
        shingle_words
    ]
    shingle = F.col("shingle")
    position = F.col("position")
    size = F.col("size")
    doc_shingles = (
        docs.select(
            "doc_id",
            *alias_columns(
                row=F.monotonically_increasing_id(), words=extract_words("text")
            ),
        )
        .withColumn("position", F.explode(positions(F.size("words"))))
        .withColumn("size", F.explode(F.lit(sizes)))
        .withColumn("shingle", shingle_hash("words", position, shingle_words, size))
    )

    context_radius = F.when(
        size == shingle_words, window_words - shingle_words
    ).otherwise(0)
    context_start = F.greatest(position - context_radius, F.lit(0))
    context = F.slice(
        "words", context_start + 1, position + size + context_radius - context_start
    )
    is_first = (position == 0) & (size == sizes[0])
    passes_filter = F.col("passes")
    return (
        apply_bloom_filter(doc_shingles, shingles, shingle)
        .filter(is_first | passes_filter)
        .select(
            "row",
            "doc_id",
            "position",
            *alias_columns(
                n_words=F.size("words").cast("long"),
                is_first=is_first,
                shingle=F.when(passes_filter, shingle),
                context_start=context_start,
                context=F.when(passes_filter, F.array_join(context, " ")),
            ),
        )
    )


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, then drop any with no corpus postings to join."""
    frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarest_first = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("frequency"), "offset"
    )
    return (
        join_lookup(shingles, frequencies, ["shingle"], "window_id", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter(F.col("rank") <= F.col("n_shingles") - F.col("needed") + 1)
        .filter(F.col("frequency").isNotNull())
        .select(*shingles.columns)
    )


def _find_occurrences(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    length = F.size("window")
    start = F.col("start")
    n_words = F.col("n_words")
    # Length and positional filters: aligned on the shared shingle, the window must fit the text.
    in_bounds = (length <= n_words) & (start >= 0) & (start + length <= n_words)
    candidate_words = F.slice(
        F.split("context", " "), start - F.col("context_start") + 1, length
    )

    def matches_at_offset(offset: Column) -> Column:
        return F.slice("seen", offset + 1, "size") == F.slice(
            "window", offset + 1, "size"
        )

    match_count = F.size(F.filter(positions(F.col("n_shingles")), matches_at_offset))
    return (
        join_lookup(postings, prefixes, ["shingle"], "row")
        .withColumn("start", F.col("position") - F.col("offset"))
        .withColumn("seen", F.explode(F.when(in_bounds, F.array(candidate_words))))
        .filter((F.col("seen") == F.col("window")) | (match_count >= F.col("needed")))
        .select("row", "window_id", "start", (start + length).alias("end"))
    )
