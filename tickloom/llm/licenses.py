"""Detect license notices with MinHash LSH over sliding windows in pure Spark SQL.

Each text is split into windows of eight three-word shingles, with a stride of four words. Each
window's MinHash band keys are joined to those of the templates, and the excerpt around a collision
is verified with an exact shingle containment check. The corpus is scanned once and not shuffled.

Band settings are derived per template from the worst case that must still be detected: a passage
with the minimum number of matching shingles, spread over the maximum number of windows. See
:func:`choose_band_settings`.
"""

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from random import Random
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import evaluate_once
from tickloom.llm.license_notices import NOTICES, Notice
from tickloom.llm.text import WORD_PATTERN, positions, shingle_hash, extract_words

CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4

_SHINGLE_WORDS = 3
_WINDOW = 8
_STRIDE = _WINDOW // 2
_MAX_ROWS_PER_BAND = 2
_MAX_HASHES = 80
# Limits the broadcast size of the template band keys, which take about 30 bytes each.
_MAX_KEYS = 2_000_000


class BandSettings(NamedTuple):
    rows: int
    count: int


def choose_band_settings(
    n_shingles: int, min_matches: int, miss_probability: float
) -> BandSettings:
    """Choose LSH bands that rarely miss a passage with ``min_matches`` of a template's shingles.

    The even and odd windows each partition a text, and the better-aligned partition covers the
    passage with a bounded number of windows. One of these contains at least the average number of
    matching shingles, as does a template window, which gives a lower bound on their Jaccard
    similarity. Bands use as many rows as that bound allows, since more rows reduce false positives.
    """
    n_windows = math.ceil((n_shingles + _STRIDE - 1) / _WINDOW)
    min_overlap = math.ceil(min_matches / n_windows)
    similarity = min_overlap / (_WINDOW + min(n_shingles, _WINDOW) - min_overlap)
    if similarity == 1:
        return BandSettings(_MAX_ROWS_PER_BAND, 1)
    options = [
        BandSettings(rows, math.ceil(math.log(miss_probability, 1 - similarity**rows)))
        for rows in range(1, _MAX_ROWS_PER_BAND + 1)
    ]
    return max(
        (bands for bands in options if math.prod(bands) <= _MAX_HASHES),
        default=options[0],
    )


def find_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    containment: float = CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return (doc_id, license, containment) for each license detected in (doc_id, text) rows.

    A notice matches if an excerpt a few times its length contains at least ``containment`` of its
    distinct shingles, ignoring ASCII case, punctuation and whitespace. Notices that tie for the
    best match within a family are all reported.

    Null texts and texts under three words never match, and long texts are not truncated. Rows with
    the same doc_id, including null, are treated as one document. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < containment <= 1 or not 0 < miss_probability < 1:
        raise ValueError("containment must be in (0, 1], and the miss chance in (0, 1)")
    templates, bands = _build_templates(
        docs.sparkSession, notices, containment, miss_probability
    )
    index = (
        _explode_band_keys(templates, bands, stride=1)
        .filter(
            (F.col("rows") == F.col("band_rows"))
            & (F.col("band") < F.col("band_count"))
        )
        .select("key", "template", F.size("words").alias("reach"))
        .distinct()
    )
    # Align excerpts to multiples of the template length so nearby collisions are verified once.
    start = F.col("start")
    template_length = F.col("reach")
    excerpt_start = F.greatest(
        start - start % template_length - template_length, F.lit(0)
    )
    excerpt = F.array_join(
        F.slice("words", excerpt_start + 1, 3 * template_length + _WINDOW), " "
    )
    candidates = (
        _explode_band_keys(
            docs.select("doc_id", extract_words("text").alias("words")), bands, _STRIDE
        )
        .join(F.broadcast(index), "key")
        .select("doc_id", "template", excerpt.alias("excerpt"))
        .distinct()
    )
    match_count = F.size(F.array_intersect(_build_shingles(F.col("seen")), "shingles"))
    family_window = Window.partitionBy("doc_id", "family")
    return (
        candidates.join(F.broadcast(templates.drop("words")), "template")
        .select("*", evaluate_once(seen=F.split("excerpt", " ")))
        .select("*", evaluate_once(shared=match_count))
        .filter(F.col("shared") >= F.col("needed"))
        .groupBy("doc_id", "family", "license")
        .agg(F.max(F.col("shared") / F.size("shingles")).alias("containment"))
        .withColumn("closest", F.max("containment").over(family_window))
        .filter(F.col("containment") == F.col("closest"))
        .groupBy("doc_id", "license")
        .agg(F.max("containment").alias("containment"))
    )


def _build_templates(
    spark: SparkSession,
    notices: Sequence[Notice],
    containment: float,
    miss_probability: float,
) -> tuple[DataFrame, set[BandSettings]]:
    rows, used_settings, n_keys = [], set(), 0
    for template_id, notice in enumerate(notices):
        words = re.findall(WORD_PATTERN, notice.text.encode().lower().decode())
        shingles = list(zip(*(words[i:] for i in range(_SHINGLE_WORDS))))
        if not shingles:
            raise ValueError(f"a notice needs {_SHINGLE_WORDS} words: {notice.text!r}")
        min_matches = math.ceil(Fraction(str(containment)) * len(set(shingles)))
        bands = choose_band_settings(len(shingles), min_matches, miss_probability)
        used_settings.add(bands)
        n_keys += len(shingles) * bands.count
        labels = {"license": notice.license, "family": notice.family or notice.license}
        banding = {"band_rows": bands.rows, "band_count": bands.count}
        rows.append(
            {
                "template": template_id,
                "words": words,
                "needed": min_matches,
                **labels,
                **banding,
            }
        )
    if not 0 < n_keys <= _MAX_KEYS:
        raise ValueError(
            f"the notices have {n_keys} band keys; a scan takes 1 to {_MAX_KEYS}"
        )
    schema = (
        "template int, words array<string>, needed int, license string, family string"
    )
    templates = spark.range(1).select(
        _inline_literal_rows(rows, f"{schema}, band_rows int, band_count int")
    )
    return (
        templates.withColumn(
            "shingles", F.array_distinct(_build_shingles(F.col("words")))
        ),
        used_settings,
    )


def _build_shingles(words: Column) -> Column:
    return F.transform(
        positions(F.size(words) - _SHINGLE_WORDS + 1),
        lambda start: F.array_join(F.slice(words, start + 1, _SHINGLE_WORDS), " "),
    )


def _explode_band_keys(
    texts: DataFrame, settings: set[BandSettings], stride: int
) -> DataFrame:
    """Return one row per window of ``words`` and band in use, with its ``start`` and ``key``."""
    n_shingles = F.size("words") - _SHINGLE_WORDS + 1
    # Pad a short final window by repeating its last shingle, which does not affect the MinHash.
    shingle_starts = (
        F.least(F.col("start") + i, n_shingles - 1) for i in range(_WINDOW)
    )
    hashes = {
        f"hash_{i}": F.shiftrightunsigned(
            shingle_hash("words", start, _SHINGLE_WORDS), 33
        )
        for i, start in enumerate(shingle_starts)
    }

    def compute_minhash(row: int) -> Column:
        # An odd multiplier permutes the 32-bit integers; a 31-bit hash keeps the product in a long.
        permuted = (
            (F.col(name) * F.col(f"factor_{row}")).bitwiseAND(2**32 - 1)
            for name in hashes
        )
        return F.when(F.col("rows") > row, F.least(*permuted))

    return (
        texts.withColumn(
            "start", F.explode(F.when(n_shingles > 0, positions(n_shingles, stride)))
        )
        .select("*", evaluate_once(**hashes))
        .select("*", _explode_bands(settings))
        .withColumn(
            "key",
            F.xxhash64("factor_0", *map(compute_minhash, range(_MAX_ROWS_PER_BAND))),
        )
    )


def _explode_bands(settings: set[BandSettings]) -> Column:
    """Generate one row per band used by any template, with its hash multipliers."""
    factor_columns = [f"factor_{row}" for row in range(_MAX_ROWS_PER_BAND)]
    bands = []
    for rows, band in sorted(
        {(rows, band) for rows, count in settings for band in range(count)}
    ):
        rng = Random(f"{rows}/{band}")
        multipliers = {name: rng.getrandbits(32) | 1 for name in factor_columns}
        bands.append({"rows": rows, "band": band, **multipliers})
    return _inline_literal_rows(
        bands, ", ".join(f"{name} long" for name in ("rows", "band", *factor_columns))
    )


def _inline_literal_rows(rows: list[dict], schema: str) -> Column:
    return F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>"))
