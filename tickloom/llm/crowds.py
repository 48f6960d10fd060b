"""Lossless pruning of large candidate groups whose texts overlap but are not near-duplicates.

Pages sharing boilerplate, such as a long footer, hash to the same buckets, and comparing all pairs
is quadratic. However, each has ``exclusive`` shingles that no other group member has, which count
towards the union of any pair but never its intersection. With ``shared`` as the count of its
remaining shingles, a Jaccard similarity of at least ``t`` requires

    t * (exclusive + other_exclusive) <= (1 - t) * shared.

A text whose exclusive shingles alone exceed this budget cannot match any other in the group. Two
texts that each use more than half of their budget cannot match each other.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.shingles import iter_shingle_set_chunks
from tickloom.operators.joins import join_materialized_lookup
from tickloom.sources.storage import materialize

_DISTINCTIVE_LABEL = -1


def prune_large_groups(
    members: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    shingle_words: int,
    threshold: Fraction,
    max_components: int,
) -> DataFrame:
    """Drop or relabel members of groups with more than ``max_components`` connected components.

    ``fetch_texts`` adds ``text`` and ``n_shingles`` to a DataFrame of distinct nodes.
    """
    large_groups = materialize(
        members.filter(F.col("node") == F.col("root"))
        .groupBy("group")
        .agg((F.count("*") > max_components).alias("is_crowd"))
        .filter("is_crowd")
    )
    if large_groups.isEmpty():
        return members
    flagged = join_materialized_lookup(members, large_groups, ["group"], "node", "left")
    texts = fetch_texts(flagged.filter("is_crowd").select("node").distinct())
    shingle_counts = _count_exclusive_shingles(texts, shingle_words).join(
        texts.select("node", "n_shingles"), "node"
    )

    cost = F.when(F.col("is_crowd"), F.col("own") * threshold.numerator)
    budget = (F.col("n_shingles") - F.col("own")) * (
        threshold.denominator - threshold.numerator
    )
    label = F.when(cost > budget, None).when(2 * cost > budget, _DISTINCTIVE_LABEL)
    return materialize(
        flagged.join(shingle_counts, "node", "left")
        .withColumn("label", label.otherwise(F.col("label")))
        .filter(F.col("label").isNotNull())
        .select(*members.columns)
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles exclusive to each text. Hash collisions can only lower the count."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, row_ids, hashes in iter_shingle_set_chunks(
                batch["text"], shingle_words
            ):
                columns = [
                    batch["node"][row_slice].take(row_ids),
                    hashes.view(np.int64),
                ]
                yield pa.record_batch(columns, ["node", "shingle"])

    return (
        texts.select("node", "text")
        .mapInArrow(explode_shingles, "node long, shingle long")
        .groupBy("shingle")
        .agg(*alias_columns(node=F.min("node"), holders=F.count("*")))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
