"""Detect near-duplicate documents with HyperMinHash and verify them on their full shingle sets.

1. Sketch every document and collapse identical texts into one node.
2. Assign nodes with a matching band of compressed registers to the same LSH bucket.
3. Within buckets, use the collision-corrected estimate to link nodes into candidate clusters.
4. Within candidate clusters, compute exact similarity on the texts. Only these texts are shuffled.

Steps 3 and 4 run in bounded tiles without capping candidates, so a pair is missed only if it shares
no band or its estimate is five standard errors too low: a few per million at the threshold itself.
Large groups of texts that share only boilerplate are pruned first by :mod:`tickloom.llm.crowds`.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns, record
from tickloom.llm.arrays import bytes_of
from tickloom.llm.corpus import wrap_in_struct, join_findings, join_texts
from tickloom.llm.crowds import prune_large_groups
from tickloom.llm.hyperminhash import BUCKETS, REGISTER_DTYPE, HyperMinHash
from tickloom.llm.shingles import count_shingle_overlap, iter_shingle_set_chunks
from tickloom.llm.text import fingerprint, text_or_empty, positions, encode_utf8
from tickloom.llm.tiles import find_linked_components, with_component_ids
from tickloom.operators.joins import join_lookup
from tickloom.sources.storage import materialize, materialize_result

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MISS_CHANCE = 1e-5
_BLOCK_NODES = 512
_BLOCK_BYTES = 2 * 1024**2


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sketcher: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept per (doc_id, text) row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the minimum doc_id in the connected component; rows with that id are kept.

    Null, empty and blank texts have no shingles or links, and long texts are not truncated. Links
    depend only on text, so duplicate rows share a component and are all returned. Null ids are
    ignored when taking the minimum; a component with only null ids has a null id and is kept. Other
    columns are ignored, and empty input produces empty output.
    """
    return materialize_result(
        docs.sparkSession,
        lambda: _assign_components(docs, shingle_words, threshold, sketcher).select(
            "doc_id", "n_shingles", "component_id", "kept"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    sketcher: HyperMinHash = HyperMinHash(),
) -> DataFrame:
    """Keep one document per component of :func:`find_near_duplicates`, preserving all columns.

    Ties on the minimum doc_id are broken by the smallest text digest.
    """

    def build() -> DataFrame:
        rows = materialize(_assign_components(docs, shingle_words, threshold, sketcher))
        ties = rows.filter("kept").groupBy("root").count().filter(F.col("count") > 1)
        return (
            join_lookup(rows, ties, ["root"], "row", "left")
            .filter(~F.col("kept") | F.col("count").isNotNull())
            .select(
                *alias_columns(
                    key=_document_key(), tie=F.when(F.col("kept"), F.col("root"))
                )
            )
        )

    duplicate_keys = materialize_result(docs.sparkSession, build)
    keyed = wrap_in_struct(docs, key=_document_key(fingerprint(encode_utf8("text"))))
    tied_keys = duplicate_keys.filter(F.col("tie").isNotNull()).distinct()
    tie_groups = join_texts(keyed, tied_keys, ["key"]).groupBy("tie")
    return (
        join_findings(keyed, duplicate_keys.select("key"), ["key"], "left_anti")
        .select("doc")
        .union(
            tie_groups.agg(F.min_by("doc", "key.content").alias("doc")).select("doc")
        )
        .select("doc.*")
    )


def band_rows(threshold: float) -> int:
    """Return the maximum registers per band that meets the target miss rate at the threshold."""
    for rows in range(BUCKETS, 1, -1):
        if (1 - threshold**rows) ** (BUCKETS // rows) <= _MISS_CHANCE:
            return rows
    return 1


def _document_key(content: Column | str = "content") -> Column:
    return record(doc_id="doc_id", content=content)


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float, sketcher: HyperMinHash
) -> DataFrame:
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be in (0, 1], and a shingle must hold a word"
        )
    docs = docs.select(
        "doc_id",
        *alias_columns(
            text=text_or_empty("text"), content=fingerprint(encode_utf8("text"))
        )
    )
    sketches = materialize(_sketch_documents(docs, shingle_words, sketcher))
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_bytes", "n_shingles", "registers")
    ]
    nodes = materialize(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("content")
        .agg(
            *alias_columns(
                node=F.min("row"), doc_id=F.min("doc_id"), copies=F.count("*")
            ),
            *sketch_aggs
        )
    )
    components = _find_components(docs, nodes, shingle_words, threshold, sketcher)
    maps_to_self = (
        (F.col("copies") == 1)
        & (F.col("root") == F.col("node"))
        & F.col("component_id").eqNullSafe(F.col("doc_id"))
    )
    nodes = nodes.select("content", "node", "doc_id", "copies")
    component_lookup = (
        with_component_ids(nodes, components, "doc_id")
        .filter(~maps_to_self)
        .select("content", "root", "component_id")
    )
    return (
        join_lookup(
            sketches.drop("registers"), component_lookup, ["content"], "row", "left"
        )
        .withColumn("root", F.coalesce("root", "row"))
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _find_components(
    docs: DataFrame,
    nodes: DataFrame,
    shingle_words: int,
    threshold: float,
    sketcher: HyperMinHash,
) -> DataFrame:
    exact_threshold = Fraction(threshold).limit_denominator(10**6)

    def fetch_texts(members: DataFrame) -> DataFrame:
        node_metadata = nodes.select(
            "node", "n_bytes", "n_shingles", _document_key().alias("key")
        )
        keyed_members = materialize(members.join(node_metadata, "node"))
        texts = join_texts(
            docs.select(_document_key().alias("key"), "text"), keyed_members, ["key"]
        )
        return materialize(texts.dropDuplicates(["key"]).drop("key"))

    def prune_groups(members: DataFrame) -> DataFrame:
        return prune_large_groups(
            members, fetch_texts, shingle_words, exact_threshold, _BLOCK_NODES
        )

    candidate_clusters = find_linked_components(
        materialize(_find_shared_buckets(nodes, band_rows(threshold))),
        nodes.select("node", "n_shingles", "registers"),
        partial(_may_be_similar, sketcher, threshold),
        _BLOCK_NODES,
        prune_groups,
    )
    member_columns = alias_columns(
        node=F.explode(F.array("node", "parent")), group="parent"
    )
    texts = fetch_texts(candidate_clusters.select(*member_columns).distinct())
    weight = F.greatest("n_bytes", F.lit(_BLOCK_BYTES // _BLOCK_NODES))
    weight = F.least(weight, F.lit(_BLOCK_BYTES))
    return find_linked_components(
        texts.select("group", "node", *alias_columns(leader="group", weight=weight)),
        texts.select("node", "text"),
        partial(_are_similar, shingle_words, exact_threshold),
        _BLOCK_BYTES,
        prune_groups,
    )


def _sketch_documents(
    docs: DataFrame, shingle_words: int, sketcher: HyperMinHash
) -> DataFrame:
    @F.arrow_udf("n_shingles long, registers binary")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, registers = [], []
        for rows, set_ids, hashes in iter_shingle_set_chunks(texts, shingle_words):
            n_sets = rows.stop - rows.start
            sizes += np.bincount(set_ids, minlength=n_sets).tolist()
            registers += map(bytes, sketcher.sketch(n_sets, set_ids, hashes))
        columns = [pa.array(sizes, pa.int64()), pa.array(registers, pa.binary())]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "registers"])

    sketches = docs.select(
        "doc_id",
        "content",
        *alias_columns(n_bytes=F.octet_length("text"), sketch=sketch("text"))
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return sketches.select(row_id, "doc_id", "content", "n_bytes", "sketch.*")


def _find_shared_buckets(nodes: DataFrame, rows_per_band: int) -> DataFrame:
    """Return the memberships of all LSH buckets that contain more than one node."""
    band_bytes = rows_per_band * REGISTER_DTYPE.itemsize
    band = F.col("band")
    bucket = F.xxhash64(
        band, F.substring("registers", band * band_bytes + 1, band_bytes)
    )
    bands = F.explode(positions(F.lit(BUCKETS // rows_per_band)))
    members = nodes.withColumn("band", bands).select(bucket.alias("group"), "node")
    shared_buckets = (
        members.groupBy("group")
        .agg(*alias_columns(leader=F.min("node"), last=F.max("node")))
        .filter(F.col("leader") < F.col("last"))
        .drop("last")
    )
    return join_lookup(members, shared_buckets, ["group"], "node").withColumn(
        "weight", F.lit(1)
    )


def _may_be_similar(
    sketcher: HyperMinHash,
    threshold: float,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    data, _ = bytes_of(tile["registers"].combine_chunks())
    registers = data.view(REGISTER_DTYPE).reshape(-1, BUCKETS)
    return sketcher.may_reach(
        threshold, registers, tile["n_shingles"].to_numpy(), left, right
    )


def _are_similar(
    shingle_words: int,
    threshold: Fraction,
    tile: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    intersection, union = count_shingle_overlap(
        tile["text"].combine_chunks(), shingle_words, left, right
    )
    return intersection * threshold.denominator >= union * threshold.numerator
