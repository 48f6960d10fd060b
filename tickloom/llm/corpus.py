"""Read corpus datasets and join analysis results back to their documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.bloom import apply_bloom_filter
from tickloom.operators.joins import fits_broadcast
from tickloom.sources.datasets import dataset_uri

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(dataset_uri(data_dir, name))


def wrap_in_struct(docs: DataFrame, **keys: Column) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside the key columns to avoid name collisions."""
    return docs.select(F.struct("*").alias("doc"), *alias_columns(**keys))


def join_texts(
    texts: DataFrame, lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join texts to a materialized lookup table with one row per requested text.

    A bounded-size Bloom filter drops most unmatched texts before the shuffle.
    """
    flagged = apply_bloom_filter(texts, lookup, F.xxhash64(*join_keys))
    return flagged.filter("passes").drop("passes").join(lookup, list(join_keys))


def join_findings(
    docs: DataFrame, findings: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Left join or left anti join documents to materialized findings for a subset of them.

    Uses a broadcast join if the findings are small enough. Otherwise, the documents are scanned
    twice so that only those passing a Bloom filter are shuffled.
    """
    if fits_broadcast(findings):
        return docs.join(F.broadcast(findings), list(join_keys), how)
    flagged = apply_bloom_filter(docs, findings, F.xxhash64(*join_keys))
    joined = flagged.filter("passes").join(findings, list(join_keys), how)
    unmatched = flagged.filter(~F.col("passes"))
    return joined.unionByName(unmatched, allowMissingColumns=True).drop("passes")
