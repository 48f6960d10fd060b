"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All but the last return the columns of
``documents`` and ignore any others. Null ids and duplicate rows are handled as documented by each
stage's operator, and empty input produces empty output.

The stages run sequentially on the same executors, where memory usage accumulates. They therefore
lower the session's maximum Arrow batch size, unless it has been set explicitly.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.language import fit_language_model, filter_identified
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.packing import pack_documents
from tickloom.llm.plans import TOKENIZER
from tickloom.llm.repeats import MIN_BYTES, remove_repeats
from tickloom.llm.tokens import UntruncatedTokenEncoder
from tickloom.sources.storage import materialize_result

# Fifty short words can fall below the default minimum repeat size, so use a lower byte threshold.
PASSAGE_WORDS = 50
MIN_REPEAT_BYTES = 200

_ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_SIZE = "4MB"


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier and drop texts that are null, ambiguous or have no letters.

    Documents without a ``lang`` label are excluded from training but are still classified.
    """
    docs = _select_document_columns(docs)
    return filter_identified(docs, fit_language_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest doc_id in each near-duplicate cluster. Texts with no words are all kept."""
    return drop_near_duplicates(_select_document_columns(docs))


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or more than 50 words.

    ``n_chars`` is recomputed for modified documents, and documents left with no content are
    dropped. Null and short texts pass through unchanged.
    """

    def is_passage(span_text: Column) -> Column:
        word_count = F.regexp_count(span_text, F.lit(r"\S+"))
        return (F.octet_length(span_text) >= MIN_BYTES) | (word_count > PASSAGE_WORDS)

    length = F.length("text").cast("long")
    docs = _select_document_columns(docs).withColumn("length_before", length)
    deduplicated_df = remove_repeats(docs, MIN_REPEAT_BYTES, is_passage)
    n_chars = F.when(length < F.col("length_before"), length).otherwise(
        F.col("n_chars")
    )
    return deduplicated_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Texts with no words are kept."""
    benchmark_df = read_corpus(spark, sf_dir, "benchmark")
    return drop_contaminated(_select_document_columns(docs), benchmark_df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, checksum and sequence position.

    A null text is encoded as just the end token.
    """
    pieces_df = pack_documents(
        _select_document_columns(docs), UntruncatedTokenEncoder.load(TOKENIZER)
    )
    piece_columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
    )
    return pieces_df.select(*piece_columns, "sequence_id", "offset", "ids")


def _select_document_columns(docs: DataFrame) -> DataFrame:
    conf = docs.sparkSession.conf
    conf.set(
        _ARROW_BATCH_SIZE_SETTING,
        conf.get(_ARROW_BATCH_SIZE_SETTING, _ARROW_BATCH_SIZE),
    )
    return docs.select(*DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", deduplicate_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
