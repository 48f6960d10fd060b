"""Plans that run the corpus operators with production settings on the tables in a data directory.

Each plan returns counts and digests for every row. Call the operators directly to get the
underlying texts, spans and archives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import alias_columns
from tickloom.llm.corpus import read_corpus
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.licenses import find_licenses
from tickloom.llm.near_duplicates import find_near_duplicates
from tickloom.llm.packing import tokenize_and_split, pack_pieces
from tickloom.llm.repeats import find_repeats
from tickloom.llm.similar_vectors import find_similar_vectors
from tickloom.llm.text import total_span_length
from tickloom.llm.tokens import UntruncatedTokenEncoder, count_tokens
from tickloom.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tickloom.llm.warc import WarcArchive
from tickloom.sources.storage import Location, create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("org", "/", ALLOW),
    UrlRule("example.org", "/es/", BLOCK),
    UrlRule("example.org", "/en/1", BLOCK),
    UrlRule("com", "/fr/", ALLOW),
    UrlRule("com", "/de/", BLOCK),
)
# Keywords that flag a URL as a likely gambling, pharmacy, adult, piracy or advertising page.
SPAM_KEYWORDS = "casino poker bets betting pills viagra porn xxx warez ads".split()
# A passage has over 50 words. With short words, it can still be below the byte limit for removal.
MIN_PASSAGE_WORDS = 51


def archived_pages(
    spark: SparkSession, data_dir: str, home: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive (in ``home``, if given) and report the records read back."""
    archive = WarcArchive(
        Location(spark, home) if home else create_scratch_folder(spark, "warc")
    )
    archive.write(read_corpus(spark, data_dir, "pages"))
    payload_cols = alias_columns(
        payload_bytes=F.octet_length("payload").cast("long"),
        payload_digest=F.sha1("payload"),
    )
    return archive.read_pages().select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL, learning URL templates from the rules and spam keywords."""
    has_spam_keyword = F.col("url").rlike(
        f"(?i)(?<![a-z])({'|'.join(SPAM_KEYWORDS)})(?![a-z])"
    )
    return classify_urls(
        read_corpus(spark, data_dir, "pages"), URL_RULES, F.when(has_spam_keyword, True)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and digest of the matched items."""
    docs, items = (
        read_corpus(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    item_cols = alias_columns(
        n_items=F.size("item_ids").cast("long"), items_sha256=F.sha2(item_ids_csv, 256)
    )
    return find_contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=2
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document long repeats cover, with a digest of the remaining text.

    The last two columns count repeated passages of over 50 words, whether or not they are removed.
    """
    docs = read_corpus(spark, data_dir, "documents")
    return find_repeats(docs, min_words=MIN_PASSAGE_WORDS).select(
        "doc_id",
        "n_bytes",
        *alias_columns(
            n_removed=total_span_length("spans"),
            n_spans=F.size("spans").cast("long"),
            kept_sha256=F.sha2("kept", 256),
            n_passage_words=total_span_length("word_spans"),
            n_passages=F.size("word_spans").cast("long"),
        ),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count, its near-duplicate cluster and whether it is kept."""
    return find_similar_vectors(read_corpus(spark, data_dir, "embeddings"))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those exceeding the training sequence length."""
    encoder = UntruncatedTokenEncoder.load(TOKENIZER, tokenizer_dir)
    return count_tokens(read_corpus(spark, data_dir, "documents"), encoder)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, comma-separated, and its best notice containment score."""
    docs = read_corpus(spark, data_dir, "documents")
    agg_cols = alias_columns(
        n_licenses=F.count("*"),
        licenses=F.array_join(F.sort_array(F.collect_list("license")), ","),
        containment=F.max("containment"),
    )
    licenses_by_doc = (
        find_licenses(docs).groupBy(F.col("doc_id").alias("found_in")).agg(*agg_cols)
    )
    return (
        docs.select("doc_id")
        .join(licenses_by_doc, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
        .drop("found_in")
        .fillna({"n_licenses": 0, "licenses": ""})
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read_corpus(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    ).select("doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum of its token ids."""
    encoder = UntruncatedTokenEncoder.load(TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(read_corpus(spark, data_dir, "documents"), encoder)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
