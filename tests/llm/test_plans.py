"""Test the plans on the sample corpus and the pipeline on synthetic cases."""

import re
from hashlib import sha256
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows, get_reference_sql, table_to_rows
from tests.llm.corpora import mutate_text, generate_text, table
from tickloom.llm import plans
from tickloom.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from tickloom.sources.storage import materialize

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM_SCHEMA = "item_id long, text string"
PLANS_WITH_REFERENCE_SQL = [
    plans.archived_pages,
    plans.benchmark_contamination,
    plans.near_duplicate_documents,
    plans.near_duplicate_embeddings,
]


@pytest.mark.parametrize(
    "plan", PLANS_WITH_REFERENCE_SQL, ids=lambda plan: plan.__name__
)
def test_plan_matches_reference_sql(spark, sample_dir, plan):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_reference_sql(plan)).to_arrow_table()
    actual = plan(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = plans.document_languages(spark, sample_dir).filter("held_out")
    predictions_df = predictions_df.join(
        read_corpus(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.9
    )


def test_finds_documents_with_license_notice(spark, sample_dir):
    docs = read_corpus(spark, sample_dir, "documents").collect()
    expected = [
        (doc.doc_id, bool(re.search("License|rights reserved", doc.text)))
        for doc in docs
    ]
    result_df = plans.document_licenses(spark, sample_dir)
    assert_same_rows(result_df.select("doc_id", F.col("n_licenses") > 0), expected)


def test_repeated_passage_of_short_words_is_reported_but_not_removed(spark, tmp_path):
    def build_row(doc_id: int, text: str, kept_text: str, *counts: int) -> tuple:
        removal_stats = (
            len(text) - len(kept_text),
            int(kept_text != text),
            sha256(kept_text.encode()).hexdigest(),
        )
        return doc_id, len(text), *removal_stats, *counts

    short_words, too_few_words, long_words = (
        " ".join(f"{prefix}{n}" for n in range(n_words))
        for prefix, n_words in (("s", 51), ("f", 50), ("lengthy", 60))
    )
    texts = [
        f"{marker} {passage}"
        for passage in (short_words, too_few_words, long_words)
        for marker in "<>"
    ]
    rows = [(n, text, None, None, None) for n, text in enumerate([*texts, None])]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        *(build_row(n, texts[n], texts[n], 51, 1) for n in (0, 1)),
        *(build_row(n, texts[n], texts[n], 0, 0) for n in (2, 3)),
        *(build_row(n, texts[n], texts[n][0], 60, 1) for n in (4, 5)),
        build_row(6, "", "", 0, 0),
    ]
    assert_same_rows(plans.repeated_passages(spark, str(tmp_path)), expected)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path, library_ids):
    rng = Random(16)
    languages = ["north", "south"] * 20
    clean_texts = {
        doc_id: generate_text(rng, 150, lang) for doc_id, lang in enumerate(languages)
    }
    passage = " ".join(f"w{n:03d}" for n in range(51))
    benchmark_text = generate_text(rng, 30)
    long_words = " ".join(f"word{n:03d}" for n in range(40))
    clean_texts |= {doc_id: f"{clean_texts[doc_id]} {long_words}" for doc_id in (8, 9)}
    injected_texts = {
        100: "12345 ???",
        101: None,
        102: clean_texts[0],
        103: mutate_text(rng, clean_texts[2], 1),
        104: f"{generate_text(rng, 200)}({passage})",
        105: f"{generate_text(rng, 200)}[{passage}]",
        106: f"{generate_text(rng, 100)} {benchmark_text}",
    }
    texts = clean_texts | injected_texts
    labels = [*languages, *["north"] * 6, None]
    rows = [
        (n, text, lang, None, len(text or ""))
        for (n, text), lang in zip(texts.items(), labels)
    ]
    table(spark, ITEM_SCHEMA, [(0, benchmark_text)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    docs = table(spark, DOCUMENT_SCHEMA, [*rows, rows[5]])
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [(100, 101), (102, 103), (), (106,)], strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        }
        if name == "suffix_array_dedup":
            texts = {
                doc_id: text.replace(passage, "") for doc_id, text in texts.items()
            }
        expected = [(doc_id, text, len(text)) for doc_id, text in texts.items()]
        duplicates = [expected[5]] if name == "language_id" else []
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        assert_same_rows(
            docs.select("doc_id", "text", "n_chars"), expected + duplicates
        )

    token_counts_df = pack(spark, docs, str(tmp_path)).groupBy("doc_id").sum("length")
    assert_same_rows(
        token_counts_df, [(n, len(library_ids(text)) + 1) for n, text in texts.items()]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, ITEM_SCHEMA, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
