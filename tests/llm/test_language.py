from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    table,
    with_edge_case_ids,
)
from tickloom.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_identified,
    make_codewords,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rng = Random(13)
    languages = ["north"] * 300 + ["south", "east"] * 20
    rows = [(generate_text(rng, rng.randint(1, 60), lang), lang) for lang in languages]
    invalid_rows = [(None, "void"), ("", "void"), ("12 !", "void"), ("no label", None)]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, [*rows, *rows[:5], *invalid_rows]), sample_rows=50
    )


@pytest.mark.parametrize(
    "languages, distance", [(2, 1), (4, 4), (6, 16), (7, 13), (100, 7)]
)
def test_codewords_meet_minimum_hamming_distance(languages, distance):
    codewords = make_codewords(languages, 31)
    hamming_distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        hamming_distances.min() >= distance
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_decoding_corrects_bit_errors_and_applies_bit_weights():
    codewords = make_codewords(5, 31)
    unused = np.empty(0)
    model = LanguageModel(
        tuple("abcde"), codewords, unused, unused, np.full(codewords.shape, 1 / 15)
    )
    differing_bits = np.flatnonzero(codewords[2] != codewords[3])
    logits = 3.0 * codewords[2:3]
    logits[0, differing_bits[:3]] *= -1
    assert model.distances(logits).argmin() == 2
    logits[0, differing_bits[3:5]] *= -1
    assert model.distances(logits).argmin() == 3
    bit_weights = np.where(
        np.isin(np.arange(15), differing_bits[:5]), 0.0, 0.1
    ) * np.ones((5, 1))
    assert replace(model, trust=bit_weights).distances(logits).argmin() == 2


def test_identifies_language_of_unseen_texts(spark, model):
    rng = Random(14)
    cases = [
        (generate_text(rng, n_words, lang), lang)
        for lang in SYLLABLES
        for n_words in (5, 50, 40_000)
    ]
    cases += [(text, "und") for text in (None, "", "12 + 3 = ¼ →")]
    rows = with_edge_case_ids(cases)
    predictions_df = identify_languages(
        documents(spark, [(i, text) for i, (text, _) in rows]), model
    )
    assert model.languages == ("east", "north", "south")
    assert_same_rows(
        predictions_df.drop("score"), [(i, lang, False) for i, (_, lang) in rows]
    )
    for row in predictions_df.collect():
        assert row.score == 0 if row.lang_pred == "und" else 0.9 < row.score <= 1


def test_drops_texts_with_unknown_language(spark, model):
    valid_row = (1, generate_text(Random(15), 20, "south"))
    docs = documents(spark, [valid_row, (2, "漢字" * 20), (3, None), (4, "42")])
    filtered_df = filter_identified(docs, model, min_margin=0.5)
    assert filtered_df.columns == docs.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), [valid_row])


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("ja", "only")], ("only", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, rows))
    predictions_df = identify_languages(documents(spark, [(1, "text")]), model)
    assert_same_rows(predictions_df, [(1, *expected, False)])
    assert identify_languages(documents(spark, []), model).isEmpty()
