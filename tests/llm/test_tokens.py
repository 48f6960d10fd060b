from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    get_executed_plan,
    generate_text,
    with_edge_case_ids,
)
from tickloom.llm.tokens import UntruncatedTokenEncoder, count_tokens

FRAGMENTS = st.sampled_from(
    ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "'s", "'LL", "ΟΔΟΣ", "İ", "12", "the", "e"]
    + list(" \n\x1c\x85\xa0\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}.'漢😀")
)
TEXTS = st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join)


def encode_texts(encoder: UntruncatedTokenEncoder, texts: list[str]) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts))
    return [
        tokens.tolist()
        for ids, counts in batches
        for tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_reference_tokenizer(encoder, library_ids, texts):
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_latin_character_splitting_matches_reference_tokenizer(encoder, library_ids):
    texts = [f"{c} a{c}b 1{c}2 .{c}{c}. '{c}" for c in map(chr, range(0x400))]
    assert encode_texts(encoder, texts) == [library_ids(text) for text in texts]


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges(tmp_path):
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    Tokenizer(models.BPE(vocabulary, merges)).save(str(tmp_path / "tiny.json"))
    tiny_encoder = UntruncatedTokenEncoder.load("tiny.json", str(tmp_path))
    assert tiny_encoder.whole_tokens.keys() == {"a", "b", "c", "bc", "ab"}
    assert encode_texts(tiny_encoder, ["abc", "ab"]) == [[0, 3], [4]]


def test_supports_whitespace_preserving_tokenizer():
    byte_encoder = UntruncatedTokenEncoder.load("byte_bpe_50k.json")
    texts = ["Two  spaces,\n\n and ünusual words. ", "", "a<|endoftext|>b"]
    expected = [
        byte_encoder.tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode_texts(byte_encoder, texts) == expected


def test_counts_tokens_for_every_row_without_shuffle(spark, encoder, library_ids):
    texts = [
        "a " * 2048,
        "a " * 2049,
        generate_text(Random(8), 50_000),
        "z" * 50_000,
        None,
        "",
        " ",
        "é",
    ]
    rows = with_edge_case_ids(texts)
    sizes = [
        (doc_id, len((text or "").encode()), len(library_ids(text)))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(documents(spark, rows), encoder)
    assert_same_rows(counts_df, [(*row, row[-1] > 2048) for row in sizes])

    unshuffled_df = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    plan = get_executed_plan(count_tokens(unshuffled_df, encoder))
    assert "Exchange" not in plan and plan.count("count(") == 1


def test_empty_input_returns_no_rows(spark, encoder):
    assert count_tokens(documents(spark, []), encoder).isEmpty()
