from bisect import bisect_left
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, mutate_text, generate_text, with_edge_case_ids
from tests.rows import FORCE_LARGE_DATA_CONFIG
from tickloom.llm.repeats import find_repeats, remove_repeats
from tickloom.llm.suffix_sort import difference_cover, rank_suffixes
from tickloom.session import temporary_settings


def brute_force_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + min_bytes] for i in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        is_removed = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                is_removed[start : start + min_bytes] = True
        boundaries = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        results.append(
            (doc_id, len(text), boundaries[::2], boundaries[1::2], kept_bytes)
        )
    return results


def assert_matches_brute_force(spark, rows: list[tuple], min_bytes: int, **options):
    result_df = find_repeats(documents(spark, rows), min_bytes, **options)
    result_df = result_df.select(
        "doc_id", "n_bytes", "spans.start", "spans.end", "kept"
    )
    assert_same_rows(result_df, brute_force_repeats(rows, min_bytes))


def assert_matches_word_brute_force(
    spark, rows: list[tuple], min_words: int, **options
):
    texts = [tuple((text or "").encode().split()) for _, text in rows]
    windows = [
        [text[i : i + min_words] for i in range(len(text) - min_words + 1)]
        for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    expected = []
    for byte_result, text, doc_windows in zip(
        brute_force_repeats(rows, 400), texts, windows
    ):
        is_repeated = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            is_repeated[start : start + min_words] |= counts[window] > 1
        boundaries = np.flatnonzero(
            np.diff(is_repeated, prepend=False, append=False)
        ).tolist()
        expected.append((*byte_result, boundaries[::2], boundaries[1::2]))
    result_df = find_repeats(documents(spark, rows), min_words=min_words, **options)
    word_span_exprs = "word_spans.start AS first_words", "word_spans.end AS end_words"
    result_df = result_df.selectExpr(
        "doc_id", "n_bytes", "spans.start", "spans.end", "kept", *word_span_exprs
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("period", range(4, 65))
def test_difference_cover_generates_every_residue(period):
    cover = np.flatnonzero(difference_cover(period))
    assert set(((cover[:, None] - cover) % period).ravel()) == set(range(period))


@settings(deadline=None, max_examples=150)
@given(st.randoms(use_true_random=True), st.integers(8, 150), st.integers(1, 90))
def test_suffix_ranks_match_naive_sort(random, depth, period):
    data = bytearray((random.choices(b"\0 \xff", k=period) * 500)[:500])
    for index in random.sample(range(500), 4):
        data[index] = 1
    starts = sorted(random.sample(range(501 - depth), 200))
    keys = [
        (random.randrange(3), bytes(data[start : start + depth])) for start in starts
    ]
    buckets = np.array([bucket for bucket, _ in keys])
    ranks = rank_suffixes(
        np.frombuffer(data, np.uint8), np.array(starts), buckets, depth
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


def test_byte_repeats_match_brute_force(spark):
    rng = Random(6)
    base = generate_text(rng, 600)
    passage = generate_text(rng, 120)
    long = generate_text(rng, 30_000)
    exact, short = (rng.randbytes(200).hex()[:size] for size in (400, 399))
    texts = [
        generate_text(rng, 100),
        *(mutate_text(rng, base, 5) for _ in range(6)),
        *(f"<{exact}>", f"[{exact}]", exact, f"<{short}>", f"[{short}]"),
        *(passage[:300], passage[300:], f"{passage}é", f"{passage}è"),
        *("a" * 400, "b" * 401, "cd" * 200 + "c", "ef" * 201, "xyz" * 3000),
        f"{long} {long[50_000:50_700]}",
        *(None, "", "short", "short", base, generate_text(rng, 100)),
    ]
    assert_matches_brute_force(spark, with_edge_case_ids(texts), 400)


def test_splitting_skewed_buckets_preserves_byte_repeats(spark):
    rng = Random(7)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randint(0, 60)))

    lines = [rng.randbytes(size).hex() for size in (20, 28, 40)]
    texts = [
        generate_noise() + rng.choice(lines) + generate_noise() for _ in range(150)
    ]
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        assert_matches_brute_force(
            spark, list(enumerate(texts)), 60, bucket_stretches=2
        )


def test_word_repeats_match_brute_force(spark):
    rng = Random(8)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 51, "east")
    long = generate_text(rng, 40_000)
    exact, short = (" ".join(rng.choices("abcdefgh", k=size)) for size in (51, 50))
    words = passage.split()
    long_word = rng.randbytes(250).hex()
    texts = [
        generate_text(rng, 60),
        *(mutate_text(rng, base, 5) for _ in range(6)),
        *(f"< {exact} >", f"[ {exact} ]", f"< {short} >", f"[ {short} ]", f"x{exact}"),
        *(
            f"{sep}{sep.join(words)}{sep}"
            for sep in (" ", "\r\n", " \t\v\f", "\xa0", "\x1f")
        ),
        *(
            " ".join(words[:30]),
            " ".join(words[30:]),
            passage.upper(),
            long_word,
            long_word,
        ),
        *("x " * 51, "y " * 52, "u v w " * 1500),
        f"{long} {long[250_000:250_700]}",
        *(None, "", " \n", "short", "short", base, generate_text(rng, 100)),
    ]
    assert_matches_word_brute_force(spark, with_edge_case_ids(texts), 51)


def test_splitting_skewed_buckets_preserves_word_repeats(spark):
    rng = Random(9)

    def generate_noise() -> str:
        return " ".join(rng.choices("ab", k=rng.randint(0, 51)))

    lines = [generate_text(rng, size) for size in (35, 48, 70)]
    texts = [
        f"{generate_noise()}\n{rng.choice(lines)}\n\n{generate_noise()}"
        for _ in range(150)
    ]
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        assert_matches_word_brute_force(
            spark, list(enumerate(texts)), 51, bucket_stretches=2
        )


def test_remove_repeats_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = "x123456789y"
    rows = [
        (1, f"á{passage}é!"),
        (2, f"š{passage}è?"),
        (3, f" {passage}"),
        (4, None),
        (5, " "),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeats(docs, min_bytes=10)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "!"), (2, "?"), (4, None), (5, " ")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).isEmpty()


def test_empty_input_returns_no_word_spans(spark):
    assert (
        find_repeats(documents(spark, []), min_words=51).select("word_spans").isEmpty()
    )
