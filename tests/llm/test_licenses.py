import re
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, mutate_text, get_executed_plan, generate_text
from tickloom.llm.license_notices import NOTICES, Notice
from tickloom.llm.licenses import choose_band_settings, find_licenses


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"\w+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_longer_templates_use_fewer_more_selective_bands():
    assert choose_band_settings(1, 1, 1e-4) == (1, 69)
    assert choose_band_settings(30, 24, 1e-4) == (2, 40)


def test_identifies_every_notice_at_every_offset(spark):
    rng = Random(10)
    cases = [(notice, offset) for notice in NOTICES for offset in range(8)]
    texts = [
        f"{generate_text(rng, n)} {notice.text} {generate_text(rng, n % 3 * 5)}"
        for notice, n in cases
    ]
    result_df = find_licenses(documents(spark, list(enumerate(texts))))
    assert_same_rows(
        result_df, [(n, notice.license, 1.0) for n, (notice, _) in enumerate(cases)]
    )
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_edited_notice_detection_matches_brute_force(spark):
    rng = Random(11)
    notices = [
        Notice(str(n_words), generate_text(rng, n_words, "south"))
        for n_words in (3, 7, 12, 30, 120)
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 200))} {mutate_text(rng, notice.text, n_edits)} end"
        for notice in notices
        for n_edits in [0, 1, 2, 3] * 15
    ]
    containment_rows = [
        (
            doc_id,
            notice.license,
            len(shingles(text) & notice_shingles) / len(notice_shingles),
        )
        for notice in notices
        for notice_shingles in [shingles(notice.text)]
        for doc_id, text in enumerate(texts)
    ]
    result_df = find_licenses(documents(spark, list(enumerate(texts))), notices)
    assert_same_rows(result_df, [row for row in containment_rows if row[-1] >= 0.8])


def test_handles_edge_case_rows(spark):
    filler = generate_text(Random(12), 50_000)
    rows = [
        (1, f"{filler} RELEASED under\nthe (MIT) license"),
        (1, "all rights reserved"),
        (None, "CC BY-NC 4.0"),
        (None, "CC BY-NC 4.0"),
        (2, f"under the MIT {filler} the MIT License"),
        *((3, text) for text in (None, "", "all rights")),
    ]
    expected = [
        (1, "MIT"),
        (1, "LicenseRef-All-Rights-Reserved"),
        (None, "CC-BY-NC-4.0"),
    ]
    assert_same_rows(
        find_licenses(documents(spark, rows)).drop("containment"), expected
    )
    assert find_licenses(documents(spark, [])).isEmpty()


def test_rejects_notice_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="needs 3 words"):
        find_licenses(documents(spark, []), [Notice("MIT", "MIT License")])
