import math
import re
from random import Random

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    mutate_text,
    generate_text,
    table,
    with_edge_case_ids,
)
from tests.rows import FORCE_LARGE_DATA_CONFIG
from tickloom.llm.decontamination import drop_contaminated, find_contamination
from tickloom.session import temporary_settings

ITEM_SCHEMA = "item_id long, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple], containment: float
) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = words(item)
        width, ngram_size = min(len(item), 13), min(len(item), 5)
        offsets = range(width - ngram_size + 1)
        for window in (
            item[i : i + width] for i in range(len(item) - width + 1) if item
        ):
            for start in range(len(doc_words) - width + 1):
                if set(window).isdisjoint(
                    doc_window := doc_words[start : start + width]
                ):
                    continue
                n_matches = sum(
                    doc_window[j : j + ngram_size] == window[j : j + ngram_size]
                    for j in offsets
                )
                if n_matches >= math.ceil(containment * len(offsets)):
                    matched_positions.update(range(start, start + width))
                    matched_ids.add(item_id)
    return (
        len(doc_words),
        len(matched_positions),
        sorted(matched_ids - {None}),
        0 < len(matched_positions) >= len(doc_words) / 20,
    )


def assert_matches_brute_force(
    spark, docs: list[tuple], items: list[tuple], containment: float
):
    result_df = find_contamination(
        documents(spark, docs), table(spark, ITEM_SCHEMA, items), 13, containment
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, containment))
        for doc_id, text in docs
    ]
    assert_same_rows(result_df.drop("spans"), expected)
    assert {row[-1] for row in expected} == {True, False}


def test_finds_exact_window_matches_at_any_position(spark):
    rng = Random(2)
    long = generate_text(rng, 30)
    exact = generate_text(rng, 13)
    short = generate_text(rng, 7)
    items = [
        *enumerate(
            [long, exact, short, "Two words", "É", None, "?!", "ha " * 15, long]
        ),
        (1, "an item that shares its id"),
        (None, "an item without an id"),
    ]
    texts = [
        f"{generate_text(rng, 9)} {long}",
        f"{exact.title().replace('Ø', 'ø')}, {generate_text(rng, 247)}",
        f"{exact} {generate_text(rng, 248)}",
        " ".join(exact.split()[1:]),
        " ".join(exact.split()[:-1]),
        mutate_text(rng, long, 1),
        f"{short} {short} TWO-words",
        "é and É",
        "ha " * 40,
        "an item that shares its id; an item without an id",
        f"{generate_text(rng, 20_000, 'east')} {exact}",
        *(None, "", "...", exact, short),
    ]
    assert_matches_brute_force(spark, with_edge_case_ids(texts), items, 1.0)


def test_lower_containment_threshold_finds_edited_windows(spark):
    rng = Random(3)
    items = list(enumerate(generate_text(rng, n_words) for n_words in (40, 13, 9, 3)))
    texts = [
        mutate_text(rng, text, n_edits)
        for _, text in items
        for n_edits in (0, 1, 1, 2, 3)
    ]
    texts = [
        f"{generate_text(rng, n % 3)} {text} {generate_text(rng, n % 2)}"
        for n, text in enumerate(texts)
    ]
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        assert_matches_brute_force(spark, list(enumerate(texts)), items, 0.4)


def test_drops_only_contaminated_rows(spark, either_size):
    rows = [(1, "a leak"), (1, "clean"), (None, "the leak"), (None, None), (2, "")]
    docs = documents(spark, rows)
    clean_df = drop_contaminated(docs, table(spark, ITEM_SCHEMA, [(0, "leak")]))
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [rows[1], *rows[3:]])


def test_empty_tables(spark):
    result_df = find_contamination(
        documents(spark, [(1, "one two")]), table(spark, ITEM_SCHEMA, [])
    )
    assert_same_rows(result_df, [(1, 2, 0, [], [], False)])
    assert find_contamination(
        documents(spark, []), table(spark, ITEM_SCHEMA, [(0, "one")])
    ).isEmpty()
