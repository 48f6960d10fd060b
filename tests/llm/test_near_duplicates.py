from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    mutate_text,
    brute_force_component_ids,
    generate_text,
    with_edge_case_ids,
)
from tests.rows import FORCE_LARGE_DATA_CONFIG, to_dataframe
from tickloom.llm import near_duplicates
from tickloom.llm.crowds import prune_large_groups
from tickloom.llm.hyperminhash import BUCKETS, HyperMinHash, count_register_matches
from tickloom.llm.near_duplicates import (
    band_rows,
    drop_near_duplicates,
    find_near_duplicates,
)
from tickloom.llm.shingles import hashed_shingle_sets, count_shingle_overlap
from tickloom.llm.tiles import find_linked_pairs, build_tiles
from tickloom.session import temporary_settings


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def build_sketches(sketcher: HyperMinHash, *hash_sets: np.ndarray) -> np.ndarray:
    set_indices = np.repeat(
        np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets]
    )
    return sketcher.sketch(
        len(hash_sets),
        set_indices,
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("aAbÉ\0 \t\n\x1c\xa0", max_size=40), min_size=1), st.integers(1, 5)
)
def test_shingle_sets_match_python_reference(texts, size):
    shingle_sets = [shingles(text, size) for text in texts]
    text_indices, hashes = hashed_shingle_sets(pa.array(texts), size)
    assert np.bincount(text_indices, minlength=len(texts)).tolist() == [
        len(s) for s in shingle_sets
    ]
    assert len(set(hashes)) == len(set().union(*shingle_sets))

    texts, shingle_sets = [text for text, s in zip(texts, shingle_sets) if s], list(
        filter(None, shingle_sets)
    )
    if len(texts) > 1:
        indices = np.arange(len(texts))
        intersection, union = count_shingle_overlap(
            pa.array(texts), size, indices[:1], indices[1:]
        )
        assert intersection[0].tolist() == [
            len(shingle_sets[0] & s) for s in shingle_sets[1:]
        ]
        assert union[0].tolist() == [len(shingle_sets[0] | s) for s in shingle_sets[1:]]


@pytest.mark.parametrize("shared", [0, 4000, 8000])
def test_similarity_corrects_for_register_collision_bias(shared):
    sketcher = HyperMinHash(0)
    rng = np.random.default_rng(0)
    sizes = np.array([9000])
    raw, corrected = [], []
    for _ in range(40):
        hashes = rng.integers(2**64, size=18_000 - shared, dtype=np.uint64)
        sketches = build_sketches(sketcher, hashes[:9000], hashes[-9000:])
        matches, filled = count_register_matches(sketches[:1], sketches[1:])
        raw.append(matches / filled)
        corrected.append(sketcher.similarity(matches, filled, sizes, sizes))
    true_jaccard = shared / (18_000 - shared)
    assert abs(np.mean(corrected) - true_jaccard) < 0.015 < np.mean(raw) - true_jaccard


@pytest.mark.parametrize("union", [10, 100, 3000])
def test_pairs_at_threshold_share_a_band_and_pass_similarity_filter(union):
    sketcher = HyperMinHash()
    rng = np.random.default_rng(1)
    rows_per_band = band_rows(0.8)
    size, indices = union * 9 // 10, np.arange(2)
    for _ in range(300):
        hashes = rng.integers(2**64, size=union, dtype=np.uint64)
        sketches = build_sketches(sketcher, hashes[:size], hashes[-size:])
        assert (
            (sketches[0] == sketches[1])[: BUCKETS // rows_per_band * rows_per_band]
            .reshape(-1, rows_per_band)
            .all(axis=1)
            .any()
        )
        assert sketcher.may_reach(
            0.8, sketches, np.array([size, size]), indices[:1], indices[1:]
        ).all()


def test_tiles_cover_cross_label_pairs_once_and_skip_pairs_within_majority_label(spark):
    labels = [0] * 60 + [1, 1, 2, 3, 4, 5, 6]
    rows = [(7, node, label, 1) for node, label in enumerate(labels)] + [
        (8, 0, 0, 1),
        (8, 1, 0, 1),
    ]
    members_df = to_dataframe(
        spark, "group long, node long, label long, weight long", rows
    )

    def summarize_tile(tile: pa.Table) -> pa.Table:
        left, right = tile["node"].to_numpy()[
            np.array(find_linked_pairs(tile, lambda *_: True))
        ]
        edges = zip(np.minimum(left, right).tolist(), np.maximum(left, right).tolist())
        return pa.table(
            {"rows": [len(tile)], "pairs": [" ".join(f"{a}-{b}" for a, b in edges)]}
        )

    tiles = build_tiles(members_df, spark.range(70).toDF("node"), 5)
    tiles = tiles.applyInArrow(summarize_tile, "rows long, pairs string").collect()
    expected = [
        f"{a}-{b}"
        for b in range(len(labels))
        for a in range(b)
        if labels[a] != labels[b]
    ]
    assert sorted(pair for tile in tiles for pair in tile.pairs.split()) == sorted(
        expected
    )
    assert len(tiles) <= 2 * 12 + 3 and max(tile.rows for tile in tiles) < 20


def test_prunes_large_groups_by_unique_shingle_count(spark):
    # With 80 shared words, two texts meet the threshold with at most 20 unique words combined.
    footer = " ".join(f"w{n}" for n in range(80))
    unique_counts = [0, 10, 11, 20, 21]
    rows = [
        (n, 80 + n, footer + "".join(f" {n}/{i}" for i in range(n)))
        for n in unique_counts
    ]
    texts_df = to_dataframe(spark, "node long, n_shingles long, text string", rows)
    member_rows = [*((1, node) for node in unique_counts), (2, 20), (2, 21)]
    members_df = to_dataframe(spark, "group long, node long", member_rows)
    members_df = members_df.selectExpr("*", "node AS root", "node AS label")
    pruned_df = prune_large_groups(
        members_df, lambda df: df.join(texts_df, "node"), 1, Fraction(4, 5), 2
    )
    expected = [
        (1, 0, 0),
        (1, 10, 10),
        (1, 11, -1),
        (1, 20, -1),
        (2, 20, 20),
        (2, 21, 21),
    ]
    assert_same_rows(pruned_df.drop("root"), expected)


def test_connected_components_match_brute_force(spark, monkeypatch):
    # Use tiny blocks so the cluster of borderline near-duplicates spans many tiles.
    monkeypatch.setattr(near_duplicates, "_BLOCK_NODES", 16)
    monkeypatch.setattr(near_duplicates, "_BLOCK_BYTES", 8000)
    rng = Random(4)
    base = generate_text(rng, 100)
    long = generate_text(rng, 100_000)
    chain = [generate_text(rng, 100)]
    while len(chain) < 8:
        chain.append(mutate_text(rng, chain[-1], 4))
    texts = [
        *(mutate_text(rng, base, rng.randint(0, 7)) for _ in range(90)),
        *(
            f"{base} {generate_text(rng, rng.randint(10, 40), 'south')}"
            for _ in range(80)
        ),
        *rng.sample(chain, len(chain)),
        *(generate_text(rng, 60) for _ in range(10)),
        *("a b c d e", "A\tb c d e f ", "p q r s", "p q r s t", "one", "ONE", "É", "é"),
        *(
            None,
            None,
            "",
            " \n",
            long,
            mutate_text(rng, long, 500),
            chain[0],
            generate_text(rng, 9),
        ),
    ]
    ids, texts = zip(*with_edge_case_ids(texts))
    shingle_sets = [shingles(text, 2) for text in texts]

    def is_near_duplicate(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    component_ids = brute_force_component_ids(ids, is_near_duplicate)
    with temporary_settings(spark, FORCE_LARGE_DATA_CONFIG):
        result_df = find_near_duplicates(
            documents(spark, list(zip(ids, texts))), shingle_words=2
        )
    assert_same_rows(
        result_df,
        [(i, len(s), c, i == c) for i, s, c in zip(ids, shingle_sets, component_ids)],
    )


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = Random(5)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    expected = [(1, text_a), (1, text_b), (None, text_c), (7, None), (7, None)]
    duplicates = [
        (1, text_a),
        (2, mutate_text(rng, text_a, 1)),
        (None, text_b),
        (None, text_c),
    ]
    docs = documents(spark, expected + duplicates)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
