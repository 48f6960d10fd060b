from itertools import batched
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, with_edge_case_ids
from tests.rows import to_dataframe
from tickloom.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    tokenize_and_split,
    pack_documents,
    pack_pieces,
)
from tickloom.sources.storage import materialize


def brute_force_best_fit(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[tuple[int, int]]:
    bins, placements, next_bin_id = [], [], 0
    for length in lengths:
        candidates = [entry for entry in bins if entry[1] + length <= capacity]
        if candidates:
            bins.remove(best_bin := max(candidates, key=lambda entry: entry[1]))
        else:
            best_bin = (next_bin_id, 0)
            next_bin_id = next_bin_id + 1
        placements.append(best_bin)
        if best_bin[1] + length < capacity:
            if len(bins) == max_open_bins:
                bins.remove(max(bins, key=lambda entry: entry[1]))
            bins.insert(0, (best_bin[0], best_bin[1] + length))
    return placements


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_packer_matches_brute_force_best_fit(lengths, open_bins):
    packer = BestFitPacker(20, open_bins)
    assert list(map(packer.place, lengths)) == brute_force_best_fit(
        lengths, 20, open_bins
    )


def test_packing_overhead_is_under_half_a_percent(spark):
    lengths = (
        np.random.default_rng(0).lognormal(6.3, 1, 30_000).astype(int) % 2048 + 1
    ).tolist()
    packed_df = pack_pieces(
        to_dataframe(spark, "doc_id long, length long", list(enumerate(lengths)))
    )
    assert (
        packed_df.select("sequence_id").distinct().count() < 1.005 * sum(lengths) / 2048
    )


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        BestFitPacker(20, 1).place(21)


def test_sequences_contain_every_token_exactly_once(spark, encoder, library_ids):
    rng = Random(9)
    texts = [generate_text(rng, rng.randint(1, 30)) for _ in range(60)]
    rows = with_edge_case_ids(
        [*texts, generate_text(rng, 5000), "a " * 63, "a " * 64, None, "", "b", "c"]
    )
    expected = [
        (doc_id, piece, 64 * piece, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, text in rows
        for piece, ids in enumerate(batched([*library_ids(text), 0], 64))
    ]
    pieces_df = materialize(
        tokenize_and_split(documents(spark, rows), encoder, capacity=64)
    )
    packed_df = materialize(
        pack_pieces(pieces_df, capacity=64, open_bins=4, shard_pieces=100)
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 64 and len(sequences) < len(
        expected
    )
    assert sum(map(len, sequences.values())) == sum(len(row[-1]) for row in expected)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)

    assert_same_rows(pack_pieces(packed_df.repartition(5), 64, 4, 100), packed_df)


def test_packs_documents_into_full_sequences(spark, encoder, library_ids):
    docs = documents(spark, [(1, "a b c d e"), (2, "f"), (3, None), (4, "g h")])
    sequences = assemble_sequences(pack_documents(docs, encoder, capacity=4)).collect()
    a, b, c, d, e, f, g, h = library_ids("a b c d e f g h")
    contents = {tuple(sorted(np.frombuffer(row.ids, "<u4"))) for row in sequences}
    assert contents == {(a, b, c, d), (0, 0, e, f), (0, 0, g, h)}


def test_empty_input_returns_no_pieces(spark, encoder):
    assert pack_pieces(tokenize_and_split(documents(spark, []), encoder)).isEmpty()
    assert pack_documents(documents(spark, []), encoder).isEmpty()
