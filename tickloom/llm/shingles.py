"""Compute word shingle sets for the texts within a single task.

Texts are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle
size yields one shingle containing all of them, and a text with no words yields none.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_byte_view,
    bytes_of,
    is_run_start,
    mix64,
    sizes_to_offsets,
    chunk_slices,
    expand_counts,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_CHUNK_BYTES = 2**19
_MAX_MATRIX_ELEMENTS = 2**22


def iter_shingle_set_chunks(
    texts: pa.Array, shingle_size: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield the row slice and :func:`hashed_shingle_sets` result of each CPU-cache-sized chunk."""
    for row_slice in chunk_slices(pc.binary_length(texts), _HASH_CHUNK_BYTES):
        yield row_slice, *hashed_shingle_sets(texts[row_slice], shingle_size)


def hashed_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (text index, 64-bit hash) for each text's distinct shingles, sorted by that pair."""
    data, offsets = bytes_of(pc.ascii_lower(texts))
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    word_hashes = _hash_words(data, starts, ends)
    text_idx, columns = _shingle_words(
        word_hashes, np.diff(np.searchsorted(starts, offsets)), shingle_size
    )
    hashes = np.zeros(len(text_idx), np.uint64)
    for column in columns:
        hashes = mix64(hashes * GOLDEN_RATIO_64 + column)
    for start, end in pairwise(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)).tolist()
    ):
        hashes[start:end].sort()
    is_first_occurrence = is_run_start(hashes) | is_run_start(text_idx)
    return text_idx[is_first_occurrence], hashes[is_first_occurrence]


def count_shingle_overlap(
    texts: pa.Array, shingle_size: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle set intersection and union sizes for every (left, right) pair of texts.

    Compares the actual words rather than their hashes. Every text must contain at least one word.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    word_ids = _dictionary_encode(words.flatten()) + 1
    text_idx, columns = _shingle_words(
        word_ids, words.value_lengths().to_numpy(), shingle_size
    )
    shingle_ids = columns[0]
    for column in columns[1:]:
        shingle_ids = _dictionary_encode(
            pa.array(shingle_ids * (len(word_ids) + 1) + column)
        )
    composite_keys = np.sort(shingle_ids * len(texts) + text_idx)
    shingle_ids, text_idx = np.divmod(
        composite_keys[is_run_start(composite_keys)], len(texts)
    )
    set_sizes = np.bincount(text_idx, minlength=len(texts))

    # Skip shingles found in only one text, since they cannot be shared by two different texts.
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    shingle_ids = np.cumsum(is_run_start(shingle_ids[is_shared])) - 1
    text_idx = text_idx[is_shared]
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    block_width = max(_MAX_MATRIX_ELEMENTS // len(texts), 1)
    for block_start in range(0, shingle_ids.max(initial=-1) + 1, block_width):
        block = slice(
            *np.searchsorted(shingle_ids, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (len(texts), shingle_ids[block][-1] - block_start + 1), np.float32
        )
        incidence[text_idx[block], shingle_ids[block] - block_start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return (
        intersection_sizes,
        set_sizes[left, None] + set_sizes[right] - intersection_sizes,
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte chunks, mixing in each chunk's distance from the end of the word."""
    chunk_counts = (ends - starts + 7) >> 3
    word_idx, chunk_idx = expand_counts(chunk_counts)
    chunk_starts = starts[word_idx] + 8 * chunk_idx
    remaining_bytes = ends[word_idx] - chunk_starts
    values = (
        sliding_byte_view(data, "<u8")[chunk_starts]
        & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    hashes = mix64(mix64(values) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
    return np.add.reduceat(hashes, sizes_to_offsets(chunk_counts)[:-1])


def _shingle_words(
    words: np.ndarray, counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each shingle's text index and one array per word position, zero-padding short texts."""
    text_idx, shingle_idx = expand_counts(
        np.where(counts > 0, np.maximum(counts - shingle_size + 1, 1), 0)
    )
    offsets = sizes_to_offsets(counts)
    padded = np.insert(words, np.repeat(offsets[1:], shingle_size), 0)
    starts = offsets[text_idx] + shingle_size * text_idx + shingle_idx
    return text_idx, [padded[starts + i] for i in range(shingle_size)]


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
