"""Units for measuring the length of repeated text: bytes or words."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import bytes_of


class TextUnit(NamedTuple):
    """Defines how UTF-8 text is split into symbols, both in Python tasks and in Spark expressions.

    ``symbols`` returns an integer per symbol and each text's offset in that array. ``excerpt`` takes
    the output of ``split``, a 1-based position and a count, and returns those symbols as UTF-8 text.
    """

    symbols: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    split: Callable[[Column], Column]
    excerpt: Callable[[Column, Column, Column], Column]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    word_lists = pc.ascii_split_whitespace(
        texts.cast(pa.large_binary()).view(pa.large_string())
    )
    words = word_lists.flatten().view(pa.large_binary())
    # Skip the empty strings produced by leading or trailing whitespace.
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
    )
    return hashes[encoded.indices.to_numpy()[non_empty]], np.searchsorted(
        non_empty, word_lists.offsets
    )


def _split_words(data: Column) -> Column:
    return F.regexp_extract_all(data.cast("string"), F.lit(r"\S+"), 0)


def _slice_words(words: Column, place: Column, count: Column) -> Column:
    return F.array_join(F.slice(words, place.cast("int"), count.cast("int")), " ").cast(
        "binary"
    )


BYTES = TextUnit(bytes_of, lambda data: data, F.substring)
WORDS = TextUnit(_hash_words, _split_words, _slice_words)
