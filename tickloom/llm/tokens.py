"""BPE token counting and encoding, with a fast path for single-token words.

A string in the vocabulary does not always encode to one token, because the merge order may split
it differently. Each vocabulary string is therefore encoded once at load time, and those that yield
one token go into a lookup table. Only pre-tokens missing from that table go through BPE merging.
"""

import codecs
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.functions.columns import ColumnOrName, alias_columns
from tickloom.llm.arrays import chunk_slices
from tickloom.llm.text import text_or_empty

TOKEN_LIMIT = 2048

# Pipeline config of a tokenizer that lowercases, drops whitespace and splits text into words.
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Up to U+02FF, NFC is a no-op and all Unicode versions agree on case and character class.
_NON_LATIN_PATTERN = r"[^\x00-\x{2FF}]"
# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points from 256 up.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

_PRE_TOKEN_OR_NEWLINE = regex.compile(f"{_PRE_TOKEN_PATTERN}|\n")
_ENCODE_BATCH_BYTES = 8 * 1024**2
_MAX_TOKENS_PER_BATCH = 2**19
_STRING_BATCH_SIZE = 2**14


@dataclass(frozen=True)
class UntruncatedTokenEncoder:
    """Produces the same ids as ``tokenizers``, without adding special tokens or truncating."""

    tokenizer: Tokenizer
    whole_tokens: dict[str, int]
    added_tokens: tuple[str, ...]
    splits_words: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a BPE tokenizer's JSON file from ``folder`` (default: ``$TOKENIZER_DIR``).

        The file is only needed on the driver.
        """
        tokenizer = Tokenizer.from_file(
            str(Path(folder or os.environ["TOKENIZER_DIR"], name))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        if config["model"]["type"] != "BPE" or config["model"]["dropout"]:
            raise ValueError(f"{name} is no deterministic BPE tokenizer")
        if config["normalizer"] and any(
            token["normalized"] for token in config["added_tokens"]
        ):
            raise ValueError(f"{name} matches added tokens after normalising")

        whole_tokens = {}
        for token in config["model"]["vocab"]:
            word = token.removesuffix(config["model"]["end_of_word_suffix"] or "")
            if len(encoded := tokenizer.model.tokenize(word)) == 1:
                whole_tokens[word] = encoded[0].id
        added_tokens = tuple(token["content"] for token in config["added_tokens"])
        splits_words = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and all(token.split() == [token] for token in added_tokens)
        )
        return cls(tokenizer, whole_tokens, added_tokens, splits_words)

    def count(self, text: ColumnOrName) -> Column:
        """Return the token count of each text, or 0 for null."""

        @F.arrow_udf("long")
        def count(texts: pa.Array) -> pa.Array:
            counts = [
                _count_tokens_per_text(*encoded)
                for encoded in self._encode_chunks(texts)
            ]
            return pa.array(np.concatenate(counts), pa.int64())

        return count(sanitize_text(text))

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (concatenated token ids, token count per text) in input order."""
        for token_ids, chunk_indexes, offsets in self._encode_chunks(texts):
            counts = _count_tokens_per_text(token_ids, chunk_indexes, offsets)
            for rows in chunk_slices(counts, _MAX_TOKENS_PER_BATCH):
                id_lists = token_ids.take(
                    chunk_indexes[offsets[rows.start] : offsets[rows.stop]]
                )
                yield id_lists.flatten().to_numpy(), counts[rows]

    def _encode_chunks(
        self, texts: pa.Array
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield token ids per distinct chunk, the texts as chunk indexes, and each text's offset.

        Texts are chunked on ASCII whitespace if no token can span it; otherwise each is one chunk.
        """
        for rows in chunk_slices(pc.binary_length(texts), _ENCODE_BATCH_BYTES):
            chunks, offsets = self._chunks(texts[rows])
            # Arrow pools freed memory for reuse, so the worker would retain it after the task ends.
            pa.default_memory_pool().release_unused()
            token_ids = self._chunk_ids(chunks.dictionary)
            pa.default_memory_pool().release_unused()
            yield token_ids, chunks.indices.to_numpy(), offsets

    def _chunks(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        if not self.splits_words:
            return texts.dictionary_encode(), np.arange(len(texts) + 1)
        chunk_lists = pc.ascii_split_whitespace(texts)
        return chunk_lists.flatten().dictionary_encode(), chunk_lists.offsets.to_numpy()

    def _chunk_ids(self, chunks: pa.Array) -> pa.Array:
        has_added_token = np.zeros(len(chunks), bool)
        for token in self.added_tokens:
            has_added_token |= np.asarray(pc.match_substring(chunks, token))
        is_latin = (
            ~np.asarray(pc.match_substring_regex(chunks, _NON_LATIN_PATTERN))
            & self.splits_words
        )
        kinds = np.where(has_added_token, 2, is_latin)
        others, latin, added = (
            _strings(chunks.filter(kinds == kind)) for kind in range(3)
        )
        encodings = (
            self.tokenizer.encode(chunk, add_special_tokens=False) for chunk in added
        )
        ids_by_kind = [
            self._merge(
                pa.array(list(map(self._pre_tokens, others)), pa.list_(pa.string()))
            ),
            self._merge(_pre_tokenize_latin(latin)),
            _to_id_list_array(encoding.ids for encoding in encodings),
        ]
        return pa.concat_arrays(ids_by_kind).take(
            np.argsort(np.argsort(kinds, stable=True))
        )

    def _pre_tokens(self, chunk: str) -> list[str]:
        if normalizer := self.tokenizer.normalizer:
            chunk = normalizer.normalize_str(chunk)
        if pre_tokenizer := self.tokenizer.pre_tokenizer:
            return [word for word, _ in pre_tokenizer.pre_tokenize_str(chunk)]
        return [chunk]

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each list of pre-tokens, using a lookup for single-token words and BPE otherwise."""
        tokenize = self.tokenizer.model.tokenize
        whole_tokens = self.whole_tokens
        words = pre_tokens.values.dictionary_encode()
        token_ids = (
            (
                [whole_tokens[word]]
                if word in whole_tokens
                else [token.id for token in tokenize(word)]
            )
            for word in _strings(words.dictionary)
        )
        id_lists = _to_id_list_array(token_ids).take(words.indices)
        return pa.ListArray.from_arrays(
            id_lists.offsets.take(pre_tokens.offsets), id_lists.values
        )


def sanitize_text(text: ColumnOrName) -> Column:
    """Prepare text for tokenization: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def count_tokens(
    docs: DataFrame, encoder: UntruncatedTokenEncoder, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and an ``over_limit`` flag for each (doc_id, text) row.

    Null and empty texts have zero tokens, and long texts are not truncated. A special token's
    string in a text counts as that token. Rows are counted independently, regardless of id, with
    no shuffle. Other columns are ignored, and empty input produces empty output.
    """
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    counts = docs.select(
        "doc_id", *alias_columns(n_bytes=n_bytes, n_tokens=encoder.count("text"))
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def _count_tokens_per_text(
    ids: pa.Array, chunk_indexes: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum chunk token counts per text. Assumes every text has at least one, possibly empty, chunk."""
    return np.add.reduceat(
        ids.value_lengths().take(chunk_indexes).to_numpy(), offsets[:-1], dtype="i4"
    )


def _pre_tokenize_latin(chunks: Iterable[str]) -> pa.Array:
    """Pre-tokenize Latin chunks in batches, matching the behavior of a word-splitting tokenizer."""
    results = [pa.array([], pa.list_(pa.string()))]
    for batch in batched(chunks, _STRING_BATCH_SIZE):
        matches = _PRE_TOKEN_OR_NEWLINE.findall("\n".join(batch).lower())
        byte_level, _ = codecs.charmap_decode(
            " ".join(matches).encode(), "strict", _BYTE_TO_UNICODE
        )
        lines = pc.split_pattern(
            pa.array([byte_level]), _BYTE_TO_UNICODE[ord("\n")]
        ).flatten()
        results.append(pc.split_pattern(lines, _BYTE_TO_UNICODE[ord(" ")]))
    return pa.concat_arrays(results)


def _strings(values: pa.Array) -> Iterator[str]:
    for start in range(0, len(values), _STRING_BATCH_SIZE):
        yield from values.slice(start, _STRING_BATCH_SIZE).to_numpy(
            zero_copy_only=False
        ).tolist()


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    token_ids, offsets = array("I"), array("i", [0])
    for id_list in id_lists:
        token_ids.fromlist(id_list)
        offsets.append(len(token_ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(token_ids))
