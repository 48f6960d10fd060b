"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and each code bit has a binary classifier over hashed byte n-grams:
the log ratio of an n-gram's frequency in the bit's positive and negative classes, calibrated by
logistic regression. A text is assigned the language whose codeword is nearest to the predicted
bits. Distance is the logistic loss, weighted by each bit's training accuracy on that language
(Escalera, Pujol and Radeva, "On the Decoding Process in Ternary Error-Correcting Output Codes",
2010).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, evaluate_once, record
from tickloom.llm.arrays import sliding_byte_view, run_slices
from tickloom.llm.corpus import wrap_in_struct
from tickloom.llm.text import text_or_empty, encode_utf8
from tickloom.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
CODE_BITS = 31
MIN_MARGIN = 0.1

# These limit the counts collected to the driver (per language and bucket) and the weights sent to
# executors (per bucket and bit).
_MAX_LANGUAGES = 256
_BUCKET_BITS = 17

# Masks for the first one to four bytes at a position, and a hash multiplier for each length.
_GRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GRAM_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_CASE_FOLD_TABLE = bytes(
    n if n > 127 or chr(n) in ascii_letters else 32 for n in range(256)
).lower()

_HASH_CHUNK_BYTES = 2**16
_SMOOTHING = 0.02
# Pseudocount of zero-weight n-grams in each text's mean, which shrinks short texts toward zero.
_PRIOR_GRAM_COUNT = 20


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codewords: np.ndarray  # Shape (languages, bits); values are -1 or 1.
    weights: np.ndarray  # Shape (n-gram buckets, bits).
    biases: np.ndarray
    trust: (
        np.ndarray
    )  # Decoding weights of shape (languages, bits); each row sums to 1.

    def identify(self, text: ColumnOrName, min_margin: float = MIN_MARGIN) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score`` and ``ambiguous``.

        The score, from 0 to 1, is the weighted geometric mean of the per-bit probabilities of the
        nearest codeword. A text is ambiguous if the distances to its two nearest codewords differ
        by less than ``min_margin``. The result is ``und`` with score 0 if the text has no letters
        or the model has no languages.
        """

        @F.arrow_udf("lang string, score double, margin double")
        def decode(texts: pa.Array) -> pa.Array:
            distances = self.distances(
                _mean_ngram_weights(texts, self.weights) + self.biases
            )
            nearest = pa.array(self.languages).take(distances.argmin(axis=1))
            sorted_distances = np.sort(
                np.pad(distances, ((0, 0), (0, 1)), constant_values=np.inf)
            )
            columns = [
                nearest,
                np.exp(-sorted_distances[:, 0]),
                sorted_distances[:, 1] - sorted_distances[:, 0],
            ]
            return pa.StructArray.from_arrays(columns, ["lang", "score", "margin"])

        undetermined = record(
            lang_pred=F.lit(UNDETERMINED), score=F.lit(0.0), ambiguous=F.lit(False)
        )
        if not self.languages:
            return undetermined
        decoded = decode(encode_utf8(text))
        prediction = record(
            lang_pred=decoded.lang,
            score=decoded.score,
            ambiguous=decoded.margin < min_margin,
        )
        return F.when(_has_letter(text), prediction).otherwise(undetermined)

    def distances(self, logits: np.ndarray) -> np.ndarray:
        """Compute the loss-weighted distance from each row of bit logits to each codeword."""
        positive_loss = np.logaddexp(0, -logits)
        negative_loss = np.logaddexp(0, logits)
        is_positive = self.codewords > 0
        return (
            positive_loss @ (self.trust * is_positive).T
            + negative_loss @ (self.trust * ~is_positive).T
        )


def fit_language_model(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, code_bits: int = CODE_BITS
) -> LanguageModel:
    """Train on up to roughly ``sample_rows`` untruncated (text, lang) rows per language.

    Rows with no label or no letters are ignored, and texts are deduplicated. Languages are
    weighted equally, regardless of their frequency.
    """
    with scratch_scope():
        sample = materialize(_sample_texts(docs, sample_rows))
        languages, frequencies = _gram_frequencies(sample)
        codewords = make_codewords(len(languages), code_bits)
        class_masks = [(codewords == sign).astype(np.float32) for sign in (1, -1)]
        positive_freqs, negative_freqs = (
            frequencies.T @ (mask / mask.sum(axis=0)) for mask in class_masks
        )
        weights = np.log(positive_freqs / negative_freqs)

        @F.arrow_udf("array<double>")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                list(_mean_ngram_weights(texts, weights)), pa.list_(pa.float64())
            )

        scored = sample.select("lang", score_texts("text").alias("evidence")).toArrow()
    classes = np.array(
        [languages.index(lang) for lang in scored["lang"].to_pylist()], np.int64
    )
    inputs = scored["evidence"].combine_chunks().flatten().to_numpy()
    inputs = inputs.reshape(len(classes), codewords.shape[1])
    targets = codewords[classes]
    slopes, biases = _calibrate(inputs, targets, 1 / np.bincount(classes)[classes])
    decoding_weights = np.ones(codewords.shape)
    np.add.at(decoding_weights, classes, (inputs * slopes + biases) * targets > 0)
    decoding_weights /= decoding_weights.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages,
        codewords,
        (weights * slopes).astype(np.float32),
        biases,
        decoding_weights,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return doc_id and the fields of :meth:`LanguageModel.identify` per (doc_id, text) row.

    Null and empty texts are ``und``, and long texts are not truncated. Ties resolve to the first
    language by name and are marked ambiguous. Predictions depend only on each row's text and need
    no shuffle. Other columns are ignored, and empty input produces empty output.
    """
    prediction = model.identify("text", min_margin).alias("found")
    return docs.select("doc_id", prediction).select("doc_id", "found.*")


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Keep documents that contain a letter and are not ambiguous, preserving all columns."""
    is_identified = (
        _has_letter("doc.text") & ~model.identify("doc.text", min_margin).ambiguous
    )
    flagged_docs = wrap_in_struct(docs).select(
        "doc", evaluate_once(is_kept=is_identified)
    )
    return flagged_docs.filter("is_kept").select("doc.*")


def make_codewords(n_languages: int, max_bits: int) -> np.ndarray:
    """Build an exhaustive code if it fits in ``max_bits``, or else a well-separated random code."""
    if n_languages < 2:
        return np.zeros((n_languages, 0), np.int64)
    if 2 ** (n_languages - 1) - 1 <= max_bits:
        return (
            2
            * (
                np.arange(1, 2 ** (n_languages - 1)) >> np.arange(n_languages)[:, None]
                & 1
            )
            - 1
        )
    balanced_splits = np.tile(2 * (np.arange(n_languages) % 2) - 1, (500, max_bits, 1))
    codes = (
        np.random.default_rng(0).permuted(balanced_splits, axis=2).astype(np.float32)
    )
    best = min(
        codes, key=lambda code: (code.T @ code)[np.triu_indices(n_languages, 1)].max()
    )
    return best.T.astype(np.int64)


def _has_letter(text: ColumnOrName) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


def _sample_texts(docs: DataFrame, sample_rows: int) -> DataFrame:
    """Sample distinct texts by hash, so that ids and duplicates do not bias the sample."""
    text_hash = F.xxhash64("text")
    labelled = docs.filter(F.col("lang").isNotNull() & _has_letter("text")).select(
        F.col("lang").cast("string"), encode_utf8("text").alias("text")
    )
    text_counts = materialize(
        labelled.groupBy("lang").agg(F.approx_count_distinct(text_hash).alias("texts"))
    )
    if text_counts.count() > _MAX_LANGUAGES:
        raise ValueError(f"a model can tell at most {_MAX_LANGUAGES} languages apart")
    return (
        labelled.join(F.broadcast(text_counts), "lang")
        .filter(F.pmod(text_hash, "texts") < sample_rows)
        .distinct()
    )


def _gram_frequencies(sample: DataFrame) -> tuple[tuple[str, ...], np.ndarray]:
    """Return the languages and their smoothed distributions over the n-gram buckets."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("lang")
            for rows in run_slices(batch["lang"].to_numpy(zero_copy_only=False)):
                counts = np.zeros(2**_BUCKET_BITS, np.int64)
                for ngrams in _hash_ngrams(b" ".join(batch["text"][rows].to_pylist())):
                    counts += np.bincount(ngrams, minlength=len(counts))
                buckets = np.flatnonzero(counts)
                lang = pa.repeat(batch["lang"][rows.start], len(buckets))
                yield pa.record_batch(
                    [lang, buckets, counts[buckets]], ["lang", "bucket", "count"]
                )

    counts = (
        sample.mapInArrow(count_ngrams, "lang string, bucket long, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = counts["lang"].unique().sort()
    classes = pc.index_in(counts["lang"], languages).to_numpy()
    frequencies = np.zeros((len(languages), 2**_BUCKET_BITS), np.float32)
    frequencies[classes, counts["bucket"].to_numpy()] = counts["count"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    return tuple(languages.to_pylist()), frequencies + _SMOOTHING / 2**_BUCKET_BITS


def _hash_ngrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield the hash buckets of the normalized text's byte n-grams, in bounded chunks."""
    data = np.frombuffer(b" " + text.translate(_CASE_FOLD_TABLE) + b" ", np.uint8)
    is_space = data == ord(" ")
    is_space[1:] &= is_space[:-1]
    is_space[0] = False
    byte_windows = sliding_byte_view(data[~is_space], "<u4")[:-1]
    for offset in range(0, len(byte_windows), _HASH_CHUNK_BYTES):
        hashes = (
            byte_windows[offset : offset + _HASH_CHUNK_BYTES].copy() & _GRAM_MASKS
        ) * _GRAM_MULTIPLIERS
        yield (hashes >> (32 - _BUCKET_BITS)).ravel()


def _mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute each text's smoothed mean n-gram weight for every code bit."""
    scores = np.zeros((len(texts), weights.shape[1]))
    for row, text in zip(scores, texts):
        count = _PRIOR_GRAM_COUNT
        for ngrams in _hash_ngrams(text.as_py()):
            row += np.ones(len(ngrams), np.float32) @ weights.take(ngrams, axis=0)
            count += len(ngrams)
        row /= count
    return scores


def _calibrate(
    inputs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    ridge: float = 1e-4,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the slope and bias of each bit's logistic regression using damped Newton steps."""
    coefficients = np.zeros((inputs.shape[1], 2))
    for parameters, scores, target in zip(coefficients, inputs.T, targets.T):
        features = np.stack([scores, np.ones(len(scores))])
        weighted = features * sample_weights / sample_weights.sum()
        for _ in range(60):
            probability = 0.5 + 0.5 * np.tanh(parameters @ features / 2)
            gradient = weighted @ (probability - (target > 0)) + ridge * parameters
            hessian = weighted * probability * (
                1 - probability
            ) @ features.T + ridge * np.eye(2)
            parameters -= 0.5 * np.linalg.solve(hessian, gradient)
    return coefficients[:, 0], coefficients[:, 1]
