"""Pack tokenised documents into training sequences with bounded-space online best-fit bin packing.

Pieces are hash-partitioned into shards, and each shard streams through one packer. The result
depends only on the rows, not on the file or task layout, so task retries are deterministic.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tickloom.functions.columns import alias_columns
from tickloom.llm.arrays import sizes_to_offsets, expand_counts
from tickloom.llm.tokens import TOKEN_LIMIT, UntruncatedTokenEncoder, sanitize_text
from tickloom.schemas import BINARY, LONG, get_column_types, build_schema
from tickloom.sources.storage import materialize

OPEN_BINS = 1024
LOOKAHEAD = 1024
SHARD_PIECES = 65_536

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_PER_SHARD = 2**32
_SHARD_TOKENS = 2**24
_BYTES_PER_TOKEN = 3


class BestFitPacker:
    """Assigns each piece to the best-fitting open bin, in constant time and space.

    Bit ``n`` of a bitmask is set when some open bin has ``n`` free slots. The best fit is the
    lowest set bit at or above the piece's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return (bin id, offset). At the bin limit, evict the fullest bin."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        if fit_mask := self._free_spaces >> length << length:
            bin_id, free_slots = self._take_lowest(fit_mask)
        else:
            bin_id, free_slots = self._opened, self._capacity
            self._opened += 1
        if remaining := free_slots - length:
            if not self._vacancies:
                self._take_lowest(self._free_spaces)
            self._bins[remaining].append(bin_id)
            self._free_spaces |= 1 << remaining
            self._vacancies -= 1
        return bin_id, self._capacity - free_slots

    def _take_lowest(self, mask: int) -> tuple[int, int]:
        free_slots = (mask & -mask).bit_length() - 1
        bin_id = self._bins[free_slots].pop()
        if not self._bins[free_slots]:
            self._free_spaces ^= 1 << free_slots
        self._vacancies += 1
        return bin_id, free_slots


def tokenize_and_split(
    docs: DataFrame,
    encoder: UntruncatedTokenEncoder,
    capacity: int = TOKEN_LIMIT,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise documents and split them into rows of (doc_id, piece, start, length, ids).

    ``ids`` holds little-endian 32-bit token ids. ``eos_id`` is appended to every document, so a
    null or empty text yields only that id. Only documents longer than ``capacity`` are split, into
    full pieces and a remainder. Each row is a separate document, regardless of its id. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    doc_id_type = texts.schema["doc_id"].dataType
    schema = build_schema(
        doc_id=doc_id_type, piece=IntegerType(), start=LONG, length=LONG, ids=BINARY
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for token_ids, counts in encoder.encode(batch["text"]):
                token_ids = np.insert(token_ids, np.cumsum(counts), eos_id).astype(
                    _TOKEN_ID_DTYPE
                )
                doc_idx, piece_idx = expand_counts(counts // capacity + 1)
                lengths = np.minimum(
                    counts[doc_idx] + 1 - piece_idx * capacity, capacity
                )
                offsets = (sizes_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(
                    np.int32
                )
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(token_ids)]
                ids_array = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
                position_cols = [
                    doc_ids.take(doc_idx),
                    piece_idx.astype(np.int32),
                    piece_idx * capacity,
                ]
                yield pa.record_batch(
                    [*position_cols, lengths, ids_array], schema.names
                )
                doc_ids = doc_ids[len(counts) :]

    return texts.mapInArrow(tokenize_partition, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = TOKEN_LIMIT,
    open_bins: int = OPEN_BINS,
    shard_pieces: int = SHARD_PIECES,
    lookahead: int = LOOKAHEAD,
    rough_count: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    Pieces are packed in groups of about ``lookahead``, longest first, which cuts padding to a tenth
    of that for random order. Ties go to the most recently used sequence. Extra columns are passed
    through, but existing ``sequence_id`` and ``offset`` columns are replaced.

    The shard count is derived from ``rough_count``, an estimate of the number of pieces. If it is
    omitted, the pieces are materialized and counted first.
    """
    if min(open_bins, shard_pieces, lookahead) < 1:
        raise ValueError("open_bins, shard_pieces and lookahead must be positive")
    pieces = pieces.drop("sequence_id", "offset")
    if rough_count is None:
        pieces = materialize(pieces)
        rough_count = pieces.count()
    num_pieces = max(rough_count, 1)
    row_hash = F.xxhash64(*pieces.columns)
    num_shards = math.ceil(num_pieces / shard_pieces)
    shard_id = F.pmod(row_hash, F.lit(num_shards))
    lookahead_group = F.pmod(
        row_hash, F.lit(num_shards * math.ceil(num_pieces / num_shards / lookahead))
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, packer = None, None
        for batch in batches:
            placements = []
            base_ids = batch["sequence_id"].to_numpy()
            for shard, length in zip(base_ids.tolist(), batch["length"].to_pylist()):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements, np.int64).T
            batch = batch.drop_columns("sequence_id")
            batch = batch.append_column("sequence_id", pa.array(base_ids + bin_ids))
            yield batch.append_column("offset", pa.array(offsets))

    return (
        pieces.withColumn("sequence_id", shard_id * _SEQUENCES_PER_SHARD)
        .repartitionById(num_shards, shard_id.cast("int"))
        .sortWithinPartitions(
            "sequence_id", lookahead_group, F.desc("length"), row_hash
        )
        .mapInArrow(
            pack_partition,
            build_schema(
                **get_column_types(pieces.schema), sequence_id=LONG, offset=LONG
            ),
        )
    )


def pack_documents(
    docs: DataFrame, encoder: UntruncatedTokenEncoder, capacity: int = TOKEN_LIMIT
) -> DataFrame:
    """Tokenise, split and pack documents. Token ids are shuffled once, in shards of about 30 MB."""
    estimated_pieces = F.octet_length(sanitize_text("text")) / (
        capacity * _BYTES_PER_TOKEN
    )
    rough_count = docs.agg(F.sum(F.floor(estimated_pieces) + 1)).first()[0] or 0
    pieces = tokenize_and_split(docs, encoder, capacity)
    shard_pieces = max(_SHARD_TOKENS // capacity, LOOKAHEAD)
    return pack_pieces(
        pieces, capacity, shard_pieces=shard_pieces, rough_count=rough_count
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            *alias_columns(
                ids=token_ids, doc_ids="pieces.doc_id", offsets="pieces.offset"
            ),
        )
    )
