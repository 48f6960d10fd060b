"""Vectorized Avro binary encoding and decoding of Arrow batches, one field at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.functions.record_schema import Field, RecordSchema

_ARROW_TYPES = {"string": pa.string(), "long": pa.int64()}
# Matches well-formed UTF-8 byte sequences, as defined in RFC 3629.
_UTF8_PATTERN = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2})*$"
)


def write_records(records: pa.Array, schema: RecordSchema) -> pa.Array:
    columns = zip(records.flatten(), schema.fields)
    return _concat_binary(
        [part for values, field in columns for part in _write_field(values, field)]
    )


def read_records(
    bodies: pa.Array, writer: RecordSchema, reader: RecordSchema
) -> pa.Array:
    decoder = _BatchReader(bodies)
    writer_columns = {field.name: decoder.read(field) for field in writer.fields}
    columns = [
        (
            writer_columns[field.name]
            if field.name in writer_columns
            else pa.repeat(
                pa.scalar(field.default, _ARROW_TYPES[field.type]), len(bodies)
            )
        )
        for field in reader.fields
    ]
    return pa.StructArray.from_arrays(
        columns, list(reader.slots), mask=pa.array(~decoder.intact)
    )


def _concat_binary(parts: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _write_field(values: pa.Array, field: Field) -> list[pa.Array]:
    if field.type == "long":
        parts = [_write_longs(values)]
    else:
        parts = [_write_longs(pc.binary_length(values)), values.cast(pa.binary())]
    if not field.is_optional:
        return parts
    union_indices = pc.if_else(
        values.is_valid(), 1 - field.null_branch, field.null_branch
    )
    return [_write_longs(union_indices), _concat_binary(parts).fill_null(b"")]


def _write_longs(values: pa.Array) -> pa.Array:
    """Encode longs as zigzag varints.

    Each byte holds seven bits, least significant group first. The continuation bit is set on all
    but the last byte.
    """
    numbers = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).view(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    groups = shifted[byte_mask]
    octets = np.where(groups > 0x7F, groups | 0x80, groups).astype(np.uint8)
    offsets = np.append(0, byte_mask.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [
        values.is_valid().buffers()[1],
        pa.py_buffer(offsets),
        pa.py_buffer(octets),
    ]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


class _BatchReader:
    """Avro decoder with one read offset per row. A row stays invalid after any decoding error."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = bodies.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(bodies) + 1, 8 * bodies.offset
        )
        self.octets = np.frombuffer(data_buffer or b"", np.uint8)
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.intact = np.array(bodies.is_valid())

    def read(self, field: Field) -> pa.Array:
        is_present = np.ones(len(self.end), bool)
        if field.is_optional:
            union_indices = self._longs(is_present)
            self.intact &= (union_indices == 0) | (union_indices == 1)
            is_present = union_indices != field.null_branch
        is_long = field.type == "long"
        values = (
            pa.array(self._longs(is_present)) if is_long else self._strings(is_present)
        )
        return pc.if_else(is_present, values, None) if field.is_optional else values

    def _longs(self, is_present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(self.end), np.uint64)
        active_rows = np.flatnonzero(self.intact & is_present)
        for shift in range(0, 64, 7):
            self.intact[active_rows] = (
                self.position[active_rows] < self.end[active_rows]
            )
            active_rows = active_rows[self.intact[active_rows]]
            octet = self.octets[self.position[active_rows]]
            zigzag[active_rows] |= (octet & 0x7F).astype(np.uint64) << np.uint64(shift)
            self.position[active_rows] += 1
            # The tenth byte can hold only one bit without overflowing 64 bits.
            active_rows = active_rows[octet > (1 if shift == 63 else 0x7F)]
        self.intact[active_rows] = False
        return (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)

    def _strings(self, is_present: np.ndarray) -> pa.Array:
        length = self._longs(is_present)
        self.intact &= (length >= 0) & (length <= self.end - self.position)
        start, self.position = self.position, self.position + np.where(
            self.intact, length, 0
        )
        # Build a zero-copy view: even elements are the strings, odd ones the gaps between them.
        offsets = np.append(np.column_stack([start, self.position]), len(self.octets))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.octets)]
        raw_strings = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )[::2]
        try:
            return raw_strings.cast(pa.string())
        except pa.ArrowInvalid:
            self.intact &= np.asarray(
                pc.match_substring_regex(raw_strings, _UTF8_PATTERN)
            )
            return pc.if_else(self.intact, raw_strings, b"").cast(pa.string())
