"""Vectorized encoding and decoding of the protocol buffer wire format.

A message is a sequence of fields, each consisting of a tag and a value. Each step processes one field across
all messages in a batch, so Python overhead is incurred per field rather than per record.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Wire types, which determine the length of a field's value.
VARINT, FIXED64, DELIMITED, FIXED32 = 0, 1, 2, 5
MAX_VARINT_BYTES = 10
INVALID_OFFSET = 2**62


def tag(number: int, wire_type: int = DELIMITED) -> int:
    """Return the tag for the given field number and wire type."""
    return number << 3 | wire_type


def binary(
    data: np.ndarray, offsets: np.ndarray, is_valid: np.ndarray | None = None
) -> pa.Array:
    """Build a binary array from ``offsets`` without copying ``data``. Entries are null where ``is_valid`` is false."""
    validity = (
        None
        if is_valid is None
        else pa.py_buffer(np.packbits(is_valid, bitorder="little"))
    )
    buffers = [validity, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and offsets of ``strings``. Inverse of :func:`binary`."""
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slice_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Return ``data[start:end]`` for each range. Ranges must be ascending and non-overlapping."""
    with_gaps = binary(data, np.r_[0, np.column_stack([starts, ends]).ravel()])
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


def concat(*parts: pa.Array | bytes) -> pa.Array:
    """Concatenate ``parts`` element-wise. The result is null where any part is null."""
    return pc.binary_join_element_wise(*parts, b"")


def map_distinct(
    values: pa.Array, func: Callable, result_type: pa.DataType
) -> pa.Array:
    """Apply ``func`` to the non-null values, calling it only once per distinct value."""
    encoded = values.dictionary_encode()
    return pa.array(
        [func(value) for value in encoded.dictionary.to_pylist()], result_type
    ).take(encoded.indices)


def encode_varints(numbers: pa.Array) -> pa.Array:
    """Encode 64-bit integers as varints: little-endian 7-bit groups, with a continuation bit on all but the last."""

    def encode(number: int) -> bytes:
        number %= 2**64
        *low_groups, high_group = (
            number >> shift & 0x7F for shift in range(0, number.bit_length() or 1, 7)
        )
        return bytes([*(group | 0x80 for group in low_groups), high_group])

    return map_distinct(numbers, encode, pa.binary())


def encode_length_delimited(number: int, payloads: pa.Array) -> pa.Array:
    """Encode each payload as a length-delimited field with the given field number."""
    return concat(
        bytes([tag(number)]), encode_varints(pc.binary_length(payloads)), payloads
    )


class Fields(NamedTuple):
    """Parsed fields, ordered by byte offset. ``parent`` is the enclosing field's index in the outer ``Fields``."""

    message: np.ndarray
    parent: np.ndarray
    tag: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fields":
        """Select fields by index array or boolean mask."""
        return Fields(*(column[indexer] for column in self))

    def tagged(self, *tags: int) -> "Fields":
        """Select the fields whose tag is in ``tags``."""
        return self.take(np.flatnonzero(np.isin(self.tag, tags, kind="sort")))


class MessageBatch:
    """Parser for a batch of messages. ``is_valid`` is set to false for each message found to be malformed."""

    def __init__(self, messages: pa.Array):
        self.data, offsets = flatten(messages)
        self.is_valid = np.ones(len(messages), bool)
        indices = np.arange(len(messages))
        self.whole = Fields(
            indices, indices, np.zeros_like(indices), offsets[:-1], offsets[1:]
        )

    def fields_in(self, outer: Fields) -> Fields:
        """Parse the values of ``outer`` as nested messages and return their fields."""
        parsed = [outer.take(np.arange(0))]
        parent = np.flatnonzero(outer.start < outer.end)
        offsets = outer.start[parent]
        while len(parent):
            tags, tag_end = self._varint_at(offsets)
            length, varint_end = self._varint_at(tag_end)
            wire_type, limit = tags & 7, outer.end[parent]
            ends = {
                VARINT: varint_end,
                FIXED64: tag_end + 8,
                DELIMITED: varint_end + length,
                FIXED32: tag_end + 4,
            }
            end = np.select(
                [wire_type == candidate for candidate in ends],
                list(ends.values()),
                INVALID_OFFSET,
            )
            start = np.where(wire_type == DELIMITED, varint_end, tag_end)
            well_formed = (
                (tags >= tag(1, VARINT))
                & (tags < 2**32)
                & (start <= end)
                & (end <= limit)
            )
            self.is_valid[outer.message[parent[~well_formed]]] = False
            parsed.append(
                Fields(outer.message[parent], parent, tags, start, end).take(
                    np.flatnonzero(well_formed)
                )
            )
            has_more = well_formed & (end < limit)
            parent, offsets = parent[has_more], end[has_more]
        fields = Fields(*map(np.concatenate, zip(*parsed)))
        return fields.take(np.argsort(fields.start, kind="stable"))

    def values(self, fields: Fields) -> pa.Array:
        """Return the raw bytes of each field's value."""
        return slice_ranges(self.data, fields.start, fields.end)

    def _varint_at(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode the varint at each offset. Return the values and their exclusive end offsets."""
        byte = self.data.take(offsets, mode="clip")
        value = (byte & 0x7F).astype(np.int64)
        ends = offsets + 1
        pending = np.flatnonzero(byte & 0x80)
        for shift in range(7, 7 * MAX_VARINT_BYTES, 7):
            if not len(pending):
                break
            byte = self.data.take(ends[pending], mode="clip")
            value[pending] |= (byte & 0x7F).astype(np.int64) << shift
            ends[pending] += 1
            pending = pending[byte >= 0x80]
        ends[pending] = INVALID_OFFSET
        return value, ends
