"""Encode and decode the ``Example`` protobuf messages stored in TFRecord files.

Field 1 of a message holds its feature map entries (field 1, repeated), each with a name (1) and a value (2).
Each value holds one list, whose field number identifies the type of its items (field 1).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.columns import KEYS, LABELS, SPLIT, VECTORS, WEIGHTS
from riskloom.sources.tfrecord import wire
from riskloom.sources.tfrecord.wire import (
    Fields,
    MessageBatch,
    encode_length_delimited,
    map_distinct,
    tag,
)

# Field numbers of the three list types. Text and integer features map to scalars, float features to arrays.
TEXT, FLOATS, INTEGER = 1, 2, 3
FIELDS = {
    **dict.fromkeys((*KEYS, SPLIT), TEXT),
    **dict.fromkeys((*LABELS, *WEIGHTS), INTEGER),
    **dict.fromkeys(VECTORS, FLOATS),
}
SPARK_TYPES = {TEXT: "string", FLOATS: "array<float>", INTEGER: "long"}


def encode_examples(rows: pa.RecordBatch) -> pa.Array:
    """Serialize each row deterministically as an ``Example`` message, omitting null values."""
    entries = []
    for name, kind in FIELDS.items():
        key = encode_length_delimited(1, pa.array([name.encode()]))[0].as_py()
        value = encode_length_delimited(
            2,
            encode_length_delimited(
                kind, encode_length_delimited(1, _to_bytes(rows[name], kind))
            ),
        )
        entries.append(
            encode_length_delimited(1, wire.concat(key, value)).fill_null(b"")
        )
    return encode_length_delimited(1, wire.concat(*entries))


def _to_bytes(column: pa.Array, kind: int) -> pa.Array:
    if kind == TEXT:
        return column.cast(pa.binary())
    if kind == INTEGER:
        return wire.encode_varints(column)
    floats = column.values.to_numpy(zero_copy_only=False).astype("<f4", copy=False)
    return wire.binary(
        floats, 4 * column.offsets.to_numpy(), np.asarray(column.is_valid())
    )


def decode_examples(
    encoded: pa.Array, columns: Sequence[str]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Decode the requested columns and return them with a mask of the valid messages.

    A value is null if the feature is missing or has the wrong type or length. For duplicate keys, the last is used.
    """
    messages = MessageBatch(encoded)
    entries = messages.fields_in(
        messages.fields_in(messages.whole).tagged(tag(1))
    ).tagged(tag(1))
    entry_fields = messages.fields_in(entries)
    names = entry_fields.tagged(tag(1))
    values = entry_fields.tagged(tag(2))
    lists = messages.fields_in(values).tagged(*map(tag, SPARK_TYPES))
    items = _parse_list_items(messages, lists)
    decoded_names = map_distinct(messages.values(names), _decode_utf8, pa.string())
    messages.is_valid[names.message[np.asarray(decoded_names.is_null())]] = False

    entry_to_list = np.full(len(entries.tag), -1)
    entry_to_list[values.parent[lists.parent]] = np.arange(len(lists.tag))
    decoded = {}
    for name in columns:
        kind = FIELDS[name]
        matches = names.take(
            pc.indices_nonzero(pc.equal(decoded_names, name)).to_numpy()
        )
        message_to_list = np.full(len(encoded), -1)
        message_to_list[matches.message] = entry_to_list[matches.parent]
        message_to_list[~messages.is_valid] = -1
        column_items = items[kind].take(
            np.flatnonzero(message_to_list[items[kind].message] == items[kind].parent)
        )
        decoded[name] = _to_column(messages, column_items, kind)
    return decoded, messages.is_valid


def _parse_list_items(messages: MessageBatch, lists: Fields) -> dict[int, Fields]:
    """Return list items grouped by list type. Accepts both packed and unpacked numeric encodings."""
    fields = messages.fields_in(lists)
    tags = {
        TEXT: [tag(1)],
        FLOATS: [tag(1), tag(1, wire.FIXED32)],
        INTEGER: [tag(1), tag(1, wire.VARINT)],
    }
    items = {
        kind: fields.take(lists.tag[fields.parent] == tag(kind)).tagged(*tags[kind])
        for kind in tags
    }
    floats, integers = items[FLOATS], items[INTEGER]
    messages.is_valid[floats.message[(floats.end - floats.start) % 4 != 0]] = False
    messages.is_valid[integers.message[messages.data[integers.end - 1] >= 0x80]] = False
    return items


def _to_column(messages: MessageBatch, items: Fields, kind: int) -> pa.Array:
    counts = np.bincount(items.message, minlength=len(messages.is_valid))
    data, item_offsets = wire.flatten(messages.values(items))
    offsets = item_offsets[np.r_[0, counts.cumsum()]]
    if kind == FLOATS:
        is_empty = pa.array(np.diff(offsets) == 0)
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32), data.view("<f4"), mask=is_empty
        )
    if kind == INTEGER:
        return map_distinct(
            wire.binary(data, offsets), _decode_single_int64, pa.int64()
        )
    scalars = wire.binary(data, offsets, counts == 1)
    try:
        return scalars.cast(pa.string())
    except pa.ArrowInvalid:
        return map_distinct(scalars, _decode_utf8, pa.string())


def _decode_single_int64(packed: bytes) -> int | None:
    if sum(byte < 0x80 for byte in packed) != 1 or len(packed) > wire.MAX_VARINT_BYTES:
        return None
    unsigned = sum((byte & 0x7F) << 7 * index for index, byte in enumerate(packed))
    return (unsigned + 2**63) % 2**64 - 2**63


def _decode_utf8(raw: bytes) -> str | None:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return None
