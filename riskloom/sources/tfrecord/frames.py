"""TFRecord framing. A frame holds an 8-byte length, the length checksum, the message and the message checksum."""

import struct
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.sources.tfrecord import wire

# The reversed CRC-32C polynomial, and the masking constant that TFRecord adds to the rotated checksum.
CRC32C_POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

HEADER = struct.Struct("<QI")
FOOTER_BYTES = 4
CHUNK_BYTES = 64

# End-of-file states: ended on a frame boundary, truncated mid-frame, or stopped at a header checksum mismatch.
ENDINGS = COMPLETE, CUT, BAD_HEADER = ("complete", "cut", "bad_header")


class Block(NamedTuple):
    """Consecutive complete frames from a file, with their sizes. Only a file's last block has an ``ending``."""

    first_record: int
    content: bytes
    sizes: list[int]
    ending: str | None


@cache
def _crc_shift_tables(power: int) -> np.ndarray:
    """Build lookup tables that advance a CRC register's low and high 16 bits over ``2 ** power`` zero bytes."""
    if power:
        return _shift_crc_pow2(_crc_shift_tables(power - 1), power - 1)
    registers = np.arange(1 << 16, dtype=np.uint32) << np.uint32([[0], [16]])
    for _ in range(8):
        registers = (registers >> 1) ^ ((registers & 1) * CRC32C_POLYNOMIAL)
    return registers


def _shift_crc_pow2(registers: np.ndarray, power: int) -> np.ndarray:
    low, high = _crc_shift_tables(power)
    return low.take(registers & 0xFFFF) ^ high.take(registers >> 16)


def _shift_crc(registers: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    """Advance each CRC register in place over the corresponding number of zero bytes in ``n_bytes``."""
    shift_bits = int(np.bitwise_or.reduce(n_bytes))
    for power in range(shift_bits.bit_length()):
        if shift_bits >> power & 1:
            indices = np.flatnonzero(n_bytes & (1 << power))
            registers[indices] = _shift_crc_pow2(registers[indices], power)
    return registers


def masked_crc32c(messages: pa.Array) -> np.ndarray:
    """Compute the masked CRC-32C of each message, at a per-byte cost independent of message length.

    CRCs are linear, and leading zeros do not change a zero register. Messages are therefore left-padded to whole
    chunks, and the chunk CRCs are computed in a vectorized pass, shifted to the end of their message and XORed.
    """
    lengths = np.diff(wire.flatten(messages)[1])
    n_chunks = np.maximum(-(-lengths // CHUNK_BYTES), 1)
    pad_lengths = n_chunks * CHUNK_BYTES - lengths
    padding = wire.binary(
        np.zeros(pad_lengths.sum(), np.uint8), np.r_[0, pad_lengths.cumsum()]
    )
    padded, _ = wire.flatten(wire.concat(padding, messages.cast(pa.binary())))

    registers = np.zeros(n_chunks.sum(), np.uint32)
    for words in padded.view("<u4").reshape(-1, CHUNK_BYTES // 4).T:
        registers = _shift_crc_pow2(registers ^ words, 2)
    ends = n_chunks.cumsum()
    shifted = _shift_crc(
        registers,
        (np.repeat(ends - 1, n_chunks) - np.arange(len(registers))) * CHUNK_BYTES,
    )
    initial = _shift_crc(np.full(len(messages), 0xFFFFFFFF, np.uint32), lengths)
    crc = ~(np.bitwise_xor.reduceat(shifted, ends - n_chunks) ^ initial)
    return ((crc >> 15) | (crc << 17)) + MASK_DELTA


def encode_frames(messages: pa.Array) -> np.ndarray:
    """Encode the messages as a contiguous buffer of TFRecord frames."""
    lengths = _to_little_endian(np.diff(wire.flatten(messages)[1]), 8)
    checksums = [
        _to_little_endian(masked_crc32c(part), FOOTER_BYTES)
        for part in (lengths, messages)
    ]
    return wire.flatten(
        wire.concat(lengths, checksums[0], messages.cast(pa.binary()), checksums[1])
    )[0]


def _to_little_endian(values: np.ndarray, n_bytes: int) -> pa.Array:
    return wire.binary(
        values.astype(f"<u{n_bytes}"), n_bytes * np.arange(len(values) + 1)
    )


def read_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[Block]:
    """Split a stream into blocks using only frame headers. Stops at a corrupt header, as later offsets are unknown."""
    first_record, remainder = 0, b""
    while chunk := stream.read(max(block_bytes, len(remainder))):
        data = remainder + chunk
        sizes = []
        offset = 0
        size = 0
        while offset + HEADER.size <= len(data):
            size = _parse_frame_size(data[offset : offset + HEADER.size])
            if size is None or offset + size > len(data):
                break
            sizes.append(size)
            offset += size
        if size is None:
            yield Block(first_record, data[:offset], sizes, BAD_HEADER)
            return
        if sizes:
            yield Block(first_record, data[:offset], sizes, None)
        first_record = first_record + len(sizes)
        remainder = data[offset:]
    yield Block(first_record, b"", [], CUT if remainder else COMPLETE)


@lru_cache(maxsize=4096)
def _parse_frame_size(header: bytes) -> int | None:
    """Return the frame size, or None on a checksum mismatch. Cached because record lengths vary little."""
    length, checksum = HEADER.unpack(header)
    return (
        HEADER.size + length + FOOTER_BYTES
        if masked_crc32c(pa.array([header[:8]]))[0] == checksum
        else None
    )


def decode_frames(data: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the messages in consecutive frames of the given sizes, and a mask of those with valid checksums."""
    ends = sizes.cumsum()
    messages = wire.slice_ranges(data, ends - sizes + HEADER.size, ends - FOOTER_BYTES)
    stored_checksums, _ = wire.flatten(
        wire.slice_ranges(data, ends - FOOTER_BYTES, ends)
    )
    return messages, masked_crc32c(messages) == stored_checksums.view("<u4")
