"""Split texts into words whose concatenated token ids equal the token ids of the full text.

In ordinary prose these words match the tokenizer's pre-tokens: a word with its leading space, punctuation or a newline.
Boundaries are detected from raw bytes and placed only where no pre-token can span them in any Unicode version.
Unusual sequences are therefore left unsplit for the tokenizer to pre-tokenize.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.sources.tfrecord import wire

PUNCTUATION_CHARS = ".,;:!?"

OTHER, ALPHANUMERIC, STOP, BLANK, BLANK_LEAD = range(5)

# BLANK_LEAD covers the UTF-8 lead bytes of all non-ASCII whitespace characters.
BYTES_OF_CLASS = {
    ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    STOP: PUNCTUATION_CHARS.encode(),
    BLANK: string.whitespace.encode(),
    BLANK_LEAD: b"\xc2\xe1\xe2\xe3",
}
CLASS_OF_BYTE = bytes(
    next(
        (
            byte_class
            for byte_class, members in BYTES_OF_CLASS.items()
            if byte in members
        ),
        OTHER,
    )
    for byte in range(256)
)

# The accented Latin-1 letters share this UTF-8 lead byte with the multiplication (U+00D7) and division (U+00F7) signs.
ACCENT_LEAD, TIMES, DIVIDED_BY = 0xC3, 0x97, 0xB7


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words as a flat, zero-copy binary array, along with each text's offsets into it.

    Words end at the start of whitespace, after a single newline, and between an alphanumeric character and punctuation.
    """
    data, text_offsets = wire.flatten(texts)
    classes = np.frombuffer(data.tobytes().translate(CLASS_OF_BYTE), np.uint8)
    is_space = classes == BLANK
    is_space_lead = classes == BLANK_LEAD
    is_alphanumeric = classes == ALPHANUMERIC
    may_end_space = is_space.copy()
    ends_alphanumeric = is_alphanumeric.copy()
    may_end_space[1:] |= is_space_lead[:-1]
    may_end_space[2:] |= is_space_lead[:-2]
    ends_alphanumeric[1:] |= (
        (data[:-1] == ACCENT_LEAD) & (data[1:] != TIMES) & (data[1:] != DIVIDED_BY)
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~may_end_space[:-1]
    is_boundary[1:-1] |= (
        is_boundary[:-2] & (data[:-1] == ord("\n")) & is_alphanumeric[1:]
    )
    is_boundary[1:-1] |= ends_alphanumeric[:-1] & (classes[1:] == STOP)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return wire.binary(data, boundaries), np.searchsorted(boundaries, text_offsets)


def dictionary_encode_words(
    words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, pa.Array]:
    """Return a code per word and the distinct new words. Codes index ``vocabulary`` followed by the new words."""
    encoded = words.dictionary_encode()
    # Use the distinct words as the build side of the hash join, since the vocabulary is much larger.
    match_indices = pc.index_in(vocabulary, encoded.dictionary)
    codes = np.full(len(encoded.dictionary), -1, np.int32)
    codes[match_indices.drop_null().to_numpy()] = np.flatnonzero(
        match_indices.is_valid()
    )
    new_indices = np.flatnonzero(codes < 0)
    codes[new_indices] = len(vocabulary) + np.arange(len(new_indices))
    return codes.take(encoded.indices.to_numpy()), encoded.dictionary.take(new_indices)
