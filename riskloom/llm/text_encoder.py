"""Encode whole texts within a task, caching token ids to avoid tokenizing the same word twice."""

import numpy as np
import pyarrow as pa

from riskloom.llm.tokenizer import SharedTokenizer, unpack_ids
from riskloom.llm.words import dictionary_encode_words, split_words

WORD_CACHE_SIZE = 1 << 19


class TextEncoder:
    """Encoder with a bounded word cache that produces the same token ids as tokenizing each whole text."""

    def __init__(
        self, tokenizer: SharedTokenizer, capacity: int = WORD_CACHE_SIZE
    ) -> None:
        self.tokenizer = tokenizer
        self.capacity = capacity
        self.words = self.id_bytes = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        words, text_offsets = split_words(texts)
        codes, new_words = dictionary_encode_words(words, self.words)
        id_bytes = pa.concat_arrays(
            [self.id_bytes, self.tokenizer.encode_words(new_words)]
        )
        # Frequent words tend to appear early, so keep the earliest entries when the cache is full.
        self.words = pa.concat_arrays([self.words, new_words])[: self.capacity]
        self.id_bytes = id_bytes[: self.capacity]

        ids, word_offsets = unpack_ids(id_bytes.take(codes))
        offsets = word_offsets[text_offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
