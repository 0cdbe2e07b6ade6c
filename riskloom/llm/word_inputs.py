"""Word-level network inputs: a word embedding and a character n-gram embedding for each word in a batch of texts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import lengths_to_offsets, concat_ranges
from riskloom.llm.ngrams import hashes_to_buckets, ngram_hashes
from riskloom.sources.tfrecord import wire

NGRAM_ORDERS = range(3, 7)
EMBEDDING_DIM = 8

# The first half of the embedding table holds hashed words, the second half hashed n-grams.
FEATURE_BITS = 18
EMBEDDING_ROWS = 2 << FEATURE_BITS

NGRAM_SCALE = 0.25
NGRAMS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. ``codes`` indexes the distinct normalised words, which map to embedding table rows."""

    codes: np.ndarray
    text_offsets: np.ndarray
    word_rows: np.ndarray
    ngram_rows: np.ndarray
    ngram_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace, then lowercase each word and strip its surrounding punctuation."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        normalized = pc.ascii_trim(
            pc.utf8_lower(encoded.dictionary), string.punctuation
        ).dictionary_encode()

        data, offsets = wire.flatten(
            wire.concat(b"<", normalized.dictionary.cast(pa.binary()), b">>")
        )
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(data)
        )
        hashes = ngram_hashes(np.pad(data, (0, NGRAM_ORDERS.stop)), NGRAM_ORDERS)
        within_word = remaining_bytes[:, None] >= np.array(NGRAM_ORDERS)
        ngrams = np.column_stack(
            [order_hashes[: len(data)] for order_hashes in hashes]
        )[within_word]
        ngram_offsets = lengths_to_offsets(
            np.maximum(np.diff(offsets)[:, None] + 1 - np.array(NGRAM_ORDERS), 0).sum(
                axis=1
            )
        )
        word_hashes = np.add.reduceat(
            ngrams ^ (ngrams >> 15), ngram_offsets[:-1], dtype=np.uint32
        )
        return cls(
            codes=normalized.indices.take(encoded.indices).to_numpy(),
            text_offsets=lengths_to_offsets(is_word)[
                lengths_to_offsets(tokens.value_lengths().to_numpy())
            ],
            word_rows=hashes_to_buckets(word_hashes, FEATURE_BITS),
            ngram_rows=hashes_to_buckets(ngrams, FEATURE_BITS) + (1 << FEATURE_BITS),
            ngram_offsets=ngram_offsets,
        )

    def vectors(self, table: np.ndarray) -> np.ndarray:
        """Return each distinct word's embedding concatenated with its scaled n-gram sum, plus a final zero row."""
        vectors = np.zeros((len(self.word_rows) + 1, 2 * EMBEDDING_DIM), table.dtype)
        vectors[:-1, :EMBEDDING_DIM] = table.take(self.word_rows, axis=0)
        for start in range(0, len(self.ngram_rows), NGRAMS_AT_ONCE):
            embeddings = table.take(
                self.ngram_rows[start : start + NGRAMS_AT_ONCE], axis=0
            )
            first, end = np.searchsorted(
                self.ngram_offsets, [start + 1, start + len(embeddings)]
            ) - [1, 0]
            sums = np.add.reduceat(
                embeddings, np.maximum(self.ngram_offsets[first:end] - start, 0)
            )
            vectors[first:end, EMBEDDING_DIM:] += NGRAM_SCALE * sums
        return vectors

    def add_to(self, table: np.ndarray, codes: np.ndarray, updates: np.ndarray) -> None:
        """Scatter-add ``updates`` for the :meth:`vectors` of the given words into the underlying embedding rows."""
        ngram_rows, counts = self._ngrams_of(codes)
        np.add.at(table, self.word_rows[codes], updates[:, :EMBEDDING_DIM])
        np.add.at(
            table,
            ngram_rows,
            np.repeat(NGRAM_SCALE * updates[:, EMBEDDING_DIM:], counts, axis=0),
        )

    def features_by_text(self) -> Iterator[np.ndarray]:
        """Yield the embedding row indices used by each text, which may contain duplicates."""
        for start, end in pairwise(self.text_offsets):
            codes = self.codes[start:end]
            yield np.r_[self.word_rows[codes], self._ngrams_of(codes)[0]]

    def _ngrams_of(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = self.ngram_offsets[codes + 1] - self.ngram_offsets[codes]
        return self.ngram_rows[concat_ranges(self.ngram_offsets[codes], counts)], counts
