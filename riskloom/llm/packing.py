"""Order-preserving packing of documents into training sequences, with splits chosen by dynamic programming."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Batches, Columns, map_batches, concat_ranges
from riskloom.llm.shards import SHARD_BYTES, shard_in_order, shard_runs
from riskloom.llm.text_encoder import TextEncoder
from riskloom.llm.tokenizer import ID_COLUMNS, SharedTokenizer, id_columns

PIECE_SCHEMA = f"doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, {ID_COLUMNS}"

# A token ends a sentence if its suffix is in FINAL_ENDINGS, or is in CLOSING_ENDINGS and followed by whitespace.
CLOSING_ENDINGS = (".", "!", "?", '."', '!"', '?"', ".)")
FINAL_ENDINGS = ("\n", "。", "！", "？", ".</w>", "!</w>", "?</w>")

# A sequence id holds the shard id in its high bits and a per-shard counter in this many low bits.
SEQUENCE_BITS = 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, end-of-document token id, and split penalties measured in padding tokens.

    Splitting between documents is free, and splitting between sentences costs ``document_penalty``. Splitting
    mid-sentence costs ``sentence_penalty`` and is only allowed for sentences longer than a quarter of a sequence.
    """

    length: int = 1024
    end_id: int = 0
    document_penalty: int = 8
    sentence_penalty: int = 128


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one ``PIECE_SCHEMA`` row per document piece.

    ``start`` is the piece's token offset in its document, and ``offset`` is its token offset in the sequence. No
    token is dropped or duplicated. Sorting by ``sequence_id`` and ``offset`` gives ascending ``doc_id`` order, nulls
    last. Null or empty text yields only the end token, long text spans multiple sequences, and duplicate rows are
    each packed. Splits are optimal within each run of a few megabytes of text; a sequence never spans two runs.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    boundary_flags = _sentence_boundary_flags(tokenizer.pieces(), config.end_id)

    def pack_shards(batches: Batches) -> Iterator[Columns]:
        encoder = TextEncoder(tokenizer)
        for shard_id, runs in shard_runs(batches):
            next_seq_id = shard_id << SEQUENCE_BITS
            for run in runs:
                ids, doc_offsets = encoder.encode(run["text"], config.end_id)
                positions, penalties = _find_candidate_splits(
                    ids, doc_offsets, boundary_flags, config
                )
                seq_offsets = np.array(
                    find_optimal_splits(
                        positions.tolist(), penalties.tolist(), config.length
                    )
                )
                yield _split_into_pieces(
                    run["doc_id"], ids, doc_offsets, seq_offsets, next_seq_id
                )
                next_seq_id += len(seq_offsets) - 1

    return map_batches(shard_in_order(docs, shard_bytes), pack_shards, PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, ``piece_offsets`` for attention masks, and padded ``ids``.

    Sequences are padded to ``length`` unless their token count is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    n_padding = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(length - F.col("n_tokens"))
        .cast("int")
    )
    ids = F.concat(F.flatten("pieces.ids"), F.array_repeat(F.lit(pad_id), n_padding))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Select the split positions that minimize total padding plus penalties.

    The result includes the first and last of ``positions``, and consecutive splits are at most ``max_length`` apart.
    Total padding is ``max_length`` per sequence minus a constant, so a sequence's cost does not depend on its start.
    The best start is therefore a sliding-window minimum, which a monotonic queue gives in amortized constant time.
    """
    min_queue = deque([(0, positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while min_queue[0][1] < position - max_length:
            min_queue.popleft()
        cost, predecessors[position] = min_queue[0]
        cost += max_length + penalty
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, position))
    splits = [positions[-1]]
    while splits[-1] in predecessors:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def _sentence_boundary_flags(vocab: Mapping[int, bytes], end_id: int) -> np.ndarray:
    """Return three masks indexed by token id: has a final suffix, has a closing suffix, starts with whitespace."""
    final_suffixes, closing_suffixes = (
        tuple(map(str.encode, endings)) for endings in (FINAL_ENDINGS, CLOSING_ENDINGS)
    )
    flags = np.zeros((3, max(*vocab, end_id) + 1), bool)
    for token_id, token in vocab.items():
        flags[:, token_id] = (
            token.endswith(final_suffixes),
            token.endswith(closing_suffixes),
            token[:1].isspace(),
        )
    return flags


def _find_candidate_splits(
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    boundary_flags: np.ndarray,
    config: PackingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    is_final, is_closing, starts_with_space = boundary_flags
    candidates = np.flatnonzero((is_final | is_closing)[ids[:-1]])
    sentence_ends = (
        candidates[is_final[ids[candidates]] | starts_with_space[ids[candidates + 1]]]
        + 1
    )

    boundaries = np.sort(np.r_[doc_offsets, sentence_ends])
    sentence_lengths = np.diff(boundaries)
    step = max(config.length // 64, 1)
    n_splits = np.where(
        sentence_lengths > config.length // 4, (sentence_lengths - 1) // step, 0
    )
    mid_sentence_splits = np.repeat(boundaries[:-1], n_splits) + step * concat_ranges(
        np.ones_like(n_splits), n_splits
    )

    splits_by_kind = [doc_offsets, sentence_ends, mid_sentence_splits]
    penalties = np.repeat(
        [0, config.document_penalty, config.sentence_penalty],
        list(map(len, splits_by_kind)),
    )
    positions, first_indices = np.unique(
        np.concatenate(splits_by_kind), return_index=True
    )
    return positions, penalties[first_indices]


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    doc_offsets: np.ndarray,
    seq_offsets: np.ndarray,
    first_seq_id: int,
) -> Columns:
    """Split the token ids at every document and sequence boundary."""
    boundaries = np.union1d(doc_offsets, seq_offsets)
    starts = boundaries[:-1]
    doc_index, seq_index = (
        np.searchsorted(offsets, starts, "right") - 1
        for offsets in (doc_offsets, seq_offsets)
    )
    return {
        "doc_id": doc_ids.take(doc_index),
        "start": starts - doc_offsets[doc_index],
        "length": np.diff(boundaries),
        "doc_tokens": np.diff(doc_offsets)[doc_index],
        "sequence_id": first_seq_id + seq_index,
        "offset": starts - seq_offsets[seq_index],
        **id_columns(ids, boundaries),
    }
