"""Tests for sequence packing: splits are checked against brute force, and chunks against their source documents."""

import random
from itertools import accumulate, combinations, groupby, pairwise

import pytest

from riskloom.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_splits,
    pack_sequences,
)
from riskloom.llm.shards import shard_in_order
from tests.comparing import assert_same_rows, count_rows_by_value
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, rows
from tests.llm.plain import nulls_last

DOCUMENT_ROWS = rows(
    (doc_id, generate_text(doc_id, 20 + 13 * doc_id)) for doc_id in range(60)
)


@pytest.mark.parametrize("seed", range(40))
def test_optimal_splits_match_brute_force_minimum_cost(seed):
    rng = random.Random(seed)
    positions = list(accumulate(rng.choices(range(1, 9), k=11), initial=0))
    penalties = {position: rng.choice([0, 2, 15]) for position in positions}

    def compute_cost(splits):
        return sum(
            16 - (end - start) + penalties[end] if end - start <= 16 else 10**6
            for start, end in pairwise(splits)
        )

    all_splits = (
        [0, *inner, positions[-1]]
        for count in range(11)
        for inner in combinations(positions[1:-1], count)
    )
    assert compute_cost(
        find_optimal_splits(positions, list(penalties.values()), 16)
    ) == min(map(compute_cost, all_splits))


def test_packs_each_token_of_edge_case_rows_once_and_in_order(
    odd_documents, byte_vocabulary
):
    packed_df = pack_sequences(
        odd_documents, byte_vocabulary.path, PackingConfig(length=256), shard_bytes=3000
    )
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )
    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(*((chunk.offset, chunk.length) for chunk in sequence))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0)) and sum(
            lengths
        ) <= 256

    actual = []
    for chunk in chunks:
        if chunk.start == 0:
            actual.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start, chunk.length) == (
            actual[-1][0],
            len(actual[-1][2]),
            len(chunk.ids),
        )
        actual[-1][2].extend(chunk.ids)
    expected = [
        (doc_id, byte_vocabulary.ids(text) + [0]) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert sorted(map(repr, actual)) == sorted(
        repr((doc_id, len(ids), ids)) for doc_id, ids in expected
    )
    assert [doc_id for doc_id, _, _ in actual] == sorted(
        (doc_id for doc_id, _ in expected), key=nulls_last
    )


def test_splits_prose_at_sentence_boundaries_with_little_padding(
    documents, byte_vocabulary
):
    chunks = pack_sequences(documents(DOCUMENT_ROWS), byte_vocabulary.path).collect()
    non_final_chunks = [
        chunk for chunk in chunks if chunk.start + chunk.length < chunk.doc_tokens
    ]
    assert non_final_chunks and all(
        byte_vocabulary.library.decode(chunk.ids)[-1] in ".\n"
        for chunk in non_final_chunks
    )
    assert sum(chunk.length for chunk in chunks) > 0.96 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )


def test_packing_is_independent_of_row_order_partitioning_and_batch_size(
    documents, byte_vocabulary, configure
):
    expected_df = pack_sequences(
        documents(DOCUMENT_ROWS), byte_vocabulary.path, shard_bytes=20_000
    ).cache()
    expected_df.count()
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert_same_rows(
        pack_sequences(
            documents(DOCUMENT_ROWS[::-1]).repartition(5),
            byte_vocabulary.path,
            shard_bytes=20_000,
        ),
        expected_df,
    )


def test_skewed_doc_id_is_split_across_shards(documents):
    skewed_rows = rows(
        [(5, generate_text(seed, 30)) for seed in range(200)]
        + [(doc_id, "short") for doc_id in (1, 9, None)]
    )
    shard_counts = count_rows_by_value(
        shard_in_order(documents(skewed_rows), 2000), "shard", "doc_id"
    )
    assert max(shard_counts.values()) < 30
    sorted_rows = sorted(
        shard_counts.elements(), key=lambda row: (row[0], nulls_last(row[1]))
    )
    assert [doc_id for _, doc_id in sorted_rows] == [1, *[5] * 200, 9, None]


def test_sequences_are_padded_unless_length_is_a_power_of_two(table):
    chunks = [(0, 2, 1, [7]), (0, 0, 2, [5, 6]), (1, 0, 4, [1, 2, 3, 4])]
    sequences_df = assemble_sequences(
        table(chunks, "sequence_id long, offset long, length long, ids array<int>"),
        6,
        pad_id=9,
    )
    assert sorted(sequences_df.collect()) == [
        (0, 3, [0, 2], [5, 6, 7, 9, 9, 9]),
        (1, 4, [0], [1, 2, 3, 4]),
    ]
