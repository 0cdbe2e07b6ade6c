"""Count tokens from per-document word frequencies, without materializing a document's token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    Batches,
    Columns,
    lists,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from riskloom.llm.documents import materialize_with_row_ids, select_id_and_text
from riskloom.llm.tokenizer import SharedTokenizer
from riskloom.llm.word_table import COMMON_BYTES, word_table
from riskloom.llm.words import dictionary_encode_words, split_words
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialize

PARTIAL_COUNTS_SCHEMA = "doc_id long, n_bytes long, n_common long, rare array<struct<word: binary, frequency: long>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str, common_bytes: int = COMMON_BYTES
) -> DataFrame:
    """Return ``doc_id``, UTF-8 size ``n_bytes`` and ``n_tokens`` per row. Both counts are 0 for null or empty texts.

    Each distinct pre-token is tokenized once. Its token count is joined to the pre-token frequencies, and the
    products are summed per document. Only rare pre-tokens are shuffled; ``common_bytes`` does not affect the result.
    """
    texts = select_id_and_text(docs)
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)

    def count_partition_tokens(batches: Batches) -> Iterator[Columns]:
        return (
            _compute_partial_counts(batch, common_words.value)
            for batch in split_batches(batches, "text")
        )

    with word_table(texts, tokenizer, common_bytes) as table:
        common_words = table.common
        partial_counts = materialize_with_row_ids(
            map_batches(texts, count_partition_tokens, PARTIAL_COUNTS_SCHEMA),
            "word-frequencies",
        )
        rare_words = lookup_join(
            partial_counts.select("row_no", F.inline("rare")),
            table.rare.select("word", "n_pieces"),
            ["word"],
        )
        n_rare = F.sum(F.col("frequency") * F.col("n_pieces")).alias("n_rare")
        rare_counts = materialize(
            rare_words.groupBy("row_no").agg(n_rare), "rare-counts"
        )
    n_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    return partial_counts.join(rare_counts, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _compute_partial_counts(
    batch: pa.RecordBatch, common_words: pa.RecordBatch
) -> Columns:
    """Return each document's token count for common pre-tokens and the frequencies of its rare pre-tokens."""
    words, text_offsets = split_words(batch["text"])
    codes, rare_words = dictionary_encode_words(words, common_words["word"])
    row_indices = np.repeat(np.arange(len(batch)), np.diff(text_offsets))
    packed_keys, frequencies = np.unique(row_indices << 32 | codes, return_counts=True)
    row_indices = packed_keys >> 32
    codes = packed_keys & 0xFFFFFFFF
    is_rare = codes >= len(common_words)

    n_pieces = np.r_[
        common_words["n_pieces"].to_numpy(), np.zeros(len(rare_words), np.int32)
    ]
    rare_fields = [
        rare_words.take(codes[is_rare] - len(common_words)),
        frequencies[is_rare],
    ]
    rare_offsets = lengths_to_offsets(
        np.bincount(row_indices[is_rare], minlength=len(batch))
    )
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": pc.binary_length(batch["text"]),
        "n_common": np.bincount(
            row_indices, frequencies * n_pieces[codes], len(batch)
        ).astype(np.int64),
        "rare": lists(
            pa.StructArray.from_arrays(rare_fields, ["word", "frequency"]), rare_offsets
        ),
    }
