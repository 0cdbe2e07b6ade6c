"""A lookup table of the distinct words in a corpus, each tokenized once.

Word frequencies are heavily skewed, so a shuffle join would overload the tasks that receive the hot keys. The table
is therefore split into a size-limited set of common words, which is broadcast, and the rest, which use a shuffle join.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import Batches, Columns, map_batches, split_batches
from riskloom.llm.lookups import releasing_shuffles
from riskloom.llm.tokenizer import SharedTokenizer, unpack_ids
from riskloom.llm.words import split_words
from riskloom.sources.workspace import temporary_table

COMMON_BYTES = 24 << 20
OVERHEAD_BYTES = 24

# Word counts are bucketed on a log2 scale to find the common words without sorting the table.
BUCKETS_PER_DOUBLING = 4


@dataclass(frozen=True)
class WordTable:
    """Common and rare words with columns ``word``, ``id_bytes`` and ``n_pieces``. ``common`` is one Arrow batch."""

    common: Broadcast
    rare: DataFrame


@contextmanager
def word_table(
    texts: DataFrame, tokenizer: SharedTokenizer, common_bytes: int = COMMON_BYTES
) -> Iterator[WordTable]:
    """Count and tokenize the words in ``text``, broadcasting the most frequent ones that fit in ``common_bytes``.

    The rare-word table and any shuffle files written inside the context are cleaned up on exit.
    """

    def count_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "text"):
            yield dict(
                zip(
                    ["word", "count"],
                    split_words(batch["text"])[0].value_counts().flatten(),
                )
            )

    def encode_words(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "word"):
            id_bytes = tokenizer.encode_words(batch["word"])
            n_pieces = np.diff(unpack_ids(id_bytes)[1])
            yield {
                "word": batch["word"],
                "grade": batch["grade"],
                "id_bytes": id_bytes,
                "n_pieces": n_pieces,
            }

    bucket = (F.log2(F.sum("count")) * BUCKETS_PER_DOUBLING).cast("int").alias("grade")
    bucketed = (
        map_batches(texts.select("text"), count_words, "word binary, count long")
        .groupBy("word")
        .agg(bucket)
    )
    encoded = map_batches(
        bucketed, encode_words, "word binary, grade int, id_bytes binary, n_pieces int"
    )
    with releasing_shuffles(texts.sparkSession), temporary_table(
        encoded, "words"
    ) as table:
        is_common = F.col("grade").isin(_select_common_buckets(table, common_bytes))
        by_frequency = (
            table.where(is_common)
            .toArrow()
            .sort_by([("grade", "descending")])
            .drop_columns("grade")
        )
        common = pa.record_batch(
            {
                name: by_frequency[name].combine_chunks()
                for name in by_frequency.column_names
            }
        )
        yield WordTable(
            texts.sparkSession.sparkContext.broadcast(common),
            table.where(~is_common).drop("grade"),
        )


def _select_common_buckets(table: DataFrame, common_bytes: int) -> list[int]:
    bucket_bytes = F.sum(F.length("word") + F.length("id_bytes") + OVERHEAD_BYTES)
    bucket_sizes = sorted(
        table.groupBy("grade").agg(bucket_bytes).collect(), reverse=True
    )
    cumulative_bytes = np.cumsum([n_bytes for _, n_bytes in bucket_sizes])
    return [
        row.grade
        for row, total in zip(bucket_sizes, cumulative_bytes)
        if total <= common_bytes
    ]
