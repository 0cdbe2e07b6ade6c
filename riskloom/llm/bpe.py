"""BPE encoding and decoding using lookup tables of distinct words and token pieces."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.columns import quoted, require_columns
from riskloom.llm.batches import (
    Batches,
    Columns,
    lists,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from riskloom.llm.documents import DIGEST_BYTES, select_id_and_text
from riskloom.llm.tokenizer import (
    ID_COLUMNS,
    ID_TYPE,
    SharedTokenizer,
    id_columns,
    unpack_ids,
)
from riskloom.llm.word_table import COMMON_BYTES, word_table
from riskloom.llm.words import dictionary_encode_words, split_words
from riskloom.sources.tfrecord import wire
from riskloom.sources.workspace import materialize

# A partial encoding holds a few megabytes of documents with dictionary-encoded words. It is computed twice instead of
# materialized: to look up its rare words, then to join their ids back. The key hashes batch position and rare words.
PARTIAL_ENCODING_SCHEMA = "key binary, doc_ids array<long>, n_words array<int>, codes array<binary>, rare_words array<binary>"

IDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class PieceTable:
    """A broadcast lookup table from ``id`` to ``piece``, bounded by the vocabulary size, plus the piece separator."""

    rows: Broadcast
    separator: bytes

    @classmethod
    def of(cls, spark: SparkSession, tokenizer: SharedTokenizer) -> "PieceTable":
        """Broadcast the tokenizer's pieces. The separator is empty for byte-level tokenizers and a space otherwise."""
        vocab = pa.record_batch(list(zip(*tokenizer.pieces().items())), ["id", "piece"])
        return cls(
            spark.sparkContext.broadcast(vocab),
            b"" if tokenizer.is_byte_level else b" ",
        )

    def join(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 sequences become replacement characters."""
        pieces = self.rows.value["piece"].take(
            pc.index_in(ids.flatten(), self.rows.value["id"])
        )
        offsets = lengths_to_offsets(np.asarray(pieces.is_valid()))[
            lengths_to_offsets(ids.value_lengths().to_numpy())
        ]
        joined = pc.binary_join(lists(pieces.drop_null(), offsets), self.separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    common_bytes: int = COMMON_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row's full text and return ``doc_id``, ``ids`` and ``id_bytes``. Null text yields no tokens.

    Tasks split text into words, and each distinct word is encoded once. Token ids of common words are broadcast;
    those of rare words are joined by word and restored to their positions. Rare words are deduplicated per batch,
    so hot keys and duplicate documents cannot overload the join. ``common_bytes`` does not affect the result.

    With ``decoded``, the same tasks also add the ``text`` from :func:`decode`, avoiding a second set of Python workers.
    """
    texts = select_id_and_text(docs)
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    pieces = PieceTable.of(docs.sparkSession, tokenizer) if decoded else None

    def partially_encode(batches: Batches) -> Iterator[Columns]:
        for batch_idx, batch in enumerate(split_batches(batches, "text")):
            yield _partially_encode_batch(
                batch, common_words.value, (TaskContext.get().partitionId(), batch_idx)
            )

    def finish_encoding(batches: Batches) -> Iterator[Columns]:
        encoded = (
            _fill_in(row, common_words.value, tokenizer)
            for batch in batches
            for row in batch.to_struct_array()
        )
        for batch in split_batches(
            encoded, "id_bytes", IDS_PER_BATCH * ID_TYPE.itemsize
        ):
            yield dict(zip(batch.column_names, batch.columns)) | (
                {"text": pieces.join(batch["ids"])} if pieces else {}
            )

    with word_table(texts, tokenizer, common_bytes) as table:
        common_words = table.common
        partials = map_batches(texts, partially_encode, PARTIAL_ENCODING_SCHEMA)
        matched = partials.select(
            "key", F.posexplode("rare_words").alias("position", "word")
        ).join(table.rare, "word")
        ordered_ids = F.sort_array(F.collect_list(F.struct("position", "id_bytes")))[
            "id_bytes"
        ]
        rare_ids = materialize(
            matched.groupBy("key").agg(ordered_ids.alias("rare_ids")), "rare-ids"
        )
    schema = f"doc_id long, {ID_COLUMNS}" + (", text string" if decoded else "")
    return map_batches(partials.join(rare_ids, "key", "left"), finish_encoding, schema)


def decode(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` to ``text``, passing through the ``keep`` columns.

    Special tokens are preserved, out-of-vocabulary ids are skipped, and null or empty ``ids`` yield an empty string.
    Each task looks up ids in a broadcast piece table, which preserves token order and avoids a shuffle.
    """
    require_columns(encoded, [*keep, "ids"])
    pieces = PieceTable.of(
        encoded.sparkSession, SharedTokenizer.load(encoded.sparkSession, tokenizer_path)
    )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "n_ids", IDS_PER_BATCH):
            yield {"kept": batch["kept"], "text": pieces.join(batch["ids"])}

    df = encoded.select(
        F.struct(*map(quoted, keep)).alias("kept"),
        F.coalesce("ids", F.array()).alias("ids"),
    )
    schema = StructType([df.schema["kept"]]).add("text", "string")
    return map_batches(
        df.withColumn("n_ids", F.size("ids")), decode_batches, schema
    ).select("kept.*", "text")


def _partially_encode_batch(
    batch: pa.RecordBatch, common_words: pa.RecordBatch, place: tuple[int, int]
) -> Columns:
    words, text_offsets = split_words(batch["text"])
    codes, rare_words = dictionary_encode_words(words, common_words["word"])
    return {
        "key": [
            hashlib.sha256(
                b"".join([np.int64(place), *wire.flatten(rare_words)])
            ).digest()[:DIGEST_BYTES]
        ],
        "doc_ids": lists(batch["doc_id"], [0, len(batch)]),
        "n_words": [np.diff(text_offsets)],
        "codes": [_compress_codes(codes)],
        "rare_words": lists(rare_words, [0, len(rare_words)]),
    }


def _fill_in(
    partial: pa.StructScalar, common_words: pa.RecordBatch, tokenizer: SharedTokenizer
) -> pa.RecordBatch:
    """Complete a partial encoding. If recomputation reordered its rows and the join missed, encode rare words here."""
    rare_ids = partial["rare_ids"].values or tokenizer.encode_words(
        partial["rare_words"].values
    )
    ids_by_code = pa.concat_arrays([common_words["id_bytes"], rare_ids])
    ids, word_offsets = unpack_ids(
        ids_by_code.take(_decompress_codes(partial["codes"].as_py()))
    )
    offsets = word_offsets[lengths_to_offsets(partial["n_words"].values.to_numpy())]
    return pa.record_batch(
        {"doc_id": partial["doc_ids"].values, **id_columns(ids, offsets)}
    )


def _compress_codes(codes: np.ndarray) -> list[bytes]:
    """Varint-encode codes, with one compressed layer per byte position. Frequent words have small, short codes."""
    layers = []
    while len(codes):
        has_more = codes > 0x7F
        layers.append(
            zstandard.compress((codes & 0x7F | has_more << 7).astype(np.uint8), 1)
        )
        codes = codes[has_more] >> 7
    return layers


def _decompress_codes(layers: list[bytes]) -> np.ndarray:
    codes = np.zeros(0, np.int32)
    for layer in reversed(layers):
        high_bits = codes
        codes = np.frombuffer(zstandard.decompress(layer), np.uint8).astype(np.int32)
        has_more = codes > 0x7F
        codes[has_more] = codes[has_more] & 0x7F | high_bits << 7
    return codes
