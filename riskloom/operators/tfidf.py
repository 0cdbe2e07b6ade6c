"""Sparse TF-IDF over the full vocabulary, without a size limit or feature hashing.

``ids`` are the passthrough columns for each document. Together they must uniquely identify it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.columns import require_columns
from riskloom.functions.text import tokenize
from riskloom.operators.joins import BROADCAST_BYTES, BYTES_PER_ROW
from riskloom.operators.ordering import with_row_index
from riskloom.session import estimate_partition_count
from riskloom.sources.spooling import spooled
from riskloom.sources.tables import write_table
from riskloom.sources.workspace import materialize, distribute_package

VOCABULARY_SCHEMA = "term string, idx long, df long, idf double"
PARTIAL_VECTOR_SCHEMA = (
    "indices array<long>, weights array<double>, term string, tf long"
)
VECTOR_SCHEMA = "indices array<long>, values array<double>"


@dataclass(frozen=True)
class Vocabulary:
    """A materialized table of ``size`` terms with their IDF.

    The table grows with the data, so only terms whose ``df`` is at least ``common_from`` are broadcast.
    """

    terms: DataFrame
    size: int
    common_from: int

    @classmethod
    def measure(
        cls, terms: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> "Vocabulary":
        """Count the terms and find the ``df`` threshold at which the most frequent fit in ``broadcast_bytes``."""
        by_magnitude = terms.groupBy(F.length(F.bin("df")).alias("digits"))
        sizes = by_magnitude.agg(
            F.count("*"), F.sum(F.octet_length("term") + BYTES_PER_ROW)
        ).collect()
        min_doc_freq, remaining_bytes = 1, broadcast_bytes
        for bit_length, _, n_bytes in sorted(sizes, reverse=True):
            remaining_bytes -= n_bytes
            if remaining_bytes < 0:
                min_doc_freq = 2**bit_length
                break
        return cls(terms, sum(count for _, count, _ in sizes), min_doc_freq)

    @property
    def common(self) -> DataFrame:
        """The terms that may be broadcast."""
        return (
            self.terms
            if self.common_from == 1
            else self.terms.where(F.col("df") >= self.common_from)
        )

    def most_common(self, count: int) -> list[str]:
        """Return the top ``count`` terms by document frequency, breaking ties in code point order."""
        return [
            row.term for row in self.terms.orderBy(F.desc("df"), "term").take(count)
        ]


def smoothed_idf(n_docs: int) -> Column:
    """Compute IDF from the ``df`` column with add-one smoothing. The result is at least 1."""
    return F.log((1 + n_docs) / (1 + F.col("df"))) + 1


def distinct_terms(text: str) -> Column:
    """Explode a document into one row per distinct ``term``."""
    return F.explode(F.array_distinct(tokenize(F.col(text)))).alias("term")


def document_frequencies(docs: DataFrame, text: str) -> DataFrame:
    """Compute document frequency (``df``) and ``idf`` per ``term``. Empty documents count towards the total."""
    require_columns(docs, [text])
    frequencies = (
        docs.select(distinct_terms(text)).groupBy("term").agg(F.count("*").alias("df"))
    )
    return frequencies.withColumn("idf", smoothed_idf(docs.count()))


def fit_idf(docs: DataFrame, text: str) -> Vocabulary:
    """Fit a temporary vocabulary without term indices, which :func:`tfidf` does not need."""
    return Vocabulary.measure(materialize(document_frequencies(docs, text), "idf"))


def save_vocabulary(frequencies: DataFrame, path: str) -> DataFrame:
    """Assign each term a zero-based ``idx`` in code point order, then write and return the table."""
    return write_table(
        with_row_index(frequencies, ["term"], "idx").select("term", "idx", "df", "idf"),
        path,
    )


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary written by :func:`save_vocabulary`."""
    return Vocabulary.measure(spark.read.schema(VOCABULARY_SCHEMA).parquet(path))


def term_counts(
    docs: DataFrame, ids: Sequence[str], text: str, keep_empty: bool = False
) -> DataFrame:
    """Compute term frequency (``tf``) and first token position (``first_pos``) per document and ``term``.

    Tokens are sorted and run-length encoded within each row, which avoids a shuffle and a per-task hash table
    of terms. With ``keep_empty``, a document without terms produces one row with a null term.
    """
    require_columns(docs, [*ids, text])
    inline_fn = F.inline_outer if keep_empty else F.inline
    is_run_start = "(each, i) -> NOT each.sorted.token <=> get(sorted, i - 1).token"
    run_ends = F.expr(
        "slice(array_append(runs.token_no, bigint(size(sorted))), 2, size(runs))"
    )
    output_exprs = [
        "run.sorted.token AS term",
        "run_end - run.token_no AS tf",
        "run.sorted.token_no AS first_pos",
    ]
    return (
        docs.select(*ids, tokenize(F.col(text)).alias("token"))
        .withColumn(
            "token_no", F.expr("slice(sequence(0L, size(token)), 1, size(token))")
        )
        .withColumn("sorted", F.sort_array(F.arrays_zip("token", "token_no")))
        .withColumn(
            "runs", F.expr(f"filter(arrays_zip(sorted, token_no), {is_run_start})")
        )
        .select(*ids, inline_fn(F.arrays_zip("runs", run_ends)).alias("run", "run_end"))
        .select(*ids, *map(F.expr, output_exprs))
    )


def _counts_with_idf(
    docs: DataFrame, ids: Sequence[str], text: str, vocabulary: Vocabulary, how: str
) -> DataFrame:
    """Join :func:`term_counts` to the vocabulary. A left join keeps every document, with null ``idf`` if unmatched.

    Documents are repartitioned by id before being exploded, and later per-document steps reuse that partitioning.
    Common terms account for nearly all rows and use a broadcast join. Only the remaining rows are shuffled to
    join the full vocabulary, then repartitioned by id again. If a rare term is frequent in new documents,
    adaptive query execution splits the skewed join partition.
    """
    require_columns(docs, [*ids, text])
    n_partitions = estimate_partition_count(docs)
    counts = term_counts(
        docs.repartition(n_partitions, *ids), ids, text, keep_empty=how == "left"
    )
    common_terms = F.broadcast(vocabulary.common)
    if vocabulary.common_from == 1:
        return counts.join(common_terms, "term", how)
    rare_counts = counts.join(common_terms, "term", "left_anti").join(
        vocabulary.terms, "term"
    )
    return counts.join(common_terms, "term", how).unionByName(
        rare_counts.repartition(n_partitions, *ids)
    )


def tfidf(
    docs: DataFrame,
    ids: Sequence[str],
    text: str,
    vocabulary: Vocabulary,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``tfidf`` weight per document and in-vocabulary ``term``, plus the vocabulary columns in ``keep``.

    Weights are L2-normalized per document.
    """
    raw_weight = F.col("tf") * F.col("idf")
    l2_norm = F.sqrt(F.sum(raw_weight * raw_weight).over(Window.partitionBy(*ids)))
    counts = _counts_with_idf(docs, ids, text, vocabulary, "inner")
    return counts.select(*ids, "term", (raw_weight / l2_norm).alias("tfidf"), *keep)


def tfidf_lists(
    docs: DataFrame,
    ids: Sequence[str],
    text: str,
    vocabulary: Vocabulary,
    term_key: str,
) -> DataFrame:
    """Return each document's sorted (``term_key``, ``tfidf``) pairs as ``weights``, empty if it has no known terms.

    ``term_key`` is the vocabulary column that identifies a term: ``term`` or ``idx``. The L2 norm is accumulated
    in that order, so documents with equal term counts get bitwise-identical weights.
    """
    entry = F.when(
        F.col("idf").isNotNull(), F.struct(term_key, F.expr("tf * idf AS weight"))
    )
    counts = _counts_with_idf(docs, ids, text, vocabulary, "left")
    weights = F.aggregate(
        "raw",
        F.lit(0.0),
        lambda sum_sq, x: sum_sq + x["weight"] * x["weight"],
        lambda sum_sq: F.transform(
            "raw",
            lambda x: F.struct(
                x[term_key].alias(term_key),
                (x["weight"] / F.sqrt(sum_sq)).alias("tfidf"),
            ),
        ),
    )
    grouped_df = counts.groupBy(*ids).agg(
        F.sort_array(F.collect_list(entry)).alias("raw")
    )
    return grouped_df.select(*ids, weights.alias("weights"))


def tfidf_vectors(
    docs: DataFrame, ids: Sequence[str], text: str, vocabulary: Vocabulary
) -> DataFrame:
    """Build the sparse document-term matrix: ``width``, ascending ``indices`` and ``values`` per document.

    Weights are bitwise identical to those of :func:`tfidf_lists`. Each document is tokenized once, and its common
    terms are weighted within the row. Only the remaining terms are exploded and joined to the full vocabulary.
    """
    require_columns(docs, [*ids, text])
    distribute_package(docs.sparkSession)
    partial_vectors = _weight_common_terms(docs, ids, text, vocabulary)
    if vocabulary.common_from > 1:
        partial_vectors = _weight_rare_terms(partial_vectors, ids, vocabulary)
    entry = F.when(F.col("indices").isNotNull(), F.struct("indices", "weights"))
    grouped_df = (
        partial_vectors.repartition(estimate_partition_count(docs), *ids)
        .groupBy(*ids)
        .agg(F.collect_list(entry).alias("pieces"))
    )
    vectors = grouped_df.mapInArrow(
        _normalize, _extend_schema(docs.select(*ids), VECTOR_SCHEMA)
    )
    return vectors.select(
        *ids, F.lit(vocabulary.size).cast("long").alias("width"), "indices", "values"
    )


def _weight_common_terms(
    docs: DataFrame, ids: Sequence[str], text: str, vocabulary: Vocabulary
) -> DataFrame:
    """Return one row per document with the ``indices`` and unnormalized ``weights`` of its common terms.

    Unless the whole vocabulary is broadcast, each remaining ``term`` is emitted as a separate row with its ``tf``.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.common.select("term", "idx", "idf").toArrow()
    )
    schema = _extend_schema(docs.select(*ids), PARTIAL_VECTOR_SCHEMA)
    has_rare_terms = vocabulary.common_from > 1

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idx, idf = (broadcast_vocab.value[name].to_numpy() for name in ("idx", "idf"))
        for batch in spooled(batches):
            *id_columns, tokens = batch.columns
            encoded = tokens.flatten().dictionary_encode()
            pairs, tf = np.unique(
                _list_parent_indices(tokens) << 32 | encoded.indices.to_numpy(),
                return_counts=True,
            )
            rows, codes = pairs >> 32, pairs & 0xFFFFFFFF
            positions = _find_term_indices(
                encoded.dictionary, broadcast_vocab.value["term"]
            )[codes]
            hits, misses = np.flatnonzero(positions >= 0), np.flatnonzero(positions < 0)
            lists = _group_items_by_row(
                rows[hits],
                len(batch),
                idx[positions[hits]],
                tf[hits] * idf[positions[hits]],
            )
            counts = [
                encoded.dictionary.take(codes[misses]),
                pa.array(tf[misses], pa.int64()),
            ]
            yield pa.record_batch(
                [*id_columns, *lists, *_nulls_like(counts, len(batch))], schema.names
            )
            if has_rare_terms and len(misses):
                doc_ids = [column.take(rows[misses]) for column in id_columns]
                yield pa.record_batch(
                    [*doc_ids, *_nulls_like(lists, len(misses)), *counts], schema.names
                )

    return docs.select(*ids, tokenize(F.col(text)).alias("token")).mapInArrow(
        compute_weights, schema
    )


def _weight_rare_terms(
    partial_vectors: DataFrame, ids: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Fill in ``indices`` and ``weights`` for each row whose ``term`` is in the vocabulary.

    Rows with a null term pass through unchanged. Their join key is salted with a hash of the ids to avoid skew.
    """
    salted_df = partial_vectors.withColumn(
        "term", F.coalesce("term", F.xxhash64(*ids).cast("string"))
    )
    weight = F.col("tf") * F.col("idf")
    updates = {"indices": F.array("idx"), "weights": F.array(weight)}
    columns = [
        F.when(weight.isNotNull(), expr).otherwise(F.col(name)).alias(name)
        for name, expr in updates.items()
    ]
    return salted_df.join(vocabulary.terms, "term", "left").select(*ids, *columns)


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the partial vectors in each row's last column into ascending ``indices`` and L2-normalized ``values``."""
    for batch in spooled(batches):
        *id_columns, partial_vectors = batch.columns
        indices, weights = partial_vectors.flatten().flatten()
        rows = np.repeat(
            _list_parent_indices(partial_vectors), indices.value_lengths().to_numpy()
        )
        indices = indices.flatten().to_numpy()
        weights = weights.flatten().to_numpy()
        # A complex key sorts by real then imaginary part in one pass, which benefits from the presorted rows.
        order = np.argsort(
            rows * (indices.max(initial=0) + 1) + indices + 1j * weights, kind="stable"
        )
        indices, weights = indices[order], weights[order]
        values = weights / np.sqrt(np.bincount(rows, weights * weights))[rows]
        lists = _group_items_by_row(rows, len(batch), indices, values)
        yield pa.record_batch(
            [*id_columns, *lists], [*batch.column_names[:-1], "indices", "values"]
        )


def _extend_schema(df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_fields_ddl)])


def _find_term_indices(terms: pa.Array, known_terms: pa.ChunkedArray) -> np.ndarray:
    """Return each distinct term's index in ``known_terms``, or -1. The hash table holds only the smaller ``terms``."""
    matches = pc.index_in(known_terms, terms).fill_null(-1).to_numpy()
    positions = np.full(len(terms), -1)
    hits = np.flatnonzero(matches >= 0)
    positions[matches[hits]] = hits
    return positions


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists), dtype=np.int64), lists.value_lengths().to_numpy()
    )


def _group_items_by_row(
    row_indices: np.ndarray, n_rows: int, *columns: np.ndarray
) -> list[pa.ListArray]:
    """Group each flat column into one list per row. ``row_indices`` gives each item's row and must be ascending."""
    offsets = row_indices.searchsorted(np.arange(n_rows + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, items) for items in columns]


def _nulls_like(columns: Sequence[pa.Array], n_rows: int) -> list[pa.Array]:
    return [pa.nulls(n_rows, column.type) for column in columns]


def to_ml_vector() -> Column:
    """Convert a row of :func:`tfidf_vectors` to an MLlib sparse vector, entirely in the JVM."""
    sparse = F.struct(
        F.lit(0).alias("type"), F.col("width").alias("size"), "indices", "values"
    )
    return F.from_json(
        F.to_json(F.struct(sparse.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def tfidf_columns(
    docs: DataFrame,
    ids: Sequence[str],
    text: str,
    vocabulary: Vocabulary,
    terms: Sequence[str],
    prefix: str = "",
) -> DataFrame:
    """Pivot the weights of a short list of ``terms`` into one column each, with 0 where a document lacks the term."""
    weights = tfidf_lists(docs, ids, text, vocabulary, "term").withColumn(
        "weights", F.map_from_entries("weights")
    )
    columns = [
        F.coalesce(F.try_element_at("weights", F.lit(term)), F.lit(0.0)).alias(
            prefix + term
        )
        for term in terms
    ]
    return weights.select(*ids, *columns)
