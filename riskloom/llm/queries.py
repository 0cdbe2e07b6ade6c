"""Ready-made corpus queries. Each takes a session and the folder that holds ``documents.parquet``.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` marks some ids as ``toxic``.
Vocabulary files are looked up in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.language_id import fit_language_model, identify_languages
from riskloom.llm.lookups import Lookup
from riskloom.llm.packing import PackingConfig, pack_sequences
from riskloom.llm.pii import find_pii
from riskloom.llm.pii_mentions import PATTERNS, SEED_PATTERNS
from riskloom.llm.quality import assess_quality
from riskloom.llm.simhash import find_near_duplicates
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_records import read_token_records, write_token_records
from riskloom.llm.tokenizer import tokenizer_file
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.sources.tables import read_parquet_parallel
from riskloom.sources.workspace import new_temp_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

TOKEN_LIMIT = 512
RECORD_END_ID = 2
FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, partitioned to use all cores."""
    return read_parquet_parallel(spark, f"{data_dir}/documents.parquet")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id among its near-duplicates."""
    near_duplicates = find_near_duplicates(read_documents(spark, data_dir))
    return near_duplicates.withColumn(
        "fingerprint", F.format_string("%016x", "fingerprint")
    ).drop("row_key")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("row_key")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).drop(
        "id_bytes"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of 1,024 byte-level tokens, returning each piece with its token ids and checksum."""
    pieces = pack_sequences(
        docs, tokenizer_file(BYTE_VOCABULARY), PackingConfig(length=1024, end_id=0)
    )
    checksum = F.crc32("id_bytes").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "id_bytes",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word-level BPE token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_documents(spark, data_dir), tokenizer_file(WORD_VOCABULARY), decoded=True
    )
    digests = [
        F.sha2("id_bytes", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and byte-level tokens, and flag documents that exceed ``TOKEN_LIMIT``."""
    counts = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(BYTE_VOCABULARY)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read them back, and return each record's offset, length and checksum."""
    output_dir = new_temp_path(spark, "token-records")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_records(
        docs, output_dir, tokenizer_file(BYTE_VOCABULARY), RECORD_END_ID
    )
    summary_cols = [
        F.size("ids").cast("long").alias("n_tokens"),
        F.crc32("id_bytes").alias("ids_crc32"),
    ]
    return read_token_records(spark, output_dir).select(
        "doc_id", "start", *summary_cols
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out fold (20% of ids)."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, fit_language_model(docs.where(~_is_held_out()))
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", "score", "ambiguous"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the held-out fold (20% of ids).

    An id with multiple labels is treated as toxic if any of them is toxic.
    """
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    targets = Lookup.store(
        labels.where(~_is_held_out())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic")),
        "labels",
    )
    scores = score_toxicity(
        docs, fit_toxicity(targets.join(docs.select("doc_id", "text"), ["doc_id"]))
    )
    return scores.select(
        "doc_id",
        _is_held_out(),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and a digest of each document's well-formed PII spans, plus all its spans as a string."""

    def format_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.transform(
            matching_spans,
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        ).alias(kind)

    spans_by_kind = find_pii(read_documents(spark, data_dir)).select(
        "doc_id", *map(format_spans, PATTERNS)
    )
    return spans_by_kind.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in SEED_PATTERNS),
        F.sha2(F.concat_ws(",", *SEED_PATTERNS), 256).alias("base_sha256"),
        F.concat_ws(",", *PATTERNS).alias("spans"),
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the fixed thresholds and the outlier test."""
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = assess_quality(read_documents(spark, data_dir))
    return quality_df.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def _is_held_out() -> Column:
    """Flag documents in the test fold by hashing their id. Null ids have no fold and are excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0).alias("held_out")


QUERIES = (
    quality,
    exact_copies,
    near_copies,
    personal_data,
    languages,
    toxicity,
    token_counts,
    bpe_round_trip,
    packed_pieces,
    token_records_round_trip,
)
