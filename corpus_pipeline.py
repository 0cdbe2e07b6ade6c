"""Corpus preprocessing pipeline: filter, deduplicate, redact and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input data directory.
All stages except the last preserve the input columns. Usage:

    spark-submit corpus_pipeline.py run --data FOLDER --output FOLDER
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.command import run_command
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.pii import redact
from riskloom.llm.quality import drop_poor_quality
from riskloom.llm.queries import pack_documents, read_documents
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.sources.workspace import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers within their language and source."""
    return drop_poor_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace differences."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each document chunk with its IDs."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    run_command("corpus_pipeline.py", [run])
