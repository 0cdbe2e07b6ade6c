"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972), using only DataFrame functions.

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (``name``).
Adjacent ids are then repeatedly paired and assigned new ids until one remains per text. Hashes are only used for
partitioning; ids come from comparing the blocks themselves, so hash collisions cannot cause false matches.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import (
    WHITESPACE_CHARS,
    select_representatives,
    filter_to_representatives,
    materialize_with_row_ids,
    row_key,
    select_id_and_text,
)
from riskloom.llm.lookups import Lookup
from riskloom.operators.joins import salt_factor, compute_salt_factors
from riskloom.sources.workspace import materialize

BLOCK_CHARS = 1024


def find_exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``row_key`` for each row.

    Texts are duplicates if they match with whitespace removed, so null, empty and blank texts form one group.
    Exactly one row per group is kept: the longest original text, with ties broken by lowest id (nulls last).
    ``text_sha256`` is the digest of the text without whitespace; it is for auditing and is not used for matching.
    Texts are shuffled once, as blocks. Each doubling of the maximum text length adds one pass over integer ids.
    """
    chunked_docs = (
        select_id_and_text(docs)
        .withColumn("bare", F.regexp_replace("text", f"[{WHITESPACE_CHARS}]+", ""))
        .withColumn(
            "blocks",
            F.regexp_extract_all("bare", F.lit(rf"(?s).{{1,{block_chars}}}+|\A\z"), 0),
        )
    )
    metadata = chunked_docs.select(
        "doc_id",
        row_key(),
        F.length("text").alias("n_chars"),
        F.sha2("bare", 256).alias("text_sha256"),
        F.transform("blocks", lambda block: F.xxhash64(block)).alias("hashes"),
    )
    indexed_metadata = materialize_with_row_ids(metadata, "outlines")
    max_blocks = indexed_metadata.agg(F.max(F.size("hashes"))).first()[0] or 1

    # Pass the key through posexplode; otherwise Spark would recompute it for every block.
    keys = F.array_repeat(row_key(), F.size("blocks")).alias("row_key")
    exploded = chunked_docs.select(
        F.size("blocks").alias("length"), F.posexplode(F.arrays_zip(keys, "blocks"))
    )
    blocks = exploded.select(
        "col.row_key", "pos", "length", F.col("col.blocks").alias("symbol")
    )
    levels = [
        _assign_symbol_ids(
            blocks, indexed_metadata.select(F.explode("hashes").alias("hash"))
        )
    ]
    for _ in range((max_blocks - 1).bit_length()):
        pairs = _adjacent_pairs(levels[-1].where("length > 1"))
        levels.append(
            _assign_symbol_ids(pairs, pairs.select(F.xxhash64("symbol").alias("hash")))
        )

    final_ids = [
        symbol_ids.where("length = 1").select(
            "row_key", F.lit(level).alias("level"), "name"
        )
        for level, symbol_ids in enumerate(levels)
    ]
    content_ids = Lookup.store(
        reduce(DataFrame.union, final_ids).distinct(), "identities"
    )
    dedup_df = select_representatives(
        content_ids.join(indexed_metadata, ["row_key"]),
        ["level", "name"],
        [-F.col("n_chars")],
    )
    return dedup_df.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256", "row_key"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` using :func:`find_exact_duplicates`, preserving all columns."""
    return filter_to_representatives(docs, find_exact_duplicates(docs))


def _adjacent_pairs(symbol_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids, halving each sequence. The last id of an odd-length sequence is paired with null."""
    pair_ids = [
        F.max(F.when(F.col("pos") % 2 == parity, F.col("name"))) for parity in (0, 1)
    ]
    halved_cols = [
        F.shiftright("pos", 1).alias("pos"),
        F.shiftright(F.col("length") + 1, 1).alias("length"),
    ]
    return symbol_ids.groupBy("row_key", *halved_cols).agg(
        F.array(*pair_ids).alias("symbol")
    )


def _assign_symbol_ids(symbols: DataFrame, hashes: DataFrame) -> DataFrame:
    """Replace ``symbol`` with an id (``name``) shared only by equal symbols. ``hashes`` holds each symbol's hash.

    Symbols are bucketed and sorted, and ids are derived from bucket and rank. Frequent symbols are salted across
    several buckets to avoid skew; one sample per bucket is then enough to merge their ids.
    """
    salt_factors = compute_salt_factors(hashes, ["hash"])
    n_buckets = len(salt_factors)
    n_salts = salt_factor(hashes, ["hash"], salt_factors)
    salt = F.pmod(F.xxhash64("row_key", "pos", F.spark_partition_id()), n_salts)
    bucketed = symbols.withColumn("hash", F.xxhash64("symbol")).withColumn(
        "cell", F.pmod(F.xxhash64("hash", salt), n_buckets)
    )

    window = Window.partitionBy("cell").orderBy("symbol")
    symbol_id = F.dense_rank().over(window).cast("long") * n_buckets + F.col("cell")
    is_sample = (n_salts > 1) & (F.rank().over(window) == F.row_number().over(window))
    sample = F.when(is_sample, F.col("symbol")).alias("sample")
    symbol_ids = materialize(
        bucketed.select("row_key", "pos", "length", symbol_id.alias("name"), sample),
        "names",
    )
    if max(salt_factors) == 1:
        return symbol_ids.drop("sample")

    canonical_id = F.min("name").over(Window.partitionBy("sample")).alias("least")
    id_mapping = Lookup.store(
        symbol_ids.where("sample IS NOT NULL")
        .select("name", canonical_id)
        .where("name != least"),
        "synonyms",
    )
    merged = id_mapping.join(symbol_ids.drop("sample"), ["name"], "left")
    return merged.withColumn("name", F.coalesce("least", "name")).drop("least")
