"""Term-level reports: association with risk, out-of-vocabulary terms and vocabulary size."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import round_metric
from riskloom.functions.text import tokenize
from riskloom.operators.joins import lookup_join, estimate_size_bytes
from riskloom.operators.ordering import bucket_count
from riskloom.operators.reshape import stack_cases
from riskloom.operators.separation import auc_ks_from_counts
from riskloom.operators.tfidf import Vocabulary, distinct_terms, tfidf

# Round weights to this many decimals so that floating-point error from the square root does not break ties.
TIE_DECIMALS = 9

# A HyperLogLog sketch with 2 ** 14 registers has a standard error below 1%.
SKETCH_BITS = 14


def term_class_profile(
    docs: DataFrame, key: str, text: str, label: str, vocabulary: Vocabulary
) -> DataFrame:
    """Compute the user count (``users``), ``class_share`` and ``mean_tfidf`` for each term and class.

    The mean is taken over all documents in the class, counting those without the term as 0.
    """
    labelled_docs = docs.dropna(subset=[label])
    class_sizes = labelled_docs.groupBy(label).agg(F.count("*").alias("class_size"))
    term_stats = (
        tfidf(labelled_docs, [key, label], text, vocabulary)
        .groupBy("term", label)
        .agg(F.count("*").alias("users"), F.sum("tfidf").alias("weight"))
        .withColumn(
            "class_share",
            F.col("users") / F.sum("users").over(Window.partitionBy("term")),
        )
    )
    joined_df = lookup_join(
        term_stats,
        class_sizes,
        [label],
        lookup_bytes=estimate_size_bytes(class_sizes, label),
    )
    return joined_df.select(
        "term",
        label,
        "users",
        "class_share",
        F.expr("weight / class_size").alias("mean_tfidf"),
    )


def term_auc_ks(
    docs: DataFrame, key: str, text: str, is_bad: Column, vocabulary: Vocabulary
) -> DataFrame:
    """Evaluate each term's TF-IDF weight as a score, returning ``bad_users``, ``good_users``, ``auc`` and ``ks``.

    The user counts cover users who have the term. Documents where ``is_bad`` is null are excluded. Zero entries
    are never materialized: users without a term form one row at weight 0, counted as the total minus those with it.
    """
    labelled_docs = docs.withColumn("is_bad", is_bad).dropna(subset=["is_bad"])
    n_bad, n_good = labelled_docs.agg(
        F.count_if("is_bad"), F.count_if(~F.col("is_bad"))
    ).collect()[0]
    count_deltas = {
        "to": {"value": round_metric(F.col("tfidf"), TIE_DECIMALS), "n": F.lit(1)},
        "from": {"value": F.lit(0.0), "n": F.lit(-1)},
    }
    # Each term's bucket count is proportional to its user count. Weights lie between 0 and 1, and near 0 for
    # common terms, so fixed bucket boundaries are sufficient and avoid an extra pass over the data.
    buckets_per_user = bucket_count(docs.sparkSession) / max(n_bad + n_good, 1)
    label_counts = (
        tfidf(labelled_docs, [key, "is_bad"], text, vocabulary, keep=["df"])
        .select("term", "df", "is_bad", stack_cases(count_deltas, "move"))
        .groupBy("term", "df", "value")
        .agg(
            F.expr("count_if(n > 0) AS rows"),
            F.expr("count_if(n > 0 AND is_bad) AS bad_users"),
            F.expr(f"sum(if(is_bad, n, 0)) + if(value = 0, {n_bad}, 0) AS bad0"),
            F.expr(f"sum(if(is_bad, 0, n)) + if(value = 0, {n_good}, 0) AS good0"),
        )
        .withColumn("bucket", F.floor(F.sqrt("value") * F.col("df") * buckets_per_user))
    )
    metrics = auc_ks_from_counts(
        label_counts, ["term"], ["is_bad"], carry=["bad_users"]
    )
    return metrics.select(
        "term", "bad_users", F.expr("size - bad_users").alias("good_users"), "auc", "ks"
    )


def find_unseen_terms(
    docs: DataFrame, text: str, user: str, timestamp: str, known_terms: DataFrame
) -> DataFrame:
    """Return ``documents``, ``users``, ``share`` and ``first_seen`` for each term not in ``known_terms``."""
    per_user = (
        docs.select(user, timestamp, distinct_terms(text))
        .groupBy("term", user)
        .agg(F.count("*").alias("documents"), F.min(timestamp).alias("first_seen"))
    )
    per_term = per_user.groupBy("term").agg(
        F.sum("documents").alias("documents"),
        F.count(user).alias("users"),
        F.min("first_seen").alias("first_seen"),
    )
    unseen_terms = per_term.join(known_terms.select("term"), "term", "left_anti")
    return unseen_terms.withColumn("share", F.col("documents") / max(docs.count(), 1))


def vocabulary_sizes(
    sources: Mapping[str, DataFrame], text: str, total: str
) -> DataFrame:
    """Count documents, tokens and distinct terms per ``source``, plus a combined row named by ``total``.

    Distinct counts are estimated with mergeable HyperLogLog sketches to avoid shuffling terms.
    """

    def sketch_source(name: str) -> DataFrame:
        tokens = sources[name].select(
            F.posexplode_outer(tokenize(F.col(text))).alias("pos", "term")
        )
        return tokens.agg(
            F.count_if(F.coalesce("pos", F.lit(0)) == 0).alias("documents"),
            F.count("term").alias("tokens"),
            F.hll_sketch_agg("term", SKETCH_BITS).alias("sketch"),
        ).withColumn("source", F.explode(F.array(F.lit(name), F.lit(total))))

    return (
        reduce(DataFrame.unionByName, map(sketch_source, sources))
        .groupBy("source")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("tokens").alias("tokens"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_terms"),
        )
    )
