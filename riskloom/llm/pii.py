"""PII detection by bootstrapped contextual extraction (Riloff and Jones, 1999), using only DataFrame functions.

Well-formed email addresses, IP addresses, card numbers and phone numbers serve as seeds, and their surrounding words
become context patterns. Confidence is propagated over the bipartite graph of patterns and matched values, so that
high-confidence patterns discover identifiers in formats the seed regexes do not cover.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.llm.documents import select_id_and_text, text_or_empty
from riskloom.llm.lookups import Lookup
from riskloom.llm.pii_mentions import CANDIDATE_KIND, find_mentions, text_key
from riskloom.sources.workspace import materialize

SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"
BYTES_PER_SPAN = 96

# Tokenizes a context into runs of letters and individual non-whitespace characters.
CONTEXT_WORD_PATTERN = r"[\p{L}\p{M}]+|\S"


@dataclass(frozen=True)
class BootstrapConfig:
    """Maximum number of bootstrap iterations and minimum pattern confidence.

    A pattern's confidence is the total trust score of its values for a single seed kind, divided by its value count
    plus one. The default threshold therefore requires at least four distinct seeds and rejects generic contexts that
    match many kinds of numbers.
    """

    steps: int = 3
    least_confidence: float = 0.8


def find_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Return each row's ``doc_id`` and sorted PII ``spans`` (``start`` and ``end`` in code points, and ``kind``).

    Discovered spans have kind ``identifier`` and never overlap other spans; seeds of different kinds may overlap.
    Null and empty texts have no spans. Duplicate texts get the same spans and count once as evidence.
    """
    texts = select_id_and_text(docs)
    with_spans = _spans_by_text(texts, config).join(
        texts.select("doc_id", text_key()), ["text_key"], "left"
    )
    spans = F.transform("spans", lambda span: span.dropFields("byte_start", "covered"))
    return with_spans.select(
        "doc_id", F.coalesce(spans, F.array().cast(SPANS_TYPE)).alias("spans")
    )


def redact(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, preserving all rows and columns of ``docs``.

    Overlapping spans are merged into one tag. Texts without spans, including nulls, are unchanged. If ``n_chars``
    is present, it is recomputed for redacted rows.
    """
    require_columns(docs, ["text"])
    keyed_docs = docs.select(text_key(), F.struct("*").alias("document"))
    with_spans = _spans_by_text(docs.select(text_or_empty()), config).join(
        keyed_docs, ["text_key"], "left"
    )
    # Bind the bytes once as a lambda argument to avoid copying them out of the row for every span.
    redacted_text = F.transform(
        F.array(F.col("document.text").cast("binary")), _replace_spans_with_tags
    )[0]
    redacted_docs = with_spans.withColumn(
        "tagged", F.when(F.col("spans").isNotNull(), redacted_text)
    )

    document = F.col("document").withField(
        "text", F.coalesce("tagged", "document.text")
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("tagged").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.coalesce(n_chars, "document.n_chars")
        )
    return redacted_docs.select(document.alias("document")).select("document.*")


def discover_identifiers(
    mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the ``value`` of each candidate in ``mentions`` that matches a high-confidence pattern.

    Seeds have a trust score of 1, and discovered values inherit the confidence of their best pattern. Each iteration
    scores all patterns from their values, then all values from their patterns.
    """
    pairs = mentions.select(
        F.explode(_context_patterns()).alias("pattern"), "value", "kind"
    ).where("pattern IS NOT NULL")
    seed_kind = F.min(F.nullif("kind", F.lit(CANDIDATE_KIND))).alias("seed")
    edges = materialize(pairs.groupBy("pattern", "value").agg(seed_kind), "edges")
    scored_edges = edges.select(
        "pattern", F.col("seed").alias("kind"), F.lit(1.0).alias("trust")
    )
    identifiers = Lookup(edges.select("value").limit(0), 0, 0)
    for _ in range(config.steps):
        patterns = _score_patterns(scored_edges).where(
            F.col("confidence") >= config.least_confidence
        )
        pattern_lookup = Lookup.store(patterns, "patterns", F.octet_length("pattern"))
        if not pattern_lookup.n_rows:
            break
        by_value = pattern_lookup.join(
            edges.where("seed IS NULL"), ["pattern"]
        ).groupBy("value")
        best_matches = by_value.agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        ).select("value", "best.*")
        identifiers = Lookup.store(best_matches, "identifiers", F.octet_length("value"))
        if not identifiers.n_rows:
            break
        trust = (
            F.when(F.col("seed").isNotNull(), 1.0)
            .otherwise(F.col("confidence"))
            .alias("trust")
        )
        kind = F.coalesce("seed", "kind").alias("kind")
        scored_edges = identifiers.join(edges, ["value"], "left").select(
            "pattern", kind, trust
        )
    return identifiers.table.select("value")


def _context_patterns() -> Column:
    """Build a mention's three context patterns: two tokens before, one on each side, and two after.

    A pattern is null if either of its tokens is missing.
    """
    before, after = (
        F.regexp_extract_all(F.lower(side), F.lit(CONTEXT_WORD_PATTERN), 0)
        for side in ("before", "after")
    )
    tokens = [
        *(F.try_element_at(before, F.lit(i)) for i in (-2, -1)),
        F.lit("<>"),
        F.get(after, 0),
        F.get(after, 1),
    ]
    return F.array(
        *(
            F.concat(tokens[i], F.lit(" "), tokens[i + 1], F.lit(" "), tokens[i + 2])
            for i in range(3)
        )
    )


def _score_patterns(scored_edges: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its highest-scoring ``kind`` and the corresponding ``confidence``."""
    # Decimal sums are order-independent, which keeps the result deterministic for patterns at the threshold.
    total_trust = F.sum(
        F.when(F.col("kind").isNotNull(), F.col("trust").cast("decimal(10, 9)"))
    ).cast("double")
    by_kind = scored_edges.groupBy("pattern", "kind").agg(
        total_trust.alias("trust"), F.count("*").alias("n_values")
    )
    confidence = F.max("trust") / (F.sum("n_values") + 1)
    best_kind = F.max(F.struct("trust", "kind"))["kind"]
    return by_kind.groupBy("pattern").agg(
        best_kind.alias("kind"), confidence.alias("confidence")
    )


def _spans_by_text(texts: DataFrame, config: BootstrapConfig) -> Lookup:
    """Build a lookup of ``spans`` by ``text_key`` for texts that contain PII.

    Each span's ``covered`` field is the maximum end offset, in bytes, of the preceding spans.
    """
    mentions = materialize(find_mentions(texts), "mentions")
    identifiers = Lookup.store(
        discover_identifiers(mentions, config), "identifiers", F.octet_length("value")
    )
    is_candidate = F.col("kind") == CANDIDATE_KIND
    discovered_mentions = identifiers.join(
        mentions.where(is_candidate), ["value"], "left_semi"
    )
    pii_mentions = mentions.where(~is_candidate).unionByName(discovered_mentions)

    sort_keys = ["start", "end", "kind"]
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prev_end = F.coalesce(
        F.max(F.col("byte_start") + F.length("value")).over(preceding_window), F.lit(0)
    )
    spans = pii_mentions.select(
        "text_key",
        F.struct(*sort_keys, "byte_start", prev_end.alias("covered")).alias("span"),
    )
    by_text = spans.groupBy("text_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
    return Lookup.store(by_text, "spans", F.size("spans") * BYTES_PER_SPAN)


def _replace_spans_with_tags(data: Column) -> Column:
    """Replace the row's ``spans`` in the UTF-8 bytes ``data`` with tags and return the result as a string."""

    def redact_span(span: Column) -> Column:
        prefix = F.substr(
            data,
            (span.covered + 1).cast("int"),
            (span.byte_start - span.covered).cast("int"),
        )
        tag = F.format_string("[%s]", F.upper(span.kind))
        return F.when(
            span.byte_start >= span.covered, F.concat(prefix.cast("string"), tag)
        )

    last = F.element_at("spans", -1)
    suffix = F.substr(
        data,
        (F.greatest(last.covered, last.byte_start + last.end - last.start) + 1).cast(
            "int"
        ),
    )
    return F.concat(
        F.array_join(F.transform("spans", redact_span), ""), suffix.cast("string")
    )
