"""Regex extraction of well-formed PII and candidate identifiers, with their surrounding context."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import digest, text_or_empty

CANDIDATE_KIND = "identifier"
CONTEXT_CHARS = 64

# Character classes for the local part of an email address and for candidate identifiers.
EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
TOKEN_CHAR = "[A-Za-z0-9._@/+-]"

# Lookbehinds and possessive quantifiers keep time linear and stack depth constant on long runs of characters,
# without changing what matches.
SEED_PATTERNS = {
    "email": rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PATTERNS = {
    **SEED_PATTERNS,
    CANDIDATE_KIND: rf"(?<!{TOKEN_CHAR})[A-Za-z._/+-]*+[0-9@]{TOKEN_CHAR}*(?<=[A-Za-z0-9])",
}

IPV4_OCTET_PATTERN = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})"


def text_key() -> Column:
    """Return the ``text_key`` column, a content hash shared by identical texts."""
    return digest(text_or_empty()).alias("text_key")


def find_mentions(docs: DataFrame) -> DataFrame:
    """Extract, per distinct text, the valid ``SEED_PATTERNS`` matches and the candidates that do not overlap them.

    Columns: ``text_key``, ``kind``, ``value``, ``start`` and ``end`` in code points, ``byte_start``, and the
    ``before`` and ``after`` context. All values are ASCII. Only matches and their contexts are shuffled.
    """
    match_structs = [
        F.struct(
            text_key(),
            F.lit(kind).alias("kind"),
            F.regexp_extract_all("text", F.lit(pattern), 0).alias("matches"),
            F.split("text", pattern).alias("gaps"),
        )
        for kind, pattern in PATTERNS.items()
    ]

    def add_context(value: Column, index: Column) -> Column:
        preceding_text = F.get("gaps", index)
        return F.struct(
            index.alias("nth"),
            value.alias("value"),
            (F.length(preceding_text) + F.length(value)).alias("n_chars"),
            (F.octet_length(preceding_text) + F.length(value)).alias("n_bytes"),
            F.right(preceding_text, F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get("gaps", index + 1), F.lit(CONTEXT_CHARS)).alias("after"),
        )

    matches_by_kind = docs.where(F.col("text").rlike("[0-9@]")).select(
        F.inline(F.array(*match_structs))
    )
    matches = matches_by_kind.select(
        "text_key", "kind", F.inline(F.transform("matches", add_context))
    ).distinct()
    cumulative_window = Window.partitionBy("text_key", "kind").orderBy("nth")
    mentions = matches.repartition("text_key").select(
        "text_key",
        "kind",
        "value",
        (F.sum("n_chars").over(cumulative_window) - F.length("value")).alias("start"),
        F.sum("n_chars").over(cumulative_window).alias("end"),
        (F.sum("n_bytes").over(cumulative_window) - F.length("value")).alias(
            "byte_start"
        ),
        "before",
        "after",
    )

    is_seed = F.col("kind") != CANDIDATE_KIND
    text_window = Window.partitionBy("text_key")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        text_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        text_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (
        (last_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    ).eqNullSafe(True)
    return (
        mentions.where(_is_valid())
        .withColumn("stays", is_seed | ~overlaps_seed)
        .where("stays")
        .drop("stays")
    )


def _is_valid() -> Column:
    kind, value = F.col("kind"), F.col("value")
    digits = F.regexp_replace(value, "[^0-9]+", "")
    return (
        F.when(
            kind == "ip",
            value.rlike(rf"^(?:{IPV4_OCTET_PATTERN}\.){{3}}{IPV4_OCTET_PATTERN}$"),
        )
        .when(
            kind == "card",
            F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(
                False
            ),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(
            kind == CANDIDATE_KIND,
            (F.length(value) >= 6) & ((F.length(digits) >= 3) | value.contains("@")),
        )
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: after doubling every second digit from the right, the digit sum must end in 0."""
    terms = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "0123456789", "0246813579")
        ).otherwise(digit),
    )
    return (
        F.aggregate(terms, F.lit(0), lambda acc, term: acc + term.try_cast("int")) % 10
        == 0
    )
