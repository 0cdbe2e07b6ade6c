"""Load a pretrained BPE tokenizer, broadcast it to the executors, and expose its word encodings and vocabulary."""

import json
import os
import re
from codecs import charmap_decode
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.batches import Columns, lists, lengths_to_offsets
from riskloom.llm.words import PUNCTUATION_CHARS
from riskloom.sources.tfrecord import wire

# Token ids have two representations: an array, and the same values packed as little-endian unsigned 32-bit integers.
ID_COLUMNS = "ids array<int>, id_bytes binary"
ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern for tokenizers that use end-of-word markers and drop whitespace.
WORD_END_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# A byte-level tokenizer treats a word matching this pattern as exactly one pre-token.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_ALPHABET = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
)

WORDS_PER_CALL = 1024


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder, name))


def id_columns(ids: np.ndarray, offsets: np.ndarray) -> Columns:
    """Build ``ID_COLUMNS`` by splitting ``ids`` into sequences at ``offsets``."""
    ids = ids.astype(ID_TYPE, copy=False)
    return {
        "ids": lists(ids.view("<i4"), offsets),
        "id_bytes": wire.binary(ids, offsets * ID_TYPE.itemsize),
    }


def unpack_ids(id_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an ``id_bytes`` column into a flat array of token ids and its row offsets."""
    data, offsets = wire.flatten(id_bytes)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


@lru_cache(maxsize=2)
def _parse_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer broadcast to the executors. Only the driver needs access to its file."""

    definition: Broadcast
    is_byte_level: bool

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load a ``tokenizers`` JSON file. Raises ``ValueError`` if words cannot be encoded independently."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        if not all(map(_respects_word_boundaries, config["added_tokens"])) or not (
            _is_byte_level(config) or _marks_word_ends(config)
        ):
            raise ValueError(
                f"{path} is neither a plain byte-level tokenizer nor one that marks word ends"
            )
        return cls(spark.sparkContext.broadcast(definition), _is_byte_level(config))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word independently and return its ``id_bytes``."""
        tokenizer = _parse_tokenizer(self.definition.value)
        if not self.is_byte_level:
            return _encode_fully(tokenizer, words)
        is_plain = pc.match_substring_regex(words.cast(pa.string()), PLAIN_WORD_PATTERN)
        encoded = [
            _encode_fully(tokenizer, words.filter(pc.invert(is_plain))),
            _apply_bpe_merges(tokenizer, words.filter(is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pc.sort_indices(is_plain))
        )

    def pieces(self) -> dict[int, bytes]:
        """Return a mapping from token id to decoded bytes."""
        vocabulary = _parse_tokenizer(self.definition.value).get_vocab()
        char_to_byte = (
            {char: byte for byte, char in enumerate(BYTE_ALPHABET)}
            if self.is_byte_level
            else {}
        )
        return {
            token_id: (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token, token_id in vocabulary.items()
        }


def _encode_fully(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    ids = [np.zeros(0, ID_TYPE)]
    lengths = [np.zeros(0, np.int64)]
    for word_batch in batched(words.cast(pa.string()).to_pylist(), WORDS_PER_CALL):
        encoding = tokenizer.encode(
            word_batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        lengths.append(
            np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(word_batch)
            )
        )
    return wire.binary(
        np.concatenate(ids),
        lengths_to_offsets(np.concatenate(lengths)) * ID_TYPE.itemsize,
    )


def _apply_bpe_merges(tokenizer: Tokenizer, pre_tokens: pa.Array) -> pa.Array:
    """Run only the BPE merge step of a byte-level tokenizer, which is sufficient for complete pre-tokens."""
    byte_level_strings = (
        charmap_decode(pre_token, "strict", BYTE_ALPHABET)[0]
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False)
    )
    ids, offsets = [], [0]
    for tokens in map(tokenizer.model.tokenize, byte_level_strings):
        ids += [token.id for token in tokens]
        offsets.append(len(ids))
    return wire.binary(np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize)


def _is_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    is_plain = (
        not config["normalizer"]
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    return is_plain and pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"


def _marks_word_ends(config: dict) -> bool:
    first_step = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    return (
        first_step.get("pattern") == {"Regex": WORD_END_PRE_TOKEN}
        and not config["decoder"]
    )


def _respects_word_boundaries(added_token: dict) -> bool:
    """Return whether an added token can neither span two words nor occur inside a plain word."""
    is_context_sensitive = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    return not is_context_sensitive and not re.search(
        rf"[\s{PUNCTUATION_CHARS}]|{PLAIN_WORD_PATTERN}", added_token["content"]
    )
