"""Batch encoding with a byte-level BPE tokenizer from the ``tokenizers`` library.

The library encodes about 1 MB per second. Tokens never cross word boundaries, so each distinct
word is encoded only once and the output is assembled from the per-word token ids.
"""

import json
import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stakeline.errors import SizeLimitExceededError, StakelineError
from stakeline.llm.ragged import Ragged, lengths_to_offsets, is_run_start
from stakeline.llm.word_cache import WordCache
from stakeline.llm.words import BLANK_BYTES, byte_table, classify_bytes

MAX_DEFINITION_BYTES = 64 << 20

_BYTES_PER_CALL = 4096
_CLOSING_PUNCTUATION = b".,;:!?"
_BLANK, _CLOSING, _ALPHANUMERIC, _OTHER = range(4)
# UTF-8 (lead byte, length) pairs covering all non-ASCII whitespace, plus some other characters.
_MULTIBYTE_WHITESPACE_PREFIXES = ((0xC2, 2), (0xE1, 3), (0xE2, 3), (0xE3, 3))


class Encoder:
    """An encoder matching ``tokenizers`` output without special tokens, truncation or padding."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_lossless(config)
        self._splits_words = config["pre_tokenizer"].get("use_regex", True)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = _decode_vocabulary(config["model"]["vocab"]) | added_tokens
        self.tokens = Ragged.from_bytes(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        )
        self._cache = WordCache(len(self.tokens) - 1)
        punctuation = bytes(
            set(_CLOSING_PUNCTUATION).difference(*added_tokens.values())
        )
        alphanumeric = bytes(byte for byte in range(128) if chr(byte).isalnum())
        self._kinds = byte_table(
            _OTHER,
            {BLANK_BYTES: _BLANK, punctuation: _CLOSING, alphanumeric: _ALPHANUMERIC},
        )

    def is_word_edge(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the byte offsets, including the end, where the tokenizer always splits.

        It splits where whitespace follows non-whitespace, and where closing punctuation follows a
        letter or digit.
        """
        byte_classes = classify_bytes(texts.values, self._kinds)
        prev_class = byte_classes[:-1]
        next_class = byte_classes[1:]
        is_boundary = np.zeros(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = (prev_class != _BLANK) & (next_class == _BLANK)
        is_boundary[1:-1] |= (prev_class == _ALPHANUMERIC) & (next_class == _CLOSING)
        for lead_byte, length in _MULTIBYTE_WHITESPACE_PREFIXES:
            is_boundary[np.flatnonzero(texts.values == lead_byte) + length] = False
        is_boundary[texts.offsets] = True
        return is_boundary

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as token ids. The input must be valid UTF-8."""
        if not self._splits_words:
            return self.split_like(texts, self._ask_library(texts))
        boundaries = np.flatnonzero(self.is_word_edge(texts))
        unique_words, inverse_indices = Ragged(texts.values, boundaries).distinct()
        ids = self._cache.encode(unique_words, self._encode_words).take(inverse_indices)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, texts.offsets)]
        )

    def split_like(self, texts: Ragged, ids: np.ndarray) -> Ragged:
        """Split a flat array of token ids into one row per text."""
        return Ragged(
            ids,
            np.searchsorted(
                lengths_to_offsets(self.tokens.lengths()[ids]), texts.offsets
            ),
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        is_known = (ids.values >= 0) & (ids.values < len(self.tokens))
        token_bytes = self.tokens.take(ids.values[is_known])
        texts = Ragged(
            token_bytes.values,
            token_bytes.offsets[lengths_to_offsets(is_known)[ids.offsets]],
        )
        return [text.decode(errors="replace") for text in texts.to_bytes()]

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words, batching them into one call wherever the tokenizer would re-split them."""
        is_boundary = self.is_word_edge(Ragged(words.values, words.offsets[[0, -1]]))[
            words.offsets
        ]
        is_batch_start = ~is_boundary | is_run_start(words.offsets // _BYTES_PER_CALL)
        batches = Ragged(
            words.values, np.union1d(words.offsets[is_batch_start], len(words.values))
        )
        return self.split_like(words, self._ask_library(batches))

    def _ask_library(self, texts: Ragged) -> np.ndarray:
        def encode_text(text: bytes) -> list[int]:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.decode()], add_special_tokens=False
            )
            return encoding.ids

        return np.fromiter(
            chain.from_iterable(map(encode_text, texts.to_bytes())), np.int32
        )


class BroadcastEncoder:
    """A tokenizer that is read once, broadcast to the executors and loaded once per worker."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        if Path(tokenizer_path).stat().st_size > MAX_DEFINITION_BYTES:
            raise SizeLimitExceededError(
                f"{tokenizer_path} is too large to be a tokenizer."
            )
        tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self.vocabulary_size = len(_load_encoder(tokenizer_json).tokens)
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def get(self) -> Encoder:
        """Return the current worker's cached encoder."""
        # Each task has one core, so disable the tokenizer's internal parallelism.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return _load_encoder(self._definition.value)


@lru_cache(maxsize=1)
def _load_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def _require_lossless(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    modifies_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
    )
    if (pre_tokenizer.get("type"), model.get("type")) != (
        "ByteLevel",
        "BPE",
    ) or modifies_text:
        raise StakelineError(
            "Use a byte-level BPE tokenizer that encodes a text as it stands."
        )


def _decode_vocabulary(vocabulary: dict[str, int]) -> dict[int, bytes]:
    """Map token ids to bytes. Vocabularies store unprintable bytes as code points from U+0100."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    codepoint_to_byte = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    return {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "ignore")
        for token, token_id in vocabulary.items()
    }
