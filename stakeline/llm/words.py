"""Splits a batch of texts into dictionary-encoded tokens."""

from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from stakeline.llm.ragged import Ragged, is_run_start

BLANK_BYTES = b" \t\n\v\f\r"

_BLANK, _LETTER, _MARK = range(3)
# UTF-8 lead byte and sequence length for Latin-1 symbols, and for the punctuation and symbol blocks.
_WIDE_MARKS = ((0xC2, 2), (0xE2, 3))


class Tokens(NamedTuple):
    """Each text's tokens, stored as indices into a vocabulary of distinct tokens."""

    codes: Ragged
    vocabulary: Ragged

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's bytes, which is stable across batches."""
        token_bytes = self.vocabulary.to_bytes()
        return np.fromiter(map(xxh3_64_intdigest, token_bytes), np.uint64)[
            self.codes.values
        ]


def byte_table(default: int, classes: dict[bytes, int]) -> bytes:
    """Build a byte-to-class lookup table for :func:`classify_bytes`."""
    table = bytearray([default] * 256)
    for byte_values, byte_class in classes.items():
        for byte in byte_values:
            table[byte] = byte_class
    return bytes(table)


def classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte to its class using the lookup table."""
    return np.frombuffer(bytearray(data.data).translate(table), np.uint8)


_IS_IN_WORD = byte_table(_LETTER, {BLANK_BYTES: _BLANK})
_ALPHANUMERIC = bytes(byte for byte in range(256) if byte > 127 or chr(byte).isalnum())
_KINDS = byte_table(_MARK, {BLANK_BYTES: _BLANK, _ALPHANUMERIC: _LETTER})


def split_words(texts: Ragged) -> Tokens:
    """Split texts on ASCII whitespace."""
    return _tokenize_runs(texts, classify_bytes(texts.values, _IS_IN_WORD))


def split_letters(texts: Ragged, keep_marks: bool = False) -> Tokens:
    """Split texts into alphanumeric runs, plus punctuation runs if ``keep_marks`` is set."""
    byte_classes = classify_bytes(texts.values, _KINDS)
    for lead_byte, length in _WIDE_MARKS:
        lead_positions = np.flatnonzero(texts.values == lead_byte)
        last_positions = (
            texts.offsets[np.searchsorted(texts.offsets, lead_positions, side="right")]
            - 1
        )
        byte_classes[
            np.minimum(lead_positions + np.arange(length)[:, None], last_positions)
        ] = _MARK
    return _tokenize_runs(
        texts, byte_classes if keep_marks else byte_classes == _LETTER
    )


def _tokenize_runs(texts: Ragged, byte_classes: np.ndarray) -> Tokens:
    is_boundary = np.append(is_run_start(byte_classes), True)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    vocabulary, codes = Ragged(texts.values, boundaries).take(token_runs).distinct()
    return Tokens(
        Ragged(codes, np.searchsorted(boundaries[token_runs], texts.offsets)),
        vocabulary,
    )
