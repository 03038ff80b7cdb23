"""Exact character, word and line counts used by the text quality operators."""

import string

import numpy as np

from stakeline.llm.ragged import GOLDEN_RATIO, Ragged, is_run_start
from stakeline.llm.words import BLANK_BYTES, byte_table, classify_bytes, split_words

REPEAT_WINDOW_WORDS = 5
SHORT_WORD_BYTES = 3

# Maps each count column to the characters it counts.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_OTHER_CLASS = len(_COUNTED_CHARACTERS)
_UNCOUNTED_CLASS = _OTHER_CLASS + 1
_BYTE_CLASSES = byte_table(
    _OTHER_CLASS,
    {
        chars.encode(): class_id
        for class_id, chars in enumerate(_COUNTED_CHARACTERS.values())
    }
    | {BLANK_BYTES + _CONTINUATION_BYTES: _UNCOUNTED_CLASS},
)

COUNT_COLUMNS = (
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_words",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
)
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNT_COLUMNS)


def count_all(texts: Ragged) -> dict[str, np.ndarray]:
    """Compute all ``COUNT_COLUMNS`` for each text.

    ``word_chars`` counts the code points in words. ``n_repeat_words`` counts the words in any
    five-word window that occurs more than once in the text, including its first occurrence. Blank
    lines are ignored, and ``n_dup_lines`` counts the lines that duplicate an earlier line.
    """
    return _count_characters(texts) | _count_words(texts) | _count_lines(texts)


def _count_characters(texts: Ragged) -> dict[str, np.ndarray]:
    byte_classes = classify_bytes(texts.values, _BYTE_CLASSES)

    def count_class(class_id: int) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_classes == class_id), texts.offsets)
        )

    counts = {
        name: count_class(class_id) for class_id, name in enumerate(_COUNTED_CHARACTERS)
    }
    return counts | {"word_chars": texts.lengths() - count_class(_UNCOUNTED_CLASS)}


def _count_words(texts: Ragged) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    text_indices = words.owners()
    masks = {
        "n_distinct_words": is_run_start(
            np.sort(text_indices * len(vocabulary) + words.values)
        ),
        "n_short_words": (vocabulary.lengths() <= SHORT_WORD_BYTES)[words.values],
        "n_repeat_words": _is_in_repeated_window(words.values, text_indices),
    }
    counts = {
        name: np.bincount(text_indices[masks[name]], minlength=len(texts))
        for name in masks
    }
    return counts | {"n_words": words.lengths()}


def _is_in_repeated_window(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    starts = _find_candidate_windows(word_ids, text_indices)
    window_words = [word_ids[starts + offset] for offset in range(REPEAT_WINDOW_WORDS)]
    windows = np.column_stack(
        [text_indices[starts].astype(word_ids.dtype), *window_words]
    )
    _, window_ids = Ragged(
        windows.ravel(), windows.shape[1] * np.arange(len(starts) + 1)
    ).distinct()
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW_WORDS)] = True
    return is_covered


def _find_candidate_windows(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return the start indices of windows that share a hash and so need an exact comparison."""
    last_offset = REPEAT_WINDOW_WORDS - 1
    starts = np.flatnonzero(text_indices[:-last_offset] == text_indices[last_offset:])
    hashes = text_indices[starts].view(np.uint64)
    for offset in range(REPEAT_WINDOW_WORDS):
        hashes = hashes * GOLDEN_RATIO + word_ids[offset:][starts].view(np.uint32)
    order = np.argsort(hashes)
    is_boundary = np.append(is_run_start(hashes[order]), True)
    return starts[order[~(is_boundary[:-1] & is_boundary[1:])]]


def _count_lines(texts: Ragged) -> dict[str, np.ndarray]:
    counts = np.zeros((len(texts), 3), np.int64)
    for row, text in enumerate(texts.to_bytes()):
        lines = [line for line in text.split(b"\n") if line.strip()]
        num_sentence_lines = sum(
            line.rstrip().endswith(_SENTENCE_ENDS) for line in lines
        )
        counts[row] = len(lines), len(lines) - len(set(lines)), num_sentence_lines
    return dict(
        zip(("n_lines", "n_dup_lines", "n_sentence_lines"), counts.T, strict=True)
    )
