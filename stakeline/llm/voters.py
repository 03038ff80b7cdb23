"""Lexicon and regex voters: labelling functions that cast noisy votes on whether a text is toxic.

A term is a lower-case word, or a stem: the first few letters of a word followed by ``*``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stakeline.llm.ragged import Ragged
from stakeline.llm.words import split_letters

STEM_LENGTHS = (4, 6)


class Terms:
    """A tokenized batch of valid UTF-8 texts, with each word's lower-case form and stems."""

    def __init__(self, texts: Ragged):
        self.texts = texts.to_binary().view(pa.large_string())
        self.words, vocabulary = split_letters(texts)
        self.owners = self.words.owners()
        lowercase_words = pc.utf8_lower(vocabulary.to_binary().cast(pa.string()))
        self.forms = [
            lowercase_words,
            *(_stems(lowercase_words, length) for length in STEM_LENGTHS),
        ]
        self._hits: dict[tuple[str, ...], np.ndarray] = {}

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and term index of each match. A word may match several terms."""
        term_array = pa.array(terms, pa.string())
        word_indices, term_indices = [], []
        for form in self.forms:
            vocab_to_term = pc.index_in(form, term_array).fill_null(-1).to_numpy()
            is_match = vocab_to_term >= 0
            matched_indices = np.flatnonzero(
                is_match[self.words.values] if is_match.any() else []
            )
            word_indices.append(matched_indices)
            term_indices.append(vocab_to_term[self.words.values[matched_indices]])
        return np.concatenate(word_indices), np.concatenate(term_indices)

    def hits(self, terms: tuple[str, ...]) -> np.ndarray:
        """Count the words in each text that match any of the terms."""
        if terms not in self._hits:
            doc_indices = self.owners[np.unique(self.find(terms)[0])]
            self._hits[terms] = np.bincount(doc_indices, minlength=len(self.words))
        return self._hits[terms]


@dataclass(frozen=True)
class LexiconVoter:
    """Votes toxic if a minimum count and a minimum fraction of a text's words match the lexicon."""

    name: str
    terms: tuple[str, ...]
    min_hits: int = 1
    min_share: float = 0.0

    def fires(self, texts: Terms) -> np.ndarray:
        """Return a boolean per text: True to vote toxic, False to abstain."""
        thresholds = np.maximum(self.min_hits, self.min_share * texts.words.lengths())
        return texts.hits(self.terms) >= thresholds


@dataclass(frozen=True)
class PatternVoter:
    """Votes toxic if a text contains a case-insensitive match for an RE2 regular expression."""

    name: str
    pattern: str

    def fires(self, texts: Terms) -> np.ndarray:
        """Return a boolean per text: True to vote toxic, False to abstain."""
        is_match = pc.match_substring_regex(texts.texts, self.pattern, ignore_case=True)
        return is_match.to_numpy(zero_copy_only=False)


Voter = LexiconVoter | PatternVoter

# Common abusive words by category and language.
_LEXICONS = {
    "insults": "cretin dimwit dumbass idiot idiots imbecile jerk loser losers moron morons",
    "contempt": "brainless disgusting dumb pathetic repulsive stupid vile worthless",
    "dehumanizing": "filth parasites scum scumbag subhuman trash vermin",
    "profanity": "asshole bastard bitch bullshit dickhead fuck* motherfucker shit shitty",
    "german_abuse": "abschaum arschloch dummkopf scheiße trottel vollidiot wichser",
    "french_abuse": "abruti connard connasse crétin enculé imbécile merde salaud",
    "spanish_abuse": "cabrón escoria estúpido gilipollas idiota imbécil mierda pendejo",
}
# Phrases that are abusive regardless of context.
_PATTERNS = {
    "name_calling": r"\byou(?:'re| are)? (?:such )?(?:an? )?\W?(?:idiot|moron|fool|joke|loser)\b",
    "dismissal": r"\b(?:shut up|shut your mouth|go to hell|get lost|nobody (?:likes|wants) you)\b",
    "threat": r"\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|hope you die)\b",
    "hatred": r"\b(?:i hate (?:you|all)|people like you|go back to your country)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|id[1!]ot|m0r[o0]n)",
}

BUILT_IN_VOTERS: tuple[Voter, ...] = (
    *(LexiconVoter(name, tuple(terms.split())) for name, terms in _LEXICONS.items()),
    *(PatternVoter(name, pattern) for name, pattern in _PATTERNS.items()),
)


def cast_votes(voters: Sequence[Voter], texts: Ragged) -> np.ndarray:
    """Return a boolean vote matrix with a row per text and a column per voter."""
    tokenized = Terms(texts)
    return (
        np.array([voter.fires(tokenized) for voter in voters], bool)
        .reshape(-1, len(texts))
        .T
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
