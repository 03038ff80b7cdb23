"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from stakeline.llm.corpus import tokenizer_path


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(
    fingerprints: set[int], max_distance: int
) -> dict[int, frozenset[int]]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def find_repeated_spans(
    rows: list[tuple], length: int
) -> dict[tuple, list[tuple[int, int]]]:
    """Return the byte ranges to remove for each distinct (doc_id, text) pair."""
    seen, spans = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda r: (r[0] is None, r[0])
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        spans[doc_id, text] = [match.span() for match in re.finditer(b"x+", mask)]
    return spans


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def capped_targets(
    sizes: dict, weights: dict, budget_ratio: Fraction, max_repeats: int
) -> dict:
    targets, budget = {}, budget_ratio * sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            s: max_repeats * sizes[s]
            for s in remaining
            if scale * weights[s] > max_repeats * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def sainte_lague(weights: dict, max_seats: dict, num_seats: int) -> list:
    """Allocate seats by the Sainte-Lague method and return the winners in allocation order."""
    winners = []
    for _ in range(num_seats):
        eligible = sorted(
            name for name in weights if winners.count(name) < max_seats[name]
        )
        winners.append(
            max(eligible, key=lambda s: Fraction(weights[s], 2 * winners.count(s) + 1))
        )
    return winners


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids
