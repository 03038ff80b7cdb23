"""Tests that false-positive candidate pairs are not shuffled, regardless of name count or length."""

import random
import re
from itertools import combinations

from support import NO_BROADCAST_SETTINGS, assert_same_rows, get_executed_plan

from stakeline.network import pairs
from stakeline.runtime.small_tables import create_small_dataframe


def generate_name_variants(spark, count: int, length: int):
    """Generate synthetic names from random letters, each with a variant that has a different suffix."""
    rng, names = random.Random(0), set()
    for _ in range(count):
        name, other = ("".join(rng.choices("abcdefghijkl", k=length)) for _ in range(2))
        prefix_length = int(length * rng.uniform(0.7, 0.95))
        names |= {name, name[:prefix_length] + other[prefix_length:]}
    return sorted(names), create_small_dataframe(spark, zip(names), "owner_name string")


def test_long_names_are_compared_before_any_pair_is_shuffled(spark, settings):
    settings(NO_BROADCAST_SETTINGS)
    names, rosters = generate_name_variants(spark, 60, 400)
    trigrams = {n: {n[i : i + 3] for i in range(len(n) - 2)} for n in names}
    scored_pairs = [
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(names, 2)
    ]
    expected = [pair for pair in scored_pairs if pair[2] >= 0.7]
    assert 20 < len(expected) < 60
    result = pairs.similar_owner_names(rosters)
    assert_same_rows(result.collect(), expected)
    pair_exchanges = re.findall(
        r"Exchange hashpartitioning\(.*_b#.*", get_executed_plan(result)
    )
    assert pair_exchanges and all(
        "similarity" in exchange for exchange in pair_exchanges
    )


def test_rows_per_salt_grows_with_name_count_to_limit_replication(spark, monkeypatch):
    def record_salt_size(left, right, keys, spread_by, rows_per_salt):
        salt_sizes.append(rows_per_salt)
        return left.join(right, keys)

    salt_sizes = []
    monkeypatch.setattr(pairs, "salted_join", record_salt_size)
    monkeypatch.setattr(pairs, "MAX_SALTS", 2)
    for count in (300, 900):
        pairs.similar_owner_names(generate_name_variants(spark, count, 100)[1])
    assert salt_sizes == [300, 900]
