import random
import re
from itertools import combinations

import brute_force
import numpy as np
import pytest
from made_up import EDGE_CASE_TEXTS, documents, generate_prose, with_colliding_columns
from support import NO_BROADCAST_SETTINGS

from stakeline.llm import gray_index, simhash
from stakeline.llm.ragged import Ragged
from stakeline.runtime.small_tables import create_small_dataframe


def generate_clustered_fingerprints(
    seed: int, num_clusters: int, cluster_size: int
) -> list[int]:
    """Generate random walks that flip a few bits per step, so clusters are chains, not cliques."""
    rng = random.Random(seed)
    fingerprints = set()
    for _ in range(num_clusters):
        fp = rng.getrandbits(64)
        for _ in range(cluster_size):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fp)
    return sorted(fingerprints)


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 12345, 2**63, 2**64 - 1], np.uint64)
    assert (gray_index.gray_rank(ranks ^ (ranks >> np.uint64(1))) == ranks).all()


@pytest.mark.parametrize(
    "clusters, size, distance", [(1, 1, 3), (1, 2, 4), (9, 37, 3), (5, 40, 9)]
)
def test_close_pairs_match_brute_force_within_each_bucket(clusters, size, distance):
    fingerprints = generate_clustered_fingerprints(size, clusters, size)
    buckets = np.random.default_rng(size).integers(
        0, 1 + clusters // 4, len(fingerprints)
    )
    index = gray_index.GrayIndex(np.array(fingerprints, np.uint64), buckets)
    actual = [
        sorted(pair) for batch in index.close_pairs(distance) for pair in zip(*batch)
    ]
    assert sorted(actual) == [
        [a, b]
        for a, b in combinations(range(len(fingerprints)), 2)
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]


def test_index_prunes_most_candidate_pairs(monkeypatch):
    visit_counts = []
    original_descend = gray_index._descend

    def count_visits(level, left, *args):
        visit_counts.append(len(left))
        return original_descend(level, left, *args)

    monkeypatch.setattr(gray_index, "_descend", count_visits)
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    list(gray_index.GrayIndex(fingerprints, np.zeros(len(fingerprints))).close_pairs(3))
    assert sum(visit_counts) < 0.1 * len(fingerprints) ** 2 / 2


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    fingerprints = (
        np.array(generate_clustered_fingerprints(1, 4, 60), np.uint64)
        .view(np.int64)
        .tolist()
    )
    df = create_small_dataframe(spark, zip(fingerprints), "fingerprint long")
    actual = dict(simhash.find_hamming_components(df, max_cell_size=8).collect())
    groups = brute_force.hamming_groups(set(fingerprints), 3)
    assert actual == {fp: min(group) for fp, group in groups.items()}


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(spark):
    first, second = (generate_prose(random.Random(seed), 3000) for seed in (1, 2))
    rows = [(5, first), (5, first), (9, first + " end"), (None, first), (None, second)]
    docs = with_colliding_columns(documents(spark, [*rows, (3, None), (4, " ")]))
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == [
        (3, None),
        rows[0],
        rows[4],
    ]


@pytest.mark.parametrize("piece_bytes", [0, 7, 100])
def test_chunked_hashing_produces_same_fingerprint(monkeypatch, piece_bytes):
    monkeypatch.setattr(simhash, "_PIECE_BYTES", piece_bytes)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "one two three" + " " * 300,
        "a  b" + " " * 300,
    ]
    actual = simhash._compute_fingerprints(
        Ragged.from_bytes([text.encode() for text in texts]), 3
    )
    assert actual.view(np.uint64).tolist() == list(map(brute_force.fingerprint, texts))


def test_drop_near_duplicates_shuffles_text_column_once(
    spark, sample, settings, capsys
):
    settings(NO_BROADCAST_SETTINGS)
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    simhash.drop_near_duplicates(docs).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1
