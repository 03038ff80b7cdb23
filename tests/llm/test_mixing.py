import random
from collections import Counter

import brute_force
import pytest
from made_up import documents
from support import get_executed_plan, collect_sorted_rows

from stakeline.llm import mixing
from stakeline.runtime.small_tables import create_small_dataframe

WEIGHTS = {"books": 5, "code": 3, "rare": 4, "web": 1}
SIZES = {"books": 600, "code": 500, "rare": 40, "web": 860}


def build_mix_plan(spark, seed: int = 0, partitions: int = 3) -> mixing.Mix:
    rows = []
    for source, size in {**SIZES, "unweighted": 0}.items():
        bounds = [
            0,
            *sorted(random.Random(size).sample(range(size + 1), min(size, 15))),
            size,
        ]
        for start, end in zip(bounds, bounds[1:], strict=False):
            rows.append(
                (len(rows), " \n".join(f"w{i}" for i in range(start, end)), source)
            )
    weights = create_small_dataframe(
        spark, WEIGHTS.items(), "source string, weight int"
    )
    docs = documents(spark, rows).repartition(partitions)
    passthrough_columns = ("doc_id", "text", "source")
    return mixing.plan_mix(
        docs, weights, 1.0, 2, passthrough_columns, seed, blocks_per_shard=16
    )


@pytest.fixture(scope="module")
def mix(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(mixing, "_BLOCKS_PER_SOURCE", 40)
        yield build_mix_plan(spark)


def test_shard_quotas_match_sainte_lague_allocation(mix):
    assert mix.block_words == 10
    allocation = brute_force.sainte_lague(
        WEIGHTS, {s: 2 * n // 10 for s, n in SIZES.items()}, 200
    )
    expected = Counter((block // 16, source) for block, source in enumerate(allocation))
    assert {
        (row.shard, row.source): row.blocks for row in mix.quotas().collect()
    } == expected


def test_sharded_copies_match_planned_word_counts(mix):
    planned = {row.doc_id: row for row in mix.documents().collect()}
    emitted, truncated = Counter(), Counter()
    for copy in mix.sharded_copies().collect():
        assert planned[copy.doc_id].text.startswith(copy.text) and 0 <= copy.shard <= 12
        emitted[copy.doc_id] += len(brute_force.split_words(copy.text))
        truncated[copy.source] += copy.text != planned[copy.doc_id].text
    assert emitted == {
        doc_id: row.taken for doc_id, row in planned.items() if row.taken
    }
    assert emitted.total() == sum(SIZES.values()) and max(truncated.values()) == 1


def test_sampling_depends_on_seed_not_partitioning(spark, mix):
    baseline = collect_sorted_rows(mix.documents(), "doc_id", "taken")
    assert (
        collect_sorted_rows(
            build_mix_plan(spark, partitions=7).documents(), "doc_id", "taken"
        )
        == baseline
    )
    assert (
        collect_sorted_rows(
            build_mix_plan(spark, seed=1).documents(), "doc_id", "taken"
        )
        != baseline
    )


def test_executed_plan_has_no_python_udfs(mix):
    assert not any(
        keyword in get_executed_plan(mix.copies())
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_unweighted_source_is_not_sampled(spark):
    docs = documents(spark, [(1, "a b", "wanted"), (2, "c d e f g h", "other")])
    weights = create_small_dataframe(
        spark, [("wanted", 1.0)], "source string, weight double"
    )
    mixed_df = mixing.plan_mix(docs, weights, 1.0, 3).documents()
    assert collect_sorted_rows(mixed_df, "doc_id", "target", "taken") == [
        (1, 6.0, 6),
        (2, 0.0, 0),
    ]
