import random

import pyarrow as pa
import pytest
from made_up import with_colliding_columns
from support import get_executed_plan, collect_sorted_rows

from stakeline.llm import url_filter
from stakeline.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascade
from stakeline.runtime.small_tables import create_small_dataframe

RULE_SCHEMA = "verdict string, host string, path string"


def test_bloom_cascade_is_compact_and_exact_on_its_universe(spark):
    universe = spark.range(40_000).selectExpr(
        "id", "concat('site', id, '.example') AS key"
    )
    cascade = build_cascade(
        universe.where("id % 8 = 0"), universe.selectExpr("array(key) keys")
    )
    is_member = cascade.contains(pa.array(f"site{i}.example" for i in range(40_000)))
    assert is_member.tolist() == [i % 8 == 0 for i in range(40_000)]
    assert len(cascade.levels) > 2
    assert sum(level.words.nbytes for level in cascade.levels) < 2 * 5000


@pytest.mark.parametrize("max_bytes", [MAX_CASCADE_BYTES, 8])
def test_applies_longest_matching_rule_with_blocklist_fallback(spark, max_bytes):
    rng = random.Random(0)

    def generate_host(num_labels: int) -> str:
        return ".".join(rng.choices(["a", "b", "ab", "c"], k=num_labels))

    def generate_path() -> str:
        return "".join(rng.choices(["/x", "/y", "/"], k=rng.randint(0, 3)))

    verdicts = rng.choices(["allow", "block"], k=25)
    rules = [
        (verdict, generate_host(rng.randint(2, 3)), generate_path())
        for verdict in verdicts
    ]
    blocklist = [generate_host(2) for _ in range(5)]
    urls = [(generate_host(rng.randint(1, 4)), generate_path()) for _ in range(500)]

    def get_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in blocklist)
        _, verdict, rule = max(
            matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
        )
        return host, path, rule, verdict

    result = url_filter.apply_url_rules(
        with_colliding_columns(
            create_small_dataframe(
                spark, [(f"x://{h}{p}",) for h, p in urls], "url string"
            )
        ),
        create_small_dataframe(
            spark, [*rules, (None, "a", ""), ("block", None, "")], RULE_SCHEMA
        ),
        create_small_dataframe(spark, zip([*blocklist, None]), "domain string"),
        max_bytes,
    )
    actual = collect_sorted_rows(result, "host", "path", "rule", "verdict")
    assert sorted(actual, key=str) == sorted(
        (get_expected_row(*url) for url in urls), key=str
    )
    assert ("Join" in get_executed_plan(result)) == (max_bytes == 8)


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    pages = create_small_dataframe(
        spark, [("http://a.example/",), (None,)], "url string"
    )
    empty_filters = create_small_dataframe(
        spark, [], RULE_SCHEMA
    ), create_small_dataframe(spark, [], "domain string")
    assert (
        collect_sorted_rows(
            url_filter.apply_url_rules(pages, *empty_filters), "verdict"
        )
        == [("allow",)] * 2
    )
