import json
import random
from fractions import Fraction
from pathlib import Path

import pytest
from support import APR, JAN, assert_same_rows, run_sql_definition, collect_sorted_rows

from stakeline.errors import MissingInputError, UnresolvedSourceError
from stakeline.home_health import PANEL_SOURCES
from stakeline.operators import discovery
from stakeline.operators.queries import suggest_titles
from stakeline.plans.discover import discover, load_resolved
from stakeline.runtime.small_tables import create_small_dataframe
from stakeline.sources.catalogs import scan_catalogs, find_malformed_documents
from stakeline.sources.registry import read_registry
from stakeline.sources.tables import SCHEMAS

UUID = "0a1b2c3d-0000-4abc-9DEF-0123456789ab"


def make_pdc_item(title: str, modified: str | None, identifier: str | None) -> dict:
    return {
        "title": title,
        "modified": modified,
        "distribution": [{"identifier": identifier}],
    }


PDC_ITEMS = [
    make_pdc_item("Home Care Periods", "2026-01-22", "periods"),
    make_pdc_item("Home Care Ratings", "2026-04-15", "ratings"),
    make_pdc_item("Home Care Totals", "2026-04-15", "totals"),
    make_pdc_item("Home Care Undated", None, "undated"),
    make_pdc_item("Visit Counts", "2025-01-01", "old visits"),
    make_pdc_item("Visit Counts", "2026-01-01", None),
]
DCAT_ITEMS = [
    {"title": "Owner Roster", "distribution": [{"accessURL": f"/dataset/{UUID}/data"}]}
]


@pytest.fixture
def documents(spark):
    def build(*docs: tuple):
        return create_small_dataframe(
            spark, [(i, *doc) for i, doc in enumerate(docs)], SCHEMAS["catalog_docs"]
        )

    return build


@pytest.fixture
def run(spark, project, documents):
    def run_discovery(*sources: tuple, strict: bool = False):
        rows = [
            (title, portal, title, None, required)
            for portal, title, required in sources
        ]
        catalogs = documents(
            ("pdc", JAN, json.dumps(PDC_ITEMS)),
            ("dcat", JAN, json.dumps({"dataset": DCAT_ITEMS})),
            ("pdc", APR, json.dumps(PDC_ITEMS[:1])),
        )
        registry = create_small_dataframe(spark, rows, SCHEMAS["source_registry"])
        return collect_sorted_rows(
            discover(project, registry, catalogs, strict), "pull_date", "dataset_id"
        )

    return run_discovery


def test_selects_latest_modified_match_and_breaks_ties_by_catalog_order(run, project):
    assert run(("pdc", "HOME CARE", True)) == [(JAN, "ratings"), (APR, "periods")]
    assert load_resolved(project).count() == 2


def test_unresolved_required_source_fails_only_its_pull_date_and_suggests_titles(
    run, caplog
):
    resolved = run(
        ("pdc", "Home Care Ratings", None),
        ("dcat", "owner", False),
        ("pdc", "Per", False),
    )
    assert resolved == [(JAN, UUID), (JAN, "periods"), (JAN, "ratings")]
    assert (
        f"{APR} is stopped" in caplog.text
        and "Similar titles: Home Care Periods" in caplog.text
    )


def test_does_not_fall_back_when_best_match_has_no_id(run):
    assert run(("pdc", "Visit Counts", False)) == []


def test_unknown_portal_fails_all_pull_dates_even_if_source_is_optional(run, caplog):
    assert run(("pdc", "Home Care", True), ("ftp", "Anything", False)) == []
    assert "'ftp' is not one of" in caplog.text


def test_strict_discovery_reports_all_failures_and_writes_nothing(run, project):
    with pytest.raises(UnresolvedSourceError, match="(?s)'Hospice'.*has no dataset id"):
        run(("pdc", "Hospice", True), ("pdc", "Visit Counts", True), strict=True)
    with pytest.raises(MissingInputError, match="Run the discover stage first"):
        load_resolved(project)


def test_reports_malformed_documents_and_tolerates_duplicate_json_keys(documents):
    # The malformed bodies are synthetic test data.
    catalogs = documents(
        (
            "pdc",
            JAN,
            '[1, {"title": "first", "title": "last", "note": {"a": 1, "a": 2}}]',
        ),
        ("pdc", JAN, "[]"),
        ("pdc", JAN, '[{"title": "cut'),
        ("dcat", JAN, "[]"),
        ("dcat", JAN, None),
    )
    assert collect_sorted_rows(scan_catalogs(catalogs), "item_pos", "title") == [
        (1, "last")
    ]
    assert collect_sorted_rows(find_malformed_documents(catalogs), "doc_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_reads_registry_from_json_file(spark, tmp_path):
    path = tmp_path / "sources.json"
    path.write_text(
        json.dumps({"sources": [{"key": "k", "portal": "pdc", "title_match": "T"}]})
    )
    assert collect_sorted_rows(read_registry(spark, str(path))) == [
        ("k", "pdc", "T", None, None)
    ]


def test_example_registry_requires_only_panel_sources(spark, documents, project):
    dcat_items = [
        {
            "title": f"Home Health Agency {kind}",
            "distribution": [{"accessURL": f"/dataset/{UUID}"}],
        }
        for kind in ("All Owners", "Enrollments")
    ]
    catalogs = documents(
        (
            "pdc",
            JAN,
            json.dumps([make_pdc_item("Home Health Care Agencies", None, "ratings")]),
        ),
        ("dcat", JAN, json.dumps({"dataset": dcat_items})),
    )
    registry = read_registry(
        spark, str(Path(__file__).parents[1] / "examples" / "sources.json")
    )
    resolved = discover(project, registry, catalogs, strict=True)
    assert collect_sorted_rows(resolved, "source_key") == sorted(zip(PANEL_SOURCES))


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def test_title_suggestions_match_brute_force_search(spark, data_dir):
    items = sorted(
        run_sql_definition("scan_catalogs", data_dir),
        key=lambda i: (i["doc_id"], i["item_pos"]),
    )
    expected = []
    for source in run_sql_definition("source_outcomes", data_dir):
        if source["reason"] != "no_match":
            continue
        pattern, catalog_key = source["title_match"], (
            source["portal"],
            source["pull_date"],
        )
        catalog_titles = [
            item["title"]
            for item in items
            if (item["portal"], item["pull_date"]) == catalog_key
        ]
        titles = [title for title in catalog_titles if title]
        scores = {
            title: 1
            - Fraction(edit_distance(pattern, title), max(len(pattern), len(title)))
            for title in titles
        }
        similar = sorted(
            (-score, title) for title, score in scores.items() if 10 * score >= 3
        )
        suggestions = [
            (title, float(-score), "similar") for score, title in similar
        ] or [
            (title, None, "first_word")
            for title in scores
            if any(word in title.lower() for word in pattern.lower().split()[:1])
        ]
        key = (source["pull_date"], source["source_key"])
        expected += [
            (*key, rank, *suggestion)
            for rank, suggestion in enumerate(suggestions[:5], 1)
        ]
    assert {row[-1] for row in expected} == {"similar", "first_word"}
    assert_same_rows(suggest_titles(spark, data_dir).collect(), expected)


def test_matches_titles_when_registry_is_too_large_to_broadcast(spark):
    rng = random.Random(3)

    def generate_entry(max_words: int) -> tuple[str, str]:
        words = [
            "Home",
            "CARE",
            "owner",
            "100%",
            "a_b",
            "(x)",
            "Móvil",
            "\U0001f3e0",
            " ",
            "aaaa",
        ]
        text = " ".join(rng.choices(words, k=rng.randint(0, max_words)))
        return rng.choice(["pdc", "dcat"]), text

    sources = [
        (str(key), *generate_entry(4))
        for key in range(discovery.MAX_BROADCAST_SOURCES + 1)
    ]
    titles = [(position, *generate_entry(8)) for position in range(120)]
    registry = create_small_dataframe(
        spark, sources, "source_key string, portal string, title_match string"
    )
    items = create_small_dataframe(
        spark, titles, "item_pos int, portal string, title string"
    )
    assert_same_rows(
        collect_sorted_rows(
            discovery.match_titles(registry, items), "source_key", "item_pos"
        ),
        [
            (key, position)
            for key, portal, pattern in sources
            for position, item_portal, title in titles
            if portal == item_portal and pattern.lower() in title.lower()
        ],
    )
